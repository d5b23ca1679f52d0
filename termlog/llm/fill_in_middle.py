"""Texts rearranged for fill-in-the-middle training, and their exact restoration."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets of a UTF-8 text's units: each run of A-Z and a-z, each other character."""
    codes = np.frombuffer(text, np.uint8)
    letter = (codes | 32 >= ord("a")) & (codes | 32 <= ord("z"))
    starts = np.ones(len(codes), bool)
    starts[1:] = ~(letter[1:] & letter[:-1]) & (codes[1:] & 0xC0 != 0x80)
    return np.flatnonzero(starts)


def rotate(buffer: bytearray, start: int, middle: int) -> None:
    """Exchange the blocks before and after `middle`, from `start` to the end, by three reversals."""
    for block in (slice(start, middle), slice(middle, None), slice(start, None)):
        buffer[block] = buffer[block][::-1]


def rearranged(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text cut at two offsets, each part behind its mark, in the order that `form` names."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[0:0] = prefix
    middle_at = len(prefix) + first
    rotate(buffer, middle_at if form == "psm" else 0, middle_at + len(middle) + second - first)
    return buffer


def restored(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text that `rearranged` was given."""
    prefix, suffix, middle = marks
    buffer = bytearray(output)
    if form == "psm":
        rotate(buffer, buffer.index(suffix), buffer.index(middle))
    elif form == "spm":
        rotate(buffer, 0, buffer.index(prefix))
    else:
        return buffer
    for mark in (suffix, middle, prefix):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return buffer


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>"),
    seed: int = 1,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """One row per document: id, n, form, prefix_chars, middle_chars, output.

    A text of n units (see `unit_starts`) is cut twice at random into prefix,
    middle and suffix. `form` says how `output` orders them behind their marks
    (given for prefix, suffix and middle): "psm", "spm" with the suffix first, or
    "plain" for the text as it was. Cuts and form depend only on seed and id.

    Plain are the texts not drawn, empty and null ones (null counts as empty), and
    those that hold a mark, so every output can be turned back. Rows that repeat
    an id get that id's cuts; a null id draws as an empty one. No rows give no rows.
    """
    codes = tuple(mark.encode() for mark in marks)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, forms, before, inside, outputs = [], [], [], [], []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or b""
                starts = unit_starts(text)
                draws = np.frombuffer(hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16], ">u4").tolist()
                low, high = sorted(draw % (len(starts) + 1) for draw in draws[:2])
                form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
                if not text or draws[2] % 100 >= rearranged_percent or any(code in text for code in codes):
                    form = "plain"
                units.append(len(starts)), forms.append(form)
                if form == "plain":
                    before.append(None), inside.append(None), outputs.append(text)
                    continue
                first, second = np.append(starts, len(text))[[low, high]].tolist()
                before.append(len(text[:first].decode("utf-8", "replace")))
                inside.append(len(text[first:second].decode("utf-8", "replace")))
                outputs.append(bytes(rearranged(text, first, second, form, codes)))
            columns = [batch.column(0), pa.array(units, pa.int64()), pa.array(forms, pa.string())]
            columns += [pa.array(before, pa.int64()), pa.array(inside, pa.int64()), pa.array(outputs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
        F.col(text_col).cast("binary").alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    moved = rows.mapInArrow(of, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return moved.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restore_texts(moved: DataFrame, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """The rows of `fill_in_middle` with a column `restored`, rebuilt from output and form alone."""
    codes = tuple(mark.encode() for mark in marks)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output"), batch.column("form")
            texts = [bytes(restored(output.as_py(), form.as_py(), codes)) for output, form in zip(outputs, forms)]
            yield batch.append_column("restored", pa.array(texts, pa.binary()))

    rows = moved.withColumn("output", F.col("output").cast("binary"))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(of, ", ".join([*columns, "restored binary"])).withColumns(
        {name: F.col(name).cast("string") for name in ("output", "restored")}
    )
