"""Removal of byte strings that occur earlier in the corpus.

A document's strings are compared in stretches: neighbouring strings that share
their least run of a few bytes. Copied passages consist of equal stretches but for
their two ends, so single strings are compared only there, and of these only the
ones that share a longer run with another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import covered, rolling_hashes, same_key_digest, stored, turns
from termlog.llm.repeated_windows import name_rows, shared_names, unpacked, window_names, with_candidates

BYTE_HASHES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def content(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def hashes_of_bytes(text: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text, np.uint8)]


def among(values: np.ndarray, known: pa.Scalar) -> np.ndarray:
    """Which hashes are in a list column's value; none if that is null or empty."""
    if not known.is_valid or not len(known.values):
        return np.zeros(len(values), bool)
    return pc.is_in(pa.array(values.view(np.int64)), value_set=known.values).to_numpy(zero_copy_only=False)


def duplicated(values: np.ndarray) -> np.ndarray:
    """Which values have occurred before; texts mostly repeat nothing, which a sort shows at once."""
    ordered = np.sort(values)
    if (ordered[1:] == ordered[:-1]).any():
        return pd.Series(values).duplicated().to_numpy()
    return np.zeros(len(values), bool)


def stretches(names: np.ndarray, strings: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings with one name: (first strings, sizes in strings, digests).

    `strings` has the hash of each string of `window` bytes. At most `window` of them
    make a stretch, so its first and last string together hold all its bytes.
    """
    first = turns(names)
    sizes = np.append(first[1:], len(names)) - first
    if sizes.max(initial=0) > window:
        parts = -(-sizes // window)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + window * within
        sizes = np.append(first[1:], len(names)) - first
    ends = strings[first + sizes - 1]
    digests = strings[first] * np.uint64(0x9E3779B97F4A7C15) + (ends ^ (ends >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return first, sizes, digests + sizes.astype(np.uint64)


def strings_of(places: pa.Scalar) -> np.ndarray:
    """The numbers of all strings in a list of stretches, given by first string and size."""
    if not places.is_valid or not len(places.values):
        return np.zeros(0, np.int64)
    first, sizes = (places.values.field(k).to_numpy() for k in ("first", "size"))
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 100,
    run: int = 32,
    long_run: int = 84,
) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept.

    A byte of the UTF-8 text goes when a string of `window` bytes around it also
    starts earlier: in a document with a smaller id, or before it in the same one.
    Strings may overlap, never cross documents, and are judged on the input.
    `n_spans` counts the removed runs; `kept` has the remaining bytes. Candidates
    are strings whose least run of `run` bytes occurs in two documents; those left
    over after whole stretches were compared must also share their least run of
    `long_run` bytes.

    A null text is empty. Rows with a null id lose only what they repeat of
    themselves and cause no others to lose anything. Repeated rows are repeated and
    do not count against each other. No rows give no rows.
    """
    run, long_run = min(run, window), min(long_run, window)

    def shared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for packed, known in zip(*batch.columns[2:]):
                hashes = hashes_of_bytes(unpacked(packed.as_py()))
                names = window_names(hashes, run, window, rolling_hashes)
                first, sizes, digests = stretches(names, rolling_hashes(hashes, window), window)
                names = names[first]
                shared = among(names, known)
                found.append((names[shared].view(np.int64), digests[shared].view(np.int64), first[shared], sizes[shared]))
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(names) for names, *_ in found]))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *columns], names=["id", "text", "name", "stretch", "first", "size"]
                )

    def open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of open stretches: their least long runs or, once these are compared, the strings that share one."""

        def of(texts: pa.Array, open_ones: pa.Array, shared_runs: pa.Array | None) -> Iterator[tuple[int, np.ndarray]]:
            for i, (packed, places) in enumerate(zip(texts, open_ones)):
                hashes = hashes_of_bytes(unpacked(packed.as_py()))
                still_open = strings_of(places)
                runs = window_names(hashes, long_run, window, rolling_hashes)[still_open]
                yield i, runs if shared_runs is None else rolling_hashes(hashes, window)[still_open[among(runs, shared_runs[i])]]

        for batch in batches:
            shared_runs = batch.column(3) if batch.num_columns > 3 else None
            yield from name_rows(batch.column(0), of(batch.column(1), batch.column(2), shared_runs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, spans, kept = [], [], [], []
            for packed, copy, gone_stretches, gone_strings in zip(*batch.columns[1:]):
                text = unpacked(packed.as_py())
                gone = np.full(len(text), copy.is_valid and len(text) >= window)
                if len(text) >= window and not copy.is_valid:
                    strings = rolling_hashes(hashes_of_bytes(text), window)
                    again = duplicated(strings) | among(strings, gone_strings)
                    again[strings_of(gone_stretches)] = True
                    if again.any():
                        gone = covered(np.flatnonzero(again), window, len(text))
                total.append(len(text))
                removed.append(int(np.count_nonzero(gone)))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()) if removed[-1] else 0)
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            columns = [pa.array(c, pa.int64()) for c in (total, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"]
            )

    table = with_candidates(docs, id_col, text_col, content, hashes_of_bytes, window, run, rolling_hashes, store_names=True)
    kind = table.schema["id"].dataType.simpleString()
    # Rows may share an id, but a place holds for one text only: `text` tells them apart.
    texts = table.withColumn("text", F.xxhash64("packed"))
    searched = texts.where("names is not null and copy is null").select("id", "text", "packed", "names")
    columns = f"id {kind}, text long, name long, stretch long, first long, size long"
    found = stored(searched.mapInArrow(shared_stretches, columns), "stretches")
    firsts = found.groupBy("stretch", same_key_digest("stretch")).agg(F.min("id").alias("first_id")).drop("_digest")
    # A stretch that no smaller id has can still share strings with others of its name.
    several = found.groupBy("name", same_key_digest("name")).agg((F.min("stretch") < F.max("stretch")).alias("several")).where("several")
    judged = found.join(firsts, "stretch").join(several.select("name", "several"), "name", "left")
    place = F.struct("first", "size")
    lists = judged.groupBy("id", "text").agg(
        F.collect_list(F.when(F.col("first_id") < F.col("id"), place)).alias("gone"),
        F.collect_list(F.when((F.col("first_id") == F.col("id")) & F.col("several"), place)).alias("open"),
    )
    # Only ids, places and hashes are stored from here on; each step joins them to the one stored copy of the texts.
    lists = stored(lists, "judged-stretches")
    texts = texts.drop("names")
    names = f"id {kind}, name long"
    undecided = lists.where("size(open) > 0").select("id", "text", "open")
    runs = stored(texts.where("copy is null").join(undecided, ["id", "text"]).select("id", "packed", "open").mapInArrow(open_strings, names), "long-runs")
    undecided = stored(undecided.join(shared_names(runs, later_only=False), "id"), "shared-long-runs")
    strings = texts.where("copy is null").join(undecided, ["id", "text"]).select("id", "packed", "open", "names").mapInArrow(open_strings, names)
    repeated = shared_names(stored(strings, "open-strings"), later_only=True)
    marks = stored(lists.select("id", "text", "gone").join(repeated, "id", "left"), "repeated-strings")
    return texts.join(marks, ["id", "text"], "left").select("id", "packed", "copy", "gone", "names").mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
