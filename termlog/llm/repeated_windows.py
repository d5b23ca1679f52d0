"""Removal of word windows that an earlier document has too, by level-wise doubling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import covered, distinct, same_key_digest, sliding, split_words, stored, window_hashes, word_hashes


Hashing = Callable[[np.ndarray, int], np.ndarray]


def window_names(hashes: np.ndarray, length: int, window: int, hashing: Hashing = window_hashes) -> np.ndarray:
    """For each run of `window` words the least hash of the runs of `length` words in it.

    Equal windows have equal names at every length, and neighbouring windows mostly
    share one, so far fewer names than words have to be compared. At the full
    length the name is the window's own hash.
    """
    return sliding(np.minimum, hashing(hashes, length), window - length + 1)


def name_rows(ids: pa.Array, found: Iterator[tuple[int, np.ndarray]], at_once: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """(id, name) rows of the distinct names found for row numbers of `ids`, in batches of bounded size."""
    rows, names, held = [], [], 0

    def batch() -> pa.RecordBatch:
        of = pa.array(np.repeat(rows, [len(n) for n in names]), pa.int64())
        return pa.RecordBatch.from_arrays([ids.take(of), pa.array(np.concatenate(names).view(np.int64))], names=["id", "name"])

    for row, some in found:
        rows.append(row)
        names.append(distinct(some))
        held += len(names[-1])
        if held >= at_once:
            yield batch()
            rows, names, held = [], [], 0
    if rows:
        yield batch()


def shared_names(names: DataFrame, later_only: bool) -> DataFrame:
    """(id, names): each document's names that occur again; if `later_only`, those a smaller id has too."""
    groups = names.groupBy("name", same_key_digest("name"))
    if later_only:
        found = names.join(groups.agg(F.min("id").alias("first")), "name").where("first < id")
    else:
        found = names.join(groups.agg(F.count("*").alias("n")).where("n > 1").select("name"), "name", "left_semi")
    return found.groupBy("id").agg(F.collect_list("name").alias("names"))


def with_candidates(
    docs: DataFrame, id_col: str, text_col: str, pack: Callable[[str | None], bytes], items: Callable[[bytes], np.ndarray],
    window: int, length: int, hashing: Hashing = window_hashes, store_names: bool = False,
) -> DataFrame:
    """(id, packed, names, copy): each text with the names of its windows, by runs of `length` units, that occur again.

    `pack` gives a text's content, `items` one hash for each unit of it and `hashing`
    one for each run of units. `copy`
    marks texts whose whole content a smaller id has. Names are read twice, to count
    them and to pick the shared ones: `store_names` searches each text only once, for
    the disk that all names take.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def first_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def names(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
            for row, text in enumerate(texts):
                hashes = items(pack(text.as_py()))
                if len(hashes) >= window:
                    yield row, window_names(hashes, length, window, hashing)

        for batch in batches:
            yield from name_rows(batch.column(0), names(batch.column(1)))

    def of_content(name: str, made: Callable[[], Callable[[bytes], bytes]]):
        def column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            make = made()
            for batch in batches:
                values = pa.array((make(pack(text.as_py())) for text in batch.column(1)), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["id", name])

        return rows.mapInArrow(column, f"id {kind}, {name} binary")

    names = rows.where("id is not null").mapInArrow(first_names, f"id {kind}, name long")
    if store_names:
        names = stored(names, "names")
    known = stored(of_content("same", lambda: xxhash.xxh3_128_digest).where("id is not null"), "content-digests")
    firsts = known.groupBy("same", same_key_digest("same")).agg(F.min("id").alias("first"))
    copies = known.join(firsts, "same").where("first < id").select("id", F.lit(True).alias("copy")).distinct()
    table = of_content("packed", lambda: zstandard.ZstdCompressor(level=3).compress)
    table = table.join(shared_names(names, later_only=length == window), "id", "left")
    return stored(table.join(copies, "id", "left"), f"windows-of-{length}")


def mark_repeats(
    docs: DataFrame, id_col: str, text_col: str, pack: Callable[[str | None], bytes], items: Callable[[bytes], np.ndarray],
    window: int, first_length: int,
) -> DataFrame:
    """(id, packed, names, copy): each text with the names of its windows that a smaller id has too.

    Runs of `first_length` units that occur in two documents are candidates; windows
    around them are compared at twice that length, and so on up to the full window
    or until no candidate survives. Only texts with candidates are read again.
    Texts marked by `copy` need no names.
    """

    def next_names(length: int, following: int):
        def names(texts: pa.Array, shared: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
            for row, (packed, known) in enumerate(zip(texts, shared)):
                hashes = items(unpacked(packed.as_py()))
                alive = np.isin(window_names(hashes, length, window).view(np.int64), known.values.to_numpy())
                yield row, window_names(hashes, following, window)[alive]

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from name_rows(batch.column(0), names(batch.column(1), batch.column(2)))

        return of

    length, done = min(first_length, window), None
    table = with_candidates(docs, id_col, text_col, pack, items, window, length)
    kind = table.schema["id"].dataType.simpleString()
    while True:
        searched = F.col("names").isNotNull() & F.col("copy").isNull()
        settled = table.where(~searched).withColumn("names", F.lit(None).cast("array<bigint>"))
        done = settled if done is None else done.unionByName(settled)
        table = table.where(searched)
        if length == window or table.isEmpty():
            return done.unionByName(table).select("id", "packed", "names", "copy")
        following = min(2 * length, window)
        names = table.select("id", "packed", "names").mapInArrow(next_names(length, following), f"id {kind}, name long")
        length = following
        table = stored(table.drop("names").join(shared_names(names, later_only=length == window), "id", "left"), f"windows-of-{length}")


def repeated_units(hashes: np.ndarray, window: int, names: pa.Scalar, copy: pa.Scalar) -> np.ndarray:
    """Which units of a text lie in a window marked by `mark_repeats`."""
    if copy.is_valid or not names.is_valid:
        return np.full(len(hashes), copy.is_valid and len(hashes) >= window)
    own = window_names(hashes, window, window).view(np.int64)
    return covered(np.flatnonzero(np.isin(own, names.values.to_numpy())), window, len(hashes))


def unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def joined_words(text: str | None) -> bytes:
    return b" ".join(split_words(text))


def hashes_of_words(joined: bytes) -> np.ndarray:
    return word_hashes(joined.split())


def remove_repeated_windows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    first_length: int = 7,
) -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_text.

    A word goes when a window of `window` words around it also starts in a document
    with a smaller id; `mark_repeats` finds those windows level by level. Windows
    are judged on the input, not on what is left of it. `kept_text` has the
    remaining words joined by a space.

    A null text has no words. Rows with a null id neither lose words nor cause
    others to. Repeated rows are repeated and do not count against each other. No
    rows give no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for packed, names, copy in zip(*batch.columns[1:]):
                words = unpacked(packed.as_py()).split()
                gone = repeated_units(word_hashes(words), window, names, copy)
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, out in zip(words, gone.tolist()) if not out).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[id_col, "n_words", "n_removed", "kept_text"],
            )

    marked = mark_repeats(docs, id_col, text_col, joined_words, hashes_of_words, window, first_length)
    kind = marked.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string")
