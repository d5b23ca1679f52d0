"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.session import scratch_dir

#: A word is a run of characters other than space, tab, newline, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

#: Spark's setting to remove shuffle files at the end of a query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Later steps then read one fixed set of rows whatever executor is lost, and
    Spark plans them with the table's true size. Nothing reads the write's shuffle
    files again, so Spark removes them when it ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def same_key_digest(*keys: str) -> Column:
    """A further grouping column that changes no group.

    After `groupBy(key, same_key_digest(key))` a join on `key` gets a shuffle of
    its own on both sides, so adaptive execution can split a hot key's rows. One
    bit is enough, and costs next to nothing to shuffle.
    """
    return (F.xxhash64(*keys) < 0).alias("_digest")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: `bytes.split` parts at just the blanks above."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive items, given the items' hashes.

    Runs double in length while they fit; the last step joins two that overlap.
    """
    length = 1
    while length < size and len(hashes):
        step = min(length, size - length)
        left, right = hashes[:-step], hashes[step:]
        joined = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
        hashes ^= hashes >> np.uint64(32)
        length += step
    return hashes


#: Powers of an odd number modulo 2^64 and their inverses, for pieces of this many items.
PIECE = 1 << 14
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (
    np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(2 * PIECE, step, np.uint64)]))
    for step in (BASE, pow(BASE, -1, 1 << 64))
)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive items, like `window_hashes`, at the same cost for every size.

    A run's hash is a polynomial of its items: the difference of two running sums,
    shifted to where the run begins. Long inputs are taken in overlapping pieces.
    """
    if size > PIECE:
        return window_hashes(hashes, size)
    found = [np.zeros(0, np.uint64)]
    for at in range(0, max(len(hashes) - size + 1, 0), PIECE):
        items = hashes[at : at + PIECE + size - 1]
        sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * POWERS[: len(items)], out=sums[1:])
        runs = (sums[size:] - sums[:-size]) * INVERSES[: len(items) - size + 1]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xC2B2AE3D27D4EB4F)
        runs ^= runs >> np.uint64(29)
        found.append(runs)
    return found[1] if len(found) == 2 else np.concatenate(found)


def turns(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first place always counts."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1])))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order, found fast where equal ones are mostly neighbours."""
    ordered = np.sort(values[turns(values)])
    return ordered[turns(ordered)]


def sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of each run of `size` consecutive values."""
    length = 1
    while length < size and len(values):
        step = min(length, size - length)
        values = best(values[:-step], values[step:])
        length += step
    return values


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` places lie in a run of `size` that begins at one of `starts`."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0
