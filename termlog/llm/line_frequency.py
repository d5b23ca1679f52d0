"""Quality rules: basic text counts, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import covered, split_words, stored, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
REPEAT_WORDS = 8
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
COUNT_NAMES = [c.split()[0] for c in COUNTS.split(", ")]


def line_key(line: str) -> int | None:
    """A key of the line lower-cased and with each run of blanks as one space; None for a blank line."""
    words = split_words(line.lower())
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def text_lines(text: str | None) -> tuple[int, list[int]]:
    """A key of the text's lines in order, and the key of each distinct line."""
    keys = [key for key in map(line_key, (text or "").split("\n")) if key is not None]
    return xxhash.xxh64_intdigest(np.array(keys, np.int64).tobytes()) - (1 << 63), list(dict.fromkeys(keys))


def text_counts(text: str | None) -> list[int]:
    """The counts of COUNTS; `n_dup_lines` counts lines equal to an earlier one as they are."""
    words = split_words(text)
    solid = b"".join(words)
    hashes = word_hashes(words)
    runs = window_hashes(hashes, REPEAT_WORDS) if len(words) > REPEAT_WORDS else hashes[:0]
    _, group, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = covered(np.flatnonzero(times[group] > 1), REPEAT_WORDS, len(words)) if len(runs) else runs
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return [
        len(words), len(solid.translate(None, CONTINUATION)), len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), int(repeated.sum()),
    ]


def without_lines(text: str | None, frequent: list[int] | None) -> tuple[str | None, int]:
    """The text without the lines of these keys, and how many words these lines had."""
    if not text or not frequent:
        return text, 0
    gone, left, words = set(frequent), [], 0
    for line in text.split("\n"):
        if line_key(line) in gone:
            words += len(split_words(line))
        else:
            left.append(line)
    return "\n".join(left), words


def line_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = 10,
    max_share: float = 0.02,
    max_documents: int = 1000,
    min_words: int = 20,
    max_repeated: float = 0.3,
    min_left: float = 0.2,
) -> DataFrame:
    """Per document its counts, base_failed, kept, n_frequent_words and kept_text.

    A document fails the base rules with fewer than `min_words` words or more than
    `max_repeated` of its words in repeated eight-word windows. A line is frequent
    on a host when more than `min_documents` and more than `max_share` of the
    host's different texts have it, or more than `max_documents` however large the
    host is; such lines are menus and notices, not content.
    A document is depleted, and rejected, when less than `min_left` of its words
    remains without frequent lines; `kept_text` is every document's text without
    them. Texts with the same lines count once, so
    copying a document does not make its lines frequent.

    A null text has no words and stays null. A null host is a host of its own. Repeated rows are
    repeated in the result. No rows give no rows.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_lines(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["host_key", "text_key", "lines"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(2)]
            counts = [text_counts(text) for text in texts]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(COUNT_NAMES))]
            keys = pa.array([text_lines(text)[0] for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns, keys], names=["id", "host_key", "text", *COUNT_NAMES, "text_key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [without_lines(text.as_py(), lines.as_py()) for text, lines in zip(batch["text"], batch["frequent"])]
            columns = [pa.array([r[0] for r in left], pa.string()), pa.array([r[1] for r in left], pa.int64())]
            same = [batch[name] for name in ("id", *COUNT_NAMES)]
            yield pa.RecordBatch.from_arrays([*same, *columns], names=["id", *COUNT_NAMES, "kept_text", "n_frequent_words"])

    # hosts only matter as groups
    host_key = F.xxhash64(F.col(host_col), F.col(host_col).isNull()).alias("host_key")
    rows = docs.select(F.col(id_col).alias("id"), host_key, F.col(text_col).alias("text"))
    id_kind = rows.schema["id"].dataType.simpleString()
    # one key per text and host, the same for texts with the same lines
    texts = rows.select("host_key", "text").mapInArrow(keyed, "host_key long, text_key long, lines array<long>")
    texts = stored(texts.dropDuplicates(["host_key", "text_key"]), "text-lines")
    lines = texts.select("host_key", "text_key", F.explode("lines").alias("line"))
    hosts = texts.groupBy("host_key").agg(F.count("*").alias("texts"))
    over = (F.col("documents") > max_documents) | (F.col("documents") > min_documents) & (F.col("documents") > max_share * F.col("texts"))
    frequent = (
        lines.groupBy("host_key", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > min(min_documents, max_documents))
        .join(hosts, "host_key").where(over).select("host_key", "line")
    )
    removed = (
        lines.join(stored(frequent, "frequent-lines"), ["host_key", "line"])
        .groupBy("host_key", "text_key").agg(F.collect_list("line").alias("frequent"))
    )
    counts = rows.mapInArrow(counted, f"id {id_kind}, host_key long, text string, {COUNTS}, text_key long")
    # texts stream past a hash table of line keys instead of being sorted
    removed = stored(removed, "removed-lines").hint("shuffle_hash")
    table = counts.join(removed, ["host_key", "text_key"], "left").select("id", "text", *COUNT_NAMES, "frequent")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_words")
    return (
        table.mapInArrow(cut, f"id {id_kind}, {COUNTS}, kept_text string, n_frequent_words long")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
        .select(F.col("id").alias(id_col), *COUNT_NAMES, "base_failed", "kept", "n_frequent_words", "kept_text")
    )
