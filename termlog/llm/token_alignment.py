"""How the tokens of two vocabularies correspond, counted over a whole corpus.

documents --tokenise both ways, cut where both end a token--> groups
groups of one token each with equal bytes --vector over the vocabulary--> counts
all other groups                          --shuffle by id pair----------> counts
counts --back to the documents--> sums over each document's links
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.bpe import ByteLevelBpe, tokenizer_file
from termlog.llm.common import stored

NONE = np.zeros(0, np.int64)


class TokenizerPair:
    """A byte-level vocabulary A and a piece vocabulary B, with the map of tokens equal in bytes."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.a = ByteLevelBpe(ranks_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.bytes_a = {i: token for token, i in self.a.ranks.items()}
        self.bytes_b = [self.piece_bytes(i) for i in range(len(self.b))]
        self.size_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_a[list(self.bytes_a)] = [len(token) for token in self.bytes_a.values()]
        self.size_b = np.array([len(token) for token in self.bytes_b])
        # of a byte's own token and a piece equal to it, the tokenizer writes the piece
        by_bytes = {self.bytes_b[i]: i for i in sorted(range(len(self.b)), key=lambda i: not self.b.is_byte(i))}
        self.equal = np.full(len(self.size_a), -1, np.int64)
        self.equal[list(self.bytes_a)] = [by_bytes.get(token, -1) for token in self.bytes_a.values()]
        ids = range(max(len(self.size_a), len(self.size_b)))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in ids]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both id sequences of a blank and the text; none if either doesn't spell it byte for byte."""
        whole = (" " + text).encode()
        a, b = self.a.encode(" " + text), self.b.encode(text)
        if not text or b"".join(map(self.bytes_a.get, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return NONE, NONE
        return np.array(a, np.int64), np.array(b, np.int64)


def totals(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(amounts[order], first) if len(first) else NONE


def links_within(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id pair (a * width + b) that shares a group, with how many token pairs it stands for.

    Ids repeated within a group are counted first, so a long run of one token takes one row.
    """
    span = max(a.max(initial=0), b.max(initial=0)) + 1
    key_a, times_a = totals(group_a * span + a, np.ones(len(a), np.int64))
    key_b, times_b = totals(group_b * span + b, np.ones(len(b), np.int64))
    from_b, to_b = (np.searchsorted(key_b // span, key_a // span, side) for side in ("left", "right"))
    partners = to_b - from_b
    left = np.repeat(np.arange(len(key_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - from_b, partners)
    return totals(key_a[left] % span * width + key_b[right] % span, times_a[left] * times_b[right])


def align(pair: TokenizerPair, text: str) -> dict:
    """The groups of one text: their number, links and digest, and each linked id pair with its links."""
    a, b = pair.encode(text)
    ends_a, ends_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)

    first_a, first_b = a[upto_a - in_a], b[upto_b - in_b]
    same = (in_a == 1) & (in_b == 1) & (pair.equal[first_a] == first_b)
    other_a, other_b = ~same[group_a], ~same[group_b]
    width = len(pair.size_b)
    pairs, links = links_within(group_a[other_a], a[other_a], group_b[other_b], b[other_b], width)
    met = pair.equal[pairs // width] == pairs % width
    same_ids, same_links = totals(
        np.concatenate([first_a[same], pairs[met] // width]),
        np.concatenate([np.ones(same.sum(), np.int64), links[met]]),
    )

    # each group's A ids, then its B ids; the mark behind an id tells what comes next
    line = np.empty(len(a) + len(b), np.int64)
    ids = len(pair.written) // 3
    line[np.arange(len(a)) + (upto_b - in_b)[group_a]] = a + ids * (np.diff(group_a, append=len(cuts)) > 0)
    line[np.arange(len(b)) + upto_a[group_b]] = b + 2 * ids * (np.diff(group_b, append=len(cuts)) > 0)
    groups = "".join(map(pair.written.__getitem__, line.tolist()))[:-1]
    return {
        "n_a": len(a), "n_b": len(b), "n_groups": len(cuts), "n_links": int(in_a @ in_b),
        "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        "same_ids": same_ids, "same_links": same_links, "pairs": pairs[~met], "pair_links": links[~met],
    }


FOUND = pa.schema([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("same_ids", pa.list_(pa.int64())), ("same_links", pa.list_(pa.int64())),
    ("pairs", pa.list_(pa.int64())), ("pair_links", pa.list_(pa.int64())),
])
FOUND_SQL = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same_ids array<long>, same_links array<long>, pairs array<long>, pair_links array<long>"
)


def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each id in a group of equal tokens, in one vector."""
    counts = NONE
    for batch in batches:
        more = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(counts))
        more[: len(counts)] += counts
        counts = more
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["a", "n"])


def align_tokenizers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    pieces_path: str | None = None,
    held_pairs: int = 1 << 19,
) -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A blank and the text are encoded by a byte-level BPE (A: merge ranks at
    `ranks_path`) and a piece model (B: `pieces_path`); by default both files are
    those in the folder TOKENIZER_DIR. Groups end where a token of A and one of B
    end together. Two tokens are linked if they share a group, and an id pair's
    count is the number of documents that link it. `count_sum` adds up the counts
    of a document's links; `n_best` counts the links that no other partner of
    their A id exceeds. `groups_sha256` digests all groups, "a1,a2|b1;a3|b2".

    Groups of one A and one B token with equal bytes, by far the most, are counted
    in a vector as long as the vocabulary. Other pairs are counted in a shuffle.
    Tasks hold the counts of pairs that make up over 1 in `held_pairs` of all
    entries, so never more than `held_pairs`; the rest are joined.

    Null and empty texts, and texts that either vocabulary cannot spell exactly,
    have no tokens: zeros and an empty digest. Repeated rows and rows with a null
    id are documents of their own. No rows give no rows.
    """
    spark = docs.sparkSession

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(
            ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"), pieces_path or tokenizer_file("piece_bpe_32k.model")
        )
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                found = pa.RecordBatch.from_pylist([align(pair, text.as_py() or "") for text in part.column(2)], FOUND)
                yield pa.RecordBatch.from_arrays(part.columns[:2] + found.columns, names=["row", "id", *FOUND.names])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    groups = stored(rows.mapInArrow(of, f"row long, id {kind}, {FOUND_SQL}"), "token-groups")

    same = groups.select("same_ids").mapInArrow(count_same, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    width = sentencepiece.SentencePieceProcessor(model_file=pieces_path or tokenizer_file("piece_bpe_32k.model")).vocab_size()
    others = groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    others = stored(others.withColumn("a", F.floor(F.col("pair") / width)), "token-pairs")
    # both tables have at most one row per id of A
    same = stored(same, "token-counts")
    best = same.unionByName(others.select("a", "n")).groupBy("a").agg(F.max("n").alias("best"))
    others = stored(others.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("best")).alias("top")), "token-pairs")

    limit = others.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] / held_pairs
    frequent = others.where(F.col("n") > limit).orderBy("pair").toArrow()
    known, known_n, known_top = (frequent[name].to_numpy() for name in ("pair", "n", "top"))
    vector = same.join(best, "a").orderBy("a").toArrow()
    size = int(vector["a"][-1].as_py()) + 1 if len(vector) else 0
    same_n, same_top = np.zeros(size, np.int64), np.zeros(size, bool)
    same_n[vector["a"].to_numpy()] = vector["n"].to_numpy()
    same_top[vector["a"].to_numpy()] = vector["n"].to_numpy() == vector["best"].to_numpy()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, tops, rest, rest_links = [], [], [], []
            for ids, links, pairs, pair_links in zip(*(batch.column(name) for name in FOUND.names[5:])):
                ids, links, pairs, pair_links = (c.values.to_numpy() for c in (ids, links, pairs, pair_links))
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                held = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at = at[held]
                sums.append(int(same_n[ids] @ links + known_n[at] @ pair_links[held]))
                tops.append(int(same_top[ids] @ links + known_top[at] @ pair_links[held]))
                rest.append(pairs[~held]), rest_links.append(pair_links[~held])
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (rest, rest_links)]
            columns = [*batch.columns[:7], pa.array(sums, pa.int64()), pa.array(tops, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:7], "count_sum", "n_best", "rest", "rest_links"])

    shape = f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    partly = stored(
        groups.mapInArrow(summed, f"{shape}, count_sum long, n_best long, rest array<long>, rest_links array<long>"), "token-sums"
    )
    seldom = (
        partly.select("row", F.explode(F.arrays_zip("rest", "rest_links")).alias("of"))
        .select("row", F.col("of.rest").alias("pair"), F.col("of.rest_links").alias("links"))
        .join(others.where(F.col("n") <= limit), "pair")
        .groupBy("row").agg(F.sum(F.col("n") * F.col("links")).alias("more"), F.sum(F.when(F.col("top"), F.col("links"))).alias("more_best"))
    )
    return partly.join(seldom, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
