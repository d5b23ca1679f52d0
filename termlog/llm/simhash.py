"""Near-duplicates by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import same_key_digest, split_words, stored
from termlog.operators.graph import connected_components

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are lower-cased in A-Z. Every occurrence of a shingle votes with its
    XXH64; a bit is set when more than half of the votes set it. A text of fewer
    words than a shingle has one shingle of all its words.
    """
    words = [w.translate(UPPER_TO_LOWER) for w in split_words(text)]
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    votes, total = np.zeros(64, np.int64), 0
    while some := list(islice(shingles, SHINGLES_AT_ONCE)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some, repeat(42)), np.uint64, len(some))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, print): each row's fingerprint as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def grow_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of distinct fingerprints, one tree per shard.

    Returns each item's root, the edges' keys (65 * parent + Hamming distance to
    the parent, sorted) and the child at the end of each edge. The first item of
    a group becomes its node; the others go to the child at their distance.
    """
    _, first, group = np.unique(shard, return_index=True, return_inverse=True)
    root = first[group]
    rest, node, keys, children = np.arange(len(prints)), root, [], []
    while True:
        below = rest != node
        rest, node = rest[below], node[below]
        if not len(rest):
            break
        key = node * 65 + np.bitwise_count(prints[rest] ^ prints[node])
        edge, first, group = np.unique(key, return_index=True, return_inverse=True)
        keys.append(edge)
        children.append(rest[first])
        node = rest[first][group]
    key, child = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (keys, children))
    order = np.argsort(key)
    return root, key[order], child[order]


def search_trees(
    prints: np.ndarray, key: np.ndarray, child: np.ndarray, root: np.ndarray, asking: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking item, tree item) within `radius` bits, each item asking the tree at its root.

    From a node at distance d only edges of d - radius to d + radius can lead to
    a match, by the triangle inequality.
    """
    one, node, found = asking, root, []
    while len(one):
        far = np.bitwise_count(prints[one] ^ prints[node]).astype(np.int64)
        near = far <= radius
        found.append((one[near], node[near]))
        low = np.searchsorted(key, node * 65 + np.maximum(far - radius, 0), "left")
        count = np.searchsorted(key, node * 65 + np.minimum(far + radius, 64), "right") - low
        start = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        one, node = np.repeat(one, count), child[start + np.arange(count.sum())]
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (asking, asking)


def linked_to(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each item the smallest item it is connected with by the pairs (a, b)."""
    label = np.arange(size)
    while True:
        new = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label, new)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def shard_links(shards: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links inside whole shards, as one star per connected group of a shard.

    A shard of a large band value holds two of its blocks: block `low` forms the
    tree and block `high` asks; where both are the same, all items do both.
    """
    prints = shards["print"].to_numpy().view(np.uint64)
    shard = shards.groupby(["band", "value", "low", "high"], sort=False).ngroup().to_numpy()
    in_tree = (shards["own"] == shards["low"]).to_numpy()
    asks = (shards["own"] == shards["high"]).to_numpy()
    tree = np.flatnonzero(in_tree)
    root, key, child = grow_trees(prints[tree], shard[tree])
    roots = np.full(shard.max() + 1, -1)
    roots[shard[tree]] = root
    asking = np.flatnonzero(asks & (roots[shard] >= 0))
    # tree items first, so that a tree's node numbers are item numbers
    items = np.concatenate([tree, asking])
    a, b = search_trees(prints[items], key, child, roots[shard[asking]], len(tree) + np.arange(len(asking)), radius)
    a, b = items[a], items[b]
    label = linked_to(len(prints), a, b)
    ends = np.flatnonzero(label != np.arange(len(prints)))
    name = shards["rep"].to_numpy()
    return pd.DataFrame({"src": name[ends], "dst": name[label[ends]]})


def similar_prints(prints: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints within `max_bits` of each other.

    `prints` has distinct fingerprints with a representative id. The 64 bits are
    cut into `max_bits` + 1 bands: two fingerprints in reach agree in at least one
    whole band, so each band value is a shard that is searched alone. A shard of
    more than `shard_size` fingerprints is dealt out in blocks, and each block's
    tree is sent to every other block of the shard.
    """
    bands = max_bits + 1
    edges = [64 * k // bands for k in range(bands + 1)]
    values = [
        F.struct(F.lit(k).alias("band"), F.shiftrightunsigned(F.shiftleft("print", 64 - b), 64 - b + a).alias("value"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    members = prints.select("print", "rep", F.inline(F.array(*values)))
    sizes = (
        members.groupBy("band", "value", same_key_digest("band", "value"))
        .agg(F.ceil(F.count("*") / shard_size).cast("int").alias("blocks"), F.count("*").alias("n"))
        .where("n > 1").drop("_digest", "n")
    )
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks")).cast("int")
    shards = (
        members.join(sizes, ["band", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "print", "rep")
    )
    shard_key = ["band", "value", "low", "high"]

    def links(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last shard of a batch may go on in the next
        for table in tables:
            table = table if held is None else pd.concat([held, table], ignore_index=True)
            last = (table[shard_key] == table[shard_key].iloc[-1]).all(axis=1)
            held = table[last]
            if not last.all():
                yield shard_links(table[~last].reset_index(drop=True), max_bits)
        if held is not None:
            yield shard_links(held.reset_index(drop=True), max_bits)

    kind = prints.schema["rep"].dataType.simpleString()
    return (
        shards.repartition(*shard_key).sortWithinPartitions(*shard_key)
        .mapInPandas(links, f"src {kind}, dst {kind}")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    shard_size: int = 512,
) -> DataFrame:
    """(id, fingerprint, component_id): near-duplicate groups of texts.

    Documents whose fingerprints differ in at most `max_bits` bits are linked,
    and groups are the connected components; component_id is the smallest id in
    the group. Texts without words, null ones included, have fingerprint zero and
    link like any other. Repeated rows are repeated in the result. A row with a
    null id joins its fingerprint's group but never names it; a group without any
    id has a null component_id. No rows give no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("rep")), "distinct-fingerprints")
    links = similar_prints(distinct.where(F.col("rep").isNotNull()), max_bits, shard_size)
    groups = connected_components(links)
    named = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "print", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
