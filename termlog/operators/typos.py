"""Typo candidates between clusters: pairs at edit distance one, and their
connected components.

Pairs are found without comparing all pairs of a type. Two distinct strings
are at Levenshtein distance exactly one when either one equals the other with
one character deleted (insertion/deletion), or both give the same string when
the character at the same position is deleted (substitution). Each string
emits digests of its deletion variants, and equi-joins on those digests give
the candidate pairs, which are then checked on the strings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.operators.graph import connected_components
from termlog.session import cut_lineage


def _cluster_id(value: str = "normalized"):
    """Compact id of a (type, value) cluster: two seeded 64-bit hashes."""
    return F.struct(
        F.xxhash64(F.lit(1), "type", value).alias("h1"), F.xxhash64(F.lit(2), "type", value).alias("h2")
    )


def _deletion_keys(df: DataFrame, value: str) -> DataFrame:
    """(type, id, pos, key) for every single-character deletion of `value`,
    where key digests the variant. Variants are built inside the task only to
    be hashed, so a value of length L sends L small rows, not L copies of itself."""
    n = F.length(value)
    keys = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(
            i.alias("pos"),
            F.xxhash64(
                F.concat(F.substring(F.col(value), F.lit(1), i - 1), F.substring(F.col(value), i + 1, n))
            ).alias("key"),
        ),
    )
    return df.select("type", "id", F.inline(keys))


def edit_distance_one_pairs(clusters: DataFrame, min_length: int = 5) -> DataFrame:
    """(type, a, b) with a < b, both at least `min_length` code points, at
    Levenshtein distance exactly one.

    Candidates meet on digests of deletion variants: the same digest at the
    same position (substitution), or a value's own digest against a deletion
    digest of a value one longer (insertion/deletion). Equal strings give equal
    digests, so no pair is missed; the candidates are then checked on the real
    strings, so a digest collision cannot add a false pair.
    """
    c = (
        clusters.where(F.length("normalized") >= min_length)
        .select("type", "normalized")
        .distinct()
        .withColumn("id", _cluster_id())
    )
    dels = _deletion_keys(c, "normalized")
    sub = (
        dels.alias("x")
        .join(dels.alias("y"), ["type", "pos", "key"])
        .where(F.col("x.id") != F.col("y.id"))
        .select("type", F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"))
    )
    whole = c.select("type", F.col("id").alias("id_short"), F.xxhash64("normalized").alias("key"))
    ins = (
        dels.join(whole, ["type", "key"])
        .where(F.col("id") != F.col("id_short"))
        .select("type", F.col("id").alias("id_a"), F.col("id_short").alias("id_b"))
    )
    cand = sub.unionByName(ins).distinct()
    names = c.select("type", "id", "normalized")
    pairs = (
        cand.join(names.select("type", F.col("id").alias("id_a"), F.col("normalized").alias("s1")), ["type", "id_a"])
        .join(names.select("type", F.col("id").alias("id_b"), F.col("normalized").alias("s2")), ["type", "id_b"])
        .where(F.levenshtein("s1", "s2") == 1)
        .select("type", F.least("s1", "s2").alias("a"), F.greatest("s1", "s2").alias("b"))
    )
    return pairs.distinct()


def typo_pairs(summary: DataFrame, min_length: int = 5) -> DataFrame:
    """Pairs with the records of both clusters."""
    pairs = edit_distance_one_pairs(summary, min_length)
    rec = summary.select("type", "normalized", "records")
    ra = rec.select("type", F.col("normalized").alias("a"), F.col("records").alias("records_a"))
    rb = rec.select("type", F.col("normalized").alias("b"), F.col("records").alias("records_b"))
    return pairs.join(ra, ["type", "a"]).join(rb, ["type", "b"]).select("type", "a", "b", "records_a", "records_b")


def typo_components(summary: DataFrame, min_length: int = 5) -> DataFrame:
    """Clusters chained by single edits, per type: component (smallest member),
    size and canonical member (most records, then smallest)."""
    # The pairs are stored before the iterative part, which keeps each round's
    # plan small for the optimizer.
    pairs = cut_lineage(edit_distance_one_pairs(summary, min_length))
    # Nodes are (type, value) structs: they order by type first, so a
    # component's smallest node is its smallest value and types never mix.
    edges = pairs.select(
        F.struct("type", F.col("a").alias("value")).alias("src"),
        F.struct("type", F.col("b").alias("value")).alias("dst"),
    )
    comp = connected_components(edges, "src", "dst")
    nodes = comp.select(
        F.col("node.type").alias("type"),
        F.col("node.value").alias("normalized"),
        F.col("component.value").alias("component"),
    )
    rec = summary.select("type", "normalized", "records")
    withrec = nodes.join(rec, ["type", "normalized"])
    agg = withrec.groupBy("type", "component").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct((-F.col("records")).alias("neg"), F.col("normalized").alias("n"))).alias("best"),
    )
    return withrec.join(agg, ["type", "component"]).select(
        "type", "normalized", "component", "size", F.col("best.n").alias("canonical")
    )
