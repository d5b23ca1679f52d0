"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both run a few joins and aggregates per round and cut lineage with reliable
checkpoints under the shared checkpoint folder, so a lost executor recomputes
at most one round. The driver only loops over rounds and reads one number per
convergence check; no vertex or edge passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.session import RoundStore, cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected graph; component is the
    smallest node of its connected component in the column's ordering.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond"): every round links nodes to the smallest
    node they know of, so a chain of n nodes needs about log n rounds. Rounds go
    on until the edges no longer change, which the method guarantees to happen;
    the edges then form stars around each component's smallest node.
    Isolated nodes must be given as self-edges (src == dst); edges with a null
    end are ignored.
    """
    store = RoundStore(edges.sparkSession, "components", keep=2)
    known = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    given = cut_lineage(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    stars = given.where(F.col("a") > F.col("b"))
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        either_way = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stars.join(_smallest(either_way, "b"), "b").select("a", F.col("smallest").alias("b"))
        small = large.join(_smallest(large, "a"), "a")
        stars = store.put(
            small.select(F.inline(F.array(
                F.struct(F.col("a"), F.col("smallest").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("smallest").alias("b")),
            ))).where(F.col("a") > F.col("b")).distinct()
        )
    roots = given.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return (
        stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(roots)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _smallest(pairs: DataFrame, name: str) -> DataFrame:
    """(`name`, smallest) of each first end in `pairs`: the least of it and its neighbours.

    Grouping also by a digest of the key changes no group, but it leaves the join
    that follows a shuffle of its own, whose large partitions (a node with very
    many edges) adaptive execution can then split.
    """
    return (
        pairs.groupBy(F.col("a").alias(name), F.xxhash64("a").alias("_digest"))
        .agg(F.min("b").alias("_least"))
        .select(name, F.least(name, "_least").alias("smallest"))
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-11,
    max_rounds: int = 400,
    rounds_per_store: int = 10,
) -> DataFrame:
    """(node, rank) of the weighted directed graph; ranks sum to 1.

    The ranks solve r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N),
    with W(u) the weight leaving u and D the rank held by nodes without
    out-edges. With uniform teleport and dangling mass spread uniformly, r is
    x / sum(x) for the solution x of the linear system
    x = (1-d)/N + d * P^T x (Langville and Meyer, "Deeper Inside PageRank"),
    whose Jacobi rounds need no global sum. Rounds are therefore chained lazily
    `rounds_per_store` at a time between stored tables, and one sum at the end
    normalises. The error shrinks by a factor d per round.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    p = cut_lineage(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p")))
    nodes = cut_lineage(
        e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = F.lit((1.0 - damping) / n)
    store = RoundStore(spark, "pagerank")
    x = store.put(nodes.select("node", F.lit(1.0 / n).alias("x")))
    done = 0
    while done < max_rounds:
        nxt = x
        for _ in range(min(rounds_per_store, max_rounds - done)):
            # contributions along edges plus a zero for every node, summed in
            # one aggregate (nodes without in-edges keep the teleport share)
            contrib = p.join(nxt.select(F.col("node").alias("u"), "x"), "u").select(
                F.col("v").alias("node"), (F.col("x") * F.col("p")).alias("s")
            )
            zeros = nodes.select("node", F.lit(0.0).alias("s"))
            nxt = (
                contrib.unionByName(zeros)
                .groupBy("node")
                .agg((teleport + F.lit(damping) * F.sum("s")).alias("x"))
            )
            done += 1
        nxt = store.put(nxt)
        diff = (
            nxt.join(x.select("node", F.col("x").alias("old")), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("old"))))
            .first()[0]
        )
        x = nxt
        if diff is not None and diff < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_rounds} rounds; raise max_rounds or tol")
    total = x.select(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
