"""Temperature mixing of sources, in DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlog.llm.common import WORD, stored

#: Exponents tried in one pass over the sources: four halvings of the bracket.
STEPS = 16


def mixing_exponent(totals: DataFrame, min_evenness: float, max_passes: float) -> float:
    """The exponent a in weight ~ share ** a, between 0 (even) and 1 (as they are).

    Lowering a evens the weights out, so the entropy rises and small sources are
    read more often. The result is the largest exponent whose entropy reaches
    `min_evenness` of the possible maximum, unless the smallest source would then
    be read more than `max_passes` times per pass over the largest; then it is the
    smallest exponent that keeps to this limit.
    """
    sources, least, most = totals.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if sources < 2 or least == most:
        return 1.0

    def even_enough(exponents: list[float]) -> list[bool]:
        power = [F.pow("share", F.lit(a)) for a in exponents]
        row = totals.agg(*map(F.sum, power), *(F.sum(p * F.ln("share")) for p in power)).first()
        halves = zip(exponents, row[: len(exponents)], row[len(exponents) :])
        return [math.log(z) - a * s / z >= min_evenness * math.log(sources) for a, z, s in halves]

    low, high = 0.0, 1.0
    if even_enough([1.0])[0]:
        low = 1.0
    while high - low > 1e-6:
        inner = [low + (high - low) * k / STEPS for k in range(1, STEPS)]
        passed = sum(even_enough(inner))  # true up to the wanted exponent, false beyond
        low, high = ([low, *inner][passed], [*inner, high][passed])
    within_limit = 1 - math.log(max_passes) / math.log(most / least)
    return min(1.0, max(low, within_limit))


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_evenness: float = 0.9,
    max_passes: float = 4.0,
    budget: int | None = None,
    blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """The rows of `docs`, each as often as its source's weight asks for.

    Weights come from the sources' words (see `mixing_exponent`). `budget` is the
    number of words to draw in total; by default it is just large enough for the
    largest source to be read once whole, so that no document is left out. Each
    source is dealt by a hash of the id into `blocks` blocks. A pass over a source
    reads its blocks in an order of their own; the last pass ends with the block
    that fills the source's share of the budget.

    Adds `mix_pass` (from 0), `mix_position` (0 to 1: reading in this order keeps
    the mix near its weights throughout) and `mix_weight`; columns of these names
    in `docs` are replaced. A null source is a source of its own. Sources without
    any word have no weight and are read once. Repeated rows are repeated, and
    all of them are drawn together. No rows give no rows.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks))
    sizes = stored(
        docs.select(F.col(source_col).alias("source"), block.alias("block"), words.alias("words"))
        .groupBy("source", "block").agg(F.sum("words").alias("words")),
        "block-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("words").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    shares = stored(totals.where("total > 0").withColumn("share", F.col("total") / F.lit(float(everything or 1))), "shares")
    exponent = mixing_exponent(shares, min_evenness, max_passes)
    norm, largest = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max(F.pow("share", F.lit(1 - exponent)))).first()
    passes = F.pow("share", F.lit(exponent - 1)) * F.lit(largest or 1.0)
    if budget is not None and everything:
        passes = F.pow("share", F.lit(exponent - 1)) / F.lit(norm) * F.lit(budget / everything)
    # a source read a whole number of times must not lose a block to rounding
    passes = F.round(passes, 9)
    quota = shares.select(
        F.col("source").alias("of"), (F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).alias("weight"),
        passes.alias("passes"), F.floor(passes).cast("int").alias("whole"),
        ((passes - F.floor(passes)) * F.col("total")).alias("rest"),
    )
    # the last, partial pass: blocks in that pass's order until the rest is full
    last = sizes.join(quota, sizes["source"].eqNullSafe(quota["of"])).withColumn("order", block_order("source", "whole", "block", seed))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1))
    reached = (
        last.where("rest > 0").withColumn("before", F.coalesce(before, F.lit(0))).where("before < rest")
        .groupBy("source").agg(F.max("order").alias("until"))
        .select(F.col("source").alias("ended"), "until")
    )
    plan = stored(
        quota.join(reached, quota["of"].eqNullSafe(reached["ended"]), "left").select(
            "of", F.struct("weight", "passes", "whole", "until").alias("_plan")
        ),
        "mixing-plan",
    )
    planned = docs.withColumn("_block", block).join(plan, docs[source_col].eqNullSafe(plan["of"]), "left").drop("of")
    in_last = F.col("_plan.until").isNotNull() & (
        block_order(source_col, "_plan.whole", "_block", seed) <= F.col("_plan.until")
    )
    times = F.when(F.col("_plan").isNull(), 1).otherwise(F.col("_plan.whole") + in_last.cast("int"))
    drawn = planned.withColumn("_times", times).where("_times > 0").withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))
    )
    position = (F.col("mix_pass") + block_order(source_col, "mix_pass", "_block", seed)) / F.greatest(
        F.coalesce("_plan.passes", F.lit(1.0)), F.lit(1e-9)
    )
    return drawn.withColumns(
        {"mix_position": F.least(position, F.lit(1.0)), "mix_weight": F.coalesce("_plan.weight", F.lit(0.0))}
    ).drop("_block", "_plan", "_times")


def block_order(source: str, turn: str, block: str, seed: int):
    """Where a block comes in a source's pass, from 0 to 1."""
    digest = F.xxhash64(F.col(source), F.col(turn).cast("int"), F.col(block).cast("long"), F.lit(seed))
    return F.shiftrightunsigned(digest, 11) / F.lit(float(1 << 53))
