"""Learning which words of log messages vary, from the messages themselves.

Messages of one kind differ in few places. A word counts as variable when many messages
are equal but for it. So no list of patterns is needed for names, states or places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.session import cut_lineage

WILDCARD = "<*>"


def _digest(words: Column, without: Column) -> Column:
    """A hash of the words and their places, leaving out the places in `without`."""
    hashes = F.transform(words, lambda word, at: F.when(F.array_contains(without, at), 0).otherwise(F.xxhash64(at, word)))
    return F.reduce(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _wildcards(words: Column) -> Column:
    """The places that hold a wildcard."""
    places = F.transform(words, lambda word, at: F.when(word == WILDCARD, at))
    return F.array_compact(places)


def _with_new_wildcards(known: DataFrame, min_words: int) -> DataFrame:
    """`known` (pattern, words) with a wildcard wherever `min_words` patterns are equal but for that word."""
    distinct = known.select("words").distinct().select(
        F.xxhash64("words").alias("id"), F.size("words").alias("size"), _digest(F.col("words"), F.array(F.lit(-1))).alias("all"),
        F.size(F.filter("words", lambda word: ~word.contains(WILDCARD))).alias("fixed"), F.posexplode("words").alias("at", "word"),
    )
    # the digest is an exclusive or, so applying a word's own hash again takes the word out
    slots = distinct.select(
        "id", "size", "at", F.col("all").bitwiseXOR(F.xxhash64("at", "word")).alias("rest"),
        (F.col("fixed") - (~F.col("word").contains(WILDCARD)).cast("int")).alias("fixed"),
    ).where("fixed > 0")
    group = ["size", "at", "rest"]
    variable = slots.groupBy(*group).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") >= min_words)
    places = slots.join(variable, group, "left_semi").groupBy("id").agg(F.collect_set("at").alias("places"))
    found = known.withColumn("id", F.xxhash64("words")).join(places, "id", "left")
    replaced = F.transform("words", lambda word, at: F.when(F.array_contains("places", at), WILDCARD).otherwise(word))
    return found.select("pattern", F.when(F.col("places").isNull(), F.col("words")).otherwise(replaced).alias("words"))


def learned_templates(patterns: DataFrame, min_words: int = 10) -> DataFrame:
    """(pattern, template) for distinct texts `pattern`, whose words are separated by single spaces.

    Rounds go on until no further word turns out to vary; each needs at least one fixed word
    elsewhere in the pattern. At last, patterns too rare to show what varies in them take the
    learned template that fits them, the one with the fewest wildcards (ties: the smallest).
    """
    known = cut_lineage(patterns.select("pattern", F.split("pattern", " ", -1).alias("words")))
    wildcards = F.sum(F.size(_wildcards(F.col("words"))))
    count = known.agg(wildcards).first()[0]
    while True:
        known = cut_lineage(_with_new_wildcards(known, min_words))
        before, count = count, known.agg(wildcards).first()[0]
        if count == before:
            break

    text = F.array_join("words", " ")
    learned = known.where(text != F.col("pattern")).select("words").distinct().select(
        F.size("words").alias("size"), _wildcards(F.col("words")).alias("places"), text.alias("template"), "words"
    ).withColumn("rest", _digest(F.col("words"), F.col("places"))).drop("words")
    masks = learned.select("size", "places").distinct()
    fitting = (
        known.withColumn("size", F.size("words")).join(masks, "size")
        .select("pattern", "size", "places", _digest(F.col("words"), F.col("places")).alias("rest"))
        .join(learned, ["size", "places", "rest"])
        .groupBy("pattern").agg(F.min(F.struct(F.size("places").alias("wildcards"), "template")).alias("best"))
    )
    return known.join(fitting, "pattern", "left").select(
        "pattern", F.when(text != F.col("pattern"), text).otherwise(F.coalesce("best.template", text)).alias("template")
    )
