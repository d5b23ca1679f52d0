"""Members' searches, read from HTTP requests, and what the term dictionary finds for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.functions.text import normalize_term
from termlog.operators.terms import cluster_summary

#: An encoded byte, text between percent signs, or a percent sign that encodes nothing.
URL_PIECES = r"%[0-9A-Fa-f]{2}|[^%]+|%"


def decode_parameter(value: Column) -> Column:
    """A URL parameter's text: '+' is a space and '%' with two hex digits a byte.

    Any other '%' stays. Null when the bytes are not valid UTF-8.
    """
    pieces = F.regexp_extract_all(value, F.lit(URL_PIECES), F.lit(0))
    as_hex = F.transform(
        pieces,
        lambda p: F.when(p.startswith("%") & (F.length(p) == 3), F.substring(p, 2, 2)).otherwise(F.hex(F.translate(p, "+", " "))),
    )
    return F.try_validate_utf8(F.unhex(F.array_join(as_hex, "")).cast("string"))


def query_parameter(query: Column, name: str) -> Column:
    """The decoded value of the first parameter called exactly `name`; null when there is none."""
    pieces = F.split(F.regexp_replace(query, r"^\?", ""), "&", -1)
    named = F.get(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == name), 0)
    return decode_parameter(F.substring(named, len(name) + 2, 1 << 30))


def search_findability(http: DataFrame, counts: DataFrame, parameter: str = "q") -> DataFrame:
    """What each searched text finds: the records spelt exactly so, and all records of its cluster.

    `counts` are the spellings' records (`variant_counts`). One row per text and type with such a
    cluster; a text without any, or whose cluster key is empty, gives one row with null type.
    """
    searches = (
        http.select(query_parameter(F.col("query"), parameter).alias("text")).where(F.col("text").isNotNull())
        .groupBy("text").agg(F.count(F.lit(1)).alias("searches"))
        .withColumn("normalized", F.nullif(normalize_term("text"), F.lit("")))
    )
    clusters = cluster_summary(counts).select("type", "normalized", "preferred", F.col("records").alias("found"))
    spelt = counts.select("type", F.col("term").alias("text"), F.col("records").alias("exact"))
    found = searches.join(clusters, "normalized", "left").join(spelt, ["type", "text"], "left")
    return found.select(
        "text", "type", "searches",
        F.coalesce("exact", F.lit(0)).cast("long").alias("exact_records"),
        F.coalesce("found", F.lit(0)).cast("long").alias("found_records"),
        "preferred",
    )
