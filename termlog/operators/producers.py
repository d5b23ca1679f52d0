"""Health reports over the cell store: versions, salts, producers, lateness.

All are aggregates keyed by small dimensions (producer, salt, host, day) and
computed with partial aggregation, so a dominating host or producer is
pre-combined in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.functions.keys import decode_row_key
from termlog.functions.times import utc_date
from termlog.sources.cells import LOG_FAMILY, dedupe_cells


def cell_version_history(cells: DataFrame) -> DataFrame:
    """Cells with two or more distinct versions: count, first and last write,
    and whether the last value differs from the first."""
    versions = dedupe_cells(cells)
    agg = versions.groupBy("rowkey", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("cell_ts").alias("first_ts"),
        F.max("cell_ts").alias("last_ts"),
        # digests stand in for the values, so the shuffle carries 32 bytes per version
        F.min_by(F.sha2("value", 256), "cell_ts").alias("first_value"),
        F.max_by(F.sha2("value", 256), "cell_ts").alias("last_value"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "rowkey",
        "family",
        "qualifier",
        "versions",
        "first_ts",
        "last_ts",
        (F.col("first_value") != F.col("last_value")).alias("changed"),
    )


def decoded_keys(cells: DataFrame) -> DataFrame:
    """Distinct valid row keys with their decoded pieces."""
    keys = cells.select("rowkey").distinct()
    return (
        keys.withColumn("k", decode_row_key("rowkey"))
        .where(F.col("k.valid"))
        .select(
            "rowkey",
            F.col("k.salt").alias("salt"),
            F.concat_ws("-", "k.pool", "k.source").alias("prefix"),
            F.col("k.key_ms").alias("key_ms"),
            F.col("k.host").alias("host"),
        )
    )


def salt_distribution(cells: DataFrame) -> DataFrame:
    """Distinct keys per producer and salt, with the share of the producer's keys."""
    per = decoded_keys(cells).groupBy("prefix", "salt").agg(F.count(F.lit(1)).alias("keys"))
    totals = per.groupBy("prefix").agg(F.sum("keys").alias("total"))
    return per.join(totals, "prefix").select(
        "prefix",
        "salt",
        "keys",
        (F.col("keys") / F.col("total")).alias("share"),
        F.col("salt").between(0, 9).alias("readable"),
    )


def producer_coverage(cells: DataFrame, registry: DataFrame) -> DataFrame:
    """Producers seen in the store against the registry: ok, silent or unregistered."""
    seen = decoded_keys(cells).groupBy("prefix").agg(
        F.count(F.lit(1)).alias("keys"),
        F.min("key_ms").alias("first_ms"),
        F.max("key_ms").alias("last_ms"),
    )
    reg = registry.select("prefix", "active").withColumn("registered", F.lit(True))
    j = seen.join(reg, "prefix", "full_outer")
    registered = F.coalesce(F.col("registered"), F.lit(False))
    return j.select(
        "prefix",
        registered.alias("registered"),
        "active",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        "first_ms",
        "last_ms",
        F.when(registered & F.col("keys").isNotNull(), "ok")
        .when(registered, "silent")
        .otherwise("unregistered")
        .alias("status"),
    )


def valid_log_family_versions(cells: DataFrame) -> DataFrame:
    """Distinct cell versions of the log family whose key decodes, with key pieces."""
    k = decode_row_key("rowkey")
    return (
        dedupe_cells(cells.where(F.col("family") == LOG_FAMILY))
        .withColumn("k", k)
        .where(F.col("k.valid"))
        .select(
            "rowkey",
            "qualifier",
            "cell_ts",
            F.concat_ws("-", "k.pool", "k.source").alias("prefix"),
            F.col("k.host").alias("host"),
            F.col("k.key_ms").alias("key_ms"),
        )
    )


def late_cell_report(cells: DataFrame) -> DataFrame:
    """Write delay of log cells per producer and UTC key day."""
    v = valid_log_family_versions(cells).withColumn("delay", F.col("cell_ts") - F.col("key_ms"))
    return v.groupBy("prefix", utc_date("key_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
        F.count(F.when(F.col("delay") > 60_000, 1)).alias("late_1m"),
        F.count(F.when(F.col("delay") > 3_600_000, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay") > 86_400_000, 1)).alias("late_1d"),
        F.max("delay").alias("max_delay"),
    )


def host_activity_daily(cells: DataFrame) -> DataFrame:
    """Log cells per host and UTC key day with the host's share of that day."""
    v = valid_log_family_versions(cells)
    per = v.groupBy("host", utc_date("key_ms").alias("day")).agg(F.count(F.lit(1)).alias("cells"))
    totals = per.groupBy("day").agg(F.sum("cells").alias("total"))
    return per.join(totals, "day").select(
        "host", "day", "cells", (F.col("cells") / F.col("total")).alias("share")
    )


def retried_event_duplicates(events: DataFrame) -> DataFrame:
    """Events sent more than once under new row ids, one row per group of copies.

    Copies agree on producer, key time, host, qualifier and payload text. The
    kept copy has the earliest newest-version write (then the smallest key).
    Payloads are compared by their SHA-256 digest, so the shuffle moves 32
    bytes per event instead of the payload text.
    """
    k = decode_row_key("rowkey")
    e = events.withColumn("k", k).where(F.col("k.valid")).withColumn("digest", F.sha2(F.col("payload"), 256))
    grouped = e.groupBy("k.pool", "k.source", "k.key_ms", "k.host", "qualifier", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("cell_ts", "rowkey")).alias("keep"),
        F.sort_array(F.collect_list("rowkey")).alias("all_keys"),
    )
    dup = grouped.where(F.col("copies") >= 2)
    return dup.select(
        F.col("keep.rowkey").alias("kept_rowkey"),
        "qualifier",
        "copies",
        F.array_remove("all_keys", F.col("keep.rowkey")).alias("dropped"),
    )


def producer_log_types(cells: DataFrame, registry: DataFrame) -> DataFrame:
    """Log types each producer sends against the types its registry entry lists.

    Seen: distinct cell versions of the log family with a valid key and a
    decodable qualifier, per (pool-source, type). Listed: the registry's
    log_types of that exact prefix. One row per (prefix, type) in either set:
    cells (0 when only listed), registered, listed, and status 'expected'
    (sent and listed), 'unlisted' (sent, producer registered, type not listed),
    'unregistered' (sent, producer not in the registry) or 'silent' (listed,
    never sent).
    """
    from termlog.functions.keys import decode_qualifier

    seen = (
        valid_log_family_versions(cells)
        .withColumn("q", decode_qualifier("qualifier"))
        .where(F.col("q.valid"))
        .groupBy("prefix", F.col("q.type").alias("type"))
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    listed = registry.select("prefix", F.explode_outer("log_types").alias("type")).withColumn("listed", F.lit(True))
    known = registry.select("prefix").distinct().withColumn("registered", F.lit(True))
    j = seen.join(listed.where(F.col("type").isNotNull()), ["prefix", "type"], "full_outer").join(known, "prefix", "left")
    registered = F.coalesce("registered", F.lit(False))
    is_listed = F.coalesce("listed", F.lit(False))
    sent = F.col("cells").isNotNull()
    return j.select(
        "prefix",
        "type",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        registered.alias("registered"),
        is_listed.alias("listed"),
        F.when(sent & is_listed, "expected")
        .when(sent & registered, "unlisted")
        .when(sent, "unregistered")
        .otherwise("silent")
        .alias("status"),
    )
