"""Erasure requests: the archive written anew without the events of visitors who asked to be forgotten."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.operators.events import classify_events
from termlog.operators.visitors import visitor_components
from termlog.plans.archive import PARTITION_COLUMNS, archive_rows, scan_log_events
from termlog.session import cut_lineage, scratch_dir
from termlog.sinks.files import write_bare_partitioned


def archived_with_visitors(cells: DataFrame) -> DataFrame:
    """The archive's rows for every producer, HTTP events with their cookie and token.

    They come from the event store: values may hold raw line breaks, so the events can't
    be told apart in the archive's text files.
    """
    payload = F.col("j_http_access.request.headers.Cookie")
    visitor = [payload["JSESSIONID"].alias("jsessionid"), payload["rememberMe"].alias("rememberme")]
    return archive_rows(classify_events(scan_log_events(cells)), extra=visitor)


def mark_erased(rows: DataFrame, tokens: list[str]) -> DataFrame:
    """`rows` with `erased`: whether the event belongs to a visitor who holds a listed token.

    A visitor's events include those without the token, found through shared cookies.
    """
    spark = rows.sparkSession
    nodes = visitor_components(rows)
    listed = nodes.where(F.col("node").isin([f"t:{token}" for token in tokens])).select("component").distinct()
    # read back from files, whose size lets Spark broadcast the nodes exactly when they are few
    path = scratch_dir(spark, "forgotten-visitors")
    nodes.join(listed, "component", "left_semi").select("node").write.parquet(path)
    forgotten = spark.read.parquet(path)
    marked = rows
    for column, kind in (("jsessionid", "c:"), ("rememberme", "t:")):
        ids = forgotten.where(F.col("node").startswith(kind)).select(F.substring("node", 3, 1 << 30).alias(f"_{column}"))
        marked = marked.join(ids, F.col(column) == F.col(f"_{column}"), "left")
    erased = F.col("_jsessionid").isNotNull() | F.col("_rememberme").isNotNull()
    return marked.select(*rows.columns, erased.alias("erased"))


def erase_visitors(rows: DataFrame, tokens: list[str], output: str) -> DataFrame:
    """Write the archive without these visitors under the new root `output`.

    Returns (directory, lines, erased, kept) of every folder that the archive had.
    """
    marked = mark_erased(rows, tokens).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_bare_partitioned(marked.where(~F.col("erased")), output, PARTITION_COLUMNS)
        return cut_lineage(marked.groupBy("directory").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("erased").alias("erased"), F.count_if(~F.col("erased")).alias("kept")
        ))
    finally:
        marked.unpersist()
