"""HTTP and API requests in one typed table, with the values that don't fit their type set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a number's text must look like to be loaded, and its type.
NUMBERS = {
    "status": (r"^[0-9]{3}\z", "int"),
    "duration": (r"^[0-9]{1,18}\z", "bigint"),
    "size": (r"^[0-9]{1,18}\z", "bigint"),
}
#: Columns of an API access event under their names in the request table.
API_NAMES = {"endpoint": "path", "latency_ms": "duration", "bytes": "size"}
KEY_COLUMNS = ["rowkey", "type", "h_timestamp", "h_yearmonthday", "prefix", "host"]


def typed_requests(http: DataFrame, api: DataFrame) -> DataFrame:
    """One row per request of either log.

    Text that doesn't fit its column's type gives null there; `unfit` names such columns and
    `unfit_texts` keeps what they held, in the same order. No request is left out.
    """
    texts = [*KEY_COLUMNS, "method", "path", *NUMBERS]
    both = http.withColumn("type", F.lit("http_access")).select(*texts).unionByName(
        api.withColumnsRenamed(API_NAMES).withColumn("type", F.lit("api_access")).select(*texts)
    )
    fits = {name: F.col(name).rlike(pattern) for name, (pattern, _) in NUMBERS.items()}
    unfit = F.array_compact(F.array(*[
        F.when(~fits[name], F.struct(F.lit(name).alias("column"), F.col(name).alias("text"))) for name in NUMBERS
    ]))
    numbers = [F.when(fits[name], F.col(name)).cast(kind).alias(name) for name, (_, kind) in NUMBERS.items()]
    return both.select(
        *KEY_COLUMNS, "method", "path", *numbers, unfit["column"].alias("unfit"), unfit["text"].alias("unfit_texts")
    )


def write_requests(requests: DataFrame, table_path: str, unfit_path: str) -> DataFrame:
    """Write the typed table, divided by day, and its unfit values; returns the written table.

    The unfit values (rowkey, type, column, text) are taken from the written table, so the logs
    are read once.
    """
    day = "h_yearmonthday"
    requests.hint("rebalance", day).write.mode("errorifexists").partitionBy(day).parquet(table_path)
    written = requests.sparkSession.read.schema(requests.schema).parquet(table_path).select(*requests.columns)
    values = written.where(F.size("unfit") > 0).select("rowkey", "type", F.explode(F.arrays_zip("unfit", "unfit_texts")).alias("v"))
    values.select("rowkey", "type", F.col("v.unfit").alias("column"), F.col("v.unfit_texts").alias("text")).write.mode(
        "errorifexists"
    ).parquet(unfit_path)
    return written
