"""Streaming versions of the archive, the dictionary and the windowed reports.

Each `start_*` function takes a streaming DataFrame and a root folder, and
returns the started `StreamingQuery`; `trigger` is passed to
`DataStreamWriter.trigger` (for example `{"availableNow": True}` or
`{"processingTime": "1 minute"}`). Results are tables under the root, read
with `termlog.streaming.cells.read_result`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.functions.keys import decode_row_key
from termlog.functions.logtypes import HTTP_ACCESS, SYSLOG
from termlog.functions.text import normalize_term
from termlog.functions.times import floor_to
from termlog.operators.events import classify_events, flatten, flattened_log, log_events
from termlog.operators.http import status_class, visits
from termlog.operators.syslog import is_error
from termlog.operators.terms import term_dictionary, variant_counts
from termlog.plans.archive import archive_rows, parse_archive_args, reject_rows
from termlog.session import cut_lineage
from termlog.sources.cells import dedupe_cells, log_cells, salted_prefix_scan
from termlog.sources.terms import tag_entries
from termlog.streaming.cells import (
    CELL_COLUMNS,
    PLACEHOLDER,
    Store,
    key_day,
    replace_partitions,
    with_placeholders,
)

HTTP_QUALIFIER = "p-http_access-json-1"
SYSLOG_QUALIFIER = "p-syslog-json-1"
SESSION_BUCKETS = 64
CLUSTER_BUCKETS = 64

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, root: str, trigger: dict, handler=None, mode: str = "append", sink: str | None = None):
    w = df.writeStream.option("checkpointLocation", f"{root}/checkpoint").outputMode(mode).trigger(**trigger)
    if handler is not None:
        return w.foreachBatch(handler).start()
    return w.format("parquet").option("path", sink).start()


def _start_with_state(df: DataFrame, *args, **options):
    """Start a query that remembers every cell: its state is kept on disk, not in
    the executors' memory. A query begun with another state store keeps that one."""
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _start(df, *args, **options)
    finally:
        conf.set(STATE_STORE, before)


# ---------------------------------------------------------------- built-in state


def start_dedupe(cells: DataFrame, root: str, trigger: dict):
    """Each distinct cell version once, appended to `{root}/result` (exactly once)."""
    return _start_with_state(dedupe_cells(cells.select(*CELL_COLUMNS)), root, trigger, sink=f"{root}/result")


def start_late_cells(cells: DataFrame, root: str, trigger: dict, late_ms: int = 600_000):
    """Late log cells per producer and hour of writing, over distinct versions."""
    k = decode_row_key("rowkey")
    late = (
        cells.where(F.col("family") == "system")
        .withColumn("k", k)
        .where(F.col("k.valid") & ((F.col("cell_ts") - F.col("k.key_ms")) > late_ms))
        .select("rowkey", "family", "qualifier", "cell_ts", "k")
        .dropDuplicates(["rowkey", "family", "qualifier", "cell_ts"])
    )
    agg = late.groupBy(
        F.concat_ws("-", "k.pool", "k.source").alias("prefix"),
        floor_to("cell_ts", 3_600_000).alias("write_hour_ms"),
    ).agg(
        F.count(F.lit(1)).alias("late_cells"),
        F.max(F.col("cell_ts") - F.col("k.key_ms")).alias("max_delay"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/result")

    return _start_with_state(agg, root, trigger, write, mode="complete")


# ------------------------------------------------------- incremental recompute


def start_archive(cells: DataFrame, root: str, trigger: dict, args):
    """Keep `{root}/lines` (directory, line) and `{root}/rejects` equal to the
    archive job over every cell received so far, per key day."""
    a = parse_archive_args(args)
    spark = cells.sparkSession
    store = Store(spark, f"{root}/store", "key_day")

    def write(batch: DataFrame, batch_id: int) -> None:
        wanted = log_cells(salted_prefix_scan(batch.select(*CELL_COLUMNS), list(a.prefixes), a.start_ms, a.end_ms))
        wanted = wanted.withColumn("key_day", key_day())
        if wanted.isEmpty():
            return
        store.append(wanted)
        touched = wanted.select("key_day").distinct()
        classified = classify_events(log_events(store.read(touched))).withColumn("key_day", key_day())
        lines = archive_rows(classified).withColumn("key_day", key_day_from_ms("key_ms")).select(
            "directory", "line", "key_day"
        )
        replace_partitions(with_placeholders(lines, touched, "key_day"), f"{root}/lines", "key_day")
        rejects = reject_rows(classified).withColumn("key_day", key_day())
        replace_partitions(with_placeholders(rejects, touched, "key_day"), f"{root}/rejects", "key_day")

    return _start(cells, root, trigger, write)


def key_day_from_ms(ms: str):
    return F.floor(F.col(ms) / 86_400_000).cast("bigint")


def start_http_status_windows(cells: DataFrame, root: str, trigger: dict, window_ms: int = 300_000):
    """Requests per key-time window and status class over the newest versions."""
    spark = cells.sparkSession
    store = Store(spark, f"{root}/store", "key_day")

    def write(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where((F.col("family") == "system") & (F.col("qualifier") == HTTP_QUALIFIER))
        wanted = wanted.select(*CELL_COLUMNS).withColumn("key_day", key_day())
        if wanted.isEmpty():
            return
        store.append(wanted)
        touched = wanted.select("key_day").distinct()
        http = flattened_log(store.read(touched).drop("key_day"), HTTP_ACCESS, HTTP_QUALIFIER)
        counts = http.groupBy(
            floor_to("h_timestamp", window_ms).alias("window_start_ms"), status_class().alias("status_class")
        ).agg(F.count(F.lit(1)).alias("requests"))
        counts = counts.withColumn("key_day", key_day_from_ms("window_start_ms"))
        replace_partitions(with_placeholders(counts, touched, "key_day"), f"{root}/result", "key_day")

    return _start(cells, root, trigger, write)


def start_syslog_alerts(cells: DataFrame, root: str, trigger: dict, window_ms: int = 600_000, threshold: int = 10):
    """Host windows with `threshold` or more error messages. `{root}/result`
    holds the current counts; `{root}/alerts` gets each alert once, in the
    batch where it is first reached."""
    spark = cells.sparkSession
    store = Store(spark, f"{root}/store", "key_day")

    def write(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where((F.col("family") == "system") & (F.col("qualifier") == SYSLOG_QUALIFIER))
        wanted = wanted.select(*CELL_COLUMNS).withColumn("key_day", key_day())
        if wanted.isEmpty():
            return
        store.append(wanted)
        touched = wanted.select("key_day").distinct()
        syslog = flattened_log(store.read(touched).drop("key_day"), SYSLOG, SYSLOG_QUALIFIER)
        hot = (
            syslog.where(is_error())
            .groupBy("host", floor_to("h_timestamp", window_ms).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .where(F.col("errors") >= threshold)
            .withColumn("key_day", key_day_from_ms("window_start_ms"))
        )
        alerts_path = f"{root}/alerts"
        try:
            seen = spark.read.parquet(alerts_path).select("host", "window_start_ms")
            new = hot.join(seen, ["host", "window_start_ms"], "left_anti")
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                raise
            new = hot
        new.select("host", "window_start_ms", "errors", F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(alerts_path)
        replace_partitions(with_placeholders(hot, touched, "key_day"), f"{root}/result", "key_day")

    return _start(cells, root, trigger, write)


def start_session_windows(cells: DataFrame, root: str, trigger: dict, buckets: int = SESSION_BUCKETS):
    """Visits per session cookie over the newest versions of HTTP cells.

    A batch touches the cookies of its cells and of the earlier versions those
    cells replace; the visits of every cookie in the touched cookie buckets are
    recomputed from the whole store (visits can span any time), so a late
    request can merge two visits.
    """
    spark = cells.sparkSession
    store = Store(spark, f"{root}/store", "key_day")

    def bucket(col: str = "jsessionid"):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where((F.col("family") == "system") & (F.col("qualifier") == HTTP_QUALIFIER))
        wanted = wanted.select(*CELL_COLUMNS).withColumn("key_day", key_day())
        if wanted.isEmpty():
            return
        hours = wanted.select("key_day").distinct()
        # cells already stored under the batch's row keys: their cookies may lose requests
        before = None
        if _exists(spark, store.path):
            before = cut_lineage(store.read(hours).join(wanted.select("rowkey").distinct(), "rowkey", "left_semi"))
        store.append(wanted)

        def cookie_buckets(cells_of: DataFrame) -> DataFrame:
            events = flatten(log_events(cells_of.drop("key_day")), HTTP_ACCESS, qualifier=HTTP_QUALIFIER)
            return events.select(bucket().alias("bucket")).where(F.col("bucket").isNotNull())

        # a newer version may name another cookie, so both versions' cookies are touched
        cookies = cookie_buckets(wanted)
        cookies = cookies.distinct() if before is None else cookies.union(cookie_buckets(before)).distinct()
        http = flattened_log(store.read().drop("key_day"), HTTP_ACCESS, HTTP_QUALIFIER)
        http = http.where((F.col("jsessionid") != "") & F.col("jsessionid").isNotNull()).withColumn("bucket", bucket())
        http = http.join(F.broadcast(cookies), "bucket", "left_semi")
        v = visits(http).withColumn("bucket", bucket())
        replace_partitions(with_placeholders(v, cookies, "bucket"), f"{root}/result", "bucket")

    return _start(cells, root, trigger, write)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(conf).exists(hp)


def start_term_dictionary(records: DataFrame, root: str, trigger: dict, buckets: int = CLUSTER_BUCKETS):
    """Keep `{root}/result` equal to the dictionary over every record received,
    recomputing only the cluster buckets a batch touches; `{root}/changes`
    gets the documents whose preferred flag changed (or that are new)."""
    spark = records.sparkSession
    store = Store(spark, f"{root}/store", "bucket")
    result = f"{root}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        t = tag_entries(batch).where(F.col("term").isNotNull())
        t = t.withColumn("bucket", F.pmod(F.xxhash64("type", normalize_term("term")), F.lit(buckets)).cast("int"))
        if t.isEmpty():
            return
        # records are counted, so a batch that is replayed after a stop replaces its rows
        t.write.mode("overwrite").partitionBy("bucket").parquet(f"{store.path}/batch={batch_id}")
        touched = t.select("bucket").distinct()
        rows = store.read(touched).drop("batch")
        d = term_dictionary(variant_counts(rows)).withColumn(
            "bucket", F.pmod(F.xxhash64("type", "normalized"), F.lit(buckets)).cast("int")
        )
        if _exists(spark, result):
            old = spark.read.parquet(result).where(~F.col(PLACEHOLDER)).join(F.broadcast(touched), "bucket", "left_semi")
            changed = d.join(
                old.select("type", "origin", F.col("preferred").alias("was")), ["type", "origin"], "left"
            ).where(F.col("was").isNull() | (F.col("was") != F.col("preferred")))
        else:
            changed = d
        # written before the result is replaced: once complete, a replay must not redo it
        if not _exists(spark, f"{root}/changes/batch_id={batch_id}/_SUCCESS"):
            changed.select("preferred", "origin", "type", "normalized").write.mode("overwrite").parquet(
                f"{root}/changes/batch_id={batch_id}"
            )
        replace_partitions(with_placeholders(d, touched, "bucket"), result, "bucket")

    return _start(records, root, trigger, write)
