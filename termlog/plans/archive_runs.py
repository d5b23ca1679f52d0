"""Archive run requests: argument checks, coverage of producer-days, reruns.

The request table is small next to the events, but it grows with every daily
run, so nothing here collects it: windows are merged with a window function
per (output, prefix), and events meet requests through an equi-join on the
producer prefix, broadcast only after the merged request side is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlog.functions.keys import parse_decimal_long
from termlog.functions.times import MS_PER_DAY
from termlog.operators.joins import broadcast_if_small
from termlog.session import cut_lineage


def validate_runs(runs: DataFrame) -> DataFrame:
    """Parse each request's arguments as the job's entry point would.

    start_ms/end_ms: signed 64-bit decimal integers or null; prefixes: items
    trimmed, empty items and repeats dropped, first-appearance order; problem:
    first of bad_start, bad_end, bad_window, no_prefix.
    """
    start = parse_decimal_long("start_arg")
    end = parse_decimal_long("end_arg")
    items = F.transform(
        F.split(F.coalesce(F.col("prefixes_arg"), F.lit("")), ",", -1),
        lambda x: F.regexp_replace(x, r"^\s+|\s+\z", ""),
    )
    prefixes = F.array_distinct(F.filter(items, lambda x: x != ""))
    out = runs.select(
        "run_id",
        start.alias("start_ms"),
        end.alias("end_ms"),
        prefixes.alias("prefixes"),
        "output",
        "status",
        "submitted_at",
        "finished_at",
    )
    problem = (
        F.when(F.col("start_ms").isNull(), "bad_start")
        .when(F.col("end_ms").isNull(), "bad_end")
        .when(F.col("end_ms") < F.col("start_ms"), "bad_window")
        .when(F.size("prefixes") == 0, "no_prefix")
    )
    return out.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull())


def request_windows(valid_runs: DataFrame) -> DataFrame:
    """One row per (request, prefix): output, prefix, start_ms, end_ms and status."""
    return valid_runs.where("valid").select(
        "run_id", "output", F.explode("prefixes").alias("prefix"), "start_ms", "end_ms",
        "status", "submitted_at", "finished_at",
    )


def merge_intervals(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Union of half-open [start_ms, end_ms) windows per key, as disjoint,
    non-touching intervals (keys..., start_ms, end_ms). Empty windows vanish."""
    w = windows.where(F.col("end_ms") > F.col("start_ms")).select(*keys, "start_ms", "end_ms")
    order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    prev_end = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = w.withColumn("new", F.coalesce(F.col("start_ms") > prev_end, F.lit(True)).cast("int"))
    grouped = flagged.withColumn("grp", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "grp").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    ).drop("grp")


def coverage_gaps(
    valid_runs: DataFrame,
    output: str = "/archive/logs",
    first_day: str = "2026-09-01",
    last_day: str = "2026-11-30",
) -> DataFrame:
    """(prefix, day, last_status) for each producer-day not covered by the union
    of successful windows; last_status is that of the latest submitted request
    whose window overlaps the day (ties: larger run_id)."""
    req = request_windows(valid_runs).where(F.col("output") == output)
    prefixes = req.select("prefix").distinct()
    days = prefixes.select(
        "prefix",
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"),
    ).withColumn("day_start", F.unix_date("day").cast("bigint") * MS_PER_DAY)

    ok = merge_intervals(req.where(F.col("status") == "SUCCEEDED"), ["prefix"])
    # A merged interval covers a day when it contains the whole day; explode each
    # interval into the days it contains (clipped to the reported range).
    # Days stay 64-bit until they are clipped: bounds can be any 64-bit number.
    lo_day = F.greatest(F.ceil(F.col("start_ms") / MS_PER_DAY), F.lit(0))
    hi_day = F.floor(F.col("end_ms") / MS_PER_DAY) - 1
    first_i = F.unix_date(F.to_date(F.lit(first_day)))
    last_i = F.unix_date(F.to_date(F.lit(last_day)))
    covered = (
        ok.select("prefix", F.greatest(lo_day, first_i).alias("a"), F.least(hi_day, last_i).alias("b"))
        .where(F.col("a") <= F.col("b"))
        .select("prefix", F.explode(F.sequence("a", "b")).alias("d"))
        .select("prefix", F.date_from_unix_date(F.col("d").cast("int")).alias("day"))
    )
    gaps = days.join(covered, ["prefix", "day"], "left_anti")

    # Requests overlapping a day: explode each window into its days in range.
    ov_lo = F.floor(F.col("start_ms") / MS_PER_DAY)
    ov_hi = F.floor((F.col("end_ms") - 1) / MS_PER_DAY)
    overlapping = (
        req.where(F.col("end_ms") > F.col("start_ms"))
        .select(
            "prefix", "run_id", "status", "submitted_at",
            F.greatest(ov_lo, first_i).alias("a"), F.least(ov_hi, last_i).alias("b"),
        )
        .where(F.col("a") <= F.col("b"))
        .select("prefix", "run_id", "status", "submitted_at", F.explode(F.sequence("a", "b")).alias("d"))
        .select("prefix", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "run_id", "status", "submitted_at")
    )
    last = overlapping.groupBy("prefix", "day").agg(
        F.max_by("status", F.struct("submitted_at", "run_id")).alias("last_status")
    )
    return gaps.join(last, ["prefix", "day"], "left").select("prefix", "day", "last_status")


def wanted_rows(lines: DataFrame, valid_runs: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Archived rows (with their folder columns) joined to the outputs whose
    valid requests ask for them: each event at most once per output.

    `lines` carries prefix and key_ms next to directory and line. Windows are
    merged per (output, prefix) first, so an event matches at most one merged
    interval per output and no de-duplication shuffle of the events is needed.
    """
    merged = merge_intervals(request_windows(valid_runs), ["output", "prefix"])
    merged = broadcast_if_small(merged, max_broadcast_rows)
    return lines.join(merged, "prefix").where(
        (F.col("key_ms") >= F.col("start_ms")) & (F.col("key_ms") < F.col("end_ms"))
    )


def wanted_events(lines: DataFrame, valid_runs: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """(output, directory, line) of every archived event that at least one valid
    request of that output asks for; overlapping requests give one row."""
    return wanted_rows(lines, valid_runs, max_broadcast_rows).select("output", "directory", "line")


def days_to_rerun(valid_runs: DataFrame, event_days: DataFrame) -> DataFrame:
    """(output, day, asked): the days whose wanted events are not all inside finished
    successful windows of that output and prefix.

    `event_days` has (prefix, day) for each UTC day on which a producer logged
    something. Only these are looked at, so a window may be of any length.
    """
    req = request_windows(valid_runs)
    wanted = merge_intervals(req, ["output", "prefix"])
    done = merge_intervals(
        req.where((F.col("status") == "SUCCEEDED") & F.col("finished_at").isNotNull()), ["output", "prefix"]
    ).select("output", "prefix", F.col("start_ms").alias("ok_start"), F.col("end_ms").alias("ok_end"))
    day_start = F.col("day") * MS_PER_DAY
    pieces = (
        event_days.join(wanted, "prefix")
        .where((F.col("start_ms") < day_start + MS_PER_DAY) & (F.col("end_ms") > day_start))
        .select(
            "output", "prefix", "day",
            F.greatest("start_ms", day_start).alias("p_start"), F.least("end_ms", day_start + MS_PER_DAY).alias("p_end"),
        )
    )
    inside = (F.col("ok_start") <= F.col("p_start")) & (F.col("ok_end") >= F.col("p_end"))
    covered = pieces.join(done, ["output", "prefix"], "left").groupBy("output", "prefix", "day", "p_start", "p_end").agg(
        F.coalesce(F.bool_or(inside), F.lit(False)).alias("covered")
    )
    # what is asked of each day, so that a later request for more shows as a change
    return covered.groupBy("output", "day").agg(
        F.bit_xor(F.xxhash64("prefix", "p_start", "p_end")).alias("asked"), F.bool_and("covered").alias("covered")
    ).where(~F.col("covered")).drop("covered")


def purgeable_cells(written: DataFrame, log_cells: DataFrame, valid_runs: DataFrame, output: str) -> DataFrame:
    """(rowkey, qualifier, directory, versions, run_id): cells whose event is surely in the archive.

    `written` has the events that an archive run writes (rowkey, qualifier, cell_ts,
    directory, prefix, key_ms). One counts once a successful request for `output` asked
    for its producer and time after its newest version had been written; `run_id` is the
    last such request. `versions` counts the cell's versions in `log_cells`.

    Requests are first spread over the days on which their producers logged something,
    so an event only meets the requests of its own day.
    """
    day = F.floor(F.col("key_ms") / MS_PER_DAY).alias("day")
    done = request_windows(valid_runs).where((F.col("output") == output) & (F.col("status") == "SUCCEEDED")).select(
        "prefix", "run_id", "start_ms", "end_ms", F.unix_micros("submitted_at").alias("submitted")
    )
    days = written.select("prefix", day).distinct()
    day_start = F.col("day") * MS_PER_DAY
    asked = days.join(done, "prefix").where((F.col("start_ms") < day_start + MS_PER_DAY) & (F.col("end_ms") > day_start))
    covered = written.select("*", day).join(asked, ["prefix", "day"]).where(
        (F.col("key_ms") >= F.col("start_ms")) & (F.col("key_ms") < F.col("end_ms"))
        & (F.col("cell_ts") < F.col("submitted") / 1000)
    )
    last = covered.groupBy("rowkey", "qualifier", "directory").agg(F.max(F.struct("submitted", "run_id"))["run_id"].alias("run_id"))
    versions = log_cells.groupBy("rowkey", "qualifier").agg(F.count_distinct("cell_ts").alias("versions"))
    return last.join(versions, ["rowkey", "qualifier"]).select("rowkey", "qualifier", "directory", "versions", "run_id")


def rerun_archive(spark, archived_rows: DataFrame, valid_runs: DataFrame, target_root, outcome_log: str) -> list[dict]:
    """Bring archive roots to what their valid requests ask for.

    Only days of an output with requested events that no finished successful run has
    written are done again, and each is written complete: every wanted event of that
    day and output, whatever request asked for it, once. Under `target_root(output)`
    the new files take the place of those in the day's folders, so what stopped runs
    left there no longer shows. Each (output, day) written is recorded in
    `outcome_log` with a digest of all that is asked of that day; a day recorded with
    the same digest is skipped, so running again changes nothing, and a day of which
    more is asked later is written anew.
    """
    from termlog.plans.archive import PARTITION_COLUMNS
    from termlog.sinks.files import finish_stopped_runs, write_bare_partitioned

    rows = archived_rows.withColumn("day", F.floor(F.col("key_ms") / MS_PER_DAY).cast("bigint"))
    days = cut_lineage(rows.select("prefix", "day", "h_yearmonthday").distinct())
    todo = days_to_rerun(valid_runs, days.select("prefix", "day"))
    try:
        done = spark.read.parquet(outcome_log).where(F.col("status") == "SUCCEEDED").select("output", "day", "asked")
        todo = todo.join(done, ["output", "day", "asked"], "left_anti")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    # one row per archive root and day, read again after the root has changed
    todo = cut_lineage(todo)
    wanted = wanted_rows(rows, valid_runs).join(todo, ["output", "day"], "left_semi")
    outcomes = []
    for output in [r.output for r in todo.select("output").distinct().collect()]:
        own = todo.where(F.col("output") == output)
        part = wanted.where(F.col("output") == output)
        target = target_root(output)
        finish_stopped_runs(spark, target)
        names = {r.h_yearmonthday for r in days.join(own, "day", "left_semi").select("h_yearmonthday").distinct().collect()}
        folders = write_bare_partitioned(
            part, target, PARTITION_COLUMNS, "line", replaces=lambda folder, names=names: folder.rsplit("/", 1)[-1] in names
        )
        lines = part.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
        log = own.join(lines, "day", "left").select(
            "output", "day", "asked", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.lit(target).alias("target"), F.lit("SUCCEEDED").alias("status"), F.current_timestamp().alias("recorded_at"),
        )
        log.write.mode("append").parquet(outcome_log)
        outcomes.append({"output": output, "target": target, "folders": len(folders)})
    return outcomes
