"""Cells to log events: decode, envelope, validate and flatten.

An event is the newest non-empty version of one log cell, identified by
(rowkey, qualifier). The pipeline is one shuffle (the newest-version
aggregate, keyed by cell, so no key is hot) followed by narrow projections.
Each payload is parsed once per log type, and only for events of that type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.functions.keys import decode_qualifier, decode_row_key, decode_utf8
from termlog.functions.logtypes import ARCHIVED_TYPES, LogType
from termlog.functions.times import local_year_and_day
from termlog.sources.cells import latest_log_cells, log_cells, newest_versions

ENVIRONMENT = "production"


def events_from_latest(latest: DataFrame) -> DataFrame:
    """(rowkey, qualifier, cell_ts, value) newest versions to events with a text payload."""
    return latest.where(F.length("value") > 0).select(
        "rowkey", "qualifier", "cell_ts", decode_utf8("value").alias("payload")
    )


def log_events(cells: DataFrame) -> DataFrame:
    """Every event of the log cells: (rowkey, qualifier, cell_ts, payload)."""
    return events_from_latest(latest_log_cells(cells))


def decode_events(events: DataFrame) -> DataFrame:
    """Add decoded key struct `k` and qualifier struct `q` to events."""
    return events.withColumn("k", decode_row_key("rowkey")).withColumn(
        "q", decode_qualifier("qualifier")
    )


def envelope_columns(environment: str = ENVIRONMENT, tz: str | None = None) -> list:
    """The archive header columns, from decoded `k` and `q`. Year and day are
    those of the key time in UTC, or in zone `tz` when given."""
    key_ms = F.col("k.key_ms")
    year, day = local_year_and_day(key_ms, tz)
    return [
        F.lit(environment).alias("h_environment"),
        F.col("q.type").alias("h_type"),
        F.col("q.version").alias("h_version"),
        key_ms.alias("h_timestamp"),
        F.col("k.id").alias("h_id"),
        year.alias("h_year"),
        day.alias("h_yearmonthday"),
    ]


def event_envelope(events: DataFrame, environment: str = ENVIRONMENT) -> DataFrame:
    """Header columns of each event whose key and qualifier decode."""
    d = decode_events(events)
    return d.where(F.col("k.valid") & F.col("q.valid")).select(
        "rowkey", "qualifier", *envelope_columns(environment)
    )


def classify_events(events: DataFrame, log_types=ARCHIVED_TYPES) -> DataFrame:
    """Decode every event and give the reason it would not be archived.

    Adds `k`, `q`, one `j_<type>` struct per routed type (the payload parsed
    with that type's schema, null for events of other types) and `reason`: 'bad_key', 'bad_qualifier', 'unrouted' or
    'malformed' (first that applies), null for events that are archived.
    """
    d = decode_events(events)
    # One struct column per routed type, each parsed only for events of its
    # type. They are produced by a generator so that the reason and the
    # downstream projections share one parse instead of repeating it.
    parsed = [
        F.when(
            F.col("k.valid") & F.col("q.valid") & (F.col("q.type") == lt.name), lt.parse("payload")
        ).alias(f"j_{lt.name}")
        for lt in log_types
    ]
    d = d.select("*", F.inline(F.array(F.struct(*parsed))))
    routed = F.col("q.type").isin([lt.name for lt in log_types])
    wellformed = None
    for lt in log_types:
        ok = (F.col("q.type") == lt.name) & LogType.is_wellformed(F.col(f"j_{lt.name}"))
        wellformed = ok if wellformed is None else wellformed | ok
    reason = (
        F.when(~F.col("k.valid"), F.lit("bad_key"))
        .when(~F.col("q.valid"), F.lit("bad_qualifier"))
        .when(~routed, F.lit("unrouted"))
        .when(~wellformed, F.lit("malformed"))
    )
    return d.withColumn("reason", reason)


def malformed_flag(events: DataFrame, log_types=ARCHIVED_TYPES) -> DataFrame:
    """Events of the given types with `malformed` true when the payload is not a
    usable JSON object for its type (key validity is not considered)."""
    d = events.withColumn("q", decode_qualifier("qualifier"))
    d = d.where(F.col("q.type").isin([lt.name for lt in log_types]))
    bad = None
    for lt in log_types:
        b = (F.col("q.type") == lt.name) & ~LogType.is_wellformed(lt.parse("payload"))
        bad = b if bad is None else bad | b
    return d.withColumn("malformed", bad)


def flatten(
    events: DataFrame,
    log_type: LogType,
    qualifier: str | None = None,
    environment: str = ENVIRONMENT,
    extra: list | None = None,
) -> DataFrame:
    """Flatten the well-formed events of one log type to header plus body columns.

    Events are those with a valid key and a qualifier of that type (or exactly
    `qualifier` when given). Output: rowkey, the header columns, prefix, host,
    cell_ts, then the type's declared columns. The payload is parsed once: the
    parsed struct is carried through a generator so the validity filter and the
    projection share it.
    """
    d = decode_events(events).where(F.col("k.valid") & F.col("q.valid"))
    if qualifier is not None:
        d = d.where(F.col("qualifier") == qualifier)
    else:
        d = d.where(F.col("q.type") == log_type.name)
    parsed = log_type.parse("payload")
    # inline(array(struct)) materialises the parse once per row; a plain
    # withColumn would be re-evaluated in the filter and in the projection.
    d = d.select(
        "*",
        F.inline(F.array(F.struct(parsed.alias("j")))),
    )
    d = d.where(LogType.is_wellformed(F.col("j")))
    return d.select(*key_columns(environment), *log_type.leaves(F.col("j")), *(extra or []))


def key_columns(environment: str = ENVIRONMENT) -> list:
    """What a flattened event has besides its payload's columns, from decoded `k` and `q`."""
    prefix = F.concat_ws("-", F.col("k.pool"), F.col("k.source"))
    return ["rowkey", *envelope_columns(environment), prefix.alias("prefix"), F.col("k.host").alias("host"), "cell_ts"]


def salts_0_to_9(df: DataFrame) -> DataFrame:
    """Keep events whose key salt is a single digit 0-9 (the salts the archive reads)."""
    first = F.get(F.split(F.col("rowkey"), "-", -1), 0)
    return df.where(first.rlike(r"^[0-9]\z"))


def flattened_log(cells: DataFrame, log_type: LogType, qualifier: str) -> DataFrame:
    """Flattened events of one qualifier over the whole table: salts 0-9, the log
    family, newest versions, valid keys and well-formed payloads.

    Every version is parsed where it is read. The shuffle that finds the newest one
    then carries only the declared columns that a report uses, never payloads.
    """
    versions = salts_0_to_9(log_cells(cells).where(F.col("qualifier") == qualifier))
    payload = F.when(F.length("value") > 0, decode_utf8("value"))
    parsed = versions.select(
        "rowkey", "qualifier", "cell_ts", F.inline(F.array(F.struct(log_type.parse(payload).alias("j"))))
    )
    read = parsed.select(
        "rowkey", "qualifier", "cell_ts", LogType.is_wellformed(F.col("j")).alias("_usable"), *log_type.leaves(F.col("j"))
    )
    newest = newest_versions(read, keys=("rowkey", "qualifier"), values=("_usable", *log_type.output_columns))
    d = decode_events(newest).where(F.col("k.valid") & F.col("q.valid") & F.col("_usable"))
    return d.select(*key_columns(), *log_type.output_columns)
