"""Queries over the cell store `event_cells`: scans, decoding, events, health.

Each function takes (spark, tables_dir) plus optional parameters (defaults are
the example values of each report) and returns a DataFrame. `*_SQL` constants
state the same results in DuckDB SQL where SQL can say it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.functions.keys import decode_qualifier, decode_row_key
from termlog.functions.logtypes import API_ACCESS, SYSLOG
from termlog.operators import events as E
from termlog.operators import payloads
from termlog.operators import producers as P
from termlog.queries.common import table
from termlog.sources import cells as C


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_cells").select(*C.CELL_COLUMNS)


def key_range_scan(
    spark: SparkSession,
    tables_dir: str,
    start: str = "3-front-nginx-1790000000000",
    stop: str = "3-front-nginx-1791000000000",
) -> DataFrame:
    """Cells whose row key lies in [start, stop) in byte order."""
    return C.key_range_scan(cells(spark, tables_dir), start, stop)


KEY_RANGE_SCAN_SQL = """
SELECT rowkey, family, qualifier, cell_ts, value FROM event_cells
WHERE rowkey >= '3-front-nginx-1790000000000' AND rowkey < '3-front-nginx-1791000000000'
"""


def salted_prefix_scan(
    spark: SparkSession,
    tables_dir: str,
    prefixes: str = " front-nginx, ,api-auth,front-nginx",
    start_ms: int = 1790000000000,
    end_ms: int = 1790600000000,
) -> DataFrame:
    """Cells of the listed producers in a key-time window, over salts 0-9."""
    return C.salted_prefix_scan(cells(spark, tables_dir), prefixes, start_ms, end_ms)


SALTED_PREFIX_SCAN_SQL = r"""
SELECT rowkey, family, qualifier, cell_ts, value FROM event_cells
WHERE regexp_matches(rowkey, '^[0-9]-(front-nginx|api-auth)-[0-9]+-')
  AND TRY_CAST(regexp_extract(rowkey, '^[0-9]-(front-nginx|api-auth)-([0-9]+)-', 2) AS HUGEINT)
      BETWEEN 1790000000000 AND 1790599999999
"""


def cell_time_range(
    spark: SparkSession, tables_dir: str, lo: int = 1790000000000, hi: int = 1790086400000
) -> DataFrame:
    """Newest version of each cell among versions written in [lo, hi)."""
    window = C.cell_time_range(cells(spark, tables_dir), lo, hi)
    return C.newest_versions(window).select(*C.CELL_COLUMNS)


CELL_TIME_RANGE_SQL = """
SELECT rowkey, family, qualifier, max(cell_ts) AS cell_ts, arg_max(value, cell_ts) AS value
FROM event_cells WHERE cell_ts >= 1790000000000 AND cell_ts < 1790086400000
GROUP BY rowkey, family, qualifier
"""


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value of each log qualifier, one wide row per row key."""
    return C.latest_cells_wide(cells(spark, tables_dir)).select(
        "rowkey", "api_access", "http_access", "syslog"
    )


LATEST_CELLS_SQL = """
SELECT rowkey,
  arg_max(value, cell_ts) FILTER (WHERE qualifier = 'p-api_access-json-1') AS api_access,
  arg_max(value, cell_ts) FILTER (WHERE qualifier = 'p-http_access-json-1') AS http_access,
  arg_max(value, cell_ts) FILTER (WHERE qualifier = 'p-syslog-json-1') AS syslog
FROM event_cells
WHERE family = 'system'
  AND qualifier IN ('p-api_access-json-1', 'p-http_access-json-1', 'p-syslog-json-1')
GROUP BY rowkey
"""


def decode_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row key split into its six pieces, flagged when invalid."""
    keys = cells(spark, tables_dir).select("rowkey").distinct()
    k = decode_row_key("rowkey")
    return keys.select(
        "rowkey",
        k["valid"].alias("valid"),
        k["salt"].alias("salt"),
        k["pool"].alias("pool"),
        k["source"].alias("source"),
        k["key_ms"].alias("key_ms"),
        k["host"].alias("host"),
        k["id"].alias("id"),
    )


_KEY_VALID = (
    "(len(p) = 6 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[4], '[0-9]{1,18}'))"
)

DECODE_ROW_KEYS_SQL = f"""
WITH k AS (SELECT DISTINCT rowkey, string_split(rowkey, '-') AS p FROM event_cells)
SELECT rowkey, {_KEY_VALID} AS valid,
  CASE WHEN {_KEY_VALID} THEN TRY_CAST(p[1] AS INTEGER) END AS salt,
  CASE WHEN {_KEY_VALID} THEN p[2] END AS pool,
  CASE WHEN {_KEY_VALID} THEN p[3] END AS source,
  CASE WHEN {_KEY_VALID} THEN CAST(p[4] AS BIGINT) END AS key_ms,
  CASE WHEN {_KEY_VALID} THEN p[5] END AS host,
  CASE WHEN {_KEY_VALID} THEN p[6] END AS id
FROM k
"""


def decode_qualifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct qualifier split into log type, format and version."""
    quals = cells(spark, tables_dir).select("qualifier").distinct()
    q = decode_qualifier("qualifier")
    return quals.select(
        "qualifier",
        q["valid"].alias("valid"),
        q["type"].alias("type"),
        q["format"].alias("format"),
        q["version"].alias("version"),
    )


_QUAL_VALID = "(len(p) = 4 AND regexp_full_match(p[4], '[0-9]{1,9}'))"

DECODE_QUALIFIERS_SQL = f"""
WITH q AS (SELECT DISTINCT qualifier, string_split(qualifier, '-') AS p FROM event_cells)
SELECT qualifier, {_QUAL_VALID} AS valid,
  CASE WHEN {_QUAL_VALID} THEN p[2] END AS type,
  CASE WHEN {_QUAL_VALID} THEN p[3] END AS format,
  CASE WHEN {_QUAL_VALID} THEN CAST(p[4] AS INTEGER) END AS version
FROM q
"""


def unpivot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per non-empty newest log payload, decoded as UTF-8 text."""
    return E.log_events(cells(spark, tables_dir)).select("rowkey", "qualifier", "payload")


# Events as DuckDB sees them (newest non-empty version of each log cell).
_EVENTS = """
events AS (
  SELECT rowkey, qualifier, max(cell_ts) AS cell_ts, arg_max(value, cell_ts) AS value
  FROM event_cells
  WHERE family = 'system'
    AND qualifier IN ('p-api_access-json-1', 'p-http_access-json-1', 'p-syslog-json-1')
  GROUP BY rowkey, qualifier
  HAVING octet_length(arg_max(value, cell_ts)) > 0
)"""


def event_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive header columns of every event whose key and qualifier decode."""
    return E.event_envelope(E.log_events(cells(spark, tables_dir)))


EVENT_ENVELOPE_SQL = f"""
WITH {_EVENTS},
d AS (SELECT rowkey, qualifier, string_split(rowkey, '-') AS p,
             string_split(qualifier, '-') AS qp FROM events)
SELECT rowkey, qualifier, 'production' AS h_environment, qp[2] AS h_type,
       CAST(qp[4] AS INTEGER) AS h_version, CAST(p[4] AS BIGINT) AS h_timestamp, p[6] AS h_id,
       year(make_timestamp(CAST(p[4] AS BIGINT) * 1000)) AS h_year,
       strftime(make_timestamp(CAST(p[4] AS BIGINT) * 1000), '%Y-%m-%d') AS h_yearmonthday
FROM d
WHERE {_KEY_VALID} AND len(qp) = 4 AND regexp_full_match(qp[4], '[0-9]{{1,9}}')
"""


def malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP and syslog events whose payload is not a usable JSON object."""
    flagged = E.malformed_flag(E.log_events(cells(spark, tables_dir)))
    return flagged.where("malformed").select("rowkey", "qualifier", "payload")


def flatten_syslog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid syslog event, flattened to header plus facility, severity, message."""
    flat = E.flattened_log(cells(spark, tables_dir), SYSLOG, "p-syslog-json-1")
    return flat.select(
        "rowkey", "h_id", "h_timestamp", "h_yearmonthday", "prefix", "host",
        "facility", "severity", "message",
    )


def flatten_api_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid api_access event, flattened by its declared log type."""
    flat = E.flattened_log(cells(spark, tables_dir), API_ACCESS, "p-api_access-json-1")
    return flat.select(
        "rowkey", "h_id", "h_timestamp", "h_yearmonthday",
        "endpoint", "method", "status", "latency_ms", "client_id", "bytes",
    )


def cell_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells written more than once: versions, first and last write, value changed."""
    return P.cell_version_history(cells(spark, tables_dir))


CELL_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT rowkey, family, qualifier, cell_ts, value FROM event_cells)
SELECT rowkey, family, qualifier, count(*) AS versions, min(cell_ts) AS first_ts,
       max(cell_ts) AS last_ts, arg_min(value, cell_ts) <> arg_max(value, cell_ts) AS changed
FROM v GROUP BY rowkey, family, qualifier HAVING count(*) >= 2
"""

_VALID_KEYS = f"""
keys AS (
  SELECT rowkey, TRY_CAST(p[1] AS INTEGER) AS salt, p[2] || '-' || p[3] AS prefix,
         CAST(p[4] AS BIGINT) AS key_ms, p[5] AS host
  FROM (SELECT DISTINCT rowkey, string_split(rowkey, '-') AS p FROM event_cells)
  WHERE {_KEY_VALID}
)"""


def salt_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per producer and salt with shares; salts above 9 are never read."""
    return P.salt_distribution(cells(spark, tables_dir))


SALT_DISTRIBUTION_SQL = f"""
WITH {_VALID_KEYS},
per AS (SELECT prefix, salt, count(*) AS keys FROM keys GROUP BY ALL)
SELECT prefix, salt, keys, keys / sum(keys) OVER (PARTITION BY prefix) AS share,
       salt BETWEEN 0 AND 9 AS readable
FROM per
"""


def producer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers seen in the store against the registry."""
    return P.producer_coverage(cells(spark, tables_dir), table(spark, tables_dir, "producer_registry"))


PRODUCER_COVERAGE_SQL = f"""
WITH {_VALID_KEYS},
seen AS (SELECT prefix, count(*) AS keys, min(key_ms) AS first_ms, max(key_ms) AS last_ms
         FROM keys GROUP BY prefix)
SELECT coalesce(s.prefix, r.prefix) AS prefix, r.prefix IS NOT NULL AS registered, r.active,
       coalesce(s.keys, 0) AS keys, s.first_ms, s.last_ms,
       CASE WHEN r.prefix IS NOT NULL AND s.prefix IS NOT NULL THEN 'ok'
            WHEN r.prefix IS NOT NULL THEN 'silent' ELSE 'unregistered' END AS status
FROM seen s FULL OUTER JOIN producer_registry r ON s.prefix = r.prefix
"""

_LOG_VERSIONS = f"""
lv AS (
  SELECT c.rowkey, c.cell_ts, k.prefix, k.host, k.key_ms
  FROM (SELECT DISTINCT rowkey, family, qualifier, cell_ts FROM event_cells WHERE family = 'system') c
  JOIN keys k ON c.rowkey = k.rowkey
)"""


def late_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late log cells are written after their key time, per producer and day."""
    return P.late_cell_report(cells(spark, tables_dir))


LATE_CELL_REPORT_SQL = f"""
WITH {_VALID_KEYS}, {_LOG_VERSIONS}
SELECT prefix, CAST(make_timestamp(key_ms * 1000) AS DATE) AS day, count(*) AS cells,
       count(*) FILTER (WHERE cell_ts - key_ms < 0) AS early,
       count(*) FILTER (WHERE cell_ts - key_ms > 60000) AS late_1m,
       count(*) FILTER (WHERE cell_ts - key_ms > 3600000) AS late_1h,
       count(*) FILTER (WHERE cell_ts - key_ms > 86400000) AS late_1d,
       max(cell_ts - key_ms) AS max_delay
FROM lv GROUP BY ALL
"""


def host_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log cells per host and UTC day, with each host's share of the day."""
    return P.host_activity_daily(cells(spark, tables_dir))


HOST_ACTIVITY_DAILY_SQL = f"""
WITH {_VALID_KEYS}, {_LOG_VERSIONS},
per AS (SELECT host, CAST(make_timestamp(key_ms * 1000) AS DATE) AS day, count(*) AS cells
        FROM lv GROUP BY ALL)
SELECT host, day, cells, cells / sum(cells) OVER (PARTITION BY day) AS share FROM per
"""


def retried_event_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events re-sent under new row ids: the copy kept and the copies dropped."""
    return P.retried_event_duplicates(E.log_events(cells(spark, tables_dir)))


def producer_log_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log types each producer sends against the types its registry entry lists."""
    return P.producer_log_types(cells(spark, tables_dir), table(spark, tables_dir, "producer_registry"))


PRODUCER_LOG_TYPES_SQL = f"""
WITH {_VALID_KEYS},
v AS (
  SELECT DISTINCT c.rowkey, c.qualifier, c.cell_ts, k.prefix, string_split(c.qualifier, '-') AS qp
  FROM event_cells c JOIN keys k ON c.rowkey = k.rowkey WHERE c.family = 'system'
),
seen AS (
  SELECT prefix, qp[2] AS type, count(*) AS cells FROM v
  WHERE len(qp) = 4 AND regexp_full_match(qp[4], '[0-9]{{1,9}}') GROUP BY ALL
),
listed AS (SELECT DISTINCT prefix, unnest(log_types) AS type FROM producer_registry),
j AS (
  SELECT coalesce(s.prefix, l.prefix) AS prefix, coalesce(s.type, l.type) AS type, s.cells,
         l.prefix IS NOT NULL AS listed
  FROM seen s FULL OUTER JOIN listed l ON s.prefix = l.prefix AND s.type = l.type
)
SELECT j.prefix, j.type, coalesce(j.cells, 0) AS cells,
       j.prefix IN (SELECT prefix FROM producer_registry) AS registered, j.listed,
       CASE WHEN j.cells IS NOT NULL AND j.listed THEN 'expected'
            WHEN j.cells IS NOT NULL AND j.prefix IN (SELECT prefix FROM producer_registry) THEN 'unlisted'
            WHEN j.cells IS NOT NULL THEN 'unregistered' ELSE 'silent' END AS status
FROM j
"""


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member that payloads of the log family contain, by qualifier, place and kind."""
    log_family = cells(spark, tables_dir).where(F.col("family") == C.LOG_FAMILY)
    return payloads.field_inventory(C.newest_versions(log_family, keys=("rowkey", "qualifier")))
