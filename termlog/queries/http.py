"""HTTP access-log reports over the whole cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlog.functions.logtypes import HTTP_ACCESS, LogType
from termlog.operators import http as H
from termlog.operators import searches
from termlog.operators import visitors as V
from termlog.operators.events import flattened_log
from termlog.operators.graph import pagerank
from termlog.operators.requests import typed_requests, write_requests
from termlog.operators.syslog import error_context
from termlog.queries.cells import cells
from termlog.queries.common import scratch_dir
from termlog.queries.logs import api_events, syslog_events
from termlog.queries.terms import variant_counts
from termlog.session import cut_lineage

HTTP_QUALIFIER = "p-http_access-json-1"

# The HTTP type plus the payload's own timestamp member.
HTTP_WITH_PAYLOAD_TIME = LogType("http_access", HTTP_ACCESS.columns + (("payload_timestamp", ("timestamp",)),))

# The HTTP type plus the request's method.
HTTP_WITH_METHOD = LogType("http_access", HTTP_ACCESS.columns + (("method", ("request", "method")),))


def http_events(spark: SparkSession, tables_dir: str, log_type: LogType = HTTP_ACCESS) -> DataFrame:
    return flattened_log(cells(spark, tables_dir), log_type, HTTP_QUALIFIER)


def flatten_http_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid HTTP access event, flattened to header plus 13 body columns."""
    return http_events(spark, tables_dir).select(
        "rowkey", "h_id", "h_timestamp", "h_yearmonthday", "prefix", "host", *HTTP_ACCESS.output_columns
    )


def http_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day, producer and status class."""
    return H.daily_status(http_events(spark, tables_dir))


def http_path_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and tail durations per path and day."""
    return H.path_latency(http_events(spark, tables_dir))


def http_path_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail durations per path and day, bounded memory."""
    return H.path_latency_approx(http_events(spark, tables_dir))


def http_top_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most requested paths of each UTC day."""
    return H.top_paths_daily(http_events(spark, tables_dir))


def http_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per session cookie, cut at gaps over thirty minutes."""
    return H.visits(http_events(spark, tables_dir))


def http_session_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per UTC day with average requests and length."""
    return H.session_daily(H.visits(http_events(spark, tables_dir)))


def approx_daily_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cookies and clients per UTC day."""
    return H.approx_daily_cookies(http_events(spark, tables_dir))


def http_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty busiest originating clients of each UTC day."""
    return H.top_clients(http_events(spark, tables_dir))


def http_heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with at least one percent of all requests, bounded memory."""
    return H.heavy_hitter_clients(http_events(spark, tables_dir))


def http_error_rate_host_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error share per host and UTC hour."""
    return H.error_rate_host_hour(http_events(spark, tables_dir))


def http_referer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referring site."""
    return H.referer_hosts(http_events(spark, tables_dir))


def http_path_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive page pairs within visits with their probabilities."""
    return H.path_transitions(http_events(spark, tables_dir))


def path_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of paths over the visitors' navigation graph."""
    t = H.path_transitions(http_events(spark, tables_dir))
    r = pagerank(t, "from_path", "to_path", "transitions")
    return r.select(F.col("node").alias("path"), "rank")


def visitor_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session cookies joined into visitors through shared remember-me tokens."""
    return V.stitched_visitors(http_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of visitors and how many of each come back in later weeks."""
    http = cut_lineage(http_events(spark, tables_dir).select("jsessionid", "rememberme", "h_timestamp"))
    return H.visitor_retention(http, V.stitched_visitors(http))


def similar_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each job advert, the ten others that most share its visitors."""
    http = cut_lineage(http_events(spark, tables_dir).select("jsessionid", "rememberme", "path").distinct())
    return V.similar_items(V.advert_views(http, V.stitched_visitors(http))).withColumnRenamed("item", "path")


def search_findability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What members' searches find among profile entries, with and without the dictionary."""
    return searches.search_findability(http_events(spark, tables_dir), variant_counts(spark, tables_dir))


def typed_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All HTTP and API requests, written as one typed table with unfit values beside it."""
    requests = typed_requests(http_events(spark, tables_dir, HTTP_WITH_METHOD), api_events(spark, tables_dir))
    path = scratch_dir(spark, "request-log")
    return write_requests(requests, f"{path}/requests", f"{path}/unfit").drop("unfit_texts")


def http_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts with subtotals per day and producer, per day, and overall."""
    return H.status_rollup(http_events(spark, tables_dir))


def http_bytes_by_content_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per UTC day and media type."""
    return H.bytes_by_content_type(http_events(spark, tables_dir))


def http_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, HTTP events lacking each header or cookie field."""
    return H.field_completeness(http_events(spark, tables_dir))


def user_agent_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, cookies and traffic share per exact user-agent string."""
    return H.user_agent_breakdown(http_events(spark, tables_dir))


def slowest_requests_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred slowest requests of each UTC day."""
    return H.slowest_requests(http_events(spark, tables_dir))


def http_event_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About one percent of HTTP events, chosen independently per event."""
    return H.sample_events(http_events(spark, tables_dir), fraction, seed)


def payload_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload timestamp against key time for HTTP events, per producer."""
    return H.clock_skew(http_events(spark, tables_dir, HTTP_WITH_PAYLOAD_TIME))


def http_error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failed request, the last error its host had logged before."""
    return error_context(http_events(spark, tables_dir), syslog_events(spark, tables_dir))


def http_pseudonymized_export(spark: SparkSession, tables_dir: str, secret: str = "demo-secret") -> DataFrame:
    """Write the requests with pseudonyms as files for outside analysts, and read them back."""
    path = scratch_dir(spark, "http-export")
    H.pseudonymized(http_events(spark, tables_dir), secret).write.parquet(path)
    return spark.read.parquet(path)
