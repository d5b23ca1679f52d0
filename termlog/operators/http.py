"""Reports over flattened HTTP access events.

Input is the output of `flatten(events, HTTP_ACCESS)`: rowkey, header columns
(h_timestamp, h_yearmonthday, ...), prefix, host and the 13 body columns.
Every report is an aggregate with a partial (map-side) phase; rankings rank
aggregated rows, and per-day top-k use row_number with a filter, which Spark
turns into a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlog.functions.keys import parse_decimal_long
from termlog.functions.pseudonyms import pseudonym
from termlog.functions.times import MS_PER_HOUR, floor_to, utc_date
from termlog.operators.sequences import assign_sessions, with_neighbours

VISIT_GAP_MS = 1_800_000
MS_PER_WEEK = 7 * 24 * MS_PER_HOUR
#: 5 January 1970, the first Monday of epoch time.
FIRST_MONDAY_MS = 4 * 24 * MS_PER_HOUR


def status_class(status: Column | str = "status") -> Column:
    """'2xx' etc. for a status of exactly three digits, else null."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.rlike(r"^[0-9]{3}\z"), F.concat(F.substring(s, 1, 1), F.lit("xx")))


def client_address(xff: Column | str = "x-forwarded-for") -> Column:
    """Originating client: first comma-separated item of X-Forwarded-For,
    trimmed; null when missing or empty."""
    c = F.col(xff) if isinstance(xff, str) else xff
    first = trim_space(F.substring_index(c, ",", 1))
    return F.when(first != "", first)


def trim_space(c: Column) -> Column:
    """Leading and trailing white space (space, tab, line breaks, form feed) removed."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def non_empty(col: str) -> Column:
    return F.when(F.col(col) != "", F.col(col))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order` (row_number)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def daily_status(http: DataFrame) -> DataFrame:
    return http.groupBy(
        F.col("h_yearmonthday").alias("day"), "prefix", status_class().alias("status_class")
    ).agg(F.count(F.lit(1)).alias("requests"))


def nearest_rank_percentiles(
    df: DataFrame, group: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value with at least p% of
    the group's values at or below it. Null values are ignored.

    Values are first counted per (group, value), so a hot group becomes one row
    per distinct value before the cumulative window.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(*group)
    w_cum = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("_total", F.sum("_n").over(w_all)).withColumn("_cum", F.sum("_n").over(w_cum))
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return c.groupBy(*group).agg(F.first("_total").alias("values"), *aggs)


def path_latency(http: DataFrame) -> DataFrame:
    d = http.select("path", F.col("h_yearmonthday").alias("day"), parse_decimal_long("duration").alias("d"))
    p = nearest_rank_percentiles(d, ["path", "day"], "d", {"p50": 50, "p95": 95, "p99": 99})
    return p.select("path", "day", F.col("values").alias("requests"), "p50", "p95", "p99")


def path_latency_approx(http: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles in bounded memory (rank error about 1/accuracy)."""
    d = http.select("path", F.col("h_yearmonthday").alias("day"), parse_decimal_long("duration").alias("d"))
    q = d.where(F.col("d").isNotNull()).groupBy("path", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "path", "day", "requests",
        F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95"), F.get("q", 2).alias("p99"),
    )


def top_paths_daily(http: DataFrame, k: int = 10) -> DataFrame:
    per = (
        http.where(F.col("path").isNotNull())
        .groupBy(F.col("h_yearmonthday").alias("day"), "path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    top = top_k_per_group(per, ["day"], [F.desc("requests"), F.asc("path")], k)
    return top.select("day", "rank", "path", "requests")


def session_requests(http: DataFrame, columns: tuple[str, ...] = ("path",)) -> DataFrame:
    """Requests with a non-empty session cookie: their time, `columns` and visit start."""
    r = http.where(F.col("jsessionid").isNotNull() & (F.col("jsessionid") != "")).select(
        "rowkey", "jsessionid", "h_timestamp", *columns
    )
    return assign_sessions(r, "jsessionid", "h_timestamp", "rowkey", VISIT_GAP_MS, out="start_ms")


def visits(http: DataFrame) -> DataFrame:
    """One row per visit: jsessionid, start_ms, end_ms, requests, distinct paths.

    One aggregation chain: per (visit, path) first, which also spreads a hot
    visit over its paths, then per visit.
    """
    r = session_requests(http)
    per_path = r.groupBy("jsessionid", "start_ms", "path").agg(
        F.count(F.lit(1)).alias("_n"), F.max("h_timestamp").alias("_end")
    )
    return per_path.groupBy("jsessionid", "start_ms").agg(
        F.max("_end").alias("end_ms"),
        F.sum("_n").alias("requests"),
        F.count("path").alias("paths"),
    )


def session_daily(visit_rows: DataFrame) -> DataFrame:
    return visit_rows.groupBy(utc_date("start_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("jsessionid").alias("cookies"),
        F.avg("requests").alias("mean_requests"),
        F.avg(F.col("end_ms") - F.col("start_ms")).alias("mean_length_ms"),
    )


def approx_daily_cookies(http: DataFrame, rsd: float = 0.01) -> DataFrame:
    return http.groupBy(F.col("h_yearmonthday").alias("day")).agg(
        F.approx_count_distinct(non_empty("jsessionid"), rsd).alias("cookies"),
        F.approx_count_distinct(client_address(), rsd).alias("clients"),
    )


def top_clients(http: DataFrame, k: int = 20) -> DataFrame:
    per = (
        http.select(F.col("h_yearmonthday").alias("day"), client_address().alias("client"), non_empty("jsessionid").alias("c"))
        .where(F.col("client").isNotNull())
        .groupBy("day", "client")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("c").alias("cookies"))
    )
    top = top_k_per_group(per, ["day"], [F.desc("requests"), F.asc("client")], k)
    return top.select("day", "rank", "client", "requests", "cookies")


def error_rate_host_hour(http: DataFrame) -> DataFrame:
    err = F.col("status").rlike(r"^5[0-9]{2}\z")
    agg = http.groupBy("host", floor_to("h_timestamp", MS_PER_HOUR).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(err, 1)).alias("errors")
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def referer_host(referer: Column | str = "referer") -> Column:
    """Host of an http(s) referer, lower-cased; null for other forms."""
    r = F.col(referer) if isinstance(referer, str) else referer
    pattern = r"^(?i)https?://([^/?#:]*)"
    return F.when(r.rlike(pattern), F.lower(F.regexp_extract(r, pattern, 1)))


def referer_hosts(http: DataFrame, own_host: str = "www.example.com") -> DataFrame:
    agg = http.groupBy(referer_host().alias("referer_host")).agg(F.count(F.lit(1)).alias("requests"))
    return agg.withColumn("internal", F.coalesce(F.col("referer_host") == own_host, F.lit(False)))


def path_transitions(http: DataFrame) -> DataFrame:
    """Consecutive page pairs within visits, with transition probabilities."""
    r = session_requests(http).where(F.col("path").isNotNull())
    n = with_neighbours(r, "jsessionid", "h_timestamp", "rowkey", ["path", "start_ms"])
    pairs = n.where(F.col("next").isNotNull() & (F.col("next.start_ms") == F.col("start_ms"))).select(
        F.col("path").alias("from_path"), F.col("next.path").alias("to_path")
    )
    counts = pairs.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_path").agg(F.sum("transitions").alias("_out"))
    return counts.join(totals, "from_path").select(
        "from_path", "to_path", "transitions", (F.col("transitions") / F.col("_out")).alias("probability")
    )


def status_rollup(http: DataFrame) -> DataFrame:
    """Counts per (day, prefix, status_class) with subtotals per (day, prefix),
    per day and overall. The finest level is aggregated first; the rollup then
    runs over those aggregates."""
    base = daily_status(http)
    r = base.rollup("day", "prefix", "status_class").agg(
        F.sum("requests").alias("requests"),
        F.grouping("day").alias("_gd"),
        F.grouping("prefix").alias("_gp"),
        F.grouping("status_class").alias("_gs"),
    )
    level = (F.lit(3) - F.col("_gd") - F.col("_gp") - F.col("_gs")).cast("int")
    return r.select(level.alias("level"), "day", "prefix", "status_class", F.col("requests").cast("bigint").alias("requests"))


def bytes_by_content_type(http: DataFrame) -> DataFrame:
    media = F.lower(trim_space(F.substring_index(F.col("content-type"), ";", 1)))
    return http.groupBy(F.col("h_yearmonthday").alias("day"), media.alias("media_type")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(parse_decimal_long("size")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def field_completeness(http: DataFrame) -> DataFrame:
    def missing(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull() | (F.col(c) == ""), 1))

    return http.groupBy(F.col("h_yearmonthday").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        missing("query").alias("no_query"),
        missing("referer").alias("no_referer"),
        missing("user-agent").alias("no_user_agent"),
        missing("jsessionid").alias("no_jsessionid"),
        missing("rememberme").alias("no_rememberme"),
    )


def user_agent_breakdown(http: DataFrame) -> DataFrame:
    per = http.groupBy(F.col("user-agent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(non_empty("jsessionid")).alias("cookies")
    )
    total = http.select(F.count(F.lit(1))).scalar()
    return per.withColumn("share", F.col("requests") / total)


def slowest_requests(http: DataFrame, k: int = 100) -> DataFrame:
    d = http.select(
        F.col("h_yearmonthday").alias("day"), "rowkey", "host", "path", "status",
        parse_decimal_long("duration").alias("duration"),
    ).where(F.col("duration").isNotNull())
    top = top_k_per_group(d, ["day"], [F.desc("duration"), F.asc("rowkey")], k)
    return top.select("day", "rank", "rowkey", "host", "path", "status", "duration")


def sample_events(http: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Independent Bernoulli sample keyed by a seeded hash of the row key, so a
    seed always selects the same rows whatever the partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("rowkey")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return http.where(u < F.lit(fraction)).select("rowkey", "prefix", "h_timestamp", "path", "status")


def payload_time_ms(ts: Column | str) -> Column:
    """Epoch ms of 'yyyy-MM-ddTHH:mm:ss' followed by a '+hhmm'/'-hhmm' offset; else null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z")
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(ok, F.unix_millis(parsed))


def clock_skew(http_with_ts: DataFrame) -> DataFrame:
    d = http_with_ts.withColumn("_t", payload_time_ms("payload_timestamp")).withColumn(
        "skew", F.col("_t") - F.col("h_timestamp")
    )
    return d.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("unusable"),
        F.min("skew").alias("min_skew"),
        F.max("skew").alias("max_skew"),
        F.avg("skew").alias("mean_skew"),
    )


def heavy_hitter_clients(http: DataFrame, share: float = 0.01, tracked: int = 4096) -> DataFrame:
    """Clients with at least `share` of all requests, from Spark's frequent-items
    sketch of at most `tracked` clients."""
    c = http.select(client_address().alias("client")).where(F.col("client").isNotNull())
    top = c.agg(
        F.expr(f"approx_top_k(client, {int(1 / share) + 1}, {tracked})").alias("top"), F.count("*").alias("requests")
    )
    found = top.select(F.inline("top"), (F.col("requests") * share).alias("least"))
    return found.where(F.col("count") >= F.col("least")).select(F.col("item").alias("client"), F.col("count").alias("requests"))


def visitor_retention(http: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per week of a visitor's first request and each later week, how many came back.

    `visitors` maps each jsessionid to its visitor. Weeks begin on Monday, 00:00 UTC.
    """
    time = F.col("h_timestamp")
    weeks = http.select("jsessionid", (time - F.pmod(time - F.lit(FIRST_MONDAY_MS), F.lit(MS_PER_WEEK))).alias("week_ms")).distinct()
    seen = weeks.join(visitors.select("jsessionid", "visitor"), "jsessionid").groupBy("visitor").agg(
        F.min("week_ms").alias("cohort_week_ms"), F.collect_set("week_ms").alias("weeks")
    )
    active = seen.select("cohort_week_ms", F.explode("weeks").alias("week_ms")).groupBy("cohort_week_ms", "week_ms").agg(
        F.count(F.lit(1)).alias("active")
    )
    size = F.max(F.when(F.col("week_ms") == F.col("cohort_week_ms"), F.col("active"))).over(Window.partitionBy("cohort_week_ms"))
    return active.withColumn("visitors", size).select(
        "cohort_week_ms", "week_ms",
        F.expr(f"(week_ms - cohort_week_ms) div {MS_PER_WEEK}").alias("weeks_later"),
        "visitors", "active", (F.col("active") / F.col("visitors")).alias("share"),
    )


def pseudonymized(http: DataFrame, secret: str) -> DataFrame:
    """Requests for outside analysts: cookies, tokens and client addresses as pseudonyms.

    Columns that may hold other personal data (query, referer, forwarding addresses)
    are left out.
    """
    return http.select(
        "rowkey", "h_timestamp", "host", "path", F.col("user-agent").alias("user_agent"), "status", "duration", "size",
        pseudonym(non_empty("jsessionid"), secret, "cookie").alias("cookie"),
        pseudonym(non_empty("rememberme"), secret, "token").alias("token"),
        pseudonym(client_address(), secret, "client").alias("client"),
    )
