"""Reads over the wide-column cell table.

The store is modelled as a long table of cells,
`rowkey string, family string, qualifier string, cell_ts bigint, value binary`,
one row per cell version. Row-key selections are stated on the raw key so that
Parquet row-group statistics (and any range-sorted layout of the files) prune
the scan: key ranges appear in the plan's `PushedFilters`.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["rowkey", "family", "qualifier", "cell_ts", "value"]

# Family and qualifiers the archive reads: one per log type, format json, version 1.
LOG_FAMILY = "system"
LOG_QUALIFIERS = ("p-api_access-json-1", "p-http_access-json-1", "p-syslog-json-1")

# Salts the writers spread keys over and the archive reads.
READ_SALTS = range(10)

# Key ranges in one filter. With more, the code that Spark generates for it grows
# beyond what the JVM compiles, and every row is tested by the interpreter.
MAX_KEY_RANGES = 80


def read_cells(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def key_range_scan(cells: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """Cells whose row key lies in [start, stop) in byte order; an empty bound is open.

    Spark compares strings by their UTF-8 bytes, which is the store's order.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("rowkey") >= F.lit(start))
    if stop:
        cond = cond & (F.col("rowkey") < F.lit(stop))
    return cells.where(cond)


def parse_prefixes(prefixes: str | list[str] | None) -> list[str]:
    """Comma-separated producer prefixes: items trimmed, empty items dropped,
    repeats kept once (first occurrence order). An empty list is an error."""
    if prefixes is None:
        raise ValueError("prefixes must be given")
    items = prefixes.split(",") if isinstance(prefixes, str) else list(prefixes)
    out: list[str] = []
    for item in items:
        p = item.strip()
        if p and p not in out:
            out.append(p)
    if not out:
        raise ValueError(f"no producer prefix in {prefixes!r}")
    return out


def _balanced_or(conds: list[Column]) -> Column:
    """OR of many conditions as a balanced tree, so deep lists stay shallow."""
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        conds = [
            conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i]
            for i in range(0, len(conds), 2)
        ]
    return conds[0]


def salted_prefix_scan(
    cells: DataFrame,
    prefixes: str | list[str],
    start_ms: int | None,
    end_ms: int | None,
    salts=READ_SALTS,
) -> DataFrame:
    """Cells of the listed producers whose key time lies in [start_ms, end_ms).

    A row matches when its key starts with '{salt}-{prefix}-{t}-' for a salt in
    `salts`, a listed prefix (exact) and an all-digit t in the window. The
    window is compared numerically. Key ranges on the raw key are pushed to
    the scan when both bounds have 13 digits (where byte order equals time
    order); otherwise only the '{salt}-{prefix}-' ranges are pushed; with very many
    producers, one range per salt that holds them all. The exact
    test on the key's leading pieces runs in every case. None bounds are open.
    Keys that match here may still fail full decoding (a hyphenated host,
    say); the archive rejects those later instead of missing them.
    """
    plist = parse_prefixes(prefixes)
    ranges = []
    same_width = (
        start_ms is not None
        and end_ms is not None
        and len(str(start_ms)) == 13
        and len(str(end_ms)) == 13
        and start_ms >= 0
    )
    for salt in salts:
        for p in plist:
            head = f"{salt}-{p}-"
            if same_width:
                lo, hi = f"{head}{start_ms}", f"{head}{end_ms}"
                # key times written with leading zeros sort before every 13-digit time
                ranges.append((f"{head}0", f"{head}1"))
            else:
                # every key starting with head sorts in [head, head with '-' -> '.')
                lo, hi = head, head[:-1] + "."
            ranges.append((lo, hi))
    if len(ranges) > MAX_KEY_RANGES:
        # one range per salt, from its first producer to its last
        by_salt = groupby(sorted(ranges), key=lambda r: r[0].split("-")[0])
        ranges = [(min(lo for lo, _ in of), max(hi for _, hi in of)) for of in (list(g) for _, g in by_salt)]
    within = [(F.col("rowkey") >= F.lit(lo)) & (F.col("rowkey") < F.lit(hi)) for lo, hi in ranges]
    # The exact test comes first in the conjunction: it is cheap, and the range
    # tree (there for the scan's row-group pruning, where Spark also evaluates
    # it per row) then runs only on the few rows that pass.
    exact = cells.where(prefix_window_match(plist, start_ms, end_ms, salts))
    return exact.where(_balanced_or(within))


def _quote(text: str) -> str:
    """Literal text inside a Java regex."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def prefix_window_match(plist: list[str], start_ms, end_ms, salts=READ_SALTS):
    """True when the key starts with '{salt}-{prefix}-{t}-', salt one digit in
    `salts`, prefix listed (exact), t all digits and numerically in the window."""
    alternation = "|".join(_quote(p) for p in plist)
    pattern = r"^([0-9])-(?:" + alternation + r")-([0-9]+)-"
    rk = F.col("rowkey")
    cond = rk.rlike(pattern)
    cond = cond & F.regexp_extract(rk, pattern, 1).cast("int").isin(list(salts))
    t = F.regexp_extract(rk, pattern, 2).try_cast("decimal(38,0)")
    if start_ms is not None:
        cond = cond & (t >= F.lit(int(start_ms)))
    if end_ms is not None:
        cond = cond & (t < F.lit(int(end_ms)))
    return F.coalesce(cond, F.lit(False))


def cell_time_range(cells: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Cells written in [lo, hi) (epoch ms); None bounds are open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("cell_ts") >= F.lit(int(lo)))
    if hi is not None:
        cond = cond & (F.col("cell_ts") < F.lit(int(hi)))
    return cells.where(cond)


def newest_versions(cells: DataFrame, keys=("rowkey", "family", "qualifier"), values=("value",)) -> DataFrame:
    """One row per cell: the version with the greatest cell_ts and its `values`.

    Repeated rows are copies, so they collapse. A cell has few versions (about
    1.08 per event), so a map-side partial aggregate would sort every cell to
    drop a few percent of them; hash-partitioning by cell first leaves one
    sort, after the shuffle, spread over all reducers.
    """
    return cells.repartition(*keys).groupBy(*keys).agg(
        F.max("cell_ts").alias("cell_ts"),
        *[F.max_by(value, "cell_ts").alias(value) for value in values],
    )


def log_cells(cells: DataFrame) -> DataFrame:
    """Cells of the log family and the three log qualifiers (exact match)."""
    return cells.where(
        (F.col("family") == LOG_FAMILY) & F.col("qualifier").isin(list(LOG_QUALIFIERS))
    )


def latest_log_cells(cells: DataFrame) -> DataFrame:
    """Newest version of each log cell, long form: (rowkey, qualifier, cell_ts, value)."""
    return newest_versions(log_cells(cells), keys=("rowkey", "qualifier"))


def latest_cells_wide(cells: DataFrame) -> DataFrame:
    """One wide row per row key: the newest value of each log qualifier, null when
    the row has no such cell. Empty values stay empty."""
    aggs = []
    for q in LOG_QUALIFIERS:
        is_q = F.col("qualifier") == q
        name = q.split("-")[1]
        aggs.append(F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("cell_ts"))).alias(name))
    return log_cells(cells).groupBy("rowkey").agg(*aggs)


def unpivot_cells(wide: DataFrame) -> DataFrame:
    """Wide newest-version rows to (rowkey, qualifier, value) for non-empty values."""
    names = [q.split("-")[1] for q in LOG_QUALIFIERS]
    long = wide.unpivot("rowkey", names, "type", "value")
    qual = F.concat(F.lit("p-"), F.col("type"), F.lit("-json-1"))
    return long.where(F.length("value") > 0).select("rowkey", qual.alias("qualifier"), "value")


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """Each distinct cell version once (rows equal in key and cell_ts are copies)."""
    return cells.dropDuplicates(["rowkey", "family", "qualifier", "cell_ts"])


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name: duplicates kept, no order, no shuffle."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
