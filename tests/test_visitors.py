"""Reports about visitors and their searches, compared with plain-Python versions."""

import json
import os
import random
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from termlog.functions.text import normalize_term_py
from termlog.operators.searches import query_parameter, search_findability
from termlog.operators.terms import variant_counts
from termlog.operators.visitors import similar_items
from termlog.plans.erasure import archived_with_visitors, erase_visitors, mark_erased
from termlog.queries import http
from termlog.queries.cells import cells
from termlog.queries.terms import tagged_term_sources
from termlog.sinks.files import lines_held


def similar(views, k=10):
    seen = defaultdict(set)
    for visitor, item in views:
        seen[item].add(visitor)
    out = set()
    for item, mine in seen.items():
        scored = [(-Fraction(len(mine & v), len(mine | v)), o, len(mine & v)) for o, v in seen.items() if o != item and mine & v]
        out |= {(item, r, o, common, float(-s)) for r, (s, o, common) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("crawlers,readers", [(1, 30), (3, 200), (12, 40), (2, 0)])
def test_similar_items_with_crawlers(spark, crawlers, readers):
    rng = random.Random(crawlers)
    items = [f"/jobs/{n}" for n in range(60)]
    views = {(f"crawler-{c}", i) for c in range(crawlers) for i in items if rng.random() < 0.8}
    views |= {(f"reader-{r}", i) for r in range(readers) for i in rng.sample(items, rng.randint(1, 4))}
    got = similar_items(spark.createDataFrame(sorted(views), "visitor string, item string"))
    assert {tuple(r) for r in got.collect()} == similar(views)


def test_no_views(spark):
    assert similar_items(spark.createDataFrame([], "visitor string, item string")).count() == 0


def test_similar_jobs_of_the_store(spark, sf0001, odd):
    for tables in (sf0001, odd):
        visitor = {r.jsessionid: r.visitor for r in http.visitor_stitching(spark, tables).collect()}
        rows = http.flatten_http_access(spark, tables).select("jsessionid", "path").collect()
        views = {
            (visitor[r.jsessionid], r.path) for r in rows
            if r.jsessionid and r.path and r.path.startswith("/jobs/") and r.path[6:].isascii() and r.path[6:].isdigit()
        }
        assert {tuple(r) for r in http.similar_jobs(spark, tables).collect()} == similar(views)


def test_query_parameter(spark):
    cases = {
        "?q=sql+analyst&sort=date": "sql analyst", "q=d%C3%A9v": "dév", "?a=1&q=x=y&q=z": "x=y", "?Q=a": None, "?qq=a": None,
        "?q": "", "?q=": "", "?q=%2B+%": "+ %", "?q=%zz%4": "%zz%4", "?q=%ff": None, "?q=%ED%A0%80": None,
        "??q=a": None, "": None, None: None, "?q=%E2%82%ac€": "€€", "?q=a%0Ab%00": "a\nb\0",
    }
    rows = spark.createDataFrame([(q,) for q in cases], "query string").select("query", query_parameter("query", "q").alias("text"))
    assert {r.query: r.text for r in rows.collect()} == cases


def test_findability(spark):
    terms = ["SQL", "sql", "sql", " Sql ", "java", "日本"]
    tagged = spark.createDataFrame([(t, k) for k in ("skill", "title") for t in terms if k == "skill" or t == "SQL"], "term string, type string")
    queries = ["?q=SQL", "?q=SQL", "?q=sQl", "?q=cobol", "?q=%E6%97%A5", "?p=1", None]
    got = search_findability(spark.createDataFrame([(q,) for q in queries], "query string"), variant_counts(tagged))
    assert {tuple(r) for r in got.collect()} == {
        ("SQL", "skill", 2, 1, 4, "sql"), ("SQL", "title", 2, 1, 1, "SQL"), ("sQl", "skill", 1, 0, 4, "sql"),
        ("sQl", "title", 1, 0, 1, "SQL"), ("cobol", None, 1, 0, 0, None), ("日", None, 1, 0, 0, None),
    }


def test_findability_of_the_store(spark, sf0001, odd):
    for tables in (sf0001, odd):
        records = Counter((r.type, r.term) for r in tagged_term_sources(spark, tables).collect() if r.term is not None)
        clusters = Counter()
        for (kind, term), n in records.items():
            clusters[kind, normalize_term_py(term)] += n
        for r in http.search_findability(spark, tables).collect():
            key = normalize_term_py(r.text)
            assert r.exact_records == records[r.type, r.text] <= r.found_records == clusters[r.type, key]
            assert (r.type is None) == (not key or not any(k == key for _, k in clusters))


def test_typed_requests(spark, sf0001, odd):
    def fits(text, digits):
        return text.isascii() and text.isdigit() and len(text) in digits

    for tables in (sf0001, odd):
        wanted = {}
        for r in http.flatten_http_access(spark, tables).collect():
            wanted[r.rowkey, "http_access"] = (r.h_yearmonthday, r.path, r.status, r.duration, r["size"])
        for r in http.api_events(spark, tables).collect():
            wanted[r.rowkey, "api_access"] = (r.h_yearmonthday, r.endpoint, r.status, r.latency_ms, r.bytes)
        got = http.typed_request_log(spark, tables).collect()
        assert len(got) == len(wanted)
        for r in got:
            day, path, *texts = wanted[r.rowkey, r.type]
            ok = [t is None or fits(t, d) for t, d in zip(texts, ((3,), range(1, 19), range(1, 19)))]
            assert (r.h_yearmonthday, r.path) == (day, path)
            assert [r.status, r.duration, r["size"]] == [int(t) if t is not None and good else None for t, good in zip(texts, ok)]
            assert r.unfit == [name for name, good in zip(("status", "duration", "size"), ok) if not good]


def test_unfit_values_are_kept_beside_the_table(spark):
    from termlog.operators.requests import typed_requests, write_requests

    head = "rowkey string, h_timestamp bigint, h_yearmonthday string, prefix string, host string, method string, "
    day = (1, "2026-09-01", "a-b", "h")
    web = spark.createDataFrame([("1", *day, "GET", "/", "200", "-", "12.0")], head + "path string, status string, duration string, size string")
    api = spark.createDataFrame([("2", *day, None, "/v1", " 200", None, "9" * 19)], head + "endpoint string, status string, latency_ms string, bytes string")
    path = tempfile.mkdtemp(prefix="requests-")
    write_requests(typed_requests(web, api), f"{path}/table", f"{path}/unfit")
    assert {tuple(r) for r in spark.read.parquet(f"{path}/unfit").collect()} == {
        ("1", "http_access", "duration", "-"), ("1", "http_access", "size", "12.0"),
        ("2", "api_access", "status", " 200"), ("2", "api_access", "size", "9" * 19),
    }
    assert os.path.isdir(f"{path}/table/h_yearmonthday=2026-09-01")


def request(key, cookie=None, token=None):
    """A made-up HTTP event of the store."""
    cookies = {k: v for k, v in (("JSESSIONID", cookie), ("rememberMe", token)) if v is not None}
    payload = {"request": {"path": "/a\nb", "headers": {"Cookie": cookies}}}
    return (f"3-front-nginx-1790000000000-web1-{key}", "system", "p-http_access-json-1", 1, bytearray(json.dumps(payload).encode()))


def test_erasure_follows_shared_cookies(spark):
    rows = [
        request("1", "A", "t1"), request("2", "A"), request("3", "B", "t1"), request("4", "B", "t2"), request("5", None, "t2"),
        request("6", "C", "t3"), request("7"), request("8", "", ""), request("9", None, "alone"),
        ("3-front-nginx-1790000000000-web1-10", "system", "p-syslog-json-1", 1, bytearray(b'{"message": "A t1"}')),
    ]
    store = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, cell_ts bigint, value binary")
    archived = archived_with_visitors(store)
    root = tempfile.mkdtemp(prefix="erased-") + "/archive"
    counts = {r.directory.split("/")[0]: (r.lines, r.erased, r.kept) for r in erase_visitors(archived, ["t2", "alone", "unknown"], root).collect()}
    assert counts == {"http_access": (9, 6, 3), "syslog": (1, 0, 1)}
    assert {folder.split("/")[0]: n for folder, n in lines_held(spark, root).items()} == {"http_access": 3, "syslog": 1}
    left = mark_erased(archived, ["t2", "alone"]).where("not erased").drop("erased")
    assert mark_erased(left, ["t2", "alone"]).where("erased").count() == 0
    assert mark_erased(archived, ["unknown"]).where("erased").count() == 0
