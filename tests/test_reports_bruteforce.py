"""HTTP, graph, sketch and typo reports checked against plain-Python versions
computed from the same flattened rows."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from termlog.queries import http as Q
from termlog.queries import logs as L
from termlog.queries import terms as TQ

GAP = 1_800_000


@pytest.fixture(scope="module")
def tables():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, tables):
    return [r.asDict() for r in Q.flatten_http_access(spark, tables).collect()]


def to_int(s):
    if s is None:
        return None
    t = s[1:] if s[:1] in "+-" else s
    return int(s) if t.isdigit() and t.isascii() else None


def nearest_rank(values, p):
    v = sorted(values)
    return v[math.ceil(p * len(v) / 100) - 1]


def py_visits(rows):
    by = defaultdict(list)
    for r in rows:
        if r["jsessionid"]:
            by[r["jsessionid"]].append(r)
    out = {}
    for c, rs in by.items():
        rs.sort(key=lambda r: (r["h_timestamp"], r["rowkey"]))
        cur = []
        for r in rs:
            if cur and r["h_timestamp"] - cur[-1]["h_timestamp"] > GAP:
                out[(c, cur[0]["h_timestamp"])] = cur
                cur = []
            cur.append(r)
        out[(c, cur[0]["h_timestamp"])] = cur
    return out


def test_sessions(spark, tables, rows):
    visits = py_visits(rows)
    exp = {
        k: (v[-1]["h_timestamp"], len(v), len({r["path"] for r in v if r["path"] is not None}))
        for k, v in visits.items()
    }
    got = {(r.jsessionid, r.start_ms): (r.end_ms, r.requests, r.paths) for r in Q.http_sessions(spark, tables).collect()}
    assert got == exp


def test_transitions_and_pagerank(spark, tables, rows):
    trans = Counter()
    for v in py_visits(rows).values():
        paths = [r["path"] for r in v if r["path"] is not None]
        trans.update(zip(paths, paths[1:]))
    got = {(r.from_path, r.to_path): r.transitions for r in Q.http_path_transitions(spark, tables).collect()}
    assert got == dict(trans)
    nodes = sorted({p for pair in trans for p in pair})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in trans.items():
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        s = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (s + dangling / n)
    ranks = {row.path: row.rank for row in Q.path_pagerank(spark, tables).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for p, i in idx.items():
        assert abs(ranks[p] - r[i]) < 1e-9


def test_top_paths_clients_and_slowest(spark, tables, rows):
    per_day = defaultdict(Counter)
    for r in rows:
        if r["path"] is not None:
            per_day[r["h_yearmonthday"]][r["path"]] += 1
    exp = set()
    for d, c in per_day.items():
        for i, (p, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:10]):
            exp.add((d, i + 1, p, n))
    assert {tuple(r) for r in Q.http_top_paths_daily(spark, tables).collect()} == exp

    slow = defaultdict(list)
    for r in rows:
        d = to_int(r["duration"])
        if d is not None:
            slow[r["h_yearmonthday"]].append((-d, r["rowkey"].encode(), r))
    exp = set()
    for day, xs in slow.items():
        for i, (nd, _, r) in enumerate(sorted(xs, key=lambda x: (x[0], x[1]))[:100]):
            exp.add((day, i + 1, r["rowkey"], -nd))
    got = {(r.day, r.rank, r.rowkey, r.duration) for r in Q.slowest_requests_topk(spark, tables).collect()}
    assert got == exp


def test_latency_percentiles(spark, tables, rows):
    groups = defaultdict(list)
    for r in rows:
        d = to_int(r["duration"])
        if d is not None:
            groups[(r["path"], r["h_yearmonthday"])].append(d)
    exact = {k: (len(v), nearest_rank(v, 50), nearest_rank(v, 95), nearest_rank(v, 99)) for k, v in groups.items()}
    got = {(r.path, r.day): (r.requests, r.p50, r.p95, r.p99) for r in Q.http_path_latency(spark, tables).collect()}
    assert got == exact
    for r in Q.http_path_latency_approx(spark, tables).collect():
        vals = sorted(groups[(r.path, r.day)])
        tol = max(1, math.ceil(0.01 * len(vals)))
        for p, est in ((50, r.p50), (95, r.p95), (99, r.p99)):
            rank = math.ceil(p * len(vals) / 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(x - rank) for x in ranks) <= tol


def client(r):
    x = r["x-forwarded-for"]
    if x is None:
        return None
    c = x.split(",", 1)[0].strip(" \t\n\r\f\v")
    return c or None


def test_heavy_hitters_and_approx_distinct(spark, tables, rows):
    c = Counter(client(r) for r in rows if client(r))
    n = sum(c.values())
    got = {r.client: r.requests for r in Q.http_heavy_hitter_clients(spark, tables).collect()}
    for k, v in c.items():
        if v >= 0.01 * n:
            assert k in got
    for k, v in got.items():
        assert c[k] >= 0.005 * n
        assert abs(v - c[k]) <= 0.005 * n
    cookies, clients = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["jsessionid"]:
            cookies[r["h_yearmonthday"]].add(r["jsessionid"])
        if client(r):
            clients[r["h_yearmonthday"]].add(client(r))
    for r in Q.approx_daily_cookies(spark, tables).collect():
        assert abs(r.cookies - len(cookies[r.day])) <= 0.05 * len(cookies[r.day])
        assert abs(r.clients - len(clients[r.day])) <= 0.05 * len(clients[r.day])


def test_visitor_stitching(spark, tables, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        c, t = r["jsessionid"], r["rememberme"]
        if c:
            find(("c", c))
            if t:
                parent[find(("c", c))] = find(("t", t))
    comps = defaultdict(list)
    for x in list(parent):
        if x[0] == "c":
            comps[find(x)].append(x[1])
    exp = {}
    for members in comps.values():
        v = min(members, key=lambda s: s.encode())
        for m in members:
            exp[m] = (v, len(members))
    got = {r.jsessionid: (r.visitor, r.cookies) for r in Q.visitor_stitching(spark, tables).collect()}
    assert got == exp


def test_rollup_and_sample(spark, tables, rows):
    r = Q.http_status_rollup(spark, tables).collect()
    total = [x.requests for x in r if x.level == 0]
    assert total == [len(rows)]
    by_level = Counter()
    for x in r:
        by_level[x.level] += x.requests
    assert set(by_level.values()) == {len(rows)}
    a = {x.rowkey for x in Q.http_event_sample(spark, tables, 0.01, 7).collect()}
    b = {x.rowkey for x in Q.http_event_sample(spark, tables, 0.01, 7).collect()}
    c = {x.rowkey for x in Q.http_event_sample(spark, tables, 0.01, 8).collect()}
    assert a == b and a != c
    n = len(rows)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def lev1(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, l = (a, b) if len(a) < len(b) else (b, a)
    return any(l[:i] + l[i + 1:] == s for i in range(len(l)))


def test_typo_pairs_and_components(spark, tables):
    summary = {(r.type, r.normalized): r.records for r in TQ.preferred_variant(spark, tables).collect()}
    by_type = defaultdict(list)
    for (t, n) in summary:
        if len(n) >= 5:
            by_type[t].append(n)
    exp = set()
    for t, vals in by_type.items():
        vals.sort(key=lambda s: s.encode())
        for i, a in enumerate(vals):
            for b in vals[i + 1:]:
                if lev1(a, b):
                    exp.add((t, a, b, summary[(t, a)], summary[(t, b)]))
    got = {tuple(r) for r in TQ.typo_pairs(spark, tables).collect()}
    assert got == exp
    comps = {(r.type, r.normalized): (r.component, r.size) for r in TQ.typo_components(spark, tables).collect()}
    for t, a, b, _, _ in exp:
        assert comps[(t, a)] == comps[(t, b)]
    assert set(k for k in comps) == {(t, a) for t, a, *_ in exp} | {(t, b) for t, _, b, *_ in exp}


def test_error_bursts_law(spark, tables):
    for r in L.syslog_error_bursts(spark, tables).collect():
        assert r.errors >= 20 and r.errors >= 5 * r.baseline


def status_cls(s):
    return s[0] + "xx" if s is not None and len(s) == 3 and s.isdigit() and s.isascii() else None


def test_simple_http_reports(spark, tables, rows):
    n = len(rows)
    # daily status
    exp = Counter((r["h_yearmonthday"], r["prefix"], status_cls(r["status"])) for r in rows)
    got = {(r.day, r.prefix, r.status_class): r.requests for r in Q.http_daily_status(spark, tables).collect()}
    assert got == dict(exp)
    # error rate per host and hour
    per = defaultdict(lambda: [0, 0])
    for r in rows:
        k = (r["host"], r["h_timestamp"] - r["h_timestamp"] % 3_600_000)
        per[k][0] += 1
        s = r["status"]
        per[k][1] += int(s is not None and len(s) == 3 and s[0] == "5" and s.isdigit())
    got = {(r.host, r.hour_ms): (r.requests, r.errors) for r in Q.http_error_rate_host_hour(spark, tables).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}
    # referer hosts
    def host(ref):
        if ref is None:
            return None
        low = ref.lower()
        for scheme in ("http://", "https://"):
            if low.startswith(scheme):
                rest = ref[len(scheme):]
                for i, ch in enumerate(rest):
                    if ch in "/?#:":
                        return rest[:i].lower()
                return rest.lower()
        return None
    exp = Counter(host(r["referer"]) for r in rows)
    got = {r.referer_host: r.requests for r in Q.http_referer_hosts(spark, tables).collect()}
    assert got == dict(exp)
    # bytes per content type
    exp = defaultdict(lambda: [0, 0])
    for r in rows:
        ct = r["content-type"]
        media = None if ct is None else ct.split(";", 1)[0].strip(" \t\n\r\f\v").lower()
        k = (r["h_yearmonthday"], media)
        exp[k][0] += 1
        exp[k][1] += to_int(r["size"]) or 0
    got = {(r.day, r.media_type): (r.requests, r.bytes) for r in Q.http_bytes_by_content_type(spark, tables).collect()}
    assert got == {k: tuple(v) for k, v in exp.items()}
    # user agents
    ua = defaultdict(lambda: [0, set()])
    for r in rows:
        ua[r["user-agent"]][0] += 1
        if r["jsessionid"]:
            ua[r["user-agent"]][1].add(r["jsessionid"])
    got = {r.user_agent: (r.requests, r.cookies, round(r.share, 12)) for r in Q.user_agent_breakdown(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1]), round(v[0] / n, 12)) for k, v in ua.items()}
    # top clients
    per_day = defaultdict(lambda: defaultdict(lambda: [0, set()]))
    for r in rows:
        c = client(r)
        if c:
            per_day[r["h_yearmonthday"]][c][0] += 1
            if r["jsessionid"]:
                per_day[r["h_yearmonthday"]][c][1].add(r["jsessionid"])
    exp = set()
    for d, cs in per_day.items():
        ranked = sorted(cs.items(), key=lambda x: (-x[1][0], x[0].encode()))[:20]
        for i, (c, (req, cookies)) in enumerate(ranked):
            exp.add((d, i + 1, c, req, len(cookies)))
    assert {tuple(r) for r in Q.http_top_clients(spark, tables).collect()} == exp


def test_syslog_and_api_reports(spark, tables):
    syslog = [r.asDict() for r in L.syslog_events(spark, tables).collect()]

    def is_err(s):
        v = to_int(s)
        return v is not None and 0 <= v <= 3

    hourly = defaultdict(int)
    hours = defaultdict(set)
    for r in syslog:
        h = r["h_timestamp"] - r["h_timestamp"] % 3_600_000
        hours[r["host"]].add(h)
        hourly[(r["host"], h)] += int(is_err(r["severity"]))
    exp = set()
    for hst, hs in hours.items():
        vals = sorted(hourly[(hst, h)] for h in hs)
        base = vals[math.ceil(len(vals) / 2) - 1]
        for h in hs:
            e = hourly[(hst, h)]
            if e >= 20 and e >= 5 * base:
                exp.add((hst, h, e, base))
    assert {tuple(r) for r in L.syslog_error_bursts(spark, tables).collect()} == exp

    api = [r.asDict() for r in L.api_events(spark, tables).collect()]
    groups = defaultdict(list)
    for r in api:
        groups[(r["endpoint"], r["h_yearmonthday"])].append(r)
    exp = {}
    for k, rs in groups.items():
        lat = [to_int(r["latency_ms"]) for r in rs if to_int(r["latency_ms"]) is not None]
        errs = sum(1 for r in rs if (to_int(r["status"]) or 0) >= 500)
        exp[k] = (len(rs), errs, nearest_rank(lat, 95) if lat else None)
    got = {(r.endpoint, r.day): (r.calls, r.errors, r.p95) for r in L.api_endpoint_latency(spark, tables).collect()}
    assert got == exp


def test_typo_pairs_on_long_pasted_text(spark):
    from termlog.operators.typos import edit_distance_one_pairs

    # made-up pasted paragraphs: two copies differing in one character, and one with a character dropped
    base = ("lorem ipsum dolor sit amet " * 120).strip()
    rows = [("skill", base), ("skill", base[:1500] + "X" + base[1501:]), ("skill", base[:2000] + base[2001:]),
            ("skill", "short"), ("skill", "shirt"), ("location", "short")]
    df = spark.createDataFrame(rows, "type string, normalized string")
    got = {tuple(r) for r in edit_distance_one_pairs(df).collect()}
    a, b, c = base, base[:1500] + "X" + base[1501:], base[:2000] + base[2001:]
    exp = {("skill", min(a, b), max(a, b)), ("skill", min(a, c), max(a, c)), ("skill", "shirt", "short")}
    assert got == exp
