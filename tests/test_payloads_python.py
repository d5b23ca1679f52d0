"""Payload validity and flattening checked against Python's json module on
every event of the tables (key validity and salts as the archive reads)."""

import json
import os
import re

import pytest

from termlog.queries import cells as Q
from termlog.queries import http as H

WS = " \t\n\r"
_decoder = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def first_object(text):
    """The first JSON object of the text after leading white space, or None."""
    s = text.lstrip(WS)
    if not s.startswith("{"):
        return None
    try:
        obj, _ = _decoder.raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


HTTP_PATHS = {
    "id": ("id",), "path": ("request", "path"), "query": ("request", "query"), "protocol": ("request", "protocol"),
    "referer": ("request", "headers", "Referer"), "user-agent": ("request", "headers", "User-Agent"),
    "x-forwarded-for": ("request", "headers", "X-Forwarded-For"),
    "jsessionid": ("request", "headers", "Cookie", "JSESSIONID"),
    "rememberme": ("request", "headers", "Cookie", "rememberMe"),
    "status": ("response", "status"), "duration": ("response", "duration"), "size": ("response", "size"),
    "content-type": ("response", "Content-Type"),
}


def http_ok(obj):
    if obj is None:
        return False
    for parent in [("request",), ("request", "headers"), ("request", "headers", "Cookie"), ("response",)]:
        v = get(obj, *parent)
        if v is not None and not isinstance(v, dict):
            return False
    return True


KEY = re.compile(r"^[0-9]+-[^-]*-[^-]*-[0-9]{1,18}-[^-]*-[^-]*$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def events(spark, tables):
    return [r.asDict() for r in Q.unpivot_cells(spark, tables).collect()]


def test_malformed_payloads(spark, tables, events):
    exp = set()
    for e in events:
        t = e["qualifier"].split("-")
        if len(t) != 4 or t[1] not in ("http_access", "syslog"):
            continue
        obj = first_object(e["payload"])
        ok = http_ok(obj) if t[1] == "http_access" else obj is not None
        if not ok:
            exp.add((e["rowkey"], e["qualifier"]))
    got = {(r.rowkey, r.qualifier) for r in Q.malformed_payloads(spark, tables).collect()}
    assert got == exp


def flat_expected(events, qualifier, columns, ok):
    out = {}
    for e in events:
        if e["qualifier"] != qualifier or not KEY.match(e["rowkey"]) or not re.match(r"^[0-9]-", e["rowkey"]):
            continue
        obj = first_object(e["payload"])
        if not ok(obj):
            continue
        out[e["rowkey"]] = tuple(leaf(get(obj, *path)) for path in columns.values())
    return out


def test_flatten_syslog(spark, tables, events):
    cols = {c: (c,) for c in ["facility", "severity", "message"]}
    exp = flat_expected(events, "p-syslog-json-1", cols, lambda o: o is not None)
    got = {r.rowkey: (r.facility, r.severity, r.message) for r in Q.flatten_syslog(spark, tables).collect()}
    assert got == exp


def test_flatten_api_access(spark, tables, events):
    names = ["endpoint", "method", "status", "latency_ms", "client_id", "bytes"]
    exp = flat_expected(events, "p-api_access-json-1", {c: (c,) for c in names}, lambda o: o is not None)
    got = {r.rowkey: tuple(r[c] for c in names) for r in Q.flatten_api_access(spark, tables).collect()}
    assert got == exp


def test_flatten_http_access(spark, tables, events):
    exp = flat_expected(events, "p-http_access-json-1", HTTP_PATHS, http_ok)
    got = {r.rowkey: tuple(r[c] for c in HTTP_PATHS) for r in H.flatten_http_access(spark, tables).collect()}
    assert got == exp
