"""The archive job end to end, and the cell-level rules it relies on."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termlog.operators.events import classify_events, flatten, log_events, malformed_flag
from termlog.functions.logtypes import HTTP_ACCESS, SYSLOG
from termlog.sources.cells import key_range_scan, salted_prefix_scan

SCHEMA = "rowkey string, family string, qualifier string, cell_ts bigint, value binary"

# An HTTP access payload with invented addresses, cookies and agent.
HTTP_PAYLOAD = {
    "id": "-", "timestamp": "2026-09-21T19:00:01+0200", "pid": "1",
    "ip": {"remote": "192.0.2.1", "local": "192.0.2.2"},
    "request": {"client": "192.0.2.2", "method": "GET", "path": "/home", "query": "?page=2",
                "protocol": "HTTP/1.1",
                "headers": {"Referer": "http://example.com/a", "User-Agent": "Agent/1.0 (test, like this)",
                            "X-Forwarded-For": "198.51.100.7, 203.0.113.9",
                            "Cookie": {"JSESSIONID": "session-1", "rememberMe": "remember-1"}}},
    "response": {"status": "200", "duration": "15", "size": "512", "Content-Type": "text/plain"},
}
SYSLOG_PAYLOAD = {"facility": "1", "severity": "1", "message": "disk almost full"}
TS = 1790010000123


def cells(spark, rows):
    fixed = [(k, f, q, t, v.encode("utf-8") if isinstance(v, str) else v) for k, f, q, t, v in rows]
    return spark.createDataFrame(fixed, SCHEMA)


@pytest.fixture
def golden(spark):
    return cells(spark, [
        (f"1-shop-nginx-{TS}-web7-0000beef", "system", "p-http_access-json-1", TS, json.dumps(HTTP_PAYLOAD, indent=2)),
        (f"1-shop-cron-{TS}-web7-0000cafe", "system", "p-syslog-json-1", TS, json.dumps(SYSLOG_PAYLOAD, indent=2)),
    ])


def test_salted_scan_bounds_salts_and_prefixes(spark):
    start, end = 1790000000000, 1790000000100
    p = '{"facility": "1", "severity": "1", "message": "m"}'
    rows = []
    for i, t in enumerate([start - 1, start, end - 1, end]):
        rows.append((f"0-pool-apache-{t}-h-{i:08x}", "system", "p-syslog-json-1", t, p))
    rows += [
        (f"9-pool-apache-{start}-h-a0000009", "system", "p-syslog-json-1", start, p),
        (f"10-pool-apache-{start}-h-a0000010", "system", "p-syslog-json-1", start, p),
        (f"3-pool-apache2-{start}-h-a0000003", "system", "p-syslog-json-1", start, p),
        (f"4-pool-apache-{start}-web-03-a0000004", "system", "p-syslog-json-1", start, p),
    ]
    df = cells(spark, rows)
    got = {r.rowkey for r in salted_prefix_scan(df, " pool-apache, ,pool-apache", start, end).collect()}
    assert got == {
        f"0-pool-apache-{start}-h-00000001", f"0-pool-apache-{end - 1}-h-00000002",
        f"9-pool-apache-{start}-h-a0000009", f"4-pool-apache-{start}-web-03-a0000004",
    }
    # the hyphenated host is scanned but rejected by the decoder
    reasons = {r.rowkey: r.reason for r in classify_events(log_events(salted_prefix_scan(df, "pool-apache", start, end))).collect()}
    assert reasons[f"4-pool-apache-{start}-web-03-a0000004"] == "bad_key"
    with pytest.raises(ValueError):
        salted_prefix_scan(df, ",", start, end)
    # numeric comparison when the bounds have other widths
    assert salted_prefix_scan(df, "pool-apache", 999, end).count() == 5


def test_key_range_is_half_open_byte_order(spark):
    df = cells(spark, [("a", "system", "q", 1, "x"), ("b", "system", "q", 1, "x"), ("c", "system", "q", 1, "x")])
    assert {r.rowkey for r in key_range_scan(df, "a", "c").collect()} == {"a", "b"}
    assert {r.rowkey for r in key_range_scan(df, "", "b").collect()} == {"a"}
    assert {r.rowkey for r in key_range_scan(df, "b", "").collect()} == {"b", "c"}


def test_versions_families_and_payload_shapes(spark):
    k = "1-pool-apache-1790000000000-h-"
    q = "p-syslog-json-1"
    # made-up payloads for the test, several deliberately broken (truncated,
    # wrong top-level types, single quotes, an invalid UTF-8 byte)
    rows = [
        (k + "00000001", "system", q, 1, '{"message": "old"}'),
        (k + "00000001", "system", q, 2, '{"message": "new"}'),
        (k + "00000001", "domain", q, 3, '{"message": "other family"}'),
        (k + "00000002", "system", q, 1, '{"message": "truncated"'),
        (k + "00000003", "system", q, 1, "[1]"),
        (k + "00000004", "system", q, 1, "null"),
        (k + "00000005", "system", q, 1, "   "),
        (k + "00000006", "system", q, 1, "{'message': 'single'}"),
        (k + "00000007", "system", q, 1, '{"message": "a\\tb", "severity": 3} trailing'),
        (k + "00000008", "system", q, 1, ""),
        (k + "00000009", "system", "p-api_access-json-1", 1, '{"endpoint": "/x"}'),
        (k + "0000000a", "system", "p-http_access-json-1", 1, '{"request": {"headers": {"referer": "r"}}}'),
        (k + "0000000b", "system", "p-http_access-json-1", 1, '{"request": "str"}'),
        (k + "0000000c", "system", q, 1, b'{"message": "bad \xff byte"}'),
    ]
    df = cells(spark, rows)
    ev = log_events(df)
    by_key = {r.rowkey[-2:]: r for r in classify_events(ev).collect()}
    assert "08" not in by_key  # empty value: no event
    assert by_key["01"].reason is None and json.loads(by_key["01"].payload)["message"] == "new"
    for bad in ["02", "03", "04", "05", "06", "0b"]:
        assert by_key[bad].reason == "malformed", bad
    assert by_key["07"].reason is None and by_key["0a"].reason is None
    assert by_key["09"].reason == "unrouted"
    assert "�" in by_key["0c"].payload and by_key["0c"].reason is None
    flagged = {r.rowkey[-2:] for r in malformed_flag(ev).where("malformed").collect()}
    assert flagged == {"02", "03", "04", "05", "06", "0b"}
    sys_rows = {r.rowkey[-2:]: r for r in flatten(ev, SYSLOG).collect()}
    assert sys_rows["07"].message == "a\tb" and sys_rows["07"].severity == "3"
    http_rows = {r.rowkey[-2:]: r for r in flatten(ev, HTTP_ACCESS).collect()}
    assert http_rows["0a"].referer is None and http_rows["0a"].jsessionid is None
