"""Payload inventory, error context and pseudonyms against plain Python."""

import json
import os
import random
import re
from collections import defaultdict

import pytest

from termlog.functions.pseudonyms import pseudonym
from termlog.operators.payloads import members
from termlog.queries import cells, http, logs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_members():
    # made-up payloads, some broken on purpose
    assert set(members(' {"a/b": {"~": 1e999, "c": [{"d": 1}]}, "A": null, "a": true, "a": "x"} tail')) == {
        ("/a~1b", "object"), ("/a~1b/~0", "number"), ("/a~1b/c", "array"), ("/A", "null"), ("/a", "string")}
    assert set(members('{"": {}, "n": ' + "9" * 5000 + ', "\\ud800": 1}')) == {("/", "object"), ("/n", "number"), ("/�", "number")}
    for bad in ("", "  ", "[1]", "null", '{"a": 01}', "{'a': 1}", '{"a": NaN}', '{"a": 1', '{"a": "\t"}', '{"a": ' * 100_000):
        assert list(members(bad)) == []


def test_inventory_counts_every_payload(spark, tables):
    newest = {}
    for r in cells.cells(spark, tables).where("family = 'system'").collect():
        if r.cell_ts >= newest.get((r.rowkey, r.qualifier), (-1,))[0]:
            newest[r.rowkey, r.qualifier] = r.cell_ts, bytes(r.value)
    want = defaultdict(list)

    def walk(qualifier, key_ms, path, value):
        for name, v in value.items():
            kind = ("object" if isinstance(v, dict) else "array" if isinstance(v, list) else "string" if isinstance(v, str)
                    else "null" if v is None else "boolean" if isinstance(v, bool) else "number")
            at = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            want[qualifier, at, kind].append(key_ms)
            if isinstance(v, dict):
                walk(qualifier, key_ms, at, v)

    for (rowkey, qualifier), (_, value) in newest.items():
        try:
            payload, _ = json.JSONDecoder().raw_decode(value.decode("utf-8", "replace").lstrip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(payload, dict):
            key = re.fullmatch(r"[0-9]+-[^-]*-[^-]*-([0-9]{1,18})-[^-]*-[^-]*", rowkey)
            walk(qualifier, int(key[1]) if key else None, "", payload)
    got = {(r.qualifier, r.path, r.kind): (r.events, r.first_ms, r.last_ms) for r in cells.payload_field_inventory(spark, tables).collect()}
    assert got == {
        member: (len(times), min((t for t in times if t is not None), default=None), max((t for t in times if t is not None), default=None))
        for member, times in want.items()
    }


def latest(errors, host, ts):
    return max(((t, key) for t, key in errors[host] if t <= ts), key=lambda e: (e[0], [-ord(c) for c in e[1]]), default=(None, None))


def test_error_context(spark, tables):
    errors, messages = defaultdict(list), {}
    for r in logs.syslog_events(spark, tables).collect():
        if re.fullmatch("[+-]?[0-9]+", r.severity or "") and 0 <= int(r.severity) <= 3:
            errors[r.host].append((r.h_timestamp, r.rowkey))
            messages[r.rowkey] = r.message
    failed = [r for r in http.http_events(spark, tables).collect() if re.fullmatch("5[0-9]{2}", r.status or "")]
    want = set()
    for r in failed:
        ts, key = latest(errors, r.host, r.h_timestamp)
        want.add((r.rowkey, r.host, r.h_timestamp, r.path, r.status, key, None if key is None else r.h_timestamp - ts, messages.get(key)))
    got = http.http_error_context(spark, tables).collect()
    assert len(got) == len(failed) and {tuple(r) for r in got} == want


def test_pseudonyms(spark, tables):
    events = {r.rowkey: r for r in http.http_events(spark, tables).collect()}
    pairs = defaultdict(set)
    export = http.http_pseudonymized_export(spark, tables).collect()
    assert len(export) == len(events)
    for r in export:
        e = events[r.rowkey]
        client = (e["x-forwarded-for"] or "").split(",")[0].strip()
        for column, value in (("cookie", e.jsessionid), ("token", e.rememberme), ("client", client)):
            assert (r[column] is None) == (not value)
            pairs[column].add((value or None, r[column]))
    for found in pairs.values():
        assert len(found) == len({v for v, _ in found}) == len({p for _, p in found})
    one = spark.createDataFrame([("x",)], "v string")
    first, again, other = (one.select(pseudonym(one.v, s, "client").alias("p")) for s in ("one-secret", "one-secret", "another"))
    assert first.first().p == again.first().p != other.first().p
    assert "one-secret" not in first._jdf.queryExecution().toString()
