"""Log reports recounted in plain Python from the flattened events."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from termlog.operators.events import log_events
from termlog.queries import cells, http, logs

INTEGER = re.compile("[+-]?[0-9]+")
KEY = re.compile("[0-9]+-([^-]*)-([^-]*)-([0-9]{1,18})-([^-]*)-[^-]*")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(map(repr, found)))
    return found


def test_syslog_and_api_counts(spark, tables):
    severities = Counter((r.host, r.h_timestamp // 3_600_000 * 3_600_000, r.severity) for r in logs.syslog_events(spark, tables).collect())
    assert {tuple(r[:3]): r[3] for r in rows(logs.syslog_severity_hourly(spark, tables))} == severities
    usage = defaultdict(lambda: [0, 0])
    for r in logs.api_events(spark, tables).collect():
        used = usage[r.client_id, r.h_yearmonthday]
        used[0] += 1
        used[1] += int(r.bytes) if INTEGER.fullmatch(r.bytes or "") else 0
    assert {tuple(r[:2]): list(r[2:]) for r in rows(logs.api_client_usage(spark, tables))} == usage


def test_missing_fields_and_clocks(spark, tables):
    events = http.http_events(spark, tables, http.HTTP_WITH_PAYLOAD_TIME).collect()
    missing, skews = defaultdict(lambda: [0] * 6), defaultdict(list)
    for r in events:
        fields = ("query", "referer", "user-agent", "jsessionid", "rememberme")
        day = missing[r.h_yearmonthday]
        for k, lacks in enumerate([True, *(not r[f] for f in fields)]):
            day[k] += lacks
        usable = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}", r.payload_timestamp or "", re.ASCII)
        told = int(dt.datetime.strptime(usable[0], "%Y-%m-%dT%H:%M:%S%z").timestamp() * 1000) if usable else None
        skews[r.prefix].append(None if told is None else told - r.h_timestamp)
    assert {r[0]: list(r[1:]) for r in rows(http.http_field_completeness(spark, tables))} == missing
    got = {r[0]: r[1:] for r in rows(http.payload_clock_skew(spark, tables))}
    assert got.keys() == skews.keys()
    for prefix, all_skews in skews.items():
        known = [s for s in all_skews if s is not None]
        assert got[prefix][:4] == (len(all_skews), len(all_skews) - len(known), min(known, default=None), max(known, default=None))
        assert got[prefix][4] == (pytest.approx(sum(known) / len(known)) if known else None)


def test_daily_visits(spark, tables):
    requests = defaultdict(list)
    for r in http.http_events(spark, tables).collect():
        if r.jsessionid:
            requests[r.jsessionid].append(r.h_timestamp)
    days = defaultdict(list)
    for cookie, times in requests.items():
        visit = []
        for t in [*sorted(times), None]:
            if visit and (t is None or t - visit[-1] > 1_800_000):
                days[dt.date(1970, 1, 1) + dt.timedelta(visit[0] // 86_400_000)].append((cookie, len(visit), visit[-1] - visit[0]))
                visit = []
            visit.append(t)
    got = {r[0]: r[1:] for r in rows(http.http_session_daily(spark, tables))}
    assert got == {
        day: (len(v), len({c for c, _, _ in v}), pytest.approx(sum(n for _, n, _ in v) / len(v)), pytest.approx(sum(ms for _, _, ms in v) / len(v)))
        for day, v in days.items()
    }


def test_events_sent_again(spark, tables):
    groups = defaultdict(list)
    for r in log_events(cells.cells(spark, tables)).collect():
        if key := KEY.fullmatch(r.rowkey):
            groups[(*key.groups()[:2], int(key[3]), key[4], r.qualifier, r.payload)].append((r.cell_ts, r.rowkey))
    want = set()
    for (*_, qualifier, _), copies in groups.items():
        if len(copies) > 1:
            kept = min(copies)[1]
            want.add((kept, qualifier, len(copies), tuple(sorted(k for _, k in copies if k != kept))))
    assert {(a, b, c, tuple(d)) for a, b, c, d in rows(cells.retried_event_duplicates(spark, tables))} == want
