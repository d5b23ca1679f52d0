"""Weekly cohorts against a plain count over few visitors."""

import datetime as dt

from termlog.operators.http import visitor_retention


def test_weekly_cohorts(spark):
    monday = int(dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc).timestamp() * 1000)
    week = 7 * 86_400_000
    requests = [("a", monday), ("b", monday + 2 * week - 1), ("b", monday + 2 * week), ("c", monday + week - 1), ("d", monday - 1), (None, monday)]
    http = spark.createDataFrame(requests * 2, "jsessionid string, h_timestamp long")
    visitors = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")], "jsessionid string, visitor string")
    got = {tuple(r) for r in visitor_retention(http, visitors).collect()}
    assert got == {
        (monday - week, monday - week, 0, 1, 1, 1.0),
        (monday, monday, 0, 2, 2, 1.0),
        (monday, monday + week, 1, 2, 1, 0.5),
        (monday, monday + 2 * week, 2, 2, 1, 0.5),
    }
    assert visitor_retention(http.limit(0), visitors).count() == 0
