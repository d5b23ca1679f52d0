"""Key times of any size, repeated runs and the two archive layouts."""

import datetime as dt

import pytest

from termlog.functions.times import utc_date, utc_year_and_day

DAY = 86_400_000


def test_year_and_day_of_any_time(spark):
    near = [0, -1, DAY - 1, 1790000000000, -62_135_596_800_000, 253_402_300_799_999, 951_782_400_000]
    rows = spark.createDataFrame([(ms,) for ms in [*near, 999_999_999_999_999_999]], "ms long")
    year, day = utc_year_and_day("ms")
    got = {r.ms: (r.year, r.day, r.date) for r in rows.select("ms", year.alias("year"), day.alias("day"), utc_date("ms").alias("date").cast("string").alias("date")).collect()}
    for ms in near:
        date = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
        assert got[ms] == (date.year, date.isoformat(), date.isoformat())
    assert got[999_999_999_999_999_999] == (31_690_708, "31690708-07-05", None)


def some_cells(spark):
    payload = bytearray(b'{"facility": "1", "severity": "2", "message": "m"}')
    rows = [(f"1-pool-x-{ms}-h-0000000{k}", "system", "p-syslog-json-1", 5, payload) for k, ms in enumerate((1790000000000, 999999999999999999))]
    return spark.createDataFrame(rows, "rowkey string, family string, qualifier string, cell_ts long, value binary")
