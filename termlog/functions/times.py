"""Epoch-millisecond arithmetic that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
#: A DATE column is trusted up to this many days from 1970 (5.8 million years).
LAST_DAY = 2_147_000_000
#: 9999-12-31, beyond which time zones are not applied.
FAR_MS = 253_402_214_400_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


#: Days after which the calendar repeats, and the years they span.
CYCLE_DAYS, CYCLE_YEARS = 146_097, 400


def utc_day_number(ms: Column | str) -> Column:
    """Whole UTC days since 1970-01-01, in 64-bit arithmetic."""
    c = _c(ms).cast("bigint")
    # a whole number, up to the rounding of the division
    return F.round((c - F.pmod(c, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("bigint")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, as a DATE; null where a DATE cannot hold it."""
    days = utc_day_number(ms)
    return F.when(F.abs(days) <= LAST_DAY, F.date_from_unix_date(days.try_cast("int")))


def utc_year_and_day(ms: Column | str) -> tuple[Column, Column]:
    """UTC year and 'yyyy-MM-dd' text of epoch milliseconds, for any 64-bit time.

    The day is looked up in the 400-year cycle from 1970 on and the year moved by
    whole cycles, since a DATE cannot hold very large times.
    """
    days = utc_day_number(ms)
    within = F.pmod(days, F.lit(CYCLE_DAYS))
    date = F.date_from_unix_date(within.cast("int"))
    year = (F.year(date) + (days - within) / CYCLE_DAYS * CYCLE_YEARS).cast("int")
    text = year.cast("string")
    padded = F.when((year >= 0) & (year < 1000), F.lpad(text, 4, "0")).otherwise(text)
    return year, F.concat(padded, F.date_format(date, "-MM-dd"))


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of `step_ms`."""
    c = _c(ms)
    return c - F.pmod(c, F.lit(step_ms).cast("bigint"))


def day_start_ms(day: Column | str) -> Column:
    """Epoch milliseconds of 00:00 UTC of a DATE column."""
    return F.unix_date(_c(day)).cast("bigint") * F.lit(MS_PER_DAY)


def timestamp_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_c(ts))


def local_year_and_day(ms: Column | str, tz: str | None) -> tuple[Column, Column]:
    """Year and 'yyyy-MM-dd' text of epoch milliseconds in zone `tz` (UTC when
    None), independent of the session time zone. Times beyond the year 9999 are
    taken in UTC."""
    year, day = utc_year_and_day(ms)
    if tz is None:
        return year, day
    near = F.when(F.abs(_c(ms)) < FAR_MS, _c(ms))
    wall_utc = F.timestamp_add("MILLISECOND", near, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    date = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc).cast("date")
    return F.coalesce(F.year(date), year), F.coalesce(date.cast("string"), day)
