"""Time arithmetic on zone-less timestamps.

Some source clocks are UTC and some are already local (UTC+05:30). All
helpers here work on ``timestamp_ntz`` values and never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MINUTES = 330  # local clock is UTC+05:30
LOCAL_OFFSET_SECONDS = LOCAL_OFFSET_MINUTES * 60
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts: str | Column) -> Column:
    """Shift a UTC clock to the local clock (+05:30)."""
    return col(ts) + F.expr(f"INTERVAL {LOCAL_OFFSET_MINUTES} MINUTES")


def local_day(ts: str | Column) -> Column:
    """Local calendar date of a UTC timestamp."""
    return F.to_date(to_local(ts))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(d)), "month")


def week_start(d: str | Column) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    day = F.to_date(col(d))
    return F.date_sub(day, F.weekday(day))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (floored)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col(ts))


def hour_index(ts: str | Column) -> Column:
    """Whole hours since 1970-01-01 of a zone-less timestamp: a monotone hour bucket."""
    return F.floor(epoch_seconds(ts) / 3600)


def local_hour_index(ts: str | Column) -> Column:
    """Hour bucket of a UTC timestamp on the local clock."""
    return F.floor((epoch_seconds(ts) + LOCAL_OFFSET_SECONDS) / 3600)


def day_of_hour_index(hour: str | Column) -> Column:
    """Calendar date of an hour bucket."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(col(hour) / 24).cast("int"))


def minute_boundaries(start, end) -> Column:
    """Minutes between two times counted as minute boundaries crossed.

    Both ends are floored to the whole minute first, so 10:00:59 to 10:01:00
    is one minute.
    """
    return (F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)).cast("double")


def fractional_minutes(start, end) -> Column:
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000.0)).cast("double")


def fractional_seconds(start, end) -> Column:
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)).cast("double")


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def local_range(ts: str | Column, start: dt.date, end_exclusive: dt.date, utc: bool) -> Column:
    """``start <= local date < end`` written on the raw column.

    For a UTC column the bounds are shifted back by the local offset instead
    of shifting every row, so the predicate reaches the Parquet scan as a
    plain range and prunes row groups.
    """
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end_exclusive.year, end_exclusive.month, end_exclusive.day)
    if utc:
        lo -= dt.timedelta(minutes=LOCAL_OFFSET_MINUTES)
        hi -= dt.timedelta(minutes=LOCAL_OFFSET_MINUTES)
    return (col(ts) >= ntz_literal(lo)) & (col(ts) < ntz_literal(hi))
