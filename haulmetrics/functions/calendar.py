"""Report calendars derived from one report date.

``report_windows`` gives the 17 named, overlapping comparison windows of the
daily digest (inclusive date ranges):

* ``mtd_this``  first of the month to the report date R
* ``mtd_last``  the same days of the previous month, clipped to its length
* ``wtd_this``  Monday of R's week to R
* ``wtd_last``  the same weekdays one week earlier
* ``lastwk``    the previous full Monday-to-Sunday week
* ``m1``..``m6`` the six previous months, days 1 to R's day (clipped)
* ``f1``..``f6`` the six previous full calendar months
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from haulmetrics.functions.time import as_date

WINDOW_NAMES = ("mtd_this", "mtd_last", "wtd_this", "wtd_last", "lastwk",
                "m1", "m2", "m3", "m4", "m5", "m6", "f1", "f2", "f3", "f4", "f5", "f6")


Span = tuple[dt.date, dt.date]


def calendar_month(day: dt.date, months_before: int = 0) -> Span:
    """First and last day of the month that lies ``months_before`` months before ``day``'s."""
    year, month = divmod(12 * day.year + day.month - 1 - months_before, 12)
    return dt.date(year, month + 1, 1), dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def same_days(day: dt.date, months_before: int = 0) -> Span:
    """The days of an earlier month up to ``day``'s number in the month, or to that month's end."""
    first, last = calendar_month(day, months_before)
    return first, min(last, first + dt.timedelta(days=day.day - 1))


def report_windows(report_date) -> list[tuple[str, dt.date, dt.date]]:
    """(name, first day, last day) of every window, in the order of ``WINDOW_NAMES``."""
    day, week = as_date(report_date), dt.timedelta(weeks=1)
    monday = dt.date.fromisocalendar(*day.isocalendar()[:2], 1)
    spans: dict[str, Span] = {
        "mtd_this": same_days(day), "mtd_last": same_days(day, 1),
        "wtd_this": (monday, day), "wtd_last": (monday - week, day - week),
        "lastwk": (monday - week, monday - dt.timedelta(days=1)),
        **{f"m{k}": same_days(day, k) for k in range(1, 7)},
        **{f"f{k}": calendar_month(day, k) for k in range(1, 7)},
    }
    return [(name, *spans[name]) for name in WINDOW_NAMES]


def full_weeks(report_date, n: int = 13) -> list[Span]:
    """The latest ``n`` weeks, Monday to Sunday, that end on the report date or before it; oldest first."""
    day = as_date(report_date)
    sunday = day - dt.timedelta(days=day.isoweekday() % 7)
    ends = [sunday - dt.timedelta(weeks=k) for k in reversed(range(n))]
    return [(end - dt.timedelta(days=6), end) for end in ends]


_WINDOW_SCHEMA = StructType([StructField("report_window", StringType(), False),
                             StructField("start", DateType(), False),
                             StructField("end", DateType(), False)])


def windows_frame(spark: SparkSession, windows: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Windows as a small (report_window, start, end) relation."""
    return spark.createDataFrame(windows, _WINDOW_SCHEMA)


def window_days(spark: SparkSession, windows: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """One (report_window, day) row per day each window covers.

    Exploding the windows into days turns the inclusive range join into an
    equi-join on the day. Its size is bounded by the calendar, never by the
    data, so it is always safe to broadcast.
    """
    return (windows_frame(spark, windows)
            .select("report_window", F.explode(F.sequence("start", "end")).alias("day")))
