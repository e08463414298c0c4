"""Period assignment: month, week, day, trend inside a month, or named windows.

A metric family is written once, as ``assign period -> groupBy(period keys,
by) -> agg``. The period decides how each row's basis timestamp maps to the
grouping columns, so the same family serves monthly reports, daily series
and the overlapping windows of the digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.calendar import window_days
from haulmetrics.functions.time import as_date, local_range, month_start, to_local, week_start


def basis_date(ts: str, utc: bool):
    """Local calendar date of a basis column (shifted when it is a UTC clock)."""
    return F.to_date(to_local(ts) if utc else F.col(ts))


class Period:
    """Maps a basis timestamp to grouping columns."""

    keys: tuple[str, ...] = ()

    def within(self, df: DataFrame, ts: str, utc: bool = False) -> DataFrame:
        """The rows that can fall in the period, filtered on the raw column so the scan prunes."""
        start, end = self.span()
        if start is None and end is None:
            return df
        return df.filter(local_range(ts, start or dt.date(1900, 1, 1), end or dt.date(9999, 1, 1), utc))

    def span(self) -> tuple[dt.date | None, dt.date | None]:
        """First day and the day after the last; None where open."""
        return None, None

    def assign(self, df: DataFrame, ts: str, utc: bool = False) -> DataFrame:
        raise NotImplementedError


class Monthly(Period):
    keys = ("month",)

    def __init__(self, start=None, end_exclusive=None):
        self.start = as_date(start) if start else None
        self.end = as_date(end_exclusive) if end_exclusive else None

    def span(self):
        return self.start, self.end

    def assign(self, df, ts, utc=False):
        return self.within(df, ts, utc).withColumn("month", month_start(basis_date(ts, utc)))


class Daily(Period):
    """Local calendar day, optionally restricted to [start, end) on the raw column."""

    keys = ("day",)

    def __init__(self, start=None, end_exclusive=None):
        self.start = as_date(start) if start else None
        self.end = as_date(end_exclusive) if end_exclusive else None

    def span(self):
        return self.start, self.end

    def assign(self, df, ts, utc=False):
        return self.within(df, ts, utc).withColumn("day", basis_date(ts, utc))


class Weekly(Period):
    keys = ("week",)

    def assign(self, df, ts, utc=False):
        return df.withColumn("week", week_start(basis_date(ts, utc)))


class MonthTrend(Period):
    """Days or Monday-start weeks inside one month.

    Edge weeks are clipped to the month (only its days count) but keep their
    Monday as the label, which may lie in the previous month.
    """

    keys = ("grain", "period")

    def __init__(self, month, grains=("day", "week")):
        self.month = as_date(month).replace(day=1)
        self.grains = tuple(grains)

    @property
    def next_month(self) -> dt.date:
        m = self.month
        return (m.replace(year=m.year + 1, month=1) if m.month == 12
                else m.replace(month=m.month + 1))

    def span(self):
        return self.month, self.next_month

    def assign(self, df, ts, utc=False):
        d = basis_date(ts, utc)
        df = self.within(df, ts, utc)
        labels = []
        if "day" in self.grains:
            labels.append(F.struct(F.lit("day").alias("grain"), d.alias("period")))
        if "week" in self.grains:
            labels.append(F.struct(F.lit("week").alias("grain"), week_start(d).alias("period")))
        return (df.withColumn("__p", F.explode(F.array(*labels)))
                .withColumn("grain", F.col("__p.grain"))
                .withColumn("period", F.col("__p.period")).drop("__p"))

    def spine(self, spark: SparkSession) -> DataFrame:
        """Every (grain, period) of the month, for zero-filling."""
        last = self.next_month - dt.timedelta(days=1)
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(self.month), F.lit(last))).alias("period"))
        parts = []
        if "day" in self.grains:
            parts.append(days.select(F.lit("day").alias("grain"), "period"))
        if "week" in self.grains:
            parts.append(days.select(F.lit("week").alias("grain"),
                                     week_start("period").alias("period")).distinct())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class Windows(Period):
    """Named, overlapping, inclusive date windows.

    A row lands in every window covering its date: the calendar is exploded
    to (window, day) and broadcast-joined on the day. Rows outside the
    overall span are filtered on the raw column first so the scan prunes.
    """

    keys = ("report_window",)

    def __init__(self, spark: SparkSession, windows: list[tuple[str, dt.date, dt.date]]):
        self.windows = windows
        self.days = F.broadcast(window_days(spark, windows))
        self.lo = min(w[1] for w in windows)
        self.hi = max(w[2] for w in windows) + dt.timedelta(days=1)

    def span(self):
        return self.lo, self.hi

    def assign(self, df, ts, utc=False):
        return (self.within(df, ts, utc).withColumn("day", basis_date(ts, utc))
                .join(self.days, "day", "inner").drop("day"))


MONTH = Monthly()
DAY = Daily()
WEEK = Weekly()

__all__ = ["Period", "Monthly", "Daily", "Weekly", "MonthTrend", "Windows", "MONTH", "DAY", "WEEK"]
