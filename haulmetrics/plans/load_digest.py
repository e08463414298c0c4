"""Part-load daily history, pooled comparisons and data checks.

The history holds one row per local day with additive daily fields from six
feeds (the daily part-load queries). It is kept incrementally: each run
re-reads a short trailing range (longer for feeds with gaps), upserts feed by
feed, and checks freshness and completeness before the digest compares the
report day and month with prior periods and pooled baselines.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StructField, StructType)

from haulmetrics.functions.calendar import same_days
from haulmetrics.functions.time import as_date, local_range, ntz_literal, to_local
from haulmetrics.operators.relational import count_if
from haulmetrics.plans import partload as pl
from haulmetrics.plans.quality import require_valid_sources
from haulmetrics.session import table_path
from haulmetrics.sources.sinks import read_latest, write_version
from haulmetrics.sources.tables import Sources

REPORT_DAY = "2026-03-18"
REFRESH_DAYS = 6

# feed -> (fields it supplies, with their types)
FEEDS: Mapping[str, tuple[tuple[str, str], ...]] = {
    "revenue": (("orders", "bigint"), ("net", "double"), ("gross", "double")),
    "demand": (("placed", "bigint"), ("completed", "bigint"), ("est_revenue", "double")),
    "utilisation": (("weight_kg", "bigint"), ("capacity_kg", "bigint")),
    "trips": (("trip_orders", "bigint"), ("trips", "bigint")),
    "returns": (("batches", "bigint"), ("returns", "bigint")),
    "unique": (("unique_demand", "bigint"), ("unique_fulfilled", "bigint")),
}
FIELDS = tuple(f for fields in FEEDS.values() for f, _ in fields)
REQUIRED = tuple(f for f in FIELDS if f != "gross")

HISTORY_SCHEMA = StructType([StructField("day", DateType())] + [
    StructField(f, LongType() if t == "bigint" else DoubleType())
    for fields in FEEDS.values() for f, t in fields])


def feed_frames(sources, plan: Mapping[str, dt.date | None], report_day) -> dict[str, DataFrame]:
    """Each feed as (day, its fields), for days from its first day in ``plan`` to the report day.

    Revenue and demand are dated by one order's own time, so their orders are
    limited at the scan. The other feeds date a batch or a chain by several
    orders, which may lie before the range; they are limited afterwards.
    """
    s, end = sources, as_date(report_day) + dt.timedelta(days=1)
    dated = lambda feed, ts: s.load_orders.filter(local_range(ts, plan[feed] or dt.date(1900, 1, 1), end, utc=True))
    return {
        "revenue": pl.daily_revenue(dated("revenue", "updated"), s.load_fares, s.load_customers)
        .select("day", "orders", "net", "gross"),
        "demand": pl.daily_demand(dated("demand", "created"), s.load_customers)
        .select("day", "placed", "completed", "est_revenue"),
        "utilisation": pl.utilisation(s.load_orders, s.batch_orders, s.load_batches, s.load_vehicles,
                                      s.load_customers).select("day", "weight_kg", "capacity_kg"),
        "trips": pl.orders_per_trip(s.load_orders, s.batch_orders, s.load_customers)
        .select("day", F.col("orders").alias("trip_orders"), "trips"),
        "returns": pl.return_trips(s.load_orders, s.batch_orders, s.load_batches, s.load_vehicles,
                                   s.load_routes, s.load_customers).select("day", "batches", "returns"),
        "unique": pl.unique_demand(s.load_orders, s.load_customers)
        .select("day", "unique_demand", "unique_fulfilled"),
    }


def _typed(df: DataFrame, feed: str) -> DataFrame:
    return df.select("day", *[F.col(f).cast(t).alias(f) for f, t in FEEDS[feed]])


def history_merge(stored: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert each feed's days into the stored history.

    For every day a feed supplies, its fields replace the stored ones, even
    with NULL; other fields and days keep their stored values. Feeds not
    given leave their fields untouched.
    """
    out = stored.select("day", *FIELDS)
    for feed, df in feeds.items():
        names = [f for f, _ in FEEDS[feed]]
        mark = f"__in_{feed}"
        supplied = _typed(df, feed).select("day", *[F.col(n).alias(f"__new_{n}") for n in names]) \
                                   .withColumn(mark, F.lit(True))
        j = out.join(supplied, "day", "full")
        out = j.select("day", *[
            (F.when(F.col(mark), F.col(f"__new_{c}")).otherwise(F.col(c)) if c in names else F.col(c))
            .alias(c) for c in FIELDS])
    return out


def refresh_plan(stored: DataFrame, report_day, floor: dt.date | None) -> dict[str, dt.date | None]:
    """First day each feed must be re-read from.

    Normally ``max(floor, min(last stored day, D) - 6)``; a feed with a NULL
    anywhere in the stored history is re-read from the floor. ``None`` means
    from the beginning (nothing stored yet). The plan is one aggregate row.
    """
    d = as_date(report_day)
    stats = stored.agg(F.max("day").alias("last"), F.min("day").alias("first"),
                       *[F.max(F.col(f).isNull().cast("int")).alias(f) for f in FIELDS]).first()
    if stats["last"] is None:
        return {feed: None for feed in FEEDS}
    lo = floor or stats["first"]
    start = max(lo, min(stats["last"], d) - dt.timedelta(days=REFRESH_DAYS))
    plan = {}
    for feed, fields in FEEDS.items():
        gaps = any(stats[f] for f, _ in fields)
        plan[feed] = lo if gaps else start
    return plan


def limited_feeds(sources, plan: Mapping[str, dt.date | None], report_day) -> dict[str, DataFrame]:
    d = as_date(report_day)
    frames = feed_frames(sources, plan, d)
    out = {}
    for feed, start in plan.items():
        f = frames[feed].filter(F.col("day") <= F.lit(d))
        if start is not None:
            f = f.filter(F.col("day") >= F.lit(start))
        out[feed] = f
    return out


def with_day_spine(history: DataFrame, report_day) -> DataFrame:
    """One row per day from the first day with any field up to the report day."""
    d = as_date(report_day)
    h = history.filter(F.col("day") <= F.lit(d))
    first = h.filter(F.coalesce(*[F.col(f).cast("double") for f in FIELDS]).isNotNull()).agg(F.min("day").alias("lo"))
    spine = first.select(F.explode(F.sequence("lo", F.lit(d))).alias("day"))
    return spine.join(h, "day", "left").select("day", *FIELDS)


def freshness_check(orders: DataFrame, report_day=REPORT_DAY, ready_hour: int = 23) -> DataFrame:
    """Whether orders are loaded up to ``ready_hour`` local time on the report day."""
    d = as_date(report_day)
    ready = ntz_literal(dt.datetime(d.year, d.month, d.day, ready_hour))
    return orders.agg(F.max(to_local("created")).alias("newest")).select(
        F.lit(d).alias("report_day"), "newest", F.coalesce(F.col("newest") >= ready, F.lit(False)).alias("fresh"))


def completeness_check(history: DataFrame, report_day=REPORT_DAY, days: int = 30,
                       required: Sequence[str] = REQUIRED) -> DataFrame:
    """(day, field) for each required field missing on the last ``days`` days."""
    d = as_date(report_day)
    spark = history.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(
        F.lit(d - dt.timedelta(days=days - 1)), F.lit(d))).alias("day"))
    j = spine.join(history.select("day", *required), "day", "left")
    long = j.select("day", *[F.col(f).cast("double").alias(f) for f in required]).unpivot(
        ["day"], list(required), "field", "v")
    return long.filter(F.col("v").isNull()).select("day", "field")


class StaleDataError(RuntimeError):
    """The run's input is not complete enough to publish."""


def daily_history_job(spark: SparkSession, sources, history_path: str, report_day=REPORT_DAY,
                      strict: bool = True) -> DataFrame:
    """Incremental daily history run.

    Reads the newest stored version of the history (empty at first),
    re-reads each feed over its refresh range, merges feed by feed and
    publishes the merged history as a new version. The merge replaces days
    rather than adding to them, so a rerun after a stop never double counts.
    With ``strict``, the run fails when the orders are not fresh on the
    report day or the report day lacks a required field.
    """
    d = as_date(report_day)
    if strict:
        fresh = freshness_check(sources.load_orders, d).first()
        if not fresh["fresh"]:
            raise StaleDataError(f"orders only loaded up to {fresh['newest']}")
    stored = read_latest(spark, history_path, HISTORY_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], HISTORY_SCHEMA)
    plan = refresh_plan(stored, d, None)
    merged = with_day_spine(history_merge(stored, limited_feeds(sources, plan, d)), d)
    if strict:
        merged = write_version(merged, f"{history_path}__candidates")
        missing = completeness_check(merged, d, days=1).collect()
        if missing:
            raise StaleDataError(f"{d} lacks {sorted(r['field'] for r in missing)}")
    return write_version(merged, history_path)


def full_history(sources, report_day=REPORT_DAY) -> DataFrame:
    """The history a full recompute gives (no stored state)."""
    empty = sources.load_orders.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    plan = {feed: None for feed in FEEDS}
    return with_day_spine(history_merge(empty, limited_feeds(sources, plan, report_day)), report_day)


# ---------------------------------------------------------------- pooled comparison

# summed metric -> the history fields it sums (the first non-NULL of them per day)
SUMS = {"orders": ("orders",), "netrev": ("net",), "grossrev": ("gross", "net"),
        "udem": ("unique_demand",)}
# ratio -> (numerator, denominator, scale)
RATIOS = {"ff": ("completed", "placed", 100.0), "uff": ("unique_fulfilled", "unique_demand", 100.0),
          "aov": ("est_revenue", "completed", 1.0), "util": ("weight_kg", "capacity_kg", 100.0),
          "opt": ("trip_orders", "trips", 1.0), "ret": ("returns", "batches", 100.0)}
POINT_METRICS = ("ff", "uff", "util", "ret")
METRICS = tuple(SUMS) + tuple(RATIOS)


def comparison_windows(report_day) -> list[tuple[str, dt.date, dt.date, bool]]:
    """(name, first day, last day, complete days only) of each compared window."""
    d = as_date(report_day)
    return [
        ("day", d, d, False), ("day_lw", d - dt.timedelta(days=7), d - dt.timedelta(days=7), False),
        ("mtd", *same_days(d), False), ("mtd_lm", *same_days(d, 1), False),
        ("day_avg3", d - dt.timedelta(days=90), d - dt.timedelta(days=1), True),
        ("day_avg6", d - dt.timedelta(days=180), d - dt.timedelta(days=1), True),
    ]


def _metric_parts(history: DataFrame) -> DataFrame:
    """Per day and metric the numerator and denominator, and whether the day is complete."""
    complete = F.lit(True)
    for f in REQUIRED:
        complete = complete & F.col(f).isNotNull()
    parts = [F.struct(F.lit(m).alias("metric"), F.coalesce(*cols).cast("double").alias("num"),
                      F.lit(1.0).alias("den")) for m, cols in SUMS.items()]
    parts += [F.struct(F.lit(m).alias("metric"), F.col(n).cast("double").alias("num"),
                       F.col(dn).cast("double").alias("den")) for m, (n, dn, _) in RATIOS.items()]
    return history.select("day", complete.alias("complete"), F.inline(F.array(*parts)))


def _scale() -> Column:
    """What a metric's numerator is multiplied by."""
    scale = F.lit(1.0)
    for m, (_, _, factor) in RATIOS.items():
        scale = F.when(F.col("metric") == m, F.lit(factor)).otherwise(scale)
    return scale


def _total(amounts: str) -> Column:
    """The sum of counts or of money, summed as decimals so that the order of the rows doesn't show in it."""
    return F.sum(F.col(amounts).cast("decimal(28,6)")).cast("double").alias(amounts)


def _window_values(sums: DataFrame, windows: Sequence[str], averaged: Sequence[str]) -> DataFrame:
    """One row per metric with the value of each window.

    ``sums``: ``w``, ``metric``, ``num``, ``den`` and ``n``, by which the sums
    of the ``averaged`` windows are divided. Ratios are pooled.
    """
    is_sum, scale = F.col("metric").isin(*SUMS), _scale()
    value = (F.when(is_sum & F.col("w").isin(*averaged), F.col("num") / F.col("n")).when(is_sum, F.col("num"))
             .otherwise(F.try_divide(F.col("num") * scale, F.col("den"))))
    wide = sums.withColumn("v", value).groupBy("metric").pivot("w", list(windows)).agg(F.first("v"))
    metrics = sums.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return metrics.join(wide, "metric", "left")


def _change(a: str, b: str) -> Column:
    """From ``b`` to ``a``: in points for rates, else in percent."""
    return F.when(F.col("metric").isin(*POINT_METRICS), F.col(a) - F.col(b)).otherwise(
        F.try_divide(100.0 * (F.col(a) - F.col(b)), F.col(b)))


def pooled_comparison(history: DataFrame, report_day=REPORT_DAY) -> DataFrame:
    """Ten headline metrics for the report day and month to date against prior periods
    and pooled baselines of complete days.

    A window's value sums its days; ratios divide the summed numerator by the
    summed denominator (pooled, not a mean of daily ratios). Baselines use
    only complete days and average the sums per day.
    """
    wins = comparison_windows(report_day)
    cal = history.sparkSession.createDataFrame(wins, "w string, a date, b date, complete_only boolean") \
        .select("w", "complete_only", F.explode(F.sequence("a", "b")).alias("day"))
    j = _metric_parts(history).join(F.broadcast(cal), "day").filter(~F.col("complete_only") | F.col("complete"))
    sums = j.groupBy("w", "metric").agg(_total("num"), F.sum("den").alias("den"), F.count("*").alias("n"))
    return _window_values(sums, [w[0] for w in wins], ("day_avg3", "day_avg6")).select(
        "metric", "day", "day_lw", "day_avg3", "day_avg6", "mtd", "mtd_lm",
        _change("day", "day_lw").alias("delta_day"), _change("mtd", "mtd_lm").alias("delta_mtd"))


def period_windows(report_day) -> list[tuple[str, int, dt.date, dt.date, bool]]:
    """(name, number, first day, last day, only if all days are complete) of each compared window."""
    d = as_date(report_day)
    monday, back = d - dt.timedelta(days=d.weekday()), dt.timedelta(days=28)
    out = [("day", 0, d, d, False), ("day_4w", 0, d - back, d - back, False),
           ("wtd", 0, monday, d, False), ("wtd_4w", 0, monday - back, d - back, False)]
    for name, weeks, months in (("avg3", 13, 3), ("avg6", 26, 6)):
        out += [(f"wtd_{name}", k, monday - dt.timedelta(weeks=k), d - dt.timedelta(weeks=k), True)
                for k in range(1, weeks + 1)]
        out += [(f"mtd_{name}", k, *same_days(d, k), True) for k in range(1, months + 1)]
    return out


def period_comparison(history: DataFrame, report_day=REPORT_DAY) -> DataFrame:
    """Ten headline metrics for the report day against four weeks back, and for the week and month
    to date against the same days of earlier weeks and months.

    Baselines average the windows whose days are all complete; ratios are pooled over their days.
    """
    wins = period_windows(report_day)
    cal = history.sparkSession.createDataFrame(wins, "w string, k int, a date, b date, whole boolean") \
        .select("w", "k", "whole", (F.datediff("b", "a") + 1).alias("days"), F.explode(F.sequence("a", "b")).alias("day"))
    each = _metric_parts(history).join(F.broadcast(cal), "day").groupBy("w", "k", "metric").agg(
        _total("num"), F.sum("den").alias("den"),
        F.first(~F.col("whole")).alias("any"), (count_if(F.col("complete")) == F.first("days")).alias("full"))
    sums = each.filter(F.col("any") | F.col("full")).groupBy("w", "metric").agg(
        _total("num"), F.sum("den").alias("den"), F.count("*").alias("n"))
    baselines = [f"{w}_{n}" for w in ("wtd", "mtd") for n in ("avg3", "avg6")]
    plain = ["day", "day_4w", "wtd", "wtd_4w"]
    return _window_values(sums, plain + baselines, baselines).select(
        "metric", *plain, *baselines, _change("day", "day_4w").alias("delta_day_4w"), _change("wtd", "wtd_4w").alias("delta_wtd"))


def headline_series(history: DataFrame, report_day=REPORT_DAY, days: int = 30) -> DataFrame:
    """The ten headline metrics of each of the last ``days`` days, each from its own day alone."""
    d = as_date(report_day)
    spine = history.sparkSession.range(1).select(F.explode(F.sequence(F.lit(d - dt.timedelta(days=days - 1)), F.lit(d))).alias("day"))
    grid = spine.select("day", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    value = F.try_divide(F.col("num") * _scale(), F.col("den"))
    return grid.join(_metric_parts(history), ["day", "metric"], "left").select("day", "metric", value.alias("value"))


def change_bands(comparison: DataFrame, point_edge: float = 1.0, pct_edge: float = 2.0) -> DataFrame:
    """Band each change good, neutral or critical; points for rates, percent otherwise.

    Not direction-aware: a rise is good for every metric.
    """
    long = comparison.select("metric", F.explode(F.array(
        F.struct(F.lit("day").alias("comparison"), F.col("delta_day").alias("change")),
        F.struct(F.lit("mtd").alias("comparison"), F.col("delta_mtd").alias("change")))).alias("x"))
    edge = F.when(F.col("metric").isin(*POINT_METRICS), point_edge).otherwise(pct_edge)
    ch = F.col("x.change")
    band = (F.when(ch.isNull(), F.lit(None).cast("string")).when(ch > edge, "good")
            .when(ch < -edge, "critical").otherwise("neutral"))
    return long.select("metric", "x.comparison", ch.alias("change"), band.alias("band"))


# ---------------------------------------------------------------- runners

def run_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job into a new history table and return the history."""
    require_valid_sources(spark, data_dir, ("load_orders", "load_fares", "batch_orders", "load_batches",
                                            "load_vehicles", "load_routes", "load_customers"))
    path = table_path(spark, f"load_daily_history/run-{uuid.uuid4().hex}")
    return daily_history_job(spark, Sources(spark, data_dir), path, REPORT_DAY)


def run_pooled_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled_comparison(full_history(Sources(spark, data_dir)))


def run_headline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline_series(full_history(Sources(spark, data_dir)))


def run_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_comparison(full_history(Sources(spark, data_dir)))


def run_change_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_bands(pooled_comparison(full_history(Sources(spark, data_dir))))


def run_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness_check(full_history(Sources(spark, data_dir)))


def run_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness_check(Sources(spark, data_dir).load_orders)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the history and what is computed from it, built from
# the per-feed statements of ``plans.partload``.

def daily_history_sql(report_day=REPORT_DAY) -> str:
    d = f"DATE '{as_date(report_day)}'"
    return f"""
WITH r AS ({pl.DAILY_REVENUE_SQL}), dm AS ({pl.DAILY_DEMAND_SQL}), u AS ({pl.UTILISATION_SQL}),
t AS ({pl.ORDERS_PER_TRIP_SQL}), rt AS ({pl.RETURN_TRIPS_SQL}), ud AS ({pl.UNIQUE_DEMAND_SQL}),
days AS (SELECT day FROM r UNION SELECT day FROM dm UNION SELECT day FROM u UNION SELECT day FROM t
         UNION SELECT day FROM rt UNION SELECT day FROM ud),
spine AS (SELECT unnest(generate_series((SELECT min(day) FROM days WHERE day <= {d}), {d},
                                        INTERVAL 1 DAY))::DATE AS day)
SELECT spine.day, r.orders, r.net, r.gross, dm.placed, dm.completed, dm.est_revenue,
  u.weight_kg, u.capacity_kg, t.orders AS trip_orders, t.trips, rt.batches, rt.returns,
  ud.unique_demand, ud.unique_fulfilled
FROM spine LEFT JOIN r ON r.day = spine.day LEFT JOIN dm ON dm.day = spine.day
  LEFT JOIN u ON u.day = spine.day LEFT JOIN t ON t.day = spine.day
  LEFT JOIN rt ON rt.day = spine.day LEFT JOIN ud ON ud.day = spine.day
"""


def pooled_comparison_sql(report_day=REPORT_DAY) -> str:
    windows = ", ".join(f"('{n}', DATE '{a}', DATE '{b}', {str(c).lower()})"
                        for n, a, b, c in comparison_windows(report_day))
    complete = " AND ".join(f"{f} IS NOT NULL" for f in REQUIRED)
    points = ", ".join(f"'{m}'" for m in POINT_METRICS)
    return f"""
WITH history AS ({daily_history_sql(report_day)}),
h AS (SELECT *, {complete} AS ok FROM history),
w AS (SELECT * FROM (VALUES {windows}) t(w, a, b, c)),
x AS (SELECT w.w, w.c, h.* FROM w JOIN h ON h.day BETWEEN w.a AND w.b WHERE NOT w.c OR h.ok),
s AS (SELECT w, any_value(c) AS c, count(*) AS n, sum(orders) AS orders, sum(net) AS net,
        sum(coalesce(gross, net)) AS gross, sum(unique_demand) AS udem,
        sum(completed) AS comp, sum(placed) AS placed, sum(unique_fulfilled) AS uf,
        sum(est_revenue) AS est, sum(weight_kg) AS wkg, sum(capacity_kg) AS cap,
        sum(trip_orders) AS tor, sum(trips) AS trips, sum(returns) AS ret, sum(batches) AS bat
      FROM x GROUP BY w),
v AS (SELECT w, 'orders' AS metric, CASE WHEN c THEN orders / n ELSE orders END AS v FROM s
  UNION ALL SELECT w, 'netrev', CASE WHEN c THEN net / n ELSE net END FROM s
  UNION ALL SELECT w, 'grossrev', CASE WHEN c THEN gross / n ELSE gross END FROM s
  UNION ALL SELECT w, 'udem', CASE WHEN c THEN udem / n ELSE udem END FROM s
  UNION ALL SELECT w, 'ff', 100.0 * comp / nullif(placed, 0) FROM s
  UNION ALL SELECT w, 'uff', 100.0 * uf / nullif(udem, 0) FROM s
  UNION ALL SELECT w, 'aov', est / nullif(comp, 0) FROM s
  UNION ALL SELECT w, 'util', 100.0 * wkg / nullif(cap, 0) FROM s
  UNION ALL SELECT w, 'opt', tor / nullif(trips, 0) FROM s
  UNION ALL SELECT w, 'ret', 100.0 * ret / nullif(bat, 0) FROM s),
m AS (SELECT unnest(['orders', 'netrev', 'grossrev', 'udem', 'ff', 'uff', 'aov', 'util', 'opt', 'ret']) AS metric),
p AS (SELECT m.metric, max(v) FILTER (WHERE w = 'day') AS day, max(v) FILTER (WHERE w = 'day_lw') AS day_lw,
        max(v) FILTER (WHERE w = 'day_avg3') AS day_avg3, max(v) FILTER (WHERE w = 'day_avg6') AS day_avg6,
        max(v) FILTER (WHERE w = 'mtd') AS mtd, max(v) FILTER (WHERE w = 'mtd_lm') AS mtd_lm
      FROM m LEFT JOIN v ON v.metric = m.metric GROUP BY 1)
SELECT *, CASE WHEN metric IN ({points}) THEN day - day_lw
          ELSE 100.0 * (day - day_lw) / nullif(day_lw, 0) END AS delta_day,
  CASE WHEN metric IN ({points}) THEN mtd - mtd_lm
       ELSE 100.0 * (mtd - mtd_lm) / nullif(mtd_lm, 0) END AS delta_mtd
FROM p
"""


def headline_series_sql(report_day=REPORT_DAY) -> str:
    d = f"DATE '{as_date(report_day)}'"
    return f"""
WITH h AS ({daily_history_sql(report_day)}),
g AS (SELECT unnest(generate_series({d} - 29, {d}, INTERVAL 1 DAY))::DATE AS day),
v AS (SELECT g.day, orders::DOUBLE AS orders, net::DOUBLE AS netrev, coalesce(gross, net)::DOUBLE AS grossrev,
        unique_demand::DOUBLE AS udem, 100.0 * completed / nullif(placed, 0) AS ff,
        100.0 * unique_fulfilled / nullif(unique_demand, 0) AS uff, (est_revenue / nullif(completed, 0))::DOUBLE AS aov,
        100.0 * weight_kg / nullif(capacity_kg, 0) AS util, trip_orders / nullif(trips, 0) AS opt,
        100.0 * returns / nullif(batches, 0) AS ret FROM g LEFT JOIN h ON h.day = g.day)
SELECT day, metric, value FROM v UNPIVOT INCLUDE NULLS (value FOR metric IN (orders, netrev, grossrev, udem, ff, uff, aov, util, opt, ret))
"""


def period_comparison_sql(report_day=REPORT_DAY) -> str:
    windows = ", ".join(f"('{n}', {k}, DATE '{a}', DATE '{b}', {str(w).lower()})" for n, k, a, b, w in period_windows(report_day))
    complete = " AND ".join(f"{f} IS NOT NULL" for f in REQUIRED)
    fields = ["orders", "net", "gross", "unique_demand", "placed", "completed", "est_revenue", "weight_kg", "capacity_kg",
              "trip_orders", "trips", "batches", "returns", "unique_fulfilled"]
    sums = ", ".join(f"sum({f}) AS {f}" for f in fields)
    ratios = {"ff": "100.0 * completed / nullif(placed, 0)", "uff": "100.0 * unique_fulfilled / nullif(unique_demand, 0)",
              "aov": "est_revenue / nullif(completed, 0)", "util": "100.0 * weight_kg / nullif(capacity_kg, 0)",
              "opt": "trip_orders / nullif(trips, 0)", "ret": "100.0 * returns / nullif(batches, 0)"}
    totals = {"orders": "orders", "netrev": "net", "grossrev": "gross", "udem": "unique_demand"}
    values = " UNION ALL ".join(f"SELECT w, '{m}' AS metric, {v} / CASE WHEN whole THEN n ELSE 1 END AS v FROM s"
                                for m, v in totals.items())
    values += "".join(f" UNION ALL SELECT w, '{m}', {v} FROM s" for m, v in ratios.items())
    names = list(dict.fromkeys(w[0] for w in period_windows(report_day)))
    points = ", ".join(f"'{m}'" for m in POINT_METRICS)
    change = lambda a, b: f"CASE WHEN metric IN ({points}) THEN {a} - {b} ELSE 100.0 * ({a} - {b}) / nullif({b}, 0) END"
    return f"""
WITH h AS (SELECT * REPLACE (coalesce(gross, net) AS gross), {complete} AS ok FROM ({daily_history_sql(report_day)})),
w AS (SELECT * FROM (VALUES {windows}) t(w, k, a, b, whole)),
x AS (SELECT w, k, any_value(whole) AS whole, count(*) FILTER (WHERE ok) = any_value(b - a) + 1 AS complete, {sums}
      FROM w JOIN h ON h.day BETWEEN a AND b GROUP BY 1, 2),
s AS (SELECT w, any_value(whole) AS whole, count(*) AS n, {sums} FROM x WHERE NOT whole OR complete GROUP BY 1),
v AS ({values}),
p AS (SELECT metric, {", ".join(f"max(v) FILTER (WHERE w = '{n}') AS {n}" for n in names)} FROM v GROUP BY 1)
SELECT *, {change("day", "day_4w")} AS delta_day_4w, {change("wtd", "wtd_4w")} AS delta_wtd FROM p
"""


def change_bands_sql(report_day=REPORT_DAY) -> str:
    points = ", ".join(f"'{m}'" for m in POINT_METRICS)
    return f"""
WITH p AS ({pooled_comparison_sql(report_day)}),
c AS (SELECT metric, 'day' AS comparison, delta_day AS change FROM p
      UNION ALL SELECT metric, 'mtd', delta_mtd FROM p)
SELECT metric, comparison, change,
  CASE WHEN change IS NULL THEN NULL
       WHEN change > CASE WHEN metric IN ({points}) THEN 1 ELSE 2 END THEN 'good'
       WHEN change < -CASE WHEN metric IN ({points}) THEN 1 ELSE 2 END THEN 'critical'
       ELSE 'neutral' END AS band
FROM c
"""


def completeness_sql(report_day=REPORT_DAY) -> str:
    d = f"DATE '{as_date(report_day)}'"
    return f"""
WITH h AS ({daily_history_sql(report_day)}),
days AS (SELECT unnest(generate_series({d} - 29, {d}, INTERVAL 1 DAY))::DATE AS day),
j AS (SELECT days.day, {", ".join(f"h.{f}::DOUBLE AS {f}" for f in REQUIRED)}
      FROM days LEFT JOIN h ON h.day = days.day)
{" UNION ALL ".join(f"SELECT day, '{f}' AS field FROM j WHERE {f} IS NULL" for f in REQUIRED)}
"""


def freshness_sql(report_day=REPORT_DAY) -> str:
    d = as_date(report_day)
    return f"""
SELECT DATE '{d}' AS report_day, max(created + INTERVAL 330 MINUTE) AS newest,
  coalesce(max(created + INTERVAL 330 MINUTE) >= TIMESTAMP '{d} 23:00:00', false) AS fresh
FROM load_orders
"""
