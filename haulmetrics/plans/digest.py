"""House-moving daily digest over named report windows.

The digest evaluates the monthly families over the 17 overlapping windows
of ``functions.calendar.report_windows`` instead of months, once per
labour-only segment (all, without, only). Rows are copied into every window
covering their date by a broadcast join with the exploded calendar (its size
is fixed by the calendar), and into their segments by an ``explode``; the
families themselves are unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulmetrics.functions.calendar import full_weeks, report_windows, window_days
from haulmetrics.functions.text import is_eq, lead_channel, norm, title_case
from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.time import as_date, epoch_seconds, local_range, to_local
from haulmetrics.operators.periods import Windows
from haulmetrics.operators.relational import SEGMENTS, count_if, pct, ratio, segments
from haulmetrics.plans import moving as mv
from haulmetrics.session import table_path
from haulmetrics.sources.sinks import write_version
from haulmetrics.sources.tables import Sources

REPORT_DATE = "2026-03-18"
INTRA = "intra_city"

# digest metric -> (family output column)
DIGEST_METRICS = ("leads", "conversion", "orders", "allocation_pct", "completion_score",
                  "on_time_pct", "p80_shifting_to_complete", "pct_edited", "aov")


def _windows(spark: SparkSession, report_date) -> Windows:
    return Windows(spark, report_windows(report_date))


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("report_window", "segment", *[F.col(c).cast("double").alias(c) for c in cols]) \
             .unpivot(["report_window", "segment"], cols, "metric", "value")


def daily_digest(leads: DataFrame, orders: DataFrame, actions: DataFrame, report_date=REPORT_DATE
                 ) -> DataFrame:
    """Headline measures for every report window and segment, long and NULL-free."""
    spark = orders.sparkSession
    period = _windows(spark, report_date)
    seg_orders = segments(orders)
    by = ("segment",)
    seg_all = F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment")
    conv = mv.conversion(leads, orders, period).select("report_window", "leads", "conversion", seg_all)
    parts = [
        _long(conv, ["leads", "conversion"]),
        _long(mv.orders_by_channel(seg_orders, leads, period, by), ["orders"]),
        _long(mv.allocation_rates(seg_orders, period, by), ["allocation_pct"]),
        _long(mv.satisfaction(seg_orders, period, by), ["completion_score"]),
        _long(mv.on_time(seg_orders, actions, period, by), ["on_time_pct"]),
        _long(mv.stage_durations(seg_orders, period, by), ["p80_shifting_to_complete"]),
        _long(mv.order_edits(seg_orders, period, by), ["pct_edited"]),
        _long(mv.order_value(seg_orders, period, by), ["aov"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull())


def window_comparison(digest: DataFrame) -> DataFrame:
    """Current and prior window values and 3/6-month means of monthly values, per metric."""
    w = F.col("report_window")

    def at(name):
        return F.max(F.when(w == name, F.col("value")))

    def mean_of(names):
        return F.avg(F.when(w.isin(*names), F.col("value")))

    return digest.groupBy("segment", "metric").agg(
        at("mtd_this").alias("mtd"), at("mtd_last").alias("mtd_last"),
        at("wtd_this").alias("wtd"), at("wtd_last").alias("wtd_last"), at("lastwk").alias("last_week"),
        mean_of(["m1", "m2", "m3"]).alias("base3"),
        mean_of([f"m{k}" for k in range(1, 7)]).alias("base6"),
        mean_of(["f1", "f2", "f3"]).alias("full3"),
        mean_of([f"f{k}" for k in range(1, 7)]).alias("full6"),
        F.count(F.when(w.isin(*[f"m{k}" for k in range(1, 7)]), F.col("value"))).alias("months_present"))


# Metrics where a lower value is better; their relative change is negated before banding.
LOWER_IS_BETTER = ("p80_shifting_to_complete",)
VOLUME_METRICS = ("leads", "orders")


def heat_band(d: Column, edge: float = 0.20) -> Column:
    """Four direction-aware bands of a relative change; NULL stays NULL."""
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d >= edge, "much_better").when(d >= 0, "better")
            .when(d > -edge, "worse").otherwise("much_worse"))


def heat_bands(comparison: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Band each metric: volumes month to date against last month, the rest week to date
    (month to date on Mondays) against the six-month same-days mean."""
    monday = as_date(report_date).weekday() == 0
    volume = F.col("metric").isin(*VOLUME_METRICS)
    cur = F.when(volume, F.col("mtd")).otherwise(F.col("mtd") if monday else F.col("wtd"))
    base = F.when(volume, F.col("mtd_last")).otherwise(F.col("base6"))
    rel = F.when(base != 0, (cur - base) / base)
    d = F.when(F.col("metric").isin(*LOWER_IS_BETTER), -rel).otherwise(rel)
    return comparison.select("segment", "metric", d.alias("d")).withColumn("band", heat_band(F.col("d")))


def digest_additivity(digest: DataFrame) -> DataFrame:
    """Findings: count metrics whose segments do not add up to all, and segment-free
    metrics that differ between segments. A correct digest gives no rows."""
    wide = digest.groupBy("report_window", "metric").agg(
        *[F.max(F.when(F.col("segment") == s, F.col("value"))).alias(s) for s in SEGMENTS])
    z = [F.coalesce(F.col(s), F.lit(0.0)) for s in SEGMENTS]
    sums = wide.filter(F.col("metric") == "orders").select(
        F.lit("segments_sum").alias("kind"), "report_window", "metric",
        z[0].alias("value_all"), (z[1] + z[2]).alias("value_other")) \
        .filter(F.abs(F.col("value_all") - F.col("value_other")) > 1e-9)
    free = wide.filter(F.col("metric").isin("leads", "conversion"))
    other = F.when(~F.col("without").eqNullSafe(F.col("all")), F.col("without")).otherwise(F.col("only"))
    diff = free.filter(~F.col("without").eqNullSafe(F.col("all")) | ~F.col("only").eqNullSafe(F.col("all"))) \
        .select(F.lit("segment_free").alias("kind"), "report_window", "metric",
                F.col("all").alias("value_all"), other.alias("value_other"))
    return sums.unionByName(diff)


# Per day and segment the numerators and denominators of the reconciled metrics. The rules are
# stated once more here, apart from the report families, so that an error there shows.
_DAILY_PARTS_SQL = """
WITH booked AS (
  SELECT *, lower(package) LIKE 'nano%' AS labour, lower(trim(status)) = 'completed' AS done,
    explode(CASE WHEN lower(package) LIKE 'nano%' THEN array('all', 'only') ELSE array('all', 'without') END) AS segment
  FROM {orders}),
start AS (SELECT order_id, acted_at, lat, lon FROM {actions} WHERE lower(trim(action)) = 'start_trip'),
newest AS (SELECT order_id, max(acted_at) AS acted_at FROM start GROUP BY order_id),
arrived AS (
  SELECT DISTINCT o.order_id FROM {orders} o JOIN start s ON s.order_id = o.order_id
    JOIN newest n ON n.order_id = s.order_id AND n.acted_at = s.acted_at
  WHERE date_trunc('SECOND', s.acted_at) < date_trunc('SECOND', o.slot) + INTERVAL 30 MINUTES
    AND 2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - o.pickup_lat) / 2), 2) + cos(radians(o.pickup_lat))
        * cos(radians(s.lat)) * pow(sin(radians(s.lon - o.pickup_lon) / 2), 2))) < 2),
moved AS (SELECT b.*, a.order_id IS NOT NULL AS in_time FROM booked b LEFT JOIN arrived a ON a.order_id = b.order_id
          WHERE done AND move_type = 'intra_city'),
parts AS (
  SELECT to_date(created) AS day, explode(array('all', 'without', 'only')) AS segment,
    map('leads', count(DISTINCT lead_id)) AS part
  FROM {leads} WHERE lower(user_flag) = 'normal' AND coalesce(move_type, 'intra_city') = 'intra_city' GROUP BY 1
  UNION ALL
  SELECT to_date(created), segment, map('orders', count(*)) FROM booked
  WHERE lower(user_flag) = 'normal' AND move_type = 'intra_city' AND customer_id IS NOT NULL
    AND NOT coalesce(labour, false) GROUP BY 1, 2
  UNION ALL
  SELECT to_date(slot), segment, map('alloc_n', count_if(allocated = 1), 'alloc_d', count(*),
    'cs_n', count_if(done AND move_type = 'intra_city' AND NOT labour),
    'cs_d', count_if(vendor_id IS NOT NULL AND move_type = 'intra_city' AND NOT labour)) FROM booked GROUP BY 1, 2
  UNION ALL
  SELECT to_date(completed), segment, map('ot_n', count_if(in_time), 'ot_d', count(*)) FROM moved
  WHERE NOT labour GROUP BY 1, 2
  UNION ALL
  SELECT to_date(updated), segment, map('aov_n', sum(total_fare), 'aov_d', count(*)) FROM moved
  WHERE NOT coalesce(labour, false) GROUP BY 1, 2)
SELECT day, segment, p.key AS part, CAST(p.value AS double) AS v
FROM (SELECT day, segment, explode(map_entries(transform_values(part, (k, v) -> CAST(v AS double)))) AS p FROM parts)
WHERE day >= to_date({lo}) AND day < to_date({hi})
"""


def _daily_parts(leads: DataFrame, orders: DataFrame, actions: DataFrame, lo: dt.date, hi: dt.date
                 ) -> DataFrame:
    return orders.sparkSession.sql(_DAILY_PARTS_SQL, leads=leads, orders=orders, actions=actions, lo=str(lo), hi=str(hi))


RECONCILED = {
    "leads": ("leads", None, 1.0),
    "orders": ("orders", None, 1.0),
    "conversion": ("orders", "leads", 100.0),
    "allocation_pct": ("alloc_n", "alloc_d", 100.0),
    "completion_score": ("cs_n", "cs_d", 100.0),
    "on_time_pct": ("ot_n", "ot_d", 100.0),
    "aov": ("aov_n", "aov_d", 1.0),
}


def report_reconcile(digest: DataFrame, leads: DataFrame, orders: DataFrame, actions: DataFrame,
                     report_date=REPORT_DATE) -> DataFrame:
    """Recompute headline metrics from daily sums and list disagreements beyond tolerance.

    A pair fails when |digest - recomputed| > max(0.05% of |recomputed|, 0.0006)
    or exactly one side is NULL.
    """
    spark = orders.sparkSession
    wins = report_windows(report_date)
    lo = min(w[1] for w in wins)
    hi = max(w[2] for w in wins) + dt.timedelta(days=1)
    parts = _daily_parts(leads, orders, actions, lo, hi)
    days = F.broadcast(window_days(spark, wins))
    sums = parts.join(days, "day").groupBy("report_window", "segment").pivot(
        "part", sorted({p for v in RECONCILED.values() for p in v[:2] if p})).agg(F.sum("v"))
    # leads and conversion ignore the segment: the 'all' orders feed every segment's conversion
    conv_orders = sums.filter(F.col("segment") == "all").select(
        "report_window", F.col("orders").alias("orders_all"))
    sums = sums.join(conv_orders, "report_window", "left")
    rec = []
    for metric, (num, den, scale) in RECONCILED.items():
        n = F.col("orders_all") if metric == "conversion" else F.col(num)
        v = n if den is None else ratio(n, F.col(den), scale)
        rec.append(F.struct(F.lit(metric).alias("metric"), v.cast("double").alias("recomputed")))
    recomputed = sums.select("report_window", "segment", F.explode(F.array(*rec)).alias("r")) \
                     .select("report_window", "segment", "r.metric", "r.recomputed")
    d = digest.filter(F.col("metric").isin(*RECONCILED)).withColumnRenamed("value", "digest")
    j = d.join(recomputed, ["report_window", "segment", "metric"], "full")
    tol = F.greatest(F.abs(F.col("recomputed")) * 0.0005, F.lit(0.0006))
    zero_counts = F.col("metric").isin("orders", "leads") & (F.coalesce("recomputed", F.lit(0.0)) == 0) \
        & F.col("digest").isNull()
    bad = (F.col("digest").isNull() != F.col("recomputed").isNull()) | \
          (F.abs(F.col("digest") - F.col("recomputed")) > tol)
    return j.filter(F.coalesce(bad, F.lit(False)) & ~zero_counts).select(
        "report_window", "segment", "metric", "digest", "recomputed")


# ---------------------------------------------------------------- window reports over tickets and tiers

def cohort_tickets(orders: DataFrame, tickets: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Tickets linked to the moves completed in each window, raised any time in the reading range."""
    spark = orders.sparkSession
    wins = report_windows(report_date)
    period = Windows(spark, wins)
    r = as_date(report_date)
    m6_start = dict((w[0], w[1]) for w in wins)["m6"]
    o = orders.filter((F.col("move_type") == INTRA) & F.col("completed").isNotNull()) \
              .select("order_id", "order_ref", "package", "completed")
    o = period.assign(o, "completed")
    o = segments(o, substring=True)
    cat = norm("category")
    t = (tickets.filter(local_range("created", m6_start, r + dt.timedelta(days=1), utc=True)
                        & (cat.isNull() | (cat != "detractor")))
         .select("ticket_id", "order_ref").dropDuplicates(["ticket_id"]))
    per_order = t.groupBy("order_ref").agg(F.count("*").alias("n"))
    j = o.join(per_order, "order_ref", "left")
    g = j.groupBy("report_window", "segment").agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("tickets"))
    return g.withColumn("tpo", ratio("tickets", "orders"))


def clean_reference(ref: str = "order_ref") -> Column:
    """Order reference rebuilt from its digits with the 'MV' prefix."""
    return F.concat(F.lit("MV"), F.regexp_replace(F.col(ref), "[^0-9]", ""))


def escalations(tickets: DataFrame, orders: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Escalation and damage tickets per completed move, per window and segment."""
    spark = orders.sparkSession
    period = _windows(spark, report_date)
    cat = norm("category")
    t = tickets.filter(cat.isin("escalation", "damage")) \
               .select(clean_reference().alias("order_ref"), cat.alias("cat"), "issue",
                       to_local("created").alias("at"))
    o = orders.select("order_ref", "package")
    esc = (t.join(o, "order_ref").groupBy("order_ref", "cat", "issue")
           .agg(F.min("at").alias("at"), F.first("package").alias("package")))
    esc = segments(period.assign(esc, "at"))
    e = esc.groupBy("report_window", "segment").agg(
        count_if(F.col("cat") == "escalation").alias("escalations"),
        count_if(F.col("cat") == "damage").alias("damages"))
    base = orders.filter((F.col("move_type") == INTRA) & F.col("completed").isNotNull())
    base = segments(period.assign(base, "completed"))
    b = base.groupBy("report_window", "segment").agg(F.count("*").alias("completed"))
    j = b.join(e, ["report_window", "segment"], "full").na.fill(0, ["completed", "escalations", "damages"])
    return j.select("report_window", "segment", "completed", "escalations", "damages",
                    pct("escalations", "completed").alias("escalation_rate"),
                    pct("damages", "completed").alias("damage_rate"))


def satisfaction_by_tier(orders: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Completed moves, NPS and detractor share per vendor tier plus Overall."""
    spark = orders.sparkSession
    period = _windows(spark, report_date)
    o = orders.filter((F.col("move_type") == INTRA) & is_eq("status", "completed")
                      & F.col("completed").isNotNull())
    o = segments(period.assign(o, "completed"))
    o = o.withColumn("tier", title_case("vendor_tier", null_as="Unknown", blank_as_null=False)) \
         .withColumn("tier", F.explode(F.array(F.col("tier"), F.lit("Overall"))))
    g = o.groupBy("report_window", "segment", "tier").agg(
        F.count("*").alias("completed"), count_if(F.col("rating_class").isNotNull()).alias("rated"),
        count_if(is_eq("rating_class", "promoter")).alias("pro"),
        count_if(is_eq("rating_class", "detractor")).alias("det"))
    return g.select("report_window", "segment", "tier", "completed", "rated",
                    pct(F.col("pro") - F.col("det"), F.col("rated")).alias("nps"),
                    pct("det", "completed").alias("detractor_pct"))


# ---------------------------------------------------------------- city reports

HOME_SIZES = ("1 BHK", "2 BHK", "3 BHK", "4 BHK", "Villa")


def home_size(package: str = "package") -> Column:
    """One of five home sizes by case-insensitive prefix, else 'Unknown'."""
    p = F.lower(F.trim(F.col(package)))
    out = None
    for s in HOME_SIZES:
        t = p.startswith(s.lower())
        out = F.when(t, s) if out is None else out.when(t, s)
    return out.otherwise("Unknown")


def city_size_grid(orders: DataFrame, leads: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Month-to-date measures per city and home size against the mean of six same-days months.

    Rows with size 'All' carry the city's lead and order totals; city 'No city'
    holds leads and orders without one. ``d`` is the relative change.
    """
    wins = [w for w in report_windows(report_date) if w[0] in ("mtd_this", "m1", "m2", "m3", "m4", "m5", "m6")]
    period = Windows(orders.sparkSession, wins)
    city = title_case("city", null_as="No city")
    o = (period.assign(orders.filter(F.col("move_type") == INTRA), "created").withColumn("city", city)
         .withColumn("size", F.explode(F.array(home_size(), F.lit("All")))))
    done, rated = is_eq("status", "completed"), F.col("rating_class")
    g = o.groupBy("report_window", "city", "size").agg(
        F.count("*").alias("orders"), count_if(done).alias("completed"),
        count_if(is_eq("status", "cancelled")).alias("cancelled"), count_if(F.col("deallocations") > 0).alias("deallocated"),
        F.sum(F.when(done, F.col("total_fare"))).alias("revenue"), F.avg(F.when(done, F.col("surge"))).alias("surge"),
        count_if(done & rated.isNotNull()).alias("rated"), count_if(done & is_eq("rating_class", "promoter")).alias("promoters"),
        count_if(done & is_eq("rating_class", "detractor")).alias("detractors"))
    g = g.select("report_window", "city", "size", F.col("orders").cast("double").alias("orders"),
                 pct("completed", "orders").alias("completion_pct"), pct("cancelled", "orders").alias("cancel_pct"),
                 pct("deallocated", "orders").alias("deallocation_pct"),
                 ratio("revenue", "completed").cast("double").alias("aov"), "surge",
                 pct(F.col("promoters") - F.col("detractors"), F.col("rated")).alias("nps"))
    l = (mv.counted_leads(period.within(leads, "created")).withColumn("city", city))
    l = (period.assign(l, "created").groupBy("report_window", "city").agg(F.count("*").cast("double").alias("leads"))
         .withColumn("size", F.lit("All")))
    keys = ["report_window", "city", "size"]
    long = g.unpivot(keys, [c for c in g.columns if c not in keys], "metric", "value") \
        .unionByName(l.unpivot(keys, ["leads"], "metric", "value"))
    now = F.col("report_window") == "mtd_this"
    cmp = long.groupBy("city", "size", "metric").agg(
        F.max(F.when(now, F.col("value"))).alias("mtd"), F.avg(F.when(~now, F.col("value"))).alias("base6"))
    counts = cmp.filter(F.col("metric") == "orders").select("city", "size", F.col("mtd").cast("long").alias("mtd_orders"))
    return cmp.join(counts, ["city", "size"], "left").select(
        "city", "size", "metric", "mtd", "base6", F.coalesce("mtd_orders", F.lit(0)).cast("long").alias("mtd_orders"),
        F.when(F.col("base6") != 0, (F.col("mtd") - F.col("base6")) / F.col("base6")).alias("d"))


#: Home sizes of the service grid and how their packages start, in lower case.
SERVICE_SIZES = {"Nano/Micro": ("nano", "micro"), "1BHK": ("1 rk", "1 bhk"), "2BHK": ("2 bhk",), "3BHK": ("3 bhk",),
                 "4+BHK": ("4 bhk", "5 bhk")}


def city_service_grid(orders: DataFrame, actions: DataFrame, tickets: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """On-time arrival and tickets per completed move for each region and home size.

    The month to date stands against the plain mean over the same days of the
    six months before, as far as they have orders.
    """
    wins = [w for w in report_windows(report_date) if w[0] in ("mtd_this", "m1", "m2", "m3", "m4", "m5", "m6")]
    period = Windows(orders.sparkSession, wins)
    package = F.lower(F.trim("package"))
    size = F.coalesce(*[F.when(package.rlike(f"^({'|'.join(starts)})"), F.lit(name)) for name, starts in SERVICE_SIZES.items()])
    moves = (period.within(orders, "completed").filter(is_eq("status", "completed") & (F.col("move_type") == INTRA))
             .select("order_id", "order_ref", "region_id", size.alias("size"), "slot", "completed", "pickup_lat", "pickup_lon")
             .filter(F.col("size").isNotNull()))
    delay = (epoch_seconds("acted_at") - epoch_seconds("slot")) / 60.0
    near = haversine_km("pickup_lat", "pickup_lon", "lat", "lon") < 2
    in_time = (moves.join(mv.start_actions(actions), "order_id").groupBy("order_id")
               .agg(F.max(F.coalesce((delay < 30) & near, F.lit(False))).alias("in_time")))
    raised = period.within(tickets, "created", utc=True).filter(
        F.col("category").isNull() | (norm("category") != "detractor"))
    raised = raised.dropDuplicates(["ticket_id"]).groupBy("order_ref").agg(F.count("*").alias("tickets"))
    each = period.assign(moves.join(in_time, "order_id", "left").join(raised, "order_ref", "left"), "completed")
    g = each.groupBy("region_id", "size", "report_window").agg(
        F.count("*").alias("orders"), count_if(F.col("in_time")).alias("ok"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"))
    now = F.col("report_window") == "mtd_this"
    measures = {"on_time": pct("ok", "orders"), "tickets": ratio("tickets", "orders")}
    of = lambda agg, when, m: agg(F.when(when, measures[m]))
    return g.groupBy("region_id", "size").agg(
        F.coalesce(F.sum(F.when(now, F.col("orders"))), F.lit(0)).alias("orders"),
        of(F.max, now, "on_time").alias("on_time_pct"), of(F.avg, ~now, "on_time").alias("on_time_base"),
        of(F.max, now, "tickets").alias("tickets_per_order"), of(F.avg, ~now, "tickets").alias("tickets_base"))


def grid_summary(grid: DataFrame, thin: int = 30) -> DataFrame:
    """Per metric: grid cells, cells under ``thin`` orders, and cells worse or better than base.

    Cancellations and deallocations are better when lower; every other measure when higher.
    Thin cells are flagged and left out of the worse/better counts.
    """
    cells = grid.filter(F.col("size") != "All")
    sign = F.when(F.col("metric").isin("cancel_pct", "deallocation_pct"), -1.0).otherwise(1.0)
    d = F.col("d") * sign
    thin_c = F.col("mtd_orders") < thin
    return cells.groupBy("metric").agg(
        F.count("*").alias("cells"), count_if(thin_c).alias("thin_cells"),
        count_if(~thin_c & (d < 0)).alias("worse"), count_if(~thin_c & (d > 0)).alias("better"))


def city_weekly_trend(orders: DataFrame, leads: DataFrame, actions: DataFrame, tickets: DataFrame,
                      report_date=REPORT_DATE, weeks: int = 13) -> DataFrame:
    """Eleven measures per region and for the network over the last full weeks,
    each banded against that region's own mean over the weeks present."""
    spark = orders.sparkSession
    wk = [(w0.isoformat(), w0, w1) for w0, w1 in full_weeks(report_date, weeks)]
    period = Windows(spark, wk)
    # every row counts for the network; rows without a region count only there
    reg = F.explode(F.array_compact(F.array(F.col("region_id").cast("string"), F.lit("All")))).alias("region")
    o = orders.select("*", reg)
    l = leads.select("*", reg)
    by = ("region",)
    keys = ["report_window", "region"]
    parts = [
        mv.leads_by_channel(l, period, by).select(*keys, "leads"),
        mv.orders_by_channel(o, leads, period, by).select(*keys, "orders"),
        mv.order_value(o, period, by).select(*keys, "aov"),
        mv.fares(o, period=_RegionWindows(period)).select(*keys, "surge_pct"),
        mv.late_cancel(o, period, by).select(*keys, "late_cancel_rate"),
        mv.allocation_rates(o, period, by).select(*keys, "allocation_pct", "deallocation_pct",
                                                  "completion_pct"),
        mv.on_time(o, actions, period, by).select(*keys, "on_time_pct"),
        mv.satisfaction(o, period, by).select(*keys, "nps"),
        _region_tpo(o, tickets, period).select(*keys, "tpo"),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.join(p, keys, "full")
    metrics = [c for c in wide.columns if c not in keys]
    long = wide.select(*keys, *[F.col(c).cast("double").alias(c) for c in metrics]) \
        .unpivot(keys, metrics, "metric", "value").filter(F.col("value").isNotNull())
    mean = F.avg("value").over(Window.partitionBy("region", "metric"))
    rel = F.when(mean != 0, (F.col("value") - mean) / mean)
    lower = F.col("metric").isin("late_cancel_rate", "deallocation_pct", "tpo")
    d = F.when(lower, -rel).otherwise(rel)
    return long.withColumn("mean", mean).withColumn("d", d).withColumn("band", heat_band(F.col("d"))) \
               .select(F.to_date("report_window").alias("week"), "region", "metric", "value", "mean",
                       "d", "band")


class _RegionWindows(Windows):
    """The same windows, keyed by (report_window, region) for families without ``by``."""

    def __init__(self, inner: Windows):
        self.__dict__.update(inner.__dict__)
        self.keys = ("report_window", "region")


def _region_tpo(orders: DataFrame, tickets: DataFrame, period: Windows) -> DataFrame:
    base = mv.ticket_base_orders(orders)
    b = period.assign(base, "completed").groupBy("report_window", "region").agg(
        F.count("*").alias("orders"))
    t = mv.counted_tickets(tickets).join(base.select("order_ref", "region"), "order_ref")
    tc = period.assign(t, "created", utc=True).groupBy("report_window", "region").agg(
        F.count("*").alias("tickets"))
    return b.join(tc, ["report_window", "region"], "left").select(
        "report_window", "region", ratio(F.coalesce("tickets", F.lit(0)), F.col("orders")).alias("tpo"))


def first_order_funnel(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Older request funnel by lead month: each request's first non-cancelled order.

    A request counts in every channel any of its counted leads came from, so
    channel counts may overlap and need not sum to the total.
    """
    l = mv.counted_leads(leads).withColumn("channel", lead_channel()) \
        .withColumn("month", F.trunc(F.to_date("created"), "month"))
    req = l.groupBy("month", "request_id").agg(
        F.count("*").alias("leads"),
        *[F.max(F.col("channel") == c).alias(c) for c in ("app", "desktop", "mobile", "other")])
    first = (orders.filter(~is_eq("status", "cancelled") & (F.col("move_type") == INTRA))
             .groupBy("request_id").agg(F.min(F.struct("created", "order_id")).alias("f"))
             .select("request_id", F.col("f.order_id").alias("first_order")))
    j = req.join(first, "request_id", "left").withColumn("converted", F.col("first_order").isNotNull())
    aggs = [F.count("*").alias("requests"), F.sum("leads").cast("long").alias("leads"),
            count_if(F.col("converted")).alias("converted")]
    for c in ("app", "desktop", "mobile", "other"):
        aggs += [count_if(F.col(c)).alias(f"requests_{c}"),
                 count_if(F.col(c) & F.col("converted")).alias(f"converted_{c}")]
    g = j.groupBy("month").agg(*aggs)
    return g.select("month", "requests", "leads", "converted",
                    pct("converted", "requests").alias("conversion"),
                    *[F.col(f"requests_{c}") for c in ("app", "desktop", "mobile", "other")],
                    *[pct(f"converted_{c}", f"requests_{c}").alias(f"conversion_{c}")
                      for c in ("app", "desktop", "mobile", "other")])


# ---------------------------------------------------------------- runners

def run_daily_digest(spark: SparkSession, data_dir: str, report_date=REPORT_DATE) -> DataFrame:
    """Compute the digest and publish it as the report date's partition.

    Each run adds a new version of ``report_date=<R>``; readers take the
    newest, so a rerun for the same date supersedes the earlier rows.
    """
    s = Sources(spark, data_dir)
    d = daily_digest(s.move_leads, s.move_orders, s.crew_actions, report_date)
    base = f"{table_path(spark, 'move_daily_digest')}/report_date={as_date(report_date)}"
    return write_version(d, base)


def _digest(spark, data_dir, report_date=REPORT_DATE):
    s = Sources(spark, data_dir)
    return daily_digest(s.move_leads, s.move_orders, s.crew_actions, report_date)


def run_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_comparison(_digest(spark, data_dir))


def run_heat_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_bands(window_comparison(_digest(spark, data_dir)))


def run_digest_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return digest_additivity(_digest(spark, data_dir))


def run_report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return report_reconcile(_digest(spark, data_dir), s.move_leads, s.move_orders, s.crew_actions)


def run_cohort_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return cohort_tickets(s.move_orders, s.move_tickets)


def run_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return escalations(s.move_tickets, s.move_orders)


def run_satisfaction_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_by_tier(Sources(spark, data_dir).move_orders)


def run_city_service_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return city_service_grid(s.move_orders, s.crew_actions, s.move_tickets)


def run_city_size_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return city_size_grid(s.move_orders, s.move_leads)


def run_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return grid_summary(city_size_grid(s.move_orders, s.move_leads))


def run_city_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return city_weekly_trend(s.move_orders, s.move_leads, s.crew_actions, s.move_tickets)


def run_first_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return first_order_funnel(s.move_leads, s.move_orders)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the window reports; the report windows enter as a
# VALUES list built from ``report_windows``.

def _windows_values(report_date) -> str:
    return ", ".join(f"('{n}', DATE '{a}', DATE '{b}')" for n, a, b in report_windows(report_date))


def cohort_tickets_sql(report_date=REPORT_DATE) -> str:
    wins = report_windows(report_date)
    m6 = [a for n, a, b in wins if n == "m6"][0]
    return f"""
WITH w AS (SELECT * FROM (VALUES {_windows_values(report_date)}) t(report_window, s, e)),
o AS (SELECT o.order_id, o.order_ref, w.report_window,
        CASE WHEN lower(o.package) LIKE '%nano%' THEN 'only' ELSE 'without' END AS seg
      FROM move_orders o JOIN w ON o.completed::DATE BETWEEN w.s AND w.e
      WHERE o.move_type = 'intra_city' AND o.completed IS NOT NULL),
os AS (SELECT order_id, order_ref, report_window, seg AS segment FROM o
       UNION ALL SELECT order_id, order_ref, report_window, 'all' FROM o),
t AS (SELECT DISTINCT ticket_id, order_ref FROM move_tickets
      WHERE (created + INTERVAL 330 MINUTE)::DATE BETWEEN DATE '{m6}' AND DATE '{as_date(report_date)}'
        AND (category IS NULL OR lower(trim(category)) <> 'detractor'))
SELECT report_window, segment, count(DISTINCT order_id) AS orders, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT ticket_id) / count(DISTINCT order_id) AS tpo
FROM os LEFT JOIN t USING (order_ref) GROUP BY 1, 2
"""


def _segmented(rel: str) -> str:
    return f"""SELECT *, 'all' AS segment FROM {rel}
  UNION ALL SELECT *, CASE WHEN lower(package) LIKE 'nano%' THEN 'only' ELSE 'without' END FROM {rel}"""


def escalations_sql(report_date=REPORT_DATE) -> str:
    return f"""
WITH w AS (SELECT * FROM (VALUES {_windows_values(report_date)}) t(report_window, s, e)),
t AS (SELECT 'MV' || regexp_replace(order_ref, '[^0-9]', '', 'g') AS ref, lower(trim(category)) AS cat,
        issue, created + INTERVAL 330 MINUTE AS at
      FROM move_tickets WHERE lower(trim(category)) IN ('escalation', 'damage')),
e AS (SELECT t.ref, t.cat, t.issue, min(t.at) AS at, any_value(o.package) AS package
      FROM t JOIN move_orders o ON o.order_ref = t.ref GROUP BY 1, 2, 3),
es AS ({_segmented("e")}),
ec AS (SELECT w.report_window, segment, count(*) FILTER (WHERE cat = 'escalation') AS escalations,
         count(*) FILTER (WHERE cat = 'damage') AS damages
       FROM es JOIN w ON es.at::DATE BETWEEN w.s AND w.e GROUP BY 1, 2),
b AS (SELECT order_id, package, completed FROM move_orders
      WHERE move_type = 'intra_city' AND completed IS NOT NULL),
bs AS ({_segmented("b")}),
bc AS (SELECT w.report_window, segment, count(DISTINCT order_id) AS completed
       FROM bs JOIN w ON bs.completed::DATE BETWEEN w.s AND w.e GROUP BY 1, 2),
j AS (SELECT coalesce(bc.report_window, ec.report_window) AS report_window,
        coalesce(bc.segment, ec.segment) AS segment, coalesce(completed, 0) AS completed,
        coalesce(escalations, 0) AS escalations, coalesce(damages, 0) AS damages
      FROM bc FULL JOIN ec ON bc.report_window = ec.report_window AND bc.segment = ec.segment)
SELECT *, 100.0 * escalations / nullif(completed, 0) AS escalation_rate,
  100.0 * damages / nullif(completed, 0) AS damage_rate
FROM j
"""


def satisfaction_by_tier_sql(report_date=REPORT_DATE) -> str:
    return f"""
WITH w AS (SELECT * FROM (VALUES {_windows_values(report_date)}) t(report_window, s, e)),
o AS (SELECT order_id, package, completed, lower(trim(rating_class)) AS rc, rating_class,
        CASE WHEN vendor_tier IS NULL THEN 'Unknown'
             ELSE upper(substr(trim(vendor_tier), 1, 1)) || lower(substr(trim(vendor_tier), 2)) END AS tier
      FROM move_orders WHERE move_type = 'intra_city' AND lower(trim(status)) = 'completed'
        AND completed IS NOT NULL),
os AS ({_segmented("o")}),
ot AS (SELECT * FROM os UNION ALL SELECT * REPLACE ('Overall' AS tier) FROM os)
SELECT w.report_window, segment, tier, count(DISTINCT order_id) AS completed,
  count(DISTINCT order_id) FILTER (WHERE rating_class IS NOT NULL) AS rated,
  100.0 * (count(DISTINCT order_id) FILTER (WHERE rc = 'promoter')
           - count(DISTINCT order_id) FILTER (WHERE rc = 'detractor'))
    / nullif(count(DISTINCT order_id) FILTER (WHERE rating_class IS NOT NULL), 0) AS nps,
  100.0 * count(DISTINCT order_id) FILTER (WHERE rc = 'detractor') / count(DISTINCT order_id) AS detractor_pct
FROM ot JOIN w ON ot.completed::DATE BETWEEN w.s AND w.e GROUP BY 1, 2, 3
"""


def daily_digest_sql(report_date=REPORT_DATE) -> str:
    """The digest stated directly in DuckDB: each measure over the rows whose own
    date falls in the window, per segment."""
    return f"""
WITH w AS (SELECT * FROM (VALUES {_windows_values(report_date)}) t(report_window, s, e)),
so AS ({_segmented("move_orders")}),
l AS (SELECT DISTINCT lead_id, created::DATE AS d FROM move_leads
      WHERE lower(user_flag) = 'normal' AND (move_type IS NULL OR move_type = 'intra_city')),
lw AS (SELECT report_window, count(DISTINCT lead_id) AS leads FROM l JOIN w ON l.d BETWEEN w.s AND w.e
       GROUP BY 1),
co AS (SELECT order_id, segment, created::DATE AS d FROM so
       WHERE lower(user_flag) = 'normal' AND move_type = 'intra_city' AND customer_id IS NOT NULL
         AND (package IS NULL OR lower(package) NOT LIKE 'nano%')),
ow AS (SELECT report_window, segment, count(DISTINCT order_id) AS orders
       FROM co JOIN w ON co.d BETWEEN w.s AND w.e GROUP BY 1, 2),
conv AS (SELECT lw.report_window, lw.leads, 100.0 * coalesce(ow.orders, 0) / nullif(lw.leads, 0) AS conversion
         FROM lw LEFT JOIN ow ON ow.report_window = lw.report_window AND ow.segment = 'all'
         UNION ALL
         SELECT ow.report_window, 0, NULL FROM ow
         WHERE ow.segment = 'all' AND ow.report_window NOT IN (SELECT report_window FROM lw)),
segs AS (SELECT unnest(['all', 'without', 'only']) AS segment),
slot AS (SELECT w.report_window, so.* FROM so JOIN w ON so.slot::DATE BETWEEN w.s AND w.e),
alloc AS (SELECT report_window, segment, 100.0 * count(*) FILTER (WHERE allocated = 1) / count(*) AS v
          FROM slot GROUP BY 1, 2),
sat AS (SELECT report_window, segment,
          100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'completed')
            / nullif(count(*) FILTER (WHERE vendor_id IS NOT NULL), 0) AS v
        FROM slot WHERE move_type = 'intra_city' AND lower(package) NOT LIKE 'nano%' GROUP BY 1, 2),
dur AS (SELECT report_window, segment,
          quantile_cont(date_diff('minute', shifting_started, completed), 0.8) AS v
        FROM slot WHERE {_COMPLETED_SQL} GROUP BY 1, 2),
ed AS (SELECT w.report_window, segment, 100.0 * count(*) FILTER (WHERE edits > 0) / count(*) AS v
       FROM so JOIN w ON so.created::DATE BETWEEN w.s AND w.e WHERE {_COMPLETED_SQL} GROUP BY 1, 2),
av AS (SELECT w.report_window, segment, sum(total_fare)::DOUBLE / count(*) AS v
       FROM so JOIN w ON so.updated::DATE BETWEEN w.s AND w.e
       WHERE lower(trim(status)) = 'completed' AND move_type = 'intra_city'
         AND (package IS NULL OR lower(package) NOT LIKE 'nano%') GROUP BY 1, 2),
ot AS (SELECT w.report_window, p.segment, 100.0 * count(*) FILTER (WHERE p.ok) / count(*) AS v
       FROM ({_on_time_per_order_sql()}) p JOIN w ON p.completed::DATE BETWEEN w.s AND w.e GROUP BY 1, 2),
longrows AS (
  SELECT report_window, segment, 'leads' AS metric, leads::DOUBLE AS value FROM conv, segs
  UNION ALL SELECT report_window, segment, 'conversion', conversion FROM conv, segs
  UNION ALL SELECT report_window, segment, 'orders', orders::DOUBLE FROM ow
  UNION ALL SELECT report_window, segment, 'allocation_pct', v FROM alloc
  UNION ALL SELECT report_window, segment, 'completion_score', v FROM sat
  UNION ALL SELECT report_window, segment, 'on_time_pct', v FROM ot
  UNION ALL SELECT report_window, segment, 'p80_shifting_to_complete', v FROM dur
  UNION ALL SELECT report_window, segment, 'pct_edited', v FROM ed
  UNION ALL SELECT report_window, segment, 'aov', v FROM av)
SELECT * FROM longrows WHERE value IS NOT NULL
"""


_COMPLETED_SQL = """lower(trim(status)) = 'completed' AND move_type = 'intra_city'
  AND lower(package) NOT LIKE 'nano%'"""


def _on_time_per_order_sql() -> str:
    return f"""
WITH a AS (SELECT DISTINCT action_id, order_id, acted_at, lat, lon FROM crew_actions
           WHERE lower(trim(action)) = 'start_trip'),
latest AS (SELECT * FROM a QUALIFY acted_at = max(acted_at) OVER (PARTITION BY order_id)),
o AS (SELECT * FROM ({_segmented("move_orders")}) WHERE {_COMPLETED_SQL} AND completed IS NOT NULL),
x AS (SELECT o.order_id, o.segment, o.completed,
        coalesce(date_diff('second', o.slot, l.acted_at) / 60.0 < 30
          AND 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(l.lat - o.pickup_lat) / 2), 2)
            + cos(radians(o.pickup_lat)) * cos(radians(l.lat))
              * pow(sin(radians(l.lon - o.pickup_lon) / 2), 2)))) < 2, false) AS ok
      FROM o LEFT JOIN latest l ON o.order_id = l.order_id)
SELECT order_id, segment, any_value(completed) AS completed, bool_or(ok) AS ok FROM x GROUP BY 1, 2
"""


def window_comparison_sql(report_date=REPORT_DATE) -> str:
    ms = ", ".join(f"'m{k}'" for k in range(1, 7))
    fs = ", ".join(f"'f{k}'" for k in range(1, 7))
    return f"""
WITH d AS ({daily_digest_sql(report_date)})
SELECT segment, metric,
  max(value) FILTER (WHERE report_window = 'mtd_this') AS mtd,
  max(value) FILTER (WHERE report_window = 'mtd_last') AS mtd_last,
  max(value) FILTER (WHERE report_window = 'wtd_this') AS wtd,
  max(value) FILTER (WHERE report_window = 'wtd_last') AS wtd_last,
  max(value) FILTER (WHERE report_window = 'lastwk') AS last_week,
  avg(value) FILTER (WHERE report_window IN ('m1', 'm2', 'm3')) AS base3,
  avg(value) FILTER (WHERE report_window IN ({ms})) AS base6,
  avg(value) FILTER (WHERE report_window IN ('f1', 'f2', 'f3')) AS full3,
  avg(value) FILTER (WHERE report_window IN ({fs})) AS full6,
  count(value) FILTER (WHERE report_window IN ({ms})) AS months_present
FROM d GROUP BY 1, 2
"""


def heat_bands_sql(report_date=REPORT_DATE) -> str:
    cur = "mtd" if as_date(report_date).weekday() == 0 else "wtd"
    return f"""
WITH c AS ({window_comparison_sql(report_date)}),
x AS (SELECT segment, metric,
        CASE WHEN metric IN ('leads', 'orders') THEN (mtd - mtd_last) / nullif(mtd_last, 0)
             ELSE ({cur} - base6) / nullif(base6, 0) END AS rel FROM c),
y AS (SELECT segment, metric, CASE WHEN metric = 'p80_shifting_to_complete' THEN -rel ELSE rel END AS d FROM x)
SELECT segment, metric, d,
  CASE WHEN d IS NULL THEN NULL WHEN d >= 0.2 THEN 'much_better' WHEN d >= 0 THEN 'better'
       WHEN d > -0.2 THEN 'worse' ELSE 'much_worse' END AS band
FROM y
"""


def digest_additivity_sql(report_date=REPORT_DATE) -> str:
    return f"""
WITH d AS ({daily_digest_sql(report_date)}),
wide AS (SELECT report_window, metric, max(value) FILTER (WHERE segment = 'all') AS a,
           max(value) FILTER (WHERE segment = 'without') AS wo, max(value) FILTER (WHERE segment = 'only') AS o
         FROM d GROUP BY 1, 2)
SELECT 'segments_sum' AS kind, report_window, metric, coalesce(a, 0) AS value_all,
  coalesce(wo, 0) + coalesce(o, 0) AS value_other
FROM wide WHERE metric = 'orders' AND abs(coalesce(a, 0) - coalesce(wo, 0) - coalesce(o, 0)) > 1e-9
UNION ALL
SELECT 'segment_free', report_window, metric, a, CASE WHEN wo IS DISTINCT FROM a THEN wo ELSE o END
FROM wide WHERE metric IN ('leads', 'conversion') AND (wo IS DISTINCT FROM a OR o IS DISTINCT FROM a)
"""


FIRST_ORDER_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT lead_id, request_id, date_trunc('month', created)::DATE AS month,
             CASE WHEN source_details = 'Desktop Website' THEN 'desktop'
                  WHEN source_details = 'Mobile Website' THEN 'mobile'
                  WHEN source IN (1, 2, 3) THEN 'app' WHEN source = 4 THEN 'other' ELSE 'mobile' END AS ch
           FROM move_leads
           WHERE lower(user_flag) = 'normal' AND (move_type IS NULL OR move_type = 'intra_city')),
r AS (SELECT month, request_id, count(*) AS leads, bool_or(ch = 'app') AS app, bool_or(ch = 'desktop') AS desktop,
        bool_or(ch = 'mobile') AS mobile, bool_or(ch = 'other') AS other FROM l GROUP BY 1, 2),
f AS (SELECT DISTINCT request_id FROM move_orders
      WHERE NOT coalesce(lower(trim(status)) = 'cancelled', false) AND move_type = 'intra_city'),
j AS (SELECT r.*, f.request_id IS NOT NULL AS conv FROM r LEFT JOIN f ON f.request_id = r.request_id)
SELECT month, count(*) AS requests, sum(leads) AS leads, count(*) FILTER (WHERE conv) AS converted,
  100.0 * count(*) FILTER (WHERE conv) / count(*) AS conversion,
  count(*) FILTER (WHERE app) AS requests_app, count(*) FILTER (WHERE desktop) AS requests_desktop,
  count(*) FILTER (WHERE mobile) AS requests_mobile, count(*) FILTER (WHERE other) AS requests_other,
  100.0 * count(*) FILTER (WHERE app AND conv) / nullif(count(*) FILTER (WHERE app), 0) AS conversion_app,
  100.0 * count(*) FILTER (WHERE desktop AND conv) / nullif(count(*) FILTER (WHERE desktop), 0) AS conversion_desktop,
  100.0 * count(*) FILTER (WHERE mobile AND conv) / nullif(count(*) FILTER (WHERE mobile), 0) AS conversion_mobile,
  100.0 * count(*) FILTER (WHERE other AND conv) / nullif(count(*) FILTER (WHERE other), 0) AS conversion_other
FROM j GROUP BY month
"""


def city_service_grid_sql(report_date: str = REPORT_DATE) -> str:
    spans = {w: (a, b) for w, a, b in report_windows(report_date) if w in ("mtd_this", "m1", "m2", "m3", "m4", "m5", "m6")}
    windows = ", ".join(f"('{w}', DATE '{a}', DATE '{b}')" for w, (a, b) in spans.items())
    return f"""
WITH w AS (SELECT * FROM (VALUES {windows}) t(w, a, b)),
o AS (SELECT *, CASE WHEN lower(trim(package)) LIKE 'nano%' OR lower(trim(package)) LIKE 'micro%' THEN 'Nano/Micro'
        WHEN lower(trim(package)) LIKE '1 rk%' OR lower(trim(package)) LIKE '1 bhk%' THEN '1BHK'
        WHEN lower(trim(package)) LIKE '2 bhk%' THEN '2BHK' WHEN lower(trim(package)) LIKE '3 bhk%' THEN '3BHK'
        WHEN lower(trim(package)) LIKE '4 bhk%' OR lower(trim(package)) LIKE '5 bhk%' THEN '4+BHK' END AS size
      FROM move_orders WHERE lower(trim(status)) = 'completed' AND move_type = 'intra_city'),
a AS (SELECT * FROM crew_actions WHERE lower(trim(action)) = 'start_trip'
      QUALIFY acted_at = max(acted_at) OVER (PARTITION BY order_id)),
ok AS (SELECT DISTINCT o.order_id FROM o JOIN a USING (order_id)
       WHERE floor(epoch_us(acted_at) / 1e6) - floor(epoch_us(slot) / 1e6) < 1800
         AND 2 * 6371 * asin(sqrt(pow(sin(radians(lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(lat)) * pow(sin(radians(lon - pickup_lon) / 2), 2))) < 2),
t AS (SELECT order_ref, count(DISTINCT ticket_id) AS n FROM move_tickets
      WHERE (category IS NULL OR lower(trim(category)) <> 'detractor')
        AND (created + INTERVAL 330 MINUTE)::DATE BETWEEN (SELECT min(a) FROM w) AND (SELECT max(b) FROM w) GROUP BY 1),
g AS (SELECT region_id, size, w.w, count(*) AS orders,
        100.0 * count(*) FILTER (WHERE order_id IN (FROM ok)) / count(*) AS on_time, coalesce(sum(t.n), 0) / count(*) AS tickets
      FROM o JOIN w ON completed::DATE BETWEEN w.a AND w.b LEFT JOIN t USING (order_ref) WHERE size IS NOT NULL GROUP BY 1, 2, 3)
SELECT region_id, size, coalesce(sum(orders) FILTER (WHERE w = 'mtd_this'), 0) AS orders,
  max(on_time) FILTER (WHERE w = 'mtd_this') AS on_time_pct, avg(on_time) FILTER (WHERE w <> 'mtd_this') AS on_time_base,
  max(tickets) FILTER (WHERE w = 'mtd_this') AS tickets_per_order, avg(tickets) FILTER (WHERE w <> 'mtd_this') AS tickets_base
FROM g GROUP BY 1, 2
"""
