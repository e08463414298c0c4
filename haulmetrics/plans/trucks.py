"""Heavy-truck metric pack.

Scope: top-tier regions 1-6, no test customers, the five light sizes from
9ft to 19ft. Status 4 is completed; 5, or NULL, is cancelled. Booking times
are local. Ratios are unrounded fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.time import LOCAL_OFFSET_SECONDS, epoch_seconds, hour_index, month_start
from haulmetrics.operators.relational import count_if, pct, ratio
from haulmetrics.operators.sequence import neighbour
from haulmetrics.plans.quality import require_valid_sources
from haulmetrics.sources.sinks import stage_replace
from haulmetrics.sources.tables import Sources

SIZES = ("9ft", "10ft", "14ft", "17ft", "19ft")
TOP_REGIONS = (1, 6)
NCR_REGION = 2
DISTANCE_EDGE_KM = 100.0


def estimated_km() -> Column:
    """Current estimate, else the quotation's ``distance_km`` (NULL if absent or not JSON)."""
    quoted = F.get_json_object("quotation", "$.distance_km").try_cast("double")
    return F.coalesce(F.col("estimate_km"), quoted)


def distance_band(km: Column) -> Column:
    return (F.when(km.isNull(), "unknown").when(km < DISTANCE_EDGE_KM, "<100km")
            .otherwise(">=100km"))


def distance_map(demand: DataFrame) -> DataFrame:
    """Estimated km and distance band per booking."""
    km = estimated_km()
    return demand.select("demand_id", km.alias("est_km"), distance_band(km).alias("band"))


def in_scope(demand: DataFrame, status_filter: bool = True) -> DataFrame:
    df = demand.filter(F.col("region_id").between(*TOP_REGIONS) & ~F.col("is_test_customer")
                       & F.col("size").isin(*SIZES))
    df = df.withColumn("status", F.coalesce("status", F.lit(5)) if status_filter else F.col("status"))
    if status_filter:
        df = df.filter(F.col("status").isin(4, 5))
    return df.withColumn("month", month_start("ordered"))


def _ten_foot_split() -> Column:
    return F.when(F.col("region_id") == NCR_REGION, "10ft - NCR").otherwise("10ft - non NCR")


def with_categories(df: DataFrame) -> DataFrame:
    """Each row under its size; 10ft rows also under their NCR or non-NCR split."""
    split = F.when(F.col("size") == "10ft", _ten_foot_split())
    return df.withColumn("category", F.explode(F.array_compact(F.array(F.col("size"), split))))


def with_exclusive_category(df: DataFrame) -> DataFrame:
    return df.withColumn("category", F.when(F.col("size") == "10ft", _ten_foot_split())
                         .otherwise(F.col("size")))


def _with_band(df: DataFrame, staged: DataFrame | None) -> DataFrame:
    if staged is None:
        return df.withColumn("band", distance_band(estimated_km()))
    return df.join(staged.select("demand_id", "band"), "demand_id", "left")


def fulfilment(demand: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Allocation, fulfilment and effective fulfilment per category and distance band."""
    df = with_categories(_with_band(in_scope(demand), staged))
    done, cancel = F.col("status") == 4, F.col("status") == 5
    cust = cancel & (F.lower("cancel_attribution") == "customer")
    g = df.groupBy("month", "category", "band").agg(
        F.count("*").alias("placed"), count_if(F.col("driver_id").isNotNull()).alias("allocated"),
        count_if(done).alias("completed"), count_if(cust).alias("customer_cancelled"))
    return g.withColumn("allocated_pct", ratio("allocated", "placed")) \
            .withColumn("ff", ratio("completed", "placed")) \
            .withColumn("e_ff", ratio(F.col("completed"), F.col("placed") - F.col("customer_cancelled")))


def duplicate_flags(demand: DataFrame, within_minutes: int = 60, radius_km: float = 0.1) -> DataFrame:
    """Scoped bookings with ``duplicate``: a cancel whose customer's next booking
    comes within 60 minute-boundaries with both ends within 100 m.

    The next booking is found per customer with the skew-safe neighbour
    operator (bucketed by booking hour), so a very active customer never
    forces all its bookings into one task.
    """
    df = in_scope(demand).withColumn("__hour", hour_index("ordered"))
    cols = ["ordered", "pickup_lat", "pickup_lon", "drop_lat", "drop_lon"]
    df = neighbour(df, "customer_id", "__hour", ["ordered", "demand_id"], cols, "next", "n_")
    gap = F.floor(epoch_seconds("n_ordered") / 60) - F.floor(epoch_seconds("ordered") / 60)
    dup = ((F.col("status") == 5) & F.col("n_ordered").isNotNull() & (gap <= within_minutes)
           & (haversine_km("pickup_lat", "pickup_lon", "n_pickup_lat", "n_pickup_lon") <= radius_km)
           & (haversine_km("drop_lat", "drop_lon", "n_drop_lat", "n_drop_lon") <= radius_km))
    return df.withColumn("duplicate", F.coalesce(dup, F.lit(False))).drop(
        "__hour", *[f"n_{c}" for c in cols])


def unique_fulfilment(demand: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Fulfilment over de-duplicated demand per category and band."""
    df = with_categories(_with_band(duplicate_flags(demand), staged))
    g = df.groupBy("month", "category", "band").agg(
        count_if(~F.col("duplicate")).alias("unique_demand"),
        count_if(F.col("status") == 4).alias("completed"))
    return g.withColumn("unique_ff", ratio("completed", "unique_demand"))


def revenue(demand: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Completed orders, revenue (fare rounded up plus discounts) and order value per band."""
    df = _with_band(in_scope(demand).filter((F.col("status") == 4) & F.col("order_id").isNotNull()),
                    staged)
    row_rev = (F.coalesce(F.ceil("final_fare"), F.lit(0)) + F.coalesce("coupon_discount", F.lit(0))
               + F.coalesce("referral_discount", F.lit(0)) + F.coalesce("subscription_discount", F.lit(0)))
    g = df.groupBy("month", "band").agg(
        F.count_distinct("order_id").alias("completed"),
        F.sum(row_rev).cast("decimal(38,2)").alias("revenue"))
    return g.withColumn("aov", F.coalesce(ratio("revenue", "completed"), F.lit(0.0)))


def acceptance_seconds() -> Column:
    """Seconds from booking (local clock, floored) to driver acceptance (UTC epoch)."""
    return (F.col("accepted_epoch") + LOCAL_OFFSET_SECONDS - epoch_seconds("ordered")).cast("double")


def time_to_accept(demand: DataFrame, approx: bool = False, max_seconds: int = 3600) -> DataFrame:
    """Count and P50/P75/P90 seconds to acceptance, within 0 to one hour."""
    df = with_exclusive_category(in_scope(demand, status_filter=False)) \
        .withColumn("secs", acceptance_seconds()).filter(F.col("secs").between(0, max_seconds))

    def p(q):
        if approx:
            return F.percentile_approx("secs", q, 10000).cast("double")
        return F.percentile("secs", q)

    return df.groupBy("month", "category").agg(
        F.count("*").alias("orders"), p(0.5).alias("p50"), p(0.75).alias("p75"), p(0.9).alias("p90"))


def scorecard(demand: DataFrame) -> DataFrame:
    """Placed, allocated, completed and unique demand with the three rates, per category."""
    df = with_categories(duplicate_flags(demand))
    g = df.groupBy("month", "category").agg(
        F.count("*").alias("placed"), count_if(F.col("driver_id").isNotNull()).alias("allocated"),
        count_if(F.col("status") == 4).alias("completed"),
        count_if(~F.col("duplicate")).alias("unique_demand"))
    return g.withColumn("allocated_pct", ratio("allocated", "placed")) \
            .withColumn("ff", ratio("completed", "placed")) \
            .withColumn("unique_ff", ratio("completed", "unique_demand"))


def metrics_pack(demand: DataFrame) -> DataFrame:
    """Stage the distance map, write every pack output, return the scorecard.

    The staged map is written first; fulfilment, unique fulfilment and
    revenue read their bands from it. Each output is published as a new
    version of its table, so a rerun over unchanged input yields identical
    current tables.
    """
    staged = stage_replace(distance_map(demand), "truck_distance_map")
    stage_replace(fulfilment(demand, staged), "truck_fulfilment")
    stage_replace(unique_fulfilment(demand, staged), "truck_unique_fulfilment")
    stage_replace(revenue(demand, staged), "truck_revenue")
    stage_replace(time_to_accept(demand), "truck_time_to_accept")
    return stage_replace(scorecard(demand), "truck_scorecard")


def active_drivers(partner_days: DataFrame, min_hours: float = 0.5) -> DataFrame:
    """(month, driver_id) of drivers with at least one day of more than ``min_hours`` logged in.

    ``partner_days``: (driver_id, region_id, size, day, login_hours). Hours
    are summed per (day, driver, region) — a day split across two regions is
    tested per region — within the top-tier regions and light sizes.
    """
    scoped = partner_days.filter(F.col("region_id").between(*TOP_REGIONS) & F.col("size").isin(*SIZES))
    days = scoped.groupBy("day", "driver_id", "region_id").agg(F.sum("login_hours").alias("hours")) \
                 .filter(F.col("hours") > min_hours)
    return days.select(month_start("day").alias("month"), "driver_id").distinct()


def active_partners(partner_days: DataFrame, min_hours: float = 0.5) -> DataFrame:
    """Monthly number of active drivers."""
    return active_drivers(partner_days, min_hours).groupBy("month").agg(F.count("*").alias("active_partners"))


def partner_engagement(partner_days: DataFrame, demand: DataFrame) -> DataFrame:
    """Monthly drivers who logged in against drivers who completed orders, and the share left idle."""
    scope = (F.col("status") == 4) & ~F.col("is_test_customer") & F.col("region_id").between(*TOP_REGIONS)
    serving = (demand.filter(scope & F.col("size").isin(*SIZES) & F.col("driver_id").isNotNull())
               .select(month_start("ordered").alias("month"), "driver_id", F.lit(True).alias("served")).distinct())
    both = (active_drivers(partner_days).withColumn("active", F.lit(True)).join(serving, ["month", "driver_id"], "full")
            .groupBy("month").agg(count_if(F.col("active")).alias("logged_in"), count_if(F.col("served")).alias("serving"),
                                  count_if(F.col("active") & F.col("served")).alias("both")))
    idle = F.col("logged_in") - F.col("both")
    return both.withColumn("idle", idle).withColumn("idle_pct", pct("idle", "logged_in"))


def supply_demand(partner_days: DataFrame, demand: DataFrame, min_hours: float = 0.5) -> DataFrame:
    """Drivers logged in for more than ``min_hours``, bookings and completed orders per day and region, with their ratios."""
    keys = ["day", "region_id"]
    scope = F.col("region_id").between(*TOP_REGIONS) & F.col("size").isin(*SIZES)
    supply = (partner_days.filter(scope).groupBy(*keys, "driver_id").agg(F.sum("login_hours").alias("hours"))
              .filter(F.col("hours") > min_hours).groupBy(*keys).agg(F.count("driver_id").alias("drivers")))
    booked = (demand.filter(scope & ~F.col("is_test_customer")).groupBy(F.to_date("ordered").alias("day"), "region_id")
              .agg(F.count("*").alias("demand"), count_if(F.col("status") == 4).alias("completed")))
    counts = ["drivers", "demand", "completed"]
    return supply.join(booked, keys, "full").na.fill(0, counts).select(
        "day", F.col("region_id").cast("long").alias("region_id"), *counts,
        ratio("drivers", "demand").alias("drivers_per_demand"), ratio("completed", "drivers").alias("completed_per_driver"))


SUPPLY_DEMAND_SQL = """
WITH a AS (SELECT day, region_id, driver_id FROM partner_days
      WHERE region_id BETWEEN 1 AND 6 AND size IN ('9ft', '10ft', '14ft', '17ft', '19ft')
      GROUP BY ALL HAVING sum(login_hours) > 0.5),
s AS (SELECT day, region_id, count(*) AS drivers FROM a GROUP BY ALL),
d AS (SELECT ordered::DATE AS day, region_id, count(*) AS demand, count(*) FILTER (WHERE status = 4) AS completed FROM truck_demand
      WHERE region_id BETWEEN 1 AND 6 AND size IN ('9ft', '10ft', '14ft', '17ft', '19ft') AND NOT is_test_customer GROUP BY ALL)
SELECT day, region_id, coalesce(drivers, 0) AS drivers, coalesce(demand, 0) AS demand, coalesce(completed, 0) AS completed,
  coalesce(drivers, 0) / demand AS drivers_per_demand, coalesce(completed, 0) / drivers AS completed_per_driver
FROM s FULL JOIN d USING (day, region_id)
"""


# ---------------------------------------------------------------- runners

def run_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return supply_demand(s.partner_days, s.truck_demand)


def run_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_partners(Sources(spark, data_dir).partner_days)


def run_partner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return partner_engagement(s.partner_days, s.truck_demand)


def run_distance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_replace(distance_map(Sources(spark, data_dir).truck_demand), "truck_distance_map")


def run_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment(Sources(spark, data_dir).truck_demand)


def run_unique_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_fulfilment(Sources(spark, data_dir).truck_demand)


def run_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(Sources(spark, data_dir).truck_demand)


def run_time_to_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_accept(Sources(spark, data_dir).truck_demand)


def run_time_to_accept_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_accept(Sources(spark, data_dir).truck_demand, approx=True)


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(Sources(spark, data_dir).truck_demand)


def run_metrics_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    require_valid_sources(spark, data_dir, ("truck_demand",))
    return metrics_pack(Sources(spark, data_dir).truck_demand)


# ---------------------------------------------------------------- reference SQL

_KM = """coalesce(estimate_km, try_cast(json_extract_string(try_cast(quotation AS JSON), '$.distance_km') AS DOUBLE))"""
_BAND = f"""CASE WHEN {_KM} IS NULL THEN 'unknown' WHEN {_KM} < 100 THEN '<100km' ELSE '>=100km' END"""
_SCOPE = """region_id BETWEEN 1 AND 6 AND NOT is_test_customer
  AND size IN ('9ft', '10ft', '14ft', '17ft', '19ft')"""
_CATS = """unnest(list_filter([size, CASE WHEN size = '10ft' THEN
  CASE WHEN region_id = 2 THEN '10ft - NCR' ELSE '10ft - non NCR' END END], lambda x: x IS NOT NULL))"""
_HAV = """(2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians({c} - {a}) / 2), 2)
  + cos(radians({a})) * cos(radians({c})) * pow(sin(radians({d} - {b}) / 2), 2)))))"""

DISTANCE_MAP_SQL = f"SELECT demand_id, {_KM} AS est_km, {_BAND} AS band FROM truck_demand"

FULFILMENT_SQL = f"""
WITH d AS (SELECT *, coalesce(status, 5) AS st, date_trunc('month', ordered)::DATE AS month,
                  {_BAND} AS band, {_CATS} AS category
           FROM truck_demand WHERE {_SCOPE} AND coalesce(status, 5) IN (4, 5))
SELECT month, category, band, count(*) AS placed, count(driver_id) AS allocated,
  count(*) FILTER (WHERE st = 4) AS completed,
  count(*) FILTER (WHERE st = 5 AND lower(cancel_attribution) = 'customer') AS customer_cancelled,
  allocated / placed AS allocated_pct, completed / placed AS ff,
  completed / nullif(placed - customer_cancelled, 0) AS e_ff
FROM d GROUP BY 1, 2, 3
"""

_DUPS = f"""
WITH s AS (SELECT *, coalesce(status, 5) AS st FROM truck_demand
           WHERE {_SCOPE} AND coalesce(status, 5) IN (4, 5)),
n AS (SELECT *, lead(ordered) OVER w AS n_o, lead(pickup_lat) OVER w AS n_pla,
        lead(pickup_lon) OVER w AS n_plo, lead(drop_lat) OVER w AS n_dla, lead(drop_lon) OVER w AS n_dlo
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY ordered, demand_id)),
f AS (SELECT *, coalesce(st = 5 AND n_o IS NOT NULL
        AND date_diff('minute', ordered, n_o) <= 60
        AND {_HAV.format(a='pickup_lat', b='pickup_lon', c='n_pla', d='n_plo')} <= 0.1
        AND {_HAV.format(a='drop_lat', b='drop_lon', c='n_dla', d='n_dlo')} <= 0.1, false) AS dup,
        date_trunc('month', ordered)::DATE AS month FROM n)"""

UNIQUE_FULFILMENT_SQL = f"""{_DUPS},
c AS (SELECT *, {_BAND} AS band, {_CATS} AS category FROM f)
SELECT month, category, band, count(*) FILTER (WHERE NOT dup) AS unique_demand,
  count(*) FILTER (WHERE st = 4) AS completed, completed / nullif(unique_demand, 0) AS unique_ff
FROM c GROUP BY 1, 2, 3
"""

SCORECARD_SQL = f"""{_DUPS},
c AS (SELECT *, {_CATS} AS category FROM f)
SELECT month, category, count(*) AS placed, count(driver_id) AS allocated,
  count(*) FILTER (WHERE st = 4) AS completed, count(*) FILTER (WHERE NOT dup) AS unique_demand,
  allocated / placed AS allocated_pct, completed / placed AS ff, completed / nullif(unique_demand, 0) AS unique_ff
FROM c GROUP BY 1, 2
"""

REVENUE_SQL = f"""
SELECT date_trunc('month', ordered)::DATE AS month, {_BAND} AS band, count(DISTINCT order_id) AS completed,
  sum(coalesce(ceil(final_fare), 0) + coalesce(coupon_discount, 0) + coalesce(referral_discount, 0)
      + coalesce(subscription_discount, 0)) AS revenue,
  coalesce(revenue / nullif(completed, 0), 0) AS aov
FROM truck_demand WHERE {_SCOPE} AND status = 4 AND order_id IS NOT NULL
GROUP BY 1, 2
"""

TIME_TO_ACCEPT_SQL = f"""
WITH d AS (SELECT date_trunc('month', ordered)::DATE AS month,
  CASE WHEN size = '10ft' THEN CASE WHEN region_id = 2 THEN '10ft - NCR' ELSE '10ft - non NCR' END
       ELSE size END AS category,
  accepted_epoch + 19800 - floor(epoch_us(ordered) / 1000000) AS secs
  FROM truck_demand WHERE {_SCOPE})
SELECT month, category, count(*) AS orders, quantile_cont(secs, 0.5) AS p50,
  quantile_cont(secs, 0.75) AS p75, quantile_cont(secs, 0.9) AS p90
FROM d WHERE secs BETWEEN 0 AND 3600 GROUP BY 1, 2
"""

_ACTIVE_DRIVERS = """SELECT DISTINCT date_trunc('month', day)::DATE AS month, driver_id FROM (
  SELECT day, driver_id, region_id FROM partner_days
  WHERE region_id BETWEEN 1 AND 6 AND size IN ('9ft', '10ft', '14ft', '17ft', '19ft')
  GROUP BY ALL HAVING sum(login_hours) > 0.5)"""

ACTIVE_PARTNERS_SQL = f"SELECT month, count(*) AS active_partners FROM ({_ACTIVE_DRIVERS}) GROUP BY 1"

PARTNER_ENGAGEMENT_SQL = f"""
WITH a AS ({_ACTIVE_DRIVERS}),
s AS (SELECT DISTINCT date_trunc('month', ordered)::DATE AS month, driver_id FROM truck_demand
      WHERE status = 4 AND NOT is_test_customer AND region_id BETWEEN 1 AND 6 AND driver_id IS NOT NULL
        AND size IN ('9ft', '10ft', '14ft', '17ft', '19ft'))
SELECT month, count(a.driver_id) AS logged_in, count(s.driver_id) AS serving,
  count(*) FILTER (WHERE a.driver_id = s.driver_id) AS "both", logged_in - "both" AS idle, 100.0 * idle / nullif(logged_in, 0) AS idle_pct
FROM a FULL JOIN s USING (month, driver_id) GROUP BY 1
"""
