"""Part-load reports on pooling and lanes: trip sizes, what pooling earns, when orders are cancelled,
and what each corridor brings in both directions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.time import as_date, fractional_minutes, local_day, local_range, month_start, to_local
from haulmetrics.operators.relational import count_if, pct, ratio
from haulmetrics.plans.partload import (CANCELLED, REPORT_DAY, done, external_orders, latest_batch_row,
                                        route_labels)
from haulmetrics.sources.tables import Sources


def batch_sizes(orders: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Monthly distribution of trips by the number of orders they carried, cancelled orders left out.

    A batch counts once, in the month of its earliest order.
    """
    o = orders.filter(F.col("state") != CANCELLED).select("order_id", to_local("created").alias("at"))
    batches = (o.join(latest_batch_row(batch_orders).select("order_id", "batch_id"), "order_id")
               .groupBy("batch_id").agg(F.count("*").alias("size"), month_start(F.min("at")).alias("month")))
    sizes = batches.groupBy("month", "size").agg(F.count("*").alias("trips"))
    months = sizes.groupBy("month").agg(F.sum("trips").alias("all"))
    return sizes.join(months, "month").select("month", "size", "trips", (F.col("size") * F.col("trips")).alias("orders"),
                                              pct("trips", "all").alias("share"))


def current_fares(fares: DataFrame) -> DataFrame:
    """``order_id`` and its current ``fare``, the newest where several are marked as current."""
    return (fares.filter(F.col("is_current")).groupBy("order_id")
            .agg(F.max_by("total_fare", F.struct("created", "fare_id")).alias("fare")))


def batch_economics(orders: DataFrame, fares: DataFrame, batch_orders: DataFrame, trip_log: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Monthly revenue, vehicle payout and margin by the number of orders a batch carried.

    An order earns its current fare, else its quote. A batch's cost is its
    largest payout, since a correction repeats the payout; revenue and cost
    cover the batches that were paid.
    """
    kept = latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
    o = external_orders(orders.filter(done()).select("order_id", "customer_id", "created", "quoted_fare"), customers)
    batches = (o.join(kept, "order_id").join(current_fares(fares), "order_id", "left").groupBy("batch_id").agg(
        month_start(F.min(local_day("created"))).alias("month"), F.count("*").alias("size"),
        F.coalesce(F.sum(F.coalesce("fare", "quoted_fare")), F.lit(0)).alias("revenue")))
    cost = trip_log.filter(F.col("kind") == "payout").groupBy("batch_id").agg(F.max("trip_cost").alias("cost"))
    paid = F.col("cost").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(paid, F.col(c))), F.lit(0)) / 100.0
    g = batches.join(cost, "batch_id", "left").groupBy("month", "size").agg(
        F.count("*").alias("batches"), count_if(paid).alias("paid_batches"), total("revenue").alias("revenue"),
        total("cost").alias("cost"))
    return g.withColumn("margin_pct", pct(F.col("revenue") - F.col("cost"), F.col("revenue")))


def fleet_earnings(orders: DataFrame, batch_orders: DataFrame, batches: DataFrame, trip_log: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Monthly active vehicles, their trips, and what they earned per trip and per vehicle.

    A trip is a batch with completed orders of known vehicles, in the month of
    its earliest order. It earns its largest payout, since a correction repeats
    the payout; vehicles without one count too.
    """
    kept = latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
    o = external_orders(orders.filter(done()).select("order_id", "customer_id", "created"), customers)
    trips = o.join(kept, "order_id").groupBy("batch_id").agg(month_start(F.min(local_day("created"))).alias("month"))
    driven = batches.filter(F.col("vehicle_id").isNotNull()).select("batch_id", "vehicle_id")
    pay = trip_log.filter(F.col("kind") == "payout").groupBy("batch_id").agg(F.max("trip_cost").alias("pay"))
    per_vehicle = (trips.join(driven, "batch_id").join(pay, "batch_id", "left").groupBy("month", "vehicle_id")
                   .agg(F.count("*").alias("trips"), F.count("pay").alias("paid_trips"), F.sum("pay").alias("pay")))
    g = per_vehicle.groupBy("month").agg(
        F.count("*").alias("vehicles"), F.sum("trips").alias("trips"), F.sum("paid_trips").alias("paid_trips"),
        (F.coalesce(F.sum("pay"), F.lit(0)) / 100.0).alias("earnings"))
    return g.select("month", "vehicles", "trips", ratio("trips", "vehicles").alias("trips_per_vehicle"), "paid_trips", "earnings",
                    ratio("earnings", "paid_trips").alias("earnings_per_trip"),
                    ratio("earnings", "vehicles").alias("earnings_per_vehicle"))


def cancellation_timing(orders: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Monthly cancellations by source, delay since booking and phase of the pickup slot.

    ``no_vehicle`` are those whose order was never put in a batch.
    """
    minutes, at = fractional_minutes("created", "cancelled_at"), F.col("cancelled_at")
    band = (F.when(at.isNull(), "unknown").when(minutes <= 5, "0-5").when(minutes <= 15, "5-15")
            .when(minutes <= 30, "15-30").otherwise(">30"))
    phase = (F.when(at.isNull() | F.col("slot_start").isNull() | F.col("slot_end").isNull(), "unknown")
             .when(at < F.col("slot_start"), "before").when(at > F.col("slot_end"), "after").otherwise("in"))
    month = month_start(to_local("created")).alias("month")
    placed = orders.groupBy(month).agg(F.count("*").alias("placed"))
    found = batch_orders.select("order_id").distinct().withColumn("found", F.lit(True))
    cancels = (orders.filter(F.col("state") == CANCELLED)
               .select("order_id", month, F.coalesce("cancel_source", F.lit(0)).alias("source"),
                       band.alias("delay_band"), phase.alias("slot_phase")).join(found, "order_id", "left"))
    g = cancels.groupBy("month", "source", "delay_band", "slot_phase").agg(
        F.count("*").alias("cancels"), count_if(F.col("found").isNull()).alias("no_vehicle"),
        count_if(F.col("found")).alias("with_vehicle"))
    return g.join(placed, "month").withColumn("placed_pct", pct("cancels", "placed")).drop("placed")


def corridor_revenue(orders: DataFrame, fares: DataFrame, routes: DataFrame, customers: DataFrame,
                     report_day=REPORT_DAY, days: int = 7) -> DataFrame:
    """Orders, revenue and fulfilment of every corridor over the last ``days`` days.

    A corridor is a lane with its reverse. Orders count by creation, revenue
    by the day an order was last updated.
    """
    d = as_date(report_day)
    lo, hi = d - dt.timedelta(days=days - 1), d + dt.timedelta(days=1)
    end = lambda i: F.lower(F.trim(F.element_at(F.split("label", "-", 2), i)))
    lanes = (route_labels(routes).filter(F.col("label").contains("-")).select("route_id", end(1).alias("from"), end(2).alias("to"))
             .select("route_id", F.least("from", "to").alias("city_a"), F.greatest("from", "to").alias("city_b"),
                     (F.col("from") <= F.col("to")).alias("ahead")))
    o = external_orders(orders.select("order_id", "customer_id", "route_id", "state", "created", "updated"), customers)
    keys = ["city_a", "city_b"]
    placed = o.filter(local_range("created", lo, hi, utc=True)).join(lanes, "route_id").groupBy(*keys).agg(
        F.count("*").alias("placed"), count_if(done() & F.col("ahead")).alias("forward"),
        count_if(done() & ~F.col("ahead")).alias("backward"))
    earned = (o.filter(done() & local_range("updated", lo, hi, utc=True)).join(lanes, "route_id")
              .join(fares.filter(F.col("is_current")).select("order_id", "total_fare", "discount"), "order_id")
              .groupBy(*keys).agg(F.sum("total_fare").alias("net"),
                                  F.sum(F.col("total_fare") + F.col("discount")).alias("gross")))
    counts = ["placed", "forward", "backward"]
    return placed.join(earned, keys, "full").na.fill(0, [*counts, "net", "gross"]).select(
        *keys, *counts, (F.col("net") / 100.0).alias("net"), (F.col("gross") / 100.0).alias("gross"),
        pct(F.col("forward") + F.col("backward"), F.col("placed")).alias("fulfilment"))


def run_fleet_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return fleet_earnings(s.load_orders, s.batch_orders, s.load_batches, s.load_trip_log, s.load_customers)


def run_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return batch_sizes(s.load_orders, s.batch_orders)


def run_batch_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return batch_economics(s.load_orders, s.load_fares, s.batch_orders, s.load_trip_log, s.load_customers)


def run_cancellation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return cancellation_timing(s.load_orders, s.batch_orders)


def run_corridor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return corridor_revenue(s.load_orders, s.load_fares, s.load_routes, s.load_customers)


# ---------------------------------------------------------------- reference SQL

_LATEST_BATCH = """SELECT * FROM batch_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated DESC, batch_id DESC) = 1"""
_EXTERNAL = """customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM load_customers WHERE is_internal)"""

BATCH_SIZES_SQL = f"""
WITH b AS (SELECT batch_id, count(*) AS size, date_trunc('month', min(o.created + INTERVAL 330 MINUTE))::DATE AS month
           FROM load_orders o JOIN ({_LATEST_BATCH}) USING (order_id) WHERE o.state <> 4 GROUP BY 1)
SELECT month, size, count(*) AS trips, size * count(*) AS orders,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM b GROUP BY month, size
"""

BATCH_ECONOMICS_SQL = f"""
WITH fare AS (SELECT order_id, total_fare FROM load_fares WHERE is_current
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created DESC, fare_id DESC) = 1),
cost AS (SELECT batch_id, max(trip_cost) AS cost FROM load_trip_log WHERE kind = 'payout' GROUP BY 1),
b AS (SELECT lb.batch_id, date_trunc('month', min(o.created + INTERVAL 330 MINUTE))::DATE AS month, count(*) AS size,
        coalesce(sum(coalesce(fare.total_fare, o.quoted_fare)), 0) AS revenue
      FROM load_orders o JOIN ({_LATEST_BATCH}) lb ON lb.order_id = o.order_id AND lb.status = 3
      LEFT JOIN fare ON fare.order_id = o.order_id WHERE o.state = 3 AND o.{_EXTERNAL} GROUP BY 1),
g AS (SELECT month, size, count(*) AS batches, count(cost) AS paid_batches,
        coalesce(sum(revenue) FILTER (WHERE cost IS NOT NULL), 0) / 100.0 AS revenue, coalesce(sum(cost), 0) / 100.0 AS cost
      FROM b LEFT JOIN cost USING (batch_id) GROUP BY 1, 2)
SELECT *, 100 * (revenue - cost) / nullif(revenue, 0) AS margin_pct FROM g
"""

FLEET_EARNINGS_SQL = f"""
WITH t AS (SELECT lb.batch_id, date_trunc('month', min(o.created + INTERVAL 330 MINUTE))::DATE AS month
      FROM load_orders o JOIN ({_LATEST_BATCH}) lb ON lb.order_id = o.order_id AND lb.status = 3
      WHERE o.state = 3 AND o.{_EXTERNAL} GROUP BY 1),
p AS (SELECT batch_id, max(trip_cost) / 100.0 AS pay FROM load_trip_log WHERE kind = 'payout' GROUP BY 1)
SELECT month, count(DISTINCT vehicle_id) AS vehicles, count(*) AS trips, trips / vehicles AS trips_per_vehicle,
  count(pay) AS paid_trips, coalesce(sum(pay), 0) AS earnings, earnings / nullif(paid_trips, 0) AS earnings_per_trip,
  earnings / vehicles AS earnings_per_vehicle
FROM t JOIN load_batches b USING (batch_id) LEFT JOIN p USING (batch_id) WHERE vehicle_id IS NOT NULL GROUP BY 1
"""

CANCELLATION_TIMING_SQL = """
WITH o AS (SELECT *, date_trunc('month', created + INTERVAL 330 MINUTE)::DATE AS month,
             epoch_us(cancelled_at) - epoch_us(created) AS us FROM load_orders),
n AS (SELECT month, count(*) AS placed FROM o GROUP BY 1),
c AS (SELECT month, coalesce(cancel_source, 0) AS source,
  CASE WHEN cancelled_at IS NULL THEN 'unknown' WHEN us <= 3e8 THEN '0-5' WHEN us <= 9e8 THEN '5-15'
       WHEN us <= 18e8 THEN '15-30' ELSE '>30' END AS delay_band,
  CASE WHEN cancelled_at IS NULL OR slot_start IS NULL OR slot_end IS NULL THEN 'unknown'
       WHEN cancelled_at < slot_start THEN 'before' WHEN cancelled_at > slot_end THEN 'after' ELSE 'in' END AS slot_phase,
  order_id IN (SELECT order_id FROM batch_orders) AS found
  FROM o WHERE state = 4)
SELECT month, source, delay_band, slot_phase, count(*) AS cancels, count(*) FILTER (WHERE NOT found) AS no_vehicle,
  count(*) FILTER (WHERE found) AS with_vehicle, 100.0 * count(*) / any_value(placed) AS placed_pct
FROM c JOIN n USING (month) GROUP BY 1, 2, 3, 4
"""


def corridor_revenue_sql(report_day: str = REPORT_DAY, days: int = 7) -> str:
    span = lambda c: f"({c} + INTERVAL 330 MINUTE)::DATE BETWEEN DATE '{report_day}' - {days - 1} AND DATE '{report_day}'"
    return f"""
WITH l AS (SELECT route_id, label FROM load_routes
           QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY is_active = 'True' DESC, updated DESC, label) = 1),
e AS (SELECT route_id, lower(trim(label[:instr(label, '-') - 1])) AS a, lower(trim(label[instr(label, '-') + 1:])) AS b
      FROM l WHERE contains(label, '-')),
o AS (SELECT o.*, least(a, b) AS city_a, greatest(a, b) AS city_b, a <= b AS ahead
      FROM load_orders o JOIN e USING (route_id) WHERE {_EXTERNAL}),
p AS (SELECT city_a, city_b, count(*) AS placed, count(*) FILTER (WHERE state = 3 AND ahead) AS forward,
        count(*) FILTER (WHERE state = 3 AND NOT ahead) AS backward FROM o WHERE {span('created')} GROUP BY 1, 2),
f AS (SELECT city_a, city_b, sum(total_fare) AS net, sum(total_fare + discount) AS gross
      FROM o JOIN load_fares f ON f.order_id = o.order_id AND f.is_current
      WHERE state = 3 AND {span('updated')} GROUP BY 1, 2)
SELECT city_a, city_b, coalesce(placed, 0) AS placed, coalesce(forward, 0) AS forward, coalesce(backward, 0) AS backward,
  coalesce(net, 0) / 100.0 AS net, coalesce(gross, 0) / 100.0 AS gross,
  100.0 * (forward + backward) / nullif(placed, 0) AS fulfilment
FROM p FULL JOIN f USING (city_a, city_b)
"""
