"""The order table of part-load operations: what is known of each order, stored for later queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.time import local_day
from haulmetrics.operators.relational import latest_per_key
from haulmetrics.plans.daily_reports import report_folder
from haulmetrics.plans.partload import (_HAVERSINE_SQL, duplicate_bookings, internal_ids, latest_batch_row, order_weight_kg,
                                        service_class)
from haulmetrics.plans.pooling import current_fares
from haulmetrics.sources.sinks import write_version
from haulmetrics.sources.tables import Sources

STATUSES = {1: "placed", 2: "in_progress", 3: "completed", 4: "cancelled"}


def order_details(orders: DataFrame, fares: DataFrame, batch_orders: DataFrame, batches: DataFrame, vehicles: DataFrame,
                  routes: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order once, with its status, route, service, weight, fare, batch, vehicle and first duplicate booking.

    Each joined side has one row per key, so no order is lost or doubled; what
    can't be found is NULL. An order costs its current fare, else its quote.
    """
    status = F.element_at(F.create_map(*[F.lit(v) for pair in STATUSES.items() for v in pair]), F.col("state").cast("int"))
    o = orders.select("order_id", "customer_id", "route_id", "quoted_fare", status.alias("status"),
                      local_day("slot_start").alias("pickup_day"), service_class().alias("service"),
                      order_weight_kg().alias("weight_kg"))
    active = (latest_per_key(routes.filter(F.col("is_active") == "True"), ["route_id"], [F.col("updated").desc(), F.col("label")])
              .select("route_id", F.col("label").alias("route")))
    internal = internal_ids(customers).distinct().withColumn("is_internal", F.lit(True))
    driven = (batches.select("batch_id", "vehicle_id").join(vehicles.select("vehicle_id", "registration"), "vehicle_id")
              .select("batch_id", "registration"))
    kept = (latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
            .join(driven, "batch_id", "left"))
    originals = duplicate_bookings(orders).select("order_id", F.col("original").alias("original_order"))
    return (o.join(active, "route_id", "left").join(internal, "customer_id", "left")
            .join(current_fares(fares), "order_id", "left").join(kept, "order_id", "left").join(originals, "order_id", "left")
            .select("order_id", "status", "pickup_day", "service", "route",
                    F.coalesce("is_internal", F.lit(False)).alias("is_internal"), "weight_kg",
                    (F.coalesce("fare", "quoted_fare") / 100.0).alias("fare"), "batch_id", "registration", "original_order"))


def run_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order table as a new version, which replaces the last one for its readers."""
    s = Sources(spark, data_dir)
    details = order_details(s.load_orders, s.load_fares, s.batch_orders, s.load_batches, s.load_vehicles, s.load_routes,
                            s.load_customers)
    return write_version(details, report_folder(spark, data_dir, "load_order_details"))


ORDER_DETAILS_SQL = f"""
WITH c AS (SELECT *, (slot_start + INTERVAL 330 MINUTE)::DATE AS day FROM load_orders
           WHERE state IS DISTINCT FROM 4 AND customer_id IS NOT NULL),
near AS (SELECT a.order_id, min((b.created, b.order_id)) AS other FROM c a JOIN c b USING (customer_id, day)
         WHERE {_HAVERSINE_SQL.format(a='a.pickup_lat', b='a.pickup_lon', c='b.pickup_lat', d='b.pickup_lon')} < 0.1
           AND {_HAVERSINE_SQL.format(a='a.drop_lat', b='a.drop_lon', c='b.drop_lat', d='b.drop_lon')} < 0.1
         GROUP BY 1 HAVING count(*) > 1)
SELECT order_id, ['placed', 'in_progress', 'completed', 'cancelled'][state] AS status,
  (slot_start + INTERVAL 330 MINUTE)::DATE AS pickup_day,
  CASE pickup_day - (o.created + INTERVAL 330 MINUTE)::DATE WHEN 0 THEN 'same_day' WHEN 1 THEN 'next_day'
    ELSE if(slot_start IS NULL, 'unknown', 'later') END AS service,
  (SELECT min_by(label, (-epoch_us(updated), label)) FROM load_routes r WHERE r.route_id = o.route_id AND is_active = 'True') AS route,
  EXISTS (SELECT 1 FROM load_customers k WHERE k.customer_id = o.customer_id AND is_internal) AS is_internal,
  floor((coalesce(staff_grams, customer_grams) + 500) / 1000)::BIGINT AS weight_kg,
  coalesce((SELECT max_by(total_fare, (created, fare_id)) FROM load_fares f WHERE f.order_id = o.order_id AND is_current),
           quoted_fare) / 100.0 AS fare,
  l.batch_id, registration, other[2] AS original_order
FROM load_orders o LEFT JOIN near USING (order_id)
LEFT JOIN (SELECT order_id, max_by(batch_id, (updated, batch_id)) AS batch_id, max_by(status, (updated, batch_id)) AS last
           FROM batch_orders GROUP BY 1 HAVING last = 3) l USING (order_id)
LEFT JOIN load_batches b ON b.batch_id = l.batch_id LEFT JOIN load_vehicles v ON v.vehicle_id = b.vehicle_id
"""
