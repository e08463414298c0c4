"""Declared schema of every source table.

Each table is read with its declared ``StructType`` so a renamed or retyped
column fails early (see ``plans.quality.source_schema_check``), and so the
Parquet reader only decodes the declared columns. ``FILLED`` lists the
columns the upstream system promises are never NULL and ``UNIQUE_KEY`` the
tables whose first column never repeats; jobs rely on nothing else.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

_T = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "ts": TimestampNTZType(),
    "money": DecimalType(14, 2),
    "date": DateType(),
    "hours": DecimalType(6, 2),
    "ids": ArrayType(LongType()),
    "configs": ArrayType(StructType([StructField("service_types", ArrayType(StringType())),
                                     StructField("excluded_package_ids", ArrayType(LongType()))])),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "order_modifications": _schema(
        "modification_id bigint,order_id bigint,created ts,category string,source string,phase string"),
    "vendor_wallet_entries": _schema(
        "entry_id bigint,kind string,owner_id bigint,created ts,amount money,withdrawal_status string,"
        "recharge_status int,flow string,owner_known boolean,vendor_id bigint,configs configs"),
    "load_trip_log": _schema(
        "entry_id bigint,kind string,recorded ts,order_id bigint,picked_up_at ts,dropped_at ts,drop_estimate_at ts,"
        "order_ids ids,distance_km double,batch_id bigint,trip_cost bigint"),
    "partner_days": _schema("driver_id bigint,region_id bigint,size string,day date,login_hours hours"),
    "move_leads": _schema(
        "lead_id bigint, request_id bigint, created ts, source int, source_details string,"
        " user_flag string, move_type string, city string, region_id bigint, latest_score int"),
    "move_orders": _schema(
        "order_id bigint, request_id bigint, customer_id bigint, order_ref string, created ts,"
        " slot ts, status string, cancelled_by string, user_flag string, move_type string,"
        " package string, city string, region_id bigint, vendor_id bigint, vendor_tier string,"
        " vendor_accepted ts, supervisor_accepted ts, trip_started ts, shifting_started ts,"
        " pickup_done ts, completed ts, updated ts, bucket string, allocation_channel string,"
        " allocated int, deallocations int, allocation_minutes double, dry_run_km double,"
        " pickup_deviation_km double, drop_deviation_km double, supervisor_changed int,"
        " changed_post_trip int, rescheduled int, test_user int, edits int, late_edits int,"
        " support_edit int, location_edit int, items_edit int, addons_edit int, slot_edit int,"
        " add_ons string, rating int, rating_class string, total_fare money, vendor_fare money,"
        " fare_delta money, surge double, coupon string, pickup_lat double, pickup_lon double"),
    "move_tickets": _schema(
        "ticket_id bigint, order_ref string, created ts, raised_by string, category string,"
        " stage string, issue string, action string, package string, move_type string,"
        " description string"),
    "crew_actions": _schema(
        "action_id bigint, order_id bigint, action string, acted_at ts, lat double, lon double,"
        " received ts"),
    "load_orders": _schema(
        "order_id bigint, external_id string, customer_id bigint, route_id bigint,"
        " pickup_city string, state int, created ts, updated ts, slot_start ts, slot_end ts,"
        " quoted_fare bigint, pickup_lat double, pickup_lon double, drop_lat double,"
        " drop_lon double, customer_grams bigint, staff_grams bigint, cancelled_at ts,"
        " cancel_reason string, cancel_source int"),
    "load_fares": _schema(
        "fare_id bigint, order_id bigint, total_fare bigint, discount bigint, is_current boolean,"
        " created ts"),
    "batch_orders": _schema(
        "order_id bigint, batch_id bigint, status int, created ts, updated ts"),
    "load_batches": _schema(
        "batch_id bigint, vehicle_id bigint, status int, job_status int, created ts"),
    "load_vehicles": _schema(
        "vehicle_id bigint, registration string, capacity_kg int, home_zone string,"
        " vehicle_type string"),
    "load_routes": _schema(
        "route_id bigint, label string, drop_city string, is_active string, updated ts"),
    "load_customers": _schema(
        "customer_id bigint, frequency int, is_internal boolean, signup ts, city string"),
    "truck_demand": _schema(
        "demand_id bigint, order_id bigint, customer_id bigint, is_test_customer boolean,"
        " region_id bigint, city string, driver_id bigint, size string, status int,"
        " cancel_attribution string, ordered ts, accepted_epoch bigint, quotation string,"
        " pickup_lat double, pickup_lon double, drop_lat double, drop_lon double,"
        " estimate_km double, final_fare money, coupon_discount money, referral_discount money,"
        " subscription_discount money"),
    "events": _schema(
        "event_id bigint, ts ts, user_id bigint, event_type string, value double, props string"),
}

# Columns promised never NULL, per table.
FILLED: dict[str, tuple[str, ...]] = {
    "move_leads": ("created", "lead_id", "request_id"),
    "move_orders": ("created", "order_id", "order_ref", "region_id", "request_id", "slot",
                    "status", "updated"),
    "move_tickets": ("created", "order_ref", "ticket_id"),
    "crew_actions": ("acted_at", "action", "action_id", "order_id", "received"),
    "load_orders": ("created", "external_id", "order_id", "route_id", "updated"),
    "load_fares": ("created", "fare_id", "is_current", "order_id", "total_fare"),
    "batch_orders": ("batch_id", "created", "order_id", "status", "updated"),
    "load_batches": ("batch_id", "created", "status"),
    "load_vehicles": ("registration", "vehicle_id"),
    "load_routes": ("drop_city", "is_active", "label", "route_id", "updated"),
    "load_customers": ("customer_id", "is_internal", "signup"),
    "truck_demand": ("customer_id", "demand_id", "drop_lat", "drop_lon", "is_test_customer",
                     "ordered", "pickup_lat", "pickup_lon", "region_id"),
    "events": ("event_id",),
}

# Tables whose first column never repeats. Rows of move_leads, move_tickets
# and crew_actions that share their id are exact copies (retries), so those
# are de-duplicated on the id before counting.
UNIQUE_KEY: dict[str, str] = {
    "move_orders": "order_id",
    "load_orders": "order_id",
    "load_fares": "fare_id",
    "load_batches": "batch_id",
    "load_vehicles": "vehicle_id",
    "load_customers": "customer_id",
    "truck_demand": "demand_id",
}

# The tables that daily jobs depend on, checked before they run.
SOURCE_TABLES = ("move_leads", "move_orders", "move_tickets", "crew_actions", "load_orders", "load_fares", "batch_orders",
                 "load_batches", "load_vehicles", "load_routes", "load_customers", "truck_demand")
