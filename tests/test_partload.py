"""Part-load metrics against independent DuckDB statements."""

import pytest

from haulmetrics.plans import partload as pl
from haulmetrics.sources import Sources
from tests.oracle import assert_matches

CASES = [
    ("fulfilment", lambda s: pl.fulfilment(s.load_orders, s.load_customers, s.batch_orders),
     pl.FULFILMENT_SQL, ["month"]),
    ("clubbing", lambda s: pl.clubbing(s.load_orders, s.batch_orders), pl.CLUBBING_SQL, ["month"]),
    ("next_month_retention", lambda s: pl.next_month_retention(s.load_orders, s.load_customers),
     pl.NEXT_MONTH_RETENTION_SQL, ["month"]),
    ("session_conversion", lambda s: pl.session_conversion(s.events), pl.SESSION_CONVERSION_SQL, ["month"]),
    ("daily_revenue", lambda s: pl.daily_revenue(s.load_orders, s.load_fares, s.load_customers),
     pl.DAILY_REVENUE_SQL, ["day"]),
    ("daily_demand", lambda s: pl.daily_demand(s.load_orders, s.load_customers), pl.DAILY_DEMAND_SQL, ["day"]),
    ("utilisation", lambda s: pl.utilisation(s.load_orders, s.batch_orders, s.load_batches,
                                             s.load_vehicles, s.load_customers), pl.UTILISATION_SQL, ["day"]),
    ("orders_per_trip", lambda s: pl.orders_per_trip(s.load_orders, s.batch_orders, s.load_customers),
     pl.ORDERS_PER_TRIP_SQL, ["day"]),
    ("return_trips", lambda s: pl.return_trips(s.load_orders, s.batch_orders, s.load_batches,
                                               s.load_vehicles, s.load_routes, s.load_customers),
     pl.RETURN_TRIPS_SQL, ["day"]),
    ("unique_demand", lambda s: pl.unique_demand(s.load_orders, s.load_customers),
     pl.UNIQUE_DEMAND_SQL, ["day"]),
    ("route_scorecard", lambda s: pl.route_scorecard(s.load_orders, s.load_fares, s.load_routes,
                                                     s.load_customers), pl.route_scorecard_sql(), ["label"]),
    ("route_weekly", lambda s: pl.route_weekly(s.load_orders, s.load_routes, s.load_customers),
     pl.route_weekly_sql(), ["label", "week"]),
    ("weight_profile", lambda s: pl.weight_profile(s.load_orders), pl.WEIGHT_PROFILE_SQL, ["city"]),
    ("open_order_triage", lambda s: pl.open_order_triage(s.load_orders), pl.open_order_triage_sql(),
     ["city", "age_class"]),
    ("duplicate_bookings", lambda s: pl.duplicate_bookings(s.load_orders), pl.DUPLICATE_BOOKINGS_SQL,
     ["order_id"]),
    ("route_as_of", lambda s: pl.route_as_of(s.load_orders, s.load_routes), pl.ROUTE_AS_OF_SQL, ["order_id"]),
    ("cancellation_profile", lambda s: pl.cancellation_profile(s.load_orders), pl.CANCELLATION_PROFILE_SQL,
     ["month", "reason"]),
    ("clustered_demand", lambda s: pl.clustered_demand(s.load_orders, s.load_customers),
     pl.CLUSTERED_DEMAND_SQL, ["month"]),
    ("fulfilment_cuts", lambda s: pl.fulfilment_cuts(s.load_orders, s.load_customers),
     pl.FULFILMENT_CUTS_SQL, ["month", "tier", "service"]),
    ("reorder_after_cancel", lambda s: pl.reorder_after_cancel(s.load_orders, s.load_customers),
     pl.REORDER_AFTER_CANCEL_SQL, ["month"]),
    ("allocation_latency", lambda s: pl.allocation_latency(s.load_orders, s.batch_orders),
     pl.ALLOCATION_LATENCY_SQL, ["month"]),
    ("allocation_latency_anchored",
     lambda s: pl.allocation_latency(s.load_orders, s.batch_orders, "slot_anchored", s.load_batches),
     pl.ALLOCATION_LATENCY_ANCHORED_SQL, ["month"]),
    ("route_utilisation", lambda s: pl.route_utilisation(s.load_orders, s.batch_orders, s.load_batches,
                                                         s.load_vehicles, s.load_routes, s.load_customers),
     pl.route_utilisation_sql(), ["label"]),
    ("margin_and_revisions", lambda s: pl.margin_and_revisions(s.load_orders, s.load_fares),
     pl.MARGIN_AND_REVISIONS_SQL, ["month"]),
    ("corridors", lambda s: pl.corridors(s.load_orders, s.load_routes, s.load_customers),
     pl.corridors_sql(), ["kind", "rank"]),
    ("batching_opportunity", lambda s: pl.batching_opportunity(s.load_orders, s.batch_orders),
     pl.BATCHING_OPPORTUNITY_SQL, ["month"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,build,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_partload_matches_reference_sql(spark, request, folder, name, build, sql, keys):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(build(Sources(spark, data_dir)), data_dir, sql, keys)
    assert n > 0


def test_corridors_start_at_hubs_and_name_one_way_lanes_as_they_run(spark):
    # rows made up for this test
    routes = spark.createDataFrame([(1, "Agra - Pune"), (2, "Pune - Agra"), (3, "Thane - Goa"), (4, "Pune - Surat")],
                                   "route_id bigint, label string") \
        .selectExpr("*", "'x' AS drop_city", "'True' AS is_active", "timestamp_ntz'2026-01-01' AS updated")
    trips = [(1, 1), (2, 3), (3, 2), (4, 1)]
    orders = spark.createDataFrame([(100 * r + i, r) for r, n in trips for i in range(n)], "order_id bigint, route_id bigint") \
        .selectExpr("*", "1L AS customer_id", "timestamp_ntz'2026-03-10' AS created")
    customers = spark.createDataFrame([(9, True)], "customer_id bigint, is_internal boolean")
    rows = {r.corridor: (r.kind, r.forward_orders, r.return_orders)
            for r in pl.corridors(orders, routes, customers, n_hubs=1).collect()}
    assert rows == {"Pune - Agra": ("two_way", 3, 1), "Thane - Goa": ("one_way", 2, 0), "Pune - Surat": ("one_way", 1, 0)}


def test_null_fares_count_as_zero_revenue(spark):
    # rows made up for this test: a day on which every order was completed without a fare
    orders = spark.sql("SELECT 1L AS order_id, 1L AS customer_id, timestamp_ntz'2026-03-10' AS created, 3 AS state, "
                       "CAST(NULL AS bigint) AS quoted_fare")
    customers = spark.createDataFrame([(9, True)], "customer_id bigint, is_internal boolean")
    assert pl.daily_demand(orders, customers).first().est_revenue == 0
