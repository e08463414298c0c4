"""Part-load freight metrics.

Order clocks are UTC; days and months are local (created + 5:30). Most
metrics exclude internal accounts: an order counts when its customer is
known and is not flagged internal in load_customers. That exclusion is an
anti-join against the internal ids; adaptive execution broadcasts that side
when it is small at run time and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.text import is_eq, norm, title_case
from haulmetrics.functions.time import (LOCAL_OFFSET_MINUTES, as_date, day_of_hour_index, epoch_micros, fractional_minutes,
                                        fractional_seconds, local_day, local_hour_index, local_range,
                                        month_start, to_local, week_start)
from haulmetrics.operators.ranks import exact_percentiles
from haulmetrics.operators.relational import (count_if, group_mode, join_exists_flag, latest_per_key,
                                              merge_on, pct, ratio, top_k_with_other)
from haulmetrics.operators.sequence import chain_groups, neighbour
from haulmetrics.operators.spatial import near_pairs
from haulmetrics.sources.tables import Sources

COMPLETED, CANCELLED = 3, 4
REPORT_DAY = "2026-03-18"


# ---------------------------------------------------------------- shared pieces

def internal_ids(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("is_internal")).select("customer_id")


def external_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of a known customer that is not an internal account."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .join(internal_ids(customers), "customer_id", "left_anti"))


def business_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of business customers (frequency 1-4) that are not internal."""
    biz = customers.filter(F.col("frequency").between(1, 4) & ~F.col("is_internal")) \
                   .select("customer_id")
    return orders.join(biz, "customer_id", "left_semi") \
                 .join(internal_ids(customers), "customer_id", "left_anti")


def latest_batch_row(batch_orders: DataFrame) -> DataFrame:
    """Each order's batch_orders row with the latest update (ties: highest batch_id)."""
    return latest_per_key(batch_orders, ["order_id"],
                          [F.col("updated").desc(), F.col("batch_id").desc()])


def done(state: str = "state") -> Column:
    return F.coalesce(F.col(state) == COMPLETED, F.lit(False))


def route_labels(routes: DataFrame) -> DataFrame:
    """One label per route_id: its active row, else its most recently updated row."""
    active = F.when(F.col("is_active") == "True", 1).otherwise(0)
    return (latest_per_key(routes.withColumn("__a", active), ["route_id"],
                           [F.col("__a").desc(), F.col("updated").desc(), F.col("label")])
            .select("route_id", "label"))


def _days(d_from: dt.date, d_to: dt.date) -> list[dt.date]:
    return [d_from + dt.timedelta(days=k) for k in range((d_to - d_from).days + 1)]


# ---------------------------------------------------------------- monthly metrics

def fulfilment(orders: DataFrame, customers: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Business orders placed, completed, cancelled before/after a vehicle was found."""
    o = business_orders(orders.select("order_id", "customer_id", "state", "created", "quoted_fare"),
                        customers)
    o = join_exists_flag(o, batch_orders, "order_id", "found")
    o = o.withColumn("month", month_start(to_local("created")))
    cancel = F.col("state") == CANCELLED
    g = o.groupBy("month").agg(
        F.count("*").alias("placed"), count_if(done()).alias("completed"),
        count_if(cancel & ~F.col("found")).alias("cbdf"),
        count_if(cancel & F.col("found")).alias("cadf"),
        (F.sum(F.when(done(), F.col("quoted_fare"))) / 100.0).alias("revenue"))
    return g.select("month", "placed", "completed", "cbdf", "cadf",
                    pct("completed", "placed").alias("fulfilment"),
                    pct(F.col("completed"), F.col("placed") - F.col("cbdf")).alias("effective_fulfilment"),
                    "revenue", ratio("revenue", "completed").alias("aov"))


def clubbing(orders: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Orders per trip over batches carrying two or more completed orders of a month."""
    o = orders.filter(done()).select("order_id", month_start(to_local("created")).alias("month"))
    sizes = (batch_orders.select("order_id", "batch_id").join(o, "order_id")
             .groupBy("month", "batch_id").agg(F.count_distinct("order_id").alias("size")))
    g = sizes.groupBy("month").agg(
        F.sum(F.when(F.col("size") >= 2, F.col("size"))).cast("long").alias("clubbed_orders"),
        count_if(F.col("size") >= 2).alias("clubbing_trips"))
    return g.withColumn("clubbed_orders", F.coalesce("clubbed_orders", F.lit(0)).cast("long")) \
            .withColumn("orders_per_trip", ratio("clubbed_orders", "clubbing_trips"))


def next_month_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Business customers completing in a month who complete again the next month."""
    months = orders.select(month_start(to_local("created")).alias("month")).distinct()
    comp = orders.filter(done()).select("customer_id", month_start(to_local("created")).alias("month"))
    base = business_orders(comp, customers).distinct()
    nxt = comp.filter(F.col("customer_id").isNotNull()).distinct() \
              .withColumn("month", F.add_months("month", -1)).withColumn("again", F.lit(True))
    j = base.join(nxt, ["customer_id", "month"], "left")
    g = j.groupBy("month").agg(F.count("*").alias("customers"),
                               count_if(F.col("again")).alias("retained"))
    has_next = months.select(F.add_months("month", -1).alias("month"))
    return (g.join(has_next, "month", "left_semi")
            .withColumn("retention", pct("retained", "customers")))


def session_conversion(events: DataFrame) -> DataFrame:
    """Share of sessions (user, day) with a purchase event, by month."""
    s = (events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
         .groupBy("user_id", F.to_date("ts").alias("day"))
         .agg(F.max(is_eq("event_type", "purchase")).alias("bought")))
    g = s.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("sessions"), count_if(F.col("bought")).alias("converted"))
    return g.withColumn("conversion", pct("converted", "sessions"))


# ---------------------------------------------------------------- daily metrics

def daily_revenue(orders: DataFrame, fares: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders with net and gross revenue from current fares, by update day."""
    o = external_orders(orders.filter(done()).select("order_id", "customer_id", "updated"), customers)
    f = fares.filter(F.col("is_current")).select("order_id", "total_fare", "discount")
    j = o.join(f, "order_id").withColumn("day", local_day("updated"))
    return j.groupBy("day").agg(
        F.count("*").alias("orders"),
        (F.sum("total_fare") / 100.0).alias("net"),
        (F.sum(F.col("total_fare") + F.col("discount")) / 100.0).alias("gross"))


def daily_demand(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Placed and completed orders and quoted revenue of completed ones, by creation day."""
    o = external_orders(orders.select("order_id", "customer_id", "created", "state", "quoted_fare"),
                        customers)
    return o.groupBy(local_day("created").alias("day")).agg(
        F.count("*").alias("placed"), count_if(done()).alias("completed"),
        (F.coalesce(F.sum(F.when(done(), F.col("quoted_fare"))), F.lit(0)) / 100.0).alias("est_revenue"))


def order_weight_kg(rounded: bool = True) -> Column:
    """Declared weight in kg: staff figure, else the customer's; half-up to whole kg."""
    g = F.coalesce("staff_grams", "customer_grams")
    if rounded:
        return F.floor((g + 500) / 1000).cast("long")
    return g / 1000.0


def utilisation(orders: DataFrame, batch_orders: DataFrame, batches: DataFrame,
                vehicles: DataFrame, customers: DataFrame) -> DataFrame:
    """Batch weight over vehicle capacity per pickup day."""
    kept = latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
    o = external_orders(orders.filter(done()).select(
        "order_id", "customer_id", "slot_start", "staff_grams", "customer_grams"), customers)
    per_batch = (o.join(kept, "order_id")
                 .groupBy("batch_id").agg(F.max(local_day("slot_start")).alias("day"),
                                          F.sum(order_weight_kg()).alias("weight")))
    good = (batches.filter((F.col("status") == 2) & (F.col("job_status") == 6))
            .select("batch_id", "vehicle_id")
            .join(vehicles.filter(F.col("capacity_kg").isNotNull())
                  .select("vehicle_id", "capacity_kg"), "vehicle_id"))
    j = per_batch.join(good, "batch_id").filter(F.col("day").isNotNull())
    g = j.groupBy("day").agg(F.sum("weight").cast("long").alias("weight_kg"),
                             F.sum("capacity_kg").cast("long").alias("capacity_kg"))
    return g.withColumn("utilisation", ratio("weight_kg", "capacity_kg"))


def orders_per_trip(orders: DataFrame, batch_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per trip over all batches, each batch dated by its earliest order."""
    kept = latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
    o = external_orders(orders.filter(done()).select("order_id", "customer_id", "created"), customers)
    per_batch = (o.join(kept, "order_id").groupBy("batch_id")
                 .agg(F.min(local_day("created")).alias("day"),
                      F.count_distinct("order_id").alias("size")))
    g = per_batch.groupBy("day").agg(F.sum("size").cast("long").alias("orders"),
                                     F.count("*").alias("trips"))
    return g.withColumn("orders_per_trip", ratio("orders", "trips"))


def return_trips(orders: DataFrame, batch_orders: DataFrame, batches: DataFrame,
                 vehicles: DataFrame, routes: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily batches and return batches.

    A return follows an earlier batch of the same vehicle (strictly earlier
    batch time) and drops some order in the vehicle's home zone. Only the
    per-vehicle minimum batch time is needed, an aggregate, so no window
    holds a vehicle's whole history.
    """
    o = external_orders(orders.filter(done()).select("order_id", "customer_id", "route_id"),
                        customers)
    lb = latest_batch_row(batch_orders).select("order_id", "batch_id",
                                               to_local("created").alias("bt"))
    active = routes.filter(F.col("is_active") == "True").select(
        "route_id", norm("drop_city").alias("drop_city"))
    ob = (o.join(lb, "order_id")
          .join(batches.select("batch_id", "vehicle_id").filter(F.col("vehicle_id").isNotNull()),
                "batch_id")
          .join(vehicles.select("vehicle_id", norm("home_zone").alias("home")), "vehicle_id", "left")
          .join(active, "route_id", "left"))
    per_batch = ob.groupBy("batch_id", "vehicle_id").agg(
        F.min("bt").alias("batch_time"),
        F.max(F.coalesce(F.col("drop_city") == F.col("home"), F.lit(False))).alias("home_drop"))
    first = per_batch.groupBy("vehicle_id").agg(F.min("batch_time").alias("first_time"))
    flagged = per_batch.join(first, "vehicle_id").withColumn(
        "is_return", (F.col("batch_time") > F.col("first_time")) & F.col("home_drop"))
    days = ob.select("batch_id", F.to_date("bt").alias("day")).distinct()
    j = days.join(flagged.select("batch_id", "is_return"), "batch_id")
    return j.groupBy("day").agg(F.count("*").alias("batches"),
                                count_if(F.col("is_return")).alias("returns"))


def rebooking_candidates(orders: DataFrame, customers: DataFrame,
                         quick_cancel_seconds: float = 60.0) -> DataFrame:
    """External orders minus quick cancels (a cancel with no time or within 60 s)."""
    o = external_orders(orders.select(
        "order_id", "external_id", "customer_id", "state", "created", "cancelled_at",
        "pickup_lat", "pickup_lon", "drop_lat", "drop_lon"), customers)
    quick = (F.col("state") == CANCELLED) & (
        F.col("cancelled_at").isNull()
        | (fractional_seconds("created", "cancelled_at") <= quick_cancel_seconds))
    return (o.filter(~F.coalesce(quick, F.lit(False)))
            .withColumn("day", local_day("created")))


def unique_demand_chains(orders: DataFrame, customers: DataFrame, radius_km: float = 0.1,
                         quick_cancel_seconds: float = 60.0) -> DataFrame:
    """One row per demand chain: customer_id, day of its first order, fulfilled.

    An order extends the current chain when the customer's previous order
    was not completed (a NULL state breaks the chain), was placed the same or
    the previous local day, and both pickup and drop points lie within
    ``radius_km`` of it.
    """
    return unique_demand_chains_from(rebooking_candidates(orders, customers, quick_cancel_seconds),
                                     radius_km)


def unique_demand_chains_from(s: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Chains over already filtered rebooking candidates (see ``rebooking_candidates``).

    Sequence windows are bucketed by (customer, local hour): a busy customer's
    orders spread over many small tasks, and hour edges are stitched exactly.
    """
    cols = ["state", "day", "pickup_lat", "pickup_lon", "drop_lat", "drop_lon"]
    s = s.withColumn("hour", local_hour_index("created"))
    s = neighbour(s, "customer_id", "hour", ["created", "external_id"], cols, "previous", "p_")
    dup = (F.col("p_day").isNotNull() & (F.col("p_state") != COMPLETED)
           & (F.datediff("day", "p_day") <= 1)
           & (haversine_km("pickup_lat", "pickup_lon", "p_pickup_lat", "p_pickup_lon") <= radius_km)
           & (haversine_km("drop_lat", "drop_lon", "p_drop_lat", "p_drop_lon") <= radius_km))
    s = s.withColumn("start", ~F.coalesce(dup, F.lit(False))).withColumn("fulfilled", done())
    chains = chain_groups(s, "customer_id", "hour", ["created", "external_id"], "start", "fulfilled")
    return chains.select("customer_id", day_of_hour_index("hour").alias("day"), "fulfilled")


def unique_demand(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily unique demand (chains) and fulfilled chains."""
    chains = unique_demand_chains(orders, customers)
    return chains.groupBy("day").agg(F.count("*").alias("unique_demand"),
                                     count_if(F.col("fulfilled")).alias("unique_fulfilled"))


# ---------------------------------------------------------------- route reports

def route_scorecard(orders: DataFrame, fares: DataFrame, routes: DataFrame, customers: DataFrame,
                    report_day=REPORT_DAY, k: int = 10) -> DataFrame:
    """Seven-day route scorecard: top routes, Other and Total, ratios from sums."""
    d = as_date(report_day)
    lo, hi = d - dt.timedelta(days=6), d + dt.timedelta(days=1)
    o = external_orders(orders.select("order_id", "customer_id", "route_id", "state", "created",
                                      "updated", "quoted_fare"), customers)
    labels = route_labels(routes)
    created = o.filter(local_range("created", lo, hi, utc=True)).join(labels, "route_id", "left")
    quick = ~done() & F.coalesce(F.col("state").isNotNull(), F.lit(False)) & (
        fractional_seconds("created", "updated") <= 60)
    a = created.groupBy("label").agg(
        F.count("*").alias("placed"), count_if(done()).alias("completed"),
        count_if(quick).alias("quick_exits"),
        F.sum(F.when(done(), F.col("quoted_fare")).otherwise(0)).alias("est_minor"))
    updated = (o.filter(done() & local_range("updated", lo, hi, utc=True))
               .join(fares.filter(F.col("is_current")).select("order_id", "total_fare"), "order_id")
               .join(labels, "route_id", "left"))
    b = updated.groupBy("label").agg(F.sum("total_fare").alias("net_minor"))
    per = a.join(b, "label", "full").na.fill(0, ["placed", "completed", "quick_exits",
                                                 "est_minor", "net_minor"])
    top = top_k_with_other(per, "label",
                           [F.col("completed").desc(), F.col("net_minor").desc(), F.col("label")],
                           k, ["placed", "completed", "quick_exits", "est_minor", "net_minor"],
                           rank_col="route_rank")
    est = F.col("est_minor") / 100.0
    return top.select(
        "route_rank", "label", F.col("placed").cast("long").alias("placed"),
        F.col("completed").cast("long").alias("completed"),
        F.col("quick_exits").cast("long").alias("quick_exits"),
        est.alias("est_revenue"), (F.col("net_minor") / 100.0).alias("net"),
        pct("completed", "placed").alias("fulfilment"),
        pct(F.col("completed"), F.col("placed") - F.col("quick_exits")).alias("fulfilment_ex_quick"),
        ratio(est, F.col("completed")).alias("aov"))


def route_weekly(orders: DataFrame, routes: DataFrame, customers: DataFrame,
                 report_day=REPORT_DAY, k: int = 12, weeks: int = 13) -> DataFrame:
    """Zero-filled weekly placed orders and fulfilment of the busiest routes."""
    d = as_date(report_day)
    monday = d - dt.timedelta(days=d.weekday())
    first = monday - dt.timedelta(weeks=weeks - 1)
    o = (external_orders(orders.select("order_id", "customer_id", "route_id", "state", "created"),
                         customers)
         .filter(local_range("created", first, d + dt.timedelta(days=1), utc=True))
         .join(route_labels(routes), "route_id", "left")
         .withColumn("day", local_day("created")))
    recent = o.filter(F.col("day") >= F.lit(d - dt.timedelta(days=6)))
    top = (recent.groupBy("label").agg(count_if(done()).alias("n"))
           .withColumn("r", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label"))))
           .filter(F.col("r") <= k).select("label"))
    spine = top.select("label", F.explode(F.sequence(
        F.lit(first), F.lit(monday), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    g = (o.join(top, "label", "left_semi").groupBy("label", week_start("day").alias("week"))
         .agg(F.count("*").alias("placed"), count_if(done()).alias("completed")))
    j = spine.join(g, ["label", "week"], "left").na.fill(0, ["placed", "completed"])
    return j.select("label", "week", F.col("placed").cast("long").alias("placed"),
                    F.col("completed").cast("long").alias("completed"),
                    F.coalesce(pct("completed", "placed"), F.lit(0.0)).alias("fulfilment"))


def corridors(orders: DataFrame, routes: DataFrame, customers: DataFrame,
              report_day=REPORT_DAY, days: int = 30, top_lanes: int = 30,
              hubs: Sequence[str] | None = None, n_hubs: int = 3) -> DataFrame:
    """Pair the busiest lanes with their reverse lanes.

    A lane label reads "Origin - Destination"; its reverse swaps the halves. A
    corridor that runs both ways starts at its hub, else at the end that comes
    first in the alphabet; ``hubs`` are by default the ``n_hubs`` cities where
    most orders start. A corridor that runs one way is named as it runs. Ranks
    count by orders within each kind.
    """
    d = as_date(report_day)
    lo = d - dt.timedelta(days=days - 1)
    o = (external_orders(orders.select("order_id", "customer_id", "route_id", "created"), customers)
         .filter(local_range("created", lo, d + dt.timedelta(days=1), utc=True))
         .join(route_labels(routes), "route_id", "left")
         .filter(F.col("label").isNotNull()))
    lanes = o.groupBy("label").agg(F.count("*").alias("orders"))
    parts = F.split(F.col("label"), r"\s+-\s+")
    lanes = (lanes.withColumn("origin", F.trim(F.try_element_at(parts, F.lit(1))))
             .withColumn("dest", F.trim(F.try_element_at(parts, F.lit(2))))
             .filter(F.col("dest").isNotNull()))
    if hubs is None:
        starts = lanes.groupBy(F.col("origin").alias("hub")).agg(F.sum("orders").alias("n"))
        hub = starts.orderBy(F.desc("n"), "hub").limit(n_hubs).agg(F.collect_list("hub").alias("hubs"))
        lanes = lanes.crossJoin(F.broadcast(hub))  # one row
    else:
        lanes = lanes.withColumn("hubs", F.array(*map(F.lit, hubs)).cast("array<string>"))
    start_hub, end_hub = F.array_contains("hubs", F.col("origin")), F.array_contains("hubs", F.col("dest"))
    ahead = (start_hub & ~end_hub) | ((start_hub == end_hub) & (F.col("origin") <= F.col("dest")))
    keyed = lanes.select("label", "orders", ahead.alias("ahead"), F.when(ahead, F.col("origin")).otherwise(F.col("dest")).alias("a"),
                         F.when(ahead, F.col("dest")).otherwise(F.col("origin")).alias("b"))
    top = keyed.orderBy(F.desc("orders"), "label").limit(top_lanes).select("a", "b").distinct()
    way = lambda ahead: F.coalesce(F.sum(F.when(F.col("ahead") == ahead, F.col("orders"))), F.lit(0))
    g = keyed.join(top, ["a", "b"]).groupBy("a", "b").agg(way(True).alias("out"), way(False).alias("back"))
    backwards = F.col("out") == 0
    g = g.select(F.when((F.col("out") > 0) & (F.col("back") > 0), "two_way").otherwise("one_way").alias("kind"),
                 F.when(backwards, F.concat_ws(" - ", "b", "a")).otherwise(F.concat_ws(" - ", "a", "b")).alias("corridor"),
                 F.when(backwards, F.col("back")).otherwise(F.col("out")).alias("forward_orders"),
                 F.when(backwards, F.lit(0)).otherwise(F.col("back")).cast("long").alias("return_orders"))
    g = g.withColumn("orders", F.col("forward_orders") + F.col("return_orders"))
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("orders").desc(), F.col("corridor")))
    return g.select("kind", rank.alias("rank"), "corridor", "forward_orders", "return_orders", "orders",
                    pct("return_orders", "orders").alias("return_share"))


# ---------------------------------------------------------------- order profiles

def weight_profile(orders: DataFrame, cap_kg: float = 2500.0) -> DataFrame:
    """Mean completed order weight per pickup city, with and without heavy orders."""
    o = (orders.filter(done()).withColumn("kg", order_weight_kg(rounded=False))
         .filter(F.col("kg").isNotNull())
         .withColumn("city", title_case("pickup_city", null_as="Unknown", blank_as_null=False)))
    capped = F.col("kg") <= cap_kg
    return o.groupBy("city").agg(
        F.count("*").alias("orders"), F.avg("kg").alias("mean_kg"),
        count_if(capped).alias("orders_capped"), F.avg(F.when(capped, F.col("kg"))).alias("mean_kg_capped"))


def open_order_triage(orders: DataFrame, report_day=REPORT_DAY, suspect_days: int = 7) -> DataFrame:
    """Open orders per pickup city by age on the report day."""
    d = as_date(report_day)
    o = orders.filter(F.col("state").isin(1, 2)) \
              .filter(F.col("created") < F.lit(dt.datetime(d.year, d.month, d.day) + dt.timedelta(
                  days=1, minutes=-330)).cast("timestamp_ntz"))
    age = F.datediff(F.lit(d), local_day("created"))
    o = o.withColumn("age_class", F.when(age == 0, "expected")
                     .when(age >= suspect_days, "suspect").otherwise("recent")) \
         .withColumn("city", title_case("pickup_city", null_as="Unknown", blank_as_null=False))
    return o.groupBy("city", "age_class").agg(F.count("*").alias("orders"))


def duplicate_bookings(orders: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Uncancelled orders of one customer and pickup day with a near-identical sibling.

    Siblings are found with a grid join on both end points (see
    ``operators.spatial``), never by pairing every order of a customer-day.
    """
    c = orders.filter(~F.coalesce(F.col("state") == CANCELLED, F.lit(False))
                      & F.col("customer_id").isNotNull() & F.col("slot_start").isNotNull()
                      & F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull()
                      & F.col("drop_lat").isNotNull() & F.col("drop_lon").isNotNull()) \
              .withColumn("day", local_day("slot_start"))
    pairs = near_pairs(c, "order_id", ["customer_id", "day"],
                       [("pickup_lat", "pickup_lon"), ("drop_lat", "drop_lon")], radius_km)
    created = c.select(F.col("order_id").alias("other_id"), F.col("created").alias("o_created"))
    own = c.select("order_id", "created")
    j = pairs.join(created, "other_id").join(own, "order_id")
    g = j.groupBy("order_id", "customer_id", "day").agg(
        F.array_sort(F.collect_list("other_id")).alias("siblings"),
        F.min(F.struct("o_created", "other_id")).alias("__o"),
        F.first("created").alias("created"))
    mine = F.struct(F.col("created").alias("o_created"), F.col("order_id").alias("other_id"))
    first = F.least(F.col("__o"), mine)
    return g.select("order_id", "customer_id", "day", "siblings",
                    first["other_id"].alias("original"))


def route_as_of(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Each order with the route revision in force when it was created.

    Revisions become validity intervals [updated, next updated) per route
    (equal times keep the smallest label), then an equi-join on route_id
    with a range condition picks the one interval covering each order.
    """
    rev = (routes.groupBy("route_id", "updated")
           .agg(F.min_by(F.struct("label", "is_active"), "label").alias("r")))
    w = Window.partitionBy("route_id").orderBy("updated")
    rev = rev.select("route_id", F.col("updated").alias("valid_from"),
                     F.lead("updated").over(w).alias("valid_to"),
                     F.col("r.label").alias("label"), F.col("r.is_active").alias("is_active"))
    o = orders.select("order_id", "route_id", "created")
    cond = ((o["route_id"] == rev["route_id"]) & (o["created"] >= rev["valid_from"])
            & (rev["valid_to"].isNull() | (o["created"] < rev["valid_to"])))
    return o.join(rev, cond, "left").select(o["order_id"], o["route_id"], "label", "is_active")


def cancellation_profile(orders: DataFrame) -> DataFrame:
    """Cancellations per month and reason with delay statistics."""
    c = orders.filter(F.col("state") == CANCELLED)
    reason = norm("cancel_reason")
    c = c.withColumn("reason", F.when(reason.isNull() | (reason == ""), "unknown").otherwise(reason)) \
         .withColumn("month", month_start(to_local("created"))) \
         .withColumn("delay", fractional_seconds("created", "cancelled_at"))
    g = c.groupBy("month", "reason").agg(
        F.count("*").alias("cancels"), count_if(F.col("delay") <= 60).alias("quick"),
        F.avg("delay").alias("mean_delay"))
    g = merge_on([g, exact_percentiles(c, ["month", "reason"], {
        "p50_delay": (F.col("delay"), 0.5), "p90_delay": (F.col("delay"), 0.9)})], ["month", "reason"])
    g = g.withColumn("share", pct(F.col("cancels"), F.sum("cancels").over(Window.partitionBy("month"))))
    return g.select("month", "reason", "cancels", "share", "quick", "mean_delay", "p50_delay",
                    "p90_delay")


def clustered_demand(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Demand clusters: customer, local date and hour, pickup rounded to 3 decimals."""
    o = external_orders(orders.select("order_id", "customer_id", "state", "created",
                                      "pickup_lat", "pickup_lon"), customers)
    loc = to_local("created")
    clusters = o.groupBy("customer_id", F.to_date(loc).alias("day"), F.hour(loc).alias("hour"),
                         F.round("pickup_lat", 3).alias("lat"), F.round("pickup_lon", 3).alias("lon")) \
                .agg(F.count("*").alias("n"), F.max(done()).alias("fulfilled"))
    g = clusters.groupBy(month_start("day").alias("month")).agg(
        F.sum("n").cast("long").alias("orders"), F.count("*").alias("clusters"),
        count_if(F.col("fulfilled")).alias("fulfilled_clusters"))
    return g.withColumn("cluster_fulfilment", pct("fulfilled_clusters", "clusters"))


def service_class() -> Column:
    """How soon after booking an order is to be picked up."""
    gap = F.datediff(local_day("slot_start"), local_day("created"))
    return (F.when(F.col("slot_start").isNull(), "unknown").when(gap == 0, "same_day")
            .when(gap == 1, "next_day").otherwise("later"))


def fulfilment_cuts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fulfilment by route-volume tier and by same-day or next-day service."""
    o = external_orders(orders.select("order_id", "customer_id", "route_id", "state", "created",
                                      "slot_start"), customers)
    counts = o.groupBy("route_id").agg(F.count("*").alias("n"))
    ranked = counts.withColumn("r", F.row_number().over(Window.orderBy(F.col("n").desc(), "route_id"))) \
                   .withColumn("N", F.count("*").over(Window.partitionBy()))
    tier = (F.when(F.col("r") <= F.ceil(0.1 * F.col("N")), "top")
            .when(F.col("r") <= F.ceil(0.5 * F.col("N")), "middle").otherwise("tail"))
    tiers = ranked.select("route_id", tier.alias("tier"))
    j = o.join(tiers, "route_id").withColumn("service", service_class()) \
         .withColumn("month", month_start(local_day("created")))
    g = j.groupBy("month", "tier", "service").agg(F.count("*").alias("placed"),
                                                   count_if(done()).alias("completed"))
    return g.withColumn("fulfilment", pct("completed", "placed"))


def reorder_after_cancel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who cancel and order again later the same day, and whose reorder completes."""
    o = external_orders(orders.select("order_id", "customer_id", "state", "created"), customers) \
        .withColumn("day", local_day("created"))
    # first cancel per customer-day as an aggregate joined back (skew-safe)
    first_cancel = (o.filter(F.col("state") == CANCELLED).groupBy("customer_id", "day")
                    .agg(F.min("created").alias("fc")))
    o = o.join(first_cancel, ["customer_id", "day"])
    per = o.groupBy("customer_id", "day").agg(
        F.max(F.col("created") > F.col("fc")).alias("reordered"),
        F.max((F.col("created") > F.col("fc")) & done()).alias("recovered"))
    g = per.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("cancelling"), count_if(F.col("reordered")).alias("reordered"),
        count_if(F.col("recovered")).alias("completed_reorder"))
    return g.withColumn("reorder_rate", pct("reordered", "cancelling")) \
            .withColumn("recovery_rate", pct("completed_reorder", "cancelling"))


def allocation_latency(orders: DataFrame, batch_orders: DataFrame, clock: str = "raw",
                       batches: DataFrame | None = None, anchor_hour: int = 8) -> DataFrame:
    """Minutes from order creation to its first and to its final batch assignment.

    ``clock="raw"``: every order with an assignment; minutes from creation,
    zeros and negatives kept.

    ``clock="slot_anchored"``: completed orders only, on a three-branch clock
    tied to the local pickup-slot date: an assignment at or before 08:00 on
    the slot date counts 0; for an order created on its slot date, minutes
    from creation; otherwise minutes from 08:00 on the slot date, floored at
    0. When the final assignment's vehicle is the first one's, the final
    time is the first time (needs ``batches`` for the vehicles).
    """
    if clock not in ("raw", "slot_anchored"):
        raise ValueError(clock)
    firsts = batch_orders.groupBy("order_id").agg(
        F.min_by(F.struct("created", "batch_id"), F.struct("created", "batch_id")).alias("f"),
        F.max_by(F.struct("created", "batch_id"), F.struct("updated", "batch_id")).alias("l"))
    firsts = firsts.select("order_id", F.col("f.created").alias("first_at"),
                           F.col("f.batch_id").alias("first_batch"),
                           F.col("l.created").alias("final_at"), F.col("l.batch_id").alias("final_batch"))
    o = orders.select("order_id", "created", "state", "slot_start")
    if clock == "slot_anchored":
        o = o.filter(done())
    j = o.join(firsts, "order_id").withColumn("month", month_start(to_local("created")))
    if clock == "raw":
        j = j.withColumn("first_m", fractional_minutes("created", "first_at")) \
             .withColumn("final_m", fractional_minutes("created", "final_at"))
    else:
        if batches is not None:
            veh = batches.select("batch_id", "vehicle_id")
            j = (j.join(veh.withColumnRenamed("batch_id", "first_batch")
                        .withColumnRenamed("vehicle_id", "first_vehicle"), "first_batch", "left")
                 .join(veh.withColumnRenamed("batch_id", "final_batch")
                       .withColumnRenamed("vehicle_id", "final_vehicle"), "final_batch", "left"))
            same = F.col("first_vehicle").isNotNull() & (F.col("first_vehicle") == F.col("final_vehicle"))
            j = j.withColumn("final_at", F.when(same, F.col("first_at")).otherwise(F.col("final_at")))
        slot_day = local_day("slot_start")
        anchor = F.make_timestamp_ntz(F.year(slot_day), F.month(slot_day), F.dayofmonth(slot_day),
                                      F.lit(anchor_hour), F.lit(0), F.lit(0))
        same_day = local_day("created") == slot_day

        def anchored(at: str) -> Column:
            local_at = to_local(at)
            from_anchor = (epoch_micros(local_at) - epoch_micros(anchor)) / F.lit(60_000_000.0)
            return (F.when(local_at <= anchor, F.lit(0.0))
                    .when(same_day, fractional_minutes("created", at))
                    .otherwise(F.greatest(from_anchor, F.lit(0.0))))
        j = j.filter(F.col("slot_start").isNotNull()) \
             .withColumn("first_m", anchored("first_at")).withColumn("final_m", anchored("final_at"))
    minutes = exact_percentiles(j, ["month"], {
        "p50_first": (F.col("first_m"), 0.5), "p80_first": (F.col("first_m"), 0.8),
        "p50_final": (F.col("final_m"), 0.5), "p80_final": (F.col("final_m"), 0.8)})
    return merge_on([j.groupBy("month").agg(F.count("*").alias("orders")), minutes], ["month"]).select(
        "month", "orders", "p50_first", "p80_first", "p50_final", "p80_final")


def route_utilisation(orders: DataFrame, batch_orders: DataFrame, batches: DataFrame,
                      vehicles: DataFrame, routes: DataFrame, customers: DataFrame,
                      report_day=REPORT_DAY, days: int = 7) -> DataFrame:
    """Batch utilisation and orders per trip per route over the last ``days`` days.

    A batch belongs to its dominant route: the route most of its orders take
    (ties: the smaller route label). Batches are dated by their pickup day as
    in ``utilisation``.
    """
    d = as_date(report_day)
    kept = latest_batch_row(batch_orders).filter(F.col("status") == 3).select("order_id", "batch_id")
    o = external_orders(orders.filter(done()).select(
        "order_id", "customer_id", "route_id", "slot_start", "staff_grams", "customer_grams"), customers)
    ob = o.join(kept, "order_id").join(route_labels(routes), "route_id", "left")
    dominant = group_mode(ob.filter(F.col("label").isNotNull()), ["batch_id"], "label", "label")
    per_batch = ob.groupBy("batch_id").agg(F.max(local_day("slot_start")).alias("day"),
                                           F.sum(order_weight_kg()).alias("weight"),
                                           F.count_distinct("order_id").alias("size"))
    good = (batches.filter((F.col("status") == 2) & (F.col("job_status") == 6))
            .select("batch_id", "vehicle_id")
            .join(vehicles.filter(F.col("capacity_kg").isNotNull()).select("vehicle_id", "capacity_kg"),
                  "vehicle_id"))
    j = (per_batch.filter(F.col("day").between(F.lit(d - dt.timedelta(days=days - 1)), F.lit(d)))
         .join(good, "batch_id").join(dominant, "batch_id"))
    g = j.groupBy("label").agg(F.count("*").alias("trips"), F.sum("size").cast("long").alias("orders"),
                               F.sum("weight").cast("long").alias("weight_kg"),
                               F.sum("capacity_kg").cast("long").alias("capacity_kg"))
    return g.withColumn("orders_per_trip", ratio("orders", "trips")) \
            .withColumn("utilisation", ratio("weight_kg", "capacity_kg"))


def margin_and_revisions(orders: DataFrame, fares: DataFrame) -> DataFrame:
    """Realised revenue from the revised fare else the quote, and the share due to revisions.

    Per completed order the revised fare is its current fare revision (the
    newest when several are current); revenue falls back to the quote when
    no revision exists. ``revision_share`` is the part of realised revenue
    that revisions added over the quotes.
    """
    cur = fares.filter(F.col("is_current")).groupBy("order_id").agg(
        F.max_by("total_fare", F.struct("created", "fare_id")).alias("revised"),
        F.max_by("discount", F.struct("created", "fare_id")).alias("discount"))
    o = orders.filter(done()).select("order_id", "created", "quoted_fare").join(cur, "order_id", "left")
    realised = F.coalesce("revised", "quoted_fare")
    o = o.withColumn("realised", realised).withColumn("month", month_start(to_local("created")))
    g = o.groupBy("month").agg(
        F.count("*").alias("orders"), count_if(F.col("revised").isNotNull()).alias("revised_orders"),
        (F.sum("quoted_fare") / 100.0).alias("quoted_revenue"),
        (F.sum("realised") / 100.0).alias("revenue"),
        (F.sum(F.when(F.col("revised").isNotNull() & F.col("quoted_fare").isNotNull(),
                      F.col("revised") - F.col("quoted_fare"))) / 100.0).alias("revision_uplift"),
        (F.sum("discount") / 100.0).alias("discounts"))
    return g.withColumn("revision_share", pct("revision_uplift", "revenue")) \
            .withColumn("discount_share", pct("discounts", "revenue"))


# ---------------------------------------------------------------- runners

def run_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return fulfilment(s.load_orders, s.load_customers, s.batch_orders)


def run_clubbing(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return clubbing(s.load_orders, s.batch_orders)


def run_next_month_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return next_month_retention(s.load_orders, s.load_customers)


def run_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_conversion(Sources(spark, data_dir).events)


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return daily_revenue(s.load_orders, s.load_fares, s.load_customers)


def run_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return daily_demand(s.load_orders, s.load_customers)


def run_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return utilisation(s.load_orders, s.batch_orders, s.load_batches, s.load_vehicles, s.load_customers)


def run_orders_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return orders_per_trip(s.load_orders, s.batch_orders, s.load_customers)


def run_return_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return return_trips(s.load_orders, s.batch_orders, s.load_batches, s.load_vehicles,
                        s.load_routes, s.load_customers)


def run_unique_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return unique_demand(s.load_orders, s.load_customers)


def run_route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return route_scorecard(s.load_orders, s.load_fares, s.load_routes, s.load_customers)


def run_route_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return route_weekly(s.load_orders, s.load_routes, s.load_customers)


def run_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return corridors(s.load_orders, s.load_routes, s.load_customers)


def run_weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weight_profile(Sources(spark, data_dir).load_orders)


def run_open_order_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_order_triage(Sources(spark, data_dir).load_orders)


def run_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_bookings(Sources(spark, data_dir).load_orders)


def run_route_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return route_as_of(s.load_orders, s.load_routes)


def run_cancellation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_profile(Sources(spark, data_dir).load_orders)


def run_clustered_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return clustered_demand(s.load_orders, s.load_customers)


def run_fulfilment_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return fulfilment_cuts(s.load_orders, s.load_customers)


def run_reorder_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return reorder_after_cancel(s.load_orders, s.load_customers)


def run_allocation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return allocation_latency(s.load_orders, s.batch_orders)


def run_allocation_latency_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return allocation_latency(s.load_orders, s.batch_orders, "slot_anchored", s.load_batches)


def run_route_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return route_utilisation(s.load_orders, s.batch_orders, s.load_batches, s.load_vehicles,
                             s.load_routes, s.load_customers)


def run_margin_and_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return margin_and_revisions(s.load_orders, s.load_fares)


# ---------------------------------------------------------------- reference SQL
# Independent DuckDB statements of what the part-load metrics return, over
# the source tables registered as views. ``unique_demand`` is stated with
# plain per-customer windows, the direct form of the chain rule.

_LOCAL = "(created + INTERVAL 330 MINUTE)"
_HAVERSINE_SQL = """(2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians({c} - {a}) / 2), 2)
  + cos(radians({a})) * cos(radians({c})) * pow(sin(radians({d} - {b}) / 2), 2)))))"""
_EXTERNAL = """customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM load_customers WHERE is_internal)"""
_BUSINESS = """customer_id IN (SELECT customer_id FROM load_customers WHERE frequency BETWEEN 1 AND 4)
  AND customer_id NOT IN (SELECT customer_id FROM load_customers WHERE is_internal)"""

FULFILMENT_SQL = f"""
WITH o AS (SELECT *, date_trunc('month', {_LOCAL})::DATE AS month,
                  order_id IN (SELECT order_id FROM batch_orders) AS found
           FROM load_orders WHERE {_BUSINESS})
SELECT month, count(*) AS placed, count(*) FILTER (WHERE state = 3) AS completed,
  count(*) FILTER (WHERE state = 4 AND NOT found) AS cbdf,
  count(*) FILTER (WHERE state = 4 AND found) AS cadf,
  100.0 * completed / placed AS fulfilment,
  100.0 * completed / nullif(placed - cbdf, 0) AS effective_fulfilment,
  sum(quoted_fare) FILTER (WHERE state = 3) / 100.0 AS revenue,
  sum(quoted_fare) FILTER (WHERE state = 3) / 100.0 / nullif(completed, 0) AS aov
FROM o GROUP BY month
"""

CLUBBING_SQL = f"""
WITH s AS (SELECT date_trunc('month', o.{_LOCAL[1:-1]})::DATE AS month, b.batch_id,
                  count(DISTINCT o.order_id) AS size
           FROM batch_orders b JOIN load_orders o ON o.order_id = b.order_id
           WHERE o.state = 3 GROUP BY 1, 2)
SELECT month, coalesce(sum(size) FILTER (WHERE size >= 2), 0) AS clubbed_orders,
  count(*) FILTER (WHERE size >= 2) AS clubbing_trips,
  coalesce(sum(size) FILTER (WHERE size >= 2), 0) / nullif(count(*) FILTER (WHERE size >= 2), 0)
    AS orders_per_trip
FROM s GROUP BY month
"""

NEXT_MONTH_RETENTION_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, date_trunc('month', {_LOCAL})::DATE AS month
           FROM load_orders WHERE state = 3 AND customer_id IS NOT NULL),
b AS (SELECT * FROM c WHERE {_BUSINESS}),
m AS (SELECT DISTINCT date_trunc('month', {_LOCAL})::DATE AS month FROM load_orders)
SELECT b.month, count(*) AS customers,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c WHERE c.customer_id = b.customer_id
                                 AND c.month = b.month + INTERVAL 1 MONTH)) AS retained,
  100.0 * retained / customers AS retention
FROM b WHERE b.month + INTERVAL 1 MONTH IN (SELECT month FROM m)
GROUP BY b.month
"""

SESSION_CONVERSION_SQL = """
WITH s AS (SELECT user_id, ts::DATE AS day, bool_or(lower(trim(event_type)) = 'purchase') AS bought
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS sessions,
  count(*) FILTER (WHERE bought) AS converted, 100.0 * converted / sessions AS conversion
FROM s GROUP BY 1
"""

DAILY_REVENUE_SQL = f"""
SELECT (o.updated + INTERVAL 330 MINUTE)::DATE AS day, count(*) AS orders,
  sum(f.total_fare) / 100.0 AS net, sum(f.total_fare + f.discount) / 100.0 AS gross
FROM load_orders o JOIN load_fares f ON f.order_id = o.order_id AND f.is_current
WHERE o.state = 3 AND o.{_EXTERNAL}
GROUP BY 1
"""

DAILY_DEMAND_SQL = f"""
SELECT {_LOCAL}::DATE AS day, count(*) AS placed, count(*) FILTER (WHERE state = 3) AS completed,
  sum(CASE WHEN state = 3 THEN quoted_fare ELSE 0 END) / 100.0 AS est_revenue
FROM load_orders WHERE {_EXTERNAL} GROUP BY 1
"""

_LATEST_BATCH = """SELECT * FROM batch_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated DESC, batch_id DESC) = 1"""

UTILISATION_SQL = f"""
WITH lb AS ({_LATEST_BATCH}),
ob AS (SELECT lb.batch_id, max((o.slot_start + INTERVAL 330 MINUTE)::DATE) AS day,
              sum(floor((coalesce(o.staff_grams, o.customer_grams) + 500) / 1000)) AS weight
       FROM load_orders o JOIN lb ON lb.order_id = o.order_id AND lb.status = 3
       WHERE o.state = 3 AND o.{_EXTERNAL} GROUP BY 1),
g AS (SELECT ob.*, v.capacity_kg FROM ob
      JOIN load_batches b ON b.batch_id = ob.batch_id AND b.status = 2 AND b.job_status = 6
      JOIN load_vehicles v ON v.vehicle_id = b.vehicle_id AND v.capacity_kg IS NOT NULL
      WHERE ob.day IS NOT NULL)
SELECT day, sum(weight)::BIGINT AS weight_kg, sum(capacity_kg) AS capacity_kg,
  sum(weight) / sum(capacity_kg) AS utilisation
FROM g GROUP BY day
"""

ORDERS_PER_TRIP_SQL = f"""
WITH lb AS ({_LATEST_BATCH}),
b AS (SELECT lb.batch_id, min((o.created + INTERVAL 330 MINUTE)::DATE) AS day,
             count(DISTINCT o.order_id) AS size
      FROM load_orders o JOIN lb ON lb.order_id = o.order_id AND lb.status = 3
      WHERE o.state = 3 AND o.{_EXTERNAL} GROUP BY 1)
SELECT day, sum(size) AS orders, count(*) AS trips, sum(size) / count(*) AS orders_per_trip
FROM b GROUP BY day
"""

RETURN_TRIPS_SQL = f"""
WITH lb AS ({_LATEST_BATCH}),
ob AS (SELECT o.order_id, o.route_id, lb.batch_id, lb.created + INTERVAL 330 MINUTE AS bt, b.vehicle_id
       FROM load_orders o JOIN lb ON lb.order_id = o.order_id
       JOIN load_batches b ON b.batch_id = lb.batch_id AND b.vehicle_id IS NOT NULL
       WHERE o.state = 3 AND o.{_EXTERNAL}),
pb AS (SELECT ob.batch_id, ob.vehicle_id, min(bt) AS batch_time,
         bool_or(coalesce(lower(trim(r.drop_city)) = lower(trim(v.home_zone)), false)) AS home
       FROM ob LEFT JOIN load_vehicles v ON v.vehicle_id = ob.vehicle_id
       LEFT JOIN load_routes r ON r.route_id = ob.route_id AND r.is_active = 'True'
       GROUP BY 1, 2),
fl AS (SELECT batch_id, home AND batch_time > min(batch_time) OVER (PARTITION BY vehicle_id) AS ret FROM pb),
d AS (SELECT DISTINCT batch_id, bt::DATE AS day FROM ob)
SELECT day, count(*) AS batches, count(*) FILTER (WHERE ret) AS returns
FROM d JOIN fl USING (batch_id) GROUP BY day
"""

UNIQUE_DEMAND_SQL = f"""
WITH s AS (SELECT *, {_LOCAL}::DATE AS day FROM load_orders
           WHERE {_EXTERNAL}
             AND NOT coalesce(state = 4 AND (cancelled_at IS NULL
                  OR (epoch_us(cancelled_at) - epoch_us(created)) / 1e6 <= 60), false)),
p AS (SELECT *,
  lag(state) OVER w AS p_state, lag(day) OVER w AS p_day,
  lag(pickup_lat) OVER w AS p_plat, lag(pickup_lon) OVER w AS p_plon,
  lag(drop_lat) OVER w AS p_dlat, lag(drop_lon) OVER w AS p_dlon
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY created, external_id)),
f AS (SELECT *, NOT coalesce(p_day IS NOT NULL AND p_state <> 3 AND day - p_day <= 1
   AND {_HAVERSINE_SQL.format(a='pickup_lat', b='pickup_lon', c='p_plat', d='p_plon')} <= 0.1
   AND {_HAVERSINE_SQL.format(a='drop_lat', b='drop_lon', c='p_dlat', d='p_dlon')} <= 0.1, false) AS start
  FROM p),
c AS (SELECT *, sum(start::INT) OVER (PARTITION BY customer_id ORDER BY created, external_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM f),
ch AS (SELECT customer_id, chain, min(day) FILTER (WHERE start) AS day, bool_or(state = 3) AS ok
       FROM c GROUP BY 1, 2)
SELECT day, count(*) AS unique_demand, count(*) FILTER (WHERE ok) AS unique_fulfilled FROM ch GROUP BY day
"""


def _labels_sql() -> str:
    return """SELECT route_id, label FROM load_routes
  QUALIFY row_number() OVER (PARTITION BY route_id
    ORDER BY (is_active = 'True') DESC, updated DESC, label) = 1"""


def route_scorecard_sql(report_day: str = REPORT_DAY, k: int = 10) -> str:
    d = f"DATE '{report_day}'"
    return f"""
WITH o AS (SELECT o.*, l.label FROM load_orders o LEFT JOIN ({_labels_sql()}) l USING (route_id)
           WHERE o.{_EXTERNAL}),
a AS (SELECT label, count(*) AS placed, count(*) FILTER (WHERE state = 3) AS completed,
        count(*) FILTER (WHERE state <> 3 AND (epoch_us(updated) - epoch_us(created)) <= 60000000) AS quick_exits,
        sum(CASE WHEN state = 3 THEN quoted_fare ELSE 0 END) AS est
      FROM o WHERE {_LOCAL}::DATE BETWEEN {d} - 6 AND {d} GROUP BY label),
b AS (SELECT label, sum(f.total_fare) AS net FROM o JOIN load_fares f ON f.order_id = o.order_id AND f.is_current
      WHERE o.state = 3 AND (o.updated + INTERVAL 330 MINUTE)::DATE BETWEEN {d} - 6 AND {d} GROUP BY label),
p AS (SELECT coalesce(a.label, b.label) AS label, coalesce(placed, 0) AS placed,
        coalesce(completed, 0) AS completed, coalesce(quick_exits, 0) AS quick_exits,
        coalesce(est, 0) AS est, coalesce(net, 0) AS net
      FROM a FULL JOIN b ON a.label IS NOT DISTINCT FROM b.label),
r AS (SELECT *, row_number() OVER (ORDER BY completed DESC, net DESC, label) AS rn FROM p),
t AS (SELECT least(rn, {k + 1}) AS route_rank, CASE WHEN rn <= {k} THEN label ELSE 'Other' END AS label,
        placed, completed, quick_exits, est, net FROM r
      UNION ALL SELECT {k + 2}, 'Total', placed, completed, quick_exits, est, net FROM p),
g AS (SELECT route_rank, label, sum(placed) AS placed, sum(completed) AS completed,
        sum(quick_exits) AS quick_exits, sum(est) AS est, sum(net) AS net FROM t GROUP BY 1, 2)
SELECT route_rank, label, placed, completed, quick_exits, est / 100.0 AS est_revenue, net / 100.0 AS net,
  100.0 * completed / nullif(placed, 0) AS fulfilment,
  100.0 * completed / nullif(placed - quick_exits, 0) AS fulfilment_ex_quick,
  est / 100.0 / nullif(completed, 0) AS aov
FROM g
"""


def route_weekly_sql(report_day: str = REPORT_DAY, k: int = 12) -> str:
    d = f"DATE '{report_day}'"
    return f"""
WITH o AS (SELECT o.*, l.label, {_LOCAL}::DATE AS day FROM load_orders o
           LEFT JOIN ({_labels_sql()}) l USING (route_id) WHERE o.{_EXTERNAL}),
top AS (SELECT label FROM o WHERE day BETWEEN {d} - 6 AND {d} GROUP BY label
        ORDER BY count(*) FILTER (WHERE state = 3) DESC, label LIMIT {k}),
w AS (SELECT unnest(generate_series(date_trunc('week', {d}) - INTERVAL 84 DAY,
                                    date_trunc('week', {d}), INTERVAL 7 DAY))::DATE AS week),
g AS (SELECT label, date_trunc('week', day)::DATE AS week, count(*) AS placed,
        count(*) FILTER (WHERE state = 3) AS completed
      FROM o WHERE day <= {d} AND label IN (SELECT label FROM top) GROUP BY 1, 2)
SELECT top.label, w.week, coalesce(placed, 0) AS placed, coalesce(completed, 0) AS completed,
  coalesce(100.0 * completed / nullif(placed, 0), 0) AS fulfilment
FROM top CROSS JOIN w LEFT JOIN g ON g.label = top.label AND g.week = w.week
"""


WEIGHT_PROFILE_SQL = """
WITH o AS (SELECT coalesce(staff_grams, customer_grams) / 1000.0 AS kg,
  CASE WHEN pickup_city IS NULL THEN 'Unknown'
       ELSE upper(substr(trim(pickup_city), 1, 1)) || lower(substr(trim(pickup_city), 2)) END AS city
  FROM load_orders WHERE state = 3 AND coalesce(staff_grams, customer_grams) IS NOT NULL)
SELECT city, count(*) AS orders, avg(kg) AS mean_kg, count(*) FILTER (WHERE kg <= 2500) AS orders_capped,
  avg(kg) FILTER (WHERE kg <= 2500) AS mean_kg_capped
FROM o GROUP BY city
"""


def open_order_triage_sql(report_day: str = REPORT_DAY) -> str:
    d = f"DATE '{report_day}'"
    return f"""
WITH o AS (SELECT {d} - {_LOCAL}::DATE AS age,
  CASE WHEN pickup_city IS NULL THEN 'Unknown'
       ELSE upper(substr(trim(pickup_city), 1, 1)) || lower(substr(trim(pickup_city), 2)) END AS city
  FROM load_orders WHERE state IN (1, 2) AND {_LOCAL}::DATE <= {d})
SELECT city, CASE WHEN age = 0 THEN 'expected' WHEN age >= 7 THEN 'suspect' ELSE 'recent' END AS age_class,
  count(*) AS orders
FROM o GROUP BY 1, 2
"""


DUPLICATE_BOOKINGS_SQL = f"""
WITH c AS (SELECT order_id, customer_id, created, (slot_start + INTERVAL 330 MINUTE)::DATE AS day,
                  pickup_lat, pickup_lon, drop_lat, drop_lon
           FROM load_orders WHERE (state IS NULL OR state <> 4) AND customer_id IS NOT NULL
             AND slot_start IS NOT NULL AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
             AND drop_lat IS NOT NULL AND drop_lon IS NOT NULL),
p AS (SELECT a.order_id, a.customer_id, a.day, a.created, b.order_id AS other, b.created AS oc
      FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.day = b.day AND a.order_id <> b.order_id
      WHERE {_HAVERSINE_SQL.format(a='a.pickup_lat', b='a.pickup_lon', c='b.pickup_lat', d='b.pickup_lon')} < 0.1
        AND {_HAVERSINE_SQL.format(a='a.drop_lat', b='a.drop_lon', c='b.drop_lat', d='b.drop_lon')} < 0.1)
SELECT order_id, customer_id, day, list_sort(list(other)) AS siblings,
  (least(min((oc, other)), (any_value(created), order_id)))[2] AS original
FROM p GROUP BY order_id, customer_id, day
"""

ROUTE_AS_OF_SQL = """
SELECT o.order_id, o.route_id, r.label, r.is_active
FROM load_orders o LEFT JOIN LATERAL (
  SELECT label, is_active FROM load_routes r WHERE r.route_id = o.route_id AND r.updated <= o.created
  ORDER BY r.updated DESC, r.label LIMIT 1) r ON TRUE
"""

CANCELLATION_PROFILE_SQL = f"""
WITH c AS (SELECT date_trunc('month', {_LOCAL})::DATE AS month,
  CASE WHEN cancel_reason IS NULL OR trim(cancel_reason) = '' THEN 'unknown'
       ELSE lower(trim(cancel_reason)) END AS reason,
  (epoch_us(cancelled_at) - epoch_us(created)) / 1e6 AS delay
  FROM load_orders WHERE state = 4)
SELECT month, reason, count(*) AS cancels,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
  count(*) FILTER (WHERE delay <= 60) AS quick, avg(delay) AS mean_delay,
  quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.9) AS p90_delay
FROM c GROUP BY 1, 2
"""

CLUSTERED_DEMAND_SQL = f"""
WITH c AS (SELECT customer_id, {_LOCAL}::DATE AS day, hour({_LOCAL}) AS h,
             round(pickup_lat, 3) AS la, round(pickup_lon, 3) AS lo, count(*) AS n, bool_or(state = 3) AS ok
           FROM load_orders WHERE {_EXTERNAL} GROUP BY 1, 2, 3, 4, 5)
SELECT date_trunc('month', day)::DATE AS month, sum(n) AS orders, count(*) AS clusters,
  count(*) FILTER (WHERE ok) AS fulfilled_clusters, 100.0 * fulfilled_clusters / clusters AS cluster_fulfilment
FROM c GROUP BY 1
"""

FULFILMENT_CUTS_SQL = f"""
WITH o AS (SELECT * FROM load_orders WHERE {_EXTERNAL}),
r AS (SELECT route_id, row_number() OVER (ORDER BY count(*) DESC, route_id) AS r,
             count(*) OVER () AS n FROM o GROUP BY route_id),
t AS (SELECT route_id, CASE WHEN r <= ceil(0.1 * n) THEN 'top' WHEN r <= ceil(0.5 * n) THEN 'middle'
             ELSE 'tail' END AS tier FROM r),
x AS (SELECT date_trunc('month', {_LOCAL})::DATE AS month, tier,
        CASE WHEN slot_start IS NULL THEN 'unknown'
             WHEN (slot_start + INTERVAL 330 MINUTE)::DATE = {_LOCAL}::DATE THEN 'same_day'
             WHEN (slot_start + INTERVAL 330 MINUTE)::DATE = {_LOCAL}::DATE + 1 THEN 'next_day'
             ELSE 'later' END AS service, state
      FROM o JOIN t USING (route_id))
SELECT month, tier, service, count(*) AS placed, count(*) FILTER (WHERE state = 3) AS completed,
  100.0 * completed / placed AS fulfilment
FROM x GROUP BY 1, 2, 3
"""

REORDER_AFTER_CANCEL_SQL = f"""
WITH o AS (SELECT customer_id, {_LOCAL}::DATE AS day, created, state FROM load_orders WHERE {_EXTERNAL}),
fc AS (SELECT customer_id, day, min(created) AS fc FROM o WHERE state = 4 GROUP BY 1, 2),
p AS (SELECT fc.customer_id, fc.day,
        bool_or(o.created > fc.fc) AS re, bool_or(o.created > fc.fc AND o.state = 3) AS ok
      FROM fc JOIN o ON o.customer_id = fc.customer_id AND o.day = fc.day GROUP BY 1, 2)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS cancelling,
  count(*) FILTER (WHERE re) AS reordered, count(*) FILTER (WHERE ok) AS completed_reorder,
  100.0 * reordered / cancelling AS reorder_rate, 100.0 * completed_reorder / cancelling AS recovery_rate
FROM p GROUP BY 1
"""

ALLOCATION_LATENCY_SQL = f"""
WITH b AS (SELECT order_id, min(created) AS first_at, arg_max(created, (updated, batch_id)) AS final_at
           FROM batch_orders GROUP BY 1),
j AS (SELECT date_trunc('month', o.{_LOCAL[1:-1]})::DATE AS month,
        (epoch_us(b.first_at) - epoch_us(o.created)) / 6e7 AS f,
        (epoch_us(b.final_at) - epoch_us(o.created)) / 6e7 AS l
      FROM load_orders o JOIN b USING (order_id))
SELECT month, count(*) AS orders, quantile_cont(f, 0.5) AS p50_first, quantile_cont(f, 0.8) AS p80_first,
  quantile_cont(l, 0.5) AS p50_final, quantile_cont(l, 0.8) AS p80_final
FROM j GROUP BY 1
"""


# ---------------------------------------------------------------- batching and service levels

def batching_opportunity(orders: DataFrame, batch_orders: DataFrame,
                         combos: DataFrame | None = None) -> DataFrame:
    """Monthly batching rates of completed orders, by local pickup date (slot end + 5:30).

    From the tables alone: ``actual_clubbed`` (completed orders whose latest
    batch carries two or more completed orders) and ``opportunity`` (completed
    orders sharing route and pickup date with another completed order: pure
    demand overlap). With ``combos`` — suggested combinations as rows
    (combo_id, order_ids, inserted) — each order is locked to
    its largest, then newest, suggestion and the engine measures follow:
    ``engine_clubbable`` (another member of its combo also completed),
    ``clubbed`` (engine-clubbable and actually clubbed), ``gap`` (engine-
    clubbable but not clubbed). Rates are percentages of completed orders
    (``current_club_pct`` and ``gap_pct`` of engine-clubbable ones).
    """
    comp = orders.filter(done()).select("order_id", "route_id",
                                        local_day("slot_end").alias("pickup_date"))
    comp = comp.filter(F.col("pickup_date").isNotNull())
    latest = latest_batch_row(batch_orders).select("order_id", "batch_id")
    in_batch = comp.join(latest, "order_id", "left")
    sizes = in_batch.filter(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count("*").alias("batch_completed"))
    # demand overlap per (route, date) as an aggregate joined back: partial
    # aggregation keeps a busy route-day from landing whole in one task
    overlap = comp.groupBy("route_id", "pickup_date").agg(F.count("*").alias("same_route_day"))
    per = (in_batch.join(sizes, "batch_id", "left").join(overlap, ["route_id", "pickup_date"], "left")
           .withColumn("actual", F.coalesce(F.col("batch_completed") >= 2, F.lit(False)))
           .withColumn("opportunity", F.coalesce(F.col("same_route_day") >= 2, F.lit(False))))
    aggs = [F.count("*").alias("completed"), count_if(F.col("actual")).alias("actual_clubbed"),
            count_if(F.col("opportunity")).alias("opportunity")]
    if combos is not None:
        members = combos.select("combo_id", "inserted", F.explode("order_ids").alias("order_id"))
        sizes_c = members.groupBy("combo_id").agg(F.count("*").alias("combo_size"))
        best = latest_per_key(members.join(sizes_c, "combo_id"), ["order_id"],
                              [F.col("combo_size").desc(), F.col("inserted").desc(), F.col("combo_id")])
        done_members = members.join(comp.select("order_id"), "order_id").groupBy("combo_id") \
                              .agg(F.count("*").alias("done_members"))
        lock = best.select("order_id", "combo_id").join(done_members, "combo_id", "left")
        per = per.join(lock, "order_id", "left").withColumn(
            "engine", F.coalesce(F.col("done_members") >= 2, F.lit(False)))
        aggs += [count_if(F.col("engine")).alias("engine_clubbable"),
                 count_if(F.col("engine") & F.col("actual")).alias("clubbed"),
                 count_if(F.col("engine") & ~F.col("actual")).alias("gap")]
    g = per.groupBy(month_start("pickup_date").alias("month")).agg(*aggs)
    g = g.withColumn("actual_club_pct", pct("actual_clubbed", "completed")) \
         .withColumn("opportunity_pct", pct("opportunity", "completed")) \
         .withColumn("gap_pct_actual", F.col("opportunity_pct") - F.col("actual_club_pct"))
    if combos is not None:
        g = g.withColumn("potential_pct", pct("engine_clubbable", "completed")) \
             .withColumn("realized_pct", pct("clubbed", "completed")) \
             .withColumn("current_club_pct", pct("clubbed", "engine_clubbable")) \
             .withColumn("gap_pct", pct("gap", "engine_clubbable"))
    return g


MATCH_CLASSES = ("full_match", "partial_match", "no_match", "no_suggestion", "no_batch")


def batch_match(orders: DataFrame, batch_orders: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Compare each completed order's actual batch with its top two suggested combinations.

    ``suggestions``: (order_id, rank, order_ids) with the order's ranked
    suggested combinations; ranks 1 and 2 are used. Batch membership counts every order of the batch, cancelled ones
    included. Classes: full (equal sets), partial (two or more shared
    orders), none, no suggestion, no batch. Monthly by local pickup date.
    """
    comp = orders.filter(done()).select("order_id", local_day("slot_end").alias("pickup_date"))
    latest = latest_batch_row(batch_orders).select("order_id", "batch_id")
    members = latest.groupBy("batch_id").agg(F.array_sort(F.collect_set("order_id")).alias("batch_set"))
    o = comp.join(latest, "order_id", "left").join(members, "batch_id", "left")
    sug = (suggestions.filter(F.col("rank") <= 2)
           .select("order_id", F.array_sort(F.array_distinct("order_ids")).alias("s"))
           .groupBy("order_id").agg(F.collect_list("s").alias("sets")))
    o = o.join(sug, "order_id", "left")
    shared = F.transform(F.coalesce("sets", F.array()), lambda s: F.size(F.array_intersect(s, F.col("batch_set"))))
    full = F.exists(F.coalesce("sets", F.array()), lambda s: s == F.col("batch_set"))
    cls = (F.when(F.col("batch_id").isNull(), "no_batch")
           .when(F.col("sets").isNull(), "no_suggestion")
           .when(full, "full_match")
           .when(F.array_max(shared) >= 2, "partial_match")
           .otherwise("no_match"))
    g = o.withColumn("class", cls).groupBy(month_start("pickup_date").alias("month")).agg(
        F.count("*").alias("completed"), *[count_if(F.col("class") == c).alias(c) for c in MATCH_CLASSES])
    return g.withColumn("match_pct", pct(F.col("full_match") + F.col("partial_match"), F.col("completed")))


def sla_compliance(orders: DataFrame, milestones: DataFrame, buffer_minutes: int = 60) -> DataFrame:
    """On-time pickup, on-time drop and both, over completed orders with a drop time.

    ``milestones``: (order_id, reached_pickup_at, reached_drop_at,
    estimated_delivery_at), all UTC; repeated rows per order keep the latest
    drop time. Pickup is on time by slot end plus ``buffer_minutes``
    (``pickup_pct_no_buffer`` without it); drop by the estimate. Monthly by
    local creation month.
    """
    m = milestones.groupBy("order_id").agg(
        F.max_by(F.struct("reached_pickup_at", "reached_drop_at", "estimated_delivery_at"),
                 F.col("reached_drop_at")).alias("x"))
    j = (orders.filter(done()).select("order_id", "created", "slot_end").join(m, "order_id")
         .filter(F.col("x.reached_drop_at").isNotNull()))
    buffer = F.expr(f"INTERVAL {int(buffer_minutes)} MINUTES")
    pick = F.coalesce(F.col("x.reached_pickup_at") <= F.col("slot_end") + buffer, F.lit(False))
    pick0 = F.coalesce(F.col("x.reached_pickup_at") <= F.col("slot_end"), F.lit(False))
    drop = F.coalesce(F.col("x.reached_drop_at") <= F.col("x.estimated_delivery_at"), F.lit(False))
    g = j.groupBy(month_start(to_local("created")).alias("month")).agg(
        F.count("*").alias("orders"), count_if(pick).alias("pickup_on_time"),
        count_if(pick0).alias("pickup_on_time_no_buffer"), count_if(drop).alias("drop_on_time"),
        count_if(pick & drop).alias("both_on_time"))
    return g.select("month", "orders", pct("pickup_on_time", "orders").alias("pickup_pct"),
                    pct("pickup_on_time_no_buffer", "orders").alias("pickup_pct_no_buffer"),
                    pct("drop_on_time", "orders").alias("drop_pct"),
                    pct("both_on_time", "orders").alias("both_pct"))


def ranked_suggestions(trip_log: DataFrame) -> DataFrame:
    """Each order's suggested combinations from the trip log, shortest distance first, then newest."""
    each = trip_log.filter(F.col("kind") == "suggestion").select(
        "entry_id", "recorded", "distance_km", "order_ids", F.explode(F.array_distinct("order_ids")).alias("order_id"))
    rank = Window.partitionBy("order_id").orderBy(F.asc_nulls_last("distance_km"), F.desc("recorded"), F.desc("entry_id"))
    return each.select("order_id", F.row_number().over(rank).alias("rank"), "order_ids")


def recorded_milestones(trip_log: DataFrame) -> DataFrame:
    """Each order's latest pickup and drop entry, on the UTC clock of the orders."""
    utc = lambda c: F.col(c) - F.expr(f"INTERVAL {LOCAL_OFFSET_MINUTES} MINUTES")
    rows = latest_per_key(trip_log.filter(F.col("kind") == "milestone"), ["order_id"],
                          [F.desc("recorded"), F.desc("entry_id")])
    return rows.select("order_id", utc("picked_up_at").alias("reached_pickup_at"), utc("dropped_at").alias("reached_drop_at"),
                       F.col("drop_estimate_at").alias("estimated_delivery_at"))


def run_batching_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    combos = s.load_trip_log.filter(F.col("kind") == "suggestion").select(
        F.col("entry_id").alias("combo_id"), "order_ids", F.col("recorded").alias("inserted"))
    return batching_opportunity(s.load_orders, s.batch_orders, combos)


def run_batch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return batch_match(s.load_orders, s.batch_orders, ranked_suggestions(s.load_trip_log))


def run_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return sla_compliance(s.load_orders, recorded_milestones(s.load_trip_log))


BATCHING_OPPORTUNITY_SQL = f"""
WITH comp AS (SELECT order_id, route_id, (slot_end + INTERVAL 330 MINUTE)::DATE AS pd FROM load_orders
              WHERE state = 3 AND slot_end IS NOT NULL),
lb AS ({_LATEST_BATCH}),
bsz AS (SELECT lb.batch_id, count(*) AS n FROM comp JOIN lb USING (order_id) GROUP BY 1),
ov AS (SELECT route_id, pd, count(*) AS k FROM comp GROUP BY 1, 2),
s AS (SELECT entry_id, recorded, len(order_ids) AS n, unnest(order_ids) AS order_id FROM load_trip_log
      WHERE kind = 'suggestion'),
best AS (SELECT order_id, entry_id FROM s
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, recorded DESC, entry_id) = 1),
dm AS (SELECT entry_id, count(*) AS k FROM s JOIN comp USING (order_id) GROUP BY 1),
x AS (SELECT comp.pd, coalesce(bsz.n >= 2, false) AS actual, coalesce(ov.k >= 2, false) AS opp,
        coalesce(dm.k >= 2, false) AS engine
      FROM comp LEFT JOIN lb USING (order_id) LEFT JOIN bsz ON bsz.batch_id = lb.batch_id
      LEFT JOIN ov ON ov.route_id = comp.route_id AND ov.pd = comp.pd
      LEFT JOIN best ON best.order_id = comp.order_id LEFT JOIN dm ON dm.entry_id = best.entry_id)
SELECT date_trunc('month', pd)::DATE AS month, count(*) AS completed,
  count(*) FILTER (WHERE actual) AS actual_clubbed, count(*) FILTER (WHERE opp) AS opportunity,
  100.0 * count(*) FILTER (WHERE actual) / count(*) AS actual_club_pct,
  100.0 * count(*) FILTER (WHERE opp) / count(*) AS opportunity_pct,
  100.0 * count(*) FILTER (WHERE opp) / count(*) - 100.0 * count(*) FILTER (WHERE actual) / count(*)
    AS gap_pct_actual,
  count(*) FILTER (WHERE engine) AS engine_clubbable, count(*) FILTER (WHERE engine AND actual) AS clubbed,
  count(*) FILTER (WHERE engine AND NOT actual) AS gap, 100.0 * engine_clubbable / count(*) AS potential_pct,
  100.0 * clubbed / count(*) AS realized_pct, 100.0 * clubbed / nullif(engine_clubbable, 0) AS current_club_pct,
  100.0 * gap / nullif(engine_clubbable, 0) AS gap_pct
FROM x GROUP BY 1
"""

ALLOCATION_LATENCY_ANCHORED_SQL = """
WITH f AS (SELECT order_id,
             arg_min({'at': created, 'b': batch_id}, (created, batch_id)) AS f,
             arg_max({'at': created, 'b': batch_id}, (updated, batch_id)) AS l
           FROM batch_orders GROUP BY 1),
o AS (SELECT o.order_id, o.created, (o.slot_start + INTERVAL 330 MINUTE)::DATE AS sd,
        f.f.at AS fa, f.l.at AS la, vf.vehicle_id AS fv, vl.vehicle_id AS lv
      FROM load_orders o JOIN f ON f.order_id = o.order_id
      LEFT JOIN load_batches vf ON vf.batch_id = f.f.b LEFT JOIN load_batches vl ON vl.batch_id = f.l.b
      WHERE o.state = 3 AND o.slot_start IS NOT NULL),
x AS (SELECT *, CASE WHEN fv IS NOT NULL AND fv = lv THEN fa ELSE la END AS la2,
        sd + INTERVAL 8 HOUR AS anchor FROM o),
m AS (SELECT date_trunc('month', created + INTERVAL 330 MINUTE)::DATE AS month,
  CASE WHEN fa + INTERVAL 330 MINUTE <= anchor THEN 0.0
       WHEN (created + INTERVAL 330 MINUTE)::DATE = sd THEN (epoch_us(fa) - epoch_us(created)) / 6e7
       ELSE greatest((epoch_us(fa + INTERVAL 330 MINUTE) - epoch_us(anchor)) / 6e7, 0.0) END AS fm,
  CASE WHEN la2 + INTERVAL 330 MINUTE <= anchor THEN 0.0
       WHEN (created + INTERVAL 330 MINUTE)::DATE = sd THEN (epoch_us(la2) - epoch_us(created)) / 6e7
       ELSE greatest((epoch_us(la2 + INTERVAL 330 MINUTE) - epoch_us(anchor)) / 6e7, 0.0) END AS lm
  FROM x)
SELECT month, count(*) AS orders, quantile_cont(fm, 0.5) AS p50_first, quantile_cont(fm, 0.8) AS p80_first,
  quantile_cont(lm, 0.5) AS p50_final, quantile_cont(lm, 0.8) AS p80_final
FROM m GROUP BY 1
"""


def route_utilisation_sql(report_day: str = REPORT_DAY, days: int = 7) -> str:
    d = f"DATE '{report_day}'"
    return f"""
WITH lb AS ({_LATEST_BATCH}),
o AS (SELECT o.order_id, lb.batch_id, l.label, (o.slot_start + INTERVAL 330 MINUTE)::DATE AS pd,
        floor((coalesce(o.staff_grams, o.customer_grams) + 500) / 1000) AS w
      FROM load_orders o JOIN lb ON lb.order_id = o.order_id AND lb.status = 3
      LEFT JOIN ({_labels_sql()}) l ON l.route_id = o.route_id
      WHERE o.state = 3 AND o.{_EXTERNAL}),
dom AS (SELECT batch_id, label FROM (SELECT batch_id, label, count(*) AS n FROM o WHERE label IS NOT NULL
                                     GROUP BY 1, 2)
        QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, label) = 1),
pb AS (SELECT batch_id, max(pd) AS day, sum(w) AS weight, count(DISTINCT order_id) AS size FROM o GROUP BY 1),
g AS (SELECT pb.*, v.capacity_kg, dom.label FROM pb
      JOIN load_batches b ON b.batch_id = pb.batch_id AND b.status = 2 AND b.job_status = 6
      JOIN load_vehicles v ON v.vehicle_id = b.vehicle_id AND v.capacity_kg IS NOT NULL
      JOIN dom ON dom.batch_id = pb.batch_id
      WHERE pb.day BETWEEN {d} - {days - 1} AND {d})
SELECT label, count(*) AS trips, sum(size) AS orders, sum(weight)::BIGINT AS weight_kg,
  sum(capacity_kg) AS capacity_kg, sum(size) / count(*) AS orders_per_trip,
  sum(weight) / sum(capacity_kg) AS utilisation
FROM g GROUP BY label
"""

MARGIN_AND_REVISIONS_SQL = """
WITH cur AS (SELECT order_id, arg_max_null(total_fare, (created, fare_id)) AS revised,
               arg_max_null(discount, (created, fare_id)) AS discount
             FROM load_fares WHERE is_current GROUP BY 1),
o AS (SELECT date_trunc('month', o.created + INTERVAL 330 MINUTE)::DATE AS month, o.quoted_fare, c.revised,
        c.discount, coalesce(c.revised, o.quoted_fare) AS realised
      FROM load_orders o LEFT JOIN cur c ON c.order_id = o.order_id WHERE o.state = 3)
SELECT month, count(*) AS orders, count(revised) AS revised_orders, sum(quoted_fare) / 100.0 AS quoted_revenue,
  sum(realised) / 100.0 AS revenue,
  sum(CASE WHEN revised IS NOT NULL AND quoted_fare IS NOT NULL THEN revised - quoted_fare END) / 100.0
    AS revision_uplift,
  sum(discount) / 100.0 AS discounts,
  100.0 * revision_uplift / nullif(revenue, 0) AS revision_share,
  100.0 * discounts / nullif(revenue, 0) AS discount_share
FROM o GROUP BY 1
"""


def corridors_sql(report_day: str = REPORT_DAY, days: int = 30, top_lanes: int = 30, n_hubs: int = 3) -> str:
    """Reference SQL for ``corridors`` with its default hubs."""
    d = f"DATE '{report_day}'"
    return f"""
WITH o AS (SELECT l.label FROM load_orders o JOIN ({_labels_sql()}) l ON l.route_id = o.route_id
           WHERE o.{_EXTERNAL} AND {_LOCAL}::DATE BETWEEN {d} - {days - 1} AND {d}),
lanes AS (SELECT label, count(*) AS orders, trim(regexp_split_to_array(label, '\\s+-\\s+')[1]) AS origin,
            trim(regexp_split_to_array(label, '\\s+-\\s+')[2]) AS dest FROM o GROUP BY label),
hubs AS (SELECT origin FROM lanes WHERE dest IS NOT NULL GROUP BY 1 ORDER BY sum(orders) DESC, 1 LIMIT {n_hubs}),
e AS (SELECT *, CASE WHEN origin IN (FROM hubs) AND dest NOT IN (FROM hubs) THEN true
                     WHEN dest IN (FROM hubs) AND origin NOT IN (FROM hubs) THEN false ELSE origin <= dest END AS ahead
      FROM lanes WHERE dest IS NOT NULL),
k AS (SELECT *, CASE WHEN ahead THEN origin ELSE dest END AS a, CASE WHEN ahead THEN dest ELSE origin END AS b FROM e),
top AS (SELECT a || '|' || b AS pair FROM k ORDER BY orders DESC, label LIMIT {top_lanes}),
g AS (SELECT a, b, coalesce(sum(orders) FILTER (WHERE ahead), 0) AS f, coalesce(sum(orders) FILTER (WHERE NOT ahead), 0) AS r
      FROM k WHERE a || '|' || b IN (FROM top) GROUP BY 1, 2),
n AS (SELECT CASE WHEN f > 0 AND r > 0 THEN 'two_way' ELSE 'one_way' END AS kind, f + r AS orders,
        CASE WHEN f = 0 THEN b || ' - ' || a ELSE a || ' - ' || b END AS corridor,
        CASE WHEN f = 0 THEN r ELSE f END AS forward_orders, CASE WHEN f = 0 THEN 0 ELSE r END AS return_orders FROM g)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY orders DESC, corridor) AS rank,
  100.0 * return_orders / orders AS return_share FROM n
"""
