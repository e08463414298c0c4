"""House-moving metric families.

Every family is ``assign period -> groupBy(period keys, *by) -> agg``. The
``period`` argument (``operators.periods``) decides whether rows fall into
calendar months, days, weeks, a month's trend rows or the overlapping
windows of the daily digest; ``by`` adds cut columns already on the input
(for example the labour-only ``segment``). Families read only the columns
they need, so the Parquet scan is pruned, and all counts are plain
conditional counts over rows that are unique per order (move_orders is
unique on order_id; lead, ticket and crew-action copies are de-duplicated on
their id first).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.text import (CHANNELS, is_eq, lead_channel, norm, normal_user, not_nano,
                                        title_case)
from haulmetrics.functions.time import epoch_seconds, minute_boundaries
from haulmetrics.operators.periods import MONTH, MonthTrend, Period
from haulmetrics.operators.ranks import exact_percentiles
from haulmetrics.operators.relational import count_if, latest_with_ties, merge_on, pct, ratio, union_all
from haulmetrics.sources.tables import Sources

INTRA = "intra_city"


def _keys(period: Period, by: Sequence[str]) -> list[str]:
    return [*period.keys, *by]


def _assigned(df: DataFrame, period: Period, ts: str, utc: bool = False) -> DataFrame:
    """Rows with a NULL basis time fall in no period."""
    return period.assign(df.filter(F.col(ts).isNotNull()), ts, utc)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _percentile(c: Column, p: float, approx: bool) -> Column:
    """Continuous percentile (linear interpolation at p*(n-1)) or a rank-bounded estimate.

    The exact form keeps each group's distinct values in memory; the
    approximate form is a fixed-size sketch whose rank error is at most
    1% of the group size.
    """
    c = c.cast("double")
    if approx:
        return F.percentile_approx(c, p, 10000).cast("double")
    return F.percentile(c, p)


# ---------------------------------------------------------------- leads and orders

def counted_leads(leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Leads of normal users with an intra-city or unknown move type, one row per lead."""
    mt = F.col("move_type")
    return (leads.filter(normal_user("user_flag") & (mt.isNull() | (mt == INTRA)))
            .dropDuplicates(["lead_id", *by]))


def leads_by_channel(leads: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Distinct counted leads per period, total and per acquisition channel."""
    columns = leads.select("lead_id", "created", "source", "source_details", "user_flag", "move_type", *by)
    # the date range comes before removing copies (which are equal), so that it reaches the scan
    df = _assigned(counted_leads(period.within(columns, "created"), by), period, "created")
    ch = lead_channel()
    return (df.groupBy(*_keys(period, by))
            .agg(F.count("*").alias("leads"),
                 *[count_if(ch == k).alias(f"leads_{k}") for k in CHANNELS]))


def request_channel(leads: DataFrame) -> DataFrame:
    """Channel of each request: that of its lead with the highest lead_id (no lead filters)."""
    return (leads.groupBy("request_id")
            .agg(F.max_by(lead_channel(), F.col("lead_id")).alias("channel")))


def counted_orders(orders: DataFrame) -> DataFrame:
    """Booked orders of known, normal customers, intra-city, not labour-only (NULL package kept)."""
    return orders.filter(normal_user("user_flag") & (F.col("move_type") == INTRA)
                         & F.col("customer_id").isNotNull() & not_nano(keep_null=True))


def orders_by_channel(orders: DataFrame, leads: DataFrame, period: Period = MONTH,
                      by: Sequence[str] = ()) -> DataFrame:
    """Distinct booked orders per period, total and per channel of the request's newest lead."""
    o = counted_orders(orders.select("order_id", "request_id", "customer_id", "created",
                                     "user_flag", "move_type", "package", *by))
    o = (o.join(request_channel(leads.select("request_id", "lead_id", "source", "source_details")),
                "request_id", "left")
         .withColumn("channel", F.coalesce("channel", F.lit("mobile"))))
    df = _assigned(o, period, "created")
    return (df.groupBy(*_keys(period, by))
            .agg(F.count("*").alias("orders"),
                 *[count_if(F.col("channel") == k).alias(f"orders_{k}") for k in CHANNELS]))


def conversion(leads: DataFrame, orders: DataFrame, period: Period = MONTH,
               by: Sequence[str] = ()) -> DataFrame:
    """Orders over leads per period, each side dated by its own creation time."""
    keys = _keys(period, by)
    l = leads_by_channel(leads, period, by)
    o = orders_by_channel(orders, leads, period, by)
    j = l.join(o, keys, "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
         for c in ["leads", "orders", *[f"leads_{k}" for k in CHANNELS],
                   *[f"orders_{k}" for k in CHANNELS]]}
    return j.select(
        *keys, z["leads"].alias("leads"), z["orders"].alias("orders"),
        pct(z["orders"], z["leads"]).alias("conversion"),
        pct(z["orders_app"], z["leads_app"]).alias("conversion_app"),
        pct(z["orders_desktop"], z["leads_desktop"]).alias("conversion_desktop"),
        pct(z["orders_mobile"], z["leads_mobile"]).alias("conversion_mobile"),
        pct(z["orders_app"], z["orders"]).alias("mix_app"),
        pct(z["orders_desktop"] + z["orders_mobile"], z["orders"]).alias("mix_web"),
        pct(z["orders_other"], z["orders"]).alias("mix_other"))


def conversion_trend(leads: DataFrame, orders: DataFrame, month) -> DataFrame:
    """Daily and weekly leads, orders and conversion inside one month, zero-filled."""
    period = MonthTrend(month)
    l = leads_by_channel(leads, period).select("grain", "period", "leads")
    o = orders_by_channel(orders, leads, period).select("grain", "period", "orders")
    spine = period.spine(leads.sparkSession)
    j = spine.join(l, ["grain", "period"], "left").join(o, ["grain", "period"], "left")
    lc = F.coalesce("leads", F.lit(0)).cast("long")
    oc = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select("grain", "period", lc.alias("leads"), oc.alias("orders"),
                    pct(oc, lc).alias("conversion"))


def channel_monthly(leads: DataFrame, orders: DataFrame, period: Period = MONTH) -> DataFrame:
    """Channel funnel: orders attach to leads by equal period and channel.

    A channel with no leads in a period loses its orders, as the monthly
    funnel report defines it.
    """
    keys = list(period.keys)
    l = leads_by_channel(leads, period).unpivot(
        keys, [f"leads_{k}" for k in CHANNELS], "channel", "leads")
    o = orders_by_channel(orders, leads, period).unpivot(
        keys, [f"orders_{k}" for k in CHANNELS], "channel", "orders")
    l = l.withColumn("channel", F.substring_index("channel", "_", -1)).filter("leads > 0")
    o = o.withColumn("channel", F.substring_index("channel", "_", -1))
    j = (l.join(o, [*keys, "channel"], "left")
         .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long")))
    w = Window.partitionBy(*keys)
    return j.select(*keys, "channel", F.col("leads").cast("long").alias("leads"), "orders",
                    pct(F.col("leads"), F.sum("leads").over(w)).alias("lead_share"),
                    pct(F.col("orders"), F.sum("orders").over(w)).alias("order_share"),
                    pct(F.col("orders"), F.col("leads")).alias("conversion"))


def callback_rate(leads: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Share of intra-city leads whose latest score is the callback sentinel 999."""
    df = (leads.select("lead_id", "created", "move_type", "latest_score", *by)
          .filter(F.col("move_type") == INTRA).dropDuplicates(["lead_id", *by]))
    df = _assigned(df, period, "created")
    return (df.groupBy(*_keys(period, by))
            .agg(F.count("*").alias("leads"),
                 count_if(F.col("latest_score") == 999).alias("callback_leads"))
            .withColumn("callback_rate", pct("callback_leads", "leads")))


# ---------------------------------------------------------------- order mart families

def weekend_share(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Vendor-assigned, non-labour-only moves whose slot is on a Saturday or Sunday."""
    df = orders.filter(F.col("vendor_id").isNotNull() & not_nano(keep_null=False))
    df = _assigned(df, period, "slot")
    return (df.groupBy(*_keys(period, by))
            .agg(F.count("*").alias("orders"),
                 count_if(F.weekday(F.to_date("slot")) >= 5).alias("weekend_orders"))
            .withColumn("weekend_share", pct("weekend_orders", "orders")))


def late_cancel(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Customer cancellations after trip start over all intra-city orders."""
    df = _assigned(orders.filter(F.col("move_type") == INTRA), period, "slot")
    late = (is_eq("status", "cancelled") & is_eq("cancelled_by", "customer")
            & F.col("trip_started").isNotNull())
    return (df.groupBy(*_keys(period, by))
            .agg(F.count("*").alias("orders"), count_if(late).alias("late_cancels"))
            .withColumn("late_cancel_rate", pct("late_cancels", "orders")))


# Add-on keyword groups: output column -> lower-case substrings, any of which marks the group.
ADDON_GROUPS = {
    "pct_packing": ("single-layer packing", "multi-layer packing"),
    "pct_ac": ("ac installation", "ac uninstallation"),
    "pct_carpentry": ("professional carpenter", "dismantling and reassembly",
                      "dismantelling and reassembly"),
    "pct_rope_pulling": ("rope pull",),
    "pct_bigger_vehicle": ("bigger vehicle",),
    "pct_extra_labour": ("extra labour",),
}


def addons(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Add-on adoption over all intra-city orders (no status or package filter)."""
    df = _assigned(orders.filter(F.col("move_type") == INTRA), period, "created")
    a = F.lower("add_ons")
    any_ = F.col("add_ons").isNotNull() & (F.col("add_ons") != "")
    aggs = [count_if(any_).alias("n_any")]
    for name, words in ADDON_GROUPS.items():
        test = None
        for w in words:
            t = a.contains(w)
            test = t if test is None else (test | t)
        aggs.append(count_if(test).alias("n_" + name))
    g = df.groupBy(*_keys(period, by)).agg(F.count("*").alias("orders"), *aggs)
    return g.select(*_keys(period, by), "orders", pct("n_any", "orders").alias("pct_any"),
                    *[pct("n_" + name, "orders").alias(name) for name in ADDON_GROUPS])


def satisfaction(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Completion score, NPS and detractor share of intra-city, non-labour-only moves."""
    df = orders.filter((F.col("move_type") == INTRA) & not_nano(keep_null=False))
    df = _assigned(df, period, "slot")
    done = is_eq("status", "completed")
    rated = done & F.col("rating_class").isNotNull()
    g = df.groupBy(*_keys(period, by)).agg(
        count_if(done).alias("completed"),
        count_if(F.col("vendor_id").isNotNull()).alias("assigned"),
        count_if(rated).alias("rated"),
        count_if(done & is_eq("rating_class", "promoter")).alias("promoters"),
        count_if(done & is_eq("rating_class", "detractor")).alias("detractors"))
    return g.select(
        *_keys(period, by),
        pct("completed", "assigned").alias("completion_score"),
        F.coalesce(pct(F.col("promoters") - F.col("detractors"), F.col("rated")),
                   F.lit(0.0)).alias("nps"),
        pct("detractors", "completed").alias("detractor_pct"))


STAGES = (
    ("p80_accept_to_supervisor", "vendor_accepted", "supervisor_accepted"),
    ("p80_supervisor_to_trip", "supervisor_accepted", "trip_started"),
    ("p80_trip_to_shifting", "trip_started", "shifting_started"),
    ("p80_shifting_to_pickup", "shifting_started", "pickup_done"),
    ("p80_pickup_to_complete", "pickup_done", "completed"),
)


def completed_moves(orders: DataFrame) -> DataFrame:
    """Completed intra-city moves that are not labour-only (NULL package excluded)."""
    return orders.filter(is_eq("status", "completed") & (F.col("move_type") == INTRA)
                         & not_nano(keep_null=False))


def stage_durations(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = (),
                    approx: bool = False) -> DataFrame:
    """P80 minutes of five consecutive stages, and P50/P80 from shifting start to completion."""
    df = _assigned(completed_moves(orders), period, "slot")
    aggs = [_percentile(minute_boundaries(a, b), 0.8, approx).alias(name)
            for name, a, b in STAGES]
    total = minute_boundaries("shifting_started", "completed")
    aggs += [_percentile(total, 0.5, approx).alias("p50_shifting_to_complete"),
             _percentile(total, 0.8, approx).alias("p80_shifting_to_complete")]
    return df.groupBy(*_keys(period, by)).agg(*aggs)


EDIT_FLAGS = (("pct_support", "support_edit"), ("pct_location", "location_edit"),
              ("pct_items", "items_edit"), ("pct_addons", "addons_edit"), ("pct_slot", "slot_edit"))


def order_edits(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Order-edit adoption of completed moves; late edits are a share of edits."""
    df = _assigned(completed_moves(orders), period, "created")
    g = df.groupBy(*_keys(period, by)).agg(
        F.count("*").alias("orders"),
        F.sum("edits").cast("long").alias("edits"),
        F.sum("late_edits").cast("long").alias("late_edits"),
        count_if(F.col("edits") > 0).alias("edited"),
        *[count_if(F.col(c) == 1).alias("n_" + c) for _, c in EDIT_FLAGS])
    return g.select(*_keys(period, by), "orders", "edits",
                    pct("edited", "orders").alias("pct_edited"),
                    *[pct("n_" + c, "orders").alias(name) for name, c in EDIT_FLAGS],
                    ratio("edits", "orders").alias("edits_per_order"),
                    pct("late_edits", "edits").alias("pct_late_edits"))


def start_actions(actions: DataFrame) -> DataFrame:
    """Latest 'start_trip' actions per order; every action tied at the latest time is kept."""
    a = (actions.select("action_id", "order_id", "action", "acted_at", "lat", "lon")
         .filter(is_eq("action", "start_trip")).dropDuplicates(["action_id"]))
    return latest_with_ties(a, ["order_id"], [F.col("acted_at").desc()])


def on_time(orders: DataFrame, actions: DataFrame, period: Period = MONTH, by: Sequence[str] = (),
            on_time_minutes: float = 30.0, radius_km: float = 2.0) -> DataFrame:
    """On-time arrival: a latest start action under 30 minutes after the slot and under 2 km
    from the pickup point. Orders without a start action are unset; the rest delayed."""
    scored = completed_moves(orders.select(
        "order_id", "status", "move_type", "package", "slot", "completed",
        "pickup_lat", "pickup_lon", *by))
    latest = start_actions(actions)
    delay = (epoch_seconds("acted_at") - epoch_seconds("slot")) / 60.0
    dist = haversine_km("pickup_lat", "pickup_lon", "lat", "lon")
    per_action = (scored.join(latest.select("order_id", "acted_at", "lat", "lon"), "order_id", "left")
                  .withColumn("__ok", F.coalesce((delay < on_time_minutes) & (dist < radius_km),
                                                 F.lit(False)))
                  .withColumn("__late60", F.coalesce(delay >= 60, F.lit(False)))
                  .withColumn("__has", F.col("acted_at").isNotNull()))
    per_order = per_action.groupBy("order_id", "completed", *by).agg(
        F.max("__ok").alias("ok"), F.max("__has").alias("has"),
        F.max(F.col("__has") & ~F.col("__ok")).alias("bad"), F.max("__late60").alias("l60"))
    df = _assigned(per_order, period, "completed")
    g = df.groupBy(*_keys(period, by)).agg(
        F.count("*").alias("completed"),
        count_if(F.col("ok")).alias("on_time"),
        count_if(~F.col("has")).alias("unset"),
        count_if(F.col("bad")).alias("delayed"),
        count_if(F.col("l60")).alias("late_60"))
    return g.withColumn("on_time_pct", pct("on_time", "completed")) \
            .withColumn("late_60_fraction", ratio("late_60", "completed"))


def _clean(keep_null_package: bool = True) -> Column:
    return not_nano(keep_null=keep_null_package) & F.coalesce(F.col("test_user") != 1, F.lit(True))


def allocation_rates(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Allocation, deallocation, completion and reschedule rates by booking bucket."""
    df = _assigned(orders, period, "slot")
    spot, sched = is_eq("bucket", "spot"), is_eq("bucket", "scheduled")
    alloc = F.col("allocated") == 1
    clean = _clean()
    ch = F.col("allocation_channel")
    g = df.groupBy(*_keys(period, by)).agg(
        F.count("*").alias("orders"), count_if(spot).alias("spot_orders"),
        count_if(sched).alias("scheduled_orders"),
        count_if(alloc).alias("n_alloc"), count_if(alloc & spot).alias("n_alloc_spot"),
        count_if(alloc & sched).alias("n_alloc_sched"),
        count_if(F.col("deallocations") >= 1).alias("n_dealloc"),
        count_if(clean).alias("n_clean"),
        count_if(clean & is_eq("status", "completed")).alias("n_clean_done"),
        count_if(clean & spot & (ch == "engine")).alias("n_engine"),
        count_if(clean & spot & ch.isin("engine", "open_pool")).alias("n_pool"),
        count_if(F.col("deallocations") > 2).alias("over_2_deallocations"),
        count_if(clean & (F.col("rescheduled") == 1)).alias("n_resched"))
    return g.select(
        *_keys(period, by), "orders", "spot_orders", "scheduled_orders",
        pct("n_alloc", "orders").alias("allocation_pct"),
        pct("n_alloc_spot", "spot_orders").alias("allocation_pct_spot"),
        pct("n_alloc_sched", "scheduled_orders").alias("allocation_pct_scheduled"),
        pct("n_dealloc", "orders").alias("deallocation_pct"),
        pct("n_clean_done", "n_clean").alias("completion_pct"),
        pct("n_engine", "n_pool").alias("engine_share_spot"),
        "over_2_deallocations",
        pct("n_resched", "n_clean").alias("reschedule_pct"))


def allocation_timing(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = (),
                      approx: bool = False) -> DataFrame:
    """Allocation time, dry-run distance and deviation percentiles; supervisor changes."""
    df = _assigned(orders, period, "slot")
    clean = _clean()
    spot = is_eq("bucket", "spot")
    alloc = F.col("allocated") == 1
    done = clean & is_eq("status", "completed")
    within2 = F.datediff(F.to_date("slot"), F.to_date("created")) <= 2

    keys = _keys(period, by)
    values = {
        "p75_dry_run_km_spot": (F.when(clean & spot, F.col("dry_run_km")), 0.75),
        "p80_allocation_minutes": (F.when(alloc, F.col("allocation_minutes")), 0.8),
        "p80_allocation_minutes_spot": (F.when(alloc & spot, F.col("allocation_minutes")), 0.8),
        "p80_allocation_minutes_within_2_days": (F.when(alloc & within2, F.col("allocation_minutes")), 0.8),
        "p80_pickup_deviation_km": (F.when(done, F.col("pickup_deviation_km")), 0.8),
        "p80_drop_deviation_km": (F.when(done, F.col("drop_deviation_km")), 0.8)}
    sketches = [_percentile(v, q, True).alias(name) for name, (v, q) in values.items()] if approx else []
    g = df.groupBy(*keys).agg(
        count_if(done).alias("n_done"),
        count_if(done & (F.col("supervisor_changed") == 1)).alias("n_sup"),
        count_if(done & (F.col("changed_post_trip") == 1)).alias("n_post"), *sketches)
    if not approx:
        g = merge_on([g, exact_percentiles(df, keys, values)], keys)
    return g.select(*_keys(period, by), "p75_dry_run_km_spot", "p80_allocation_minutes",
                    "p80_allocation_minutes_spot", "p80_allocation_minutes_within_2_days",
                    "p80_pickup_deviation_km", "p80_drop_deviation_km",
                    pct("n_sup", "n_done").alias("supervisor_changed_pct"),
                    pct("n_post", "n_done").alias("changed_post_trip_pct"))


def vendor_earnings(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = (),
                    approx: bool = False) -> DataFrame:
    """Active vendors and the spread of per-vendor earnings and order counts.

    Aggregates per (period, vendor) first, then per period, so the second
    shuffle carries one row per active vendor rather than per order.
    """
    df = orders.filter(is_eq("status", "completed") & not_nano(keep_null=True)
                       & (F.col("move_type") == INTRA) & F.col("vendor_id").isNotNull())
    df = _assigned(df, period, "updated")
    keys = _keys(period, by)
    per_vendor = df.groupBy(*keys, "vendor_id").agg(
        F.sum(_zero("vendor_fare")).alias("earnings"), F.count("*").alias("n"))
    return per_vendor.groupBy(*keys).agg(
        F.count("*").alias("active_vendors"), F.sum("n").cast("long").alias("orders"),
        _percentile(F.col("earnings"), 0.5, approx).alias("p50_earnings"),
        _percentile(F.col("earnings"), 0.8, approx).alias("p80_earnings"),
        _percentile(F.col("n"), 0.5, approx).alias("p50_orders"),
        _percentile(F.col("n"), 0.8, approx).alias("p80_orders"))


def order_value(orders: DataFrame, period: Period = MONTH, by: Sequence[str] = ()) -> DataFrame:
    """Average order value and coupon usage of completed intra-city moves, by last update."""
    df = orders.filter(is_eq("status", "completed") & (F.col("move_type") == INTRA)
                       & not_nano(keep_null=True))
    df = _assigned(df, period, "updated")
    coupon = F.trim("coupon")
    g = df.groupBy(*_keys(period, by)).agg(
        F.count("*").alias("orders"),
        F.sum("total_fare").cast("decimal(38,2)").alias("revenue"),
        count_if(coupon.isNotNull() & (coupon != "")).alias("n_coupon"))
    return g.select(*_keys(period, by), "orders", "revenue",
                    ratio("revenue", "orders").alias("aov"),
                    pct("n_coupon", "orders").alias("coupon_pct"))


# ---------------------------------------------------------------- tickets

STAGE_NAMES = ("pre_trip", "pickup", "in_transit", "drop", "post_trip")


def ticket_base_orders(orders: DataFrame) -> DataFrame:
    """Completed intra-city moves without 'nano' anywhere in the package (NULL excluded)."""
    return orders.filter((F.col("move_type") == INTRA)
                         & not_nano(keep_null=False, substring=True)
                         & F.col("completed").isNotNull())


def counted_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket, detractor feedback excluded (NULL category kept)."""
    cat = norm("category")
    return (tickets.filter(cat.isNull() | (cat != "detractor"))
            .dropDuplicates(["ticket_id"]))


def _linked_tickets(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    refs = ticket_base_orders(orders).select("order_ref").distinct()
    return counted_tickets(tickets).join(refs, "order_ref", "left_semi")


def tickets_per_order(orders: DataFrame, tickets: DataFrame, period: Period = MONTH) -> DataFrame:
    """Tickets raised in a period over moves completed in it, by stage and raiser.

    Tickets are dated by their own creation (local), not by their move, so
    this is a ratio of two period counts rather than a cohort.
    """
    keys = list(period.keys)
    base = _assigned(ticket_base_orders(orders), period, "completed") \
        .groupBy(*keys).agg(F.count("*").alias("orders"))
    t = _assigned(_linked_tickets(orders, tickets), period, "created", utc=True)
    st, cust = norm("stage"), is_eq("raised_by", "customer")
    aggs = [F.count("*").alias("tickets"), count_if(is_eq("raised_by", "vendor")).alias("t_vendor")]
    for s in STAGE_NAMES:
        aggs += [count_if(st == s).alias(f"t_{s}"), count_if((st == s) & cust).alias(f"t_{s}_c")]
    tc = t.groupBy(*keys).agg(*aggs)
    j = base.join(tc, keys, "left")
    cols = [F.col("orders"), _zero("tickets").cast("long").alias("tickets"),
            ratio(_zero("tickets"), F.col("orders")).alias("tpo"),
            ratio(_zero("t_vendor"), F.col("orders")).alias("vendor_tpo")]
    for s in STAGE_NAMES:
        cols += [ratio(_zero(f"t_{s}"), F.col("orders")).alias(f"tpo_{s}"),
                 ratio(_zero(f"t_{s}_c"), F.col("orders")).alias(f"tpo_{s}_customer")]
    return j.select(*keys, *cols)


# Issues reported as a share of all tickets carrying an issue.
FIXED_ISSUES = ("payment delay", "wrong address", "customer unreachable", "extra items",
                "lift unavailable")


def vendor_issues(orders: DataFrame, tickets: DataFrame, period: Period = MONTH) -> DataFrame:
    """Vendor tickets per move and five fixed issues as a percent of tickets with an issue (long)."""
    keys = list(period.keys)
    base = _assigned(ticket_base_orders(orders), period, "completed") \
        .groupBy(*keys).agg(F.count("*").alias("orders"))
    t = _assigned(_linked_tickets(orders, tickets).filter(F.col("issue").isNotNull()),
                  period, "created", utc=True)
    vend, issue = is_eq("raised_by", "vendor"), norm("issue")
    tc = t.groupBy(*keys).agg(
        F.count("*").alias("with_issue"), count_if(vend).alias("vendor"),
        *[count_if(vend & (issue == i)).alias(f"i{n}") for n, i in enumerate(FIXED_ISSUES)])
    j = base.join(tc, keys, "left")
    wide = j.select(*keys, ratio(_zero("vendor"), F.col("orders")).alias("vendor_tpo"),
                    *[pct(_zero(f"i{n}"), F.col("with_issue")).alias(i)
                      for n, i in enumerate(FIXED_ISSUES)])
    return wide.unpivot(keys, ["vendor_tpo", *FIXED_ISSUES], "metric", "value")


# ---------------------------------------------------------------- fares and tiers

def revenue_by_tier(orders: DataFrame, period: Period = MONTH) -> DataFrame:
    """Revenue share of vendor tiers; a vendor's latest tier in the period covers all its orders.

    Two aggregations: per (period, vendor) to fix the tier and sum revenue,
    then per (period, tier).
    """
    keys = list(period.keys)
    df = orders.filter(is_eq("status", "completed") & F.col("vendor_id").isNotNull()
                       & not_nano(keep_null=True))
    df = _assigned(df, period, "completed")
    per_vendor = df.groupBy(*keys, "vendor_id").agg(
        F.max_by("vendor_tier", F.struct("completed", "order_id")).alias("tier"),
        F.sum("total_fare").alias("revenue"))
    per_vendor = per_vendor.withColumn("tier", title_case("tier", null_as="New"))
    g = per_vendor.groupBy(*keys, "tier").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return g.withColumn("share", pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy(*keys))))


def fares(orders: DataFrame, period: Period = MONTH) -> DataFrame:
    """Surge and fare-change measures by creation period, order value by update period.

    Measures on two date bases are computed separately, NULL-padded and
    collapsed into one row per period with ``max``.
    """
    keys = list(period.keys)
    scope = orders.filter((F.col("move_type") == INTRA) & not_nano(keep_null=True))
    created = _assigned(scope, period, "created")
    surge, delta = F.col("surge"), F.col("fare_delta")
    started = F.col("trip_started").isNotNull()
    a = created.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        count_if(surge.isNotNull() & (surge != 1.0)).alias("surge_orders"),
        count_if(surge > 1.0).alias("surge_up"),
        count_if(surge < 1.0).alias("surge_down"),
        count_if(started).alias("started_orders"),
        count_if(started & (delta != 0)).alias("fare_changed"),
        count_if(started & (delta > 0)).alias("fare_up"),
        count_if(started & (delta < 0)).alias("fare_down"),
        F.median(F.when(started & (delta > 0), delta.cast("double"))).alias("median_fare_up"),
        F.median(F.when(started & (delta < 0), delta.cast("double"))).alias("median_fare_down"),
        count_if((F.col("edits") > 0) & (delta != 0)).alias("edited_with_change"))
    a = a.select(*keys, "orders", "surge_orders", "surge_up", "surge_down", "started_orders",
                 pct("surge_orders", "orders").alias("surge_pct"),
                 pct("fare_changed", "started_orders").alias("fare_change_pct"),
                 pct("fare_up", "started_orders").alias("fare_up_pct"),
                 pct("fare_down", "started_orders").alias("fare_down_pct"),
                 "median_fare_up", "median_fare_down",
                 pct("edited_with_change", "orders").alias("edited_with_change_pct"))
    b = order_value(orders, period).select(*keys, F.col("aov").alias("updated_aov"),
                                           F.col("coupon_pct").alias("updated_coupon_pct"))
    u = union_all([a, b], allow_missing=True)
    return u.groupBy(*keys).agg(*[F.max(c).alias(c) for c in u.columns if c not in keys])


# ---------------------------------------------------------------- wallet and edit events

# Service types and excluded package ids that disqualify a vendor configuration
# from the withdrawal population (labour-only work).
WALLET_EXCLUDED_SERVICES = ("Labour", "Helper")
WALLET_EXCLUDED_PACKAGES = (34, 35, 36)


def wallet(withdrawals: DataFrame, recharges: DataFrame, owners: DataFrame, vendors: DataFrame,
           configs: DataFrame, period: Period = MONTH) -> DataFrame:
    """Vendor wallet withdrawal and recharge failure rates, counts per vendor and median amounts.

    Inputs: ``withdrawals`` (id, owner_id, created, amount, status with
    'Failure' failing), ``recharges`` (id, owner_id, created, amount, status
    with 2 failing, flow), ``owners`` (owner_id, vendor_id), ``vendors``
    (vendor_id: the known moving vendors), ``configs`` (owner_id,
    service_types array<string>, excluded_package_ids array<int>).
    Withdrawals count for owners of a known vendor with some configuration
    that serves neither labour-only service and excludes none of the
    labour-only packages; NULL array elements are ignored. Recharges count
    for flow 'VendorWalletRecharge'. Both sides are dated by their own time
    and aligned on the period.
    """
    keys = list(period.keys)
    svc = F.array(*[F.lit(x) for x in WALLET_EXCLUDED_SERVICES])
    pkg = F.array(*[F.lit(x) for x in WALLET_EXCLUDED_PACKAGES])
    eligible = configs.filter(
        ~F.coalesce(F.arrays_overlap(F.array_compact("service_types"), svc), F.lit(False))
        & ~F.coalesce(F.arrays_overlap(F.array_compact("excluded_package_ids"), pkg), F.lit(False))
    ).select("owner_id").distinct()
    known = owners.join(vendors.select("vendor_id").distinct(), "vendor_id", "left_semi") \
                  .select("owner_id").distinct()
    w = (withdrawals.join(known, "owner_id", "left_semi").join(eligible, "owner_id", "left_semi")
         .dropDuplicates(["id"]))
    w = _assigned(w, period, "created").groupBy(*keys).agg(
        F.count("*").alias("withdrawals"), count_if(F.col("status") == "Failure").alias("w_fail"),
        F.count_distinct("owner_id").alias("w_owners"),
        F.percentile(F.col("amount").cast("double"), 0.5).alias("p50_withdrawal_amount"))
    r = recharges.filter(F.col("flow") == "VendorWalletRecharge").join(
        owners.select("owner_id").distinct(), "owner_id", "left_semi").dropDuplicates(["id"])
    r = _assigned(r, period, "created").groupBy(*keys).agg(
        F.count("*").alias("recharges"), count_if(F.col("status") == 2).alias("r_fail"),
        F.count_distinct("owner_id").alias("r_owners"),
        F.percentile(F.col("amount").cast("double"), 0.5).alias("p50_recharge_amount"))
    j = w.join(r, keys, "full")
    return j.select(*keys, pct("w_fail", "withdrawals").alias("withdrawal_failure_pct"),
                    ratio("withdrawals", "w_owners").alias("withdrawals_per_vendor"),
                    "p50_withdrawal_amount",
                    pct("r_fail", "recharges").alias("recharge_failure_pct"),
                    ratio("recharges", "r_owners").alias("recharges_per_vendor"),
                    "p50_recharge_amount")


EDIT_CATEGORIES = ("Locations", "ShiftingTime", "Items", "AddOns")
CUSTOMER_SOURCES = ("customer_app_webview", "customer")
LATE_PHASES = ("after_shifting_started", "after_pickup_completed")


def edits_from_events(orders: DataFrame, modifications: DataFrame, period: Period = MONTH) -> DataFrame:
    """Order-edit measures from raw modification events instead of the mart's flags.

    ``modifications``: (order_id, category, source, phase). Base: completed,
    non-labour-only moves by creation period. Events are pre-aggregated per
    order before the join, so an order with many events never multiplies the
    base rows. An event not from the customer marks a support edit; late
    edits are events after shifting started, as a share of all events.
    """
    keys = list(period.keys)
    base = _assigned(orders.filter(is_eq("status", "completed") & not_nano(keep_null=True))
                     .select("order_id", "created"), period, "created")
    cat, src = F.col("category"), F.col("source")
    ev = modifications.filter(cat.isin(*EDIT_CATEGORIES)).groupBy("order_id").agg(
        F.count("*").alias("events"),
        F.max(~src.isin(*CUSTOMER_SOURCES)).alias("support"),
        *[F.max(cat == c).alias(f"c_{c}") for c in EDIT_CATEGORIES],
        count_if(F.col("phase").isin(*LATE_PHASES)).alias("late"))
    j = base.join(ev, "order_id", "left")
    g = j.groupBy(*keys).agg(
        F.count("*").alias("orders"), count_if(F.col("events") > 0).alias("edited"),
        F.sum(F.coalesce("events", F.lit(0))).cast("long").alias("edits"),
        count_if(F.col("support")).alias("support"),
        *[count_if(F.col(f"c_{c}")).alias(f"n_{c}") for c in EDIT_CATEGORIES],
        F.sum(F.coalesce("late", F.lit(0))).alias("late"))
    return g.select(*keys, "orders", "edits", pct("edited", "orders").alias("pct_edited"),
                    pct("support", "orders").alias("pct_support"),
                    pct("n_Locations", "orders").alias("pct_location"),
                    pct("n_Items", "orders").alias("pct_items"),
                    pct("n_AddOns", "orders").alias("pct_addons"),
                    pct("n_ShiftingTime", "orders").alias("pct_slot"),
                    ratio("edits", "orders").alias("edits_per_order"),
                    pct("late", "edits").alias("pct_late_edits"))


def cancel_attribution(orders: DataFrame) -> DataFrame:
    """Monthly deallocations, orders without a vendor before the slot, and who cancelled after allocation.

    One row per booking bucket and one for all orders. Completion and
    cancellations are shares of the clean orders.
    """
    df = _assigned(orders.filter(F.col("move_type") == INTRA), MONTH, "slot")
    known = F.when(norm("bucket").isin("spot", "scheduled"), norm("bucket"))
    df = df.withColumn("bucket", F.explode(F.array_compact(F.array(F.lit("all"), known))))
    clean, by = _clean(), norm("cancelled_by")
    cancelled = clean & is_eq("status", "cancelled") & (F.col("allocated") == 1)
    early = F.coalesce(F.col("vendor_accepted") < F.col("slot"), F.lit(False))
    g = df.groupBy("month", "bucket").agg(
        F.count("*").alias("orders"), count_if(clean).alias("clean_orders"),
        count_if(F.col("deallocations") >= 1).alias("deallocated"), count_if(~early).alias("no_vendor"),
        count_if(clean & is_eq("status", "completed")).alias("done"), count_if(cancelled & (by == "customer")).alias("customer"),
        count_if(cancelled & (by == "vendor")).alias("vendor"), count_if(cancelled & by.isin("ops", "system")).alias("platform"))
    return g.select("month", "bucket", "orders", "clean_orders", pct("deallocated", "orders").alias("deallocation_pct"),
                    pct("no_vendor", "orders").alias("no_vendor_pct"), pct("done", "clean_orders").alias("completion_pct"),
                    *[pct(c, "clean_orders").alias(f"{c}_pct") for c in ("customer", "vendor", "platform")])


# ---------------------------------------------------------------- runners over a data folder

def run_cancel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancel_attribution(Sources(spark, data_dir).move_orders)


def run_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wallet measures; a vendor is known when an order of the house-moving mart names it."""
    s = Sources(spark, data_dir)
    e = s.vendor_wallet_entries
    entries = lambda kind, status: e.filter(F.col("kind") == kind).select(
        F.col("entry_id").alias("id"), "owner_id", "created", "amount", F.col(status).alias("status"), "flow")
    owners = e.filter("owner_known").select("owner_id", "vendor_id").distinct()
    return wallet(entries("withdrawal", "withdrawal_status"), entries("recharge", "recharge_status"), owners,
                  s.move_orders.select("vendor_id"), e.select("owner_id", F.inline("configs")))


def run_edits_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return edits_from_events(s.move_orders, s.order_modifications.dropDuplicates(["modification_id"]))


def run_leads_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return leads_by_channel(Sources(spark, data_dir).move_leads)


def run_orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return orders_by_channel(s.move_orders, s.move_leads)


def run_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return conversion(s.move_leads, s.move_orders)


def run_conversion_trend(spark: SparkSession, data_dir: str, month: str = "2026-02-01") -> DataFrame:
    s = Sources(spark, data_dir)
    return conversion_trend(s.move_leads, s.move_orders, month)


def run_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return channel_monthly(s.move_leads, s.move_orders)


def run_callback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return callback_rate(Sources(spark, data_dir).move_leads)


def run_weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_share(Sources(spark, data_dir).move_orders)


def run_late_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_cancel(Sources(spark, data_dir).move_orders)


def run_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    return addons(Sources(spark, data_dir).move_orders)


def run_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction(Sources(spark, data_dir).move_orders)


def run_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_durations(Sources(spark, data_dir).move_orders)


def run_stage_durations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_durations(Sources(spark, data_dir).move_orders, approx=True)


def run_order_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_edits(Sources(spark, data_dir).move_orders)


def run_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return on_time(s.move_orders, s.crew_actions)


def run_allocation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_rates(Sources(spark, data_dir).move_orders)


def run_allocation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_timing(Sources(spark, data_dir).move_orders)


def run_vendor_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_earnings(Sources(spark, data_dir).move_orders)


def run_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_value(Sources(spark, data_dir).move_orders)


def run_tickets_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return tickets_per_order(s.move_orders, s.move_tickets)


def run_vendor_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return vendor_issues(s.move_orders, s.move_tickets)


def run_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_tier(Sources(spark, data_dir).move_orders)


def run_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares(Sources(spark, data_dir).move_orders)


# ---------------------------------------------------------------- reference SQL
# Independent statements of what the monthly families return, in DuckDB SQL
# over the source tables registered as views. Tests compare each family with
# its statement.

_CHANNEL_CASE = """CASE WHEN source_details = 'Desktop Website' THEN 'desktop'
 WHEN source_details = 'Mobile Website' THEN 'mobile'
 WHEN source IN (1, 2, 3) THEN 'app' WHEN source = 4 THEN 'other' ELSE 'mobile' END"""

LEADS_BY_CHANNEL_SQL = f"""
WITH l AS (
  SELECT DISTINCT lead_id, date_trunc('month', created)::DATE AS month, {_CHANNEL_CASE} AS ch
  FROM move_leads
  WHERE lower(user_flag) = 'normal' AND (move_type IS NULL OR move_type = 'intra_city'))
SELECT month, count(DISTINCT lead_id) AS leads,
  count(DISTINCT lead_id) FILTER (WHERE ch = 'app') AS leads_app,
  count(DISTINCT lead_id) FILTER (WHERE ch = 'desktop') AS leads_desktop,
  count(DISTINCT lead_id) FILTER (WHERE ch = 'mobile') AS leads_mobile,
  count(DISTINCT lead_id) FILTER (WHERE ch = 'other') AS leads_other
FROM l GROUP BY month
"""

ORDERS_BY_CHANNEL_SQL = f"""
WITH rc AS (SELECT request_id, arg_max({_CHANNEL_CASE}, lead_id) AS ch
            FROM move_leads GROUP BY request_id),
o AS (
  SELECT o.order_id, date_trunc('month', o.created)::DATE AS month, coalesce(rc.ch, 'mobile') AS ch
  FROM move_orders o LEFT JOIN rc ON o.request_id = rc.request_id
  WHERE lower(o.user_flag) = 'normal' AND o.move_type = 'intra_city'
    AND o.customer_id IS NOT NULL AND (o.package IS NULL OR lower(o.package) NOT LIKE 'nano%'))
SELECT month, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE ch = 'app') AS orders_app,
  count(DISTINCT order_id) FILTER (WHERE ch = 'desktop') AS orders_desktop,
  count(DISTINCT order_id) FILTER (WHERE ch = 'mobile') AS orders_mobile,
  count(DISTINCT order_id) FILTER (WHERE ch = 'other') AS orders_other
FROM o GROUP BY month
"""

CONVERSION_SQL = f"""
WITH l AS ({LEADS_BY_CHANNEL_SQL}), o AS ({ORDERS_BY_CHANNEL_SQL}),
j AS (
  SELECT coalesce(l.month, o.month) AS month,
    coalesce(leads, 0) AS leads, coalesce(orders, 0) AS orders,
    coalesce(leads_app, 0) AS la, coalesce(leads_desktop, 0) AS ld, coalesce(leads_mobile, 0) AS lm,
    coalesce(orders_app, 0) AS oa, coalesce(orders_desktop, 0) AS od,
    coalesce(orders_mobile, 0) AS om, coalesce(orders_other, 0) AS oo
  FROM l FULL JOIN o ON l.month = o.month)
SELECT month, leads, orders,
  100.0 * orders / nullif(leads, 0) AS conversion,
  100.0 * oa / nullif(la, 0) AS conversion_app,
  100.0 * od / nullif(ld, 0) AS conversion_desktop,
  100.0 * om / nullif(lm, 0) AS conversion_mobile,
  100.0 * oa / nullif(orders, 0) AS mix_app,
  100.0 * (od + om) / nullif(orders, 0) AS mix_web,
  100.0 * oo / nullif(orders, 0) AS mix_other
FROM j
"""

CALLBACK_RATE_SQL = """
WITH l AS (SELECT DISTINCT lead_id, date_trunc('month', created)::DATE AS month, latest_score
           FROM move_leads WHERE move_type = 'intra_city')
SELECT month, count(*) AS leads, count(*) FILTER (WHERE latest_score = 999) AS callback_leads,
  100.0 * count(*) FILTER (WHERE latest_score = 999) / count(*) AS callback_rate
FROM l GROUP BY month
"""

WEEKEND_SHARE_SQL = """
SELECT date_trunc('month', slot)::DATE AS month, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE dayofweek(slot) IN (0, 6)) AS weekend_orders,
  100.0 * count(DISTINCT order_id) FILTER (WHERE dayofweek(slot) IN (0, 6))
    / count(DISTINCT order_id) AS weekend_share
FROM move_orders
WHERE vendor_id IS NOT NULL AND lower(package) NOT LIKE 'nano%'
GROUP BY 1
"""

LATE_CANCEL_SQL = """
SELECT date_trunc('month', slot)::DATE AS month, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'cancelled'
    AND lower(trim(cancelled_by)) = 'customer' AND trip_started IS NOT NULL) AS late_cancels,
  100.0 * late_cancels / orders AS late_cancel_rate
FROM move_orders WHERE move_type = 'intra_city' GROUP BY 1
"""

ADDONS_SQL = """
WITH o AS (SELECT order_id, date_trunc('month', created)::DATE AS month, add_ons,
                  lower(add_ons) AS a FROM move_orders WHERE move_type = 'intra_city')
SELECT month, count(*) AS orders,
  100.0 * count(*) FILTER (WHERE add_ons IS NOT NULL AND add_ons <> '') / count(*) AS pct_any,
  100.0 * count(*) FILTER (WHERE a LIKE '%single-layer packing%' OR a LIKE '%multi-layer packing%')
    / count(*) AS pct_packing,
  100.0 * count(*) FILTER (WHERE a LIKE '%ac installation%' OR a LIKE '%ac uninstallation%')
    / count(*) AS pct_ac,
  100.0 * count(*) FILTER (WHERE a LIKE '%professional carpenter%'
    OR a LIKE '%dismantling and reassembly%' OR a LIKE '%dismantelling and reassembly%')
    / count(*) AS pct_carpentry,
  100.0 * count(*) FILTER (WHERE a LIKE '%rope pull%') / count(*) AS pct_rope_pulling,
  100.0 * count(*) FILTER (WHERE a LIKE '%bigger vehicle%') / count(*) AS pct_bigger_vehicle,
  100.0 * count(*) FILTER (WHERE a LIKE '%extra labour%') / count(*) AS pct_extra_labour
FROM o GROUP BY month
"""

SATISFACTION_SQL = """
WITH o AS (SELECT *, date_trunc('month', slot)::DATE AS month,
                  lower(trim(status)) = 'completed' AS done, lower(trim(rating_class)) AS rc
           FROM move_orders
           WHERE move_type = 'intra_city' AND lower(package) NOT LIKE 'nano%')
SELECT month,
  100.0 * count(*) FILTER (WHERE done) / nullif(count(*) FILTER (WHERE vendor_id IS NOT NULL), 0)
    AS completion_score,
  coalesce(100.0 * (count(*) FILTER (WHERE done AND rc = 'promoter')
    - count(*) FILTER (WHERE done AND rc = 'detractor'))
    / nullif(count(*) FILTER (WHERE done AND rating_class IS NOT NULL), 0), 0) AS nps,
  100.0 * count(*) FILTER (WHERE done AND rc = 'detractor')
    / nullif(count(*) FILTER (WHERE done), 0) AS detractor_pct
FROM o GROUP BY month
"""

_COMPLETED_MOVES = """lower(trim(status)) = 'completed' AND move_type = 'intra_city'
  AND lower(package) NOT LIKE 'nano%'"""

STAGE_DURATIONS_SQL = f"""
SELECT date_trunc('month', slot)::DATE AS month,
  quantile_cont(date_diff('minute', vendor_accepted, supervisor_accepted), 0.8) AS p80_accept_to_supervisor,
  quantile_cont(date_diff('minute', supervisor_accepted, trip_started), 0.8) AS p80_supervisor_to_trip,
  quantile_cont(date_diff('minute', trip_started, shifting_started), 0.8) AS p80_trip_to_shifting,
  quantile_cont(date_diff('minute', shifting_started, pickup_done), 0.8) AS p80_shifting_to_pickup,
  quantile_cont(date_diff('minute', pickup_done, completed), 0.8) AS p80_pickup_to_complete,
  quantile_cont(date_diff('minute', shifting_started, completed), 0.5) AS p50_shifting_to_complete,
  quantile_cont(date_diff('minute', shifting_started, completed), 0.8) AS p80_shifting_to_complete
FROM move_orders WHERE {_COMPLETED_MOVES} GROUP BY 1
"""

ORDER_EDITS_SQL = f"""
SELECT date_trunc('month', created)::DATE AS month, count(*) AS orders, sum(edits) AS edits,
  100.0 * count(*) FILTER (WHERE edits > 0) / count(*) AS pct_edited,
  100.0 * count(*) FILTER (WHERE support_edit = 1) / count(*) AS pct_support,
  100.0 * count(*) FILTER (WHERE location_edit = 1) / count(*) AS pct_location,
  100.0 * count(*) FILTER (WHERE items_edit = 1) / count(*) AS pct_items,
  100.0 * count(*) FILTER (WHERE addons_edit = 1) / count(*) AS pct_addons,
  100.0 * count(*) FILTER (WHERE slot_edit = 1) / count(*) AS pct_slot,
  1.0 * sum(edits) / count(*) AS edits_per_order,
  100.0 * sum(late_edits) / nullif(sum(edits), 0) AS pct_late_edits
FROM move_orders WHERE {_COMPLETED_MOVES} GROUP BY 1
"""

_HAVERSINE = """2 * 6371 * asin(sqrt(least(1.0,
  pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

ON_TIME_SQL = f"""
WITH a AS (SELECT DISTINCT action_id, order_id, acted_at, lat, lon FROM crew_actions
           WHERE lower(trim(action)) = 'start_trip'),
latest AS (SELECT * FROM a WHERE acted_at = (SELECT max(acted_at) FROM a b WHERE b.order_id = a.order_id)),
o AS (SELECT order_id, completed, slot, pickup_lat, pickup_lon FROM move_orders
      WHERE {_COMPLETED_MOVES} AND completed IS NOT NULL),
x AS (SELECT o.order_id, o.completed, l.acted_at IS NOT NULL AS has,
        date_diff('second', o.slot, l.acted_at) / 60.0 AS delay,
        {_HAVERSINE.format(lat1='o.pickup_lat', lon1='o.pickup_lon', lat2='l.lat', lon2='l.lon')} AS km
      FROM o LEFT JOIN latest l ON o.order_id = l.order_id),
p AS (SELECT order_id, completed,
        bool_or(coalesce(delay < 30 AND km < 2, false)) AS ok,
        bool_or(has) AS has,
        bool_or(has AND NOT coalesce(delay < 30 AND km < 2, false)) AS bad,
        bool_or(coalesce(delay >= 60, false)) AS l60
      FROM x GROUP BY order_id, completed)
SELECT date_trunc('month', completed)::DATE AS month, count(*) AS completed,
  count(*) FILTER (WHERE ok) AS on_time, count(*) FILTER (WHERE NOT has) AS unset,
  count(*) FILTER (WHERE bad) AS delayed, count(*) FILTER (WHERE l60) AS late_60,
  100.0 * count(*) FILTER (WHERE ok) / count(*) AS on_time_pct,
  1.0 * count(*) FILTER (WHERE l60) / count(*) AS late_60_fraction
FROM p GROUP BY 1
"""

_CLEAN = "(package IS NULL OR lower(package) NOT LIKE 'nano%') AND coalesce(test_user, 0) <> 1"

ALLOCATION_RATES_SQL = f"""
WITH o AS (SELECT *, date_trunc('month', slot)::DATE AS month, lower(trim(bucket)) AS b,
                  {_CLEAN} AS clean FROM move_orders)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE b = 'spot') AS spot_orders,
  count(*) FILTER (WHERE b = 'scheduled') AS scheduled_orders,
  100.0 * count(*) FILTER (WHERE allocated = 1) / count(*) AS allocation_pct,
  100.0 * count(*) FILTER (WHERE allocated = 1 AND b = 'spot')
    / nullif(count(*) FILTER (WHERE b = 'spot'), 0) AS allocation_pct_spot,
  100.0 * count(*) FILTER (WHERE allocated = 1 AND b = 'scheduled')
    / nullif(count(*) FILTER (WHERE b = 'scheduled'), 0) AS allocation_pct_scheduled,
  100.0 * count(*) FILTER (WHERE deallocations >= 1) / count(*) AS deallocation_pct,
  100.0 * count(*) FILTER (WHERE clean AND lower(trim(status)) = 'completed')
    / nullif(count(*) FILTER (WHERE clean), 0) AS completion_pct,
  100.0 * count(*) FILTER (WHERE clean AND b = 'spot' AND allocation_channel = 'engine')
    / nullif(count(*) FILTER (WHERE clean AND b = 'spot'
      AND allocation_channel IN ('engine', 'open_pool')), 0) AS engine_share_spot,
  count(*) FILTER (WHERE deallocations > 2) AS over_2_deallocations,
  100.0 * count(*) FILTER (WHERE clean AND rescheduled = 1)
    / nullif(count(*) FILTER (WHERE clean), 0) AS reschedule_pct
FROM o GROUP BY month
"""

ALLOCATION_TIMING_SQL = f"""
WITH o AS (SELECT *, date_trunc('month', slot)::DATE AS month, lower(trim(bucket)) AS b,
                  {_CLEAN} AS clean, lower(trim(status)) = 'completed' AS done FROM move_orders)
SELECT month,
  quantile_cont(dry_run_km, 0.75) FILTER (WHERE clean AND b = 'spot') AS p75_dry_run_km_spot,
  quantile_cont(allocation_minutes, 0.8) FILTER (WHERE allocated = 1) AS p80_allocation_minutes,
  quantile_cont(allocation_minutes, 0.8) FILTER (WHERE allocated = 1 AND b = 'spot')
    AS p80_allocation_minutes_spot,
  quantile_cont(allocation_minutes, 0.8) FILTER (WHERE allocated = 1
    AND slot::DATE - created::DATE <= 2) AS p80_allocation_minutes_within_2_days,
  quantile_cont(pickup_deviation_km, 0.8) FILTER (WHERE clean AND done) AS p80_pickup_deviation_km,
  quantile_cont(drop_deviation_km, 0.8) FILTER (WHERE clean AND done) AS p80_drop_deviation_km,
  100.0 * count(*) FILTER (WHERE clean AND done AND supervisor_changed = 1)
    / nullif(count(*) FILTER (WHERE clean AND done), 0) AS supervisor_changed_pct,
  100.0 * count(*) FILTER (WHERE clean AND done AND changed_post_trip = 1)
    / nullif(count(*) FILTER (WHERE clean AND done), 0) AS changed_post_trip_pct
FROM o GROUP BY month
"""

VENDOR_EARNINGS_SQL = """
WITH v AS (
  SELECT date_trunc('month', updated)::DATE AS month, vendor_id, sum(coalesce(vendor_fare, 0)) AS earnings,
         count(DISTINCT order_id) AS n
  FROM move_orders
  WHERE lower(trim(status)) = 'completed' AND (package IS NULL OR lower(package) NOT LIKE 'nano%')
    AND move_type = 'intra_city' AND vendor_id IS NOT NULL
  GROUP BY 1, 2)
SELECT month, count(*) AS active_vendors, sum(n) AS orders,
  quantile_cont(earnings::DOUBLE, 0.5) AS p50_earnings,
  quantile_cont(earnings::DOUBLE, 0.8) AS p80_earnings,
  quantile_cont(n, 0.5) AS p50_orders, quantile_cont(n, 0.8) AS p80_orders
FROM v GROUP BY month
"""

ORDER_VALUE_SQL = """
SELECT date_trunc('month', updated)::DATE AS month, count(*) AS orders,
  sum(total_fare) AS revenue, sum(total_fare)::DOUBLE / count(*) AS aov,
  100.0 * count(*) FILTER (WHERE trim(coupon) <> '') / count(*) AS coupon_pct
FROM move_orders
WHERE lower(trim(status)) = 'completed' AND move_type = 'intra_city'
  AND (package IS NULL OR lower(package) NOT LIKE 'nano%')
GROUP BY 1
"""

_TICKET_BASE = """SELECT order_id, order_ref, date_trunc('month', completed)::DATE AS month
  FROM move_orders WHERE move_type = 'intra_city' AND lower(package) NOT LIKE '%nano%'
    AND completed IS NOT NULL"""

_TICKETS = f"""SELECT DISTINCT t.ticket_id, date_trunc('month', t.created + INTERVAL 330 MINUTE)::DATE AS month,
    lower(trim(t.raised_by)) AS rb, lower(trim(t.stage)) AS st, lower(trim(t.issue)) AS issue,
    t.issue IS NOT NULL AS has_issue
  FROM move_tickets t
  WHERE (t.category IS NULL OR lower(trim(t.category)) <> 'detractor')
    AND t.order_ref IN (SELECT order_ref FROM ({_TICKET_BASE}))"""

TICKETS_PER_ORDER_SQL = f"""
WITH b AS (SELECT month, count(DISTINCT order_id) AS orders FROM ({_TICKET_BASE}) GROUP BY month),
t AS ({_TICKETS}),
c AS (SELECT month, count(DISTINCT ticket_id) AS tickets,
  count(DISTINCT ticket_id) FILTER (WHERE rb = 'vendor') AS tv,
  {", ".join(f"count(DISTINCT ticket_id) FILTER (WHERE st = '{s}') AS t_{s}, "
             f"count(DISTINCT ticket_id) FILTER (WHERE st = '{s}' AND rb = 'customer') AS t_{s}_c"
             for s in STAGE_NAMES)}
  FROM t GROUP BY month)
SELECT b.month, b.orders, coalesce(c.tickets, 0) AS tickets,
  coalesce(c.tickets, 0)::DOUBLE / b.orders AS tpo, coalesce(c.tv, 0)::DOUBLE / b.orders AS vendor_tpo,
  {", ".join(f"coalesce(t_{s}, 0)::DOUBLE / b.orders AS tpo_{s}, "
             f"coalesce(t_{s}_c, 0)::DOUBLE / b.orders AS tpo_{s}_customer" for s in STAGE_NAMES)}
FROM b LEFT JOIN c ON b.month = c.month
"""

VENDOR_ISSUES_SQL = f"""
WITH b AS (SELECT month, count(DISTINCT order_id) AS orders FROM ({_TICKET_BASE}) GROUP BY month),
t AS (SELECT * FROM ({_TICKETS}) WHERE has_issue),
c AS (SELECT month, count(DISTINCT ticket_id) AS n, count(DISTINCT ticket_id) FILTER (WHERE rb = 'vendor') AS v,
  {", ".join(f"count(DISTINCT ticket_id) FILTER (WHERE rb = 'vendor' AND issue = '{i}') AS i{k}"
             for k, i in enumerate(FIXED_ISSUES))}
  FROM t GROUP BY month),
w AS (SELECT b.month, coalesce(c.v, 0)::DOUBLE / b.orders AS vendor_tpo,
  {", ".join(f'100.0 * coalesce(i{k}, 0) / nullif(c.n, 0) AS "{i}"' for k, i in enumerate(FIXED_ISSUES))}
  FROM b LEFT JOIN c ON b.month = c.month)
SELECT month, 'vendor_tpo' AS metric, vendor_tpo AS value FROM w
{" ".join(f"""UNION ALL SELECT month, '{i}', "{i}" FROM w""" for i in FIXED_ISSUES)}
"""

REVENUE_BY_TIER_SQL = """
WITH o AS (SELECT *, date_trunc('month', completed)::DATE AS month FROM move_orders
           WHERE lower(trim(status)) = 'completed' AND vendor_id IS NOT NULL AND completed IS NOT NULL
             AND (package IS NULL OR lower(package) NOT LIKE 'nano%')),
v AS (SELECT month, vendor_id, arg_max_null(vendor_tier, (completed, order_id)) AS tier, sum(total_fare) AS revenue
      FROM o GROUP BY 1, 2),
t AS (SELECT month, CASE WHEN tier IS NULL OR trim(tier) = '' THEN 'New'
        ELSE upper(substr(trim(tier), 1, 1)) || lower(substr(trim(tier), 2)) END AS tier, revenue FROM v),
g AS (SELECT month, tier, sum(revenue) AS revenue FROM t GROUP BY 1, 2)
SELECT month, tier, revenue, 100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share
FROM g
"""

CHANNEL_MONTHLY_SQL = f"""
WITH l AS ({LEADS_BY_CHANNEL_SQL}), o AS ({ORDERS_BY_CHANNEL_SQL}),
ll AS (UNPIVOT (SELECT month, leads_app AS app, leads_desktop AS desktop, leads_mobile AS mobile,
                       leads_other AS other FROM l) ON app, desktop, mobile, other
       INTO NAME channel VALUE leads),
ol AS (UNPIVOT (SELECT month, orders_app AS app, orders_desktop AS desktop, orders_mobile AS mobile,
                       orders_other AS other FROM o) ON app, desktop, mobile, other
       INTO NAME channel VALUE orders),
j AS (SELECT ll.month, ll.channel, ll.leads, coalesce(ol.orders, 0) AS orders
      FROM ll LEFT JOIN ol ON ll.month = ol.month AND ll.channel = ol.channel WHERE ll.leads > 0)
SELECT month, channel, leads, orders,
  100.0 * leads / sum(leads) OVER (PARTITION BY month) AS lead_share,
  100.0 * orders / nullif(sum(orders) OVER (PARTITION BY month), 0) AS order_share,
  100.0 * orders / leads AS conversion
FROM j
"""


def conversion_trend_sql(month: str = "2026-02-01") -> str:
    """Reference SQL for ``conversion_trend`` over one month."""
    lo = f"DATE '{month}'"
    hi = f"(DATE '{month}' + INTERVAL 1 MONTH)"
    leads = LEADS_BY_CHANNEL_SQL.replace("date_trunc('month', created)::DATE", "created::DATE")
    orders = ORDERS_BY_CHANNEL_SQL.replace("date_trunc('month', o.created)::DATE", "o.created::DATE")
    return f"""
WITH l AS (SELECT month AS d, leads FROM ({leads}) WHERE month >= {lo} AND month < {hi}),
o AS (SELECT month AS d, orders FROM ({orders}) WHERE month >= {lo} AND month < {hi}),
days AS (SELECT unnest(generate_series({lo}, ({hi} - INTERVAL 1 DAY)::DATE, INTERVAL 1 DAY))::DATE AS d),
x AS (SELECT days.d, coalesce(l.leads, 0) AS leads, coalesce(o.orders, 0) AS orders
      FROM days LEFT JOIN l ON days.d = l.d LEFT JOIN o ON days.d = o.d)
SELECT 'day' AS grain, d AS period, leads, orders, 100.0 * orders / nullif(leads, 0) AS conversion FROM x
UNION ALL
SELECT 'week', date_trunc('week', d)::DATE, sum(leads), sum(orders),
  100.0 * sum(orders) / nullif(sum(leads), 0) FROM x GROUP BY 2
"""

FARES_SQL = f"""
WITH c AS (SELECT date_trunc('month', created)::DATE AS month, count(*) AS orders,
    count(*) FILTER (WHERE surge IS NOT NULL AND surge <> 1.0) AS surge_orders,
    count(*) FILTER (WHERE surge > 1.0) AS surge_up, count(*) FILTER (WHERE surge < 1.0) AS surge_down,
    count(*) FILTER (WHERE trip_started IS NOT NULL) AS started_orders,
    count(*) FILTER (WHERE trip_started IS NOT NULL AND fare_delta <> 0) AS changed,
    count(*) FILTER (WHERE trip_started IS NOT NULL AND fare_delta > 0) AS up,
    count(*) FILTER (WHERE trip_started IS NOT NULL AND fare_delta < 0) AS down,
    median(fare_delta::DOUBLE) FILTER (WHERE trip_started IS NOT NULL AND fare_delta > 0) AS median_fare_up,
    median(fare_delta::DOUBLE) FILTER (WHERE trip_started IS NOT NULL AND fare_delta < 0) AS median_fare_down,
    count(*) FILTER (WHERE edits > 0 AND fare_delta <> 0) AS ewc
  FROM move_orders WHERE move_type = 'intra_city' AND (package IS NULL OR lower(package) NOT LIKE 'nano%')
  GROUP BY 1),
u AS ({ORDER_VALUE_SQL})
SELECT coalesce(c.month, u.month) AS month, c.orders, surge_orders, surge_up, surge_down, started_orders,
  100.0 * surge_orders / nullif(c.orders, 0) AS surge_pct,
  100.0 * changed / nullif(started_orders, 0) AS fare_change_pct,
  100.0 * up / nullif(started_orders, 0) AS fare_up_pct, 100.0 * down / nullif(started_orders, 0) AS fare_down_pct,
  median_fare_up, median_fare_down, 100.0 * ewc / nullif(c.orders, 0) AS edited_with_change_pct,
  u.aov AS updated_aov, u.coupon_pct AS updated_coupon_pct
FROM c FULL JOIN u ON c.month = u.month
"""

CANCEL_ATTRIBUTION_SQL = """
WITH o AS (SELECT *, date_trunc('month', slot)::DATE AS month, lower(trim(bucket)) AS b, lower(trim(status)) AS st,
             lower(trim(cancelled_by)) AS who, (package IS NULL OR lower(trim(package)) NOT LIKE 'nano%')
               AND coalesce(test_user, 0) <> 1 AS clean FROM move_orders WHERE move_type = 'intra_city'),
x AS (SELECT *, 'all' AS k FROM o UNION ALL SELECT *, b FROM o WHERE b IN ('spot', 'scheduled'))
SELECT month, k AS bucket, count(*) AS orders, count(*) FILTER (WHERE clean) AS clean_orders,
  100.0 * count(*) FILTER (WHERE deallocations >= 1) / count(*) AS deallocation_pct,
  100.0 * count(*) FILTER (WHERE vendor_accepted IS NULL OR vendor_accepted >= slot) / count(*) AS no_vendor_pct,
  100.0 * count(*) FILTER (WHERE clean AND st = 'completed') / nullif(clean_orders, 0) AS completion_pct,
  100.0 * count(*) FILTER (WHERE clean AND st = 'cancelled' AND allocated = 1 AND who = 'customer')
    / nullif(clean_orders, 0) AS customer_pct,
  100.0 * count(*) FILTER (WHERE clean AND st = 'cancelled' AND allocated = 1 AND who = 'vendor')
    / nullif(clean_orders, 0) AS vendor_pct,
  100.0 * count(*) FILTER (WHERE clean AND st = 'cancelled' AND allocated = 1 AND who IN ('ops', 'system'))
    / nullif(clean_orders, 0) AS platform_pct
FROM x GROUP BY 1, 2
"""
