"""Wallet, driver, milestone and suggestion reports on small rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulmetrics.plans import moving as mv
from haulmetrics.plans import partload as pl
from haulmetrics.plans import trucks as tr
from haulmetrics.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def test_wallet_population_and_rates(spark):
    withdrawals = spark.createDataFrame([
        (1, 10, T(2026, 1, 5), 100.0, "Success"), (2, 10, T(2026, 1, 6), 300.0, "Failure"),
        (2, 10, T(2026, 1, 6), 300.0, "Failure"),           # repeated row
        (3, 11, T(2026, 1, 7), 200.0, "Success"),
        (4, 12, T(2026, 1, 7), 900.0, "Failure"),           # owner serves labour-only work: out
        (5, 13, T(2026, 1, 7), 900.0, "Failure"),           # owner of an unknown vendor: out
    ], "id bigint, owner_id bigint, created timestamp_ntz, amount double, status string")
    recharges = spark.createDataFrame([
        (1, 10, T(2026, 1, 5), 50.0, 2, "VendorWalletRecharge"), (2, 11, T(2026, 1, 9), 70.0, 1,
                                                                  "VendorWalletRecharge"),
        (3, 11, T(2026, 1, 9), 70.0, 2, "Other")], "id bigint, owner_id bigint, created timestamp_ntz, "
                                                    "amount double, status int, flow string")
    owners = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, 99)], "owner_id bigint, vendor_id bigint")
    vendors = spark.createDataFrame([(1,), (2,), (3,)], "vendor_id bigint")
    configs = spark.createDataFrame([(10, ["Shifting", None], [1, None]), (11, None, None),
                                     (12, ["Labour"], [])], "owner_id bigint, service_types array<string>, "
                                                            "excluded_package_ids array<int>")
    r = mv.wallet(withdrawals, recharges, owners, vendors, configs).collect()
    assert len(r) == 1
    r = r[0]
    assert r.withdrawal_failure_pct == pytest.approx(100 / 3)
    assert r.withdrawals_per_vendor == 1.5 and r.p50_withdrawal_amount == 200.0
    assert r.recharge_failure_pct == 50.0 and r.recharges_per_vendor == 1.0 and r.p50_recharge_amount == 60.0


def test_edits_from_events(spark):
    names = [f.name for f in SCHEMAS["move_orders"].fields]

    def order(i, status="completed", package="2 BHK"):
        row = dict.fromkeys(names)
        row.update(order_id=i, status=status, package=package, created=T(2026, 2, 1), slot=T(2026, 2, 3),
                   updated=T(2026, 2, 3), order_ref=f"MV{i}", request_id=i, region_id=1)
        return tuple(row[n] for n in names)

    orders = spark.createDataFrame([order(1), order(2), order(3), order(4, package="Nano x"),
                                    order(5, status="cancelled")], SCHEMAS["move_orders"])
    mods = spark.createDataFrame([
        (1, "Locations", "customer", "before_shifting"), (1, "Items", "ops_panel", "after_shifting_started"),
        (1, "Items", "customer", "before_shifting"), (2, "ShiftingTime", "customer_app_webview", "x"),
        (2, "Payment", "ops_panel", "x"), (4, "Items", "ops_panel", "x")],
        "order_id bigint, category string, source string, phase string")
    r = mv.edits_from_events(orders, mods).first()
    assert r.orders == 3 and r.edits == 4
    assert r.pct_edited == pytest.approx(200 / 3) and r.pct_support == pytest.approx(100 / 3)
    assert r.pct_items == pytest.approx(100 / 3) and r.pct_late_edits == 25.0


def test_active_partners_test_each_region_day(spark):
    days = spark.createDataFrame([
        (1, 1, "9ft", D(2026, 1, 5), 0.5),                                   # exactly half an hour: no
        (2, 1, "9ft", D(2026, 1, 5), 0.3), (2, 2, "9ft", D(2026, 1, 5), 0.3),  # split over regions: no
        (3, 1, "14ft", D(2026, 1, 5), 0.3), (3, 1, "14ft", D(2026, 1, 5), 0.3),  # same region: yes
        (4, 7, "9ft", D(2026, 1, 5), 5.0),                                   # lower-tier region: no
        (5, 1, "32ft SXL", D(2026, 1, 5), 5.0),                              # heavy size: no
        (6, 3, "19ft", D(2026, 2, 1), 1.0)],
        "driver_id bigint, region_id bigint, size string, day date, login_hours double")
    got = {r.month: r.active_partners for r in tr.active_partners(days).collect()}
    assert got == {D(2026, 1, 1): 1, D(2026, 2, 1): 1}


def _load_orders(spark, rows):
    names = [f.name for f in SCHEMAS["load_orders"].fields]
    out = []
    for r in rows:
        row = dict.fromkeys(names)
        row.update(external_id=f"x{r['order_id']}", created=T(2026, 1, 4, 4), updated=T(2026, 1, 5, 4),
                   slot_end=T(2026, 1, 5, 6), state=3, route_id=1)
        row.update(r)
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, SCHEMAS["load_orders"])


def test_sla_compliance(spark):
    orders = _load_orders(spark, [{"order_id": i} for i in range(1, 5)] + [{"order_id": 5, "state": 4}])
    slot_end = T(2026, 1, 5, 6)
    m = spark.createDataFrame([
        (1, slot_end, T(2026, 1, 5, 10), T(2026, 1, 5, 11)),                      # both on time
        (2, slot_end + dt.timedelta(minutes=30), T(2026, 1, 5, 12), T(2026, 1, 5, 11)),  # buffer only, late drop
        (3, slot_end + dt.timedelta(minutes=61), T(2026, 1, 5, 10), T(2026, 1, 5, 11)),  # late pickup
        (4, slot_end, None, T(2026, 1, 5, 11)),                                   # no drop time: out
        (5, slot_end, T(2026, 1, 5, 10), T(2026, 1, 5, 11))],                     # cancelled: out
        "order_id bigint, reached_pickup_at timestamp_ntz, reached_drop_at timestamp_ntz, "
        "estimated_delivery_at timestamp_ntz")
    r = pl.sla_compliance(orders, m).first()
    assert r.orders == 3
    assert r.pickup_pct == pytest.approx(200 / 3) and r.pickup_pct_no_buffer == pytest.approx(100 / 3)
    assert r.drop_pct == pytest.approx(200 / 3) and r.both_pct == pytest.approx(100 / 3)


BATCH_COLS = "order_id bigint, batch_id bigint, status int, created timestamp_ntz, updated timestamp_ntz"


def test_batching_and_match_classes(spark):
    orders = _load_orders(spark, [{"order_id": i} for i in range(1, 8)]
                          + [{"order_id": 8, "state": 4}, {"order_id": 9, "route_id": 2}])
    t = T(2026, 1, 5)
    batches = spark.createDataFrame([
        (1, 100, 3, t, t), (2, 100, 3, t, t),        # full match of a suggestion
        (3, 101, 3, t, t), (4, 101, 3, t, t), (8, 101, 3, t, t),  # partial: shares 3 and 4
        (5, 102, 3, t, t),                           # alone in its batch, suggestion elsewhere: no match
        (6, 103, 3, t, t),                           # batched, no suggestion
    ], BATCH_COLS)
    suggestions = spark.createDataFrame([
        (1, 1, "1,2"), (2, 1, "2, 1"), (3, 1, "3,4,7"), (4, 2, "3,4"), (5, 1, "6,7"), (7, 1, "5,7")],
        "order_id bigint, rank int, order_ids string").withColumn("order_ids", F.split("order_ids", ", ?").cast("array<bigint>"))
    r = pl.batch_match(orders, batches, suggestions).first()
    assert (r.completed, r.full_match, r.partial_match, r.no_match, r.no_suggestion, r.no_batch) == (8, 2, 2, 1, 1, 2)
    combos = spark.createDataFrame([(1, "1,2", t), (2, "3,4,7", t), (3, "5,9", t)],
                                   "combo_id bigint, order_ids string, inserted timestamp_ntz") \
        .withColumn("order_ids", F.split("order_ids", ",").cast("array<bigint>"))
    b = pl.batching_opportunity(orders, batches, combos).first()
    assert b.completed == 8 and b.actual_clubbed == 4 and b.opportunity == 7
    assert b.engine_clubbable == 7 and b.clubbed == 4 and b.gap == 3
