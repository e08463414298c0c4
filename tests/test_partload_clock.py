"""Slot-anchored allocation clock and dominant-route attribution on hand-built rows."""

import datetime as dt

import pytest

from haulmetrics.operators.relational import group_mode
from haulmetrics.plans import partload as pl

L = dt.timedelta(hours=5, minutes=30)


def utc(y, m, d, h, mi=0):
    return dt.datetime(y, m, d, h, mi) - L


ORDER_COLS = ("order_id bigint, created timestamp_ntz, state int, slot_start timestamp_ntz")
BATCH_COLS = "order_id bigint, batch_id bigint, status int, created timestamp_ntz, updated timestamp_ntz"


def test_three_branch_clock(spark):
    orders = spark.createDataFrame([
        (1, utc(2026, 3, 10, 10), 3, utc(2026, 3, 12, 10)),   # assigned the day before the slot: 0
        (2, utc(2026, 3, 12, 6), 3, utc(2026, 3, 12, 15)),    # assigned before 08:00 on the slot day: 0
        (3, utc(2026, 3, 12, 9), 3, utc(2026, 3, 12, 15)),    # same-day order: from creation, 30
        (4, utc(2026, 3, 10, 10), 3, utc(2026, 3, 12, 10)),   # advance order assigned 09:15: 75
        (5, utc(2026, 3, 10, 10), 4, utc(2026, 3, 12, 10)),   # cancelled: outside the base
    ], ORDER_COLS)
    batches = spark.createDataFrame([
        (1, 11, 3, utc(2026, 3, 11, 12), utc(2026, 3, 11, 12)),
        (2, 12, 3, utc(2026, 3, 12, 7), utc(2026, 3, 12, 7)),
        (3, 13, 3, utc(2026, 3, 12, 9, 30), utc(2026, 3, 12, 9, 30)),
        (4, 14, 3, utc(2026, 3, 12, 9, 15), utc(2026, 3, 12, 9, 15)),
        (5, 15, 3, utc(2026, 3, 12, 9, 15), utc(2026, 3, 12, 9, 15)),
    ], BATCH_COLS)
    r = pl.allocation_latency(orders, batches, "slot_anchored").collect()
    assert len(r) == 1 and r[0].orders == 4
    assert r[0].p50_first == pytest.approx(15.0) and r[0].p80_first == pytest.approx(48.0)
    raw = pl.allocation_latency(orders, batches).collect()[0]
    assert raw.orders == 5


def test_same_vehicle_keeps_the_first_assignment_time(spark):
    orders = spark.createDataFrame([(1, utc(2026, 3, 12, 9), 3, utc(2026, 3, 12, 15))], ORDER_COLS)
    rows = spark.createDataFrame([
        (1, 21, 3, utc(2026, 3, 12, 9, 10), utc(2026, 3, 12, 9, 10)),
        (1, 22, 3, utc(2026, 3, 12, 11), utc(2026, 3, 12, 11))], BATCH_COLS)
    same = spark.createDataFrame([(21, 7), (22, 7)], "batch_id bigint, vehicle_id bigint")
    other = spark.createDataFrame([(21, 7), (22, 8)], "batch_id bigint, vehicle_id bigint")
    assert pl.allocation_latency(orders, rows, "slot_anchored", same).first().p50_final == pytest.approx(10.0)
    assert pl.allocation_latency(orders, rows, "slot_anchored", other).first().p50_final == pytest.approx(120.0)


def test_group_mode_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "x"), (2, "w")], "k int, v string")
    assert {r.k: r.mode for r in group_mode(df, ["k"], "v").collect()} == {1: "b", 2: "w"}
