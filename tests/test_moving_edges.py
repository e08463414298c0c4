"""House-moving rules on small hand-built rows: boundaries, ties and NULLs."""

import datetime as dt
import math

from haulmetrics.plans import moving as mv
from haulmetrics.sources.schemas import SCHEMAS

SLOT = dt.datetime(2026, 2, 10, 9, 0, 0)
DONE = dt.datetime(2026, 2, 10, 15, 0, 0)
KM_PER_DEG_LAT = 2 * math.pi * 6371.0 / 360


def _orders(spark, rows):
    names = [f.name for f in SCHEMAS["move_orders"].fields]
    full = []
    for r in rows:
        base = dict.fromkeys(names)
        base.update(dict(status="completed", move_type="intra_city", package="2 BHK", slot=SLOT, completed=DONE,
                         created=SLOT - dt.timedelta(days=2), updated=DONE, order_ref="MV1", request_id=1,
                         region_id=1, pickup_lat=12.0, pickup_lon=77.0))
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, SCHEMAS["move_orders"])


def _actions(spark, rows):
    return spark.createDataFrame([(k, o, a, t, la, lo, t) for k, (o, a, t, la, lo) in enumerate(rows)],
                                 SCHEMAS["crew_actions"])


def test_on_time_boundaries(spark):
    near = 12.0 + 1.99 / KM_PER_DEG_LAT
    far = 12.0 + 2.01 / KM_PER_DEG_LAT
    orders = _orders(spark, [
        {"order_id": 1},                                  # start 29:59 late, 1.99 km: on time
        {"order_id": 2},                                  # exactly 30 min: delayed
        {"order_id": 3},                                  # 2.01 km away: delayed
        {"order_id": 4},                                  # no start action: unset
        {"order_id": 5, "pickup_lat": None},              # no pickup point: delayed
        {"order_id": 6},                                  # two tied latest actions, one near: on time and delayed
        {"order_id": 7},                                  # exactly 60 min: late_60
        {"order_id": 8, "package": "Nano helpers"},       # labour-only: not scored
        {"order_id": 9},                                  # an earlier on-time action does not count
    ])
    m = dt.timedelta(minutes=1)
    actions = _actions(spark, [
        (1, "start_trip", SLOT + 29 * m + dt.timedelta(seconds=59), near, 77.0),
        (2, "START_TRIP ", SLOT + 30 * m, 12.0, 77.0),
        (3, "start_trip", SLOT, far, 77.0),
        (5, "start_trip", SLOT, 12.0, 77.0),
        (6, "start_trip", SLOT + 5 * m, 12.0, 77.0), (6, "start_trip", SLOT + 5 * m, far, 77.0),
        (7, "start_trip", SLOT + 60 * m, 12.0, 77.0),
        (8, "start_trip", SLOT, 12.0, 77.0),
        (9, "start_trip", SLOT, 12.0, 77.0), (9, "start_trip", SLOT + 45 * m, 12.0, 77.0),
        (1, "reached_pickup", SLOT + 90 * m, 12.0, 77.0),
    ])
    r = mv.on_time(orders, actions).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.completed, r.on_time, r.unset, r.delayed, r.late_60) == (8, 2, 1, 6, 1)
    assert r.on_time_pct == 25.0 and r.late_60_fraction == 1 / 8


def test_stage_durations_count_minute_boundaries_and_skip_missing_ends(spark):
    t = dt.datetime(2026, 2, 10, 10, 0, 59)
    orders = _orders(spark, [
        {"order_id": 1, "vendor_accepted": t, "supervisor_accepted": t + dt.timedelta(seconds=1)},
        {"order_id": 2, "vendor_accepted": t, "supervisor_accepted": None},
        {"order_id": 3, "vendor_accepted": t, "supervisor_accepted": t - dt.timedelta(minutes=3)},
    ])
    r = mv.stage_durations(orders).first()
    # durations 1 and -3: P80 at position 0.8 between them
    assert abs(r.p80_accept_to_supervisor - (-3 + 0.8 * 4)) < 1e-9
    assert r.p50_shifting_to_complete is None


def test_satisfaction_without_ratings_gives_zero_nps(spark):
    orders = _orders(spark, [{"order_id": 1, "vendor_id": 5}, {"order_id": 2, "vendor_id": None,
                                                                "status": " Cancelled "}])
    r = mv.satisfaction(orders).first()
    assert r.nps == 0.0 and r.completion_score == 100.0 and r.detractor_pct == 0.0


def test_null_package_rules_differ_by_family(spark):
    orders = _orders(spark, [{"order_id": 1, "package": None, "vendor_id": 3, "user_flag": "normal",
                              "customer_id": 9}])
    leads = spark.createDataFrame([], SCHEMAS["move_leads"])
    assert mv.weekend_share(orders).count() == 0
    assert mv.orders_by_channel(orders, leads).first().orders_mobile == 1
    assert mv.order_value(orders).first().orders == 1
