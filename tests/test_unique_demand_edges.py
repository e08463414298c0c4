"""Rebooking chains on small hand-built orders (made up for the test)."""

import datetime as dt

from haulmetrics.plans import partload as pl
from haulmetrics.sources.schemas import SCHEMAS

L = dt.timedelta(hours=5, minutes=30)
KM_LAT = 1 / 111.19492664455873  # degrees of latitude per km on the 6371 km sphere


def _orders(spark, rows):
    names = [f.name for f in SCHEMAS["load_orders"].fields]
    out = []
    for k, r in enumerate(rows):
        row = dict.fromkeys(names)
        row.update(order_id=k + 1, external_id=f"e{k + 1:03d}", customer_id=7, route_id=1, state=4,
                   updated=r["created"], pickup_lat=12.0, pickup_lon=77.0, drop_lat=13.0, drop_lon=77.5)
        row.update(r)
        if row["state"] == 4 and "cancelled_at" not in r:
            row["cancelled_at"] = row["created"] + dt.timedelta(minutes=5)
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, SCHEMAS["load_orders"])


def _local(y, m, d, h, mi=0, s=0):
    return dt.datetime(y, m, d, h, mi, s) - L


def test_chain_rules(spark):
    customers = spark.createDataFrame([(7, 1, False, dt.datetime(2025, 1, 1), None)], SCHEMAS["load_customers"])
    day1 = (2026, 3, 1)
    orders = _orders(spark, [
        # quick cancels are dropped before chaining: at 60 s (dropped), without a time (dropped)
        {"created": _local(*day1, 9), "cancelled_at": _local(*day1, 9, 1)},
        {"created": _local(*day1, 9, 30), "cancelled_at": None},
        # a cancel at 61 s stays and starts a chain ...
        {"created": _local(*day1, 10), "cancelled_at": _local(*day1, 10, 1, 1)},
        # ... extended the next local day (after midnight) and completed on the third order
        {"created": _local(2026, 3, 2, 0, 10)},
        {"created": _local(2026, 3, 2, 8), "state": 3},
        # after a completed order a new chain starts even at the same points
        {"created": _local(2026, 3, 2, 9)},
        # 150 m away at pickup: a new chain
        {"created": _local(2026, 3, 2, 10), "pickup_lat": 12.0 + 0.15 * KM_LAT},
        # 90 m away, previous not completed: same chain
        {"created": _local(2026, 3, 2, 11), "pickup_lat": 12.0 + 0.24 * KM_LAT},
        # NULL state predecessor never links: a new chain two orders on
        {"created": _local(2026, 3, 5, 9), "state": None},
        {"created": _local(2026, 3, 5, 9, 30)},
        # two days later than its predecessor: a new chain
        {"created": _local(2026, 3, 7, 9)},
    ])
    chains = sorted((r.day, r.fulfilled) for r in pl.unique_demand_chains(orders, customers).collect())
    assert chains == [(dt.date(2026, 3, 1), True), (dt.date(2026, 3, 2), False), (dt.date(2026, 3, 2), False),
                      (dt.date(2026, 3, 5), False), (dt.date(2026, 3, 5), False), (dt.date(2026, 3, 7), False)]
    daily = {r.day: (r.unique_demand, r.unique_fulfilled) for r in pl.unique_demand(orders, customers).collect()}
    assert daily[dt.date(2026, 3, 1)] == (1, 1) and daily[dt.date(2026, 3, 2)] == (2, 0)
