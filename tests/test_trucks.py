"""Heavy-truck metrics against independent DuckDB statements."""

import pytest

from haulmetrics.plans import trucks as tr
from haulmetrics.sources import Sources
from tests.oracle import assert_matches, duck

CASES = [
    ("distance_map", lambda s: tr.distance_map(s.truck_demand), tr.DISTANCE_MAP_SQL, ["demand_id"]),
    ("fulfilment", lambda s: tr.fulfilment(s.truck_demand), tr.FULFILMENT_SQL, ["month", "category", "band"]),
    ("unique_fulfilment", lambda s: tr.unique_fulfilment(s.truck_demand), tr.UNIQUE_FULFILMENT_SQL,
     ["month", "category", "band"]),
    ("scorecard", lambda s: tr.scorecard(s.truck_demand), tr.SCORECARD_SQL, ["month", "category"]),
    ("revenue", lambda s: tr.revenue(s.truck_demand), tr.REVENUE_SQL, ["month", "band"]),
    ("time_to_accept", lambda s: tr.time_to_accept(s.truck_demand), tr.TIME_TO_ACCEPT_SQL,
     ["month", "category"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,build,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_trucks_match_reference_sql(spark, request, folder, name, build, sql, keys):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(build(Sources(spark, data_dir)), data_dir, sql, keys) > 0


def test_approximate_acceptance_percentiles_are_near_ranked_values(spark, sf01):
    approx = tr.time_to_accept(Sources(spark, sf01).truck_demand, approx=True).collect()
    _, rows = duck(sf01, tr.TIME_TO_ACCEPT_SQL.replace(
        "SELECT month, category, count(*) AS orders, quantile_cont(secs, 0.5) AS p50,\n"
        "  quantile_cont(secs, 0.75) AS p75, quantile_cont(secs, 0.9) AS p90\nFROM d WHERE secs BETWEEN 0 AND 3600 GROUP BY 1, 2",
        "SELECT month, category, list_sort(list(secs)) FROM d WHERE secs BETWEEN 0 AND 3600 GROUP BY 1, 2"))
    values = {(m, c): v for m, c, v in rows}
    assert approx
    for r in approx:
        vals = values[(r.month, r.category)]
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            exact = q * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "approximate value must be an actual value"
            assert min(abs(i - exact) for i in ranks) <= max(1.0, 0.01 * n)


def test_metrics_pack_writes_outputs_and_is_stable(spark, sf01):
    demand = Sources(spark, sf01).truck_demand
    first = sorted(tr.metrics_pack(demand).collect())
    again = sorted(tr.metrics_pack(demand).collect())
    assert first == again
    assert first == sorted(tr.scorecard(demand).collect())
