"""Pooling and lane reports against independent statements of the same figures."""

import pytest

from haulmetrics.plans import pooling
from tests.oracle import assert_matches

CASES = {
    "batch_sizes": (pooling.run_batch_sizes, pooling.BATCH_SIZES_SQL, ["month", "size"]),
    "batch_economics": (pooling.run_batch_economics, pooling.BATCH_ECONOMICS_SQL, ["month", "size"]),
    "cancellation_timing": (pooling.run_cancellation_timing, pooling.CANCELLATION_TIMING_SQL,
                            ["month", "source", "delay_band", "slot_phase"]),
    "corridor_revenue": (pooling.run_corridor_revenue, pooling.corridor_revenue_sql(), ["city_a", "city_b"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_its_sql(spark, data_root, folder, name):
    run, sql, keys = CASES[name]
    assert assert_matches(run(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql, keys) > 0
