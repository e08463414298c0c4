"""Monthly metric store: stacking, drift, locked upsert, tail, invariants and the job."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from haulmetrics.plans import store
from haulmetrics.sources import Sources

D = dt.date
SCHEMA = "month date, metric string, value double"


def rows(df):
    return sorted((r.month, r.metric, r.value) for r in df.collect())


def test_drift_flags_only_beyond_threshold(spark):
    old = spark.createDataFrame([
        (D(2026, 1, 1), "f.a", 100.0), (D(2026, 1, 1), "f.b", 100.0), (D(2026, 1, 1), "f.c", 0.0),
        (D(2026, 1, 1), "f.orders", 10.0), (D(2026, 1, 1), "f.d", None), (D(2026, 1, 1), "f.e", 0.0),
        (D(2026, 1, 1), "f.g", -40.0)], SCHEMA)
    new = spark.createDataFrame([
        (D(2026, 1, 1), "f.a", 102.5), (D(2026, 1, 1), "f.b", 102.6), (D(2026, 1, 1), "f.c", 1.0),
        (D(2026, 1, 1), "f.orders", 20.0), (D(2026, 1, 1), "f.d", 5.0), (D(2026, 1, 1), "f.e", 0.0),
        (D(2026, 1, 1), "f.g", -44.0), (D(2026, 2, 1), "f.a", 500.0)], SCHEMA)
    got = {r.metric: r for r in store.drift_check(new, old).collect()}
    assert set(got) == {"f.b", "f.c", "f.g"}
    assert math.isinf(got["f.c"].drift_pct)
    assert got["f.g"].drift_pct == pytest.approx(-10.0)
    assert got["f.b"].month == D(2026, 1, 1) and got["f.b"].threshold == 2.5


def test_drift_uses_the_only_month_when_there_is_one(spark):
    old = spark.createDataFrame([(D(2026, 1, 1), "f.a", 1.0)], SCHEMA)
    new = spark.createDataFrame([(D(2026, 1, 1), "f.a", 2.0)], SCHEMA)
    assert [r.metric for r in store.drift_check(new, old).collect()] == ["f.a"]


def test_locked_upsert_keeps_closed_months(spark):
    stored = spark.createDataFrame([(D(2025, 11, 1), "f.a", 1.0), (D(2025, 12, 1), "f.a", 2.0)], SCHEMA)
    new = spark.createDataFrame([(D(2025, 11, 1), "f.a", 9.0), (D(2025, 12, 1), "f.a", 9.0),
                                 (D(2026, 1, 1), "f.a", 3.0), (D(2026, 1, 1), "f.b", None)], SCHEMA)
    out = rows(store.locked_upsert(stored, new, D(2026, 1, 1)))
    assert out == [(D(2025, 11, 1), "f.a", 1.0), (D(2025, 12, 1), "f.a", 2.0),
                   (D(2026, 1, 1), "f.a", 3.0), (D(2026, 1, 1), "f.b", None)]
    reopened = rows(store.locked_upsert(stored, new, D(2025, 12, 1)))
    assert (D(2025, 12, 1), "f.a", 9.0) in reopened and (D(2025, 11, 1), "f.a", 1.0) in reopened


def test_history_tail_keeps_latest_months(spark):
    data = [(D(2025, m, 1), "f.a", float(m)) for m in range(1, 10)] + [(None, "f.a", 0.0)]
    tail = rows(store.history_tail(spark.createDataFrame(data, SCHEMA), 6))
    assert [r[0].month for r in tail] == [4, 5, 6, 7, 8, 9]
    short = rows(store.history_tail(spark.createDataFrame(data[:3], SCHEMA), 6))
    assert len(short) == 3


def test_invariants_catch_broken_values(spark):
    data = [(D(2026, 1, 1), "move_addons.pct_any", 101.0),
            (D(2026, 1, 1), "move_satisfaction.nps", -50.0),
            (D(2026, 1, 1), "move_stage_durations.p50_shifting_to_complete", 9.0),
            (D(2026, 1, 1), "move_stage_durations.p80_shifting_to_complete", 8.0),
            (D(2026, 1, 1), "move_conversion.mix_app", 50.0), (D(2026, 1, 1), "move_conversion.mix_web", 40.0),
            (D(2026, 1, 1), "move_conversion.mix_other", 5.0), (D(2026, 1, 1), "move_conversion.orders", 3.0)]
    got = sorted((r.rule, r.metric) for r in store.metric_invariants(spark.createDataFrame(data, SCHEMA)).collect())
    assert got == [("mix_sum", "move_conversion.mix_app"), ("p50_le_p80", "move_stage_durations.p50_shifting_to_complete"),
                   ("pct_range", "move_addons.pct_any")]


def test_store_grid_and_invariants_on_real_tables(spark, sf01):
    s = Sources(spark, sf01)
    st = store.monthly_metrics(s)
    assert store.metric_invariants(st).count() == 0
    n_months = st.select("month").distinct().count()
    n_metrics = st.select("metric").distinct().count()
    assert st.count() == n_months * n_metrics
    conv = {r.month: r.conversion for r in store.FAMILIES["move_conversion"](s).collect()}
    got = {r.month: r.value for r in st.filter("metric = 'move_conversion.conversion'").collect()}
    assert got == conv


def test_monthly_job_writes_once_and_reruns_cleanly(spark, sf01):
    base = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    path, log_path = os.path.join(base, "store"), os.path.join(base, "log")
    s = Sources(spark, sf01)
    first = rows(store.monthly_report_job(spark, s, path, log_path, run_at=dt.datetime(2026, 3, 1)))
    assert first == rows(store.monthly_metrics(s))
    second = rows(store.monthly_report_job(spark, s, path, log_path, run_at=dt.datetime(2026, 3, 2)))
    assert second == first
    audit = spark.read.parquet(log_path).orderBy("run_at").collect()
    assert [a.status for a in audit] == ["ok", "ok"]
    assert audit[0].rows_written == len(first) and audit[0].failed_families == []
    last_month = max(r[0] for r in first)
    assert audit[1].rows_written == len([r for r in first if r[0] == last_month])


def test_failing_family_is_logged_and_others_land(spark, sf01):
    base = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    fams = {"move_addons": store.FAMILIES["move_addons"],
            "broken": lambda t: t.move_orders.select(F.col("no_such_column").alias("x"))}
    st, failed = store.stage_families(spark, Sources(spark, sf01), base, families=fams)
    assert failed == ["broken"]
    assert st.filter(F.col("metric").startswith("move_addons.")).count() > 0


@pytest.mark.parametrize("name", ["store", "tail", "invariants"])
def test_store_matches_reference_sql(spark, sf01, name):
    from tests.oracle import assert_matches
    st = store.monthly_metrics(Sources(spark, sf01))
    cases = {"store": (st, store.monthly_store_sql()), "tail": (store.history_tail(st), store.history_tail_sql()),
             "invariants": (store.metric_invariants(st), store.metric_invariants_sql())}
    df, sql = cases[name]
    n = assert_matches(df, sf01, sql, ["month", "metric"] if name != "invariants" else ["month", "rule", "metric"])
    assert n > 0 or name == "invariants"
