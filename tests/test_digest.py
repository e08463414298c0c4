"""House-moving digest: calendar, window families and their checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulmetrics.functions.calendar import full_weeks, report_windows
from haulmetrics.plans import digest as dg
from haulmetrics.plans import moving as mv
from haulmetrics.sources import Sources
from tests.oracle import assert_matches

D = dt.date


def test_windows_clip_same_days_to_short_months():
    w = {name: (a, b) for name, a, b in report_windows("2026-03-31")}
    assert w["mtd_last"] == (D(2026, 2, 1), D(2026, 2, 28))
    assert w["m1"] == (D(2026, 2, 1), D(2026, 2, 28))
    assert w["m2"] == (D(2026, 1, 1), D(2026, 1, 31))
    assert w["f6"] == (D(2025, 9, 1), D(2025, 9, 30))
    assert len(w) == 17


def test_windows_on_a_monday_and_leap_day():
    w = {name: (a, b) for name, a, b in report_windows("2024-02-29")}
    assert w["mtd_this"] == (D(2024, 2, 1), D(2024, 2, 29))
    assert w["m1"] == (D(2024, 1, 1), D(2024, 1, 29))
    m = {name: (a, b) for name, a, b in report_windows("2026-03-16")}
    assert m["wtd_this"] == (D(2026, 3, 16), D(2026, 3, 16))
    assert m["lastwk"] == (D(2026, 3, 9), D(2026, 3, 15))


def test_full_weeks_include_a_finished_sunday_week():
    assert full_weeks("2026-03-22", 2)[-1] == (D(2026, 3, 16), D(2026, 3, 22))
    assert full_weeks("2026-03-21", 2)[-1] == (D(2026, 3, 9), D(2026, 3, 15))


@pytest.fixture(scope="module")
def digest_rows(spark, sf01):
    s = Sources(spark, sf01)
    return dg.daily_digest(s.move_leads, s.move_orders, s.crew_actions).collect()


FAMILY = {
    "leads": lambda s: mv.conversion(s.move_leads, s.move_orders),
    "conversion": lambda s: mv.conversion(s.move_leads, s.move_orders),
    "orders": lambda s: mv.orders_by_channel(s.move_orders, s.move_leads),
    "allocation_pct": lambda s: mv.allocation_rates(s.move_orders),
    "completion_score": lambda s: mv.satisfaction(s.move_orders),
    "on_time_pct": lambda s: mv.on_time(s.move_orders, s.crew_actions),
    "p80_shifting_to_complete": lambda s: mv.stage_durations(s.move_orders),
    "pct_edited": lambda s: mv.order_edits(s.move_orders),
    "aov": lambda s: mv.order_value(s.move_orders),
}


def test_full_month_windows_equal_the_monthly_families(spark, sf01, digest_rows):
    s = Sources(spark, sf01)
    months = {name: a for name, a, b in report_windows(dg.REPORT_DATE) if name.startswith("f")}
    got = {(r.report_window, r.metric): r.value for r in digest_rows if r.segment == "all"}
    checked = 0
    for metric, build in FAMILY.items():
        monthly = {r.month: r[metric] for r in build(s).collect()}
        for name, first in months.items():
            want = monthly.get(first)
            have = got.get((name, metric))
            if want is None:
                assert have is None
            else:
                assert have == pytest.approx(float(want), rel=1e-9), (name, metric)
                checked += 1
    assert checked > 40


def test_digest_is_additive_and_reconciles(spark, sf01, odd):
    for folder in (sf01, odd):
        s = Sources(spark, folder)
        d = dg.daily_digest(s.move_leads, s.move_orders, s.crew_actions)
        assert dg.digest_additivity(d).count() == 0
        assert dg.report_reconcile(d, s.move_leads, s.move_orders, s.crew_actions).count() == 0


def test_additivity_flags_a_broken_digest(spark, sf01, digest_rows):
    d = spark.createDataFrame(digest_rows)
    broken = d.withColumn("value", F.when((F.col("segment") == "without") & (F.col("metric") == "orders"),
                                          F.col("value") + 1).otherwise(F.col("value")))
    assert dg.digest_additivity(broken).filter("kind = 'segments_sum'").count() == 17


def test_window_comparison_means_of_monthly_values(spark, digest_rows):
    cmp = {(r.segment, r.metric): r for r in dg.window_comparison(spark.createDataFrame(digest_rows)).collect()}
    vals = {(r.report_window, r.segment, r.metric): r.value for r in digest_rows}
    row = cmp[("all", "orders")]
    ms = [vals[(f"m{k}", "all", "orders")] for k in range(1, 7) if (f"m{k}", "all", "orders") in vals]
    assert row.base6 == pytest.approx(sum(ms) / len(ms))
    assert row.months_present == len(ms)
    assert row.mtd == vals[("mtd_this", "all", "orders")]


def test_heat_band_edges(spark):
    rows = [(x,) for x in (0.2, 0.19999, 0.0, -0.00001, -0.2, -0.19999, None)]
    df = spark.createDataFrame(rows, "d double")
    got = [r.b for r in df.select(dg.heat_band(F.col("d")).alias("b")).collect()]
    assert got == ["much_better", "better", "better", "worse", "much_worse", "worse", None]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["cohort_tickets", "escalations", "satisfaction_by_tier"])
def test_window_reports_match_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    s = Sources(spark, data_dir)
    cases = {
        "cohort_tickets": (dg.cohort_tickets(s.move_orders, s.move_tickets), dg.cohort_tickets_sql()),
        "escalations": (dg.escalations(s.move_tickets, s.move_orders), dg.escalations_sql()),
        "satisfaction_by_tier": (dg.satisfaction_by_tier(s.move_orders), dg.satisfaction_by_tier_sql()),
    }
    df, sql = cases[name]
    keys = [c for c in ("report_window", "segment", "tier") if c in df.columns]
    assert assert_matches(df, data_dir, sql, keys) > 0


def test_satisfaction_by_tier_overall_counts_every_tier(spark, sf01):
    s = Sources(spark, sf01)
    rows = dg.satisfaction_by_tier(s.move_orders).collect()
    by = {}
    for r in rows:
        by.setdefault((r.report_window, r.segment), {})[r.tier] = r.completed
    for tiers in by.values():
        assert tiers["Overall"] == sum(v for k, v in tiers.items() if k != "Overall")


def test_escalation_repeats_count_once(spark, sf01):
    s = Sources(spark, sf01)
    doubled = s.move_tickets.unionByName(s.move_tickets)
    a = sorted(dg.escalations(s.move_tickets, s.move_orders).collect())
    b = sorted(dg.escalations(doubled, s.move_orders).collect())
    assert a == b and any(r.escalations for r in a)


@pytest.mark.parametrize("name", ["digest", "comparison", "bands"])
def test_digest_queries_match_reference_sql(spark, sf01, name):
    s = Sources(spark, sf01)
    d = dg.daily_digest(s.move_leads, s.move_orders, s.crew_actions)
    cases = {
        "digest": (d, dg.daily_digest_sql(), ["report_window", "segment", "metric"]),
        "comparison": (dg.window_comparison(d), dg.window_comparison_sql(), ["segment", "metric"]),
        "bands": (dg.heat_bands(dg.window_comparison(d)), dg.heat_bands_sql(), ["segment", "metric"]),
    }
    df, sql, keys = cases[name]
    assert assert_matches(df, sf01, sql, keys) > 0


def test_first_order_funnel_matches_reference_sql(spark, sf01):
    s = Sources(spark, sf01)
    assert assert_matches(dg.first_order_funnel(s.move_leads, s.move_orders), sf01,
                          dg.FIRST_ORDER_FUNNEL_SQL, ["month"]) > 0


def test_weekly_network_leads_equal_the_weekly_family(spark, sf01):
    from haulmetrics.operators.periods import WEEK
    s = Sources(spark, sf01)
    trend = dg.city_weekly_trend(s.move_orders, s.move_leads, s.crew_actions, s.move_tickets)
    net = {r.week: r.value for r in trend.filter("region = 'All' AND metric = 'leads'").collect()}
    weekly = {r.week: r.leads for r in mv.leads_by_channel(s.move_leads, WEEK).collect()}
    assert len(net) == 13
    assert all(net[w] == weekly[w] for w in net)
    regions = trend.filter("region <> 'All' AND metric = 'leads'").groupBy("week").sum("value").collect()
    assert all(r[1] <= net[r.week] for r in regions)
