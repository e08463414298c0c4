"""House-moving families against independent DuckDB statements, on two data folders."""

import pytest

from haulmetrics.plans import moving as mv
from haulmetrics.sources import Sources
from tests.oracle import assert_matches

CASES = [
    ("leads_by_channel", lambda s: mv.leads_by_channel(s.move_leads), mv.LEADS_BY_CHANNEL_SQL, ["month"]),
    ("orders_by_channel", lambda s: mv.orders_by_channel(s.move_orders, s.move_leads),
     mv.ORDERS_BY_CHANNEL_SQL, ["month"]),
    ("conversion", lambda s: mv.conversion(s.move_leads, s.move_orders), mv.CONVERSION_SQL, ["month"]),
    ("callback_rate", lambda s: mv.callback_rate(s.move_leads), mv.CALLBACK_RATE_SQL, ["month"]),
    ("weekend_share", lambda s: mv.weekend_share(s.move_orders), mv.WEEKEND_SHARE_SQL, ["month"]),
    ("late_cancel", lambda s: mv.late_cancel(s.move_orders), mv.LATE_CANCEL_SQL, ["month"]),
    ("addons", lambda s: mv.addons(s.move_orders), mv.ADDONS_SQL, ["month"]),
    ("satisfaction", lambda s: mv.satisfaction(s.move_orders), mv.SATISFACTION_SQL, ["month"]),
    ("stage_durations", lambda s: mv.stage_durations(s.move_orders), mv.STAGE_DURATIONS_SQL, ["month"]),
    ("order_edits", lambda s: mv.order_edits(s.move_orders), mv.ORDER_EDITS_SQL, ["month"]),
    ("on_time", lambda s: mv.on_time(s.move_orders, s.crew_actions), mv.ON_TIME_SQL, ["month"]),
    ("allocation_rates", lambda s: mv.allocation_rates(s.move_orders), mv.ALLOCATION_RATES_SQL, ["month"]),
    ("allocation_timing", lambda s: mv.allocation_timing(s.move_orders), mv.ALLOCATION_TIMING_SQL, ["month"]),
    ("vendor_earnings", lambda s: mv.vendor_earnings(s.move_orders), mv.VENDOR_EARNINGS_SQL, ["month"]),
    ("order_value", lambda s: mv.order_value(s.move_orders), mv.ORDER_VALUE_SQL, ["month"]),
    ("tickets_per_order", lambda s: mv.tickets_per_order(s.move_orders, s.move_tickets),
     mv.TICKETS_PER_ORDER_SQL, ["month"]),
    ("vendor_issues", lambda s: mv.vendor_issues(s.move_orders, s.move_tickets),
     mv.VENDOR_ISSUES_SQL, ["month", "metric"]),
    ("revenue_by_tier", lambda s: mv.revenue_by_tier(s.move_orders), mv.REVENUE_BY_TIER_SQL, ["month", "tier"]),
    ("channel_monthly", lambda s: mv.channel_monthly(s.move_leads, s.move_orders),
     mv.CHANNEL_MONTHLY_SQL, ["month", "channel"]),
    ("fares", lambda s: mv.fares(s.move_orders), mv.FARES_SQL, ["month"]),
    ("conversion_trend", lambda s: mv.conversion_trend(s.move_leads, s.move_orders, "2026-02-01"),
     mv.conversion_trend_sql("2026-02-01"), ["grain", "period"]),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,build,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_family_matches_reference_sql(spark, request, folder, name, build, sql, keys):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(build(Sources(spark, data_dir)), data_dir, sql, keys)
    assert n > 0


def test_stage_duration_estimates_stay_within_rank_bound(spark, sf01):
    from tests.oracle import duck
    sql = mv.STAGE_DURATIONS_SQL.replace("quantile_cont(", "list_sort(list(").replace(", 0.8)", "))") \
        .replace(", 0.5)", "))")
    cols, rows = duck(sf01, sql)
    lists = {r[0]: dict(zip(cols, r)) for r in rows}
    exact = {r["month"]: r for r in mv.stage_durations(Sources(spark, sf01).move_orders).collect()}
    approx = mv.stage_durations(Sources(spark, sf01).move_orders, approx=True).collect()
    assert len(approx) == len(exact)
    checked = 0
    for r in approx:
        for c, got in r.asDict().items():
            if c == "month":
                continue
            assert (got is None) == (exact[r["month"]][c] is None)
            if got is None:
                continue
            vals = [v for v in lists[r["month"]][c] if v is not None]
            q = 0.5 if c.startswith("p50") else 0.8
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "an estimate must be an actual duration"
            assert min(abs(i - q * (len(vals) - 1)) for i in ranks) <= max(1.0, 0.01 * len(vals))
            checked += 1
    assert checked > 50


def test_channels_add_up(spark, sf01):
    s = Sources(spark, sf01)
    for r in mv.leads_by_channel(s.move_leads).collect():
        assert r.leads == r.leads_app + r.leads_desktop + r.leads_mobile + r.leads_other
    for r in mv.orders_by_channel(s.move_orders, s.move_leads).collect():
        assert r.orders == r.orders_app + r.orders_desktop + r.orders_mobile + r.orders_other


def test_trend_rows_sum_to_month(spark, sf01):
    s = Sources(spark, sf01)
    rows = mv.conversion_trend(s.move_leads, s.move_orders, "2026-02-01").collect()
    days = [r for r in rows if r.grain == "day"]
    weeks = [r for r in rows if r.grain == "week"]
    assert len(days) == 28
    assert sum(r.leads for r in days) == sum(r.leads for r in weeks)
    assert sum(r.orders for r in days) == sum(r.orders for r in weeks)
