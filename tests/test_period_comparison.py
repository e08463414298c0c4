import datetime as dt

from haulmetrics.plans import load_digest
from haulmetrics.sources import Sources
from tests.oracle import assert_matches


def test_period_comparison_matches_its_sql(spark, sf01):
    assert assert_matches(load_digest.run_period_comparison(spark, sf01), sf01, load_digest.period_comparison_sql(), ["metric"]) == 10


def test_history_starts_on_the_first_day_with_any_field(spark):
    # rows made up for this test: the first day has demand and no revenue
    rows = spark.createDataFrame([("2026-03-15", None, 4), ("2026-03-17", 2, 5)], "day string, orders bigint, placed bigint")
    fields = [f for f in load_digest.FIELDS if f not in ("orders", "placed")]
    history = rows.selectExpr("to_date(day) AS day", "orders", "placed", *[f"CAST(NULL AS double) AS {f}" for f in fields])
    days = load_digest.with_day_spine(history, "2026-03-18").orderBy("day").collect()
    assert [(r.day.day, r.orders, r.placed) for r in days] == [(15, None, 4), (16, None, None), (17, 2, 5), (18, None, None)]


def test_a_rerun_limits_the_order_scan_of_dated_feeds(spark, sf01):
    import datetime as dt

    plan = {feed: dt.date(2026, 3, 12) for feed in load_digest.FEEDS}
    feeds = load_digest.limited_feeds(Sources(spark, sf01), plan, "2026-03-18")
    for feed, column in (("revenue", "updated"), ("demand", "created")):
        text = feeds[feed]._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThanOrEqual({column},2026-03-11T18:30" in text


def test_the_order_of_days_does_not_show_in_sums(spark):
    first = dt.date(2026, 3, 1)
    # made-up amounts whose sum as doubles depends on their order
    days = [{"day": first + dt.timedelta(days=i), "net": amount, "est_revenue": amount, "completed": 1}
            for i, amount in enumerate([0.1, 0.2, 0.3, 1e9 + 0.07, 0.6, 0.7] * 3)]
    rows = [tuple(day.get(f) for f in load_digest.HISTORY_SCHEMA.names) for day in days]
    for compare in (load_digest.pooled_comparison, load_digest.period_comparison):
        one, other = (sorted(map(str, compare(spark.createDataFrame(given, load_digest.HISTORY_SCHEMA).coalesce(1)).collect()))
                      for given in (rows, rows[::-1]))
        assert one == other
