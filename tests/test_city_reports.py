"""City reports against plain recomputations in SQL."""

from haulmetrics.functions.calendar import report_windows
from haulmetrics.plans import digest
from haulmetrics.sources import Sources


def test_city_size_grid_keeps_every_city_and_matches_plain_counts(spark, sf01):
    rows = {(r.city, r["size"], r.metric): r for r in digest.run_city_size_grid(spark, sf01).collect()}
    orders = Sources(spark, sf01).move_orders
    orders.createOrReplaceTempView("grid_orders")
    spans = {w: (a, b) for w, a, b in report_windows(digest.REPORT_DATE)}
    base = " OR ".join(f"to_date(created) BETWEEN '{a}' AND '{b}'" for a, b in (spans[f"m{k}"] for k in range(1, 7)))
    now = "to_date(created) BETWEEN '{}' AND '{}'".format(*spans["mtd_this"])
    want = spark.sql(f"""
        SELECT coalesce(initcap(trim(city)), 'No city') AS city, count_if({now}) AS orders,
          100 * count_if({now} AND deallocations > 0) / count_if({now}) AS dealloc,
          100 * (count_if({now} AND done AND class = 'promoter') - count_if({now} AND done AND class = 'detractor'))
            / nullif(count_if({now} AND done AND class IS NOT NULL), 0) AS nps
        FROM (SELECT *, coalesce(lower(trim(status)) = 'completed', false) AS done, lower(trim(rating_class)) AS class
              FROM grid_orders WHERE move_type = 'intra_city' AND ({now} OR {base})) GROUP BY 1 HAVING orders > 0""").collect()
    assert len(want) > 6
    for r in want:
        cell = lambda metric: rows[r.city, "All", metric].mtd
        assert cell("orders") == r.orders and rows[r.city, "All", "aov"].mtd_orders == r.orders
        assert abs(cell("deallocation_pct") - r.dealloc) < 1e-9
        assert cell("nps") is r.nps or abs(cell("nps") - r.nps) < 1e-9


def test_grid_summary_counts_cells(spark):
    # cells made up for this test
    grid = spark.createDataFrame([
        ("A", "Villa", "aov", 50, 0.1), ("B", "Villa", "aov", 50, -0.1), ("C", "Villa", "aov", 5, 0.9),
        ("A", "All", "aov", 50, 0.1), ("A", "Villa", "cancel_pct", 50, 0.2)],
        "city string, size string, metric string, mtd_orders bigint, d double")
    got = {r.metric: (r.cells, r.thin_cells, r.worse, r.better) for r in digest.grid_summary(grid).collect()}
    assert got == {"aov": (3, 1, 1, 1), "cancel_pct": (1, 0, 1, 0)}


def test_reconciliation_finds_an_error_in_a_report_family(spark, sf01, monkeypatch):
    s = Sources(spark, sf01)
    right = digest.mv.on_time

    def wrong(orders, actions, *args, **kwargs):
        return right(orders, actions, *args, **kwargs, radius_km=0.2)

    monkeypatch.setattr(digest.mv, "on_time", wrong)
    rows = digest.report_reconcile(digest.daily_digest(s.move_leads, s.move_orders, s.crew_actions), s.move_leads, s.move_orders,
                                   s.crew_actions)
    assert {r.metric for r in rows.collect()} == {"on_time_pct"}
