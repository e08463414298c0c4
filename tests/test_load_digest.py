"""Part-load daily history, pooled comparison and checks."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from haulmetrics.plans import load_digest as ld
from haulmetrics.sources import Sources

D = dt.date


def _history(spark, rows):
    return spark.createDataFrame(rows, ld.HISTORY_SCHEMA)


def _row(day, **kw):
    doubles = {f.name for f in ld.HISTORY_SCHEMA.fields if f.dataType.typeName() == "double"}
    return tuple([day] + [None if kw.get(f) is None else (float(kw[f]) if f in doubles else kw[f])
                          for f in ld.FIELDS])


def test_merge_supplied_null_wins_and_missing_feed_keeps(spark):
    stored = _history(spark, [_row(D(2026, 3, 1), orders=5, net=1.0, placed=9),
                              _row(D(2026, 3, 2), orders=6, net=2.0, placed=8)])
    feed = spark.createDataFrame([(D(2026, 3, 2), 7, None, 3.0), (D(2026, 3, 3), 1, 1.5, None)],
                                 "day date, orders bigint, net double, gross double")
    out = {r.day: r for r in ld.history_merge(stored, {"revenue": feed}).collect()}
    assert out[D(2026, 3, 1)].orders == 5 and out[D(2026, 3, 1)].net == 1.0
    assert out[D(2026, 3, 2)].orders == 7 and out[D(2026, 3, 2)].net is None
    assert out[D(2026, 3, 2)].placed == 8
    assert out[D(2026, 3, 3)].net == 1.5 and out[D(2026, 3, 3)].placed is None


def test_refresh_plan_rereads_feeds_with_gaps_from_the_floor(spark):
    full = {f: 1 for f in ld.FIELDS}
    rows = [_row(D(2026, 3, k), **full) for k in range(1, 11)]
    gap = dict(full, returns=None)
    rows[2] = _row(D(2026, 3, 3), **gap)
    plan = ld.refresh_plan(_history(spark, rows), D(2026, 3, 18), None)
    assert plan["returns"] == D(2026, 3, 1)
    assert plan["revenue"] == D(2026, 3, 4)
    assert ld.refresh_plan(_history(spark, []), D(2026, 3, 18), None)["demand"] is None
    early = ld.refresh_plan(_history(spark, rows), D(2026, 3, 5), None)
    assert early["revenue"] == D(2026, 3, 1)


def test_job_equals_full_recompute_and_reruns_cleanly(spark, sf01):
    s = Sources(spark, sf01)
    path = os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "history")
    first = sorted(ld.daily_history_job(spark, s, path, "2026-03-10").collect())
    full10 = sorted(ld.full_history(s, "2026-03-10").collect())
    assert first == full10
    second = sorted(ld.daily_history_job(spark, s, path, "2026-03-18").collect())
    assert second == sorted(ld.full_history(s, "2026-03-18").collect())
    again = sorted(ld.daily_history_job(spark, s, path, "2026-03-18").collect())
    assert again == second


def test_job_refuses_a_report_day_after_the_data(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "history")
    with pytest.raises(ld.StaleDataError):
        ld.daily_history_job(spark, Sources(spark, sf01), path, "2026-06-01")


def test_completeness_lists_missing_fields(spark):
    full = {f: 1 for f in ld.FIELDS}
    rows = [_row(D(2026, 3, 18) - dt.timedelta(days=k), **full) for k in range(30)]
    rows[0] = _row(D(2026, 3, 18), **dict(full, trips=None, gross=None))
    del rows[5]
    got = sorted((r.day, r.field) for r in ld.completeness_check(_history(spark, rows), "2026-03-18").collect())
    assert (D(2026, 3, 18), "trips") in got
    assert all(f != "gross" for _, f in got)
    assert len([g for g in got if g[0] == D(2026, 3, 13)]) == len(ld.REQUIRED)
    assert len(got) == 1 + len(ld.REQUIRED)


def test_freshness(spark, sf01):
    s = Sources(spark, sf01)
    assert ld.freshness_check(s.load_orders, "2026-03-18").first().fresh
    assert not ld.freshness_check(s.load_orders, "2026-05-01").first().fresh


POOLED_SQL = """
WITH h AS (SELECT *, {complete} AS ok FROM history),
w AS (SELECT * FROM (VALUES {windows}) t(w, a, b, c)),
x AS (SELECT w.w, w.c, h.* FROM w JOIN h ON h.day BETWEEN w.a AND w.b WHERE NOT w.c OR h.ok),
s AS (SELECT w, any_value(c) AS c, count(*) AS n, sum(orders) AS orders, sum(net) AS net,
        sum(coalesce(gross, net)) AS gross, sum(unique_demand) AS udem,
        sum(completed) AS comp, sum(placed) AS placed, sum(unique_fulfilled) AS uf,
        sum(est_revenue) AS est, sum(weight_kg) AS wkg, sum(capacity_kg) AS cap,
        sum(trip_orders) AS tor, sum(trips) AS trips, sum(returns) AS ret, sum(batches) AS bat
      FROM x GROUP BY w),
v AS (SELECT w, 'orders' AS metric, CASE WHEN c THEN orders / n ELSE orders END AS v FROM s
  UNION ALL SELECT w, 'netrev', CASE WHEN c THEN net / n ELSE net END FROM s
  UNION ALL SELECT w, 'grossrev', CASE WHEN c THEN gross / n ELSE gross END FROM s
  UNION ALL SELECT w, 'udem', CASE WHEN c THEN udem / n ELSE udem END FROM s
  UNION ALL SELECT w, 'ff', 100.0 * comp / nullif(placed, 0) FROM s
  UNION ALL SELECT w, 'uff', 100.0 * uf / nullif(udem, 0) FROM s
  UNION ALL SELECT w, 'aov', est / nullif(comp, 0) FROM s
  UNION ALL SELECT w, 'util', 100.0 * wkg / nullif(cap, 0) FROM s
  UNION ALL SELECT w, 'opt', tor / nullif(trips, 0) FROM s
  UNION ALL SELECT w, 'ret', 100.0 * ret / nullif(bat, 0) FROM s),
p AS (SELECT metric, max(v) FILTER (WHERE w = 'day') AS day, max(v) FILTER (WHERE w = 'day_lw') AS day_lw,
        max(v) FILTER (WHERE w = 'day_avg3') AS day_avg3, max(v) FILTER (WHERE w = 'day_avg6') AS day_avg6,
        max(v) FILTER (WHERE w = 'mtd') AS mtd, max(v) FILTER (WHERE w = 'mtd_lm') AS mtd_lm FROM v GROUP BY 1)
SELECT *, CASE WHEN metric IN ('ff', 'uff', 'util', 'ret') THEN day - day_lw
          ELSE 100.0 * (day - day_lw) / nullif(day_lw, 0) END AS delta_day,
  CASE WHEN metric IN ('ff', 'uff', 'util', 'ret') THEN mtd - mtd_lm
       ELSE 100.0 * (mtd - mtd_lm) / nullif(mtd_lm, 0) END AS delta_mtd
FROM p
"""


def test_pooled_comparison_matches_sql(spark, sf01):
    hist = ld.full_history(Sources(spark, sf01))
    path = os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "h")
    hist.write.parquet(path)
    got = {r.metric: r for r in ld.pooled_comparison(spark.read.parquet(path)).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW history AS SELECT * FROM read_parquet('{path}/*.parquet')")
    windows = ", ".join(f"('{n}', DATE '{a}', DATE '{b}', {str(c).lower()})"
                        for n, a, b, c in ld.comparison_windows(ld.REPORT_DAY))
    complete = " AND ".join(f"{f} IS NOT NULL" for f in ld.REQUIRED)
    rel = con.sql(POOLED_SQL.format(windows=windows, complete=complete))
    cols = rel.columns
    want = {r[0]: dict(zip(cols, r)) for r in rel.fetchall()}
    assert set(got) == set(want) == set(ld.METRICS)
    for m, r in got.items():
        for c in cols[1:]:
            a, b = r[c], want[m][c]
            assert (a is None) == (b is None), (m, c)
            if a is not None:
                assert a == pytest.approx(float(b), rel=1e-9), (m, c)


def test_change_band_edges(spark):
    cmp = spark.createDataFrame(
        [("ff", 1.0, -1.5), ("orders", 2.0, 2.0001), ("uff", None, 1.0001)],
        "metric string, delta_day double, delta_mtd double")
    got = {(r.metric, r.comparison): r.band for r in ld.change_bands(cmp).collect()}
    assert got == {("ff", "day"): "neutral", ("ff", "mtd"): "critical",
                   ("orders", "day"): "neutral", ("orders", "mtd"): "good",
                   ("uff", "day"): None, ("uff", "mtd"): "good"}


@pytest.mark.parametrize("name", ["history", "pooled", "bands", "completeness", "freshness"])
def test_history_queries_match_reference_sql(spark, sf01, name):
    from tests.oracle import assert_matches
    s = Sources(spark, sf01)
    hist = ld.full_history(s)
    cases = {
        "history": (hist, ld.daily_history_sql(), ["day"]),
        "pooled": (ld.pooled_comparison(hist), ld.pooled_comparison_sql(), ["metric"]),
        "bands": (ld.change_bands(ld.pooled_comparison(hist)), ld.change_bands_sql(), ["metric", "comparison"]),
        "completeness": (ld.completeness_check(hist), ld.completeness_sql(), ["day", "field"]),
        "freshness": (ld.freshness_check(s.load_orders), ld.freshness_sql(), ["report_day"]),
    }
    df, sql, keys = cases[name]
    n = assert_matches(df, sf01, sql, keys)
    assert n > 0 or name == "completeness"
