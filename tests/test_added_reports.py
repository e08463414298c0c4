"""Pricing, series, supply, cancellation, driver, wallet and suggestion reports over whole tables."""

import pytest
from pyspark.sql import functions as F

from haulmetrics.plans import (agreement, digest, moving, partload
                               )
from haulmetrics.sources import Sources


def test_log_reports_cover_every_month(spark, sf01):
    for run in (moving.run_wallet, moving.run_edits_from_events, partload.run_sla_compliance):
        rows = run(spark, sf01).collect()
        assert len({r.month for r in rows}) == len(rows) >= 12
        assert all(0 <= r[c] <= 100 for r in rows for c in r.asDict() if c.endswith("_pct") and r[c] is not None)
    for r in partload.run_batch_match(spark, sf01).collect():
        assert sum(r[c] for c in partload.MATCH_CLASSES) == r.completed


def test_a_month_alone_agrees_with_the_series(spark, sf01):
    rows = agreement.run_period_agreement(spark, sf01).collect()
    assert len(rows) > 80 and [r for r in rows if not r.agrees] == []
    assert sum(r.alone is not None for r in rows) > 0.9 * len(rows)


def test_a_lead_in_two_cities_is_found(spark, sf01):
    s = Sources(spark, sf01)
    twice = s.move_leads.unionByName(s.move_leads.filter("region_id = 1").withColumn("region_id", F.lit(2).cast("int")))
    found = agreement.city_network_check(twice.withColumn("region_id", F.col("region_id").cast("int")), s.move_orders)
    assert found.count() == 39 and found.filter("exceeds").count() > 0
