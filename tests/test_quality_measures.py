"""Source validation and declarative metric evaluation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from haulmetrics.plans import measures as me
from haulmetrics.plans import quality as qa
from haulmetrics.sources import Sources
from tests.oracle import assert_matches


def test_shipped_tables_have_no_findings(spark, sf01):
    assert qa.source_schema_check(spark, sf01).count() == 0


def test_renamed_retyped_and_null_columns_are_reported(spark, sf01):
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    routes = spark.read.parquet(os.path.join(sf01, "load_routes.parquet"))
    broken = (routes.withColumnRenamed("label", "lane")
              .withColumn("updated", F.col("updated").cast("string")))
    extra = spark.createDataFrame([(None, "X - Y", "Y", None, None)], broken.schema)
    broken.unionByName(extra).write.parquet(os.path.join(folder, "load_routes.parquet"))
    got = sorted((r.column_name, r.problem, r.expected, r.found)
                 for r in qa.source_schema_check(spark, folder, ["load_routes"]).collect())
    assert got == [("is_active", "filled", None, None), ("label", "missing", "string", None),
                   ("lane", "extra", None, "string"), ("route_id", "filled", None, None),
                   ("route_id", "null_key", None, None), ("updated", "filled", None, None),
                   ("updated", "type", "timestamp_ntz", "string")]
    with pytest.raises(qa.SourceSchemaError):
        qa.require_valid_sources(spark, folder)


MOVING_SQL = """
SELECT date_trunc('month', created)::DATE AS month, trim(city) AS cut,
  count(DISTINCT order_id) FILTER (WHERE move_type = 'intra_city') AS orders,
  count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
  sum(total_fare) FILTER (WHERE lower(trim(status)) = 'completed') AS revenue,
  quantile_cont(allocation_minutes, 0.8) FILTER (WHERE allocated = 1) AS p80_allocation_minutes,
  100.0 * count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed')
    / nullif(count(DISTINCT order_id) FILTER (WHERE move_type = 'intra_city'), 0) AS completion_pct,
  sum(total_fare) FILTER (WHERE lower(trim(status)) = 'completed')
    / nullif(count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed'), 0) AS aov
FROM move_orders GROUP BY 1, 2
"""


def test_evaluated_metrics_match_sql(spark, sf01):
    df = Sources(spark, sf01).move_orders.withColumn("cut", F.trim("city"))
    got = me.evaluate_metrics(df, me.MOVING, "created", by=("cut",), id_col="order_id")
    assert assert_matches(got, sf01, MOVING_SQL, ["month", "cut"]) > 0


def test_distinct_metric_needs_an_id(spark, sf01):
    with pytest.raises(ValueError):
        me.evaluate_metrics(Sources(spark, sf01).move_orders, [me.Metric("n", "distinct")], "created")


def test_example_metric_sets_match_sql(spark, sf01):
    assert assert_matches(me.run_evaluate_metrics(spark, sf01), sf01, me.EVALUATE_METRICS_SQL,
                          ["source", "month", "cut", "metric"]) > 0
