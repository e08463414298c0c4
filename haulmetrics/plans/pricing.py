"""House-moving pricing: surge at booking, and fares raised afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.calendar import report_windows
from haulmetrics.operators.periods import Windows
from haulmetrics.operators.ranks import exact_percentiles
from haulmetrics.operators.relational import count_if, merge_on, pct, segments
from haulmetrics.plans.digest import REPORT_DATE
from haulmetrics.plans.moving import INTRA
from haulmetrics.sources.tables import Sources

KEYS = ["report_window", "segment"]


def pricing_digest(orders: DataFrame, report_date=REPORT_DATE) -> DataFrame:
    """Per report window and labour-only segment: the share of orders with surge, up and down, and of started moves
    whose fare was raised, with the median rise.

    Surge counts by booking date, whatever the status; rises by the day the
    move started, without test users.
    """
    period = Windows(orders.sparkSession, report_windows(report_date))
    scope = segments(orders.filter(F.col("move_type") == INTRA).select(
        "package", "created", "shifting_started", "surge", "test_user", "fare_delta"))
    up, down = F.col("surge") > 1, F.col("surge") < 1
    booked = period.assign(scope, "created").groupBy(*KEYS).agg(
        F.count("*").alias("orders"), count_if(up | down).alias("surged"), count_if(up).alias("up"), count_if(down).alias("down"))
    moves = period.assign(scope.filter((F.col("test_user") == 0) & F.col("shifting_started").isNotNull()), "shifting_started")
    raised = F.when(F.col("fare_delta") > 0, F.col("fare_delta"))
    started = moves.groupBy(*KEYS).agg(F.count("*").alias("started"), F.count(raised).alias("raised"))
    rises = exact_percentiles(moves, KEYS, {"median_increase": (raised, 0.5)})
    return merge_on([booked, started, rises], KEYS).na.fill(0, ["orders", "started"]).select(
        *KEYS, "orders", pct("surged", "orders").alias("surge_pct"), pct("up", "orders").alias("surge_up_pct"),
        pct("down", "orders").alias("surge_down_pct"), "started", pct("raised", "started").alias("increase_pct"),
        "median_increase")


def run_pricing_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing_digest(Sources(spark, data_dir).move_orders)


def pricing_digest_sql(report_date=REPORT_DATE) -> str:
    windows = ", ".join(f"('{name}', DATE '{first}', DATE '{last}')" for name, first, last in report_windows(report_date))
    return f"""
WITH w AS (SELECT * FROM (VALUES {windows}) t(report_window, s, e)),
o AS (SELECT *, unnest(['all', CASE WHEN package ILIKE 'nano%' THEN 'only' ELSE 'without' END]) AS segment
      FROM move_orders WHERE move_type = 'intra_city'),
b AS (SELECT report_window, segment, count(*) AS orders, count(*) FILTER (WHERE surge <> 1) AS surged,
        count(*) FILTER (WHERE surge > 1) AS up, count(*) FILTER (WHERE surge < 1) AS down
      FROM o JOIN w ON created::DATE BETWEEN s AND e GROUP BY ALL),
m AS (SELECT report_window, segment, count(*) AS started, count(*) FILTER (WHERE fare_delta > 0) AS raised,
        quantile_cont(fare_delta::DOUBLE, 0.5) FILTER (WHERE fare_delta > 0) AS median_increase
      FROM o JOIN w ON shifting_started::DATE BETWEEN s AND e WHERE test_user = 0 GROUP BY ALL)
SELECT report_window, segment, coalesce(orders, 0) AS orders, 100.0 * surged / orders AS surge_pct,
  100.0 * up / orders AS surge_up_pct, 100.0 * down / orders AS surge_down_pct, coalesce(started, 0) AS started,
  100.0 * raised / started AS increase_pct, median_increase
FROM b FULL JOIN m USING (report_window, segment)
"""
