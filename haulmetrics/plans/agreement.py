"""Checks of house-moving reports against each other: cities against the network, one month against the series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.functions.calendar import calendar_month, full_weeks
from haulmetrics.functions.text import normal_user
from haulmetrics.functions.time import as_date
from haulmetrics.operators.periods import MONTH, Monthly, Period, Windows
from haulmetrics.operators.relational import SEGMENTS, segments, union_all
from haulmetrics.plans import moving as mv
from haulmetrics.plans.digest import REPORT_DATE
from haulmetrics.plans.store import FAMILIES, family_long
from haulmetrics.sources.tables import Sources

CLOSED_MONTH = "2026-02-01"
TOLERANCE = 1e-9


def city_network_check(leads: DataFrame, orders: DataFrame, report_date=REPORT_DATE, weeks: int = 13) -> DataFrame:
    """Per full week and labour-only segment: leads and orders of the network, those of its cities added up, and
    whether the cities have more.

    That happens if a lead or an order counts in two cities. Rows without a
    city count for the network only, and leads have no segment.
    """
    spark, spans = orders.sparkSession, full_weeks(report_date, weeks)
    period = Windows(spark, [(first.isoformat(), first, last) for first, last in spans])
    network = mv.leads_by_channel(leads, period).select("report_window", "leads")
    cities = (mv.leads_by_channel(leads.filter(F.col("region_id").isNotNull()), period, ["region_id"])
              .groupBy("report_window").agg(F.sum("leads").alias("city_leads")))
    booked = orders.filter(normal_user("user_flag") & (F.col("move_type") == mv.INTRA) & F.col("customer_id").isNotNull())
    counted = (period.assign(segments(booked.select("created", "package", "region_id")), "created")
               .groupBy("report_window", "segment").agg(F.count("*").alias("orders"), F.count("region_id").alias("city_orders")))
    grid = spark.createDataFrame([(first.isoformat(), s) for first, _ in spans for s in SEGMENTS], "report_window string, segment string")
    counts = ["leads", "city_leads", "orders", "city_orders"]
    return (grid.join(network, "report_window", "left").join(cities, "report_window", "left")
            .join(counted, ["report_window", "segment"], "left").na.fill(0, counts)
            .select(F.to_date("report_window").alias("week"), "segment", *counts,
                    ((F.col("city_leads") > F.col("leads")) | (F.col("city_orders") > F.col("orders"))).alias("exceeds")))


def _month_values(tables, month, period: Period, name: str) -> DataFrame:
    """Every monthly metric's value of ``month``, computed over ``period``."""
    parts = [family_long(family, build(tables, period)) for family, build in FAMILIES.items()]
    metrics = F.explode(F.array(*[F.lit(metric) for _, metrics in parts for metric in metrics])).alias("metric")
    values = union_all([rows for rows, _ in parts]).filter(F.col("month") == month)
    return tables.spark.range(1).select(metrics).join(values.select("metric", F.col("value").alias(name)), "metric", "left")


def period_agreement(tables, month=CLOSED_MONTH) -> DataFrame:
    """Every monthly metric of ``month`` in the series of all months and computed alone, and whether both agree."""
    month, last = calendar_month(as_date(month))
    alone = _month_values(tables, month, Monthly(month, last + dt.timedelta(days=1)), "alone")
    series, single = F.col("in_series"), F.col("alone")
    near = F.abs(series - single) <= TOLERANCE * F.greatest(F.abs(series), F.abs(single))
    return _month_values(tables, month, MONTH, "in_series").join(alone, "metric").withColumn(
        "agrees", F.coalesce(near, series.isNull() & single.isNull()))


def run_city_network_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return city_network_check(s.move_leads, s.move_orders)


def run_period_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_agreement(Sources(spark, data_dir))


def city_network_check_sql(report_date=REPORT_DATE, weeks: int = 13) -> str:
    mondays = ", ".join(f"(DATE '{first}')" for first, _ in full_weeks(report_date, weeks))
    return f"""
WITH g AS (SELECT week, unnest(['all', 'without', 'only']) AS segment FROM (VALUES {mondays}) t(week)),
l AS (SELECT week, count(DISTINCT lead_id) AS leads, count(DISTINCT (lead_id, region_id)) FILTER (WHERE region_id IS NOT NULL) AS city_leads
      FROM (SELECT *, date_trunc('week', created)::DATE AS week FROM move_leads)
      WHERE lower(user_flag) = 'normal' AND (move_type IS NULL OR move_type = 'intra_city') GROUP BY 1),
o AS (SELECT date_trunc('week', created)::DATE AS week, region_id,
        unnest(['all', CASE WHEN package ILIKE 'nano%' THEN 'only' ELSE 'without' END]) AS segment FROM move_orders
      WHERE lower(user_flag) = 'normal' AND move_type = 'intra_city' AND customer_id IS NOT NULL),
c AS (SELECT week, segment, count(*) AS orders, count(region_id) AS city_orders FROM o GROUP BY 1, 2)
SELECT week, segment, coalesce(leads, 0) AS leads, coalesce(city_leads, 0) AS city_leads, coalesce(orders, 0) AS orders,
  coalesce(city_orders, 0) AS city_orders, coalesce(city_leads > leads, false) OR coalesce(city_orders > orders, false) AS exceeds
FROM g LEFT JOIN l USING (week) LEFT JOIN c USING (week, segment)
"""
