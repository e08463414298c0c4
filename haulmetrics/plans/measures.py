"""Declarative metrics evaluated together at any grain.

A metric is declared with SQL expression strings (so declarations need no
Spark session) and one of six kinds:

* ``count``       rows where ``where`` holds
* ``sum``/``mean`` of ``value`` over rows where ``where`` holds
* ``distinct``    distinct ``id`` values among rows where ``where`` holds
* ``percentile``  continuous percentile ``p`` of ``value`` (``approx`` for a sketch)
* ``ratio``       ``scale * numerator / denominator`` of two other metrics

All row-level kinds are one ``groupBy().agg``. Distinct kinds are computed in
two stages, first one row per (keys, id) holding a flag per metric, then
conditional counts, so many distinct counts never multiply the rows
(``count(DISTINCT ...)`` over several expressions would). Ratios are formed
from the summed parts, never averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.operators.periods import MONTH, Period
from haulmetrics.operators.relational import count_if, ratio
from haulmetrics.sources.tables import Sources


@dataclass(frozen=True)
class Metric:
    name: str
    kind: str
    value: str | None = None
    where: str | None = None
    p: float = 0.5
    approx: bool = False
    numerator: str | None = None
    denominator: str | None = None
    scale: float = 1.0


def _cond(m: Metric) -> Column:
    return F.coalesce(F.expr(m.where), F.lit(False)) if m.where else F.lit(True)


def _row_agg(m: Metric) -> Column:
    c = _cond(m)
    if m.kind == "count":
        return count_if(c).alias(m.name)
    v = F.when(c, F.expr(m.value))
    if m.kind == "sum":
        return F.sum(v).alias(m.name)
    if m.kind == "mean":
        return F.avg(v).alias(m.name)
    if m.kind == "percentile":
        v = v.cast("double")
        agg = F.percentile_approx(v, m.p, 10000).cast("double") if m.approx else F.percentile(v, m.p)
        return agg.alias(m.name)
    raise ValueError(f"{m.name}: unknown kind {m.kind}")


def evaluate_metrics(df: DataFrame, metrics: Sequence[Metric], ts: str, period: Period = MONTH,
                     by: Sequence[str] = (), utc: bool = False, id_col: str | None = None) -> DataFrame:
    """Evaluate ``metrics`` per period (of basis column ``ts``) and cut columns ``by``."""
    df = period.assign(df.filter(F.col(ts).isNotNull()), ts, utc)
    keys = [*period.keys, *by]
    row_metrics = [m for m in metrics if m.kind in ("count", "sum", "mean", "percentile")]
    distinct = [m for m in metrics if m.kind == "distinct"]
    ratios = [m for m in metrics if m.kind == "ratio"]
    out = df.groupBy(*keys).agg(F.count("*").alias("__rows"), *[_row_agg(m) for m in row_metrics])
    if distinct:
        if not id_col:
            raise ValueError("distinct metrics need id_col")
        flags = df.groupBy(*keys, id_col).agg(*[F.max(_cond(m)).alias(m.name) for m in distinct])
        d = flags.filter(F.col(id_col).isNotNull()).groupBy(*keys).agg(
            *[count_if(F.col(m.name)).alias(m.name) for m in distinct])
        out = out.join(d, keys, "left").na.fill(0, [m.name for m in distinct])
    for m in ratios:
        out = out.withColumn(m.name, ratio(m.numerator, m.denominator, m.scale))
    return out.select(*keys, *[m.name for m in metrics])


# Example metric sets, one per product line.
MOVING = (
    Metric("orders", "distinct", where="move_type = 'intra_city'"),
    Metric("completed", "distinct", where="lower(trim(status)) = 'completed'"),
    Metric("revenue", "sum", value="total_fare", where="lower(trim(status)) = 'completed'"),
    Metric("p80_allocation_minutes", "percentile", value="allocation_minutes", where="allocated = 1", p=0.8),
    Metric("completion_pct", "ratio", numerator="completed", denominator="orders", scale=100.0),
    Metric("aov", "ratio", numerator="revenue", denominator="completed"),
)
PART_LOAD = (
    Metric("placed", "count"),
    Metric("completed", "count", where="state = 3"),
    Metric("customers", "distinct", where="state = 3"),
    Metric("quoted", "sum", value="quoted_fare / 100.0", where="state = 3"),
    Metric("fulfilment", "ratio", numerator="completed", denominator="placed", scale=100.0),
    Metric("orders_per_customer", "ratio", numerator="completed", denominator="customers"),
)
TRUCKS = (
    Metric("placed", "count"),
    Metric("allocated", "count", where="driver_id IS NOT NULL"),
    Metric("completed", "count", where="status = 4"),
    Metric("median_km", "percentile", value="estimate_km", p=0.5),
    Metric("ff", "ratio", numerator="completed", denominator="placed"),
)


def _long(df: DataFrame, source: str, cut: str, metrics: Sequence[Metric]) -> DataFrame:
    names = [m.name for m in metrics]
    return (df.select("month", F.col(cut).cast("string").alias("cut"),
                      *[F.col(n).cast("double").alias(n) for n in names])
            .unpivot(["month", "cut"], names, "metric", "value")
            .withColumn("source", F.lit(source))
            .select("source", "month", "cut", "metric", "value"))


def run_evaluate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example metric sets by month: moving by city, part-load by pickup city, trucks by size."""
    s = Sources(spark, data_dir)
    moving = evaluate_metrics(s.move_orders.withColumn("cut", F.lower(F.trim("city"))), MOVING,
                              "created", by=("cut",), id_col="order_id")
    load = evaluate_metrics(s.load_orders.withColumn("cut", F.lower(F.trim("pickup_city"))), PART_LOAD,
                            "created", by=("cut",), utc=True, id_col="customer_id")
    trucks = evaluate_metrics(s.truck_demand.withColumn("cut", F.col("size")), TRUCKS, "ordered", by=("cut",))
    return (_long(moving, "moving", "cut", MOVING).unionByName(_long(load, "part_load", "cut", PART_LOAD))
            .unionByName(_long(trucks, "truck", "cut", TRUCKS)))


def _unpivot_sql(source: str, sql: str) -> str:
    return f"""SELECT '{source}' AS source, month, cut, metric, nullif(value, 'NaN'::DOUBLE) AS value
  FROM (UNPIVOT (SELECT month, cut, coalesce(COLUMNS(* EXCLUDE (month, cut))::DOUBLE, 'NaN'::DOUBLE)
                 FROM ({sql})) ON COLUMNS(* EXCLUDE (month, cut)) INTO NAME metric VALUE value)"""


EVALUATE_METRICS_SQL = "\nUNION ALL ".join([
    _unpivot_sql("moving", """
SELECT date_trunc('month', created)::DATE AS month, lower(trim(city)) AS cut,
  count(DISTINCT order_id) FILTER (WHERE move_type = 'intra_city') AS orders,
  count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed') AS completed,
  sum(total_fare) FILTER (WHERE lower(trim(status)) = 'completed') AS revenue,
  quantile_cont(allocation_minutes, 0.8) FILTER (WHERE allocated = 1) AS p80_allocation_minutes,
  100.0 * count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed')
    / nullif(count(DISTINCT order_id) FILTER (WHERE move_type = 'intra_city'), 0) AS completion_pct,
  sum(total_fare) FILTER (WHERE lower(trim(status)) = 'completed')
    / nullif(count(DISTINCT order_id) FILTER (WHERE lower(trim(status)) = 'completed'), 0) AS aov
FROM move_orders GROUP BY 1, 2"""),
    _unpivot_sql("part_load", """
SELECT date_trunc('month', created + INTERVAL 330 MINUTE)::DATE AS month, lower(trim(pickup_city)) AS cut,
  count(*) AS placed, count(*) FILTER (WHERE state = 3) AS completed,
  count(DISTINCT customer_id) FILTER (WHERE state = 3) AS customers,
  sum(quoted_fare / 100.0) FILTER (WHERE state = 3) AS quoted,
  100.0 * count(*) FILTER (WHERE state = 3) / count(*) AS fulfilment,
  count(*) FILTER (WHERE state = 3)
    / nullif(count(DISTINCT customer_id) FILTER (WHERE state = 3), 0) AS orders_per_customer
FROM load_orders GROUP BY 1, 2"""),
    _unpivot_sql("truck", """
SELECT date_trunc('month', ordered)::DATE AS month, size AS cut, count(*) AS placed,
  count(*) FILTER (WHERE driver_id IS NOT NULL) AS allocated, count(*) FILTER (WHERE status = 4) AS completed,
  quantile_cont(estimate_km, 0.5) AS median_km, count(*) FILTER (WHERE status = 4) / count(*) AS ff
FROM truck_demand GROUP BY 1, 2"""),
])
