"""Exact percentiles of groups too large for one task.

An exact percentile needs the one or two values at its rank, not the whole
group in order. Values are counted by fixed ranges first. The counts, one row
per range, tell which range holds the rank, and only the values of that range
are put in order. A range spans 0.4% of its values' size, so it holds a small
part of a group; equal values are counted before anything is ordered.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.operators.relational import merge_on

RANGES_PER_E_FOLD = 256


def value_range(value: Column) -> Column:
    """The number of the fixed range that holds ``value``; it never falls as values rise."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * RANGES_PER_E_FOLD)


def exact_percentiles(rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, tuple[Column, float]]) -> DataFrame:
    """One row per group with a value: ``keys`` and a column for each ``name: (values, p)`` in ``wanted``.

    The percentile ``p`` (0 to 1) is interpolated at ``p * (n - 1)``, as
    ``percentile`` does, over the values that are not null. Null keys form a
    group. Measures without a value are null.
    """
    parts = [F.struct(F.lit(name).alias("measure"), values.cast("double").alias("value"))
             for name, (values, _) in wanted.items()]
    group = [*keys, "measure"]
    values = rows.select(*keys, F.inline(F.array(*parts))).filter(F.col("value").isNotNull())
    counts = (values.withColumn("range", value_range(F.col("value")))
              .groupBy(*group, "range", "value").agg(F.count("*").alias("n")))

    share = F.lit(None)
    for name, (_, p) in wanted.items():
        share = F.when(F.col("measure") == name, F.lit(float(p))).otherwise(share)
    whole = Window.partitionBy(*group)
    lower = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    at = (counts.groupBy(*group, "range").agg(F.sum("n").alias("in_range"))
          .withColumn("before", F.coalesce(F.sum("in_range").over(lower), F.lit(0)))
          .withColumn("rank", share * (F.sum("in_range").over(whole) - 1))
          .filter((F.col("before") <= F.ceil("rank")) & (F.col("before") + F.col("in_range") > F.floor("rank")))
          .drop("in_range"))

    in_range = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = merge_on([counts, at], [*group, "range"], "inner").withColumn("end", F.col("before") + F.sum("n").over(in_range))
    holds = lambda rank: (F.col("end") - F.col("n") <= rank) & (rank < F.col("end"))
    low, high = F.col("low"), F.col("high")
    found = near.groupBy(*group).agg(
        F.first("rank").alias("rank"), F.max(F.when(holds(F.floor("rank")), F.col("value"))).alias("low"),
        F.max(F.when(holds(F.ceil("rank")), F.col("value"))).alias("high"))
    between = (F.ceil("rank") - F.col("rank")) * low + (F.col("rank") - F.floor("rank")) * high
    found = found.withColumn("value", F.when(low == high, low).otherwise(between))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name in wanted])
