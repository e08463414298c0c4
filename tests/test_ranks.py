import random

from pyspark.sql import functions as F

from haulmetrics.operators.ranks import exact_percentiles, value_range
from haulmetrics.operators.relational import merge_on


def test_percentiles_equal_those_of_whole_groups(spark):
    rng = random.Random(2)
    draws = [lambda: rng.gauss(0, 50), lambda: rng.choice([0.0, -0.0, 7.5, 1e12, -1e-9]), lambda: rng.random() * 1e-3, lambda: 3.25]
    rows = [(group, kind, None if rng.random() < 0.1 else draws[kind](), rng.randint(0, 40))
            for group in ("a", "b", None) for kind in range(4) for _ in range(rng.choice([1, 2, 3, 700]))]
    rows += [("empty", 0, None, None), ("empty", 0, None, 4)]
    df = spark.createDataFrame(rows, "g string, kind int, x double, k int").repartition(5)
    for p in (0.0, 0.5, 0.8, 1.0):
        found = exact_percentiles(df, ["g", "kind"], {"x": (F.col("x"), p), "k": (F.col("k"), p)}).collect()
        want = df.groupBy("g", "kind").agg(F.percentile("x", p), F.percentile("k", p)).collect()
        assert {tuple(r) for r in found} == {tuple(r) for r in want}


def test_ranges_keep_the_order_of_values_and_are_narrow(spark):
    values = sorted([0.0, *(s * 10 ** (e / 7) for s in (-1, 1) for e in range(-60, 90))])
    ranges = [r.r for r in spark.createDataFrame([(v,) for v in values], "v double").select(value_range(F.col("v")).alias("r")).collect()]
    assert ranges == sorted(ranges)
    minutes = spark.range(200_000).select((F.rand(1) * 600).alias("v")).groupBy(value_range(F.col("v")).alias("r")).count()
    assert minutes.agg(F.max("count")).first()[0] < 2_000


def test_merge_keeps_all_keys_and_first_copies(spark):
    a = spark.createDataFrame([(1, "x"), (None, "y")], "k int, v string")
    b = spark.createDataFrame([(None, "no", 5), (2, "no", 6)], "k int, v string, w int")
    assert {tuple(r) for r in merge_on([a, b], ["k"]).collect()} == {(1, "x", None), (None, "y", 5), (2, None, 6)}
