"""Generic relational operators over DataFrames.

Each takes column names and returns a lazy DataFrame; none collects rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.functions.text import contains_nano, starts_nano


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def ratio(num, den, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; a zero or NULL denominator gives NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double"))


def pct(num, den) -> Column:
    return ratio(num, den, 100.0)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (put the tiebreak last).

    Catalyst plans ``row_number() == 1`` as a group limit before the window,
    so each partition keeps one row per key before the window sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep every row tied for first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rk", F.rank().over(w)).filter("__rk = 1").drop("__rk")


def segments(df: DataFrame, package: str = "package", substring: bool = False,
             null_is_without: bool = True) -> DataFrame:
    """Copy each row into segment 'all' plus one of 'without' and 'only'.

    'only' holds labour-only (Nano) packages; a NULL package is 'without'
    (or in neither when ``null_is_without`` is false).
    """
    nano = contains_nano(package) if substring else starts_nano(package)
    other = (F.when(nano, F.lit("only"))
             .when(~nano, F.lit("without"))
             .otherwise(F.lit("without") if null_is_without else F.lit(None)))
    return df.withColumn("segment", F.explode(F.array_compact(F.array(F.lit("all"), other))))


SEGMENTS = ("all", "without", "only")


def join_exists_flag(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the key appears in ``other``.

    ``other`` is reduced to its distinct keys first so the join cannot fan out.
    """
    keys = other.select(F.col(key)).distinct().withColumn(flag, F.lit(True))
    return (df.join(keys, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def group_mode(df: DataFrame, key: Sequence[str], value: str, name: str = "mode") -> DataFrame:
    """Most frequent ``value`` per ``key`` (ties: smallest value), one row per key.

    Counts per (key, value) first, so the ranking window sees one row per
    distinct value of a key, not every input row.
    """
    counts = df.groupBy(*key, value).agg(F.count("*").alias("__n"))
    best = latest_per_key(counts, key, [F.col("__n").desc(), F.col(value)])
    return best.select(*key, F.col(value).alias(name))


def share_of_total(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Percent of the per-``by`` total of ``value`` (NULL when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy(*by)) if by else F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, pct(F.col(value), total))


def unpivot_metrics(df: DataFrame, ids: Sequence[str], prefix: str = "",
                    drop_nulls: bool = False, metric: str = "metric",
                    value: str = "value") -> DataFrame:
    """Wide to long: one (ids, metric, value double) row per measure column."""
    measures = [c for c in df.columns if c not in ids]
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in measures]).unpivot(
        list(ids), measures, metric, value)
    if prefix:
        long = long.withColumn(metric, F.concat(F.lit(prefix), F.col(metric)))
    if drop_nulls:
        long = long.filter(F.col(value).isNotNull())
    return long


def pivot_metrics(df: DataFrame, ids: Sequence[str], key: str, value: str,
                  keys: Sequence[str]) -> DataFrame:
    """Long to wide with an explicit value list (no extra pass to find keys)."""
    return df.groupBy(*ids).pivot(key, list(keys)).agg(F.max(value))


def union_all(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def merge_on(frames: Sequence[DataFrame], keys: Sequence[str], how: str = "full") -> DataFrame:
    """Merge frames on ``keys``, null keys being equal; the first copy of a repeated column wins."""
    out = frames[0]
    for frame in frames[1:]:
        added = [c for c in frame.columns if c not in out.columns]
        other = frame.select(*[F.col(k).alias(f"__{k}") for k in keys], *added)
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        kept = [F.coalesce(c, f"__{c}").alias(c) if c in keys else F.col(c) for c in out.columns]
        out = out.join(other, same, how).select(*kept, *added)
    return out


def top_k_with_other(df: DataFrame, label: str, order: Sequence[Column], k: int,
                     sums: Sequence[str], other: str = "Other", total: str = "Total",
                     rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order``, the rest summed as ``other``, plus a ``total`` row.

    ``df`` holds one row per label with additive columns ``sums``. Ratios must
    be recomputed from the sums afterwards. The ranking window has no
    partition key, but it runs over one row per label (already aggregated).
    """
    ranked = df.withColumn("__r", F.row_number().over(Window.orderBy(*order)))
    keyed = ranked.withColumn(label, F.when(F.col("__r") <= k, F.col(label)).otherwise(F.lit(other))) \
                  .withColumn(rank_col, F.least(F.col("__r"), F.lit(k + 1)).cast("int"))
    body = keyed.groupBy(rank_col, label).agg(*[F.sum(s).alias(s) for s in sums])
    tot = df.agg(*[F.sum(s).alias(s) for s in sums]).select(
        F.lit(k + 2).cast("int").alias(rank_col), F.lit(total).alias(label), *sums)
    return body.unionByName(tot)


def with_total(df: DataFrame, group: Sequence[str], dim: str, aggs: Sequence[Column],
               total_label: str = "Overall") -> DataFrame:
    """Per-value rows of ``dim`` plus a total over all rows, in one aggregation.

    ``GROUPING SETS`` lets Spark aggregate both levels from one scan; a NULL
    ``dim`` value counts in the total only when the caller leaves it NULL.
    """
    gs = df.groupingSets([[*group, dim], [*group]], *group, dim).agg(
        *aggs, F.grouping(dim).alias("__g"))
    return (gs.withColumn(dim, F.when(F.col("__g") == 1, F.lit(total_label)).otherwise(F.col(dim)))
            .drop("__g"))
