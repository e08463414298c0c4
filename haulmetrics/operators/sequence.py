"""Skew-safe per-entity sequence operators.

Rebooking and chain rules look at a customer's previous or next order. A
plain ``Window.partitionBy(customer)`` puts every order of one customer in
one task, and a single business customer can hold a large share of all
orders. These operators partition the row-level window by (entity, bucket)
instead — a bucket is a coarse, order-preserving time slot such as the local
hour — and stitch bucket edges through a per-(entity, bucket) summary whose
size is the number of active buckets, not the number of orders.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def neighbour(df: DataFrame, entity: str, bucket: str, order: Sequence[str],
              cols: Sequence[str], direction: str = "previous",
              prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the value on the entity's
    previous (or next) row under the ordering ``(bucket, *order)``.

    ``bucket`` must be a column that is monotone in the ordering (for
    example the hour or day of the ordering timestamp). Rows whose entity is NULL get NULL neighbours.
    The previous/next row inside the same bucket comes from a window
    partitioned by (entity, bucket); for the first (last) row of a bucket it
    comes from the last (first) row of the entity's nearest earlier (later)
    bucket, found with a window over one summary row per (entity, bucket).
    """
    if direction not in ("previous", "next"):
        raise ValueError(direction)
    fwd = direction == "previous"
    key = _order_struct(order)
    w = Window.partitionBy(entity, bucket).orderBy(*[F.col(c) for c in order])
    shift = F.lag if fwd else F.lead
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    inner = df.withColumn("__nb", shift(payload, 1).over(w)) \
              .withColumn("__edge", (F.row_number().over(w) == 1) if fwd else
                          (F.row_number().over(w.orderBy(*[F.col(c).desc() for c in order])) == 1))
    pick = F.max_by if fwd else F.min_by
    # summarise the already (entity, bucket)-partitioned rows, so both branches
    # share one exchange of the input
    summary = (inner.filter(F.col(entity).isNotNull())
               .groupBy(entity, bucket)
               .agg(pick(payload, key).alias("__end")))
    ws = Window.partitionBy(entity).orderBy(bucket)
    stitched = summary.select(entity, bucket,
                              (F.lag if fwd else F.lead)("__end", 1).over(ws).alias("__across"))
    out = (inner.join(stitched, [entity, bucket], "left")
           .withColumn("__nb", F.when(F.col("__edge") & F.col(entity).isNotNull(), F.col("__across"))
                       .otherwise(F.col("__nb"))))
    for c in cols:
        out = out.withColumn(prefix + c, F.col("__nb")[c])
    return out.drop("__nb", "__edge", "__across")


def chain_groups(df: DataFrame, entity: str, bucket: str, order: Sequence[str],
                 start: str, flag: str) -> DataFrame:
    """Chains over an ordered sequence, skew-safe.

    Each row where ``start`` is true opens a chain that runs until the
    entity's next start. Returns one row per chain: ``entity``, ``bucket`` of
    its first row, and ``flag`` = true when any member row has ``flag`` true.

    Rows are numbered inside (entity, bucket); rows before the first start of
    a bucket continue the entity's previous chain. Those carry-in flags are
    folded into the right chain with a window over one row per
    (entity, bucket).
    """
    w = (Window.partitionBy(entity, bucket).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = df.withColumn("__k", F.sum(F.col(start).cast("int")).over(w))
    local = (numbered.groupBy(entity, bucket, "__k")
             .agg(F.max(F.col(flag).cast("int")).alias("__any")))
    per_bucket = local.groupBy(entity, bucket).agg(
        F.max("__k").alias("__last"),
        F.max(F.when(F.col("__k") == 0, F.col("__any"))).alias("__carry"))
    ws = (Window.partitionBy(entity).orderBy(bucket)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = per_bucket.withColumn("__g", F.sum((F.col("__last") > 0).cast("int")).over(ws))
    # a bucket's carry-in rows belong to the chain that was open when it began
    carry_group = F.col("__g") - (F.col("__last") > 0).cast("int")
    ext = (per_bucket.filter(F.col("__carry").isNotNull())
           .groupBy(entity, carry_group.alias("__g")).agg(F.max("__carry").alias("__ext")))
    last_chain = per_bucket.join(ext, [entity, "__g"], "left").select(
        entity, bucket, "__last", F.coalesce("__ext", F.lit(0)).alias("__ext"))
    chains = (local.filter(F.col("__k") > 0)
              .join(last_chain, [entity, bucket], "left")
              .withColumn(flag, (F.col("__any") == 1)
                          | ((F.col("__k") == F.col("__last")) & (F.col("__ext") == 1))))
    return chains.select(entity, bucket, flag)
