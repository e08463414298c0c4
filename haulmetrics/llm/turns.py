"""The order of turns in conversations, without one task per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are sorted together, as a power of two.
BLOCK_BITS = 8


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n``, ``turn``, ``role`` and ``text``; ``n`` counts from 1 in each conversation.

    Rows go by turn, null first, then by role and text. Only turns with close
    numbers are sorted in one task; a conversation as a whole gives one row per
    block of them. Rows without a ``conv_id`` belong to no conversation and are
    left out.
    """
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-2 ** 63))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text", block.alias("block"))
    near = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
              .select("conv_id", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    return (rows.withColumn("place", F.row_number().over(near)).join(before, ["conv_id", "block"])
            .select("conv_id", (F.col("before") + F.col("place")).alias("n"), "turn", "role", "text"))


def conversation_ids(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every ``conv_id`` of ``turns`` and of ``conversations``, once."""
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    return ids.where("conv_id is not null").distinct()
