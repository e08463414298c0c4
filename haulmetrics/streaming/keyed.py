"""Rows that a stream remembers, stored so that a batch reads little more than the keys it touches.

Rows are dealt to ``SLOTS`` folders by a hash of their key, and a batch reads the
folders of its own keys only. Batches are merged like the digits of a binary
counter: what batch n writes also holds the batches before it that complete a
power of two. So n batches lie in at most log2(n) places, and a row is written
again log2(n) times in all.

What a batch writes follows from the batches before it alone, so a replay after
a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from haulmetrics.sources.sinks import read_batches, write_batch

SLOTS = 64


def places(batches: int) -> list[int]:
    """The batches whose output together holds the first ``batches`` ones, newest first."""
    found = []
    while batches:
        found.append(batches - 1)
        batches &= batches - 1
    return found


class KeyedRows:
    """The rows under ``path``, by ``key``; ``schema`` has their columns."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark, self.path, self.key = spark, path, key
        self.schema = StructType([*schema, StructField("arrived", LongType()), StructField("slot", IntegerType())])

    def _read(self, batches: list[int]) -> DataFrame:
        rows = read_batches(self.spark, self.path, schema=self.schema, only=batches) if batches else None
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.select(*self.schema.names)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of a batch. Returns all rows so far whose keys are in it, with ``arrived``, the batch they came in."""
        slot = F.pmod(F.xxhash64(self.key), F.lit(SLOTS)).cast("int")
        rows = rows.withColumn("arrived", F.lit(batch_id).cast("long")).withColumn("slot", slot).select(*self.schema.names)
        kept = places(batch_id + 1)
        merged = [b for b in places(batch_id) if b not in kept]
        write_batch(rows.unionByName(self._read(merged)).repartition("slot"), self.path, batch_id, ("slot",))

        new = self._read([batch_id]).filter(F.col("arrived") == batch_id)
        slots = [r.slot for r in new.select("slot").distinct().collect()]
        return (self._read(kept).filter(F.col("slot").isin(slots)).drop("slot")
                .join(new.select(self.key).distinct(), self.key, "left_semi"))
