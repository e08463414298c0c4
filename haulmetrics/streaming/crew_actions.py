"""Crew action ingest: the raw app stream to a clean, de-duplicated action table.

App retries deliver exact copies of an action, sometimes much later. The
stream keeps the set of seen action ids in the state store (no watermark,
so a late copy is recognised however late it arrives, and a late original is
never dropped); the state store provider can be RocksDB to keep that set on
disk. Each micro-batch is written under its batch id, so a replay after a
restart rewrites the same rows instead of appending them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmetrics.functions.text import norm
from haulmetrics.sources.sinks import read_batches, write_batch
from haulmetrics.streaming.common import await_available, stream_table
from haulmetrics.streaming.runs import fresh_run

COLUMNS = ("action_id", "order_id", "action", "acted_at", "lat", "lon", "received", "valid")


def clean_actions(df: DataFrame) -> DataFrame:
    """Action name normalised; ``valid`` unless a coordinate is missing or both are 0."""
    bad = F.col("lat").isNull() | F.col("lon").isNull() | ((F.col("lat") == 0) & (F.col("lon") == 0))
    return df.select("action_id", "order_id", norm("action").alias("action"), "acted_at", "lat", "lon",
                     "received", (~bad).alias("valid"))


def start_ingest(actions: DataFrame, table: str, checkpoint: str, available_now: bool = True
                 ) -> StreamingQuery:
    """Start the ingest of a crew-action stream into ``table``."""
    deduped = clean_actions(actions.dropDuplicates(["action_id"]))
    writer = (deduped.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, table, bid)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_actions(spark: SparkSession, table: str) -> DataFrame:
    """The clean action table: one finished attempt of every micro-batch."""
    return read_batches(spark, table).select(*COLUMNS)


def run_crew_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = fresh_run(spark, "crew_actions_clean")
    await_available(start_ingest(stream_table(spark, data_dir, "crew_actions"), table, checkpoint))
    return read_clean_actions(spark, table)


CLEAN_ACTIONS_SQL = """
SELECT DISTINCT action_id, order_id, lower(trim(action)) AS action, acted_at, lat, lon, received,
  NOT (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)) AS valid
FROM crew_actions
"""
