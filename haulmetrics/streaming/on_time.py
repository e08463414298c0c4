"""On-time arrival kept current as crew actions stream in.

Start actions are joined to the (static) completed moves as they arrive and
folded into one running aggregate per order: the latest action time and,
among actions tied at that time, whether any is on time, any is not, and
whether it is 60+ minutes late. ``max`` over (time, flag) structs does this
exactly and ignores retried copies, so no de-duplication state is needed.

Each micro-batch receives the orders whose aggregate changed. Their earlier
aggregates are kept by order (``streaming.keyed``), and the monthly counts move
by the difference. The counts after batch n are written as that batch's result,
so a replay writes the same result again. The first batch counts every completed
move as one without an action, so months whose moves never get one still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.text import is_eq
from haulmetrics.functions.time import epoch_seconds, month_start
from haulmetrics.operators.relational import count_if, latest_per_key, pct, ratio
from haulmetrics.plans.moving import completed_moves
from haulmetrics.sources.tables import Sources
from haulmetrics.sources.sinks import read_batches, write_batch
from haulmetrics.streaming.common import await_available, stream_table
from haulmetrics.streaming.keyed import KeyedRows
from haulmetrics.streaming.runs import fresh_run

COUNTS = ("completed", "acted", "on_time", "delayed", "late_60")
RESULT_COLUMNS = ("month", "completed", "on_time", "unset", "delayed", "late_60", "on_time_pct",
                  "late_60_fraction")


def scored_moves(orders: DataFrame) -> DataFrame:
    return completed_moves(orders).filter(F.col("completed").isNotNull()).select(
        "order_id", "slot", month_start("completed").alias("month"), "pickup_lat", "pickup_lon")


def per_order_latest(actions: DataFrame, scored: DataFrame, on_time_minutes: float = 30.0,
                     radius_km: float = 2.0) -> DataFrame:
    """Running per-order aggregate of the latest start actions (works on streams and tables)."""
    a = actions.filter(is_eq("action", "start_trip")).select("order_id", "acted_at", "lat", "lon")
    j = a.join(scored, "order_id")
    delay = (epoch_seconds("acted_at") - epoch_seconds("slot")) / 60.0
    ok = F.coalesce((delay < on_time_minutes) & (haversine_km("pickup_lat", "pickup_lon", "lat", "lon")
                                                 < radius_km), F.lit(False))
    j = j.withColumn("ok", ok).withColumn("l60", F.coalesce(delay >= 60, F.lit(False)))
    return j.groupBy("order_id").agg(
        F.max(F.struct("acted_at", "ok")).alias("a"), F.max(F.struct("acted_at", (~F.col("ok")).alias("late"))).alias("b"),
        F.max(F.struct("acted_at", "l60")).alias("c"))


def _counts(scored: DataFrame, latest: DataFrame, sign: int) -> DataFrame:
    """Monthly counts of the orders that have actions, to be added (1) or taken away (-1)."""
    return scored.join(latest, "order_id").groupBy("month").agg(*[(sign * n).alias(name) for name, n in (
        ("acted", F.count("*")), ("on_time", count_if(F.col("a.ok"))), ("delayed", count_if(F.col("b.late"))),
        ("late_60", count_if(F.col("c.l60"))))])


def _apply(spark: SparkSession, scored: DataFrame, table: str):
    result_path = f"{table}/result"

    def apply(updated: DataFrame, batch_id: int) -> None:
        states = KeyedRows(spark, f"{table}/orders", "order_id", updated.schema).add(updated, batch_id)
        new = states.filter(F.col("arrived") == batch_id)
        old = latest_per_key(states.filter(F.col("arrived") < batch_id), ["order_id"], [F.col("arrived").desc()])
        change = _counts(scored, new, 1).unionByName(_counts(scored, old, -1))
        if batch_id == 0:
            before = scored.groupBy("month").agg(F.count("*").alias("completed"))
        else:
            before = read_batches(spark, result_path, only=[batch_id - 1]).drop("batch_id")
        whole = before.unionByName(change, allowMissingColumns=True)
        write_batch(whole.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]), result_path, batch_id)
    return apply


def start_on_time(actions: DataFrame, orders: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    spark = orders.sparkSession
    scored = scored_moves(orders)
    latest = per_order_latest(actions, scored)
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_apply(spark, scored, table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_on_time(spark: SparkSession, table: str) -> DataFrame:
    """The monthly results after the latest completed batch."""
    rows = read_batches(spark, f"{table}/result")
    rows = rows.filter(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0])
    return (rows.withColumn("unset", F.col("completed") - F.col("acted"))
            .withColumn("on_time_pct", pct("on_time", "completed"))
            .withColumn("late_60_fraction", ratio("late_60", "completed")).select(*RESULT_COLUMNS))


def run_on_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = fresh_run(spark, "move_on_time")
    orders = Sources(spark, data_dir).move_orders
    await_available(start_on_time(stream_table(spark, data_dir, "crew_actions"), orders, table, checkpoint))
    return read_on_time(spark, table)
