"""Daily part-load demand maintained from the order stream.

Orders are filtered against the (static) internal accounts with a
stream-static anti-join and aggregated per local day in the state store.
Days are never closed: in update mode each micro-batch carries the full
current totals of the days it touched and writes them as that batch's rows;
the current result holds, per day, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmetrics.functions.time import local_day
from haulmetrics.operators.relational import count_if, latest_per_key
from haulmetrics.plans.partload import done, internal_ids
from haulmetrics.sources.sinks import read_batches, write_batch
from haulmetrics.sources.tables import Sources
from haulmetrics.streaming.common import await_available, stream_table
from haulmetrics.streaming.runs import fresh_run


def daily_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    o = (orders.filter(F.col("customer_id").isNotNull())
         .join(internal_ids(customers), "customer_id", "left_anti"))
    return o.groupBy(local_day("created").alias("day")).agg(
        F.count("*").alias("placed"), count_if(done()).alias("completed"),
        F.coalesce(F.sum(F.when(done(), F.col("quoted_fare"))), F.lit(0)).alias("est_minor"))


def start_daily_demand(orders: DataFrame, customers: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    totals = daily_totals(orders, customers).select(
        "day", "placed", "completed", (F.col("est_minor") / 100.0).alias("est_revenue"))

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, table, bid)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_demand(spark: SparkSession, table: str) -> DataFrame:
    """Each day's totals from the newest batch that touched the day."""
    rows = read_batches(spark, table)
    return latest_per_key(rows, ["day"], [F.col("batch_id").desc()]).select(
        "day", "placed", "completed", "est_revenue")


def run_daily_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = fresh_run(spark, "load_daily_demand")
    customers = Sources(spark, data_dir).load_customers
    await_available(start_daily_demand(stream_table(spark, data_dir, "load_orders"), customers, table,
                                     checkpoint))
    return read_daily_demand(spark, table)
