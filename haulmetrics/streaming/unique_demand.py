"""Unique part-load demand maintained from the order stream.

Rebooking chains need each customer's whole order sequence, and orders can
arrive in any order of creation. The surviving orders are kept by customer
(``streaming.keyed``), not in one in-memory state object each, because a single
business customer can hold a large share of all orders.

Each micro-batch finds the chains of the customers it touches twice, with and
without its own orders, and moves the daily counts by the difference. The
counts after batch n are written as that batch's result, so a replay writes the
same result again and restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulmetrics.operators.relational import count_if
from haulmetrics.plans.partload import rebooking_candidates, unique_demand_chains_from
from haulmetrics.sources.sinks import read_batches, write_batch
from haulmetrics.sources.tables import Sources
from haulmetrics.streaming.common import await_available, stream_table
from haulmetrics.streaming.keyed import KeyedRows
from haulmetrics.streaming.runs import fresh_run

COUNTS = ("unique_demand", "unique_fulfilled")


def _daily(orders: DataFrame, sign: int) -> DataFrame:
    """The daily counts of the chains of ``orders``, to be added (1) or taken away (-1)."""
    return unique_demand_chains_from(orders).groupBy("day").agg(
        (sign * F.count("*")).alias("unique_demand"), (sign * count_if(F.col("fulfilled"))).alias("unique_fulfilled"))


def _apply(spark: SparkSession, customers: DataFrame, table: str):
    result_path = f"{table}/result"

    def apply(batch: DataFrame, batch_id: int) -> None:
        candidates = rebooking_candidates(batch, customers)
        orders = KeyedRows(spark, f"{table}/orders", "customer_id", candidates.schema).add(candidates, batch_id)
        change = _daily(orders.drop("arrived"), 1).unionByName(
            _daily(orders.filter(F.col("arrived") < batch_id).drop("arrived"), -1))
        before = read_batches(spark, result_path, only=[batch_id - 1])
        if before is not None:
            change = change.unionByName(before.select("day", *COUNTS))
        write_batch(change.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("unique_demand > 0"),
                    result_path, batch_id)
    return apply


def start_unique_demand(orders: DataFrame, customers: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (orders.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_apply(orders.sparkSession, customers, table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_unique_demand(spark: SparkSession, table: str) -> DataFrame:
    """The daily counts after the latest completed batch."""
    res = read_batches(spark, f"{table}/result")
    last = res.agg(F.max("batch_id")).first()[0]
    return res.filter(F.col("batch_id") == last).select("day", *COUNTS)


def run_unique_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = fresh_run(spark, "load_unique_demand")
    customers = Sources(spark, data_dir).load_customers
    await_available(start_unique_demand(stream_table(spark, data_dir, "load_orders"), customers, table,
                                      checkpoint))
    return read_unique_demand(spark, table)
