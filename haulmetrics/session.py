"""Spark session helpers.

Jobs never read the wall clock or pick storage on their own: the session
carries the shared work folder (``spark.checkpoint.dir``) that staged tables,
metric stores and stream checkpoints live under.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "haulmetrics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time, which matters because one business customer
    places a large share of part-load orders. Streams that remember every id
    keep them in RocksDB, on disk.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh private folder; a cluster session must name one.
    """
    path = spark.conf.get(WORK_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {WORK_DIR_KEY} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="haulmetrics-work-")
    spark.conf.set(WORK_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table inside the work folder."""
    return f"{work_dir(spark)}/tables/{name}"
