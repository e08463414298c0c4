"""Shared streaming helpers: sources and run-to-completion (batch sinks are in ``sources.sinks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulmetrics.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table with its declared schema.

    ``<data_dir>/<name>.parquet`` may be one file or a folder of files, on any
    file system that Spark reads. It is given as a pattern, since Spark takes
    a plain stream path for a folder.
    Files are taken in arrival order; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def await_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish."""
    query.awaitTermination()
    return query
