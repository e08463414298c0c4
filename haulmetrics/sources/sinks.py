"""Write-once outputs.

Every write goes to a new folder and nothing is ever deleted or overwritten:

* versioned tables: ``<base>/v=<millis>-<id>``; a reader takes the newest
  version that finished (has Spark's ``_SUCCESS`` marker), so an interrupted
  write is simply ignored and a rerun adds a newer version;
* batch-keyed outputs (streaming): ``<base>/batch_id=<n>/attempt=<id>``; a
  replayed micro-batch writes a new attempt with the same rows, and readers
  take one finished attempt per batch, so nothing is counted twice.

Outputs live under the session's shared work folder (``session.table_path``)
unless a caller names another folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulmetrics.session import table_path


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def _finished(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path + "/_SUCCESS")
    return fs.exists(jpath)


def _new_name() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest finished version under ``base`` (None when there is none)."""
    done = [p for p in _children(spark, base, "v=") if _finished(spark, p)]
    return done[-1] if done else None


def write_version(df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``base`` and return it read back."""
    spark = df.sparkSession
    path = f"{base}/v={_new_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest finished version of the table at ``base``; None when nothing is stored."""
    path = latest_version(spark, base)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stage_replace(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the new version of a shared staging table and return the staged rows.

    Later queries read the staged version, so the lineage is cut and the
    upstream plan runs once.
    """
    return write_version(df, table_path(df.sparkSession, name))


def read_staged(spark: SparkSession, name: str) -> DataFrame | None:
    return read_latest(spark, table_path(spark, name))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows (new files only; existing files are untouched)."""
    df.write.mode("append").parquet(path)


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as a new attempt of that batch."""
    writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(f"{base}/batch_id={batch_id}/attempt={_new_name()}")


def finished_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids under ``base`` with at least one finished attempt, ascending."""
    out = []
    for batch in _children(spark, base, "batch_id="):
        if any(_finished(spark, a) for a in _children(spark, batch, "attempt=")):
            out.append(int(batch.rsplit("batch_id=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, base: str, up_to: int | None = None,
                 schema: StructType | None = None, after: int | None = None,
                 only: Collection[int] | None = None) -> DataFrame | None:
    """Rows of one finished attempt per batch (with ``batch_id``), for batches in (after, up_to], or for those in ``only``."""
    paths = []
    for batch in _children(spark, base, "batch_id="):
        n = int(batch.rsplit("batch_id=", 1)[1])
        if (up_to is not None and n > up_to) or (after is not None and n <= after) or (only is not None and n not in only):
            continue
        done = [a for a in _children(spark, batch, "attempt=") if _finished(spark, a)]
        if done:
            paths.append(done[-1])
    if not paths:
        return None
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    return df.drop("attempt") if "attempt" in df.columns else df
