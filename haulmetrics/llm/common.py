"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.session import table_path

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = " \t\n\x0b\f\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return it read back.

    What follows starts from files every executor can reach, so a lost
    executor costs the tasks it ran and not the stages before them. Every call
    takes a new folder.
    """
    path = f"{table_path(df.sparkSession, f'llm/{name}')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def rows_where(df: DataFrame, value: Column, test: Callable[[Column], Column]) -> DataFrame:
    """``row`` (a struct of the columns of ``df``) and ``found``, the value, where the value passes the test.

    The value is computed once a row; a filter on a computed column computes it again.
    """
    return df.select(F.struct("*").alias("row"), F.explode(F.filter(F.array(value), test)).alias("found"))


def word_list(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    spaced = F.coalesce(text, F.lit(""))
    for mark in WORD_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[dict[str, list]]:
    """Arrow batches as lists by column, at most ``rows`` rows at a time, so that results over long texts stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()


class Remembered(dict):
    """A dict that computes missing values and keeps those in use, ``2 * size`` at most.

    When ``size`` values have been added, they become the older generation;
    those asked for again move on, the others go with the next change.
    """

    def __init__(self, compute: Callable, size: int):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value
