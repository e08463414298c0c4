"""Hand-kept sheets exported as CSV: every column is text and '#N/A' means missing."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def sheet_scan(spark: SparkSession, path: str, columns: Sequence[str], id_column: str | None = None,
               id_pattern: str | None = None, null_value: str = "#N/A") -> DataFrame:
    """Read a sheet with an all-text schema; optionally keep rows whose id matches ``id_pattern``.

    No type inference runs (it would scan the data and guess differently per
    file); callers convert columns explicitly, e.g. with ``parse_date_any``.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("nullValue", null_value)
          .option("mode", "PERMISSIVE").csv(path))
    df = df.select(*[F.when(F.trim(F.col(c)) == null_value, None).otherwise(F.col(c)).alias(c)
                     for c in columns])
    if id_column and id_pattern:
        df = df.filter(F.trim(F.col(id_column)).rlike(id_pattern))
    return df


def parse_date_any(text: str | Column, formats: Sequence[str]) -> Column:
    """The first format that parses wins; text matching none gives NULL.

    Order matters when day and month are ambiguous: list the source's own
    convention first. Single-letter patterns ('d/M/yyyy') accept both
    '5/1/2026' and '05/01/2026'.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def normalise_id(text: str | Column, prefix: str) -> Column:
    """Keep the digits of an id and add ``prefix`` ('#123 ' -> 'MV123'); NULL when no digit."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) > 0, F.concat(F.lit(prefix), digits))
