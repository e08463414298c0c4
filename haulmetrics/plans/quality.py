"""Source validation: declared schemas and never-NULL promises, checked before jobs run."""

from __future__ import annotations

from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from haulmetrics.sources.schemas import FILLED, SCHEMAS, SOURCE_TABLES
from haulmetrics.sources.tables import table_location

FINDING_SCHEMA = StructType([StructField(c, StringType()) for c in
                             ("table_name", "column_name", "problem", "expected", "found")])


class SourceSchemaError(RuntimeError):
    """Raised when source tables do not match their declared schemas."""


def _schema_findings(name: str, found: StructType) -> list[tuple]:
    expected = SCHEMAS[name]
    have = {f.name.lower(): f for f in found.fields}
    want = {f.name.lower(): f for f in expected.fields}
    out = []
    for key, f in want.items():
        if key not in have:
            out.append((name, f.name, "missing", f.dataType.simpleString(), None))
        elif have[key].dataType != f.dataType:
            out.append((name, f.name, "type", f.dataType.simpleString(),
                        have[key].dataType.simpleString()))
    for key, f in have.items():
        if key not in want:
            out.append((name, f.name, "extra", None, f.dataType.simpleString()))
    return out


def _null_findings(name: str, df: DataFrame) -> DataFrame | None:
    """Findings for a NULL first column and for promised columns that hold NULLs (one scan)."""
    cols = {c.lower(): c for c in df.columns}
    key = SCHEMAS[name].fields[0].name
    checks = []
    if key.lower() in cols:
        checks.append((key, "null_key"))
    checks += [(c, "filled") for c in FILLED.get(name, ()) if c.lower() in cols]
    if not checks:
        return None
    agg = df.agg(*[F.max(F.col(cols[c.lower()]).isNull()).alias(f"{p}:{c}") for c, p in checks])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"),
                 F.col(f"`{p}:{c}`").alias("bad")) for c, p in checks])).alias("x"))
    return rows.filter("x.bad").select(
        F.lit(name).alias("table_name"), "x.column_name", "x.problem",
        F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("found"))


def source_schema_check(spark: SparkSession, data_dir: str,
                        tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """One row per finding: missing, extra or mistyped columns, NULL keys and broken promises.

    Schemas come from the Parquet footers (metadata only); the NULL checks
    are one aggregate per table over just the checked columns.
    """
    meta, frames = [], []
    for name in tables:
        try:
            df = spark.read.parquet(table_location(data_dir, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            meta.append((name, None, "missing_table", None, None))
            continue
        meta += _schema_findings(name, df.schema)
        nulls = _null_findings(name, df)
        if nulls is not None:
            frames.append(nulls)
    out = spark.createDataFrame(meta, FINDING_SCHEMA)
    for f in frames:
        out = out.unionByName(f)
    return out


def require_valid_sources(spark: SparkSession, data_dir: str,
                          tables: Iterable[str] = SOURCE_TABLES) -> None:
    """Stop dependent jobs when any source finding exists (raises ``SourceSchemaError``)."""
    findings = source_schema_check(spark, data_dir, tables).collect()  # a few per declared column at most
    if findings:
        raise SourceSchemaError("; ".join(f"{r.table_name}.{r.column_name}: {r.problem}" for r in findings))


def run_source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_schema_check(spark, data_dir)
