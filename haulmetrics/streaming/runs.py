"""Locations for one streaming run inside the session's work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from haulmetrics.session import table_path


def fresh_run(spark: SparkSession, name: str) -> tuple[str, str]:
    """(table, checkpoint) folders for a new run of ``name``."""
    base = table_path(spark, f"streams/{name}/run-{uuid.uuid4().hex}")
    return f"{base}/table", f"{base}/checkpoint"
