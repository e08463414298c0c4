"""Declared source schemas, table reads and output sinks."""

from haulmetrics.sources.schemas import SCHEMAS, FILLED, UNIQUE_KEY
from haulmetrics.sources.tables import Sources, read_table

__all__ = ["SCHEMAS", "FILLED", "UNIQUE_KEY", "Sources", "read_table"]
