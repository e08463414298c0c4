"""Compare a Spark result with an independent DuckDB query over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from haulmetrics.sources.schemas import SCHEMAS


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_matches(df, data_dir: str, sql: str, keys: list[str], rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB result, matching columns by name."""
    cols = df.columns
    spark_rows = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    dcols, drows = duck(data_dir, sql)
    missing = [c for c in cols if c not in dcols]
    assert not missing, f"oracle lacks columns {missing}"
    pos = [dcols.index(c) for c in cols]
    duck_rows = [tuple(_norm(r[i]) for i in pos) for r in drows]
    idx = [cols.index(k) for k in keys]
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs oracle {len(duck_rows)}"
    s = sorted(spark_rows, key=lambda r: _key(r, idx))
    d = sorted(duck_rows, key=lambda r: _key(r, idx))
    for a, b in zip(s, d):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel), f"{c}: spark {x!r} vs oracle {y!r} in row {a} / {b}"
    return len(s)
