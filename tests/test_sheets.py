"""Sheet reading and parsing on a small CSV made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from haulmetrics.sources.sheets import normalise_id, parse_date_any, sheet_scan

# made-up escalation sheet rows
CSV = """order_ref,reason,received
MV0001,damage,5/1/2026
#0002 ,delay,#N/A
mv0003,damage,2026-01-07
??,damage,07/01/2026
MV0004,#N/A,31/12/2025
"""


def test_sheet_rows_dates_and_ids(spark):
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    with open(os.path.join(folder, "sheet.csv"), "w") as f:
        f.write(CSV)
    df = sheet_scan(spark, folder, ["order_ref", "reason", "received"], "order_ref", r".*[0-9].*")
    rows = df.select(normalise_id("order_ref", "MV").alias("ref"), "reason",
                     parse_date_any("received", ["d/M/yyyy", "yyyy-MM-dd"]).alias("day")).collect()
    got = sorted((r.ref, r.reason, r.day) for r in rows)
    assert got == [("MV0001", "damage", dt.date(2026, 1, 5)), ("MV0002", "delay", None),
                   ("MV0003", "damage", dt.date(2026, 1, 7)), ("MV0004", None, dt.date(2025, 12, 31))]
    assert df.schema == df.select(*[F.col(c).cast("string") for c in df.columns]).schema
