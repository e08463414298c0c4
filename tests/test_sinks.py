"""Write-once sinks: versions, replayed batches and unfinished writes."""

import os
import tempfile

from haulmetrics.sources.sinks import (finished_batches, latest_version, read_batches, read_latest,
                                       write_batch, write_version)


def _base(spark):
    return os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "t")


def test_newest_finished_version_wins(spark):
    base = _base(spark)
    assert read_latest(spark, base) is None
    write_version(spark.createDataFrame([(1,)], "x int"), base)
    write_version(spark.createDataFrame([(2,), (3,)], "x int"), base)
    unfinished = os.path.join(base, "v=9999999999999-unfinished")
    os.makedirs(unfinished)
    assert latest_version(spark, base) != "file:" + unfinished
    assert sorted(r.x for r in read_latest(spark, base).collect()) == [2, 3]
    assert len([p for p in os.listdir(base) if p.startswith("v=")]) == 3


def test_replayed_batch_counts_once(spark):
    base = _base(spark)
    write_batch(spark.createDataFrame([(1,), (2,)], "x int"), base, 0)
    write_batch(spark.createDataFrame([(3,)], "x int"), base, 1)
    write_batch(spark.createDataFrame([(3,)], "x int"), base, 1)
    os.makedirs(os.path.join(base, "batch_id=2", "attempt=unfinished"))
    rows = read_batches(spark, base)
    assert sorted((r.batch_id, r.x) for r in rows.collect()) == [(0, 1), (0, 2), (1, 3)]
    assert finished_batches(spark, base) == [0, 1]
    assert [r.x for r in read_batches(spark, base, up_to=1, after=0).collect()] == [3]
