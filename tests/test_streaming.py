"""Streaming jobs: fed in many small files over several restarts, they end equal to the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from haulmetrics.plans import moving as mv
from haulmetrics.plans import partload as pl
from haulmetrics.sources import Sources
from haulmetrics.streaming import crew_actions, demand, on_time, unique_demand
from haulmetrics.streaming.keyed import KeyedRows, places
from haulmetrics.streaming.common import await_available, stream_table


def _split(src: str, dest: str, parts: int, shuffle: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` files named in arrival order (shuffled rows if asked)."""
    table = pq.read_table(src)
    if shuffle:
        import numpy as np
        table = table.take(np.random.default_rng(7).permutation(table.num_rows))
    size = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        chunk = table.slice(k * size, size)
        name = os.path.join(dest, f"part-{k:04d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


@pytest.fixture()
def stage(spark):
    return tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))


def _in_two_runs(spark, stage, src, name, parts, start, shuffle=False):
    """Run the stream over the first half of the files, stop, add the rest, resume."""
    pending = tempfile.mkdtemp(dir=stage)
    live = os.path.join(stage, "in", f"{name}.parquet")
    os.makedirs(live)
    files = _split(src, pending, parts, shuffle)
    half = len(files) // 2
    for f in files[:half]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    table, checkpoint = os.path.join(stage, "table"), os.path.join(stage, "cp")
    await_available(start(stream_table(spark, os.path.join(stage, "in"), name, 2), table, checkpoint))
    for f in files[half:]:
        os.rename(f, os.path.join(live, os.path.basename(f)))
    await_available(start(stream_table(spark, os.path.join(stage, "in"), name, 2), table, checkpoint))
    return table


def test_crew_ingest_is_exactly_once(spark, sf01, stage):
    table = _in_two_runs(spark, stage, os.path.join(sf01, "crew_actions.parquet"), "crew_actions", 8,
                         crew_actions.start_ingest)
    out = crew_actions.read_clean_actions(spark, table)
    raw = Sources(spark, sf01).crew_actions
    assert out.count() == raw.select("action_id").distinct().count()
    assert out.select("action_id").distinct().count() == out.count()
    bad = out.filter("valid AND (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0))").count()
    assert bad == 0 and out.filter("action <> lower(trim(action))").count() == 0


def test_on_time_stream_ends_equal_to_batch(spark, sf01, stage):
    orders = Sources(spark, sf01).move_orders
    table = _in_two_runs(spark, stage, os.path.join(sf01, "crew_actions.parquet"), "crew_actions", 8,
                         lambda s, t, c: on_time.start_on_time(s, orders, t, c))
    got = sorted(on_time.read_on_time(spark, table).collect())
    want = sorted(mv.on_time(orders, Sources(spark, sf01).crew_actions).collect())
    assert got == want


def test_daily_demand_stream_ends_equal_to_batch(spark, sf01, stage):
    customers = Sources(spark, sf01).load_customers
    table = _in_two_runs(spark, stage, os.path.join(sf01, "load_orders.parquet"), "load_orders", 6,
                         lambda s, t, c: demand.start_daily_demand(s, customers, t, c), shuffle=True)
    got = sorted(demand.read_daily_demand(spark, table).collect())
    want = sorted(pl.daily_demand(Sources(spark, sf01).load_orders, customers).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a.day == b.day and a.placed == b.placed and a.completed == b.completed
        assert a.est_revenue == pytest.approx(b.est_revenue)


def test_unique_demand_stream_ends_equal_to_batch(spark, sf01, stage):
    customers = Sources(spark, sf01).load_customers
    table = _in_two_runs(spark, stage, os.path.join(sf01, "load_orders.parquet"), "load_orders", 6,
                         lambda s, t, c: unique_demand.start_unique_demand(s, customers, t, c), shuffle=True)
    got = sorted(unique_demand.read_unique_demand(spark, table).collect())
    want = sorted(pl.unique_demand(Sources(spark, sf01).load_orders, customers).collect())
    assert got == want


def test_clean_actions_statement_matches_a_batch_clean(spark, sf01):
    from tests.oracle import assert_matches
    df = crew_actions.clean_actions(Sources(spark, sf01).crew_actions.dropDuplicates(["action_id"]))
    assert assert_matches(df, sf01, crew_actions.CLEAN_ACTIONS_SQL, ["action_id"]) > 0


def test_registered_streams_read_tables_of_many_files(spark, sf001, stage):
    for name in ("crew_actions", "load_orders", "load_customers", "move_orders"):
        folder = os.path.join(stage, f"{name}.parquet")
        os.makedirs(folder)
        _split(os.path.join(sf001, f"{name}.parquet"), folder, 3)
    pairs = [(on_time.run_on_time_stream, mv.run_on_time), (demand.run_daily_demand_stream, pl.run_daily_demand),
             (unique_demand.run_unique_demand_stream, pl.run_unique_demand)]
    for stream, batch in pairs:
        got, want = stream(spark, stage), batch(spark, stage)
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
    ids = crew_actions.run_crew_actions_ingest(spark, stage).select("action_id")
    assert ids.count() == Sources(spark, stage).crew_actions.select("action_id").distinct().count() > 0


def test_keyed_rows_return_what_came_before_and_are_few_places(spark, stage):
    schema, held = StructType().add("k", "long").add("v", "long"), {}
    rows = KeyedRows(spark, f"{stage}/keyed", "k", schema)
    for batch in range(9):
        new = [(k, 100 * batch + k) for k in range(batch % 4)]
        for _ in range(2 if batch == 5 else 1):  # a replay changes nothing
            found = rows.add(spark.createDataFrame(new, schema), batch)
            got = sorted((r.k, r.v, r.arrived) for r in found.collect())
        for k, v in new:
            held.setdefault(k, []).append((k, v, batch))
        assert got == sorted(row for k, _ in new for row in held[k])
    assert places(12) == [11, 7] and places(8) == [7] and places(0) == []
