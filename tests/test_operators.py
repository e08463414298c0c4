"""Operators checked on small rows built here, against brute-force Python versions."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from haulmetrics.functions.geo import haversine_km
from haulmetrics.functions.text import lead_channel, not_nano, title_case
from haulmetrics.functions.time import local_range, minute_boundaries
from haulmetrics.operators.relational import latest_with_ties, top_k_with_other, with_total
from haulmetrics.operators.sequence import chain_groups, neighbour
from haulmetrics.operators.spatial import near_pairs

T0 = dt.datetime(2026, 1, 1)


def _sequences(n_customers=200, seed=3):
    rng = random.Random(seed)
    rows = []
    for c in range(n_customers):
        cust = None if c == 0 else c
        for k in range(rng.randint(1, 9)):
            t = T0 + dt.timedelta(days=rng.choice([0, 0, 1, 2, 3, 7]), minutes=rng.randint(0, 2000))
            rows.append((cust, f"e{c}-{k}", t, rng.random() < 0.6, rng.random() < 0.3))
    return rows


def test_neighbour_matches_a_full_sort(spark):
    rows = _sequences()
    df = spark.createDataFrame(rows, "cust bigint, ext string, t timestamp_ntz, start boolean, ok boolean") \
        .withColumn("day", F.to_date("t"))
    prev = {r.ext: r.p_ext for r in neighbour(df, "cust", "day", ["t", "ext"], ["ext"], "previous", "p_")
            .filter("cust IS NOT NULL").collect()}
    nxt = {r.ext: r.n_ext for r in neighbour(df, "cust", "day", ["t", "ext"], ["ext"], "next", "n_")
           .filter("cust IS NOT NULL").collect()}
    by = {}
    for cust, ext, t, _, _ in rows:
        if cust is not None:
            by.setdefault(cust, []).append((t, ext))
    for seq in by.values():
        seq.sort()
        for i, (_, ext) in enumerate(seq):
            assert prev[ext] == (seq[i - 1][1] if i else None)
            assert nxt[ext] == (seq[i + 1][1] if i + 1 < len(seq) else None)


def test_chain_groups_match_a_full_sort(spark):
    rows = [r for r in _sequences(seed=5) if r[0] is not None]
    by = {}
    for cust, ext, t, start, ok in rows:
        by.setdefault(cust, []).append((t, ext, start, ok))
    fixed = []
    for cust, seq in by.items():
        seq.sort()
        seq[0] = (seq[0][0], seq[0][1], True, seq[0][3])
        fixed += [(cust, ext, t, start, ok) for t, ext, start, ok in seq]
    want = {}
    for cust, seq in by.items():
        seq = sorted((t, ext, start, ok) for c, ext, t, start, ok in fixed if c == cust)
        chains = []
        for t, ext, start, ok in seq:
            if start:
                chains.append([t.date(), ok])
            else:
                chains[-1][1] = chains[-1][1] or ok
        for day, ok in chains:
            want[(cust, day, ok)] = want.get((cust, day, ok), 0) + 1
    df = spark.createDataFrame(fixed, "cust bigint, ext string, t timestamp_ntz, start boolean, ok boolean") \
        .withColumn("day", F.to_date("t"))
    got = {}
    for r in chain_groups(df, "cust", "day", ["t", "ext"], "start", "ok").collect():
        got[(r.cust, r.day, r.ok)] = got.get((r.cust, r.day, r.ok), 0) + 1
    assert got == want


def test_chain_carried_over_three_days_takes_a_late_completion(spark):
    rows = [(1, "a", T0, True, False), (1, "b", T0 + dt.timedelta(days=1), False, False),
            (1, "c", T0 + dt.timedelta(days=2), False, True), (1, "d", T0 + dt.timedelta(days=2, hours=1), True, False)]
    df = spark.createDataFrame(rows, "cust bigint, ext string, t timestamp_ntz, start boolean, ok boolean") \
        .withColumn("day", F.to_date("t"))
    got = sorted((r.day, r.ok) for r in chain_groups(df, "cust", "day", ["t", "ext"], "start", "ok").collect())
    assert got == [(dt.date(2026, 1, 1), True), (dt.date(2026, 1, 3), False)]


def test_near_pairs_match_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        g = rng.randint(0, 5)
        lat = 12.9 + g * 0.0004 + rng.uniform(-0.0009, 0.0009)
        lon = 77.6 + rng.uniform(-0.0009, 0.0009)
        dlat, dlon = 13.0 + rng.uniform(-0.0008, 0.0008), 77.7 + rng.uniform(-0.0008, 0.0008)
        rows.append((i, g % 2, lat, lon, dlat, dlon))
    rows.append((999, 0, None, 77.6, 13.0, 77.7))
    df = spark.createDataFrame(rows, "id bigint, grp int, plat double, plon double, dlat double, dlon double")
    got = {(r.id, r.other_id) for r in near_pairs(
        df, "id", ["grp"], [("plat", "plon"), ("dlat", "dlon")], 0.1).collect()}

    def hav(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = set()
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1] == b[1] and None not in a + b:
                if hav(a[2], a[3], b[2], b[3]) < 0.1 and hav(a[4], a[5], b[4], b[5]) < 0.1:
                    want.add((a[0], b[0]))
    assert want and got == want


def test_minute_boundaries_and_local_ranges(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0)),
                                (dt.datetime(2026, 1, 1, 10, 0, 0), dt.datetime(2026, 1, 1, 10, 0, 59)),
                                (dt.datetime(2026, 1, 1, 10, 2, 0), dt.datetime(2026, 1, 1, 10, 0, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in df.select(minute_boundaries("a", "b").alias("m")).collect()] == [1.0, 0.0, -2.0]
    utc = spark.createDataFrame([(dt.datetime(2026, 1, 31, 18, 29, 59),), (dt.datetime(2026, 1, 31, 18, 30, 0),)],
                                "t timestamp_ntz")
    jan = local_range("t", dt.date(2026, 1, 1), dt.date(2026, 2, 1), utc=True)
    assert [r.x for r in utc.select(jan.alias("x")).collect()] == [True, False]


def test_text_rules(spark):
    df = spark.createDataFrame([
        ("Desktop Website", 1, "Nano helpers", "  gOLD "), ("Mobile Website", 4, None, None),
        ("desktop website", 2, "2 BHK", ""), (None, 4, "few nano items", "x"), (None, None, "NANO", "New")],
        "d string, s int, p string, t string")
    out = df.select(lead_channel("s", "d").alias("ch"), not_nano("p", keep_null=True).alias("k"),
                    not_nano("p", keep_null=False).alias("x"), title_case("t", null_as="New").alias("tier")).collect()
    assert [r.ch for r in out] == ["desktop", "mobile", "app", "other", "mobile"]
    assert [r.k for r in out] == [False, True, True, True, False]
    assert [r.x for r in out] == [False, False, True, True, False]
    assert [r.tier for r in out] == ["Gold", "New", "New", "X", "New"]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d").alias("k")).first().k
    assert abs(km - 111.19492664455873) < 1e-9


def test_latest_with_ties_keeps_every_tie(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, 1, "d")], "k int, t int, v string")
    got = sorted(r.v for r in latest_with_ties(df, ["k"], [F.col("t").desc()]).collect())
    assert got == ["a", "b", "d"]


def test_top_k_with_other_and_total(spark):
    df = spark.createDataFrame([(f"r{i}", i) for i in range(1, 6)], "label string, n bigint")
    got = {r.label: (r.rank, r.n) for r in top_k_with_other(df, "label", [F.col("n").desc()], 2, ["n"]).collect()}
    assert got == {"r5": (1, 5), "r4": (2, 4), "Other": (3, 6), "Total": (4, 15)}


def test_with_total_counts_null_values_only_in_the_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "dim string, x int")
    got = {r.dim: r.n for r in with_total(df, [], "dim", [F.count("*").alias("n")]).collect()}
    assert got == {"a": 1, "b": 1, None: 1, "Overall": 3}
