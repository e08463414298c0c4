"""Near-point pairing without comparing all pairs of a group.

Points are placed on a 3-D grid of unit-sphere coordinates scaled to km
(chord length never exceeds the great-circle distance). Two points within
``km`` of each other lie in the same or adjacent cells, and a point only
needs the adjacent cell on an axis when it sits within ``km`` of that face,
so each row is copied to a handful of cells and the equi-join on
(group keys, cells) only meets genuinely close candidates. Exact haversine
tests run after the join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmetrics.functions.geo import EARTH_RADIUS_KM, haversine_km


def _xyz(lat: str, lon: str) -> list[Column]:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [EARTH_RADIUS_KM * F.cos(la) * F.cos(lo), EARTH_RADIUS_KM * F.cos(la) * F.sin(lo),
            EARTH_RADIUS_KM * F.sin(la)]


def _cells(lat: str, lon: str, cell_km: float, reach_km: float, spread: bool) -> Column:
    """Array of cell ids (as 'i:j:k' strings) a point must be matched in."""
    per_axis = []
    for v in _xyz(lat, lon):
        scaled = v / cell_km
        base = F.floor(scaled)
        if not spread:
            per_axis.append(F.array(base))
            continue
        frac = scaled - base
        near_lo = frac < reach_km / cell_km
        near_hi = frac > 1 - reach_km / cell_km
        per_axis.append(F.array_compact(F.array(
            base, F.when(near_lo, base - 1), F.when(near_hi, base + 1))))
    cx, cy, cz = per_axis
    return F.flatten(F.transform(cx, lambda a: F.flatten(F.transform(
        cy, lambda b: F.transform(cz, lambda c: F.concat_ws(":", a.cast("string"), b.cast("string"), c.cast("string")))))))


def near_pairs(df: DataFrame, id_col: str, group: Sequence[str],
               points: Sequence[tuple[str, str]], km: float, strict: bool = True,
               cell_km: float = 1.0) -> DataFrame:
    """Pairs (``id_col``, ``other_id``) of distinct rows sharing ``group``
    whose every point pair is within ``km`` (``<`` when ``strict``).

    ``df`` must carry ``id_col``, the group columns and the point columns;
    rows with a NULL point never pair. Each qualifying unordered pair is
    returned in both orientations.
    """
    cols = [c for p in points for c in p]
    base = df.select(id_col, *group, *cols)
    for c in cols:
        base = base.filter(F.col(c).isNotNull())
    probe = base
    build = base
    for n, (lat, lon) in enumerate(points):
        probe = probe.withColumn(f"__c{n}", F.explode(_cells(lat, lon, cell_km, km, True)))
        build = build.withColumn(f"__c{n}", F.element_at(_cells(lat, lon, cell_km, km, False), 1))
    other = build.select(F.col(id_col).alias("other_id"), *group,
                         *[F.col(c).alias("o_" + c) for c in cols],
                         *[f"__c{n}" for n in range(len(points))])
    keys = [*group, *[f"__c{n}" for n in range(len(points))]]
    j = probe.join(other, keys, "inner").filter(F.col(id_col) != F.col("other_id"))
    for lat, lon in points:
        d = haversine_km(lat, lon, "o_" + lat, "o_" + lon)
        j = j.filter(d < km if strict else d <= km)
    # the build side holds one cell per point, so each pair meets exactly once
    return j.select(id_col, "other_id", *group)

