"""Proposed zones against a flood fill over a small grid."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from zonekit.operators.built_up_areas import propose_zones
from zonekit.operators.ranking import with_row_number

DDL = "latitude double, longitude double, area_in_meters double, confidence double"
COLUMNS = ("zone_id", "zone_rank", "lat_min", "lat_max", "lon_min", "lon_max", "total_edificios")


def flood_fill(rows, confidence_min):
    cells = Counter(
        (math.floor(lat * 200), math.floor(lon * 200)) for lat, lon, _, conf in rows if conf >= confidence_min and math.isfinite(lat) and math.isfinite(lon)
    )
    dense = {cell: n for cell, n in cells.items() if n * len(cells) >= 2 * sum(cells.values())}
    groups, waiting = [], set(dense)
    while waiting:
        group, edge = set(), [waiting.pop()]
        while edge:
            i, j = edge.pop()
            group.add((i, j))
            near = {(i + a, j + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & waiting
            waiting -= near
            edge += near
        groups.append((-sum(dense[c] for c in group), min(group), group))
    zones = []
    for rank, (total, _, group) in enumerate(sorted(groups), 1):
        rows, columns = zip(*group)
        zones.append((f"P{rank}", rank, min(rows) / 200, (max(rows) + 1) / 200, min(columns) / 200, (max(columns) + 1) / 200, -total))
    return zones


def zones_of(table, confidence_min=0.7):
    return [tuple(r) for r in propose_zones(table, confidence_min).select(*COLUMNS).orderBy("zone_rank").collect()]


def test_zones_equal_a_flood_fill(as_table):
    rng = random.Random(3)
    rows = [(rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1), 1.0, rng.choice((0.6, 0.7, 0.9))) for _ in range(1_500)]
    for _ in range(12):  # winding streets
        lat, lon = rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1)
        for _ in range(25):
            lat, lon = lat + rng.uniform(-0.005, 0.005), lon + rng.uniform(-0.005, 0.005)
            rows += [(lat, lon, None, 0.8)] * 6
    rows += [(math.inf, 0.0, 1.0, 0.9), (1e300, -1e300, 1.0, 0.9)]
    wanted = flood_fill(rows, 0.7)
    assert len(wanted) > 5 and zones_of(as_table(rows, DDL)) == wanted
    assert zones_of(as_table(rows * 2, DDL)) == [(*zone[:-1], 2 * zone[-1]) for zone in wanted]


def test_single_cells_and_no_buildings(as_table):
    assert zones_of(as_table([], DDL)) == []
    assert zones_of(as_table([(0.001, 0.001, 1.0, 0.9)], DDL)) == []  # no cell has twice the mean of itself
    rows = [(0.001, 0.001, 1.0, 0.9)] * 9 + [(1.001 + i, 0.001, 1.0, 0.9) for i in range(9)]
    assert zones_of(as_table(rows, DDL)) == [("P1", 1, 0.0, 0.005, 0.0, 0.005, 9)]


def test_row_numbers_follow_the_order(spark):
    rows = with_row_number(spark.range(5_000).withColumn("group", F.col("id") % 7), "number", F.desc("group"), F.asc("id")).collect()
    assert [r.number for r in sorted(rows, key=lambda r: (-r.group, r.id))] == list(range(1, 5_001))
