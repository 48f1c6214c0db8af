"""Boxes with huge, infinite or missing bounds are joined like any other box."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonekit.operators.spatial import zone_join

INF, NAN = float("inf"), float("nan")
PLACES = [(0.5, 0.5), (-89.0, 170.0), (45.0, -120.0), (3e7, 0.5)]
BOXES = [
    (-INF, INF, -INF, INF),
    (-1e9, 1e9, -1e9, 1e9),
    (0.0, INF, 0.0, 1.0),
    (0.0, NAN, 0.0, 1.0),
    (NAN, 1.0, 0.0, 1.0),
    (None, 1.0, 0.0, 1.0),
    (1.0, 0.0, 0.0, 1.0),
    (0.5, 0.5, 0.5, 0.5),
    (2e7, 4e7, 0.0, 1.0),
]


def test_every_kind_of_bound(spark):
    buildings = spark.createDataFrame([(i, *p) for i, p in enumerate(PLACES)], "building int, latitude double, longitude double")
    boxes = spark.createDataFrame([(i, *b) for i, b in enumerate(BOXES)], "box int, lat_min double, lat_max double, lon_min double, lon_max double")
    found = sorted(tuple(r) for r in zone_join(buildings, boxes).select("box", "building").collect())
    inside = F.expr("latitude >= lat_min and latitude <= lat_max and longitude >= lon_min and longitude <= lon_max")
    assert found == sorted(tuple(r) for r in buildings.crossJoin(boxes).where(inside).select("box", "building").collect())
    assert len(found) == 4 + 4 + 2 + 2 + 1 + 1


def test_more_huge_boxes_than_fit_a_broadcast_of_single_boxes(spark):
    buildings = spark.createDataFrame([(0.5, 0.5)], "latitude double, longitude double")
    boxes = spark.range(10_001).select(
        "id", F.lit(-INF).alias("lat_min"), (F.col("id") * 1e6).alias("lat_max"), F.lit(-2e9).alias("lon_min"), F.lit(2e9).alias("lon_max")
    )
    assert zone_join(buildings, boxes).count() == 10_000
