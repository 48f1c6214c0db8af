"""Totals from cells against testing every building with every box."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from zonekit.operators import answering, box_steps, pyramid

BOXES = "box_id int, lat_min double, lat_max double, lon_min double, lon_max double"
BUILDINGS = "latitude double, longitude double, area_in_meters double, confidence double"


@pytest.mark.parametrize("by_cells", [False, True])
def test_totals_equal_brute_force(as_table, monkeypatch, by_cells):
    if by_cells:
        monkeypatch.setattr(pyramid, "shared_bounds", lambda boxes: None)
    rng = random.Random(4)
    near = lambda: round(rng.gauss(0, 0.3), rng.choice((2, 3, 7)))  # round positions lie on edges of boxes and cells
    buildings = [(near(), near(), rng.choice((None, 0.0, 12.5)), rng.choice((0.2, 0.7, 0.9))) for _ in range(1_500)]
    buildings += [(2e6, 0.0, 1.0, 0.7), (0.0, float("-inf"), 1.0, 0.7), (89.9, 179.9, 1.0, 0.7)]
    inf = float("inf")
    boxes = [(-inf, inf, -inf, inf), (-90.0, 90.0, -180.0, 180.0), (0.0, inf, -0.1, 0.1), (1.0, -1.0, 0.0, 1.0), (0.5, 0.5, 0.5, 0.5)]
    for _ in range(150):
        size = 10 ** rng.uniform(-4, 0.5)
        south, west = near(), near()
        boxes.append((south, south + size * rng.random(), west, west + size * rng.choice((0.0, 0.01, 1.0))))
    found = pyramid.box_totals(as_table(buildings, BUILDINGS), as_table([(i, *box) for i, box in enumerate(boxes)], BOXES))
    got = {(r.box_id, r.confidence): (r.n, r.area_sum, r.area_n) for r in found.collect()}
    wanted: dict = {}
    for i, (south, north, west, east) in enumerate(boxes):
        for latitude, longitude, area, confidence in buildings:
            if south <= latitude <= north and west <= longitude <= east:
                n, area_sum, area_n = wanted.get((i, confidence), (0, None, 0))
                wanted[i, confidence] = (n + 1, area_sum if area is None else (area_sum or 0.0) + area, area_n + (area is not None))
    assert got == wanted


def test_boxes_with_shared_bounds_never_meet_single_buildings(as_table, monkeypatch):
    monkeypatch.setattr(pyramid, "edge_cells", lambda spans: pytest.fail("buildings are compared with boxes one by one"))
    buildings = as_table([(i / 100, i / 100, 2.0, 0.7) for i in range(100)], BUILDINGS)
    boxes = as_table([(i, i // 10 / 10, 0.9, i % 10 / 10, 0.9) for i in range(100)], BOXES)
    got = {r.box_id: r.n for r in pyramid.box_totals(buildings, boxes).collect()}
    assert got == {i: 91 - 10 * max(i // 10, i % 10) for i in range(100)}


def test_boxes_take_their_totals_from_the_corners_of_grids(as_table, monkeypatch):
    buildings = as_table([(i % 7 / 10, i % 11 / 10, 1e12 if i == 5 else 0.1, i % 3 / 10) for i in range(300)], BUILDINGS)
    boxes = as_table([(i, i % 5 / 10, 0.4 + i % 3 / 10, i % 7 / 10, 0.8) for i in range(60)], BOXES)
    found = lambda: {(r.box_id, r.confidence): (r.n, r.area_n, pytest.approx(r.area_sum, rel=1e-12)) for r in pyramid.box_totals(buildings, boxes).collect()}
    with monkeypatch.context() as patch:
        patch.setattr(box_steps, "MAX_GRIDS", 0)
        by_blocks = found()
    monkeypatch.setattr(box_steps, "GRID_BOXES", 7)
    monkeypatch.setattr(box_steps, "blocks", lambda *_: pytest.fail("boxes are put together from blocks"))
    assert len(by_blocks) > 100
    got = {(r.box_id, r.confidence): (r.n, r.area_n, r.area_sum) for r in pyramid.box_totals(buildings, boxes).collect()}
    assert got == by_blocks


def test_bounds_are_shared_up_to_a_number_of_pairs(as_table):
    boxes = as_table([(1, 0.0, 1.0, 5.0, 6.0), (2, 0.0, 2.0, 5.0, 6.0)], BOXES)
    assert {axis: list(bounds) for axis, bounds in box_steps.shared_bounds(boxes, 6).items()} == {"latitude": [0, 1, 2], "longitude": [5, 6]}
    assert box_steps.shared_bounds(boxes, 5) is None


def test_blocks_fill_a_range_once(spark):
    ranges = spark.range(40).selectExpr("id AS low").join(spark.range(40).selectExpr("id AS high"), F.expr("low <= high"))
    for row in ranges.select("*", box_steps.blocks(F.col("low"), F.col("high"), 40).alias("parts")).collect():
        numbers = [n for part in row.parts for n in range(part.block << part.level, (part.block + 1) << part.level)]
        assert sorted(numbers) == list(range(row.low, row.high + 1))


def test_cells_of_a_box_are_bounded_and_join_without_gaps(as_table):
    boxes = [(i, -1.0, -1.0 + 3.0**-i, 30.0, 30.0 + 2.0**-i) for i in range(12)]
    spans = pyramid._spans(as_table(boxes, BOXES))
    finest = F.pow(F.lit(4.0), F.col("level"))
    cells = pyramid.inner_cells(spans).unionByName(pyramid.edge_cells(spans).select("box_id", "level", "cy", "cx"))
    covered = {r.box_id: (r.cells, r.area) for r in cells.groupBy("box_id").agg(F.count("*").alias("cells"), F.sum(finest).alias("area")).collect()}
    for span in spans.collect():
        rows, columns = span.cell_lat_max - span.cell_lat_min + 1, span.cell_lon_max - span.cell_lon_min + 1
        assert covered[span.box_id][1] == rows * columns * 4.0**span.level
        assert covered[span.box_id][0] <= 8 * pyramid.CELLS_PER_AXIS


@pytest.mark.parametrize("cuts", [[0.7], [0.0, 0.5, 0.7, 1.0], [i / 37 for i in range(38)]])
def test_confidences_are_rounded_down(as_table, cuts):
    values = [-1.0, 0.0, 0.2, 0.5, 0.7, 0.70001, 1.0, 3.0, *cuts]
    table = as_table([(v,) for v in values], "v double")
    for row in table.select("v", pyramid.floor_to(F.col("v"), cuts).alias("cut")).collect():
        assert row.cut == max((c for c in cuts if c <= row.v), default=None)


def test_summed_areas_do_not_depend_on_the_order_of_buildings(as_table):
    rows = [(i % 10 / 10, i % 9 / 10, i * 0.1003, i % 10 / 10) for i in range(900)]
    zones = as_table([("a", 0.1, 0.8, 0.1, 0.7)], "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double")
    one, other = (sorted(answering.zone_responses(as_table(order, BUILDINGS), zones, 0.2, 5).collect()) for order in (rows, rows[::-1]))
    assert one == other


def test_answers_do_not_depend_on_rounding(as_table, monkeypatch):
    rng = random.Random(6)
    buildings = as_table([(rng.random(), rng.random(), 8.0, rng.choice((0.0, 0.6, 0.7, 1.0, 1.2, rng.random()))) for _ in range(600)], BUILDINGS)
    zones = as_table([("a", 0.1, 0.8, 0.1, 0.7), ("b", 0.0, 1.0, 0.0, 1.0)], "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double")
    rounded = answering.zone_responses(buildings, zones, 0.7, 7).collect()
    monkeypatch.setattr(answering, "MAX_CUTS", 0)
    assert sorted(rounded) == sorted(answering.zone_responses(buildings, zones, 0.7, 7).collect())
