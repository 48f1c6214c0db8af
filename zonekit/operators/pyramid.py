"""Totals of buildings inside many boxes, from cells of several sizes.

Counting the buildings of every box one by one costs boxes x buildings.  Here each
building is counted once into cells of ``FINEST_DEG`` degrees and of every doubled
size.  A box takes the totals of the largest cells that lie inside it, and only the
cells that its edge cuts look at buildings.  The finest cells of a box are chosen
so that it spans at most ``CELLS_PER_AXIS`` of them, so its number of cells is bounded
and the buildings near its edge are a fixed share of all.

A cell lies inside a box if it is strictly between the cells of the box's bounds on
both axes; division and rounding keep the order of numbers, so this is exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.box_steps import shared_bounds, step_totals
from zonekit.operators.spatial import BROADCAST_CELL_ROWS, axis_level, inside, on_grid
from zonekit.session import materialize

FINEST_DEG = 0.01 / 32
CELLS_PER_AXIS = 16
#: Sizes above a box's finest cells in which it can hold a whole cell.
COARSER = 4
BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def floor_to(value: Column, cuts: Iterable[float]) -> Column:
    """The greatest of ``cuts`` that is not above ``value``, or NULL, found by halving."""
    ordered = sorted(set(cuts))

    def within(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(ordered[low])
        middle = (low + high) // 2
        return F.when(value >= ordered[middle], within(middle, high)).otherwise(within(low, middle))

    return F.when(value >= ordered[0], within(0, len(ordered)))


def _steps(low: Column, high: Column) -> Column:
    """The whole numbers from ``low`` to ``high``; none if they are the wrong way round."""
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))


def _spans(boxes: DataFrame) -> DataFrame:
    """``box_id`` with its finest ``level`` and the cells of its bounds there; inverted boxes hold nothing."""
    ordered = (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    axes = (("lat_min", "lat_max"), ("lon_min", "lon_max"))
    level = F.greatest(*(axis_level(low, high, FINEST_DEG, CELLS_PER_AXIS) for low, high in axes))
    cells = [F.floor(on_grid(bound) / (FINEST_DEG * F.pow(F.lit(2.0), "level"))).alias(f"cell_{bound}") for bound in BOUNDS]
    return boxes.where(ordered).withColumn("level", level).select("box_id", *BOUNDS, "level", *cells)


def edge_cells(spans: DataFrame) -> DataFrame:
    """The finest cells of each box that its edge touches: ``box_id``, the bounds, ``level``, ``cy``, ``cx``."""
    south, north, west, east = (F.col(f"cell_{bound}") for bound in BOUNDS)
    rows = spans.withColumn("cy", F.explode(_steps(south, north)))
    whole_row = (F.col("cy") == south) | (F.col("cy") == north)
    columns = F.when(whole_row, _steps(west, east)).otherwise(F.array_distinct(F.array(west, east)))
    return rows.select("box_id", *BOUNDS, "level", "cy", F.explode(columns).alias("cx"))


def inner_cells(spans: DataFrame) -> DataFrame:
    """The largest cells inside each box, which together fill all within its edge cells: ``box_id, level, cy, cx``."""

    def bounds(more: Column) -> list[Column]:
        """First and last cell strictly inside, on both axes, among cells ``more`` sizes larger."""
        south, north, west, east = (F.expr(f"shiftright(cell_{bound}, more + {more})") for bound in BOUNDS)
        return [south + 1, north - 1, west + 1, east - 1]

    sizes = spans.withColumn("more", F.explode(F.sequence(F.lit(0), F.lit(COARSER))))
    south, north, west, east = bounds(0)
    # The cells of the next size that lie inside, as cells of this size.
    next_south, next_north, next_west, next_east = (2 * cell + side for cell, side in zip(bounds(1), (0, 1, 0, 1), strict=True))
    rows = sizes.withColumn("cy", F.explode(_steps(south, north)))
    covered = F.col("cy").between(next_south, next_north) & (next_west <= next_east)
    beside = F.concat(_steps(west, next_west - 1), _steps(next_east + 1, east))
    columns = F.when(covered, beside).otherwise(_steps(west, east))
    return rows.select("box_id", (F.col("level") + F.col("more")).alias("level"), "cy", F.explode(columns).alias("cx"))


def _cell(level: int) -> list[Column]:
    size = FINEST_DEG * 2.0**level
    return [F.floor(on_grid("latitude") / size).alias("cy"), F.floor(on_grid("longitude") / size).alias("cx")]


def _checked(cells: DataFrame) -> DataFrame:
    """``cells`` stored, and broadcast if they are few."""
    stored = materialize(cells)
    return F.broadcast(stored) if stored.count() <= BROADCAST_CELL_ROWS else stored


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "area_sum", "area_n")]


def box_totals(buildings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Buildings inside each box by confidence: ``box_id, confidence, n, area_sum, area_n``.

    ``boxes`` holds ``box_id`` and the four bounds, all inclusive.  The fewer different
    confidences there are, the smaller the cells' totals: round them down to the steps
    that matter first (see ``floor_to``).  Boxes without buildings give no rows.  Boxes
    that share few bounds are summed by the steps between these (see ``box_steps``).
    """
    counted = buildings.select(
        "latitude", "longitude", "confidence", F.lit(1).alias("n"), F.col("area_in_meters").alias("area_sum"), F.col("area_in_meters").isNotNull().cast("int").alias("area_n")
    )
    bounds = shared_bounds(boxes)
    if bounds is not None:
        return step_totals(counted, boxes, bounds, _totals())
    return cell_totals(counted, boxes)


def cell_totals(counted: DataFrame, boxes: DataFrame) -> DataFrame:
    """``box_totals`` by cells, for boxes with any bounds; ``counted`` holds the values of each building."""
    spans = materialize(_spans(boxes))
    levels = sorted(row.level for row in spans.select("level").distinct().collect()) or [0]  # at most 41
    finest = counted.groupBy(*_cell(levels[0]), "confidence").agg(*_totals())
    more = F.explode(F.sequence(F.lit(0), F.lit(levels[-1] - levels[0] + COARSER))).alias("more")
    sizes = finest.select("*", more).withColumns({c: F.expr(f"shiftright({c}, more)") for c in ("cy", "cx")})
    cells = sizes.groupBy((F.col("more") + levels[0]).alias("level"), "cy", "cx", "confidence").agg(*_totals())

    places = F.array(*(F.struct(F.lit(level).alias("level"), *_cell(level)) for level in levels))
    placed = counted.select("*", F.inline(places))
    names = ["box_id", "confidence", "n", "area_sum", "area_n"]
    at_edge = placed.join(_checked(edge_cells(spans)), ["level", "cy", "cx"]).where(inside())
    within = cells.join(_checked(inner_cells(spans)), ["level", "cy", "cx"])
    return at_edge.select(*names).unionByName(within.select(*names)).groupBy("box_id", "confidence").agg(*_totals())
