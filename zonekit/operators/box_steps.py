"""Totals of buildings inside many boxes that share their bounds.

People ask for boxes with rounded bounds, so a million boxes may have only some
hundred different bounds on each axis.  Between two neighbouring bounds all buildings
are alike to every box.  Here a building's latitude and longitude become the numbers of
such steps, buildings with equal numbers are added up, and a box is a range of
steps on each axis.  With few different confidences the sums of each one are added up
over a grid of steps, from whose corners a box takes its total.  Otherwise a box is put
together from blocks: a range of whole numbers is made of at most two aligned blocks of
each size.  Either way no box looks at single buildings.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.session import materialize

AXES = {"latitude": ("lat_min", "lat_max"), "longitude": ("lon_min", "lon_max")}
#: Pairs of a latitude and a longitude bound up to which buildings are summed by steps.
MAX_PLACES = 4_000_000
#: Different confidences up to which each has a grid of its own.
MAX_GRIDS = 300
#: Boxes that one task takes from a grid.
GRID_BOXES = 1_000_000
#: Units of the finer of the two whole numbers that hold an area, in one of the coarser.
FINER = 2.0**30


def shared_bounds(boxes: DataFrame, max_places: int = MAX_PLACES) -> dict[str, np.ndarray] | None:
    """The different bounds of ``boxes`` on each axis in order, or None if their pairs are too many."""
    found = {}
    for axis, (low, high) in AXES.items():
        bounds = boxes.select(F.explode(F.array(low, high)).alias("bound")).where("bound IS NOT NULL").distinct()
        found[axis] = np.unique(np.array([row.bound for row in bounds.limit(max_places + 1).collect()], dtype="float64"))
        max_places //= max(1, len(found[axis]))
    return found if max_places else None


def step_of(bounds: np.ndarray) -> Callable[[Column], Column]:
    """Numbers values by ``bounds``: bound ``i`` is step ``2 * i + 1``, and what lies before it is ``2 * i``."""

    @F.pandas_udf("bigint")
    def step(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values, "left") + np.searchsorted(bounds, values, "right"))

    return step


def blocks(low: Column, high: Column, steps: int) -> Column:
    """The aligned blocks (``level``, ``block``) of 2**level numbers that make up ``low`` to ``high``."""
    parts = []
    for level in range(steps.bit_length()):
        first, end = F.shiftright(low + (2**level - 1), level), F.shiftright(high + 1, level)
        for block, odd in ((first, first), (end - 1, end)):
            parts.append(F.when((first < end) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*parts))


def step_totals(buildings: DataFrame, boxes: DataFrame, bounds: dict[str, np.ndarray], totals: list[Column]) -> DataFrame:
    """``totals`` of ``buildings`` by ``box_id`` and ``confidence``: the sums of ``n``, ``area_sum`` and ``area_n``."""
    ordered = (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    asked, cells = boxes.where(ordered), buildings
    for axis, sides in AXES.items():
        step = step_of(bounds[axis])
        asked = asked.withColumns({side: step(F.col(side)) for side in sides})
        cells = cells.withColumn(axis, step(F.col(axis)))
    asked, cells = materialize(asked), materialize(cells.groupBy(*AXES, "confidence").agg(*totals))
    levels = [row.confidence for row in cells.select("confidence").distinct().limit(MAX_GRIDS + 1).collect()]
    area = cells.agg(F.sum(F.abs("area_sum"))).first()[0] or 0.0
    if len(levels) <= MAX_GRIDS and math.isfinite(area):
        return grid_totals(cells, asked, [2 * len(bounds[axis]) + 1 for axis in AXES], levels, area)
    return block_totals(cells, asked, bounds, totals)


def grid_totals(cells: DataFrame, asked: DataFrame, steps: list[int], levels: list[float], area: float) -> DataFrame:
    """Totals of boxes from one grid of running sums for each confidence in ``levels``.

    ``area`` is the sum of all areas without their signs.
    """
    parts = -(-asked.count() // GRID_BOXES)
    each_part = F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias("part")
    each_level = F.explode(F.array(*map(F.lit, levels)).cast("array<double>")).alias("confidence")
    part = F.pmod(F.xxhash64("box_id"), F.lit(max(parts, 1))).cast("int").alias("part")
    boxes = asked.select("*", part).select("*", each_level)
    kind = f"box_id {asked.schema['box_id'].dataType.simpleString()}, confidence double, n bigint, area_sum double, area_n bigint"
    keys = ["confidence", "part"]
    return cells.select("*", each_part).groupBy(*keys).cogroup(boxes.groupBy(*keys)).applyInArrow(_from_corners(steps, area), kind)


def _from_corners(steps: list[int], area: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums the cells of one confidence inside each box.

    Areas are added as whole numbers, a coarse and a fine one, so that differences of
    large sums lose nothing.
    """
    unit = 2.0 ** (math.frexp(area)[1] - 61)

    def sums(cells: pa.Table, boxes: pa.Table) -> pa.Table:
        y, x = (cells[axis].to_numpy() + 1 for axis in AXES)
        south, north, west, east = (boxes[side].to_numpy() for sides in AXES.values() for side in sides)

        def inside(values: np.ndarray) -> np.ndarray:
            grid = np.zeros([size + 1 for size in steps], np.int64)  # sums of all steps before a place
            grid[y, x] = values
            for axis in (0, 1):
                np.cumsum(grid, axis=axis, out=grid)
            return grid[north + 1, east + 1] - grid[south, east + 1] - grid[north + 1, west] + grid[south, west]

        n, area_n = (inside(cells[name].to_numpy()) for name in ("n", "area_n"))
        areas = pc.fill_null(cells["area_sum"], 0.0).to_numpy()
        coarse = np.rint(areas / unit)
        area_sum = inside(coarse) * unit + inside(np.rint((areas - coarse * unit) / unit * FINER)) * (unit / FINER)
        columns = {
            "box_id": boxes["box_id"],
            "confidence": boxes["confidence"],
            "n": pa.array(n),
            "area_sum": pa.array(area_sum, mask=area_n == 0),
            "area_n": pa.array(area_n),
        }
        return pa.table(columns).filter(pa.array(n > 0))

    return sums


def block_totals(cells: DataFrame, asked: DataFrame, bounds: dict[str, np.ndarray], totals: list[Column]) -> DataFrame:
    """Totals of boxes from blocks of steps, for any number of confidences."""
    for axis, sides in AXES.items():
        asked = asked.withColumn(axis, blocks(*(F.col(side) for side in sides), 2 * len(bounds[axis]) + 1))
        used = asked.select(F.explode(f"{axis}.level").alias("level")).distinct().collect()
        levels = F.array(*(F.lit(row.level) for row in used)).cast("array<int>")
        larger = cells.withColumn(f"{axis}_level", F.explode(levels)).withColumn(axis, F.expr(f"shiftright({axis}, {axis}_level)"))
        cells = larger.groupBy(*(c for c in larger.columns if c in (*AXES, "latitude_level", "longitude_level", "confidence"))).agg(*totals)
    for axis in AXES:
        asked = asked.select("*", F.explode(axis).alias("part")).withColumns({axis: F.col("part.block"), f"{axis}_level": F.col("part.level")}).drop("part")
    keys = [*AXES, *(f"{axis}_level" for axis in AXES)]
    # Stored boxes are small, but their blocks are too many to broadcast.
    return asked.select("box_id", *keys).hint("merge").join(cells, keys).groupBy("box_id", "confidence").agg(*totals)
