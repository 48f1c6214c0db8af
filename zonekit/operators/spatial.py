"""Point-in-box selection and the many-box range join.

``zone_join`` finds, in one scan of the buildings, every (box, building) pair
with the building inside the box (all bounds inclusive, bounds as given).
Spark has no range join, and a theta join costs buildings x boxes, so boxes
are cut into grid cells and joined to the one cell of each building by an
equi-join, after which the exact predicate is applied:

* Cells are squares of ``cell_deg * 2**k`` degrees.  Each box picks the
  smallest level ``k`` at which each of its sides spans at most
  ``max_cells_per_axis`` cells (32, so at most 1024 cells per box), so the
  cell table stays proportional to the number of boxes whatever their size.
* A building gets one cell per level in use (usually one or two levels), so
  each (box, building) pair is produced exactly once, without deduplication.
* The cell table is broadcast only when its row count, counted first, is under
  ``broadcast_rows``; otherwise both sides are shuffled on the cell and
  adaptive execution splits hot cells.
* The grid ends far outside of the earth.  For the choice of cells, bounds and
  positions beyond it count as lying on its edge, so boxes with infinite or
  absurdly large bounds are cut like any other.
* The scan is first narrowed to the envelope of the boxes with literal bounds,
  which Parquet can push down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEG = 0.01
MAX_CELLS_PER_AXIS = 32
# About 200 bytes each: 20 MB.
BROADCAST_CELL_ROWS = 100_000
_MAX_LEVEL = 40
_GRID_LIMIT_DEG = 1.0e6


def filter_bbox(buildings: DataFrame, box: Sequence[float], confidence_min: float = 0.0) -> DataFrame:
    """Buildings inside one literal box at or above a confidence threshold.

    ``box`` is ``(lat_min, lat_max, lon_min, lon_max)``; all bounds inclusive,
    so points on an edge or corner are in.  Literal bounds reach the Parquet
    scan as pushed filters.
    """
    lat_min, lat_max, lon_min, lon_max = (float(v) for v in box)
    return buildings.where(
        (F.col("latitude") >= lat_min)
        & (F.col("latitude") <= lat_max)
        & (F.col("longitude") >= lon_min)
        & (F.col("longitude") <= lon_max)
        & (F.col("confidence") >= float(confidence_min))
    )


def inside(prefix: str = "") -> Column:
    return (
        (F.col("latitude") >= F.col(f"{prefix}lat_min"))
        & (F.col("latitude") <= F.col(f"{prefix}lat_max"))
        & (F.col("longitude") >= F.col(f"{prefix}lon_min"))
        & (F.col("longitude") <= F.col(f"{prefix}lon_max"))
    )


def on_grid(degrees: str) -> Column:
    """A bound or position moved to the edge of the grid if it lies beyond; NaN counts as largest."""
    return F.greatest(F.lit(-_GRID_LIMIT_DEG), F.least(F.lit(_GRID_LIMIT_DEG), F.col(degrees)))


def _cell_sizes(cell_deg: float) -> list[float]:
    return [cell_deg * float(2**k) for k in range(_MAX_LEVEL + 1)]


def axis_level(lo: str, hi: str, cell_deg: float, per_axis: int) -> Column:
    """Smallest level whose cells cut ``[lo, hi]`` into at most ``per_axis`` cells.

    An extent ``e`` spans at most ``e / s + 1`` cells of size ``s``, so
    ``s >= e / (per_axis - 1)`` suffices: ``k = ceil(log2(e / ((per_axis - 1) * cell_deg)))``.
    """
    ratio = (on_grid(hi) - on_grid(lo)) / F.lit((per_axis - 1) * cell_deg)
    k = F.when(ratio > 1, F.ceil(F.log2(ratio))).otherwise(F.lit(0))
    return F.least(k, F.lit(_MAX_LEVEL)).cast("int")


def zone_join(
    buildings: DataFrame,
    zones: DataFrame,
    *,
    cell_deg: float = DEFAULT_CELL_DEG,
    max_cells_per_axis: int = MAX_CELLS_PER_AXIS,
    broadcast_rows: int = BROADCAST_CELL_ROWS,
) -> DataFrame:
    """All (zone, building) pairs with the building inside the zone's box.

    ``zones`` holds ``lat_min, lat_max, lon_min, lon_max`` and any other columns
    (ids, thresholds); those other columns are carried to the output next to
    every building column.  A building in overlapping zones appears once per
    zone; repeated building rows once per occurrence; an inverted box matches
    nothing; a zero-width box matches points on its line.
    """
    zone_cols = [c for c in zones.columns if c not in ("lat_min", "lat_max", "lon_min", "lon_max")]
    clash = set(zone_cols) & set(buildings.columns)
    if clash:
        raise ValueError(f"zone columns clash with building columns: {sorted(clash)}")
    sizes = _cell_sizes(cell_deg)
    ordered = (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    level = F.greatest(axis_level("lat_min", "lat_max", cell_deg, max_cells_per_axis), axis_level("lon_min", "lon_max", cell_deg, max_cells_per_axis))
    grid = zones.where(ordered).withColumn("_level", level)
    envelope = {c: F.min(on_grid(c)) if c.endswith("min") else F.max(on_grid(c)) for c in ("lat_min", "lat_max", "lon_min", "lon_max")}
    summary = grid.agg(F.collect_set("_level").alias("levels"), *(e.alias(c) for c, e in envelope.items())).first()
    levels = sorted(summary["levels"] or [])
    if not levels:
        empty = buildings.join(zones.select(*zone_cols), F.lit(False), "inner")
        return empty.select(*buildings.columns, *zone_cols)

    size_of = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col("_level") + 1)

    def span(low: str, high: str) -> Column:
        return F.sequence(F.floor(on_grid(low) / F.col("_size")), F.floor(on_grid(high) / F.col("_size")))

    cells = (
        grid.withColumn("_size", size_of)
        .withColumn("_cy", F.explode(span("lat_min", "lat_max")))
        .withColumn("_cx", F.explode(span("lon_min", "lon_max")))
        .drop("_size")
        .withColumnsRenamed({c: f"_z_{c}" for c in envelope})
    )
    if cells.count() <= broadcast_rows:
        cells = F.broadcast(cells)
    b = buildings
    for bound, (position, edge) in zip(envelope, (("latitude", -1), ("latitude", 1), ("longitude", -1), ("longitude", 1)), strict=True):
        if summary[bound] != edge * _GRID_LIMIT_DEG:
            b = b.where(F.col(position) >= summary[bound] if edge < 0 else F.col(position) <= summary[bound])
    keys = [
        F.struct(
            F.lit(k).alias("_level"),
            F.floor(on_grid("latitude") / F.lit(sizes[k])).alias("_cy"),
            F.floor(on_grid("longitude") / F.lit(sizes[k])).alias("_cx"),
        )
        for k in levels
    ]
    b = b.withColumn("_cell", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    b = b.select("*", "_cell._level", "_cell._cy", "_cell._cx").drop("_cell")
    joined = b.join(cells, ["_level", "_cy", "_cx"], "inner").where(inside("_z_"))
    return joined.select(*buildings.columns, *zone_cols)
