"""How many requests ask about each cell of the building grid.

A box is a rectangle of cells, but it is never spelt out into them: it adds 1 at its
first corner and takes it back beyond its sides, so that the sum of all corners below
and left of a cell is the number of boxes over it (see ``dominance``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.dominance import sums_below
from zonekit.session import materialize

_SIDES = ("south", "north", "west", "east")


def _corners(rectangle: str, weight: int) -> Column:
    """The four changes that a rectangle of cells makes, none if it is empty or NULL."""
    south, north, west, east = (F.col(rectangle)[side] for side in _SIDES)
    corners = ((south, west, weight), (south, east + 1, -weight), (north + 1, west, -weight), (north + 1, east + 1, weight))
    changes = F.array(*(F.struct(a.alias("a"), b.alias("b"), F.lit(w).alias("weight")) for a, b, w in corners))
    return F.when((south <= north) & (west <= east), changes)


def cell_demand(cells: DataFrame, parsed: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Number of valid ``parsed`` requests with a box over each of ``cells``.

    ``cells`` holds ``cell_lat``, ``cell_lon`` and ``n``.  A box covers all cells from that
    of its lower bounds to that of its upper bounds; an inverted one covers none.  A
    request with two boxes counts once where both cover a cell.
    """
    cells = materialize(cells.select("cell_lat", "cell_lon", "n"))
    edges = cells.agg(F.min("cell_lat"), F.max("cell_lat"), F.min("cell_lon"), F.max("cell_lon")).first()
    if edges[0] is None:
        return cells.withColumn("requests", F.lit(0).cast("bigint"))
    first_lat, last_lat, first_lon, last_lon = edges

    def rectangle(box: str) -> Column:
        """Cells under a box, cut off at the outermost cells with buildings."""

        def cell(bound: str, first: int, last: int) -> Column:
            scaled = F.floor(F.greatest(F.lit(first - 1.0), F.least(F.lit(last + 1.0), F.col(box)[bound] * float(cells_per_degree))))
            return F.greatest(F.lit(first), scaled) if bound.endswith("min") else F.least(F.lit(last), scaled)

        lat = [cell(bound, first_lat, last_lat) - first_lat for bound in ("lat_min", "lat_max")]
        lon = [cell(bound, first_lon, last_lon) for bound in ("lon_min", "lon_max")]
        ordered = (F.col(box)["lat_min"] <= F.col(box)["lat_max"]) & (F.col(box)["lon_min"] <= F.col(box)["lon_max"])
        return F.when(ordered, F.struct(*(side.alias(name) for side, name in zip((*lat, *lon), _SIDES, strict=True))))

    # Stored, so that typing requests is not repeated in each of the many terms below.
    asked = materialize(parsed.where(F.col("error").isNull()).select("box_a", "box_b"))
    asked = materialize(asked.select(rectangle("box_a").alias("one"), rectangle("box_b").alias("two")))
    shared = [join(F.col("one")[side], F.col("two")[side]).alias(side) for side, join in zip(_SIDES, (F.greatest, F.least) * 2, strict=True)]
    both = F.when(F.col("one").isNotNull() & F.col("two").isNotNull(), F.struct(*shared))
    asked = asked.withColumn("both", both)
    none = F.array().cast("array<struct<a:bigint,b:bigint,weight:int>>")
    changes = F.concat(*(F.coalesce(_corners(name, weight), none) for name, weight in (("one", 1), ("two", 1), ("both", -1))))
    corners = asked.select(F.inline(changes)).groupBy("a", "b").agg(F.sum("weight").alias("weight")).where("weight != 0")

    at = [(F.col("cell_lat") - first_lat + 1).alias("a"), (F.col("cell_lon") + 1).alias("b")]
    counted = sums_below(corners, cells.select(*at), last_lat - first_lat + 2)
    return cells.select("*", *at).join(counted, ["a", "b"], "left").select(
        "cell_lat", "cell_lon", "n", F.coalesce("total", F.lit(0)).cast("bigint").alias("requests")
    )
