"""Contiguous built-up areas, proposed as named zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.operators.components import connected_components
from zonekit.operators.ranking import with_row_number
from zonekit.session import materialize, shared_dir

#: Cells along one degree.
CELLS_PER_DEGREE = 200
#: Buildings in a dense cell, as a multiple of the mean of all cells with buildings.
DENSE = 2
#: Half of the eight cells around a cell; the other half has it as a neighbour.
NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def dense_cells(buildings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, dense: int = DENSE) -> DataFrame:
    """``cell`` (its row ``i`` and column ``j``) and ``n`` of the cells with ``dense`` times the mean number of buildings.

    Cell numbers are doubles, so that no finite position is too large for them.
    """
    i, j = (F.floor(F.col(c) * cells_per_degree).cast("double") for c in ("latitude", "longitude"))
    cells = materialize(buildings.groupBy(F.struct(i.alias("i"), j.alias("j")).alias("cell")).agg(F.count("*").alias("n")))
    mean = cells.agg(F.sum("n").alias("total"), F.count("*").alias("cells"))  # one row
    return cells.join(F.broadcast(mean), F.col("n") * F.col("cells") >= dense * F.col("total")).select("cell", "n")


def propose_zones(buildings: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """One zone for each group of dense cells that touch by an edge or a corner.

    ``buildings`` are clean; those below ``confidence_min`` or at an infinite position
    do not count, repeated rows do.  A zone is the bounding box of its cells, so zones
    may overlap.  ``total_edificios`` counts the buildings in its cells, by which zones
    are ranked; of equal ones, that with the southernmost and then westernmost cell
    comes first.  Without buildings there are no zones.
    """
    shared_dir(buildings.sparkSession)
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    cells = materialize(dense_cells(buildings.where(finite & (F.col("confidence") >= confidence_min))))
    steps = F.array(*(F.struct((F.col("cell.i") + i).alias("i"), (F.col("cell.j") + j).alias("j")) for i, j in NEIGHBOURS))
    links = cells.select(F.col("cell").alias("a"), F.explode(steps).alias("b"))
    links = links.join(cells.select(F.col("cell").alias("b")), "b", "left_semi").select("a", "b")
    # A root is listed once for itself, and as the smallest cell of its group it has the lowest (i, j).
    roots = connected_components(links).distinct().withColumnRenamed("node", "cell")
    groups = cells.join(roots, "cell", "left").groupBy(F.coalesce("root", "cell").alias("first_cell"))
    zones = groups.agg(
        (F.min("cell.i") / CELLS_PER_DEGREE).alias("lat_min"),
        ((F.max("cell.i") + 1) / CELLS_PER_DEGREE).alias("lat_max"),
        (F.min("cell.j") / CELLS_PER_DEGREE).alias("lon_min"),
        ((F.max("cell.j") + 1) / CELLS_PER_DEGREE).alias("lon_max"),
        F.sum("n").alias("total_edificios"),
    )
    ranked = with_row_number(zones, "zone_rank", F.desc("total_edificios"), F.asc("first_cell"))
    rank = F.col("zone_rank").cast("int")
    return ranked.select(
        F.concat(F.lit("P"), rank).alias("zone_id"), rank.alias("zone_rank"), "lat_min", "lat_max", "lon_min", "lon_max", "total_edificios"
    )
