"""Building detections: reading, cleaning and load checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("latitude", "longitude", "confidence")
NUMERIC = ("latitude", "longitude", "area_in_meters", "confidence")


def usable(c: Column) -> Column:
    """Neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def clean_buildings(buildings: DataFrame) -> DataFrame:
    """Keep rows with a usable position and confidence; a NaN area becomes NULL.

    Repeated rows, zero areas, confidences outside [0, 1] and positions outside
    every zone are all kept.  A missing area still counts as a building.
    """
    kept = buildings.where(usable(F.col("latitude")) & usable(F.col("longitude")) & usable(F.col("confidence")))
    return kept.withColumn("area_in_meters", F.nanvl(F.col("area_in_meters"), F.lit(None).cast("double")))


def load_summary(buildings: DataFrame) -> DataFrame:
    """Rows read, rows kept by ``clean_buildings`` and why the others were dropped."""
    pos = usable(F.col("latitude")) & usable(F.col("longitude"))
    conf = usable(F.col("confidence"))
    return buildings.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(pos & conf).alias("rows_kept"),
        F.count_if(~pos).alias("missing_position"),
        F.count_if(pos & ~conf).alias("missing_confidence"),
    )


def duplicate_detections(buildings: DataFrame, tile_col: str = "tile_id") -> DataFrame:
    """Per source tile: rows, distinct rows and exact repeats.

    Rows are compared on all columns with NULL equal to NULL and NaN equal to
    NaN (Spark's grouping semantics).  Grouping by every column spreads a dense
    tile over many tasks; the second aggregation only sees one row per
    distinct building row.
    """
    per_row = buildings.groupBy(*buildings.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(tile_col).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
