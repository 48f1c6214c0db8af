"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.session import materialize


def with_row_number(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with their number in the given order, from 1, in the column ``name``.

    Rows are dealt into sorted ranges and numbered within each.  A table with one row
    for each range adds the rows of the ranges before it.  Rows that are equal in
    ``order`` share a range and get numbers in any order.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranges.join(F.broadcast(offsets), "_range").withColumn(name, number).drop("_range", "_before")
