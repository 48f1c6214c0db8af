"""The next row in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.llm.columns import keep_table


def with_next(rows: DataFrame, cyclic: bool = False) -> DataFrame:
    """Each distinct row as ``this`` with the one that follows it as ``next``, both structs.

    Rows are ordered by their columns from left to right, nulls first.  They are
    dealt into ranges of that order; within a range the next row is found by a
    window, and the last row of a range gets the first of the next range, from a
    table with one row for each range.  The last row of all gets null, or the
    first row if ``cyclic``.  A single row is its own next row when cyclic.
    """
    names = rows.columns
    ranges = rows.distinct().repartitionByRange(*names).select(
        F.spark_partition_id().alias("part"), F.struct(*names).alias("this")
    )
    ranges = keep_table(ranges, "ranges")
    heads = ranges.groupBy("part").agg(F.min("this").alias("head"))
    order = Window.orderBy("part")  # one row for each range
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.lead("head").over(order)
    if cyclic:
        following = F.coalesce(following, F.first("head").over(everything))
    heads = heads.select("part", following.alias("next_head"))
    within = F.lead("this").over(Window.partitionBy("part").orderBy("this"))
    return (
        ranges.withColumn("next", within)
        .join(F.broadcast(heads), "part")
        .select("this", F.coalesce("next", "next_head").alias("next"))
    )
