"""Sums over all points that lie below others in two respects.

For each query ``(a, b)`` the weights of the points with smaller ``a`` and smaller
``b`` are summed, without pairing queries and points.  The whole numbers below ``a``
fall into one block of 2**k numbers for each set bit ``k`` of ``a``.  A point is
counted into its block of every size, a running sum over ``b`` gives the sums of each
block, and a query adds up the blocks that it is made of: at most 1 for each bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _blocks(rows: DataFrame, size: int, asked: bool) -> DataFrame:
    """``rows`` once for each block ``(level, block)`` of ``a`` that they ask for or count in."""
    levels = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max(size, 1).bit_length() - 1))))
    at = F.expr("shiftright(a, level)")
    odd = at.bitwiseAND(F.lit(1)) == 1
    return levels.where(odd if asked else ~odd).withColumn("block", at - 1 if asked else at)


def sums_below(points: DataFrame, queries: DataFrame, size: int, within: Sequence[str] = ()) -> DataFrame:
    """Distinct ``queries`` (``within``, ``a``, ``b``) with the ``total`` weight of the points below them.

    ``points`` has ``a``, ``b`` and ``weight``, and the columns ``within`` which both
    sides must be equal in; ``a`` is a bigint from 0 to ``size``.  Queries without a
    point below them are left out.
    """
    queries = queries.select(*within, "a", "b").distinct()
    asked = _blocks(queries, size, True)
    place = [*within, "level", "block"]
    counted = _blocks(points.select(*within, "a", "b", "weight"), size, False)
    marks = asked.select(*place, "b", F.lit(0).cast("bigint").alias("weight"), F.lit(True).alias("asked"))
    steps = counted.select(*place, "b", F.col("weight").cast("bigint"), F.lit(False).alias("asked")).unionByName(marks)
    steps = steps.groupBy(*place, "b").agg(F.sum("weight").alias("weight"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(*place).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.withColumn("below", F.sum("weight").over(so_far) - F.col("weight")).where("asked AND below != 0")
    return asked.join(sums.select(*place, "b", "below"), [*place, "b"]).groupBy(*within, "a", "b").agg(F.sum("below").alias("total"))


