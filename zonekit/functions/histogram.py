"""Equal-width buckets over [0, 1] with the exact edges of a linspace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_edge(i: Column, bins: Column) -> Column:
    """Edge ``i`` of ``bins`` buckets: the double ``i * (1.0 / bins)``, the last exactly 1.0."""
    return F.when(i == bins, F.lit(1.0)).otherwise(i.cast("double") * (F.lit(1.0) / bins.cast("double")))


def bucket_of(c: Column, bins: Column) -> Column:
    """Bucket of confidence ``c``: the ``i`` with ``edge(i) <= c < edge(i+1)``.

    The last bucket also takes ``c = 1.0``; values below 0 or above 1 get NULL.
    The first guess ``floor(c * bins)`` can be one off because the edges are
    rounded doubles (``0.6`` lies below edge 3 of five, ``0.6000000000000001``),
    so it is corrected by comparing ``c`` with the neighbouring edges.
    """
    last = bins - 1
    guess = F.least(F.floor(c * bins).cast("int"), last)
    down = F.when(c < bucket_edge(guess, bins), guess - 1).otherwise(guess)
    fixed = F.when((down < last) & (c >= bucket_edge(down + 1, bins)), down + 1).otherwise(down)
    return F.when((c >= 0) & (c <= 1), fixed)
