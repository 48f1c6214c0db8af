"""Text forms of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column) -> Column:
    """Shortest plain decimal that reads back to the same double, with a point.

    ``0.7 -> '0.7'``, ``37.0 -> '37.0'``, ``0.0001 -> '0.0001'``: the fewest
    fraction digits (1 to 17) whose ``%.Nf`` text parses back to ``x``.  Smaller
    values need more digits and get those of Spark's own text behind their zeros.
    """
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(17)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("f")), x),
    )
    first = F.try_element_at(F.filter(candidates, lambda s: s.try_cast("double") == x), F.lit(1))
    return F.when(x.isNotNull(), F.coalesce(first, _written_out(x.cast("string"))))


def _written_out(text: Column) -> Column:
    """A number below 1 in scientific notation, as ``-1.25E-5``, without its exponent: ``-0.0000125``."""
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.|\.?0+$", "")
    zeros = F.regexp_extract(text, r"E-([0-9]+)$", 1).try_cast("int") - 1
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.coalesce(F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), zeros), digits), text)
