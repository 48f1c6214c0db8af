"""Strict parsing of numbers held as text (request parameters, CSV cells)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# A decimal number with surrounding white space, the number in group 1.
PADDED_DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def compact_double(text: Column) -> Column:
    """The finite double written in ``text``, or NULL; ``text`` is read once.

    White space around the number is ignored; ``12,5``, ``abc``, ``nan``, ``inf``,
    an empty text and values that overflow to infinity give NULL.  The regular expression both trims and validates; only an overflow to
    infinity needs a second look at the value.  Small expressions matter when
    the optimizer copies them into pushed-down filters.
    """
    value = F.regexp_extract(text, PADDED_DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def strict_int(text: Column) -> Column:
    """The integer written in digits (optional sign) in ``text``, or NULL."""
    t = trim_space(text)
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("bigint"))
