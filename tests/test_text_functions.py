"""Plain decimal texts of numbers of every size."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from zonekit.functions.text import plain_decimal


def test_texts_are_plain_and_read_back(as_table):
    rng = random.Random(1)
    values = [0.7, 37.0, 0.0, -2.89, 1.2345678901234568e-05, -1e-20, 5e-324, 1e22, 2.5e-5, 1.0000000000000002e-07, float("inf")]
    values += [rng.choice((1, -1)) * rng.random() * 10.0 ** rng.randint(-30, 5) for _ in range(300)]
    found = {r.v: r.text for r in as_table([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("text")).collect()}
    assert found.pop(float("inf")) == "Infinity"
    for value, text in found.items():
        assert float(text) == value and "." in text and not set(text) - set("-.0123456789")
        if value and abs(value) < 1:
            shortest = format(Decimal(repr(value)), "f")
            assert len(text) <= len(shortest) + 1
    assert found[1.2345678901234568e-05] == "0.000012345678901234568" and found[-1e-20] == "-0.00000000000000000001"
