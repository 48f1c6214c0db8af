"""Comparing query results as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections.abc import Iterable

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and math.isnan(v):
            return (1, math.inf)
        return (1, float(f"{v:.12g}"))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, int) and isinstance(b, int) and not isinstance(a, bool) and not isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows: Iterable, columns: list[str]) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            out.append(tuple(_norm(d[c]) for c in columns))
        else:
            out.append(tuple(_norm(x) for x in r))
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def assert_same_rows(spark_df, expected_rows: list[tuple], columns: list[str] | None = None) -> None:
    """Assert the DataFrame holds exactly ``expected_rows`` (any order)."""
    columns = columns or spark_df.columns
    got = normalise(spark_df.collect(), columns)
    want = normalise(expected_rows, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row mismatch:\n got  {g}\n want {w}"


def assert_matches_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Compare a Spark result with a DuckDB statement, column names included."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    assert names == spark_df.columns, f"columns {spark_df.columns} != {names}"
    assert_same_rows(spark_df, rows, names)
