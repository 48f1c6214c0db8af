"""Arrow functions as Spark columns, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from zonekit.session import new_output_dir


def arrow_column(function: Callable[..., pa.Array], kind: pa.DataType) -> Callable:
    """A column function that runs ``function`` on Arrow arrays, once per row.

    It is marked as not deterministic so that Spark does not copy the call into
    every filter and projection that reads a field of its result.
    """
    return F.arrow_udf(function, from_arrow_type(kind)).asNondeterministic()


def keep_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return the stored table.

    Later steps read the files, so a lost executor costs none of the work done.
    """
    folder = new_output_dir(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
