"""Versions of the data set: buildings and the stored answers that hold for them.

A version is one row that names folders of buildings, folders of answers and the
namespace in use.  New folders are written first and change nothing for readers; the
row that names them is committed last, so readers see either the old buildings with
the old answers or the new ones with the new answers, also if a job stops half-way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zonekit.sources.buildings import NUMERIC, clean_buildings
from zonekit.sources.stored_tables import STORE_COLUMNS, read_current, write_version

VERSION_DDL = "namespace string, buildings array<string>, answers array<string>"


def make_current(spark: SparkSession, root: str, namespace: str, buildings: Sequence[str], answers: Sequence[str]) -> None:
    """Switch readers of the data set at ``root`` to the given folders."""
    write_version(spark.createDataFrame([(namespace, list(buildings), list(answers))], VERSION_DDL).coalesce(1), root)


def _union(spark: SparkSession, folders: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, (spark.read.parquet(folder).select(*columns) for folder in folders))


def read_data_set(spark: SparkSession, root: str) -> tuple[str, DataFrame, DataFrame]:
    """The namespace in use, the clean buildings and the result store of the current version."""
    version = read_current(spark, root).first()
    buildings = clean_buildings(_union(spark, version.buildings, NUMERIC))
    return version.namespace, buildings, _union(spark, version.answers, STORE_COLUMNS)
