"""A partitioned Parquet table with one row per key, merged by upsert.

Each load is merged in two Spark write jobs:

* inserts: incoming keys not in the table are appended into their partitions;
* updates: keys present with different content rewrite only the partitions
  that hold them (dynamic partition overwrite of a checkpointed new content).

Both steps compare against the table joined on ``(partition column, key)``:
the rows of one key always share the partition value (it is derived from the
key's content), and the join on the partition column lets Spark prune the
table to the partitions the load touches (dynamic partition pruning), so a
load reads the table's keys of its own days or runs only, not the whole
history.  Re-running a load finds every key present and unchanged, so it
writes nothing: loads are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.session import shared_dir
from zonekit.sources.stored_tables import list_children, path_exists


@dataclass(frozen=True)
class MergeResult:
    inserted: int
    updated: int


def _has_data(spark: SparkSession, table_dir: str) -> bool:
    return path_exists(spark, table_dir) and any(not n.startswith(("_", ".")) for n in list_children(spark, table_dir))


class KeyedTable:
    """A table at ``table_dir`` keyed by ``key`` and partitioned by ``partition_col``.

    ``ddl`` is the full schema, partition column included; it is given on
    every read so partition values keep their declared type.
    """

    def __init__(self, spark: SparkSession, table_dir: str, ddl: str, key: str, partition_col: str):
        self.spark = spark
        self.path = table_dir.rstrip("/")
        self.ddl = ddl
        self.key = key
        self.partition_col = partition_col

    def read(self) -> DataFrame:
        if not _has_data(self.spark, self.path):
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(self.path)

    def _columns(self) -> list[str]:
        return [f.name for f in self.spark.createDataFrame([], self.ddl).schema.fields]

    def merge(self, incoming: DataFrame) -> MergeResult:
        """Upsert ``incoming`` (all columns of ``ddl``) by key."""
        cols = self._columns()
        shared_dir(self.spark)
        load = incoming.select(*cols).dropDuplicates([self.key]).checkpoint(eager=True)
        on = [self.partition_col, self.key]
        if not _has_data(self.spark, self.path):
            load.hint("rebalance", self.partition_col).write.mode("append").partitionBy(self.partition_col).parquet(self.path)
            return MergeResult(inserted=load.count(), updated=0)
        current = self.read()
        content = [c for c in cols if c not in on]
        old = current.select(*on, F.struct(*content).alias("_old"))
        joined = load.join(old, on, "left").checkpoint(eager=True)
        inserts = joined.where(F.col("_old").isNull()).select(*cols)
        changed = joined.where(F.col("_old").isNotNull() & ~F.struct(*content).eqNullSafe(F.col("_old"))).select(*cols)
        n_changed = changed.count()
        if n_changed:
            touched = changed.select(self.partition_col).distinct()
            kept = current.join(touched, self.partition_col, "left_semi").join(changed.select(*on), on, "left_anti")
            rewritten = kept.select(*cols).unionByName(changed).checkpoint(eager=True)
            (
                rewritten.hint("rebalance", self.partition_col)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.partition_col)
                .parquet(self.path)
            )
        n_inserted = inserts.count()
        if n_inserted:
            inserts.hint("rebalance", self.partition_col).write.mode("append").partitionBy(self.partition_col).parquet(self.path)
        return MergeResult(inserted=n_inserted, updated=n_changed)
