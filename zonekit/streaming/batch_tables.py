"""Tables written by ``foreachBatch``: one folder per micro-batch, newest row per key wins.

Spark replays a failed micro-batch with the same id, the same input and the
same restored state, so writing batch ``N`` into ``batch_id=N`` with overwrite
is idempotent: a replay replaces the partial or complete earlier attempt with
the same rows.  A streaming aggregation in update mode emits the full current
value of each changed key, so the table's value of a key is its row in the
highest batch that holds it.  Other tables hold what each batch adds, and their
values are sums over all batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.sources.stored_tables import list_children, path_exists

BATCH_COL = "batch_id"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def write_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    prefix = f"{BATCH_COL}="
    return sorted(int(n[len(prefix):]) for n in list_children(spark, table_dir) if n.startswith(prefix))


def read_batches(spark: SparkSession, table_dir: str, ddl: str, before: int | None = None) -> DataFrame:
    """All written rows with their ``batch_id``; only batches below ``before`` when given."""
    schema = f"{ddl}, {BATCH_COL} bigint"
    if not committed_batches(spark, table_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table_dir)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    return rows


def first_arrivals(batch: DataFrame, ledger_dir: str, ddl: str, batch_id: int, now: dt.datetime | None = None) -> DataFrame:
    """The batch's rows whose ``request_id`` has not arrived before, once each, with ``arrived_at``.

    They are kept in the ledger under ``ledger_dir``, partitioned by the UTC day of
    ``ts``.  Copies of a request share its ``ts``, so only the days that the batch
    touches are searched, and however late a request comes it is found new or
    repeated.  A batch that is replayed after its rows were written gets the same
    rows and the same ``arrived_at`` again.  ``now`` sets the time of arrival.
    """
    spark = batch.sparkSession
    schema = f"{ddl}, arrived_at timestamp, day date"
    folder = batch_folder(ledger_dir, batch_id)
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        day = F.coalesce(F.to_date("ts"), F.lit(dt.date(1970, 1, 1)))
        arrived = F.lit(now or dt.datetime.now(dt.timezone.utc))
        rows = batch.dropDuplicates(["request_id"]).withColumns({"arrived_at": arrived, "day": day})
        days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
        seen = read_batches(spark, ledger_dir, schema, before=batch_id).where(F.col("day").isin(days)).select("day", "request_id")
        new = rows.join(seen, ["day", "request_id"], "left_anti").select(*batch.columns, "arrived_at", "day")
        new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
    return spark.read.schema(schema).parquet(folder).drop("day")


def read_sums(spark: SparkSession, table_dir: str, ddl: str, keys: Sequence[str]) -> DataFrame:
    """The sum of each value over all batches, for tables whose batches hold what they add."""
    rows = read_batches(spark, table_dir, ddl)
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in values))


def read_latest(spark: SparkSession, table_dir: str, ddl: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key: one aggregate over the written batches."""
    rows = read_batches(spark, table_dir, ddl)
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_batches(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch of a stream with its number to ``handle``."""
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
