"""Incremental loads: merge deliveries of raw requests and of the request log into keyed tables.

Deliveries may overlap and repeat rows; each load upserts by ``request_id``,
so after loads that together cover the data the table holds each request once,
and loading the same delivery again writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.geometry import BOX_DDL
from zonekit.operators import requests as rq
from zonekit.sources.keyed_table import KeyedTable, MergeResult

REQUEST_COLUMNS = ("request_id", "ts", "query_type", "box_a", "box_b", "confidence_min", "bins", "error")
REQUEST_TABLE_DDL = (
    f"request_id bigint, ts timestamp, query_type string, box_a {BOX_DDL}, box_b {BOX_DDL}, "
    "confidence_min double, bins int, error string, day date"
)
LOG_COLUMNS = (
    "request_id", "ts", "run_id", "query_type", "zone_id", "zone_b_id", "confidence_min", "bins", "latency_ms", "status",
)
LOG_TABLE_DDL = (
    "request_id bigint, ts timestamp, query_type string, zone_id string, zone_b_id string, "
    "confidence_min double, bins int, latency_ms double, status string, run_id string"
)
_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def request_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Typed requests keyed by ``request_id``, partitioned by UTC day of ``ts``."""
    return KeyedTable(spark, table_dir, REQUEST_TABLE_DDL, "request_id", "day")


def log_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Logged requests keyed by ``request_id``, partitioned by ``run_id``."""
    return KeyedTable(spark, table_dir, LOG_TABLE_DDL, "request_id", "run_id")


def load_request_delivery(spark: SparkSession, delivery: DataFrame, table_dir: str) -> MergeResult:
    """Type and validate one delivery of raw requests and upsert it; invalid rows keep their error."""
    typed = rq.parse_requests(delivery).withColumn("day", utc_day(F.col("ts")))
    return request_table(spark, table_dir).merge(typed)


def load_log_delivery(spark: SparkSession, delivery: DataFrame, table_dir: str) -> MergeResult:
    """Upsert one delivery of request-log rows, all columns unchanged."""
    return log_table(spark, table_dir).merge(delivery.select(*LOG_COLUMNS))


def read_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return request_table(spark, table_dir).read().select(*REQUEST_COLUMNS)


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return log_table(spark, table_dir).read().select(*LOG_COLUMNS)
