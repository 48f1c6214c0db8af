"""Streaming jobs over arriving raw requests and request-log rows.

Every job reads Parquet files as they land in a source folder and writes each
micro-batch with ``foreachBatch`` into its own ``batch_id`` folder.  The checkpoint
folder holds the offsets, so a stopped query resumes where it stopped, and a
replayed batch rewrites its own folder: no loss and no double counting.

Repeated rows are removed in one of two ways.  Hourly metrics and answers must not
lose a request however late it comes: they look its id up in a ledger of earlier
arrivals.  The ten-minute request rates are for live display, where requests more
than three hours late no longer matter: they use a watermarked deduplication, whose
state stays small, and update windows in place.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.functions.numbers import trim_space
from zonekit.operators import result_store as rs
from zonekit.operators.requests import type_requests
from zonekit.sources.stored_tables import STORE_COLUMNS, STORE_DDL, list_children
from zonekit.streaming.batch_tables import BATCH_COL, batch_folder, first_arrivals, read_batches, read_latest, read_sums, start_batches, write_batch

RAW_REQUEST_DDL = "request_id bigint, ts timestamp, query_type string, params map<string,string>"
LOG_DDL = (
    "request_id bigint, ts timestamp, run_id string, query_type string, zone_id string, zone_b_id string, "
    "confidence_min double, bins int, latency_ms double, status string"
)
# Raw requests arrive up to two hours after their ts: three hours of watermark keeps all of them.
RAW_LATENESS = "3 hours"

#: Hour since 1970 in which stored answers expire.
EXPIRY_COL = "expiry_hour"
MICROS = 1_000_000

RATE_DDL = "window_start timestamp, query_type string, requests bigint"
MIX_DDL = "window_start timestamp, query_type string, requests bigint"
LOG_SUMS_DDL = "window_start timestamp, requests bigint, responses bigint, hits bigint, misses bigint, latency_ms double"
RESPONSE_DDL = "request_id bigint, consulta string, response string, status string, error string"


def _source(spark: SparkSession, source: str, ddl: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _start(agg: DataFrame, table_dir: str, checkpoint_dir: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, table_dir, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def request_rate_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Distinct requests per ten-minute window and trimmed, lower-cased query type."""
    rows = _source(spark, source, RAW_REQUEST_DDL, files_per_trigger).withWatermark("ts", RAW_LATENESS).dropDuplicates(["request_id", "ts"])
    qt = F.lower(trim_space(F.col("query_type"))).alias("query_type")
    agg = rows.groupBy(F.window("ts", "10 minutes"), qt).agg(F.count(F.lit(1)).alias("requests"))
    out = agg.select(F.col("window.start").alias("window_start"), "query_type", "requests")
    return _start(out, table_dir, checkpoint_dir, "update", available_now)


def hourly_request_mix(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Distinct requests per UTC hour and typed query type, ``invalid`` for a request with an error.

    Each batch adds the requests that arrive for the first time to the hours of
    their ``ts``, however long ago those are.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        typed = type_requests(first_arrivals(batch, f"{table_dir}_arrivals", RAW_REQUEST_DDL, batch_id))
        kind = F.when(F.col("error").isNotNull(), F.lit("invalid")).otherwise(F.col("query_type")).alias("query_type")
        added = typed.groupBy(F.window("ts", "1 hour").start.alias("window_start"), kind).agg(F.count(F.lit(1)).alias("requests"))
        write_batch(added, table_dir, batch_id)

    return start_batches(_source(spark, source, RAW_REQUEST_DDL, files_per_trigger), add, checkpoint_dir, available_now)


def hourly_log_metrics(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Requests, responses, hits, misses and latency sums per UTC hour of the request log.

    As in ``hourly_request_mix``, no row comes too late to be added to its hour.
    """
    answered = F.col("latency_ms").isNotNull()
    status = F.col("status")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = first_arrivals(batch, f"{table_dir}_arrivals", LOG_DDL, batch_id)
        added = rows.groupBy(F.window("ts", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(answered, True)).alias("responses"),
            F.count(F.when(answered & (status == "HIT"), True)).alias("hits"),
            F.count(F.when(answered & ((status == "MISS") | status.isNull()), True)).alias("misses"),
            F.sum("latency_ms").alias("latency_ms"),
        )
        write_batch(added, table_dir, batch_id)

    return start_batches(_source(spark, source, LOG_DDL, files_per_trigger), add, checkpoint_dir, available_now)


def read_request_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, RATE_DDL, ["window_start", "query_type"])


def read_request_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_sums(spark, table_dir, MIX_DDL, ["window_start", "query_type"])


def read_log_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    sums = read_sums(spark, table_dir, LOG_SUMS_DDL, ["window_start"])
    mean = F.when(F.col("responses") > 0, F.col("latency_ms") / F.col("responses"))
    return sums.select("window_start", "requests", "responses", "hits", "misses", mean.alias("mean_latency_ms"))


def _expiry_folder(store_dir: str, expires: int) -> str:
    return f"{store_dir.rstrip('/')}/{EXPIRY_COL}={expires // (3600 * MICROS)}"


def live_answers(spark: SparkSession, store_dir: str, now: int, before: int) -> DataFrame:
    """Answers stored by batches below ``before``, from the hours (since 1970) that end after ``now`` (microseconds)."""
    prefix = f"{EXPIRY_COL}="
    hours = [name for name in list_children(spark, store_dir) if name.startswith(prefix) and int(name[len(prefix) :]) >= now // (3600 * MICROS)]
    if not hours:
        return spark.createDataFrame([], STORE_DDL)
    reader = spark.read.schema(f"{STORE_DDL}, {EXPIRY_COL} bigint, {BATCH_COL} bigint").option("basePath", store_dir)
    return reader.parquet(*(f"{store_dir}/{hour}" for hour in hours)).where(F.col(BATCH_COL) < before).select(*STORE_COLUMNS)


class RequestAnswerer:
    """Answers each micro-batch of new requests, reusing answers that are still fresh.

    Answers come from the given store ``base`` and from those that earlier batches
    stored: batch ``N`` writes its new answers to ``batch_id=N`` under the hour in which
    they expire, and looks up only batches below ``N`` in hours that are not over, so
    old answers are neither read nor listed.  Freshness is judged at the time at which the batch is
    answered, which is kept with its requests, so a replay of batch ``N`` sees
    exactly what its first attempt saw.  ``clock`` tells the time.
    """

    def __init__(
        self,
        buildings: DataFrame,
        store_dir: str,
        out_dir: str,
        base: DataFrame | None = None,
        namespace: str = rs.DEFAULT_NAMESPACE,
        ttl_seconds: int = rs.DEFAULT_TTL_SECONDS,
        clock: Callable[[], dt.datetime] | None = None,
    ):
        self.buildings = buildings
        self.store_dir = store_dir
        self.out_dir = out_dir
        self.base = base
        self.namespace = namespace
        self.ttl_seconds = ttl_seconds
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = f"{self.out_dir.rstrip('/')}_arrivals"
        first_arrivals(batch, arrivals, RAW_REQUEST_DDL, batch_id, self.clock())
        # The micro-batch belongs to the stream's cloned session; what was written is
        # read in the session of the buildings, so plans never mix sessions.
        spark = self.buildings.sparkSession
        requests = spark.read.schema(f"{RAW_REQUEST_DDL}, arrived_at timestamp").parquet(batch_folder(arrivals, batch_id))
        first = requests.select(F.unix_micros("arrived_at")).first()
        if first is None:
            return
        store = live_answers(spark, self.store_dir, first[0], batch_id)
        if self.base is not None:
            store = store.unionByName(self.base.select(*STORE_COLUMNS))
        responses, new_rows = rs.answer_with_store(
            self.buildings, type_requests(requests.drop("arrived_at")), store, F.timestamp_micros(F.lit(first[0])), self.namespace, self.ttl_seconds
        )
        write_batch(responses.select("request_id", "consulta", "response", "status", "error"), self.out_dir, batch_id)
        write_batch(new_rows.select(*STORE_COLUMNS), _expiry_folder(self.store_dir, first[0] + self.ttl_seconds * MICROS), batch_id)


def answer_request_stream(
    spark: SparkSession,
    source: str,
    buildings: DataFrame,
    store_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    base: DataFrame | None = None,
    files_per_trigger: int = 1,
    available_now: bool = True,
    clock: Callable[[], dt.datetime] | None = None,
) -> StreamingQuery:
    """Answer arriving raw requests once each; responses and new store rows per micro-batch."""
    answer = RequestAnswerer(buildings, store_dir, out_dir, base, clock=clock)
    return start_batches(_source(spark, source, RAW_REQUEST_DDL, files_per_trigger), answer, checkpoint_dir, available_now)


def read_stream_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, RESPONSE_DDL).drop(BATCH_COL)


def read_stream_store(spark: SparkSession, store_dir: str, base: DataFrame | None = None) -> DataFrame:
    """The result store as the stream left it: its base rows plus every appended answer."""
    appended = live_answers(spark, store_dir, 0, sys.maxsize)
    return appended if base is None else base.select(*STORE_COLUMNS).unionByName(appended)


# Reference SQL (DuckDB dialect) for the final tables once every row has arrived.

REQUEST_RATE_STREAM_SQL = r"""
SELECT time_bucket(INTERVAL '10 minutes', ts) AS window_start,
  lower(regexp_replace(query_type, '^\s+|\s+$', '', 'g')) AS query_type,
  count(DISTINCT request_id) AS requests
FROM raw_requests GROUP BY ALL"""

HOURLY_LOG_METRICS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT time_bucket(INTERVAL '1 hour', ts) AS window_start, count(*) AS requests,
  count(latency_ms) AS responses,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND status = 'HIT') AS hits,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND (status = 'MISS' OR status IS NULL)) AS misses,
  avg(latency_ms) AS mean_latency_ms
FROM d GROUP BY 1"""
