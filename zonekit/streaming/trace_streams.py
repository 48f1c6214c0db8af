"""Client requests matched with server records while both logs arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.streaming.batch_tables import read_batches, read_latest, start_batches, write_batch

CLIENT_DDL = (
    "request_id bigint, ts timestamp, run_id string, query_type string, zone_id string, zone_b_id string, "
    "confidence_min double, bins int, latency_ms double, status string"
)
SERVER_DDL = "request_id bigint, served_at timestamp, namespace string, service_ms double"
SIDES_DDL = (
    "request_id bigint, client struct<run_id:string,sent_at:timestamp,latency_ms:double>, "
    "server struct<namespace:string,served_at:timestamp,service_ms:double>"
)

REQUEST_TRACES_SQL = """
WITH client AS (SELECT DISTINCT request_id, run_id, ts AS sent_at, latency_ms FROM request_log),
     server AS (SELECT DISTINCT request_id, namespace, served_at, service_ms FROM service_log)
SELECT coalesce(c.request_id, s.request_id) AS request_id, run_id, namespace, sent_at, served_at, latency_ms, service_ms,
       CASE WHEN c.request_id IS NULL THEN 'no_client_record'
            WHEN s.request_id IS NULL THEN CASE WHEN latency_ms IS NULL THEN 'lost' ELSE 'no_server_record' END
            WHEN latency_ms IS NULL THEN 'abandoned' ELSE 'answered' END AS state
FROM client c FULL JOIN server s ON c.request_id = s.request_id
"""


def _sides(rows: DataFrame, side: str, *columns: Column) -> DataFrame:
    """Rows of one log with their columns in the struct ``side`` and a null struct for the other log."""
    absent = {"client", "server"} - {side}
    kinds = {field.name: field.dataType for field in rows.sparkSession.createDataFrame([], SIDES_DDL).schema}
    return rows.select("request_id", F.struct(*columns).alias(side), *(F.lit(None).cast(kinds[name]).alias(name) for name in absent))


def request_trace_stream(
    spark: SparkSession,
    client_source: str,
    server_source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep, for every request, what the client's and the server's log say about it.

    Either side may come first and the other any time later.  A micro-batch writes the
    requests that it adds something to, whole, so the newest row of a request holds all
    that is known.  Ids tell nothing about time, so each batch scans the ids stored before
    it, but only rows of its own requests are moved.  Repeated rows of a log are identical
    and add nothing; rows without an id match nothing and are left out.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("request_id is not null").groupBy("request_id").agg(F.max("client").alias("client"), F.max("server").alias("server"))
        earlier = read_batches(batch.sparkSession, table_dir, SIDES_DDL, before=batch_id).join(arrived.select("request_id"), "request_id", "left_semi")
        known = earlier.groupBy("request_id").agg(F.max("client").alias("known_client"), F.max("server").alias("known_server"))
        joined = arrived.join(known, "request_id", "left")
        new = (F.col("client").isNotNull() & F.col("known_client").isNull()) | (F.col("server").isNotNull() & F.col("known_server").isNull())
        merged = [F.coalesce(f"known_{side}", side).alias(side) for side in ("client", "server")]
        write_batch(joined.where(new).select("request_id", *merged), table_dir, batch_id)

    def log(source: str, ddl: str) -> DataFrame:
        return spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    client = _sides(log(client_source, CLIENT_DDL), "client", F.col("run_id"), F.col("ts").alias("sent_at"), F.col("latency_ms"))
    server = _sides(log(server_source, SERVER_DDL), "server", F.col("namespace"), F.col("served_at"), F.col("service_ms"))
    return start_batches(client.unionByName(server), update, checkpoint_dir, available_now)


def read_request_traces(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row for each request with the times of both logs and its ``state``.

    ``answered`` and ``abandoned`` requests are in both logs, with and without a
    response time at the client.  ``lost`` ones and those with ``no_server_record``
    are only in the client's log, ``no_client_record`` only in the server's.
    """
    waited = F.col("client.latency_ms").isNotNull()
    state = (
        F.when(F.col("client").isNull(), "no_client_record")
        .when(F.col("server").isNull(), F.when(waited, "no_server_record").otherwise("lost"))
        .otherwise(F.when(waited, "answered").otherwise("abandoned"))
    )
    traces = read_latest(spark, table_dir, SIDES_DDL, ["request_id"])
    return traces.select(
        "request_id",
        "client.run_id",
        "server.namespace",
        "client.sent_at",
        "server.served_at",
        "client.latency_ms",
        "server.service_ms",
        state.alias("state"),
    )
