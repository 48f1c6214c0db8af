"""Result-store jobs over ``cached_results``, ``raw_requests`` and the buildings.

The given ``cached_results`` table is the read-only base of the store; rows a
job adds go to an append folder under the shared folder, so the input is
never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zonekit.operators import result_store as rs
from zonekit.plans import inputs
from zonekit.plans.request_jobs import parsed_snapshot
from zonekit.session import new_output_dir
from zonekit.sources.stored_tables import ResultStoreTable, read_current, write_version

# Point in time at which the store jobs evaluate freshness.
STORE_AS_OF = dt.datetime(2026, 5, 18, 12, 0, 0, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, data_dir: str, label: str) -> ResultStoreTable:
    return ResultStoreTable(spark, f"{new_output_dir(spark, label)}/store", inputs.cached_results(spark, data_dir))


def fresh_result_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.fresh_result_lookup(parsed_snapshot(spark, data_dir), inputs.cached_results(spark, data_dir), STORE_AS_OF)


def answer_with_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer raw requests reusing fresh stored answers; append the new answers.

    Responses are written before the new rows are appended, so their HIT and
    MISS statuses are fixed by the store as it was.
    """
    store = _store(spark, data_dir, "answer_with_result_store")
    responses, new_rows = rs.answer_with_store(
        inputs.clean(spark, data_dir), parsed_snapshot(spark, data_dir), store.read(), STORE_AS_OF
    )
    out = f"{store.path.rsplit('/', 1)[0]}/responses"
    responses.write.mode("errorifexists").parquet(out)
    store.append(new_rows)
    return spark.read.parquet(out)


def result_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.store_summary(inputs.cached_results(spark, data_dir), STORE_AS_OF)


def compact_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest fresh row per namespace and question, as a new table version."""
    table = new_output_dir(spark, "compact_result_store")
    write_version(rs.compact_store(inputs.cached_results(spark, data_dir), STORE_AS_OF), table)
    return read_current(spark, table)


def prewarm_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the hundred most asked questions lacking a fresh answer; append them."""
    store = _store(spark, data_dir, "prewarm_result_store")
    rows = rs.prewarm(inputs.clean(spark, data_dir), parsed_snapshot(spark, data_dir), store.read(), STORE_AS_OF)
    store.append(rows)
    return spark.read.parquet(store.path)


def verify_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored answer; mismatches are also written to their own table."""
    checked = rs.verify_store(inputs.clean(spark, data_dir), inputs.cached_results(spark, data_dir))
    out = new_output_dir(spark, "verify_result_store")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where("matches = false").write.parquet(f"{out}/mismatches")
    return stored


# Reference SQL (DuckDB dialect).

_AS_OF = "TIMESTAMPTZ '2026-05-18 12:00:00+00'"

RESULT_STORE_SUMMARY_SQL = f"""
WITH q AS (
  SELECT namespace, query_type, box_a, box_b, confidence_min, bins, count(*) AS r,
    count(*) FILTER (WHERE computed_at <= {_AS_OF} AND {_AS_OF} < expires_at) AS f,
    min(computed_at) AS o, max(computed_at) AS n
  FROM cached_results GROUP BY ALL)
SELECT namespace, query_type, sum(r)::BIGINT AS rows, count(*) AS questions, sum(f)::BIGINT AS fresh_rows,
  count(*) FILTER (WHERE f > 0) AS fresh_questions, min(o) AS oldest_computed_at, max(n) AS newest_computed_at
FROM q GROUP BY namespace, query_type"""
