"""Load-run metric jobs over ``request_log``, ``run_sessions`` and ``counter_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators import log_metrics as lm
from zonekit.plans import inputs
from zonekit.session import new_output_dir


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.classify_responses(inputs.request_log(spark, data_dir))


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.hit_rate(inputs.request_log(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.throughput(inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.latency_percentiles(inputs.request_log(spark, data_dir)).drop("responses")


def run_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.latency_histogram(inputs.request_log(spark, data_dir))


def latency_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.latency_by_status(inputs.request_log(spark, data_dir))


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.cache_efficiency(inputs.request_log(spark, data_dir))


def eviction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.eviction_rate(inputs.counter_samples(spark, data_dir), inputs.runs(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run report, written as a table and read back."""
    report = lm.run_report(
        inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir), inputs.counter_samples(spark, data_dir)
    )
    out = new_output_dir(spark, "run_report")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.distribution_comparison(inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.zone_demand(inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir), inputs.zones(spark, data_dir))


def metrics_by_query_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.metrics_by_query_type(inputs.request_log(spark, data_dir))


def hit_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.hit_rate_by_zone(inputs.request_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.approx_latency_percentiles(inputs.request_log(spark, data_dir))


def run_minute_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.run_minute_timeline(inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.slowest_requests(inputs.request_log(spark, data_dir))


def counter_reset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.counter_reset_report(inputs.counter_samples(spark, data_dir), inputs.runs(spark, data_dir))


def zone_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.latency_percentiles(inputs.request_log(spark, data_dir), ["run_id", "zone_id"])


def cache_warmup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.cache_warmup_curve(inputs.request_log(spark, data_dir))


def fit_zipf_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.fit_zipf_exponent(inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir), inputs.zones(spark, data_dir))


def validate_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every logged request; write clean rows and the quarantine as two tables.

    The checked rows are materialised once (written), then split, so the
    joins behind the checks run a single time.
    """
    checked = lm.validate_request_log(
        inputs.request_log(spark, data_dir), inputs.runs(spark, data_dir), inputs.zones(spark, data_dir)
    )
    out = new_output_dir(spark, "validate_request_log")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(F.size("problems") == 0).drop("problems").write.parquet(f"{out}/clean")
    stored.where(F.size("problems") > 0).write.parquet(f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").select("request_id", "run_id", F.array().cast("array<string>").alias("problems"))
    bad = spark.read.parquet(f"{out}/quarantine").select("request_id", "run_id", "problems")
    return clean.unionByName(bad)


# Reference SQL (DuckDB dialect) over views named after the input tables.

_LOG = "(SELECT DISTINCT ON (request_id) * FROM request_log)"

_FLAGS = """latency_ms IS NOT NULL AS answered,
  latency_ms IS NOT NULL AND status = 'HIT' AS is_hit,
  latency_ms IS NOT NULL AND (status = 'MISS' OR status IS NULL) AS is_miss"""

_AGGS = """count(*) FILTER (WHERE answered) AS responses,
  count(*) FILTER (WHERE is_hit) AS hits,
  count(*) FILTER (WHERE is_miss) AS misses,
  count(*) FILTER (WHERE answered AND NOT is_hit AND NOT is_miss) AS errors,
  coalesce(avg(latency_ms) FILTER (WHERE is_hit), 0.0) AS t_cache,
  coalesce(avg(latency_ms) FILTER (WHERE is_miss), 0.0) AS t_db,
  quantile_cont(latency_ms, 0.5) FILTER (WHERE answered) AS p50,
  quantile_cont(latency_ms, 0.95) FILTER (WHERE answered) AS p95"""

_RATES = """CASE WHEN responses > 0 THEN 100.0 * hits / responses END AS hit_rate,
  CASE WHEN hits + misses > 0 THEN (hits * t_cache - misses * t_db) / (hits + misses) ELSE 0.0 END AS cache_efficiency"""


def _grouped(key: str, source: str = _LOG) -> str:
    return f"(SELECT *, {_RATES} FROM (SELECT {key}, {_AGGS} FROM (SELECT *, {_FLAGS} FROM {source}) GROUP BY {key}))"


CLASSIFY_RESPONSES_SQL = f"""
SELECT request_id, run_id, ts, query_type, zone_id, latency_ms,
  CASE WHEN status = 'HIT' THEN 'HIT' WHEN status = 'MISS' OR status IS NULL THEN 'MISS' ELSE 'ERROR' END AS outcome
FROM {_LOG} WHERE latency_ms IS NOT NULL"""

RUN_LATENCY_HISTOGRAM_SQL = f"""
SELECT run_id, outcome, 5 * floor(latency_ms / 5)::BIGINT AS bucket_ms, count(*) AS responses,
  count(*) / sum(count(*)) OVER (PARTITION BY run_id, outcome) AS share
FROM ({CLASSIFY_RESPONSES_SQL}) WHERE isfinite(latency_ms) GROUP BY 1, 2, 3"""

HIT_RATE_SQL = f"SELECT run_id, responses, hits, misses, errors, hit_rate FROM {_grouped('run_id')}"

LATENCY_PERCENTILES_SQL = f"SELECT run_id, p50, p95 FROM {_grouped('run_id')} WHERE responses > 0"

LATENCY_BY_STATUS_SQL = f"SELECT run_id, t_cache, t_db FROM {_grouped('run_id')}"

CACHE_EFFICIENCY_SQL = f"SELECT run_id, cache_efficiency FROM {_grouped('run_id')}"

METRICS_BY_QUERY_TYPE_SQL = f"SELECT query_type, responses, hits, hit_rate, p50, p95, t_cache, t_db FROM {_grouped('query_type')}"

ZONE_LATENCY_PERCENTILES_SQL = f"""
SELECT run_id, zone_id, count(*) AS responses, quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95
FROM {_LOG} WHERE latency_ms IS NOT NULL GROUP BY run_id, zone_id"""

HIT_RATE_BY_ZONE_SQL = f"""
SELECT zone_id, count(*) AS requests, count(latency_ms) AS responses,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND status = 'HIT') AS hits,
  CASE WHEN count(latency_ms) > 0 THEN 100.0 * count(*) FILTER (WHERE latency_ms IS NOT NULL AND status = 'HIT') / count(latency_ms) END AS hit_rate
FROM {_LOG} GROUP BY zone_id"""

_SECONDS = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"

THROUGHPUT_SQL = f"""
SELECT r.run_id, coalesce(c.n, 0) AS responses, {_SECONDS} AS seconds,
  CASE WHEN {_SECONDS} > 0 THEN coalesce(c.n, 0) / ({_SECONDS}) END AS throughput
FROM run_sessions r LEFT JOIN (SELECT run_id, count(*) AS n FROM {_LOG} WHERE latency_ms IS NOT NULL GROUP BY run_id) c
  ON c.run_id = r.run_id"""

_EVICTIONS = """(SELECT r.run_id, r.started_at, r.ended_at,
   coalesce(greatest(0, arg_max(s.evicted_keys, s.ts) - arg_min(s.evicted_keys, s.ts)), 0) AS evictions
 FROM run_sessions r LEFT JOIN counter_samples s ON s.run_id = r.run_id AND s.evicted_keys IS NOT NULL
 GROUP BY r.run_id, r.started_at, r.ended_at)"""

EVICTION_RATE_SQL = f"""
SELECT run_id, evictions, CASE WHEN {_SECONDS} / 60.0 > 0 THEN evictions / ({_SECONDS} / 60.0) ELSE 0.0 END AS eviction_rate
FROM {_EVICTIONS}"""

RUN_REPORT_SQL = f"""
WITH m AS {_grouped('run_id', f"(SELECT * FROM {_LOG} WHERE run_id IN (SELECT run_id FROM run_sessions))")},
e AS ({EVICTION_RATE_SQL})
SELECT r.run_id, r.distribution, coalesce(m.responses, 0) AS responses,
  CASE WHEN m.responses > 0 THEN m.hits END AS hits,
  CASE WHEN m.responses > 0 THEN m.misses END AS misses,
  CASE WHEN m.responses > 0 THEN m.hit_rate END AS hit_rate,
  CASE WHEN m.responses > 0 AND {_SECONDS} > 0 THEN m.responses / ({_SECONDS}) END AS throughput,
  CASE WHEN m.responses > 0 THEN m.p50 END AS p50,
  CASE WHEN m.responses > 0 THEN m.p95 END AS p95,
  CASE WHEN m.responses > 0 THEN m.t_cache END AS t_cache,
  CASE WHEN m.responses > 0 THEN m.t_db END AS t_db,
  CASE WHEN m.responses > 0 THEN m.cache_efficiency END AS cache_efficiency,
  CASE WHEN m.responses > 0 THEN e.evictions END AS evictions,
  CASE WHEN m.responses > 0 THEN e.eviction_rate END AS eviction_rate
FROM run_sessions r LEFT JOIN m ON m.run_id = r.run_id LEFT JOIN e ON e.run_id = r.run_id"""

DISTRIBUTION_COMPARISON_SQL = f"""
WITH m AS {_grouped('distribution', f"(SELECT l.*, r.distribution FROM {_LOG} l JOIN run_sessions r USING (run_id))")},
c AS (SELECT distribution, count(*) AS runs FROM run_sessions GROUP BY distribution)
SELECT c.distribution, c.runs, coalesce(m.responses, 0) AS responses,
  CASE WHEN m.responses > 0 THEN m.hits END AS hits, CASE WHEN m.responses > 0 THEN m.misses END AS misses,
  CASE WHEN m.responses > 0 THEN m.hit_rate END AS hit_rate,
  CASE WHEN m.responses > 0 THEN m.p50 END AS p50, CASE WHEN m.responses > 0 THEN m.p95 END AS p95,
  CASE WHEN m.responses > 0 THEN m.t_cache END AS t_cache, CASE WHEN m.responses > 0 THEN m.t_db END AS t_db,
  CASE WHEN m.responses > 0 THEN m.cache_efficiency END AS cache_efficiency
FROM c LEFT JOIN m USING (distribution)"""

ZONE_DEMAND_SQL = f"""
WITH c AS (SELECT run_id, zone_id, count(*) AS n FROM {_LOG} GROUP BY ALL),
w AS (SELECT count(*) AS nz, sum(power(zone_rank::DOUBLE, -1.5)) AS tw FROM zone_boxes),
g AS (SELECT r.run_id, r.distribution, z.zone_id, z.zone_rank, coalesce(c.n, 0) AS requests
      FROM run_sessions r CROSS JOIN zone_boxes z LEFT JOIN c ON c.run_id = r.run_id AND c.zone_id = z.zone_id),
t AS (SELECT run_id, sum(requests) AS total FROM g GROUP BY run_id)
SELECT g.run_id, g.zone_id, g.requests,
  CASE WHEN t.total > 0 THEN g.requests / t.total END AS observed_share,
  CASE WHEN g.distribution = 'uniforme' THEN 1.0 / w.nz
       WHEN g.distribution = 'zipf' THEN power(g.zone_rank::DOUBLE, -1.5) / w.tw END AS expected_share
FROM g JOIN t USING (run_id) CROSS JOIN w"""

RUN_MINUTE_TIMELINE_SQL = f"""
SELECT l.run_id, floor((epoch_us(l.ts) - epoch_us(r.started_at)) / 60e6)::BIGINT AS minute,
  count(*) AS requests, count(latency_ms) AS responses,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND status = 'HIT') AS hits,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND (status = 'MISS' OR status IS NULL)) AS misses,
  avg(latency_ms) AS mean_latency_ms
FROM {_LOG} l JOIN run_sessions r USING (run_id) GROUP BY 1, 2"""

SLOWEST_REQUESTS_SQL = f"""
SELECT run_id, rank::INTEGER AS rank, request_id, ts, query_type, zone_id, status, latency_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY latency_ms DESC, request_id) AS rank
  FROM {_LOG} WHERE latency_ms IS NOT NULL) WHERE rank <= 10"""

COUNTER_RESET_REPORT_SQL = """
WITH d AS (SELECT DISTINCT run_id, ts, evicted_keys FROM counter_samples WHERE evicted_keys IS NOT NULL),
s AS (SELECT *, lag(evicted_keys) OVER (PARTITION BY run_id ORDER BY ts, evicted_keys) AS prev FROM d),
a AS (SELECT run_id, count(*) AS readings, count(*) FILTER (WHERE evicted_keys < prev) AS resets,
        sum(CASE WHEN prev IS NULL THEN NULL WHEN evicted_keys < prev THEN evicted_keys ELSE evicted_keys - prev END) AS steps
      FROM s GROUP BY run_id)
SELECT r.run_id, coalesce(a.readings, 0) AS readings, coalesce(a.resets, 0) AS resets,
  coalesce(a.steps, 0)::BIGINT AS evictions_corrected
FROM run_sessions r LEFT JOIN a USING (run_id)"""

CACHE_WARMUP_CURVE_SQL = f"""
SELECT request_id, run_id,
  row_number() OVER w AS seq,
  sum(CASE WHEN status = 'HIT' THEN 1 ELSE 0 END) OVER w AS cumulative_hits,
  100.0 * sum(CASE WHEN status = 'HIT' THEN 1 ELSE 0 END) OVER w / row_number() OVER w AS cumulative_hit_rate
FROM {_LOG} WHERE latency_ms IS NOT NULL
WINDOW w AS (PARTITION BY run_id ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

VALIDATE_REQUEST_LOG_SQL = f"""
SELECT l.request_id, l.run_id, list_sort(list_distinct(list_filter([
    CASE WHEN r.run_id IS NULL THEN 'unknown_run' END,
    CASE WHEN r.run_id IS NOT NULL AND (l.ts < r.started_at OR l.ts > r.ended_at) THEN 'outside_run' END,
    CASE WHEN l.query_type NOT IN ('q1', 'q2', 'q3', 'q4', 'q5') THEN 'bad_query_type' END,
    CASE WHEN l.zone_id NOT IN (SELECT zone_id FROM zone_boxes) THEN 'unknown_zone' END,
    CASE WHEN l.query_type = 'q4' AND (l.zone_b_id IS NULL OR l.zone_b_id NOT IN (SELECT zone_id FROM zone_boxes))
         THEN 'unknown_zone_b' END,
    CASE WHEN l.status IS NOT NULL AND l.status NOT IN ('HIT', 'MISS', 'ERROR') THEN 'bad_status' END,
    CASE WHEN l.latency_ms IS NOT NULL AND (isnan(l.latency_ms) OR isinf(l.latency_ms) OR l.latency_ms < 0)
         THEN 'bad_latency' END], lambda x: x IS NOT NULL))) AS problems
FROM {_LOG} l LEFT JOIN run_sessions r USING (run_id)"""
