"""Run-metric jobs against reference SQL, NumPy and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, duck_connect
from zonekit.operators.log_metrics import pooled_percentiles
from zonekit.plans import log_jobs

SQL_CHECKED = [
    ("classify_responses", log_jobs.CLASSIFY_RESPONSES_SQL),
    ("hit_rate", log_jobs.HIT_RATE_SQL),
    ("throughput", log_jobs.THROUGHPUT_SQL),
    ("latency_percentiles", log_jobs.LATENCY_PERCENTILES_SQL),
    ("run_latency_histogram", log_jobs.RUN_LATENCY_HISTOGRAM_SQL),
    ("latency_by_status", log_jobs.LATENCY_BY_STATUS_SQL),
    ("cache_efficiency", log_jobs.CACHE_EFFICIENCY_SQL),
    ("eviction_rate", log_jobs.EVICTION_RATE_SQL),
    ("run_report", log_jobs.RUN_REPORT_SQL),
    ("distribution_comparison", log_jobs.DISTRIBUTION_COMPARISON_SQL),
    ("zone_demand", log_jobs.ZONE_DEMAND_SQL),
    ("metrics_by_query_type", log_jobs.METRICS_BY_QUERY_TYPE_SQL),
    ("hit_rate_by_zone", log_jobs.HIT_RATE_BY_ZONE_SQL),
    ("run_minute_timeline", log_jobs.RUN_MINUTE_TIMELINE_SQL),
    ("slowest_requests", log_jobs.SLOWEST_REQUESTS_SQL),
    ("counter_reset_report", log_jobs.COUNTER_RESET_REPORT_SQL),
    ("zone_latency_percentiles", log_jobs.ZONE_LATENCY_PERCENTILES_SQL),
    ("cache_warmup_curve", log_jobs.CACHE_WARMUP_CURVE_SQL),
    ("validate_request_log", log_jobs.VALIDATE_REQUEST_LOG_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connect(sf001)


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_job_matches_reference_sql(spark, sf001, con, name, sql):
    df = getattr(log_jobs, name)(spark, sf001)
    assert_matches_sql(df, con, sql)


def test_approx_percentiles_within_rank_error(spark, sf001, con):
    got = {r.run_id: r for r in log_jobs.approx_latency_percentiles(spark, sf001).collect()}
    lat = con.execute(
        "SELECT run_id, list(latency_ms) FROM (SELECT DISTINCT ON (request_id) * FROM request_log) "
        "WHERE latency_ms IS NOT NULL GROUP BY run_id"
    ).fetchall()
    assert set(got) == {r for r, _ in lat}
    for run_id, values in lat:
        x = np.array(values)
        n = len(x)
        assert got[run_id].responses == n
        for q, v in ((0.5, got[run_id].p50), (0.95, got[run_id].p95)):
            assert (x < v).sum() <= (q + 0.01) * n and (x <= v).sum() >= (q - 0.01) * n


def _brute_force_zipf(counts: dict[int, int], ranks: list[int]) -> float:
    grid = np.linspace(0.0, 10.0, 200001)
    c = sum(n * math.log(r) for r, n in counts.items())
    n = sum(counts.values())
    r = np.array(ranks, dtype=float)
    ll = [-a * c - n * math.log(np.sum(r ** -a)) for a in grid[::100]]
    best = grid[::100][int(np.argmax(ll))]
    return best


def test_zipf_fit_matches_grid_search(spark, sf001, con):
    got = {r.run_id: r for r in log_jobs.fit_zipf_exponent(spark, sf001).collect()}
    ranks = [r for (r,) in con.execute("SELECT zone_rank FROM zone_boxes").fetchall()]
    rows = con.execute(
        "SELECT l.run_id, z.zone_rank, count(*) FROM (SELECT DISTINCT ON (request_id) * FROM request_log) l "
        "JOIN zone_boxes z USING (zone_id) WHERE l.run_id IN (SELECT run_id FROM run_sessions) GROUP BY ALL"
    ).fetchall()
    per_run: dict[str, dict[int, int]] = {}
    for run_id, rank, n in rows:
        per_run.setdefault(run_id, {})[rank] = n
    assert set(got) == set(per_run)
    for run_id, counts in per_run.items():
        assert abs(got[run_id].zipf_exponent - _brute_force_zipf(counts, ranks)) <= 0.01
        assert got[run_id].requests == sum(counts.values())


def test_pooled_percentiles_match_numpy(as_table):
    groups = {
        "many": [0.1 * (i % 977) for i in range(5000)],
        "ties": [3.0] * 50 + [4.0] * 50,
        "close": [100.0 + i * 1e-6 for i in range(40)],
        "odd": [-5.0, 0.0, 0.0, 1e-300, 2.0, 1e300],
        "one": [7.5],
        None: [1.0, 2.0],
    }
    rows = [(key, x) for key, values in groups.items() for x in values] + [("many", None), ("empty", None)]
    got = {r.k: r._p for r in pooled_percentiles(as_table(rows, "k string, latency_ms double"), "k").collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key] == pytest.approx(list(np.percentile(values, [50, 95])), rel=1e-12), key
