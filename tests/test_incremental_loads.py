"""Upsert loads of raw requests and request-log rows into keyed, partitioned tables."""

from __future__ import annotations

import datetime as dt
import os

from zonekit.operators import requests as rq
from zonekit.plans import load_jobs

RAW_DDL = "request_id bigint, ts timestamp, query_type string, params map<string,string>"
LOG_DDL = (
    "request_id bigint, ts timestamp, run_id string, query_type string, zone_id string, zone_b_id string, "
    "confidence_min double, bins int, latency_ms double, status string"
)


def _box(**extra):
    p = {"lat_min": "0", "lat_max": "1", "lon_min": "0", "lon_max": "1"}
    p.update(extra)
    return p


def _raw(rows):
    return [(i, dt.datetime(2026, 5, d, 23, 59, 59), qt, p) for i, d, qt, p in rows]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_request_loads_overlap_and_rerun(spark, as_table, tmp_path):
    first = as_table(_raw([(1, 4, "q1", _box()), (2, 4, " Q2", _box()), (2, 4, " Q2", _box()), (3, 5, "q5", _box(bins="0"))]), RAW_DDL)
    second = as_table(_raw([(3, 5, "q5", _box(bins="0")), (4, 6, "q9", _box()), (5, 6, "q3", _box(lat_min="abc"))]), RAW_DDL)
    table = str(tmp_path / "requests")
    r1 = load_jobs.load_request_delivery(spark, first, table)
    r2 = load_jobs.load_request_delivery(spark, second, table)
    assert (r1.inserted, r1.updated) == (3, 0)
    assert (r2.inserted, r2.updated) == (2, 0)
    again = load_jobs.load_request_delivery(spark, second, table)
    assert (again.inserted, again.updated) == (0, 0)
    got = load_jobs.read_requests(spark, table)
    want = rq.parse_requests(first.unionByName(second))
    assert _rows(got) == _rows(want.select(*load_jobs.REQUEST_COLUMNS))
    errors = {r.request_id: r.error for r in got.collect()}
    assert errors[1] is None and errors[3] and errors[4] and errors[5]
    days = sorted(n for n in os.listdir(table) if n.startswith("day="))
    assert days == ["day=2026-05-04", "day=2026-05-05", "day=2026-05-06"]


def test_changed_content_rewrites_its_partition_only(spark, as_table, tmp_path):
    table = str(tmp_path / "requests")
    load_jobs.load_request_delivery(spark, as_table(_raw([(1, 4, "q1", _box()), (2, 5, "q1", _box())]), RAW_DDL), table)
    untouched = sorted(os.listdir(os.path.join(table, "day=2026-05-05")))
    result = load_jobs.load_request_delivery(spark, as_table(_raw([(1, 4, "q2", _box())]), RAW_DDL), table)
    assert (result.inserted, result.updated) == (0, 1)
    got = {r.request_id: r.query_type for r in load_jobs.read_requests(spark, table).collect()}
    assert got == {1: "q2", 2: "q1"}
    assert sorted(os.listdir(os.path.join(table, "day=2026-05-05"))) == untouched


def test_log_loads_keep_every_request(spark, as_table, tmp_path):
    t = dt.datetime(2026, 5, 4, 10, 0, 0)
    rows = [
        (1, t, "run-1", "q1", "Z1", None, 0.7, None, 3.0, "HIT"),
        (2, t, "run-1", "q4", "Z1", "Z2", 0.7, None, None, None),  # no reply: kept
        (3, t - dt.timedelta(hours=5), "run-2", "q5", "Z999", None, 0.7, 5, 2.0, "ERROR"),  # late, unknown zone
    ]
    table = str(tmp_path / "log")
    load_jobs.load_log_delivery(spark, as_table(rows[:2] + rows[:1], LOG_DDL), table)
    load_jobs.load_log_delivery(spark, as_table(rows[1:], LOG_DDL), table)
    again = load_jobs.load_log_delivery(spark, as_table(rows, LOG_DDL), table)
    assert (again.inserted, again.updated) == (0, 0)
    got = load_jobs.read_log(spark, table)
    assert got.columns == list(load_jobs.LOG_COLUMNS)
    assert _rows(got) == sorted(rows)
    assert sorted(n for n in os.listdir(table) if n.startswith("run_id=")) == ["run_id=run-1", "run_id=run-2"]
