"""Result reuse: the freshness timeline, reruns, compaction and verification."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches_sql, duck_connect
from zonekit.operators import requests as rq
from zonekit.operators import result_store as rs
from zonekit.plans import store_jobs
from zonekit.sources.stored_tables import ResultStoreTable, read_current, write_version

RAW_DDL = "request_id bigint, ts timestamp, query_type string, params map<string,string>"
BOX_A = {"lat_min": "-2.89", "lat_max": "-2.865", "lon_min": "36.812", "lon_max": "36.85"}
BOX_B = {"lat_min": "-2.87", "lat_max": "-2.84", "lon_min": "36.84", "lon_max": "36.87"}
T0 = dt.datetime(2026, 5, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def _requests(as_table, rows):
    return rq.parse_requests(as_table(rows, RAW_DDL))


def _statuses(responses):
    return {r.request_id: r.status for r in responses.collect()}


def test_reuse_timeline(spark, sf001, as_table, tmp_path):
    from zonekit.plans import inputs

    buildings = inputs.clean(spark, sf001)
    store = ResultStoreTable(spark, str(tmp_path / "store"))
    # Two made-up questions A and B; each call answers one batch at one instant.
    a = {**BOX_A, "confidence_min": "0.7"}
    b = {**BOX_B, "confidence_min": "0.7"}
    first = _requests(as_table, [(1, T0, "q1", a), (2, T0 + dt.timedelta(seconds=1), "q1", a), (3, T0, "q1", b)])
    resp, new = rs.answer_with_store(buildings, first, store.read(), T0, "n1")
    resp = resp.cache()
    assert _statuses(resp) == {1: "MISS", 2: "HIT", 3: "MISS"}
    store.append(new)
    again, _ = rs.answer_with_store(buildings, first, store.read(), T0, "n1")
    got = {r.request_id: (r.status, r.response) for r in again.collect()}
    assert all(s == "HIT" for s, _ in got.values())
    assert {k: v for k, (_, v) in got.items()} == {r.request_id: r.response for r in resp.collect()}
    for offset, ns, want in ((3599, "n1", "HIT"), (3601, "n1", "MISS"), (3602, "n2", "MISS")):
        t = T0 + dt.timedelta(seconds=offset)
        one = _requests(as_table, [(10 + offset, t, "q1", a)])
        r, _ = rs.answer_with_store(buildings, one, store.read(), t, ns)
        assert _statuses(r) == {10 + offset: want}, offset


def test_invalid_requests_are_not_stored(spark, sf001, as_table, tmp_path):
    from zonekit.plans import inputs

    bad = _requests(as_table, [(1, T0, "q7", dict(BOX_A)), (2, T0, "q1", {**BOX_A, "lat_min": "abc"})])
    resp, new = rs.answer_with_store(inputs.clean(spark, sf001), bad, ResultStoreTable(spark, str(tmp_path / "s")).read(), T0)
    assert all(r.status is None and r.response is None and r.error for r in resp.collect())
    assert new.count() == 0


def test_versioned_table_switches_whole(spark, tmp_path):
    table = str(tmp_path / "t")
    write_version(spark.range(3), table)
    write_version(spark.range(5), table)
    assert read_current(spark, table).count() == 5


def test_compact_keeps_newest_fresh(spark, sf001):
    as_of = dt.datetime(2026, 5, 20, 0, 0, 0, tzinfo=dt.timezone.utc)
    from zonekit.plans import inputs

    store = inputs.cached_results(spark, sf001)
    compact = rs.compact_store(store, as_of)
    fresh = rs.fresh_rows(store, as_of)
    keys = ["namespace", "query_type", "box_a", "box_b", "confidence_min", "bins"]
    assert compact.count() == fresh.select(*keys).distinct().count()


def test_summary_matches_sql(spark, sf001):
    assert_matches_sql(store_jobs.result_store_summary(spark, sf001), duck_connect(sf001), store_jobs.RESULT_STORE_SUMMARY_SQL)


def test_json_comparison():
    assert rs.same_json('{"a": 1, "b": [1.0, 2]}', '{"b":[1,2.0000000000001],"a":1.0}')
    assert rs.same_json('{"a": 1}', '{"a": 1, "b": 2}') is False
    assert rs.same_json('{"a": "x"}', '{"a": "y"}') is False
    assert rs.same_json("[1]", '{"a": 1}') is None
    assert rs.same_json("not json", '{"a": 1}') is None
    assert rs.same_json('{"a": 1}', None) is None


def test_verify_flags_each_row(spark, sf001):
    out = store_jobs.verify_result_store(spark, sf001)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/cached_results.parquet").count()
    assert all((r.matches is None) == (r.current_response is None or not r.response.strip().startswith("{")) for r in rows)
