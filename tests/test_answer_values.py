"""Answers, stored answers and summaries against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.compare import duck_connect
from zonekit.operators import answering as ans
from zonekit.operators import requests as rq
from zonekit.operators import result_store as rs
from zonekit.plans import zone_jobs

T0 = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
BOX = "struct<lat_min:double,lat_max:double,lon_min:double,lon_max:double>"
STORE_DDL = (
    f"namespace string, query_type string, box_a {BOX}, box_b {BOX}, confidence_min double, bins int, "
    "response string, computed_at timestamp, expires_at timestamp"
)
NEAR, FAR = (0.0, 1.0, 0.0, 1.0), (40.0, 41.0, 2.0, 3.0)


@pytest.fixture(scope="module")
def buildings(as_table):
    rows = [(0.5, 0.5, 10.0, 0.9), (0.2, 1.0, None, 0.5), (40.5, 2.5, 30.0, 0.8)]
    return as_table(rows, "latitude double, longitude double, area_in_meters double, confidence double")


@pytest.fixture(scope="module")
def parsed(as_table):
    # Made-up requests: one question asked three times, one asked twice, and three invalid ones.
    near = dict(zip(("lat_min", "lat_max", "lon_min", "lon_max"), map(str, NEAR), strict=True), confidence_min="0.7")
    far = dict(zip(("lat_min", "lat_max", "lon_min", "lon_max"), map(str, FAR), strict=True), confidence_min="0.7")
    asked = [("q1", near), ("Q1 ", near), ("q1", near), ("q2", far), ("q2", far), ("q9", near), ("q9", far), ("q1", {**near, "lat_min": "x"})]
    rows = [(i, T0, query_type, params) for i, (query_type, params) in enumerate(asked)]
    return rq.parse_requests(as_table(rows, "request_id bigint, ts timestamp, query_type string, params map<string,string>")).cache()


def stored(query_type, box, response, computed_at, namespace="ns-main", life=HOUR):
    return namespace, query_type, box, None, 0.7, None, response, computed_at, computed_at + life


def test_logged_requests_get_the_answers_of_their_zones(as_table, buildings):
    zones = as_table([("near", *NEAR), ("far", *FAR)], "zone_id string, lat_min double, lat_max double, lon_min double, lon_max double")
    log = as_table(
        [
            (1, "r", T0, "q1", "near", None, 0.7, None),
            (2, "r", T0, "q2", "near", None, 0.4, None),
            (3, "r", T0, "q4", "near", "far", 0.7, None),
            (4, "r", T0, "q5", "near", None, None, None),
            (5, "r", T0, "q1", "nowhere", None, 0.7, None),
        ],
        "request_id bigint, run_id string, ts timestamp, query_type string, zone_id string, zone_b_id string, confidence_min double, bins int",
    )
    answers = ans.answer_requests(buildings, ans.logged_questions(rq.resolve_log_zones(log, zones)))
    got = {r.request_id: r for r in answers.collect()}
    assert json.loads(got[1].response) == {"consulta": "Q1", "total_edificios": 1}
    assert json.loads(got[2].response) == {"consulta": "Q2", "avg_area": 10.0, "total_area": 10.0, "n": 2}
    # A box of the same degrees is smaller far from the equator, so its one building is denser.
    assert json.loads(got[3].response)["winner"] == "zona_b"
    assert [b["count"] for b in json.loads(got[4].response)["histograma"]] == [0, 0, 1, 0, 1]
    assert got[5].error and got[5].response is None and got[5].consulta is None


def test_lookup_and_compaction_take_the_newest_fresh_answer(as_table, parsed):
    store = as_table(
        [
            stored("q1", NEAR, "older", T0 - HOUR / 2),
            stored("q1", NEAR, "newest", T0 - HOUR / 4),
            stored("q1", NEAR, "other namespace", T0, "ns-other"),
            stored("q1", NEAR, "not yet", T0 + HOUR),
            stored("q2", FAR, "expires now", T0 - HOUR),
        ],
        STORE_DDL,
    )
    got = {r.request_id: r.response for r in rs.fresh_result_lookup(parsed, store, T0).collect()}
    assert got == {0: "newest", 1: "newest", 2: "newest", 3: None, 4: None}
    assert sorted(r.response for r in rs.compact_store(store, T0).collect()) == ["newest", "other namespace"]


def test_prewarming_answers_only_what_has_no_fresh_answer(as_table, buildings, parsed):
    store = as_table([stored("q1", NEAR, "fresh", T0)], STORE_DDL)
    (row,) = rs.prewarm(buildings, parsed, store, T0).collect()
    assert (row.namespace, row.query_type, tuple(row.box_a)) == ("ns-main", "q2", FAR)
    assert json.loads(row.response) == {"consulta": "Q2", "avg_area": 30.0, "total_area": 30.0, "n": 1}
    assert row.expires_at - row.computed_at == HOUR
    assert rs.prewarm(buildings, parsed, store, T0, k=1).count() == 0


def test_verification_tells_right_answers_from_wrong_ones(as_table, buildings):
    right, wrong = '{"total_edificios": 1.0, "consulta": "Q1"}', '{"consulta": "Q1", "total_edificios": 2}'
    store = as_table([stored("q1", NEAR, r, T0) for r in (right, wrong, "no JSON")], STORE_DDL)
    got = {r.response: r.matches for r in rs.verify_store(buildings, store).collect()}
    assert got == {right: True, wrong: False, "no JSON": None}


def test_requests_are_summed_up_by_type_and_question(parsed):
    summary = {r.query_type: (r.requests, r.valid, r.invalid) for r in rq.request_validation_summary(parsed).collect()}
    assert summary == {"q1": (4, 3, 1), "q2": (2, 2, 0), "q9": (2, 0, 2)}
    top = [(r["rank"], r.query_type, r.cache_key, r.asked) for r in rq.top_questions(parsed).collect()]
    assert top == [(1, "q1", "count:0.0_1.0_0.0_1.0:conf=0.7", 3), (2, "q2", "area:40.0_41.0_2.0_3.0:conf=0.7", 2)]


def test_approximate_quartiles_lie_within_their_rank_error(spark, sf001):
    values = dict(
        duck_connect(sf001)
        .execute(
            f"SELECT z.zone_id, list(b.confidence) FROM zone_boxes z JOIN ({zone_jobs.CLEAN_BUILDINGS_SQL}) b "
            "ON b.latitude BETWEEN z.lat_min AND z.lat_max AND b.longitude BETWEEN z.lon_min AND z.lon_max GROUP BY ALL"
        )
        .fetchall()
    )
    for row in zone_jobs.approx_zone_confidence_quantiles(spark, sf001).collect():
        held = values.get(row.zone_id, [])
        assert row.n == len(held)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if held:
                assert sum(x < v for x in held) <= (q + 0.01) * row.n
                assert sum(x <= v for x in held) >= (q - 0.01) * row.n
            else:
                assert v is None
