"""Request typing, question keys and answers, checked on hand-built rows and the data."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from zonekit.operators import answering as ans
from zonekit.operators import requests as rq
from zonekit.plans import request_jobs, zone_jobs
from zonekit.sources.buildings import clean_buildings

RAW_DDL = "request_id bigint, ts timestamp, query_type string, params map<string,string>"
Z1 = {"lat_min": "-33.445", "lat_max": "-33.420", "lon_min": "-70.640", "lon_max": "-70.600"}
Z2 = {"lat_min": "-33.420", "lat_max": "-33.390", "lon_min": "-70.600", "lon_max": "-70.550"}


def _pair(a, b):
    out = {f"{k}_a": v for k, v in a.items()}
    out.update({f"{k}_b": v for k, v in b.items()})
    return out


@pytest.fixture(scope="module")
def edge_requests(as_table):
    t0 = dt.datetime(2026, 5, 4, 0, 0, 0)
    # Made-up requests for the test: valid ones and each kind of malformed one.
    rows = [
        (1, "q1", dict(Z1)),
        (2, "q1", {**Z1, "confidence_min": "0.7"}),
        (3, " Q1 ", {**Z1, "confidence_min": "0.70"}),
        (4, "q5", {**Z1, "confidence_min": "0.7", "bins": "5"}),
        (5, "q5", {**Z1, "confidence_min": "0.9"}),
        (6, "q4", {**_pair(Z1, Z2), "confidence_min": "0.7"}),
        (7, "q4", {**_pair(Z2, Z1), "confidence_min": "0.7"}),
        (8, "q2", {k: v for k, v in Z1.items() if k != "lat_min"}),
        (9, "q3", {**Z1, "lat_max": "nan"}),
        (10, "q1", {**Z1, "confidence_min": "abc"}),
        (11, "q5", {**Z1, "bins": "0"}),
        (12, "q5", {**Z1, "bins": "5.0"}),
        (13, "q6", dict(Z1)),
        (14, "q1", {**Z1, "lat_min": " -33.445 ", "client": "x" * 500}),
        (15, "q1", {**Z1, "lon_max": "12,5"}),
        (16, "q1", {**Z1, "lon_max": "-inf"}),
        (1, "q1", dict(Z1)),
    ]
    return as_table([(i, t0 + dt.timedelta(seconds=i), q, p) for i, q, p in rows], RAW_DDL)


def test_parse_marks_errors_and_keeps_rows(edge_requests):
    parsed = {r.request_id: r for r in rq.parse_requests(edge_requests).collect()}
    assert len(parsed) == 16
    bad = {i for i, r in parsed.items() if r.error is not None}
    assert bad == {8, 9, 10, 11, 12, 13, 15, 16}
    for i in bad:
        r = parsed[i]
        assert r.box_a is None and r.box_b is None and r.confidence_min is None and r.bins is None and r.error
    assert parsed[1].confidence_min == 0.0 and parsed[1].bins is None
    assert parsed[3].query_type == "q1" and parsed[3].confidence_min == 0.7
    assert parsed[4].confidence_min is None and parsed[4].bins == 5
    assert parsed[5].bins == 5
    assert parsed[6].box_b.lat_min == -33.42 and parsed[14].box_a.lat_min == -33.445


def test_questions_and_keys(edge_requests):
    q = rq.distinct_requests(rq.parse_requests(edge_requests)).collect()
    keys = {r.cache_key: r.asked for r in q}
    # Requests 1 and 14 differ only in white space; 2 and 3 in how 0.7 is written.
    assert keys["count:-33.445_-33.42_-70.64_-70.6:conf=0.0"] == 2
    assert keys["count:-33.445_-33.42_-70.64_-70.6:conf=0.7"] == 2
    assert keys["confidence_dist:-33.445_-33.42_-70.64_-70.6:bins=5"] == 2
    assert "compare:density:-33.445_-33.42_-70.64_-70.6:-33.42_-33.39_-70.6_-70.55:conf=0.7" in keys
    assert "compare:density:-33.42_-33.39_-70.6_-70.55:-33.445_-33.42_-70.64_-70.6:conf=0.7" in keys
    assert sum(keys.values()) == 8


def test_edge_answers(as_table, edge_requests):
    # Made-up buildings on the corners and edges of Z1 and Z2.
    b = as_table(
        [
            (-33.445, -70.640, 100.0, 0.7, "t", None),
            (-33.420, -70.600, 50.0, 1.0, "t", None),
            (-33.425, -70.610, float("nan"), 0.8, "t", None),
            (-33.425, -70.610, 30.0, 0.6, "t", None),
            (-33.425, -70.610, 20.0, -0.1, "t", None),
            (None, -70.610, 10.0, 0.9, "t", None),
            (-33.4451, -70.610, 10.0, 0.9, "t", None),
        ],
        "latitude double, longitude double, area_in_meters double, confidence double, tile_id string, full_plus_code string",
    )
    answers = {r.request_id: r for r in ans.answer_requests(clean_buildings(b), rq.parse_requests(edge_requests)).collect()}
    assert json.loads(answers[2].response) == {"consulta": "Q1", "total_edificios": 3}
    assert json.loads(answers[1].response)["total_edificios"] == 4
    hist = json.loads(answers[4].response)["histograma"]
    assert [h["count"] for h in hist] == [0, 0, 1, 1, 2]
    assert hist[3]["min"] == 0.6000000000000001 and hist[4]["max"] == 1.0
    d6, d7 = json.loads(answers[6].response), json.loads(answers[7].response)
    assert d6["winner"] == "zona_a" and d7["winner"] == "zona_b"
    assert d6["zona_a_density"] == d7["zona_b_density"]
    assert answers[13].consulta is None and answers[13].response is None and answers[13].error


def test_zone_responses_agree_with_zone_jobs(spark, sf001):
    resp = {(r.zone_id, r.consulta): json.loads(r.response) for r in request_jobs.zone_responses_json(spark, sf001).collect()}
    zones = {r.zone_id for r in zone_jobs.zone_geometry(spark, sf001).collect()}
    assert {z for z, _ in resp} == zones
    for r in zone_jobs.zone_report(spark, sf001).collect():
        assert resp[(r.zone_id, "Q1")]["total_edificios"] == r.total_edificios
        q2 = resp[(r.zone_id, "Q2")]
        assert q2["n"] == r.n and q2["total_area"] == pytest.approx(r.total_area)
        assert (q2["avg_area"] is None) == (r.avg_area is None)
        assert resp[(r.zone_id, "Q3")]["density_per_km2"] == pytest.approx(r.density_per_km2)
    hist = {}
    for r in zone_jobs.confidence_histogram(spark, sf001).collect():
        hist.setdefault(r.zone_id, []).append((r.bucket, r["count"]))
    for z in zones:
        got = [(h["bucket"], h["count"]) for h in resp[(z, "Q5")]["histograma"]]
        assert got == sorted(hist.get(z, []))


def test_batch_answers_every_request(spark, sf001):
    out = request_jobs.answer_request_batch(spark, sf001)
    parsed = request_jobs.parse_requests(spark, sf001)
    assert out.count() == parsed.count() == out.select("request_id").distinct().count()
    assert out.where(F.col("error").isNull() & F.col("response").isNull()).count() == 0
    assert out.where(F.col("error").isNotNull() & F.col("response").isNotNull()).count() == 0


def test_top_questions_ordered(spark, sf001):
    rows = request_jobs.top_questions(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    asked = [r.asked for r in rows]
    assert asked == sorted(asked, reverse=True)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.query_type: r["count"] for r in request_jobs.distinct_requests(spark, sf001).groupBy("query_type").count().collect()}
    for r in request_jobs.approx_distinct_questions(spark, sf001).collect():
        assert abs(r.distinct_questions - exact[r.query_type]) <= 0.05 * exact[r.query_type]
        assert r.distinct_questions <= r.requests


def test_typing_is_short_enough_to_be_compiled(as_table, capsys):
    ddl = "request_id bigint, ts timestamp, query_type string, params map<string,string>"
    rq.type_requests(as_table([], ddl)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes of code above which the JVM only interprets a method
