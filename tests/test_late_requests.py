"""Streams count and answer every request once, however late or often it arrives."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from zonekit.streaming import request_streams as st

DAY = dt.datetime(2026, 5, 20, 12, 0, tzinfo=dt.timezone.utc)
BOX = {"lat_min": "0", "lat_max": "1", "lon_min": "0", "lon_max": "1"}


def request(number, hours_ago=0.0, kind="q1", params=BOX):
    return number, DAY - dt.timedelta(hours=hours_ago), kind, params


def deliver(spark, folder, name, rows, ddl=st.RAW_REQUEST_DDL):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/{name}")


#: Four weeks late, repeated within a delivery, repeated in a later one, and repeated after a restart.
DELIVERIES = (
    [request(1), request(2, 1), request(2, 1)],
    [request(3, 24 * 28), request(1), request(4, 24 * 28, " Q2 ")],
    [request(3, 24 * 28), request(5, 24 * 14, "q9"), request(6)],
)


def test_hourly_mix_counts_late_requests_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    for number, rows in enumerate(DELIVERIES):
        deliver(spark, source, f"chunk-{number}", rows)
        st.hourly_request_mix(spark, f"{source}/chunk-*", table, checkpoint).awaitTermination()
    found = {(r.window_start.isoformat()[:13], r.query_type): r.requests for r in st.read_request_mix(spark, table).collect()}
    assert found == {
        ("2026-05-20T12", "q1"): 2,
        ("2026-05-20T11", "q1"): 1,
        ("2026-04-22T12", "q1"): 1,
        ("2026-04-22T12", "q2"): 1,
        ("2026-05-06T12", "invalid"): 1,
    }


def test_hourly_log_metrics_keep_late_rows(spark, tmp_path):
    def row(number, hours_ago, latency, status):
        return number, DAY - dt.timedelta(hours=hours_ago), "run", "q1", "Z1", None, 0.7, None, latency, status

    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    for number, rows in enumerate(
        ([row(1, 0, 10.0, "HIT"), row(2, 0, 30.0, None)], [row(3, 500, None, None), row(1, 0, 10.0, "HIT"), row(4, 0, 50.0, "ERROR")])
    ):
        deliver(spark, source, f"chunk-{number}", rows, st.LOG_DDL)
        st.hourly_log_metrics(spark, f"{source}/chunk-*", table, checkpoint).awaitTermination()
    found = {tuple(r)[1:] for r in st.read_log_metrics(spark, table).collect()}
    assert found == {(3, 3, 1, 1, 30.0), (1, 0, 0, 0, None)}


def test_answers_are_reused_for_their_life(spark, as_table, tmp_path):
    buildings = as_table([(0.5, 0.5, 20.0, 0.9), (0.6, 0.6, 40.0, 0.8)], "latitude double, longitude double, area_in_meters double, confidence double")
    given = ("ns-main", "q1", (5.0, 6.0, 5.0, 6.0), None, 0.0, None, '{"total_edificios": 77}', DAY, DAY + dt.timedelta(hours=1))
    source, store, out, checkpoint = (str(tmp_path / n) for n in ("source", "store", "out", "checkpoint"))
    base = as_table([given], st.STORE_DDL)
    other = {"lat_min": "5", "lat_max": "6", "lon_min": "5", "lon_max": "6"}
    for number, (minutes, rows) in enumerate(
        ((1, [request(1), request(9, params=other)]), (30, [request(2, 900), request(1)]), (62, [request(3), request(8, params=other), request(7, kind="q9")]))
    ):
        deliver(spark, source, f"chunk-{number}", rows)
        st.answer_request_stream(
            spark, f"{source}/chunk-*", buildings, store, out, checkpoint, base, clock=lambda: DAY + dt.timedelta(minutes=minutes)
        ).awaitTermination()
    rows = {r.request_id: r for r in st.read_stream_responses(spark, out).collect()}
    assert {i: r.status for i, r in rows.items()} == {1: "MISS", 2: "HIT", 3: "MISS", 7: None, 8: "MISS", 9: "HIT"}
    totals = {i: json.loads(r.response)["total_edificios"] for i, r in rows.items() if r.response}
    assert totals == {1: 2, 2: 2, 3: 2, 8: 0, 9: 77}
    stored = st.read_stream_store(spark, store).where(F.col("box_a.lat_min") == 0).select("response").distinct().collect()
    assert [r.response for r in stored] == [rows[1].response]


def test_expired_answers_are_not_read(spark, tmp_path, as_table):
    buildings = as_table([(0.5, 0.5, 10.0, 0.9)], "latitude double, longitude double, area_in_meters double, confidence double")
    source, store, out, checkpoint = (str(tmp_path / n) for n in ("source", "store", "out", "checkpoint"))
    times = [DAY, DAY + dt.timedelta(minutes=59), DAY + dt.timedelta(minutes=60), DAY + dt.timedelta(hours=30)]
    for number, now in enumerate(times):
        deliver(spark, source, f"chunk-{number}", [request(number)])
        st.answer_request_stream(spark, f"{source}/chunk-*", buildings, store, out, checkpoint, clock=lambda now=now: now).awaitTermination()
    found = {r.request_id: r.status for r in st.read_stream_responses(spark, out).collect()}
    assert found == {0: "MISS", 1: "HIT", 2: "MISS", 3: "MISS"}
    assert st.read_stream_store(spark, store).count() == 3
    last = int(times[-1].timestamp()) * st.MICROS
    files = st.live_answers(spark, store, last, 99).inputFiles()
    assert files and all(f"{st.EXPIRY_COL}={last // st.MICROS // 3600 + 1}/" in file for file in files)
