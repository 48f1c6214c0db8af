"""Requests traced over two logs that arrive in any order."""

from __future__ import annotations

import datetime as dt

from zonekit.streaming import trace_streams as ts
from zonekit.streaming.batch_tables import batch_folder

AT = dt.datetime(2024, 5, 1, 12)


def client(request_id, latency):
    return request_id, AT, "r1", "q1", "Z1", None, 0.7, None, latency, "HIT"


def server(request_id):
    return request_id, AT, "n1", 2.5


def test_states_after_restarts_repeats_and_a_late_side(spark, tmp_path):
    far = 1 << 60
    deliveries = [
        ([client(1, 9.0), client(2, None), client(3, 9.0), client(4, None)], [server(5), server(far), server(-7)]),
        ([client(1, 9.0), client(far, 9.0)], [server(1), server(2), server(5)]),
        ([client(5, None), client(None, 1.0)], [server(1)]),
    ]
    client_dir, server_dir, table, checkpoint = (str(tmp_path / name) for name in ("client", "server", "table", "checkpoint"))
    states = []
    for number, (sent, served) in enumerate(deliveries):
        spark.createDataFrame(sent, ts.CLIENT_DDL).coalesce(1).write.parquet(f"{client_dir}/chunk-{number}")
        spark.createDataFrame(served, ts.SERVER_DDL).coalesce(1).write.parquet(f"{server_dir}/chunk-{number}")
        ts.request_trace_stream(spark, f"{client_dir}/chunk-*", f"{server_dir}/chunk-*", table, checkpoint).awaitTermination()
        rows = ts.read_request_traces(spark, table).collect()
        states.append({row.request_id: row.state for row in rows})
        assert len(rows) == len(states[-1])
    first = {1: "no_server_record", 2: "lost", 3: "no_server_record", 4: "lost", 5: "no_client_record", far: "no_client_record", -7: "no_client_record"}
    second = first | {1: "answered", 2: "abandoned", far: "answered"}
    assert states == [first, second, second | {5: "abandoned"}]
    # The last delivery repeats request 1, which is not written again.
    last = spark.read.parquet(batch_folder(table, 2))
    assert [row.request_id for row in last.collect()] == [5]
