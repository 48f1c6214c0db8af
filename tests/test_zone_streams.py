"""The report that a stream keeps equals the report over all its buildings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from zonekit.operators.zone_stats import zone_report
from zonekit.sources.buildings import clean_buildings
from zonekit.streaming import zone_streams as zs


def test_report_after_restarts_and_a_repeated_batch(spark, as_table, tmp_path):
    rng = random.Random(1)
    rows = [(rng.random(), rng.random(), rng.choice((None, float("nan"), 5.0, 20.0)), rng.choice((None, 0.5, 0.7, 0.9)), "t", None) for _ in range(300)]
    zones = [("all", 1, -1.0, 2.0, -1.0, 2.0), ("part", 2, 0.2, 0.5, 0.1, 0.9), ("empty", 3, 5.0, 6.0, 5.0, 6.0), ("turned", 4, 1.0, 0.0, 0.0, 1.0)]
    zones = as_table(zones, "zone_id string, zone_rank int, lat_min double, lat_max double, lon_min double, lon_max double")
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    for part in range(3):
        spark.createDataFrame(rows[part * 100 : part * 100 + 100], zs.BUILDING_DDL).repartition(2).write.parquet(f"{source}/chunk-{part}")
        zs.zone_report_stream(spark, f"{source}/chunk-*", zones, table, checkpoint, 0.7).awaitTermination()
    wanted = zone_report(clean_buildings(as_table(rows, zs.BUILDING_DDL)), zones, 0.7).drop("n")
    columns = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in wanted.dtypes]
    assert sorted(zs.read_zone_report(spark, table).select(columns).collect()) == sorted(wanted.select(columns).collect())
    assert len(zs.committed_batches(spark, f"{table}/report")) == 6  # one for each file
