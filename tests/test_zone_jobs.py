"""Zone statistics jobs against reference SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck_connect
from zonekit.plans import zone_jobs

SQL_CHECKED = [
    ("clean_buildings", zone_jobs.CLEAN_BUILDINGS_SQL),
    ("building_load_summary", zone_jobs.BUILDING_LOAD_SUMMARY_SQL),
    ("duplicate_detections", zone_jobs.DUPLICATE_DETECTIONS_SQL),
    ("buildings_in_box", zone_jobs.BUILDINGS_IN_BOX_SQL),
    ("zone_membership", zone_jobs.ZONE_MEMBERSHIP_SQL),
    ("zone_count", zone_jobs.ZONE_COUNT_SQL),
    ("zone_area_stats", zone_jobs.ZONE_AREA_STATS_SQL),
    ("zone_density", zone_jobs.ZONE_DENSITY_SQL),
    ("zone_report", zone_jobs.ZONE_REPORT_SQL),
    ("compare_density", zone_jobs.COMPARE_DENSITY_SQL),
    ("density_pair_matrix", zone_jobs.DENSITY_PAIR_MATRIX_SQL),
    ("top_dense_zones", zone_jobs.TOP_DENSE_ZONES_SQL),
    ("confidence_histogram", zone_jobs.CONFIDENCE_HISTOGRAM_SQL),
    ("zone_count_threshold_sweep", zone_jobs.ZONE_COUNT_THRESHOLD_SWEEP_SQL),
    ("building_grid_density", zone_jobs.BUILDING_GRID_DENSITY_SQL),
    ("largest_buildings_per_zone", zone_jobs.LARGEST_BUILDINGS_PER_ZONE_SQL),
    ("zone_overlap", zone_jobs.ZONE_OVERLAP_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connect(sf001)


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_job_matches_reference_sql(spark, sf001, con, name, sql):
    df = getattr(zone_jobs, name)(spark, sf001)
    assert_matches_sql(df, con, sql)


def test_zone_geometry_keys(spark, sf001):
    rows = {r.zone_id: r for r in zone_jobs.zone_geometry(spark, sf001).collect()}
    assert rows["Z1"].zone_key == "-2.89_-2.865_36.812_36.85"
    assert rows["Z43"].area_km2 == 0.0
    # Z41 has inverted latitudes and still gets a positive area.
    assert rows["Z41"].area_km2 > 0


def test_counts_never_rise_with_threshold(spark, sf001):
    df = zone_jobs.zone_count_threshold_sweep(spark, sf001).toPandas()
    for _, g in df.sort_values("confidence_min").groupby("zone_id"):
        assert list(g.total_edificios) == sorted(g.total_edificios, reverse=True)


def test_histogram_sums_to_members_at_most_one(spark, sf001):
    hist = zone_jobs.confidence_histogram(spark, sf001).groupBy("zone_id").agg(F.sum("count").alias("s"))
    members = (
        zone_jobs.zone_membership(spark, sf001)
        .where((F.col("confidence") >= 0) & (F.col("confidence") <= 1))
        .groupBy("zone_id")
        .count()
    )
    joined = hist.join(members, "zone_id", "left").fillna(0, ["count"]).collect()
    assert all(r.s == r["count"] for r in joined)
