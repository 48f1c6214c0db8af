"""Zone statistics jobs over ``building_points`` and ``zone_boxes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators import built_up_areas
from zonekit.operators import zone_stats as zs
from zonekit.operators.spatial import filter_bbox
from zonekit.plans import inputs
from zonekit.plans.inputs import WORKLOAD_BINS, WORKLOAD_CONFIDENCE
from zonekit.session import new_output_dir
from zonekit.sources.buildings import duplicate_detections as _duplicates
from zonekit.sources.buildings import load_summary

# Thresholds asked by mixed traffic, for the count sweep.
SWEEP_THRESHOLDS = (0.0, 0.5, 0.65, 0.7, 0.9, 1.0)


def clean_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings with a usable position and confidence; NaN areas as NULL."""
    return inputs.clean(spark, data_dir)


def building_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and kept when loading the buildings, with drop reasons."""
    return load_summary(inputs.buildings(spark, data_dir))


def duplicate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated detections per source tile."""
    return _duplicates(inputs.buildings(spark, data_dir))


def buildings_in_box(spark: SparkSession, data_dir: str, zone_id: str = "Z1") -> DataFrame:
    """Clean buildings inside one named zone's box at the workload threshold.

    The zone's four bounds are read first (one row) so that they reach the
    Parquet scan as literal, pushed-down filters.
    """
    row = inputs.zones(spark, data_dir).where(F.col("zone_id") == zone_id).first()
    if row is None:
        raise ValueError(f"unknown zone {zone_id!r}")
    box = (row["lat_min"], row["lat_max"], row["lon_min"], row["lon_max"])
    return filter_bbox(inputs.clean(spark, data_dir), box, WORKLOAD_CONFIDENCE)


def zone_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (zone, clean building) pair with the building inside the zone."""
    m = zs.zone_members(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir))
    return m.select("zone_id", "latitude", "longitude", "area_in_meters", "confidence", "tile_id")


def zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_geometry(inputs.zones(spark, data_dir))


def zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_count(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def zone_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_area_stats(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_density(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def compare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.compare_density(
        inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), inputs.pairs(spark, data_dir), WORKLOAD_CONFIDENCE
    )


def density_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.density_pair_matrix(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.confidence_histogram(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_BINS)


def zone_count_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_count_threshold_sweep(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), SWEEP_THRESHOLDS)


def building_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.building_grid_density(inputs.clean(spark, data_dir), WORKLOAD_CONFIDENCE)


def propose_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous built-up areas at the workload threshold, ranked by size, as zones to ask about."""
    return built_up_areas.propose_zones(inputs.clean(spark, data_dir), WORKLOAD_CONFIDENCE)


def largest_buildings_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.largest_buildings_per_zone(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def approx_zone_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.approx_confidence_quantiles(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir))


def zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.zone_overlap(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir))


def top_dense_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zs.top_dense_zones(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)


def zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-zone report at the workload threshold, written as a table."""
    report = zs.zone_report(inputs.clean(spark, data_dir), inputs.zones(spark, data_dir), WORKLOAD_CONFIDENCE)
    out = new_output_dir(spark, "zone_report")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) over views named after the input tables; the
# tests compare each job above with the statement named after it.

_CLEAN_CTE = """
clean AS (
  SELECT latitude, longitude,
         CASE WHEN isnan(area_in_meters) THEN NULL ELSE area_in_meters END AS area_in_meters,
         confidence, tile_id, full_plus_code
  FROM building_points
  WHERE latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND confidence IS NOT NULL AND NOT isnan(confidence)
)"""

_INSIDE = """b.latitude >= z.lat_min AND b.latitude <= z.lat_max
    AND b.longitude >= z.lon_min AND b.longitude <= z.lon_max"""

_AREA = """(abs(z.lat_max - z.lat_min) * 111.32::DOUBLE)
    * (abs(z.lon_max - z.lon_min) * 111.32::DOUBLE * cos(radians((z.lat_min + z.lat_max) / 2.0::DOUBLE)))"""

_SUMMARY_CTE = f"""{_CLEAN_CTE},
stats AS (
  SELECT z.zone_id, z.zone_rank, count(b.latitude) AS n, sum(b.area_in_meters) AS area_sum,
         count(b.area_in_meters) AS area_n, {_AREA} AS area_km2
  FROM zone_boxes z LEFT JOIN clean b ON {_INSIDE} AND b.confidence >= 0.7::DOUBLE
  GROUP BY z.zone_id, z.zone_rank, z.lat_min, z.lat_max, z.lon_min, z.lon_max
),
summary AS (
  SELECT zone_id, zone_rank, n,
         CASE WHEN n = 0 THEN 0.0 ELSE area_sum / area_n END AS avg_area,
         coalesce(area_sum, 0.0) AS total_area, area_km2,
         CASE WHEN area_km2 > 0 THEN n / area_km2 ELSE 0.0 END AS density_per_km2
  FROM stats
)"""

CLEAN_BUILDINGS_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

BUILDING_LOAD_SUMMARY_SQL = """
SELECT count(*) AS rows_read,
  count(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
                   AND confidence IS NOT NULL AND NOT isnan(confidence)) AS rows_kept,
  count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)) AS missing_position,
  count(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
                   AND (confidence IS NULL OR isnan(confidence))) AS missing_confidence
FROM building_points"""

DUPLICATE_DETECTIONS_SQL = """
SELECT tile_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, sum(c)::BIGINT - count(*) AS repeated
FROM (SELECT tile_id, latitude, longitude, area_in_meters, confidence, full_plus_code, count(*) AS c
      FROM building_points GROUP BY ALL)
GROUP BY tile_id"""

BUILDINGS_IN_BOX_SQL = f"""
WITH {_CLEAN_CTE}
SELECT b.* FROM clean b JOIN zone_boxes z ON z.zone_id = 'Z1' AND {_INSIDE} AND b.confidence >= 0.7::DOUBLE"""

ZONE_MEMBERSHIP_SQL = f"""
WITH {_CLEAN_CTE}
SELECT z.zone_id, b.latitude, b.longitude, b.area_in_meters, b.confidence, b.tile_id
FROM zone_boxes z JOIN clean b ON {_INSIDE}"""

ZONE_COUNT_SQL = f"WITH {_SUMMARY_CTE} SELECT zone_id, n AS total_edificios FROM summary"

ZONE_AREA_STATS_SQL = f"WITH {_SUMMARY_CTE} SELECT zone_id, avg_area, total_area, n FROM summary"

ZONE_DENSITY_SQL = f"WITH {_SUMMARY_CTE} SELECT zone_id, density_per_km2, area_km2, n AS count FROM summary"

ZONE_REPORT_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT zone_id, zone_rank, n AS total_edificios, n, avg_area, total_area, area_km2, density_per_km2 FROM summary"""

COMPARE_DENSITY_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT DISTINCT p.zone_id, p.zone_b_id, a.density_per_km2 AS zona_a_density, b.density_per_km2 AS zona_b_density,
  CASE WHEN a.density_per_km2 = b.density_per_km2 THEN 'empate'
       WHEN a.density_per_km2 > b.density_per_km2 THEN 'zona_a' ELSE 'zona_b' END AS winner
FROM zone_pairs p JOIN summary a ON a.zone_id = p.zone_id JOIN summary b ON b.zone_id = p.zone_b_id"""

DENSITY_PAIR_MATRIX_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT a.zone_id, b.zone_id AS zone_b_id, a.density_per_km2 AS zona_a_density, b.density_per_km2 AS zona_b_density,
  CASE WHEN a.density_per_km2 = b.density_per_km2 THEN 'empate'
       WHEN a.density_per_km2 > b.density_per_km2 THEN 'zona_a' ELSE 'zona_b' END AS winner
FROM summary a JOIN summary b ON a.zone_id <> b.zone_id"""

TOP_DENSE_ZONES_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT row_number() OVER (ORDER BY density_per_km2 DESC, zone_id)::INTEGER AS rank, zone_id, density_per_km2, n AS count
FROM summary ORDER BY rank LIMIT 5"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {_CLEAN_CTE},
members AS (SELECT z.zone_id, b.confidence FROM zone_boxes z JOIN clean b ON {_INSIDE} AND b.confidence >= 0.0),
buckets AS (
  SELECT i::INTEGER AS bucket, i * (1.0::DOUBLE / 5) AS lo,
         CASE WHEN i = 4 THEN 1.0::DOUBLE ELSE (i + 1) * (1.0::DOUBLE / 5) END AS hi
  FROM range(5) t(i)
)
SELECT m.zone_id, k.bucket, k.lo AS min, k.hi AS max,
       count(*) FILTER (WHERE m.confidence >= k.lo AND (m.confidence < k.hi OR (k.bucket = 4 AND m.confidence = 1.0))) AS count
FROM members m CROSS JOIN buckets k
GROUP BY m.zone_id, k.bucket, k.lo, k.hi"""

ZONE_COUNT_THRESHOLD_SWEEP_SQL = f"""
WITH {_CLEAN_CTE},
t AS (SELECT unnest([0.0, 0.5, 0.65, 0.7, 0.9, 1.0]::DOUBLE[]) AS confidence_min)
SELECT z.zone_id, t.confidence_min,
       (SELECT count(*) FROM clean b WHERE {_INSIDE} AND b.confidence >= t.confidence_min) AS total_edificios
FROM zone_boxes z CROSS JOIN t"""

BUILDING_GRID_DENSITY_SQL = f"""
WITH {_CLEAN_CTE},
cells AS (
  SELECT floor(latitude * 100)::BIGINT AS cell_lat, floor(longitude * 100)::BIGINT AS cell_lon, count(*) AS n
  FROM clean WHERE confidence >= 0.7::DOUBLE GROUP BY ALL
),
z AS (SELECT *, cell_lat / 100.0::DOUBLE AS lat_min, (cell_lat + 1) / 100.0::DOUBLE AS lat_max,
             cell_lon / 100.0::DOUBLE AS lon_min, (cell_lon + 1) / 100.0::DOUBLE AS lon_max FROM cells)
SELECT cell_lat, cell_lon, n, {_AREA} AS area_km2,
       CASE WHEN {_AREA} > 0 THEN n / ({_AREA}) END AS density
FROM z"""

LARGEST_BUILDINGS_PER_ZONE_SQL = f"""
WITH {_CLEAN_CTE},
ranked AS (
  SELECT z.zone_id, b.*, row_number() OVER (PARTITION BY z.zone_id ORDER BY b.area_in_meters DESC,
         b.latitude ASC NULLS FIRST, b.longitude ASC NULLS FIRST, b.confidence ASC NULLS FIRST,
         b.tile_id ASC NULLS FIRST, b.full_plus_code ASC NULLS FIRST) AS rank
  FROM zone_boxes z JOIN clean b ON {_INSIDE} AND b.confidence >= 0.7::DOUBLE AND b.area_in_meters IS NOT NULL
)
SELECT zone_id, rank::INTEGER AS rank, area_in_meters, latitude, longitude, confidence, tile_id, full_plus_code
FROM ranked WHERE rank <= 5"""

ZONE_OVERLAP_SQL = f"""
WITH {_CLEAN_CTE},
counts AS (SELECT z.zone_id, count(b.latitude) AS c FROM zone_boxes z LEFT JOIN clean b ON {_INSIDE} GROUP BY z.zone_id)
SELECT a.zone_id, b2.zone_id AS zone_b_id,
  (SELECT count(*) FROM clean b WHERE b.latitude >= greatest(a.lat_min, b2.lat_min) AND b.latitude <= least(a.lat_max, b2.lat_max)
     AND b.longitude >= greatest(a.lon_min, b2.lon_min) AND b.longitude <= least(a.lon_max, b2.lon_max)) AS shared,
  ca.c AS count_a, cb.c AS count_b
FROM zone_boxes a JOIN zone_boxes b2 ON a.zone_id < b2.zone_id
JOIN counts ca ON ca.zone_id = a.zone_id JOIN counts cb ON cb.zone_id = b2.zone_id"""
