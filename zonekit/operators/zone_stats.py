"""Statistics of the buildings inside named zones.

Every function takes *clean* buildings (see ``sources.buildings.clean_buildings``)
and a zone table ``zone_id, lat_min, lat_max, lon_min, lon_max`` (other columns
are ignored unless stated).  Membership is ``zone_join``: inclusive bounds,
taken as given, overlapping zones each counting a building.  Aggregates run as
partial aggregates right after the join, so only one small row per zone and
task crosses the shuffle, and results are left-joined back from the zone table
so that empty zones get their zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions.geometry import box_area_km2, box_key, density
from zonekit.functions.histogram import bucket_edge, bucket_of
from zonekit.operators.spatial import zone_join

_BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]


def _zone_boxes(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", *_BOUNDS)


def zone_members(buildings: DataFrame, zones: DataFrame, confidence_min: float | None = None) -> DataFrame:
    """One row per (zone, building) with the building inside the zone's box.

    With ``confidence_min`` only buildings at or above the threshold count.
    """
    members = zone_join(buildings, _zone_boxes(zones))
    if confidence_min is not None:
        members = members.where(F.col("confidence") >= float(confidence_min))
    return members


def zone_geometry(zones: DataFrame) -> DataFrame:
    """Each zone with its flat-approximation area (km²) and its text key."""
    b = [F.col(c) for c in _BOUNDS]
    return zones.select("zone_id", "zone_rank", box_area_km2(*b).alias("area_km2"), box_key(*b).alias("zone_key"))


def member_stats(buildings: DataFrame, zones: DataFrame, confidence_min: float) -> DataFrame:
    """Sums over each zone's members, from which ``summarize_zones`` makes the report; they can be added up."""
    members = zone_members(buildings, zones, confidence_min)
    return members.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("area_in_meters").alias("_area_sum"),
        F.count("area_in_meters").alias("_area_n"),
    )


def zone_summary(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Count, area statistics, box area and density per zone, from one aggregate.

    ``n`` counts members, including those without an area.  ``total_area`` sums
    the known areas (0 when none); ``avg_area`` is their mean, 0 for an empty
    zone and NULL when members exist but none has an area.  ``density_per_km2``
    is ``n`` over the box's area, 0 unless that area is positive.
    """
    return summarize_zones(zones, member_stats(buildings, zones, confidence_min))


def summarize_zones(zones: DataFrame, stats: DataFrame) -> DataFrame:
    """The columns of ``zone_summary`` from the sums of ``member_stats``."""
    b = [F.col(c) for c in _BOUNDS]
    z = zones.select("zone_id", "zone_rank", *_BOUNDS).withColumn("area_km2", box_area_km2(*b))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        z.join(stats, "zone_id", "left")
        .select(
            "zone_id",
            "zone_rank",
            n.alias("n"),
            F.when(n == 0, F.lit(0.0)).when(F.col("_area_n") > 0, F.col("_area_sum") / F.col("_area_n")).alias("avg_area"),
            F.coalesce(F.col("_area_sum"), F.lit(0.0)).alias("total_area"),
            F.col("area_km2"),
            density(n, F.col("area_km2")).alias("density_per_km2"),
        )
    )


def zone_count(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Buildings per zone at or above the threshold (0 for an empty zone)."""
    s = zone_summary(buildings, zones, confidence_min)
    return s.select("zone_id", F.col("n").alias("total_edificios"))


def zone_area_stats(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Mean and total footprint area and member count per zone."""
    return zone_summary(buildings, zones, confidence_min).select("zone_id", "avg_area", "total_area", "n")


def zone_density(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Buildings per km² of each zone's box (the box, not the footprints)."""
    s = zone_summary(buildings, zones, confidence_min)
    return s.select("zone_id", "density_per_km2", "area_km2", F.col("n").alias("count"))


def zone_report(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Count, area statistics and density of every zone in one table."""
    s = zone_summary(buildings, zones, confidence_min)
    return s.select(
        "zone_id",
        "zone_rank",
        F.col("n").alias("total_edificios"),
        "n",
        "avg_area",
        "total_area",
        "area_km2",
        "density_per_km2",
    )


def _winner(a, b):
    return F.when(a == b, F.lit("empate")).when(a > b, F.lit("zona_a")).otherwise(F.lit("zona_b"))


def compare_density(buildings: DataFrame, zones: DataFrame, pairs: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Both densities of each ordered zone pair and the denser side, or a tie.

    Each zone's density is computed once, however many pairs name it; pairs
    naming an unknown zone are left out and repeated pairs give one row.  The
    winner is decided on exact, unrounded doubles.
    """
    d = zone_density(buildings, zones, confidence_min).select("zone_id", "density_per_km2")
    a = d.select(F.col("zone_id"), F.col("density_per_km2").alias("zona_a_density"))
    b = d.select(F.col("zone_id").alias("zone_b_id"), F.col("density_per_km2").alias("zona_b_density"))
    p = pairs.select("zone_id", "zone_b_id").distinct()
    return (
        p.join(a, "zone_id", "inner")
        .join(b, "zone_b_id", "inner")
        .select(
            "zone_id",
            "zone_b_id",
            "zona_a_density",
            "zona_b_density",
            _winner(F.col("zona_a_density"), F.col("zona_b_density")).alias("winner"),
        )
    )


def density_pair_matrix(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0) -> DataFrame:
    """Density comparison for every ordered pair of different zones (N*(N-1) rows)."""
    d = zone_density(buildings, zones, confidence_min).select("zone_id", "density_per_km2")
    a = d.select(F.col("zone_id"), F.col("density_per_km2").alias("zona_a_density"))
    b = d.select(F.col("zone_id").alias("zone_b_id"), F.col("density_per_km2").alias("zona_b_density"))
    return a.join(b, F.col("zone_id") != F.col("zone_b_id"), "inner").select(
        "zone_id",
        "zone_b_id",
        "zona_a_density",
        "zona_b_density",
        _winner(F.col("zona_a_density"), F.col("zona_b_density")).alias("winner"),
    )


def confidence_histogram(buildings: DataFrame, zones: DataFrame, bins: int = 5) -> DataFrame:
    """Confidence histogram per zone: ``bins`` equal buckets over [0, 1].

    Members are buildings with confidence >= 0 (no other threshold).  A zone
    without members has no rows; any other has every bucket, zeros included.
    Confidences above 1 fall in no bucket but make the zone non-empty.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    members = zone_members(buildings, zones, 0.0)
    nb = F.lit(int(bins))
    per_bucket = members.groupBy("zone_id", bucket_of(F.col("confidence"), nb).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )
    per_zone = per_bucket.groupBy("zone_id").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("bucket", "count")), lambda e: e["bucket"].isNotNull())
        ).alias("_counts")
    )
    i = F.col("bucket")
    return (
        per_zone.withColumn("bucket", F.explode(F.sequence(F.lit(0), nb - 1)))
        .select(
            "zone_id",
            F.col("bucket").cast("int").alias("bucket"),
            bucket_edge(i, nb).alias("min"),
            bucket_edge(i + 1, nb).alias("max"),
            F.coalesce(F.element_at(F.col("_counts"), i), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def zone_count_threshold_sweep(buildings: DataFrame, zones: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Zone counts at several thresholds from a single pass over the members."""
    members = zone_members(buildings, zones, None)
    aggs = [F.count_if(F.col("confidence") >= float(t)).alias(f"_t{i}") for i, t in enumerate(thresholds)]
    counts = members.groupBy("zone_id").agg(*aggs)
    per_zone = zones.select("zone_id").join(counts, "zone_id", "left")
    entries = F.array(
        *[F.struct(F.lit(float(t)).alias("confidence_min"), F.coalesce(F.col(f"_t{i}"), F.lit(0)).cast("bigint").alias("total_edificios")) for i, t in enumerate(thresholds)]
    )
    return per_zone.select("zone_id", F.inline(entries))


def building_grid_density(buildings: DataFrame, confidence_min: float = 0.0, cells_per_degree: int = 100) -> DataFrame:
    """Building count and density per grid cell of ``1 / cells_per_degree`` degrees."""
    k = float(cells_per_degree)
    cells = (
        buildings.where(F.col("confidence") >= float(confidence_min))
        .groupBy(
            F.floor(F.col("latitude") * k).cast("bigint").alias("cell_lat"),
            F.floor(F.col("longitude") * k).cast("bigint").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    area = box_area_km2(
        F.col("cell_lat") / k, (F.col("cell_lat") + 1) / k, F.col("cell_lon") / k, (F.col("cell_lon") + 1) / k
    )
    return cells.withColumn("area_km2", area).withColumn(
        "density", F.when(F.col("area_km2") > 0, F.col("n") / F.col("area_km2"))
    )


def largest_buildings_per_zone(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0, k: int = 5) -> DataFrame:
    """The ``k`` largest buildings by footprint in each zone.

    Ties are broken by position, confidence and text columns so the ranking is
    total.  The rank filter lets Spark keep only ``k`` rows per zone in each
    task before the shuffle (a window group limit), so a dense zone never
    moves more than ``k`` rows per task.
    """
    members = zone_members(buildings, zones, confidence_min).where(F.col("area_in_meters").isNotNull())
    w = Window.partitionBy("zone_id").orderBy(
        F.col("area_in_meters").desc(),
        F.col("latitude").asc_nulls_first(),
        F.col("longitude").asc_nulls_first(),
        F.col("confidence").asc_nulls_first(),
        F.col("tile_id").asc_nulls_first(),
        F.col("full_plus_code").asc_nulls_first(),
    )
    return (
        members.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "zone_id",
            F.col("rank").cast("int").alias("rank"),
            "area_in_meters",
            "latitude",
            "longitude",
            "confidence",
            "tile_id",
            "full_plus_code",
        )
    )


def approx_confidence_quantiles(buildings: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of confidence per zone (rank error about n / accuracy).

    A mergeable sketch per zone and task is combined after the shuffle, so a
    very large zone costs a fixed amount of memory.
    """
    members = zone_members(buildings, zones, None)
    q = members.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("confidence", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return zones.select("zone_id").join(q, "zone_id", "left").select(
        "zone_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def zone_overlap(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Shared buildings of every unordered pair of different zones.

    A building is in both boxes exactly when it is in their intersection
    ``[max(lat_min), min(lat_max)] x [max(lon_min), min(lon_max)]``, so each
    pair becomes one box and the shared count is an ordinary zone count; no
    building is ever paired with a building.  Disjoint pairs give inverted
    intersections, which hold nothing and cost nothing.
    """
    z = _zone_boxes(zones)
    a = z.select([F.col(c).alias(f"a_{c}") for c in z.columns])
    b = z.select([F.col(c).alias(f"b_{c}") for c in z.columns])
    pairs = a.join(b, F.col("a_zone_id") < F.col("b_zone_id"), "inner").select(
        F.col("a_zone_id").alias("zone_id"),
        F.col("b_zone_id").alias("zone_b_id"),
        F.greatest("a_lat_min", "b_lat_min").alias("lat_min"),
        F.least("a_lat_max", "b_lat_max").alias("lat_max"),
        F.greatest("a_lon_min", "b_lon_min").alias("lon_min"),
        F.least("a_lon_max", "b_lon_max").alias("lon_max"),
    )
    pair_keys = pairs.select(F.struct("zone_id", "zone_b_id").alias("pair"), *_BOUNDS)
    shared = zone_join(buildings, pair_keys).groupBy("pair").agg(F.count(F.lit(1)).alias("shared"))
    per_zone = zone_members(buildings, zones, None).groupBy("zone_id").agg(F.count(F.lit(1)).alias("_c"))
    counts = z.select("zone_id").join(per_zone, "zone_id", "left").select(
        "zone_id", F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("_c")
    )
    ca = counts.select(F.col("zone_id"), F.col("_c").alias("count_a"))
    cb = counts.select(F.col("zone_id").alias("zone_b_id"), F.col("_c").alias("count_b"))
    return (
        pairs.select("zone_id", "zone_b_id", F.struct("zone_id", "zone_b_id").alias("pair"))
        .join(shared, "pair", "left")
        .join(ca, "zone_id", "left")
        .join(cb, "zone_b_id", "left")
        .select(
            "zone_id",
            "zone_b_id",
            F.coalesce(F.col("shared"), F.lit(0)).cast("bigint").alias("shared"),
            "count_a",
            "count_b",
        )
    )


def top_dense_zones(buildings: DataFrame, zones: DataFrame, confidence_min: float = 0.0, k: int = 5) -> DataFrame:
    """The ``k`` densest zones, ties broken by zone id."""
    d = zone_density(buildings, zones, confidence_min)
    top = d.orderBy(F.col("density_per_km2").desc(), F.col("zone_id").asc()).limit(k)
    w = Window.orderBy(F.col("density_per_km2").desc(), F.col("zone_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "zone_id", "density_per_km2", "count"
    )
