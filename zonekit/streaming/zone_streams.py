"""Zone statistics kept current while building detections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonekit.operators.zone_stats import member_stats, summarize_zones
from zonekit.sources.buildings import clean_buildings
from zonekit.streaming.batch_tables import BATCH_COL, batch_folder, committed_batches, start_batches, write_batch

BUILDING_DDL = (
    "latitude double, longitude double, area_in_meters double, confidence double, tile_id string, full_plus_code string"
)
SUMS_DDL = "zone_id string, _n bigint, _area_sum double, _area_n bigint"
REPORT_DDL = (
    "zone_id string, zone_rank int, total_edificios bigint, avg_area double, total_area double, area_km2 double, density_per_km2 double"
)


def _before(spark: SparkSession, table_dir: str, batch_id: int | None, ddl: str) -> DataFrame:
    """What the newest batch below ``batch_id`` left, or the newest of all; no rows if there is none."""
    batches = [b for b in committed_batches(spark, table_dir) if batch_id is None or b < batch_id]
    return spark.read.schema(ddl).parquet(batch_folder(table_dir, batches[-1])) if batches else spark.createDataFrame([], ddl)


def zone_report_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    confidence_min: float = 0.0,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Count, area statistics and density of every zone over all buildings that have arrived.

    Each micro-batch adds its members to the sums that the one before it left, a row for
    each zone, and stores a whole report; its cost does not grow with the age of the
    stream.  A repeated batch starts from the same sums and replaces what it wrote.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        added = member_stats(clean_buildings(batch), zones, confidence_min)
        every = _before(batch.sparkSession, f"{table_dir}/sums", batch_id, SUMS_DDL).unionByName(added)
        sums = every.groupBy("zone_id").agg(*(F.sum(c).alias(c) for c in ("_n", "_area_sum", "_area_n")))
        write_batch(sums, f"{table_dir}/sums", batch_id)
        written = batch.sparkSession.read.schema(SUMS_DDL).parquet(batch_folder(f"{table_dir}/sums", batch_id))
        report = summarize_zones(zones, written).withColumnRenamed("n", "total_edificios")
        write_batch(report, f"{table_dir}/report", batch_id)

    rows = spark.readStream.schema(BUILDING_DDL).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return start_batches(rows, update, checkpoint_dir, available_now)


def read_zone_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest stored report."""
    return _before(spark, f"{table_dir}/report", None, REPORT_DDL)
