"""Jobs that bring new building exports into the data set together with right answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators.data_updates import answers_for_version, mark_touched
from zonekit.operators.result_store import DEFAULT_NAMESPACE
from zonekit.plans import inputs
from zonekit.plans.export_jobs import ingest_building_exports
from zonekit.plans.store_jobs import STORE_AS_OF
from zonekit.session import new_output_dir
from zonekit.sources.data_versions import make_current
from zonekit.sources.stored_tables import STORE_COLUMNS
from zonekit.sources.tables import table_path

NEXT_NAMESPACE = "ns-next"


def _stage(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def publish_building_version(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the buildings by new exports, with every stored question answered anew; return the new answers.

    Readers of the data set at ``root`` stay on the old version until all answers are stored.
    """
    root = root or new_output_dir(spark, "data-set")
    stored = table_path(data_dir, "cached_results")
    make_current(spark, root, DEFAULT_NAMESPACE, [table_path(data_dir, "building_points")], [stored])
    buildings = _stage(ingest_building_exports(spark, data_dir), f"{root}/buildings-{NEXT_NAMESPACE}")
    answers = answers_for_version(buildings, inputs.cached_results(spark, data_dir), DEFAULT_NAMESPACE, NEXT_NAMESPACE, STORE_AS_OF)
    answers = _stage(answers.select(*STORE_COLUMNS), f"{root}/answers-{NEXT_NAMESPACE}")
    make_current(spark, root, NEXT_NAMESPACE, [f"{root}/buildings-{NEXT_NAMESPACE}"], [stored, f"{root}/answers-{NEXT_NAMESPACE}"])
    return answers


def retire_touched_answers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add new exports to the buildings and drop only the stored answers that they change; return all answers, marked.

    Readers of the data set at ``root`` get the new buildings and the remaining answers at once.
    """
    root = root or new_output_dir(spark, "data-set")
    store, points = inputs.cached_results(spark, data_dir), table_path(data_dir, "building_points")
    make_current(spark, root, DEFAULT_NAMESPACE, [points], [table_path(data_dir, "cached_results")])
    added = _stage(ingest_building_exports(spark, data_dir), f"{root}/buildings-added")
    in_use = F.col("namespace") == DEFAULT_NAMESPACE
    marked = _stage(mark_touched(store.where(in_use), added), f"{root}/answers-marked")
    kept = marked.where("NOT retired").select(*STORE_COLUMNS)
    _stage(kept, f"{root}/answers-kept")
    _stage(store.where(~in_use).select(*STORE_COLUMNS), f"{root}/answers-elsewhere")
    make_current(spark, root, DEFAULT_NAMESPACE, [points, f"{root}/buildings-added"], [f"{root}/answers-kept", f"{root}/answers-elsewhere"])
    return marked
