"""Ingest jobs for raw CSV building exports stored as ``building_csv_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonekit.plans import inputs
from zonekit.session import materialize, new_output_dir
from zonekit.sources import csv_exports as cx
from zonekit.sources.csv_files import read_records


def ingest_building_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed building table, the quarantine and the file report; return the typed table.

    Outputs go to one fresh folder: ``buildings`` (typed rows), ``quarantine``
    (dropped data lines with the reason), ``unusable_files`` (files whose
    header lacks a required column) and ``file_report`` (lines read and rows
    kept per file).  ``parsed`` holds all lines as parsed, so that each is parsed once.
    """
    return _ingest(inputs.csv_lines(spark, data_dir))


def load_csv_folder(spark: SparkSession, folder: str, texts: Sequence[str] = ()) -> DataFrame:
    """The same for a folder of CSV files of any size, with records in place of lines.

    Quoted texts may hold line breaks.  ``texts`` names further columns to keep.
    """
    return _ingest(materialize(read_records(spark, folder)), texts)


def _ingest(lines: DataFrame, texts: Sequence[str] = ()) -> DataFrame:
    spark = lines.sparkSession
    parsed, headers = cx.parse_exports(lines, texts)
    out = new_output_dir(spark, "ingest_building_exports")
    parsed.write.mode("errorifexists").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    cx.typed_rows(parsed).write.mode("errorifexists").parquet(f"{out}/buildings")
    cx.quarantined_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    headers.where("not usable").select("file_name", "missing_columns").write.parquet(f"{out}/unusable_files")
    stored = spark.read.parquet(f"{out}/buildings")
    cx.file_report(lines, headers, stored).write.parquet(f"{out}/file_report")
    return stored


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, data lines, usability, rows kept and dropped."""
    lines = inputs.csv_lines(spark, data_dir)
    parsed, headers = cx.parse_exports(lines)
    report = cx.file_report(lines, headers, cx.typed_rows(parsed))
    return report.select("file_name", "lines", "data_lines", "usable", "rows_kept", "rows_dropped")
