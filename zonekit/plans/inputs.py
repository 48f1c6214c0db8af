"""Typed access to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.sources.buildings import clean_buildings
from zonekit.sources.tables import read_table

# Threshold and bucket count of the original load test's requests.
WORKLOAD_CONFIDENCE = 0.7
WORKLOAD_BINS = 5


def buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_points")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_buildings(buildings(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_boxes")


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_pairs")


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_requests")


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_log")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_sessions")


def counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples")


def cached_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cached_results")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "building_csv_lines")
