"""Readers of the service's raw inputs as stored Parquet tables.

Each table sits in one folder as `<name>.parquet`. The readers pass the schema
through untouched; column pruning and filter pushdown happen in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_LINES = "observation_lines"
FETCH_LOG = "fetch_log"
STATION_REGISTRY = "station_registry"
CITY_LIST = "city_list"
COUNTRY_OUTLINE = "country_outline"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def observation_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per line of a downloaded station file, all fields as text."""
    return read_table(spark, input_dir, OBSERVATION_LINES)


def fetch_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per download attempt of a station file."""
    return read_table(spark, input_dir, FETCH_LOG)


def station_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per line of the fixed-width station list."""
    return read_table(spark, input_dir, STATION_REGISTRY)


def city_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per line of the city CSV, all columns as text."""
    return read_table(spark, input_dir, CITY_LIST)


def country_outline(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per polygon piece of a country outline."""
    return read_table(spark, input_dir, COUNTRY_OUTLINE)
