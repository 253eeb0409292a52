"""Downloads of station files into the service's own storage."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from stationlake.plans.checks import station_manifest
from stationlake.session import table_path
from stationlake.sinks.tables import publish, read_published
from stationlake.sources.fetch import fetch_files

#: Fetching waits for the network more than it computes, so it takes more tasks than a shuffle.
TASKS = 64


def station_files_folder(spark: SparkSession, input_dir: str) -> str:
    """URI of the folder that holds the fetched station files."""
    path = table_path(spark, input_dir, "station_files")
    return path if urlsplit(path).scheme else f"file://{path}"


def fetch_station_files(spark: SparkSession, input_dir: str, base_url: str, tasks: int = TASKS) -> DataFrame:
    """Fetch the file of every registered home-country station from below `base_url`, except those fetched before.

    Returns the outcome of each file: when it was fetched, its size and first bytes, or the error.
    """
    outcomes = fetch_files(station_manifest(spark, input_dir, base_url), station_files_folder(spark, input_dir), tasks)
    log = table_path(spark, input_dir, "station_file_log")
    publish(outcomes, log)
    return read_published(spark, log)
