"""Report files: CSV with a header and nested JSON, published under a storage prefix.

Publishing goes through stationlake.sinks.tables, so a new report replaces the old one
only once it is completely written. The prefix may be any Hadoop URI (file://,
hdfs://, s3a://) that the cluster can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.sinks.tables import publish, read_published

# Keep names exactly as given: no trimming of leading or trailing spaces, quotes doubled.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_csv(df: DataFrame, path: str) -> str:
    """Publish a report as CSV with a header row and no index column."""
    return publish(df, path, fmt="csv", options=CSV_OPTIONS)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current CSV report back with its declared column types."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    from stationlake.sinks.tables import current_version
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no published report under {path}")
    return reader.csv(folder)


def publish_json_lines(df: DataFrame, path: str) -> str:
    """Publish a report as JSON text, one object per row and line."""
    return publish(df, path, fmt="json", options={"ignoreNullFields": "false"})


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_published(spark, path, fmt="json", schema=schema)


def publish_single_text(df: DataFrame, path: str) -> str:
    """Publish a one-column, one-row text result as a single file."""
    return publish(df.coalesce(1), path, fmt="text")
