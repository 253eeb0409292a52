"""Publishing tables so readers never see a partly written result.

A table lives in one folder. Each publish writes a complete new version into its own
subfolder and only then appends a one-line commit record naming it; readers follow
the newest commit. A stopped write leaves an uncommitted folder that no reader ever
sees, and publishing the same result again yields an equal table. Everything is
written with Spark's own writers, so it works on any Hadoop file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, format string, committed_ms long"


def new_version() -> str:
    """Name of a version folder that nobody else uses."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None) -> str:
    """Write `df` as a new version of the table at `path` and commit it; return the version folder."""
    version = new_version()
    target = f"{path}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    commit(df.sparkSession, path, version, fmt)
    return target


def commit(spark: SparkSession, path: str, version: str, fmt: str = "parquet") -> None:
    """Make the complete folder `path/version` the current content of the table."""
    record = spark.createDataFrame([(version, fmt, int(time.time() * 1000))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{path}/{COMMITS}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None when nothing was published."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{path}/{COMMITS}")
        row = commits.agg(F.max_by("version", F.struct("committed_ms", "version")).alias("v")).first()
    except Exception as err:  # a table never published has no commit folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return f"{path}/{row['v']}" if row and row["v"] else None


def read_published(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: str | None = None) -> DataFrame:
    """The newest committed version of a table."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(folder)


def is_published(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None
