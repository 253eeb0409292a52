"""Stored results that are replaced partition by partition, or grow part by part.

Both rest on Spark's dynamic partition overwrite: a write replaces the partitions that its rows belong to
and leaves the files of all others as they are. It becomes visible when its job ends, so a job that was
stopped leaves nothing behind, and one that runs again replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write `df` under `path`, in place of the stored rows with the same values of `column`."""
    df.write.partitionBy(column).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def add_part(df: DataFrame, path: str, part: str) -> None:
    """Write `df` as the part of that name, such as a batch of a stream or a step of a long load."""
    replace_partitions(df.withColumn(PART, F.lit(part)), path, PART)


def read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows under `path`, none before the first write; `schema` is theirs."""
    try:
        return spark.read.schema(schema).parquet(path).drop(PART)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def part_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the parts that hold rows."""
    try:
        return {row[PART] for row in spark.read.schema(f"{PART} string").parquet(path).distinct().collect()}
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
