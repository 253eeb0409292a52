"""Checks on raw observation lines: repeated lines, late revisions and orphan files.

Counts per file are aggregated partially before they are shuffled. Lines that have to be compared are
shuffled first instead, over a number of tasks that follows theirs, so that no task holds more as tables grow.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import parse_compact_date, parse_number, station_of_file
from stationlake.operators.joins import bounded_side
from stationlake.session import cut_lineage

LINE_COLUMNS = ["source_file", "fetched_at", "id", "date", "element", "data_value",
                "m_flag", "q_flag", "s_flag", "obs_time"]
#: Lines that one task compares, on average.
LINES_PER_TASK = 500_000
#: Months, a number each, that may be copied to every executor.
BROADCAST_MONTHS = 3_000_000


def _tasks(n_lines: int | None) -> int:
    return max(1, ceil((n_lines or 0) / LINES_PER_TASK))


def _crowded_months(lines: DataFrame) -> DataFrame:
    """Months of a download and element that hold more lines than days, as their column `month`.

    The days are bits of one number, so that partial results combine to one row for each month before they are
    shuffled. A line without a proper day sets no bit, which leaves its month among the crowded ones.
    """
    day = F.expr("shiftleft(1L, try_cast(substring(date, 7, 2) AS INT))")
    return (
        lines.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.bit_or(day).alias("days"))
        .where(F.col("n") > F.coalesce(F.bit_count("days"), F.lit(0))).select("month")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Downloads holding exact repeated lines: source_file, fetched_at, n_lines, n_repeats.

    Equal lines share their download, element and day, so only months with more lines than days can hold any. The lines
    of these months alone are compared (nulls compare equal in grouping); all lines are, if the months are too many to
    be copied to every executor. The years of a download are shuffled in the order of the file, in which lines compress best.
    """
    by_month = lines.select(*LINE_COLUMNS, F.substring("date", 1, 4).alias("year"),
                            F.xxhash64("source_file", "fetched_at", "element", F.substring("date", 1, 6)).alias("month"))
    crowded = cut_lineage(_crowded_months(by_month))
    compared = by_month.join(F.broadcast(crowded), "month", "left_semi") if crowded.count() <= BROADCAST_MONTHS else by_month
    repeats = (
        compared.drop("month").repartition(_tasks(lines.count()), "source_file", "fetched_at", "year")
        .groupBy(*LINE_COLUMNS, "year").agg((F.count(F.lit(1)) - 1).alias("n_repeats"))
        .select("source_file", "fetched_at", F.lit(0).alias("n_lines"), "n_repeats")
    )
    return (
        lines.select("source_file", "fetched_at", F.lit(1).alias("n_lines"), F.lit(0).alias("n_repeats")).unionByName(repeats)
        .groupBy("source_file", "fetched_at").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_repeats").alias("n_repeats"))
        .where(F.col("n_repeats") > 0)
    )


def conflicting_revisions(lines: DataFrame) -> DataFrame:
    """Keys (file, date, element) whose downloads give two or more distinct values.

    A download's value for a key is its largest value there. first_value comes from the
    earliest download holding the key, latest_value from the latest. Files downloaded once are left out
    before the rest is shuffled, once for both aggregates.
    """
    repeated = bounded_side(
        lines.groupBy("source_file").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("first") != F.col("last")).select("source_file", "n"))
    tasks = _tasks(repeated.agg(F.sum("n")).first()[0])
    per_download = (
        lines.join(repeated, "source_file", "left_semi").select(
            "source_file", "fetched_at",
            parse_compact_date("date").alias("date"), "element",
            parse_number("data_value").alias("value"),
        )
        .where(F.col("date").isNotNull() & F.col("value").isNotNull())
        .repartition(tasks, "source_file", "date", "element")
        .groupBy("source_file", "date", "element", "fetched_at")
        .agg(F.max("value").alias("value"))
    )
    return (
        per_download.groupBy("source_file", "date", "element")
        .agg(
            F.min_by("value", "fetched_at").alias("first_value"),
            F.max_by("value", "fetched_at").alias("latest_value"),
            F.count(F.lit(1)).alias("n_downloads"),
            F.min("value").alias("lo"), F.max("value").alias("hi"),
        )
        .where(F.col("lo") != F.col("hi"))
        .select(station_of_file("source_file").alias("station_id"), "date", "element",
                "first_value", "latest_value", "n_downloads")
    )


def file_downloads(lines: DataFrame) -> DataFrame:
    """Per file: distinct downloads, lines over all downloads and the latest download time."""
    per_download = lines.groupBy("source_file", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    return per_download.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_downloads"),
        F.sum("n").alias("n_lines"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def orphan_files(lines: DataFrame, registry_ids: DataFrame) -> DataFrame:
    """Delivered files whose station is not a registry id of any country."""
    files = file_downloads(lines).withColumn("station_id", station_of_file("source_file"))
    return files.join(registry_ids, "station_id", "left_anti").select(
        "source_file", "n_downloads", "n_lines", "last_fetched_at"
    )
