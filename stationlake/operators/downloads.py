"""Download outcomes of station files and the soundness of each file's latest download."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.parsing import station_of_file

# The first two bytes of every gzip stream.
GZIP_MAGIC_HEX = "1F8B"


def failure_reason() -> Column:
    """Why a fetch_log attempt is unusable, the first reason that applies; null when sound."""
    return (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("head_bytes").isNull() | ~F.upper(F.hex("head_bytes")).startswith(GZIP_MAGIC_HEX),
              "not_gzip")
        .when(F.col("content_length").isNotNull() & (F.col("bytes_received") != F.col("content_length")),
              "truncated")
    )


def outcome_summary(fetch_log: DataFrame) -> DataFrame:
    """Attempts, distinct stations and bytes received per calendar day and outcome."""
    return (
        fetch_log.select(
            F.to_date("fetched_at").alias("day"),
            F.coalesce(failure_reason(), F.lit("ok")).alias("outcome"),
            "station_id", "bytes_received",
        )
        .groupBy("day", "outcome")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_distinct("station_id").alias("n_stations"),
            F.sum("bytes_received").alias("bytes"),
        )
    )


def latest_attempt(fetch_log: DataFrame, key: str) -> DataFrame:
    """The latest fetch_log row per `key` (station_id or file_name), with its failure reason."""
    row = F.struct(
        F.col("fetched_at"), F.col("http_status"), failure_reason().alias("reason")
    )
    return (
        fetch_log.groupBy(key)
        .agg(F.max_by(row, "fetched_at").alias("last"))
        .select(key, "last.fetched_at", "last.http_status", "last.reason")
    )


def validity_intervals(fetch_log: DataFrame) -> DataFrame:
    """Each attempt with the time from which on it was its file's latest, and the time until then (null: still).

    Columns: station_id, source_file, fetched_at (the start), valid_until and reason (null when sound).
    """
    following = F.lead("fetched_at").over(Window.partitionBy("file_name").orderBy("fetched_at"))
    return fetch_log.select(station_of_file("file_name").alias("station_id"), F.col("file_name").alias("source_file"), "fetched_at",
                            following.alias("valid_until"), failure_reason().alias("reason"))


def sound_latest_files(fetch_log: DataFrame) -> DataFrame:
    """Files whose latest download is sound: station_id, source_file, fetched_at."""
    return (
        latest_attempt(fetch_log, "file_name")
        .where(F.col("reason").isNull())
        .select(station_of_file("file_name").alias("station_id"),
                F.col("file_name").alias("source_file"), "fetched_at")
    )


def unreadable_stations(station_ids: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Stations whose latest download is missing or unusable, with the reason.

    station_ids holds one `station_id` per station; sound stations are left out.
    """
    last = latest_attempt(fetch_log, "station_id")
    return (
        station_ids.join(last, "station_id", "left")
        .select(
            "station_id",
            F.when(F.col("fetched_at").isNull(), "never_fetched").otherwise(F.col("reason")).alias("reason"),
            "http_status", "fetched_at",
        )
        .where(F.col("reason").isNotNull())
    )


def per_station_tally(fetch_log: DataFrame) -> DataFrame:
    """Attempts, failures, the latest status and the latest good attempt per station."""
    failed = failure_reason().isNotNull()
    return fetch_log.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        F.max_by("http_status", "fetched_at").alias("last_status"),
        F.max(F.when(~failed, F.col("fetched_at"))).alias("last_ok_at"),
    )
