"""The observation load: typed rows of sound downloads of registered stations, plus quarantine.

A file is loaded only when its latest fetch_log attempt is sound and its station is a
registered home-country id. Each line of that download is either loaded or rejected
with the first reason that applies; both outcomes come out of one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import (
    is_number_text, parse_compact_date, parse_number, station_of_file,
)
from stationlake.operators.downloads import sound_latest_files
from stationlake.operators.joins import bounded_side
from stationlake.operators.registry import home_station_ids

OBSERVATION_COLUMNS = ["station_id", "id", "date", "element", "data_value"]
REJECT_COLUMNS = ["source_file", "fetched_at", "id", "date", "element", "data_value", "reason"]


def loadable_downloads(fetch_log: DataFrame, registry: DataFrame) -> DataFrame:
    """(station_id, source_file, fetched_at) of files whose latest download is sound and registered."""
    return sound_latest_files(fetch_log).join(home_station_ids(registry), "station_id", "left_semi")


def reject_reason():
    """Why a line with typed and raw fields is quarantined; null when it loads."""
    return (
        F.when(F.col("id").isNull() | F.col("raw_date").isNull() | F.col("element").isNull(), "null_field")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("value").isNull() & F.col("raw_data_value").isNotNull() & ~is_number_text("raw_data_value"), "bad_value")
    )


def classified_lines(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Every line of the loadable downloads with its typed fields and reject reason.

    Columns: station_id, id, date (DATE), element, value (FLOAT), source_file,
    fetched_at, raw_date, raw_data_value, reason.
    """
    keys = bounded_side(downloads.select("source_file", "fetched_at"))
    picked = lines.select("source_file", "fetched_at", "id", "date", "element", "data_value").join(
        keys, ["source_file", "fetched_at"], "left_semi"
    )
    return classify(picked)


def classify(lines: DataFrame) -> DataFrame:
    """Typed fields and reject reason of every line, in the columns of `classified_lines`.

    The reason is told from the typed fields, so that no text is parsed twice.
    """
    typed = lines.select(
        station_of_file("source_file").alias("station_id"),
        "id",
        parse_compact_date("date").alias("date"),
        "element",
        parse_number("data_value").alias("value"),
        "source_file", "fetched_at",
        F.col("date").alias("raw_date"),
        F.col("data_value").alias("raw_data_value"),
    )
    return typed.withColumn("reason", reject_reason())


def observations_of(classified: DataFrame) -> DataFrame:
    """Loaded rows: station_id, id, date, element, data_value (FLOAT)."""
    return classified.where(F.col("reason").isNull()).select(
        "station_id", "id", "date", "element", F.col("value").alias("data_value")
    )


def rejects_of(classified: DataFrame) -> DataFrame:
    """Quarantined lines with their raw text fields and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "source_file", "fetched_at", "id", F.col("raw_date").alias("date"), "element",
        F.col("raw_data_value").alias("data_value"), "reason",
    )


def load(lines: DataFrame, fetch_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Classified lines of all loadable downloads (see classified_lines)."""
    return classified_lines(lines, loadable_downloads(fetch_log, registry))


def element_rows(observations: DataFrame, elements: list[str]) -> DataFrame:
    """element, station_id, date, value for the listed elements, matched exactly, nulls kept."""
    return observations.where(F.col("element").isin(list(elements))).select(
        "element", "station_id", "date", F.col("data_value").alias("value")
    )


def changes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """How readings differ between two sets of loaded rows, per station and element.

    A reading is a station, date and element with a value, on each side its largest. Returns station_id, element, n_same, n_changed,
    n_added (offered only), n_removed (stored only) and max_change, the largest difference among the changed ones, else null.
    """
    value = F.col("data_value").cast("double")
    nothing = F.lit(None).cast("double")
    key = ["station_id", "date", "element"]
    both = stored.select(*key, value.alias("old"), nothing.alias("new")).unionByName(offered.select(*key, nothing.alias("old"), value.alias("new")))
    change = F.abs(F.col("new") - F.col("old"))
    return (
        both.where("old is not null or new is not null").groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy("station_id", "element")
        .agg(F.count_if(change == 0).alias("n_same"), F.count_if(change > 0).alias("n_changed"), F.count_if(F.col("old").isNull()).alias("n_added"),
             F.count_if(F.col("new").isNull()).alias("n_removed"), F.max(F.when(change > 0, change)).alias("max_change"))
    )
