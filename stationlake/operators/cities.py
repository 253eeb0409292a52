"""The city list: validation of its key and typed places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import is_number_text, parse_number


def city_rows(city_list: DataFrame) -> DataFrame:
    """Rows with a name and numeric coordinates: city (as given), latitude, longitude (FLOAT)."""
    return (
        city_list.select(
            "city",
            parse_number("lat").alias("latitude"),
            parse_number("lng").alias("longitude"),
        )
        .where(F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def places(city_list: DataFrame) -> DataFrame:
    """Distinct (city, latitude, longitude) places; exact repeated rows count once."""
    return city_rows(city_list).distinct()


def typed_cities(city_list: DataFrame) -> DataFrame:
    """The cities table: one row per city_list row, coordinates as FLOAT (null when blank)."""
    return city_list.select(
        "city", parse_number("lat").alias("latitude"), parse_number("lng").alias("longitude")
    )


def key_violations(city_list: DataFrame) -> DataFrame:
    """Every reason the city list cannot be keyed by name: reason, city, n_rows.

    'null_key': rows without a name. 'repeated_key': a name on two or more rows.
    'bad_coordinate': rows of a name, or of none, whose lat or lng is present but not a number.
    All three are found in one aggregate per name.
    """
    bad = (F.col("lat").isNotNull() & ~is_number_text("lat")) | (
        F.col("lng").isNotNull() & ~is_number_text("lng")
    )
    per_name = city_list.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(bad, 1)).alias("n_bad"),
    )
    null_key = per_name.where(F.col("city").isNull()).select(
        F.lit("null_key").alias("reason"), "city", F.col("n").alias("n_rows"))
    repeated = per_name.where(F.col("city").isNotNull() & (F.col("n") >= 2)).select(
        F.lit("repeated_key").alias("reason"), "city", F.col("n").alias("n_rows"))
    bad_coord = per_name.where(F.col("n_bad") > 0).select(
        F.lit("bad_coordinate").alias("reason"), "city", F.col("n_bad").alias("n_rows"))
    return null_key.unionByName(repeated).unionByName(bad_coord)
