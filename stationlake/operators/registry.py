"""The fixed-width station registry: typed station rows, ids and the download manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import fixed_field, fixed_field_text, parse_field_number

# Field positions of a registry line, 1-based with both ends included.
CORRECT_LAYOUT = {
    "id": (1, 11),
    "latitude": (13, 20),
    "longitude": (22, 30),
    "elevation": (32, 37),
    "name": (42, 71),
}
# The positions the original loader really took: each field after the id starts one
# character late, so names lose their first letter and negative coordinates their sign.
REFERENCE_LAYOUT = {
    "id": (1, 11),
    "latitude": (14, 20),
    "longitude": (23, 30),
    "elevation": (33, 37),
    "name": (43, 71),
}
NUMERIC_FIELDS = ("latitude", "longitude", "elevation")
HOME_COUNTRY = "GM"


def registry_id(line: str = "line"):
    """Station id of a registry line: characters 1-11, trimmed (empty for a blank line)."""
    return fixed_field_text(line, 1, 11)


def stations(registry: DataFrame, layout: dict = CORRECT_LAYOUT,
             country: str | None = HOME_COUNTRY, keep: list[str] | None = None) -> DataFrame:
    """One row per registry line of the country: id, latitude, longitude, elevation, name.

    Blank fields are null; a numeric field that is not a number is null; elevation
    -999.9 (unknown) is kept as it is. An id on two lines gives two rows. `keep` names
    registry columns (such as line_no) carried along in front.
    """
    cols = [F.col(c) for c in (keep or [])]
    for name in ("id", "latitude", "longitude", "elevation", "name"):
        first, last = layout[name]
        if name in NUMERIC_FIELDS:
            cols.append(parse_field_number(F.substring("line", first, last - first + 1)).alias(name))
        else:
            cols.append(fixed_field("line", first, last).alias(name))
    out = registry.select(*cols)
    if country is not None:
        out = out.where(F.col("id").startswith(country))
    return out


def station_positions(registry: DataFrame, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Registry lines with both coordinates: line_no (the row identity), station_id, latitude, longitude.

    An id listed on two lines is two positions.
    """
    lat0, lat1 = CORRECT_LAYOUT["latitude"]
    lon0, lon1 = CORRECT_LAYOUT["longitude"]
    out = registry.select(
        "line_no",
        registry_id().alias("station_id"),
        parse_field_number(F.substring("line", lat0, lat1 - lat0 + 1)).alias("latitude"),
        parse_field_number(F.substring("line", lon0, lon1 - lon0 + 1)).alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if country is not None:
        out = out.where(F.col("station_id").startswith(country))
    return out


def home_station_ids(registry: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Distinct registry ids of the country, case kept."""
    return (
        registry.select(registry_id().alias("station_id"))
        .where(F.col("station_id").startswith(country))
        .distinct()
    )


def all_station_ids(registry: DataFrame) -> DataFrame:
    """Distinct non-empty registry ids of any country."""
    return registry.select(registry_id().alias("station_id")).where(F.col("station_id") != "").distinct()


def manifest(registry: DataFrame, base_url: str, country: str = HOME_COUNTRY) -> DataFrame:
    """The download list: one url and file name per registered station of the country."""
    url = F.concat(F.lit(base_url), F.col("station_id"), F.lit(".csv.gz"))
    return home_station_ids(registry, country).select(
        "station_id", url.alias("url"), F.substring_index(url, "/", -1).alias("file_name")
    )


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Ids listed on two or more lines, with the number of distinct positions they get."""
    lat0, lat1 = CORRECT_LAYOUT["latitude"]
    lon0, lon1 = CORRECT_LAYOUT["longitude"]
    return (
        registry.select(
            registry_id().alias("id"),
            fixed_field_text("line", lat0, lat1).alias("lat"),
            fixed_field_text("line", lon0, lon1).alias("lon"),
        )
        .where(F.col("id") != "")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("lat", "lon").alias("n_positions"))
        .where(F.col("n_lines") >= 2)
    )
