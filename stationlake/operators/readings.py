"""Typed daily readings from raw observation lines.

A station file may be downloaded several times; its latest download is its current
content. Readings are the lines of each file's latest download with a strict
`yyyyMMdd` date and a numeric value.

The latest download of each file is found by a partial (map-side) aggregate that
shrinks the lines to one row per file before anything is shuffled, so a file holding
a third of all lines costs no more than any other. The per-file table is then
semi-joined back, broadcast when its size is within bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.parsing import parse_compact_date, parse_number, station_of_file
from stationlake.operators.joins import bounded_side


def latest_downloads(lines: DataFrame) -> DataFrame:
    """One row per source_file: the fetched_at of its latest download."""
    return lines.groupBy("source_file").agg(F.max("fetched_at").alias("fetched_at"))


def latest_lines(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """The lines of each file's latest download, repeated lines kept.

    `all_lines` is the unfiltered table the latest download is decided on, when `lines`
    has already been narrowed (a download holding none of the wanted lines still counts).
    """
    basis = lines if all_lines is None else all_lines
    latest = bounded_side(latest_downloads(basis.select("source_file", "fetched_at")))
    return lines.join(latest, ["source_file", "fetched_at"], "left_semi")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with station_id, parsed date and value added (null where text does not parse)."""
    return lines.select(
        station_of_file("source_file").alias("station_id"),
        parse_compact_date("date").alias("date"),
        F.col("element"),
        parse_number("data_value").alias("value"),
        F.col("data_value"),
    )


def readings(lines: DataFrame, elements: list[str] | None = None,
             keep_null_values: bool = False, years: tuple[int, int] | None = None, unflagged: bool = False) -> DataFrame:
    """Readings of the latest downloads: station_id, date, element, value (FLOAT).

    Lines whose date or value does not parse are skipped; a null value is skipped too
    unless `keep_null_values`. Repeated lines each count. `elements` keeps only those
    element codes, matched exactly, and `years` only those calendar years, both included; both filters reach
    the Parquet scan. `unflagged` leaves out readings that failed a quality check.
    """
    passed = F.col("q_flag").isNull() | (F.trim("q_flag") == "")
    src = (lines.where(passed) if unflagged else lines).select("source_file", "fetched_at", "date", "element", "data_value")
    if elements is not None:
        src = src.where(F.col("element").isin(list(elements)))
    if years is not None:
        src = src.where(F.col("date").between(f"{years[0]:04d}0101", f"{years[1]:04d}1231"))
    typed = typed_lines(latest_lines(src, lines))
    ok_value = F.col("value").isNotNull()
    if keep_null_values:
        ok_value = ok_value | F.col("data_value").isNull()
    return typed.where(F.col("date").isNotNull() & ok_value).drop("data_value")


def year_span(c: str, start_year: int, end_year: int):
    """Dates in calendar years start_year..end_year, both included, as a range predicate."""
    return (F.col(c) >= F.make_date(F.lit(start_year), F.lit(1), F.lit(1))) & (
        F.col(c) < F.make_date(F.lit(end_year + 1), F.lit(1), F.lit(1))
    )
