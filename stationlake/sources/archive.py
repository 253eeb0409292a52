"""Readers of the archive's raw files: station lists, city CSV and one gzip CSV per station.

All take a table of files (path below the archive's root, body), as `archive_files` or `files_below` give it.
"""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATION_LISTS, CITY_FILES, STATION_FILES = "stations/%.txt", "cities/%.csv", "daily/by_station/%.csv.gz"
CITY_COLUMNS = ("city", "lat", "lng", "country", "iso2", "admin_name", "capital", "population", "population_proper")
LINE_FIELDS = "id string, date string, element string, data_value string, m_flag string, q_flag string, s_flag string, obs_time string"
#: Bytes of a station file unpacked at a time, and lines handed on at a time.
BLOCK_BYTES, BLOCK_LINES = 1 << 20, 50_000


def archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored table of raw files."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/archive_files.parquet")


def files_below(spark: SparkSession, root: str) -> DataFrame:
    """The files below a folder in any store that Spark reads; `root` is its full URI, as Spark shows it."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return found.select(F.substring(F.col("path"), F.lit(len(root.rstrip("/")) + 2), F.length("path")).alias("path"), F.col("content").alias("body"))


def registry_lines(files: DataFrame) -> DataFrame:
    """Lines of the station lists; blank ones are left out."""
    lines = F.explode(F.split(F.col("body").cast("string"), "\n")).alias("line")
    return files.where(F.col("path").like(STATION_LISTS)).select(lines).where(F.trim("line") != "")


def city_list(files: DataFrame) -> DataFrame:
    """Rows of the city files as text; an empty field is null."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for body in batch["body"]:
                found = csv.DictReader(io.StringIO(bytes(body).decode("utf-8-sig"), newline=""))
                yield pd.DataFrame([[row.get(name) or None for name in CITY_COLUMNS] for row in found], columns=CITY_COLUMNS, dtype=object)

    return files.where(F.col("path").like(CITY_FILES)).select("body").mapInPandas(rows, ", ".join(f"{name} string" for name in CITY_COLUMNS))


def _fault(body: bytes) -> str | None:
    """Why a gzip body cannot be read to its end, or null."""
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(body)) as unpacked:
            while unpacked.read(BLOCK_BYTES):
                pass
    except EOFError:
        return "truncated"
    except (OSError, zlib.error):
        return "damaged" if body[:2] == b"\x1f\x8b" else "not_gzip"
    return None if body else "truncated"


def station_file_faults(files: DataFrame) -> DataFrame:
    """source_file and fault of each station file; a sound one has none."""
    @F.pandas_udf("string")
    def fault(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: _fault(bytes(body))).astype(object)

    return files.where(F.col("path").like(STATION_FILES)).select(F.substring_index("path", "/", -1).alias("source_file"), fault("body").alias("fault"))


def station_file_lines(files: DataFrame) -> DataFrame:
    """Lines of the station files, cut into fields; all files must be sound. Blank lines are left out."""
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, body in zip(batch["source_file"], batch["body"]):
                with io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(bytes(body))), "utf-8", "replace", newline="\n") as text:
                    block = []
                    for line in text:
                        if line.strip():
                            block.append(line.rstrip("\r\n"))
                        if len(block) == BLOCK_LINES:
                            yield pd.DataFrame({"source_file": name, "line": block})
                            block = []
                    yield pd.DataFrame({"source_file": name, "line": block}, dtype=object)

    named = files.where(F.col("path").like(STATION_FILES)).select(F.substring_index("path", "/", -1).alias("source_file"), "body")
    return named.mapInPandas(lines, "source_file string, line string").select("source_file", F.from_csv("line", LINE_FIELDS).alias("f")).select("source_file", "f.*")
