"""Jobs that compare a place with the stations around it: a check of daily maxima and a monthly temperature map.

Each function takes a session and the folder holding the raw tables. The `*_SQL` constant
states its result by brute force in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import regions, registry, surroundings
from stationlake.operators.readings import readings
from stationlake.plans.loads import STATION_ROWS_SQL
from stationlake.plans.timeseries import READINGS_SQL
from stationlake.sources import tables


def _stations(spark: SparkSession, input_dir: str) -> DataFrame:
    return surroundings.numbered_stations(registry.station_positions(tables.station_registry(spark, input_dir)))


def _tmax(spark: SparkSession, input_dir: str) -> DataFrame:
    return readings(tables.observation_lines(spark, input_dir), ["TMAX"])


def check_against_neighbours(spark: SparkSession, input_dir: str, k: int = 5, tolerance: float = 200) -> DataFrame:
    """Each station's daily maximum beside the median of its k nearest reporting neighbours.

    Values more than `tolerance` tenths of a degree away are marked as suspect.
    """
    days = _tmax(spark, input_dir).groupBy("station_id", "date").agg(F.max("value").alias("value"))
    return surroundings.compared_with_neighbours(_stations(spark, input_dir), days, k, tolerance)


CHECK_AGAINST_NEIGHBOURS_SQL = READINGS_SQL.replace("WITH latest", f"WITH stations AS ({STATION_ROWS_SQL}), latest") + """
, positions AS (
  SELECT id AS station_id, latitude, longitude FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), apart AS (
  SELECT a.station_id, b.station_id AS other,
         min(sqrt(pow(CAST(a.latitude AS DOUBLE) - b.latitude, 2) + pow(CAST(a.longitude AS DOUBLE) - b.longitude, 2))) AS distance
  FROM positions a JOIN positions b ON a.station_id <> b.station_id GROUP BY 1, 2
), days AS (
  SELECT station_id, date, max(value) AS value FROM readings
  WHERE element = 'TMAX' AND station_id IN (SELECT station_id FROM positions) GROUP BY 1, 2
), near AS (
  SELECT d.station_id, d.date, o.value,
         row_number() OVER (PARTITION BY d.station_id, d.date ORDER BY a.distance, a.other) AS place
  FROM days d JOIN apart a ON a.station_id = d.station_id JOIN days o ON o.station_id = a.other AND o.date = d.date
), medians AS (
  SELECT station_id, date, count(*) AS n, quantile_cont(CAST(value AS DOUBLE), 0.5) AS middle
  FROM near WHERE place <= 5 GROUP BY 1, 2
)
SELECT d.station_id, d.date, d.value, CAST(coalesce(m.n, 0) AS INTEGER) AS n_neighbours, m.middle AS neighbour_median,
       CASE WHEN m.n >= 3 THEN abs(d.value - m.middle) > 200 END AS suspect
FROM days d LEFT JOIN medians m ON d.station_id = m.station_id AND d.date = m.date
"""


def monthly_temperature_grid(spark: SparkSession, input_dir: str, region: str = "DE", step: float = 0.25) -> DataFrame:
    """Monthly temperature map: mean TMAX on a regular grid inside a country outline, estimated from the five nearest stations."""
    outline = tables.country_outline(spark, input_dir).where(F.col("region") == region)
    grid = regions.points_in_regions(regions.grid_over(outline, step), outline)
    return surroundings.monthly_grid(grid, _stations(spark, input_dir), _tmax(spark, input_dir))
