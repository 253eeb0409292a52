"""Reports on long records: how stations warm, and how hot it gets once in many years.

Each function takes a session and the folder holding the raw tables. The `*_SQL` constant
states its result in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import climate
from stationlake.operators.readings import readings
from stationlake.plans.timeseries import READINGS_SQL
from stationlake.sources import tables


def station_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """How fast the daily maxima of each station rise or fall per decade, and whether that is significant."""
    return climate.station_trends(readings(tables.observation_lines(spark, input_dir), ["TMAX"]))


def return_levels(spark: SparkSession, input_dir: str, least_days: int = 300, least_years: int = 10) -> DataFrame:
    """Daily maximum that each station exceeds on average once in 10, 50 and 100 years.

    Readings that failed a quality check are left out: one gross error would decide the result.
    """
    sound = readings(tables.observation_lines(spark, input_dir), ["TMAX"], unflagged=True)
    return climate.return_levels(sound, least_days, least_years)


RETURN_LEVELS_SQL = READINGS_SQL.replace("o.data_value\n", "o.data_value, o.q_flag\n").replace(
    "SELECT station_id, date, element, value FROM parsed", "SELECT station_id, date, element, value, q_flag FROM parsed") + """
, years AS (
  SELECT station_id, year(date) AS year, CAST(max(value) AS DOUBLE) AS x FROM readings
  WHERE element = 'TMAX' AND (q_flag IS NULL OR trim(q_flag) = '') GROUP BY 1, 2 HAVING count(DISTINCT date) >= 300
), ranked AS (
  SELECT station_id, x, row_number() OVER (PARTITION BY station_id ORDER BY x) - 1 AS j, count(*) OVER (PARTITION BY station_id) AS n FROM years
), weighted AS (
  SELECT station_id, count(*) AS n_years, min(x) AS lowest, max(x) AS highest,
         avg(x) AS b0, avg(x * j / (n - 1)) AS b1, avg(x * j * (j - 1) / ((n - 1) * (n - 2))) AS b2
  FROM ranked WHERE n >= 10 GROUP BY 1
), moments AS (
  SELECT *, b0 AS l1, 2 * b1 - b0 AS l2, CASE WHEN lowest < highest THEN 2 / (3 + (6 * b2 - 6 * b1 + b0) / (2 * b1 - b0)) - ln(2) / ln(3) END AS c FROM weighted
), shapes AS (
  SELECT *, 7.8590 * c + 2.9554 * c * c AS k FROM moments
), fitted AS (
  SELECT *, l2 * k / ((1 - pow(2, -k)) * gamma(1 + k)) AS a FROM shapes
), placed AS (
  SELECT *, l1 - a * (1 - gamma(1 + k)) / k AS m FROM fitted
)
SELECT station_id, n_years, k AS shape,
       coalesce(m + a * (1 - pow(-ln(1 - 1 / 10.0), k)) / k, highest) AS level_10,
       coalesce(m + a * (1 - pow(-ln(1 - 1 / 50.0), k)) / k, highest) AS level_50,
       coalesce(m + a * (1 - pow(-ln(1 - 1 / 100.0), k)) / k, highest) AS level_100
FROM placed
"""
