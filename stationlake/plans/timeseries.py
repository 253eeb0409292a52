"""Time-series reports over the latest download of every station file.

Each function takes a session and the folder holding the raw tables and returns the
report as a lazy DataFrame. The `*_SQL` constants state the same reports in plain SQL
over the raw tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import series
from stationlake.operators.readings import readings
from stationlake.sources import tables

# Readings in SQL: lines of each file's latest download, parsed strictly.
READINGS_SQL = r"""
WITH latest AS (
  SELECT source_file, max(fetched_at) AS fetched_at FROM observation_lines GROUP BY source_file
), parsed AS (
  SELECT regexp_replace(o.source_file, '\.csv\.gz$', '') AS station_id,
         CASE WHEN regexp_full_match(o.date, '[0-9]{8}')
              THEN CAST(try_strptime(o.date, '%Y%m%d') AS DATE) END AS date,
         o.element,
         CASE WHEN regexp_full_match(trim(o.data_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(o.data_value) AS FLOAT) END AS value,
         o.data_value
  FROM observation_lines o JOIN latest l
    ON o.source_file = l.source_file AND o.fetched_at = l.fetched_at
), readings AS (
  SELECT station_id, date, element, value FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL
), readings_with_nulls AS (
  SELECT station_id, date, element, value FROM parsed
  WHERE date IS NOT NULL AND (value IS NOT NULL OR data_value IS NULL)
)
"""


def _readings(spark: SparkSession, input_dir: str, elements=None, keep_null_values=False, years=None):
    return readings(tables.observation_lines(spark, input_dir), elements, keep_null_values, years)


def monthly_mean(spark: SparkSession, input_dir: str, start_year: int = 1990,
                 end_year: int = 2000, element: str = "TMAX") -> DataFrame:
    """Mean daily maximum per station and month of the year over a span of years."""
    return series.monthly_mean(_readings(spark, input_dir, [element], years=(start_year, end_year)), start_year, end_year)


MONTHLY_MEAN_SQL = READINGS_SQL + """
SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(CAST(value AS DOUBLE)) AS avg_temperature
FROM readings WHERE element = 'TMAX' AND year(date) BETWEEN 1990 AND 2000
GROUP BY 1, 2
"""


def monthly_mean_tmin(spark: SparkSession, input_dir: str, start_year: int = 1990,
                      end_year: int = 2000) -> DataFrame:
    """Mean daily minimum per station and month of the year over a span of years."""
    return monthly_mean(spark, input_dir, start_year, end_year, element="TMIN")


MONTHLY_MEAN_TMIN_SQL = MONTHLY_MEAN_SQL.replace("element = 'TMAX'", "element = 'TMIN'")


def yearly_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """Highest daily maximum per station and calendar year, over all years."""
    return series.yearly_max(_readings(spark, input_dir, ["TMAX"]))


YEARLY_MAX_SQL = READINGS_SQL + """
SELECT station_id, CAST(year(date) AS INTEGER) AS year, max(value) AS max_temperature
FROM readings WHERE element = 'TMAX' GROUP BY 1, 2
"""


def monthly_range(spark: SparkSession, input_dir: str, start_year: int = 1990,
                  end_year: int = 2000) -> DataFrame:
    """Highest minus lowest daily maximum per station and month of the year."""
    return series.monthly_range(_readings(spark, input_dir, ["TMAX"], years=(start_year, end_year)), start_year, end_year)


MONTHLY_RANGE_SQL = READINGS_SQL + """
SELECT station_id, CAST(month(date) AS INTEGER) AS month,
       CAST(max(value) AS DOUBLE) - CAST(min(value) AS DOUBLE) AS temperature_variation
FROM readings WHERE element = 'TMAX' AND year(date) BETWEEN 1990 AND 2000
GROUP BY 1, 2
"""


def classify_vs_mean(spark: SparkSession, input_dir: str, start_year: int = 1990,
                     end_year: int = 2000) -> DataFrame:
    """Label each daily maximum of the span against the all-time mean of all stations."""
    tmax = _readings(spark, input_dir, ["TMAX"], keep_null_values=True)
    return series.classify_vs_mean(tmax, start_year, end_year)


CLASSIFY_VS_MEAN_SQL = READINGS_SQL + """
SELECT station_id, date,
       CASE WHEN CAST(value AS DOUBLE) >= (SELECT avg(CAST(value AS DOUBLE)) FROM readings_with_nulls
                                           WHERE element = 'TMAX')
            THEN 'Above Average' ELSE 'Below Average' END AS temperature_category
FROM readings_with_nulls WHERE element = 'TMAX' AND year(date) BETWEEN 1990 AND 2000
"""


def classify_anomalies(spark: SparkSession, input_dir: str, start_year: int = 1990,
                       end_year: int = 2000) -> DataFrame:
    """Label daily maxima of the span against the span's own extreme TMAX and TMIN."""
    r = _readings(spark, input_dir, ["TMAX", "TMIN"], keep_null_values=True, years=(start_year, end_year))
    return series.classify_against_extremes(r, (start_year, end_year), (start_year, end_year))


def _anomaly_sql(base_from: int, base_to: int, label_from: int, label_to: int) -> str:
    return READINGS_SQL + f"""
, extremes AS (
  SELECT max(value) FILTER (WHERE element = 'TMAX') AS hi,
         min(value) FILTER (WHERE element = 'TMIN') AS lo
  FROM readings_with_nulls WHERE year(date) BETWEEN {base_from} AND {base_to}
)
SELECT station_id, date,
       CASE WHEN coalesce(value > hi, false) THEN 'Above Normal'
            WHEN coalesce(value < lo, false) THEN 'Below Normal'
            ELSE 'Normal' END AS temperature_pattern
FROM readings_with_nulls, extremes
WHERE element = 'TMAX' AND year(date) BETWEEN {label_from} AND {label_to}
"""


CLASSIFY_ANOMALIES_SQL = _anomaly_sql(1990, 2000, 1990, 2000)


def classify_anomalies_baseline(spark: SparkSession, input_dir: str,
                                baseline_years: tuple[int, int] = (1961, 1990),
                                label_years: tuple[int, int] = (1991, 2024)) -> DataFrame:
    """Label recent daily maxima against extremes of a separate baseline period."""
    r = _readings(spark, input_dir, ["TMAX", "TMIN"], keep_null_values=True)
    return series.classify_against_extremes(r, label_years, baseline_years)


CLASSIFY_ANOMALIES_BASELINE_SQL = _anomaly_sql(1961, 1990, 1991, 2024)


def running_mean(spark: SparkSession, input_dir: str, start_year: int = 1990,
                 end_year: int = 2000) -> DataFrame:
    """Cumulative mean of each station's daily maxima through the span, per reading."""
    return series.running_mean(_readings(spark, input_dir, ["TMAX"], years=(start_year, end_year)), start_year, end_year)


RUNNING_MEAN_SQL = READINGS_SQL + """
SELECT station_id, date,
       avg(CAST(value AS DOUBLE)) OVER (PARTITION BY station_id ORDER BY date
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS moving_avg_temperature
FROM readings WHERE element = 'TMAX' AND year(date) BETWEEN 1990 AND 2000
"""


def daily_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median daily maximum across all stations for each date."""
    return series.daily_median(_readings(spark, input_dir, ["TMAX"]))


DAILY_MEDIAN_SQL = READINGS_SQL + """
SELECT date, CAST(quantile_cont(CAST(value AS DOUBLE), 0.5) AS DOUBLE) AS median_value
FROM readings WHERE element = 'TMAX' GROUP BY date
"""


def hottest_days_per_station(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The k hottest days of each station by daily maximum temperature."""
    return series.hottest_days(_readings(spark, input_dir, ["TMAX"]), k)


HOTTEST_DAYS_PER_STATION_SQL = READINGS_SQL + """
, days AS (SELECT station_id, date, max(value) AS value FROM readings WHERE element = 'TMAX' GROUP BY 1, 2)
SELECT station_id, rank, date, value FROM (
  SELECT station_id, date, value,
         CAST(row_number() OVER (PARTITION BY station_id ORDER BY value DESC, date) AS INTEGER) AS rank
  FROM days) WHERE rank <= 10
"""


def daily_temperature_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily maximum minus minimum per station and date."""
    return series.daily_temperature_range(_readings(spark, input_dir, ["TMAX", "TMIN"]))


_EXTREMES_SQL = READINGS_SQL + """
, ext AS (
  SELECT station_id, date, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
         min(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM readings GROUP BY 1, 2
)
"""

DAILY_TEMPERATURE_RANGE_SQL = _EXTREMES_SQL + """
SELECT station_id, date, tmax, tmin, CAST(tmax AS DOUBLE) - CAST(tmin AS DOUBLE) AS temperature_range
FROM ext WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""


def tmax_below_tmin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Station-days whose maximum temperature is below their minimum temperature."""
    return series.tmax_below_tmin(_readings(spark, input_dir, ["TMAX", "TMIN"]))


TMAX_BELOW_TMIN_SQL = _EXTREMES_SQL + """
SELECT station_id, date, tmax, tmin FROM ext WHERE tmax < tmin
"""


def station_coverage_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days reported and readings received per station, element and year."""
    return series.coverage_by_year(_readings(spark, input_dir))


STATION_COVERAGE_BY_YEAR_SQL = READINGS_SQL + """
SELECT station_id, element, CAST(year(date) AS INTEGER) AS year,
       count(DISTINCT date) AS n_days, count(*) AS n_readings
FROM readings GROUP BY 1, 2, 3
"""


def station_period_of_record(spark: SparkSession, input_dir: str) -> DataFrame:
    """First and last date and days reported per station and element."""
    return series.period_of_record(_readings(spark, input_dir))


STATION_PERIOD_OF_RECORD_SQL = READINGS_SQL + """
SELECT station_id, element, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days, count(DISTINCT year(date)) AS n_years
FROM readings GROUP BY 1, 2
"""


def monthly_precip_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly precipitation total per station, year and month."""
    return series.monthly_precip_total(_readings(spark, input_dir, ["PRCP"]))


MONTHLY_PRECIP_TOTAL_SQL = READINGS_SQL + """
, days AS (SELECT station_id, date, max(value) AS amount FROM readings WHERE element = 'PRCP' GROUP BY 1, 2)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(CAST(amount AS DOUBLE)) AS total_prcp, count(*) AS n_days
FROM days GROUP BY 1, 2, 3
"""


def approx_daily_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median daily maximum per date within a stated rank error."""
    return series.approx_daily_median(_readings(spark, input_dir, ["TMAX"]))


def approx_monthly_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of TMAX per station and month, 1990-2000."""
    return series.approx_monthly_quantiles(_readings(spark, input_dir, ["TMAX"], years=(1990, 2000)))


def approx_distinct_stations_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate number of distinct stations reporting each element on each date."""
    return series.approx_distinct_stations(_readings(spark, input_dir))


def station_monthly_normals(spark: SparkSession, input_dir: str, start_year: int = 1961, end_year: int = 1990) -> DataFrame:
    """Climate normals: mean and spread of daily maxima per station and month over a baseline period."""
    return series.monthly_normals(_readings(spark, input_dir, ["TMAX"], years=(start_year, end_year)), start_year, end_year)


STATION_MONTHLY_NORMALS_SQL = READINGS_SQL + """
SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(CAST(value AS DOUBLE)) AS mean_tmax,
       stddev_samp(CAST(value AS DOUBLE)) AS sd_tmax, count(*) AS n_readings, count(DISTINCT year(date)) AS n_years
FROM readings WHERE element = 'TMAX' AND year(date) BETWEEN 1961 AND 1990 GROUP BY 1, 2
"""


def national_temperature_anomalies(spark: SparkSession, input_dir: str, start_year: int = 1961, end_year: int = 1990) -> DataFrame:
    """How much warmer or colder than normal each month was, averaged over all stations."""
    return series.monthly_anomalies(_readings(spark, input_dir, ["TMAX"]), start_year, end_year)


NATIONAL_TEMPERATURE_ANOMALIES_SQL = READINGS_SQL + """
, tmax AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(value AS DOUBLE) AS value
  FROM readings WHERE element = 'TMAX'
), normals AS (
  SELECT station_id, month, avg(value) AS normal FROM tmax WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2
), means AS (
  SELECT station_id, year, month, avg(value) AS mean FROM tmax GROUP BY 1, 2, 3
)
SELECT year, month, avg(mean - normal) AS anomaly, count(*) AS n_stations
FROM means JOIN normals USING (station_id, month) GROUP BY 1, 2
"""


def temperature_spells(spark: SparkSession, input_dir: str, hot_from: float = 300, ice_below: float = 0,
                       min_days: int = 3) -> DataFrame:
    """Heat waves and frost spells of every station."""
    return series.temperature_spells(_readings(spark, input_dir, ["TMAX"]), hot_from, ice_below, min_days)


TEMPERATURE_SPELLS_SQL = READINGS_SQL + """
, days AS (
  SELECT station_id, date, max(value) AS value FROM readings WHERE element = 'TMAX' GROUP BY 1, 2
), kinds AS (
  SELECT *, CASE WHEN value >= 300 THEN 'hot' WHEN value < 0 THEN 'ice' ELSE 'other' END AS kind FROM days
), begins AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - 1 AND lag(kind) OVER w = kind THEN 0 ELSE 1 END AS new_run
  FROM kinds WINDOW w AS (PARTITION BY station_id ORDER BY date)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY station_id ORDER BY date) AS run FROM begins
)
SELECT station_id, kind, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       CASE WHEN kind = 'hot' THEN max(value) ELSE min(value) END AS peak_value
FROM runs WHERE kind <> 'other' GROUP BY station_id, kind, run HAVING count(*) >= 3
"""
