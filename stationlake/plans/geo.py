"""Proximity and region jobs: nearest cities, city temperature reports, outlines.

Each function takes a session and the folder holding the raw tables. The `*_SQL`
constants state the same results by brute force in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.distance import EARTH_RADIUS_MILES, great_circle_miles, planar_degrees
from stationlake.operators import cities, observations, proximity, regions, registry, series
from stationlake.operators.joins import bounded_side
from stationlake.operators.readings import readings, year_span
from stationlake.plans.checks import NUMBER_RE, REGISTRY_ID_SQL
from stationlake.plans.loads import CLASSIFIED_SQL, STATION_ROWS_SQL, classified_frame
from stationlake.plans.timeseries import READINGS_SQL
from stationlake.session import table_path
from stationlake.sinks.files import publish_csv, read_report_csv
from stationlake.sinks.tables import publish, read_published
from stationlake.sources import tables

REPORT_SCHEMA = "city string, latitude float, longitude float, avg_tmax double, percentile_count double"


def _places(spark, input_dir):
    return cities.places(tables.city_list(spark, input_dir))


def _positions(spark, input_dir):
    return registry.station_positions(tables.station_registry(spark, input_dir))


def _tmax(spark, input_dir):
    return readings(tables.observation_lines(spark, input_dir), ["TMAX"]).select("station_id", "date", "value")


def _loaded_tmax(spark, input_dir):
    """TMAX rows of the observation load, null values kept."""
    loaded = observations.observations_of(classified_frame(spark, input_dir))
    return observations.element_rows(loaded, ["TMAX"]).select("station_id", "date", "value")


# ---------------------------------------------------------------- SQL building blocks

_PLACES_SQL = f"""
places AS (
  SELECT DISTINCT city, TRY_CAST(trim(lat) AS FLOAT) AS latitude, TRY_CAST(trim(lng) AS FLOAT) AS longitude
  FROM city_list
  WHERE city IS NOT NULL AND regexp_full_match(trim(lat), '{NUMBER_RE}')
    AND regexp_full_match(trim(lng), '{NUMBER_RE}')
), city_rows AS (
  SELECT city, TRY_CAST(trim(lat) AS FLOAT) AS latitude, TRY_CAST(trim(lng) AS FLOAT) AS longitude
  FROM city_list
  WHERE city IS NOT NULL AND regexp_full_match(trim(lat), '{NUMBER_RE}')
    AND regexp_full_match(trim(lng), '{NUMBER_RE}')
), stations AS ({STATION_ROWS_SQL}
), positions AS (
  SELECT line_no, id AS station_id, latitude, longitude FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""


def _miles_sql(lat1, lon1, lat2, lon2):
    return f"""(2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1.0,
      pow(sin((radians(CAST({lat2} AS DOUBLE)) - radians(CAST({lat1} AS DOUBLE))) / 2), 2)
      + cos(radians(CAST({lat1} AS DOUBLE))) * cos(radians(CAST({lat2} AS DOUBLE)))
        * pow(sin((radians(CAST({lon2} AS DOUBLE)) - radians(CAST({lon1} AS DOUBLE))) / 2), 2)))))"""


def _degrees_sql(lat1, lon1, lat2, lon2):
    return f"""sqrt((CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE)) * (CAST({lat2} AS DOUBLE) - CAST({lat1} AS DOUBLE))
      + (CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)) * (CAST({lon2} AS DOUBLE) - CAST({lon1} AS DOUBLE)))"""


def _kept_sql(reading_source: str, value_order: str = "value") -> str:
    return f"""
, rs AS (
  SELECT p.line_no, r.station_id, r.date, r.value, p.latitude AS slat, p.longitude AS slon
  FROM {reading_source} r JOIN positions p ON r.station_id = p.station_id
), ranked AS (
  SELECT pl.city, pl.latitude, pl.longitude, rs.date, rs.station_id, rs.value,
         {_degrees_sql('pl.latitude', 'pl.longitude', 'rs.slat', 'rs.slon')} AS distance
  FROM places pl, rs
), kept AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY city, latitude, longitude, date
                                      ORDER BY distance, station_id, {value_order}) AS INTEGER) AS rank
    FROM ranked) WHERE rank <= 5
)"""


_REPORT_TAIL_SQL = """
, means AS (
  SELECT city, latitude, longitude, avg(CAST(value AS DOUBLE)) AS avg_tmax FROM kept GROUP BY 1, 2, 3
), pr AS (
  SELECT *, CASE WHEN count(*) OVER () = 1 THEN 0.0
                 ELSE CAST(rank() OVER (ORDER BY avg_tmax ASC NULLS LAST) - 1 AS DOUBLE) / (count(*) OVER () - 1)
            END AS percentile_count
  FROM means
)
SELECT p.city, p.latitude, p.longitude, pr.avg_tmax, pr.percentile_count
FROM places p LEFT JOIN pr ON p.city = pr.city AND p.latitude = pr.latitude AND p.longitude = pr.longitude
"""

_TMAX_READINGS = "(SELECT station_id, date, value FROM readings WHERE element = 'TMAX')"
_LOADED_TMAX = "(SELECT station_id, date, data_value AS value FROM observations WHERE element = 'TMAX')"


# ---------------------------------------------------------------- distances and nearest city


def city_station_distances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every (place, station) pair with great-circle miles and planar degrees.

    The report is by definition the full product of places and station positions, so
    it is built as one: the station side is broadcast only when its size is in bound.
    """
    st = _positions(spark, input_dir).select(
        F.col("station_id"), F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude")).distinct()
    pl = _places(spark, input_dir).select(
        "city", F.col("latitude").alias("city_latitude"), F.col("longitude").alias("city_longitude"))
    pairs = pl.crossJoin(bounded_side(st))
    a = (F.col("city_latitude"), F.col("city_longitude"), F.col("station_latitude"), F.col("station_longitude"))
    return pairs.select("city", "city_latitude", "city_longitude", "station_id", "station_latitude",
                        "station_longitude", great_circle_miles(*a).alias("miles"),
                        planar_degrees(*a).alias("degrees"))


CITY_STATION_DISTANCES_SQL = "WITH " + _PLACES_SQL.strip() + f"""
SELECT pl.city, pl.latitude AS city_latitude, pl.longitude AS city_longitude, s.station_id,
       s.latitude AS station_latitude, s.longitude AS station_longitude,
       {_miles_sql('pl.latitude', 'pl.longitude', 's.latitude', 's.longitude')} AS miles,
       {_degrees_sql('pl.latitude', 'pl.longitude', 's.latitude', 's.longitude')} AS degrees
FROM places pl, (SELECT DISTINCT station_id, latitude, longitude FROM positions) s
"""


def _stations_with_city(spark, input_dir, swap_axes=False) -> DataFrame:
    reg = tables.station_registry(spark, input_dir)
    st = registry.stations(reg.select("line_no", "line"), keep=["line_no"])
    rows = cities.city_rows(tables.city_list(spark, input_dir))
    return proximity.nearest_city(st, rows, swap_axes=swap_axes)


def assign_station_city(spark: SparkSession, input_dir: str, table: str = "stations") -> DataFrame:
    """Store the stations table with each station's nearest city by great-circle distance."""
    out = _stations_with_city(spark, input_dir).select("id", "latitude", "longitude", "elevation", "name", "city")
    path = table_path(spark, input_dir, table)
    publish(out, path)
    return read_published(spark, path)


def _nearest_city_sql(swap: bool) -> str:
    la, lo = ("longitude", "latitude") if swap else ("latitude", "longitude")
    return "WITH " + _PLACES_SQL.strip() + f"""
, pairs AS (
  SELECT s.line_no, c.city,
         {_miles_sql('s.' + la, 's.' + lo, 'c.' + la, 'c.' + lo)} AS miles
  FROM stations s, city_rows c
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
), best AS (
  SELECT line_no, arg_min(city, (miles, city)) AS city FROM pairs GROUP BY line_no
)
SELECT s.id, s.latitude, s.longitude, s.elevation, s.name, b.city
FROM stations s LEFT JOIN best b ON s.line_no = b.line_no
"""


ASSIGN_STATION_CITY_SQL = _nearest_city_sql(False)


def nearest_city_reference_axes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest city per station row with the original's swapped point axes."""
    return _stations_with_city(spark, input_dir, swap_axes=True).select("id", "latitude", "longitude", "city")


NEAREST_CITY_REFERENCE_AXES_SQL = _nearest_city_sql(True).replace(
    "SELECT s.id, s.latitude, s.longitude, s.elevation, s.name, b.city",
    "SELECT s.id, s.latitude, s.longitude, b.city")


# ---------------------------------------------------------------- nearest readings per day


def nearest_readings_per_city_day(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """For each place and date, the k readings of that date from the nearest reporting stations."""
    return proximity.nearest_readings_per_day(
        _places(spark, input_dir), _positions(spark, input_dir), _tmax(spark, input_dir), k)


_WITH_PLACES_AND_READINGS = READINGS_SQL.replace("WITH latest", "WITH " + _PLACES_SQL.strip() + ", latest")

NEAREST_READINGS_PER_CITY_DAY_SQL = _WITH_PLACES_AND_READINGS + _kept_sql(_TMAX_READINGS) + """
SELECT city, latitude, longitude, date, rank, station_id, distance, value FROM kept
"""


def daily_city_tmax(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Daily city temperature: mean TMAX of the k nearest stations reporting that day."""
    kept = nearest_readings_per_city_day(spark, input_dir, k)
    return kept.groupBy(*proximity.PLACE_KEY, "date").agg(
        F.avg(F.col("value").cast("double")).alias("daily_tmax"), F.count(F.lit(1)).alias("n_readings"))


DAILY_CITY_TMAX_SQL = _WITH_PLACES_AND_READINGS + _kept_sql(_TMAX_READINGS) + """
SELECT city, latitude, longitude, date, avg(CAST(value AS DOUBLE)) AS daily_tmax, count(*) AS n_readings
FROM kept GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- city reports


def city_report_frame(spark: SparkSession, input_dir: str, k: int = 5,
                      max_stations: int | None = None) -> DataFrame:
    """The city report as a lazy frame (see city_temperature_report)."""
    tmax = _loaded_tmax(spark, input_dir)
    if max_stations is not None:
        first = registry.home_station_ids(tables.station_registry(spark, input_dir)).orderBy("station_id").limit(max_stations)
        tmax = tmax.join(F.broadcast(first), "station_id", "left_semi")
    places = _places(spark, input_dir)
    kept = proximity.nearest_readings_per_day(places, _positions(spark, input_dir), tmax, k)
    return proximity.city_report(places, kept)


def city_temperature_report(spark: SparkSession, input_dir: str, k: int = 5,
                            max_stations: int | None = None, report: str = "city_report") -> DataFrame:
    """Every place with the mean TMAX of its k nearest reporting stations of each day and its
    percent rank, published as CSV with a header under the report prefix."""
    path = table_path(spark, input_dir, "reports", report)
    publish_csv(city_report_frame(spark, input_dir, k, max_stations), path)
    return read_report_csv(spark, path, REPORT_SCHEMA)


CITY_TEMPERATURE_REPORT_SQL = CLASSIFIED_SQL + ", " + _PLACES_SQL.strip() + _kept_sql(
    _LOADED_TMAX, "value NULLS LAST") + _REPORT_TAIL_SQL


def city_report_first_five(spark: SparkSession, input_dir: str) -> DataFrame:
    """The city report from the first five registered stations only, as the original run did."""
    return city_temperature_report(spark, input_dir, max_stations=5, report="city_report_first_five")


CITY_REPORT_FIRST_FIVE_SQL = CLASSIFIED_SQL + ", " + _PLACES_SQL.strip() + f"""
, first_ids AS (
  SELECT station_id FROM (SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry)
  WHERE starts_with(station_id, 'GM') ORDER BY station_id LIMIT 5
)""" + _kept_sql(
    "(SELECT station_id, date, data_value AS value FROM observations WHERE element = 'TMAX' "
    "AND station_id IN (SELECT station_id FROM first_ids))", "value NULLS LAST") + _REPORT_TAIL_SQL


def city_report_fixed_neighbours(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """City report whose k nearest stations are picked once per place, not per day."""
    return proximity.fixed_neighbour_report(
        _places(spark, input_dir), _positions(spark, input_dir), _tmax(spark, input_dir), k)


CITY_REPORT_FIXED_NEIGHBOURS_SQL = _WITH_PLACES_AND_READINGS + f"""
, reporting AS (
  SELECT * FROM positions WHERE station_id IN (SELECT station_id FROM readings WHERE element = 'TMAX')
), picked AS (
  SELECT * FROM (
    SELECT pl.city, pl.latitude, pl.longitude, r.line_no, r.station_id,
           row_number() OVER (PARTITION BY pl.city, pl.latitude, pl.longitude
             ORDER BY {_degrees_sql('pl.latitude', 'pl.longitude', 'r.latitude', 'r.longitude')}, r.station_id, r.latitude) AS rk
    FROM places pl, reporting r) WHERE rk <= 5
), kept AS (
  SELECT p.city, p.latitude, p.longitude, t.value
  FROM picked p JOIN (SELECT station_id, value FROM readings WHERE element = 'TMAX') t ON p.station_id = t.station_id
)""" + _REPORT_TAIL_SQL


def _station_cities(spark, input_dir) -> DataFrame:
    return _stations_with_city(spark, input_dir).where(F.col("city").isNotNull()).select(
        F.col("id").alias("station_id"), "city")


def city_monthly_mean(spark: SparkSession, input_dir: str, start_year: int = 1990,
                      end_year: int = 2000) -> DataFrame:
    """Monthly mean TMAX per city over the stations whose nearest city it is.

    Readings are summed per station and month before the join, so the join to the
    (small) station-city table runs over one row per station and month.
    """
    tmax = _tmax(spark, input_dir).where(year_span("date", start_year, end_year))
    per_station = tmax.groupBy("station_id", F.month("date").alias("month")).agg(
        F.sum(F.col("value").cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
    joined = per_station.join(bounded_side(_station_cities(spark, input_dir)), "station_id")
    return joined.groupBy("city", "month").agg((F.sum("s") / F.sum("n")).alias("avg_temperature"))


_STATION_CITIES_SQL = ASSIGN_STATION_CITY_SQL.replace(
    "SELECT s.id, s.latitude, s.longitude, s.elevation, s.name, b.city\nFROM stations s LEFT JOIN best b ON s.line_no = b.line_no",
    "")

CITY_MONTHLY_MEAN_SQL = READINGS_SQL.replace("WITH latest", _STATION_CITIES_SQL.rstrip() + ", latest") + """
, sc AS (SELECT s.id AS station_id, b.city FROM stations s JOIN best b ON s.line_no = b.line_no WHERE b.city IS NOT NULL)
SELECT sc.city, CAST(month(r.date) AS INTEGER) AS month, avg(CAST(r.value AS DOUBLE)) AS avg_temperature
FROM readings r JOIN sc ON r.station_id = sc.station_id
WHERE r.element = 'TMAX' AND year(r.date) BETWEEN 1990 AND 2000
GROUP BY 1, 2
"""


def city_yearly_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """Highest TMAX per city and year over the stations whose nearest city it is."""
    per_station = series.yearly_max(_tmax(spark, input_dir).withColumn("element", F.lit("TMAX")))
    joined = per_station.join(bounded_side(_station_cities(spark, input_dir)), "station_id")
    return joined.groupBy("city", "year").agg(F.max("max_temperature").alias("max_temperature"))


CITY_YEARLY_MAX_SQL = READINGS_SQL.replace("WITH latest", _STATION_CITIES_SQL.rstrip() + ", latest") + """
, sc AS (SELECT s.id AS station_id, b.city FROM stations s JOIN best b ON s.line_no = b.line_no WHERE b.city IS NOT NULL)
SELECT sc.city, CAST(year(r.date) AS INTEGER) AS year, max(r.value) AS max_temperature
FROM readings r JOIN sc ON r.station_id = sc.station_id
WHERE r.element = 'TMAX'
GROUP BY 1, 2
"""


def first_n_stations(spark: SparkSession, input_dir: str, n: int = 5) -> DataFrame:
    """Readings (all elements) of the first n registered home-country station ids."""
    first = registry.home_station_ids(tables.station_registry(spark, input_dir)).orderBy("station_id").limit(n)
    r = readings(tables.observation_lines(spark, input_dir))
    return r.join(F.broadcast(first), "station_id", "left_semi").select("station_id", "date", "element", "value")


FIRST_N_STATIONS_SQL = READINGS_SQL + f"""
, first_ids AS (
  SELECT station_id FROM (SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry)
  WHERE starts_with(station_id, 'GM') ORDER BY station_id LIMIT 5
)
SELECT station_id, date, element, value FROM readings WHERE station_id IN (SELECT station_id FROM first_ids)
"""


# ---------------------------------------------------------------- regions


def _all_positions(spark, input_dir) -> DataFrame:
    return registry.station_positions(tables.station_registry(spark, input_dir), country=None).select(
        F.col("station_id").alias("id"), "latitude", "longitude").distinct()


def filter_in_region(spark: SparkSession, input_dir: str, region: str = "DE") -> DataFrame:
    """Station positions (any country) inside any piece of a country outline."""
    outline = tables.country_outline(spark, input_dir).where(F.col("region") == region)
    return regions.points_in_regions(_all_positions(spark, input_dir), outline).select("id", "latitude", "longitude")


def _region_stations(spark, input_dir, region: str | None = None) -> DataFrame:
    outline = tables.country_outline(spark, input_dir)
    if region is not None:
        outline = outline.where(F.col("region") == region)
    inside = regions.points_in_regions(_all_positions(spark, input_dir), outline)
    return inside.select(F.col("id").alias("station_id"), "region").distinct()


def region_monthly_mean(spark: SparkSession, input_dir: str, start_year: int = 1990,
                        end_year: int = 2000) -> DataFrame:
    """Monthly mean TMAX per country outline over the stations inside it."""
    tmax = _tmax(spark, input_dir).where(year_span("date", start_year, end_year))
    per_station = tmax.groupBy("station_id", F.month("date").alias("month")).agg(
        F.sum(F.col("value").cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
    joined = per_station.join(bounded_side(_region_stations(spark, input_dir)), "station_id")
    return joined.groupBy("region", "month").agg((F.sum("s") / F.sum("n")).alias("avg_temperature"))


def national_daily_median(spark: SparkSession, input_dir: str, region: str = "DE") -> DataFrame:
    """Daily median TMAX over the stations inside the home-country outline."""
    members = bounded_side(_region_stations(spark, input_dir, region).select("station_id").distinct())
    tmax = _tmax(spark, input_dir).join(members, "station_id", "left_semi")
    return tmax.groupBy("date").agg(
        F.percentile(F.col("value").cast("double"), 0.5).alias("median_value"),
        F.count_distinct("station_id").alias("n_stations"),
    )
