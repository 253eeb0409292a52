"""Load jobs: raw registry, city list and station files into typed, published tables.

Each job computes its table as one lazy plan, publishes it atomically under the
warehouse (a rerun replaces, never appends twice) and returns the published table.
The `*_SQL` constants state the expected content in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.parsing import station_of_file
from stationlake.operators import cities, maintenance, observations, registry
from stationlake.plans import checks, observation_table
from stationlake.plans.checks import FAILURE_REASON_SQL, NUMBER_RE, REGISTRY_ID_SQL
from stationlake.session import cut_lineage, table_path
from stationlake.sinks.tables import publish, read_published
from stationlake.sources import archive, tables


def _field_sql(first: int, last: int) -> str:
    return rf"regexp_replace(substring(line, {first}, {last - first + 1}), '^\s+|\s+$', '', 'g')"


def _number_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_RE}') THEN TRY_CAST({expr} AS FLOAT) END"


def _stations_sql(layout: dict, with_line_no: bool = False) -> str:
    f = {k: _field_sql(*v) for k, v in layout.items()}
    line_no = "line_no, " if with_line_no else ""
    return f"""
SELECT {line_no}id, latitude, longitude, elevation, name FROM (
  SELECT line_no, nullif({f['id']}, '') AS id, {_number_sql(f['latitude'])} AS latitude,
         {_number_sql(f['longitude'])} AS longitude, {_number_sql(f['elevation'])} AS elevation,
         nullif({f['name']}, '') AS name
  FROM station_registry)
WHERE starts_with(id, 'GM')
"""


# ---------------------------------------------------------------- stations


def stations_frame(spark: SparkSession, input_dir: str, layout: dict = registry.CORRECT_LAYOUT) -> DataFrame:
    return registry.stations(tables.station_registry(spark, input_dir), layout)


def load_stations(spark: SparkSession, input_dir: str, layout: dict = registry.CORRECT_LAYOUT,
                  table: str = "stations") -> DataFrame:
    """Cut the fixed-width registry into typed fields and publish the home-country stations."""
    path = table_path(spark, input_dir, table)
    publish(stations_frame(spark, input_dir, layout), path)
    return read_published(spark, path)


LOAD_STATIONS_SQL = _stations_sql(registry.CORRECT_LAYOUT)
# Station rows with the registry line number that identifies each row.
STATION_ROWS_SQL = _stations_sql(registry.CORRECT_LAYOUT, with_line_no=True)


def load_stations_reference_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """The station load with the original loader's off-by-one field positions."""
    return load_stations(spark, input_dir, registry.REFERENCE_LAYOUT, table="stations_reference_layout")


LOAD_STATIONS_REFERENCE_LAYOUT_SQL = _stations_sql(registry.REFERENCE_LAYOUT)


# ---------------------------------------------------------------- cities


def load_cities(spark: SparkSession, input_dir: str, table: str = "cities") -> DataFrame:
    """Validate the city list's key; publish the cities table only when it is valid.

    Returns the violations (reason, city, n_rows); empty when the table was written.
    """
    city_list = tables.city_list(spark, input_dir)
    violations = cut_lineage(cities.key_violations(city_list))
    if violations.isEmpty():
        publish(cities.typed_cities(city_list), table_path(spark, input_dir, table))
    return violations


LOAD_CITIES_SQL = f"""
WITH per AS (
  SELECT city, count(*) AS n,
         count(*) FILTER (WHERE (lat IS NOT NULL AND NOT regexp_full_match(trim(lat), '{NUMBER_RE}'))
                             OR (lng IS NOT NULL AND NOT regexp_full_match(trim(lng), '{NUMBER_RE}'))) AS n_bad
  FROM city_list GROUP BY city
)
SELECT 'null_key' AS reason, city, n AS n_rows FROM per WHERE city IS NULL
UNION ALL SELECT 'repeated_key', city, n FROM per WHERE city IS NOT NULL AND n >= 2
UNION ALL SELECT 'bad_coordinate', city, n_bad FROM per WHERE n_bad > 0
"""


# ---------------------------------------------------------------- observations


def classified_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    return observations.load(
        tables.observation_lines(spark, input_dir),
        tables.fetch_log(spark, input_dir),
        tables.station_registry(spark, input_dir),
    )


def load_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the sound latest downloads of registered stations into the observations table."""
    return observation_table.stored_observations(spark, observation_table.load(spark, input_dir))


def _archived_lines(files: DataFrame, registry_lines: DataFrame, faults: DataFrame) -> DataFrame:
    """Classified lines of the archive's readable files of registered stations."""
    sound = faults.where(F.col("fault").isNull()).withColumn("station_id", station_of_file("source_file"))
    wanted = sound.join(registry.home_station_ids(registry_lines), "station_id", "left_semi")
    chosen = files.join(wanted, F.substring_index("path", "/", -1) == wanted["source_file"], "left_semi")
    return observations.classify(archive.station_file_lines(chosen).withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")))


def load_raw_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """First load from the archive's raw files; stores their stations, cities and observations, returns the last.

    Beside the tables under `archive` lie the reports: why cities were refused, and which station files were
    unreadable and left out whole. Rejected lines are stored with the observations.
    """
    files = archive.archive_files(spark, input_dir)
    places = {name: table_path(spark, input_dir, "archive", name)
              for name in ("stations", "cities", "city_faults", "unreadable_files", "observations")}
    registry_lines, city_list = archive.registry_lines(files), archive.city_list(files)
    publish(registry.stations(registry_lines), places["stations"])
    violations = cut_lineage(cities.key_violations(city_list))
    publish(violations, places["city_faults"])
    if violations.isEmpty():
        publish(cities.typed_cities(city_list), places["cities"])
    faults = cut_lineage(archive.station_file_faults(files))
    publish(faults.where(F.col("fault").isNotNull()), places["unreadable_files"])
    observation_table.write_lines(_archived_lines(files, registry_lines, faults), places["observations"])
    return observation_table.stored_observations(spark, places["observations"])


def compare_with_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """What a full reload from the archive would add, change and remove, per station and element. Stores nothing."""
    files = archive.archive_files(spark, input_dir)
    offered = _archived_lines(files, archive.registry_lines(files), archive.station_file_faults(files))
    return observations.changes(observations.observations_of(classified_frame(spark, input_dir)), observations.observations_of(offered))


def prune_unreadable_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove stations without a readable latest download from the stored stations and observations; return them."""
    listed = cut_lineage(checks.unreadable_stations(spark, input_dir))
    observation_table.remove_stations(spark, input_dir, listed)
    return listed


def observation_line_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """The quarantine of the observation load: malformed lines with file, time and reason."""
    return observations.rejects_of(classified_frame(spark, input_dir))


# The observation load in SQL: classified lines of the sound, registered latest downloads.
CLASSIFIED_SQL = rf"""
WITH last_fetch AS (
  SELECT file_name, fetched_at, reason FROM (
    SELECT file_name, fetched_at, {FAILURE_REASON_SQL} AS reason,
           row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC) AS rn
    FROM fetch_log) WHERE rn = 1
), registry_ids AS (
  SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry
), loadable AS (
  SELECT file_name, fetched_at FROM last_fetch
  WHERE reason IS NULL AND regexp_replace(file_name, '\.csv\.gz$', '') IN
        (SELECT station_id FROM registry_ids WHERE starts_with(station_id, 'GM'))
), classified AS (
  SELECT regexp_replace(o.source_file, '\.csv\.gz$', '') AS station_id, o.id,
         CASE WHEN regexp_full_match(o.date, '[0-9]{{8}}') THEN CAST(try_strptime(o.date, '%Y%m%d') AS DATE) END AS date_value,
         o.element,
         CASE WHEN regexp_full_match(trim(o.data_value), '{NUMBER_RE}') THEN TRY_CAST(trim(o.data_value) AS FLOAT) END AS value,
         o.source_file, o.fetched_at, o.date AS raw_date, o.data_value AS raw_data_value
  FROM observation_lines o JOIN loadable l ON o.source_file = l.file_name AND o.fetched_at = l.fetched_at
), reasoned AS (
  SELECT *, CASE WHEN id IS NULL OR raw_date IS NULL OR element IS NULL THEN 'null_field'
                 WHEN date_value IS NULL THEN 'bad_date'
                 WHEN raw_data_value IS NOT NULL AND NOT regexp_full_match(trim(raw_data_value), '{NUMBER_RE}') THEN 'bad_value'
            END AS reason
  FROM classified
), observations AS (
  SELECT station_id, id, date_value AS date, element, value AS data_value FROM reasoned WHERE reason IS NULL
)
"""

LOAD_OBSERVATIONS_SQL = CLASSIFIED_SQL + "SELECT * FROM observations"

#: The table as it stood at {as_of}.
OBSERVATIONS_AS_OF_SQL = LOAD_OBSERVATIONS_SQL.replace("{", "{{").replace("}", "}}").replace(
    "FROM fetch_log)", "FROM fetch_log WHERE fetched_at <= TIMESTAMP '{as_of}')")

OBSERVATION_LINE_REJECTS_SQL = CLASSIFIED_SQL + """
SELECT source_file, fetched_at, id, raw_date AS date, element, raw_data_value AS data_value, reason
FROM reasoned WHERE reason IS NOT NULL
"""


def element_frame(spark: SparkSession, input_dir: str, elements=("TMAX", "TMIN"), loaded: DataFrame | None = None) -> DataFrame:
    """element, station_id, date, value of the observations for the listed elements.

    They are taken from `loaded`, the rows of a load that has just been made, or else from the raw lines.
    """
    if loaded is None:
        loaded = observations.observations_of(classified_frame(spark, input_dir))
    return observations.element_rows(loaded, list(elements))


def split_by_element(spark: SparkSession, input_dir: str, elements=("TMAX", "TMIN"),
                     table: str = "element_tables", loaded: DataFrame | None = None) -> DataFrame:
    """Publish one daily table per element, as partitions `element=<code>` of one table (`loaded`: see element_frame)."""
    path = table_path(spark, input_dir, table)
    publish(element_frame(spark, input_dir, elements, loaded), path, partition_by=["element"])
    return read_published(spark, path, schema="element string, station_id string, date date, value float").select(
        "element", "station_id", "date", "value")


SPLIT_BY_ELEMENT_SQL = CLASSIFIED_SQL + """
SELECT element, station_id, date, data_value AS value FROM observations WHERE element IN ('TMAX', 'TMIN')
"""


# ---------------------------------------------------------------- table maintenance


def select_where(spark: SparkSession, input_dir: str, columns=("id", "name"),
                 condition: str = "elevation > 1000") -> DataFrame:
    """Chosen columns of the station rows satisfying a predicate."""
    return maintenance.select_where(stations_frame(spark, input_dir), list(columns), condition)


SELECT_WHERE_SQL = f"SELECT id, name FROM ({LOAD_STATIONS_SQL}) WHERE elevation > 1000"


def update_where(spark: SparkSession, input_dir: str,
                 assignments: dict | None = None, condition: str = "id LIKE 'GMX00%'") -> DataFrame:
    """Station rows with assignments applied where the predicate holds (coordinates swapped by default)."""
    assignments = assignments or {"latitude": "longitude", "longitude": "latitude"}
    return maintenance.update_where(stations_frame(spark, input_dir), assignments, condition)


UPDATE_WHERE_SQL = f"""
SELECT id,
       CASE WHEN coalesce(starts_with(id, 'GMX00'), false) THEN longitude ELSE latitude END AS latitude,
       CASE WHEN coalesce(starts_with(id, 'GMX00'), false) THEN latitude ELSE longitude END AS longitude,
       elevation, name
FROM ({LOAD_STATIONS_SQL})
"""


def insert_values(spark: SparkSession, input_dir: str, values: dict | None = None) -> DataFrame:
    """Station rows plus one row of literal values (the other columns null)."""
    values = values or {"id": "GMZ00000000", "name": "TESTFELD"}
    return maintenance.insert_values(stations_frame(spark, input_dir), values)


INSERT_VALUES_SQL = f"""
SELECT * FROM ({LOAD_STATIONS_SQL})
UNION ALL SELECT 'GMZ00000000', CAST(NULL AS FLOAT), CAST(NULL AS FLOAT), CAST(NULL AS FLOAT), 'TESTFELD'
"""


def delete_where(spark: SparkSession, input_dir: str, condition: str = "elevation > 2000") -> DataFrame:
    """Station rows except those where the predicate is true."""
    return maintenance.delete_where(stations_frame(spark, input_dir), condition)


DELETE_WHERE_SQL = f"SELECT * FROM ({LOAD_STATIONS_SQL}) WHERE NOT coalesce(elevation > 2000, false)"
