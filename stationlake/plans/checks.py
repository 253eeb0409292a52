"""Data-quality reports on the raw inputs: downloads, registry and observation lines.

Each function takes a session and the folder holding the raw tables. The `*_SQL`
constants state the same reports in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import downloads, lines, registry
from stationlake.sources import tables

# Base of the archive the station files are downloaded from.
DEFAULT_BASE_URL = "https://archive.weather-data.invalid/daily/by_station/"

# Registry ids in SQL: characters 1-11 trimmed of white space.
REGISTRY_ID_SQL = r"regexp_replace(substring(line, 1, 11), '^\s+|\s+$', '', 'g')"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# Why a fetch_log attempt failed, in SQL; null when it is sound.
FAILURE_REASON_SQL = """
CASE WHEN http_status IS NULL THEN 'no_response'
     WHEN http_status <> 200 THEN 'http_error'
     WHEN head_bytes IS NULL OR NOT starts_with(upper(hex(head_bytes)), '1F8B') THEN 'not_gzip'
     WHEN content_length IS NOT NULL AND bytes_received <> content_length THEN 'truncated'
END"""


def fetch_outcome_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily download attempts, stations and bytes by outcome."""
    return downloads.outcome_summary(tables.fetch_log(spark, input_dir))


FETCH_OUTCOME_SUMMARY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, coalesce({FAILURE_REASON_SQL}, 'ok') AS outcome,
       count(*) AS n_attempts, count(DISTINCT station_id) AS n_stations,
       CAST(sum(bytes_received) AS BIGINT) AS bytes
FROM fetch_log GROUP BY 1, 2
"""


def unreadable_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Home-country stations whose latest download is missing or unusable, with the reason."""
    reg = tables.station_registry(spark, input_dir)
    return downloads.unreadable_stations(registry.home_station_ids(reg), tables.fetch_log(spark, input_dir))


UNREADABLE_STATIONS_SQL = f"""
WITH ids AS (
  SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry
), gm AS (SELECT station_id FROM ids WHERE starts_with(station_id, 'GM')),
last AS (
  SELECT station_id, fetched_at, http_status, {FAILURE_REASON_SQL} AS reason,
         row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) AS rn
  FROM fetch_log
)
SELECT gm.station_id,
       CASE WHEN last.fetched_at IS NULL THEN 'never_fetched' ELSE last.reason END AS reason,
       last.http_status, last.fetched_at
FROM gm LEFT JOIN (SELECT * FROM last WHERE rn = 1) last ON gm.station_id = last.station_id
WHERE (CASE WHEN last.fetched_at IS NULL THEN 'never_fetched' ELSE last.reason END) IS NOT NULL
"""


def station_manifest(spark: SparkSession, input_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One download url and file name per registered home-country station."""
    return registry.manifest(tables.station_registry(spark, input_dir), base_url)


STATION_MANIFEST_SQL = f"""
WITH ids AS (SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry)
SELECT station_id, '{DEFAULT_BASE_URL}' || station_id || '.csv.gz' AS url,
       station_id || '.csv.gz' AS file_name
FROM ids WHERE starts_with(station_id, 'GM')
"""


def duplicate_station_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry ids listed on more than one line, with their number of positions."""
    return registry.duplicate_ids(tables.station_registry(spark, input_dir))


DUPLICATE_STATION_IDS_SQL = f"""
WITH f AS (
  SELECT {REGISTRY_ID_SQL} AS id,
         regexp_replace(substring(line, 13, 8), '^\\s+|\\s+$', '', 'g') AS lat,
         regexp_replace(substring(line, 22, 9), '^\\s+|\\s+$', '', 'g') AS lon
  FROM station_registry
)
SELECT id, count(*) AS n_lines, count(DISTINCT (lat, lon)) AS n_positions
FROM f WHERE id <> '' GROUP BY id HAVING count(*) >= 2
"""


def orphan_observation_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered station files whose station is missing from the registry."""
    reg = tables.station_registry(spark, input_dir)
    return lines.orphan_files(tables.observation_lines(spark, input_dir), registry.all_station_ids(reg))


ORPHAN_OBSERVATION_FILES_SQL = f"""
WITH ids AS (SELECT DISTINCT {REGISTRY_ID_SQL} AS station_id FROM station_registry)
SELECT source_file, count(DISTINCT fetched_at) AS n_downloads, count(*) AS n_lines,
       max(fetched_at) AS last_fetched_at
FROM observation_lines
WHERE regexp_replace(source_file, '\\.csv\\.gz$', '') NOT IN (SELECT station_id FROM ids)
GROUP BY source_file
"""


def repeated_lines_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downloads holding exact repeated lines, with line and repeat counts."""
    return lines.repeated_lines(tables.observation_lines(spark, input_dir))


REPEATED_LINES_REPORT_SQL = """
WITH d AS (
  SELECT source_file, fetched_at, count(*) AS n
  FROM observation_lines
  GROUP BY source_file, fetched_at, id, date, element, data_value, m_flag, q_flag, s_flag, obs_time
)
SELECT source_file, fetched_at, CAST(sum(n) AS BIGINT) AS n_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats
FROM d GROUP BY 1, 2 HAVING sum(n) - count(*) > 0
"""


def conflicting_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings whose value changed between downloads of the same station file."""
    return lines.conflicting_revisions(tables.observation_lines(spark, input_dir))


CONFLICTING_REVISIONS_SQL = f"""
WITH p AS (
  SELECT source_file, fetched_at,
         CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS d,
         element,
         CASE WHEN regexp_full_match(trim(data_value), '{NUMBER_RE}') THEN TRY_CAST(trim(data_value) AS FLOAT) END AS v
  FROM observation_lines
), per AS (
  SELECT source_file, d, element, fetched_at, max(v) AS v FROM p
  WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT regexp_replace(source_file, '\\.csv\\.gz$', '') AS station_id, d AS date, element,
       arg_min(v, fetched_at) AS first_value, arg_max(v, fetched_at) AS latest_value,
       count(*) AS n_downloads
FROM per GROUP BY source_file, d, element HAVING min(v) <> max(v)
"""
