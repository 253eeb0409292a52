"""Published reports and maintained tables.

* monthly_report / monthly_report_document: nested monthly TMAX means per station.
* daily_median_table: a stored daily median that recomputes only changed dates.
* run_named_query: one registry of named analytic and maintenance queries.
* monthly_refresh_run: the scheduled run from raw inputs to both reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import bounded_side
from stationlake.operators.readings import year_span
from stationlake.plans import geo, loads, timeseries
from stationlake.plans.loads import CLASSIFIED_SQL
from stationlake.session import cut_lineage, table_path
from stationlake.sinks.files import publish_json_lines, publish_single_text, read_json_lines
from stationlake.sinks.tables import current_version, publish, read_published

MONTHLY_REPORT_SCHEMA = "station_id string, max_avg map<string,double>"


# ---------------------------------------------------------------- monthly report


def monthly_means_nested(tmax: DataFrame, start_year: int = 1990, end_year: int = 2000) -> DataFrame:
    """station_id, max_avg: month number as unpadded text -> mean of that month's non-null values.

    Months without rows are absent; a month whose rows are all null maps to null.
    """
    per_month = (
        tmax.where(year_span("date", start_year, end_year))
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.avg(F.col("value").cast("double")).alias("mean"))
    )
    entries = F.array_sort(F.collect_list(F.struct("month", "mean")))
    return per_month.groupBy("station_id").agg(
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["month"].cast("string"), e["mean"])))
        .alias("max_avg")
    )


def _loaded_tmax(spark, input_dir, loaded=None):
    return loads.element_frame(spark, input_dir, ("TMAX",), loaded).select("station_id", "date", "value")


def monthly_report(spark: SparkSession, input_dir: str, start_year: int = 1990, end_year: int = 2000,
                   report: str = "monthly_report", loaded: DataFrame | None = None) -> DataFrame:
    """Nested monthly TMAX means per station, published as JSON with one station per line.

    `loaded` holds the rows of a load that has just been made; without it the raw lines are read.
    """
    path = table_path(spark, input_dir, "reports", report)
    publish_json_lines(monthly_means_nested(_loaded_tmax(spark, input_dir, loaded), start_year, end_year), path)
    return read_json_lines(spark, path, MONTHLY_REPORT_SCHEMA)


def monthly_report_document(spark: SparkSession, input_dir: str, start_year: int = 1990,
                            end_year: int = 2000, report: str = "monthly_report_document") -> DataFrame:
    """The monthly report as one JSON object keyed by station id, published as a single file.

    The document is one value by definition; it holds one small entry per station
    (at most twelve means), so its size follows the station count, not the readings.
    """
    nested = monthly_means_nested(_loaded_tmax(spark, input_dir), start_year, end_year)
    doc = nested.agg(
        F.to_json(F.map_from_entries(F.collect_list(
            F.struct("station_id", F.struct(F.col("max_avg").alias("max_avg")))))).alias("document")
    ).select(F.coalesce("document", F.lit("{}")).alias("document"))
    path = table_path(spark, input_dir, "reports", report)
    publish_single_text(doc, path)
    return read_published(spark, path, fmt="text").select(F.col("value").alias("document"))


MONTHLY_REPORT_DOCUMENT_SQL = CLASSIFIED_SQL + """
, m AS (
  SELECT station_id, CAST(month(date) AS VARCHAR) AS month, avg(CAST(data_value AS DOUBLE)) AS mean
  FROM observations WHERE element = 'TMAX' AND year(date) BETWEEN 1990 AND 2000 GROUP BY 1, 2
), s AS (
  SELECT station_id, map_from_entries(list(struct_pack(k := month, v := mean))) AS max_avg FROM m GROUP BY 1
)
SELECT coalesce(CAST(to_json(map_from_entries(list(struct_pack(k := station_id, v := struct_pack(max_avg := max_avg)))))
                AS VARCHAR), '{}') AS document
FROM s
"""


# ---------------------------------------------------------------- daily median table


def _fingerprints(values: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each date's (station_id, value) multiset."""
    # 32-bit parts of two hashes, so sums cannot overflow a long for any realistic count.
    h1 = F.xxhash64("station_id", "value").bitwiseAND(F.lit(0xFFFFFFFF))
    h2 = F.hash("value", "station_id").cast("long") + F.lit(2 ** 31)
    return values.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def daily_median_table(spark: SparkSession, input_dir: str, table: str = "daily_median") -> DataFrame:
    """Keep the stored daily median TMAX current, recomputing only dates whose readings changed.

    Alongside the medians the table keeps a fingerprint of each date's readings. A run
    fingerprints the current readings, recomputes the median of new or changed dates
    only, keeps the stored rows of unchanged dates and drops dates left without values.
    A rerun without new input finds nothing to change and publishes nothing.
    """
    path = table_path(spark, input_dir, table)
    values = _loaded_tmax(spark, input_dir).where(F.col("value").isNotNull())
    current = cut_lineage(_fingerprints(values))
    stored_folder = current_version(spark, path)
    if stored_folder is None:
        stale = current.select("date")
        kept = None
    else:
        stored = spark.read.parquet(stored_folder)
        same = stored.join(current, ["date", "n", "h1", "h2"], "left_semi")
        stale = current.join(same.select("date"), "date", "left_anti").select("date")
        kept = same
        dropped = stored.join(current.select("date"), "date", "left_anti")
        if stale.isEmpty() and dropped.isEmpty():
            return spark.read.parquet(stored_folder).select("date", "median_value")
    fresh = (
        values.join(bounded_side(stale), "date", "left_semi")
        .groupBy("date").agg(F.percentile(F.col("value").cast("double"), 0.5).alias("median_value"))
        .join(current, "date")
    )
    new = fresh if kept is None else kept.unionByName(fresh)
    publish(new.select("date", "median_value", "n", "h1", "h2"), path)
    return read_published(spark, path).select("date", "median_value")


DAILY_MEDIAN_TABLE_SQL = CLASSIFIED_SQL + """
SELECT date, CAST(quantile_cont(CAST(data_value AS DOUBLE), 0.5) AS DOUBLE) AS median_value
FROM observations WHERE element = 'TMAX' AND data_value IS NOT NULL GROUP BY date
"""


# ---------------------------------------------------------------- named queries and the scheduled run

NAMED_QUERIES = {
    "monthly_mean": timeseries.monthly_mean,
    "yearly_max": timeseries.yearly_max,
    "monthly_range": timeseries.monthly_range,
    "classify_vs_mean": timeseries.classify_vs_mean,
    "classify_anomalies": timeseries.classify_anomalies,
    "running_mean": timeseries.running_mean,
    "select_where": loads.select_where,
    "update_where": loads.update_where,
    "insert_values": loads.insert_values,
    "delete_where": loads.delete_where,
}


def named_query(spark: SparkSession, input_dir: str, name: str, **params) -> DataFrame:
    """Run one registered query by name with keyword parameters; unknown names are refused."""
    if name not in NAMED_QUERIES:
        raise KeyError(f"unknown query {name!r}; known: {sorted(NAMED_QUERIES)}")
    return NAMED_QUERIES[name](spark, input_dir, **params)


def run_named_query(spark: SparkSession, input_dir: str, name: str = "monthly_mean", **params) -> DataFrame:
    """Entry point of the named-query registry; by default the monthly mean of 1990-2000."""
    return named_query(spark, input_dir, name, **params)


def monthly_refresh_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The scheduled run: load cities and stations, assign cities, load observations,
    split elements and publish both reports.

    Returns one row per step: step, outcome ('done' or 'refused') and n_rows, its output rows. A city list
    with a faulty key leaves the stored cities table as it was; n_rows then counts the faults. The
    later steps go on, since they tell places apart by name and position, not by that key. The
    element tables and the monthly report are made from the observations that the run has loaded.
    """
    faults = loads.load_cities(spark, input_dir).count()
    done = [("load_cities", "refused" if faults else "done", faults)]
    for name, job in [("load_stations", loads.load_stations), ("assign_station_city", geo.assign_station_city)]:
        done.append((name, "done", job(spark, input_dir).count()))
    loaded = loads.load_observations(spark, input_dir)
    done += [
        ("load_observations", "done", loaded.count()),
        ("split_by_element", "done", loads.split_by_element(spark, input_dir, loaded=loaded).count()),
        ("monthly_report", "done", monthly_report(spark, input_dir, loaded=loaded).count()),
        ("city_temperature_report", "done", geo.city_temperature_report(spark, input_dir).count()),
    ]
    return spark.createDataFrame(done, "step string, outcome string, n_rows long")
