"""Time-series reports against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from stationlake.operators.series import monthly_normals
from stationlake.plans import timeseries as ts

from conftest import assert_same_rows, duck_for

CASES = [
    (ts.monthly_mean, ts.MONTHLY_MEAN_SQL),
    (ts.monthly_mean_tmin, ts.MONTHLY_MEAN_TMIN_SQL),
    (ts.yearly_max, ts.YEARLY_MAX_SQL),
    (ts.monthly_range, ts.MONTHLY_RANGE_SQL),
    (ts.classify_vs_mean, ts.CLASSIFY_VS_MEAN_SQL),
    (ts.classify_anomalies, ts.CLASSIFY_ANOMALIES_SQL),
    (ts.classify_anomalies_baseline, ts.CLASSIFY_ANOMALIES_BASELINE_SQL),
    (ts.running_mean, ts.RUNNING_MEAN_SQL),
    (ts.daily_median, ts.DAILY_MEDIAN_SQL),
    (ts.hottest_days_per_station, ts.HOTTEST_DAYS_PER_STATION_SQL),
    (ts.daily_temperature_range, ts.DAILY_TEMPERATURE_RANGE_SQL),
    (ts.tmax_below_tmin, ts.TMAX_BELOW_TMIN_SQL),
    (ts.station_coverage_by_year, ts.STATION_COVERAGE_BY_YEAR_SQL),
    (ts.station_period_of_record, ts.STATION_PERIOD_OF_RECORD_SQL),
    (ts.monthly_precip_total, ts.MONTHLY_PRECIP_TOTAL_SQL),
    (ts.station_monthly_normals, ts.STATION_MONTHLY_NORMALS_SQL),
    (ts.national_temperature_anomalies, ts.NATIONAL_TEMPERATURE_ANOMALIES_SQL),
    (ts.temperature_spells, ts.TEMPERATURE_SPELLS_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    input_dir = request.getfixturevalue(which)
    n = assert_same_rows(query(spark, input_dir), duck_for(input_dir), sql)
    assert n > 0


def test_classify_anomalies_never_above(spark, sf_small):
    labels = {r[0] for r in ts.classify_anomalies(spark, sf_small).select("temperature_pattern").distinct().collect()}
    assert "Above Normal" not in labels


def test_running_mean_last_value_is_station_mean(spark, sf_small):
    rm = ts.running_mean(spark, sf_small)
    last = rm.groupBy("station_id").agg(F.max_by("moving_avg_temperature", "date").alias("last"))
    from stationlake.operators.readings import readings, year_span
    from stationlake.sources.tables import observation_lines
    r = readings(observation_lines(spark, sf_small), ["TMAX"]).where(year_span("date", 1990, 2000))
    overall = r.groupBy("station_id").agg(F.avg("value").alias("m"))
    for row in last.join(overall, "station_id").collect():
        assert abs(row["last"] - row["m"]) < 1e-9


def _rank_ok(values, q, got, slack=0.01):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_approx_daily_median_rank_error(spark, sf_small):
    from stationlake.operators.readings import readings
    from stationlake.sources.tables import observation_lines
    r = readings(observation_lines(spark, sf_small), ["TMAX"])
    exact = {row["date"]: row["vs"] for row in r.groupBy("date").agg(F.collect_list("value").alias("vs")).collect()}
    out = ts.approx_daily_median(spark, sf_small).collect()
    assert len(out) == len(exact)
    for row in out:
        assert row["n_readings"] == len(exact[row["date"]])
        assert _rank_ok(exact[row["date"]], 0.5, row["median_value"])


def test_approx_monthly_quantiles_rank_error(spark, sf_small):
    from stationlake.operators.readings import readings, year_span
    from stationlake.sources.tables import observation_lines
    r = readings(observation_lines(spark, sf_small), ["TMAX"]).where(year_span("date", 1990, 2000))
    groups = {(row["station_id"], row["m"]): row["vs"] for row in
              r.groupBy("station_id", F.month("date").alias("m")).agg(F.collect_list("value").alias("vs")).collect()}
    out = ts.approx_monthly_quantiles(spark, sf_small).collect()
    assert len(out) == len(groups)
    for row in out:
        vs = groups[(row["station_id"], row["month"])]
        assert row["n_readings"] == len(vs)
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(vs, q, row[name])


def test_approx_distinct_stations_close(spark, sf_small):
    from stationlake.operators.readings import readings
    from stationlake.sources.tables import observation_lines
    r = readings(observation_lines(spark, sf_small))
    exact = r.groupBy("date", "element").agg(F.count_distinct("station_id").alias("exact"))
    got = ts.approx_distinct_stations_per_day(spark, sf_small)
    joined = exact.join(got, ["date", "element"], "full").collect()
    assert joined
    for row in joined:
        assert abs(row["n_stations"] - row["exact"]) <= 0.05 * row["exact"]


def test_equal_readings_have_no_spread(spark):
    rows = [("S", datetime.date(1961 + k % 30, 7, 1 + k // 30), 12.3) for k in range(900)] + [("T", datetime.date(1970, 1, 1), 5.0)]
    found = monthly_normals(spark.createDataFrame(rows, "station_id string, date date, value float").repartition(5)).collect()
    assert {(row["station_id"], row["sd_tmax"], row["n_readings"], row["n_years"]) for row in found} == {("S", 0.0, 900, 30), ("T", None, 1, 1)}
