"""What keeps the work of a report in proportion to its tables: few passes, few shuffled rows, small tasks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from stationlake.operators import lines, observations, series
from stationlake.plans import loads, reports

#: Made-up lines of one station file that was downloaded twice; the second download revises the first day and repeats a line.
FIRST, SECOND = datetime.datetime(2024, 7, 1), datetime.datetime(2024, 8, 1)
LINES = [("A.csv.gz", at, "A", date, "TMAX", value, None, None, None, None) for at, date, value in [
    (FIRST, "20240101", "10"), (FIRST, "20240102", "20"), (SECOND, "20240101", "11"), (SECOND, "20240102", "20"), (SECOND, "20240102", "20")]]
LINES_SCHEMA = ("source_file string, fetched_at timestamp_ntz, id string, date string, element string, data_value string, "
                "m_flag string, q_flag string, s_flag string, obs_time string")


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("report, want", [
    (lines.conflicting_revisions, [("A", datetime.date(2024, 1, 1), "TMAX", 10.0, 11.0, 2)]),
    (lines.repeated_lines, [("A.csv.gz", SECOND, 3, 1)]),
])
def test_number_of_tasks_follows_the_lines(spark, monkeypatch, report, want):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 1)
    got = report(spark.createDataFrame(LINES, LINES_SCHEMA))
    assert [tuple(row) for row in got.collect()] == want
    assert "RepartitionByExpression" in _plan(got) and ", 5" in _plan(got)


#: Made-up lines of one download: two months of days, in which a day repeats, a day is revised, and lines without a proper date repeat.
MONTHS = [("B.csv.gz", FIRST, "B", date, "TMAX", value, None, None, None, None) for date, value in [
    *((f"2024{month:02}{day:02}", "10") for month in (1, 2) for day in range(1, 29)), ("20240205", "10"), ("20240206", "11"),
    (None, "10"), (None, "10"), (None, "10"), ("2024-01-01", "10"), ("2024-01-01", "10"), ("202403", None)]]


@pytest.mark.parametrize("too_many_months, n_compared", [(False, 36), (True, 64)])
def test_only_months_with_more_lines_than_days_are_compared(spark, monkeypatch, too_many_months, n_compared):
    if too_many_months:
        monkeypatch.setattr(lines, "BROADCAST_MONTHS", 0)
    compared = []
    repartition = DataFrame.repartition
    monkeypatch.setattr(DataFrame, "repartition", lambda df, *args: compared.append(df.count()) or repartition(df, *args))
    got = lines.repeated_lines(spark.createDataFrame(MONTHS, LINES_SCHEMA))
    assert [tuple(row) for row in got.collect()] == [("B.csv.gz", FIRST, 64, 4)]
    assert compared == [n_compared]


def test_dates_of_lines_are_parsed_once(spark):
    typed = observations.classify(spark.createDataFrame(LINES, LINES_SCHEMA))
    assert _plan(typed).count("RLIKE(date") == 1
    assert typed.where("reason is null").count() == len(LINES)


def test_refresh_run_classifies_the_lines_once(spark, sf_tiny, monkeypatch):
    def again(*_):
        raise AssertionError("the lines were classified again")

    monkeypatch.setattr(loads, "classified_frame", again)
    steps = {row["step"]: row["n_rows"] for row in reports.monthly_refresh_run(spark, sf_tiny).collect()}
    assert steps["split_by_element"] > 0 and steps["monthly_report"] > 0


def _days(spark):
    """Made-up readings of two stations, on the last day of a leap year and days of one month, one of them twice."""
    rows = [("A", "2024-12-31", 1.0), ("A", "2024-12-31", 3.0), ("B", "2024-12-31", 5.0), ("A", "2024-12-01", 2.5)]
    return spark.createDataFrame([(s, datetime.date.fromisoformat(d), "PRCP", v) for s, d, v in rows],
                                 "station_id string, date date, element string, value float")


def test_months_are_totalled_without_a_row_for_each_day(spark):
    total = series.monthly_precip_total(_days(spark))
    assert sorted(map(tuple, total.collect())) == [("A", 2024, 12, 5.5, 2), ("B", 2024, 12, 5.0, 1)]
    assert _plan(total).count("Aggregate [") == 1


def test_station_sketches_are_not_shuffled(spark):
    stations = series.approx_distinct_stations(_days(spark))
    assert sorted(map(tuple, stations.collect())) == [
        (datetime.date(2024, 12, 1), "PRCP", 1), (datetime.date(2024, 12, 31), "PRCP", 2)]
    sketches, moved = _plan(stations).split("RepartitionByExpression")
    assert "approx_count_distinct" in sketches and "approx_count_distinct" not in moved
