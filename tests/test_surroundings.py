"""Values of nearby stations against comparisons of everything with everything."""

from __future__ import annotations

import datetime
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stationlake.operators import surroundings
from stationlake.plans import surroundings as jobs

from conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_check_matches_sql(spark, request, which):
    input_dir = request.getfixturevalue(which)
    assert assert_same_rows(jobs.check_against_neighbours(spark, input_dir), duck_for(input_dir), jobs.CHECK_AGAINST_NEIGHBOURS_SQL) > 0


@pytest.fixture(scope="module")
def invented():
    """Invented stations: a cluster, a row with ties, one far away, two with several positions; months with few values."""
    rng = random.Random(7)
    spots = [(50 + rng.randrange(64) / 512, 10 + rng.randrange(64) / 512) for _ in range(30)]
    spots += [(50 + i / 8, 10.5) for i in range(10)] + [(-60.0, 170.0)]
    positions = [(n, f"S{n:02d}", *spot) for n, spot in enumerate(spots)]
    positions += [(90, "S03", *spots[3]), (91, "S04", 52.0, 12.0), *((100 + n, "S05", 49 + n / 16, 11.0) for n in range(40))]
    values = {(station, datetime.date(2000, month, 1)): rng.choice([1.0, 2.5, 7.0, 400.0])
              for month in range(1, 13) for _, station, *_ in rng.sample(positions[:41], rng.choice([1, 2, 4, 20, 41]))}
    return positions, values


def _nearest(spots, positions, values, date, but=None):
    """Distance, station and value of the five nearest stations with a value on a date."""
    return sorted((min(math.sqrt((lat - y) ** 2 + (lon - x) ** 2) for lat, lon in spots for _, t, y, x in positions if t == s), s, v)
                  for (s, d), v in values.items() if d == date and s != but)[:5]


def _frames(spark, positions, values):
    stations = surroundings.numbered_stations(spark.createDataFrame(positions, "line_no long, station_id string, latitude float, longitude float"))
    return stations, spark.createDataFrame([(s, d, v) for (s, d), v in values.items()], "station_id string, date date, value float")


@pytest.mark.parametrize("listed,block", [(3, 7), (32, 1000)])
def test_values_around_stations(spark, invented, listed, block):
    positions, values = invented
    stations, frame = _frames(spark, positions, values)
    names = stations.select(F.col("station").alias("point"), "station_id").distinct()
    found = surroundings.values_around(None, stations, frame, listed=listed, block=block).join(names, "point").collect()
    assert len(found) == len(values)
    for row in found:
        spots = [spot for _, s, *spot in positions if s == row["station_id"]]
        expected = _nearest(spots, positions, values, row["date"], row["station_id"])
        assert row["value"] == values[row["station_id"], row["date"]]
        assert [(x["distance"], x["value"]) for x in row["near"]] == [(pytest.approx(far), v) for far, _, v in expected]


def test_compared_with_neighbours(spark, invented):
    positions, values = invented
    for row in surroundings.compared_with_neighbours(*_frames(spark, positions, values)).collect():
        spots = [spot for _, s, *spot in positions if s == row["station_id"]]
        near = [v for _, _, v in _nearest(spots, positions, values, row["date"], row["station_id"])]
        middle = statistics.median(near) if near else None
        assert (row["n_neighbours"], row["neighbour_median"]) == (len(near), middle)
        assert row["suspect"] == (abs(row["value"] - middle) > 200 if len(near) >= 3 else None)


def test_monthly_grid(spark, invented):
    """Some grid points lie on stations; months hold one value for each station."""
    positions, values = invented
    points = [(50 + i / 4, 10 + j / 4) for i in range(4) for j in range(4)] + [(-60.0, 170.0)]
    found = surroundings.monthly_grid(spark.createDataFrame(points, "latitude double, longitude double"), *_frames(spark, positions, values)).collect()
    assert len(found) == len(points) * 12
    for row in found:
        near = _nearest([(row["latitude"], row["longitude"])], positions, values, datetime.date(row["year"], row["month"], 1))
        here = [v for far, _, v in near if far == 0]
        mean = statistics.mean(here) if here else sum(v / far ** 2 for far, _, v in near) / sum(1 / far ** 2 for far, _, _ in near)
        assert (row["tmax"], row["n_stations"]) == (pytest.approx(mean), len(near))


def test_without_values(spark, invented):
    stations, values = _frames(spark, *invented)
    assert surroundings.compared_with_neighbours(stations, values.where("false")).collect() == []


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_grid_covers_region_and_months(spark, request, which):
    input_dir = request.getfixturevalue(which)
    rows = jobs.monthly_temperature_grid(spark, input_dir).collect()
    points, months = {(r["latitude"], r["longitude"]) for r in rows}, {(r["year"], r["month"]) for r in rows}
    assert rows and len(rows) == len(points) * len(months)
    assert all(lat % 0.25 == 0 and lon % 0.25 == 0 for lat, lon in points)
