"""Trends, rare temperatures, shifts and copied series against plain Python, SQL and invented series with known answers."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationlake.operators import climate as operators
from stationlake.operators.readings import readings
from stationlake.operators.surroundings import numbered_stations
from stationlake.plans import climate
from stationlake.sources.tables import observation_lines

from conftest import assert_same_rows, duck_for

SCHEMA = "station_id string, date date, value float"


def plain_trend(means):
    """Trend, s and p-value of one station's monthly means, keyed by year and month."""
    slopes, s, variance = [], 0, 0.0
    for month in range(1, 13):
        rows = sorted((year, mean) for (year, m), mean in means.items() if m == month)
        for (y1, a), (y2, b) in itertools.combinations(rows, 2):
            slopes.append((b - a) / (y2 - y1))
            s += (b > a) - (b < a)
        n = len(rows)
        variance += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(x for _, x in rows).values())) / 18
    if not slopes:
        return None
    p = 2 * (1 - statistics.NormalDist().cdf((abs(s) - 1) / math.sqrt(variance))) if s else 1
    return 10 * statistics.median(slopes), s, p, len(means)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_trends_match_plain_python(spark, request, which):
    frame = readings(observation_lines(spark, request.getfixturevalue(which)), ["TMAX"])
    values = defaultdict(lambda: defaultdict(list))
    for row in frame.collect():
        values[row["station_id"]][row["date"].year, row["date"].month].append(row["value"])
    want = {station: plain_trend({k: sum(x) / len(x) for k, x in months.items()}) for station, months in values.items()}
    got = {row[0]: row[1:] for row in climate.station_trends(spark, request.getfixturevalue(which)).collect()}
    assert got.keys() == {station for station, found in want.items() if found}
    for station, found in got.items():
        assert found == pytest.approx(want[station], abs=1e-9)


def test_trend_of_a_steady_and_a_rising_series(spark):
    rows = [(name, datetime.date(year, 7, day), float(200 + slope * (year - 2000)))
            for name, slope in (("flat", 0), ("up", 3)) for year in range(2000, 2012) for day in (1, 2)]
    found = {row["station_id"]: row for row in operators.station_trends(spark.createDataFrame([*rows, ("once", datetime.date(2000, 1, 1), 5.0)], SCHEMA)).collect()}
    assert found.keys() == {"flat", "up"}
    assert (found["flat"]["trend"], found["flat"]["s"], found["flat"]["p_value"]) == (0, 0, 1)
    assert found["up"]["trend"] == pytest.approx(30) and found["up"]["s"] == 66 and found["up"]["p_value"] < 1e-4


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_return_levels_match_sql(spark, request, which):
    input_dir = request.getfixturevalue(which)
    found = assert_same_rows(climate.return_levels(spark, input_dir), duck_for(input_dir), climate.RETURN_LEVELS_SQL, float_tol=1e-7)
    assert found > 0 or which == "odd_dir"


def test_equal_maxima_have_no_shape(spark):
    rows = [("flat", datetime.date(year, month, 1), 250.0) for year in range(2000, 2010) for month in range(1, 13)]
    frame = spark.createDataFrame([*rows, ("short", datetime.date(2000, 1, 1), 9.0)], SCHEMA)
    assert list(map(tuple, operators.return_levels(frame, least_days=12).collect())) == [("flat", 10, None, 250.0, 250.0, 250.0)]


@pytest.mark.parametrize("shape", [-0.1, 1e-12, 0.2])
def test_extreme_values_recover_a_known_distribution(shape):
    """Evenly spaced quantiles stand for a sample without chance in it."""
    def level(p):
        return 300 + 20 * (1 - (-math.log(p)) ** shape) / shape if abs(shape) > 1e-9 else 300 - 20 * math.log(-math.log(p))

    found, levels = operators.extreme_values(np.array([level((k + 0.5) / 20_000) for k in range(20_000)]))
    assert found == pytest.approx(shape, abs=0.01)
    assert levels == pytest.approx([level(1 - 1 / t) for t in (10, 50, 100)], rel=0.003)
    assert operators.extreme_values(np.array([300.0] * 12)) == (None, [300.0] * 3)


def plain_parts(x, begin=0):
    """Parts between shifts, by trying every cut."""
    n, mean, spread = len(x), statistics.fmean(x), statistics.pstdev(x)
    z = [(v - mean) / spread for v in x] if spread > 0 else [0.0] * n
    tests = [(k * statistics.fmean(z[:k]) ** 2 + (n - k) * statistics.fmean(z[k:]) ** 2, -k) for k in range(12, n - 11)]
    if not tests or max(tests)[0] <= 15:
        return [(begin, begin + n)]
    k = -max(tests)[1]
    return plain_parts(x[:k], begin) + plain_parts(x[k:], begin + k)


def test_steady_parts_match_trying_every_cut():
    rng = random.Random(3)
    for levels in ([0], [0, 9], [0, 9, 0, -20], []):
        x = [level + rng.gauss(0, 3) for level in levels for _ in range(rng.randrange(20, 90))]
        if x:
            assert operators.steady_parts(np.array(x)) == plain_parts(x)
    assert operators.steady_parts(np.zeros(100)) == [(0, 100)]


def test_breakpoints_find_a_planted_shift_only(spark):
    """Invented stations share the weather; one moves in 2005, one is out of its neighbours' reach, and one is not registered."""
    rng = random.Random(5)
    months = [datetime.date(year, month, 1) for year in range(2000, 2010) for month in range(1, 13)]
    weather = {date: rng.gauss(150, 60) for date in months}
    rows = [(f"S{k}", date, weather[date] + 10 * k + rng.gauss(0, 3) + (20 if k == 2 and date.year >= 2005 else 0)) for k in range(10) for date in months]
    rows += [("unknown", date, 0.0) for date in months]
    positions = spark.createDataFrame([(k, f"S{k}", 50 + k / 8, 10.0) for k in range(10)], "line_no long, station_id string, latitude float, longitude float")
    found = defaultdict(list)
    for row in operators.station_breakpoints(spark.createDataFrame(rows, SCHEMA), numbered_stations(positions)).collect():
        found[row["station_id"]].append(row)
    assert found.keys() == {f"S{k}" for k in range(10)}
    before, after = sorted(found["S2"], key=lambda row: row["first_month"])
    assert (before["last_month"], after["first_month"]) == (datetime.date(2004, 12, 1), datetime.date(2005, 1, 1))
    assert after["level"] - before["level"] == pytest.approx(20, abs=2)
    assert len(found["S9"]) == 1 and found["S9"][0]["n_months"] == 120


def test_copied_months_are_found(spark):
    """Invented series: b repeats a but for one day, c repeats all of a, d is constant, e has too few days."""
    rng = random.Random(1)
    days = [datetime.date(2001, 1, 1) + datetime.timedelta(k) for k in range(90)]
    a = {day: float(rng.randrange(300)) for day in days}
    rows = [("a", day, x) for day, x in a.items()] + [("b", day, x + (day == days[3])) for day, x in a.items()]
    rows += [("c", day, x) for day, x in a.items()] + [("c", days[5], -99.0)]
    rows += [(name, day, 7.0) for name in ("d", "f") for day in days] + [("e", day, a[day]) for day in days[:19]]
    found = {row[:2]: row[2:] for row in map(tuple, operators.duplicate_series(spark.createDataFrame(rows, SCHEMA)).collect())}
    january, february, march = (datetime.date(2001, month, 1) for month in (1, 2, 3))
    assert found == {("a", "b"): (2, 3, february, march), ("a", "c"): (3, 3, january, march), ("b", "c"): (2, 3, february, march)}
