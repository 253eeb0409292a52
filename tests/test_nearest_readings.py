"""Nearest readings per day against a comparison of every place with every reading."""

from __future__ import annotations

import datetime
import math
import random

from stationlake.operators.proximity import nearest_readings_per_day


def test_nearest_readings_equal_all_pairs(spark):
    """Invented stations: clustered, tied, listed twice, one place far away, days with few readings."""
    rng = random.Random(4)
    spots = [(50 + rng.random() / 10, 10 + rng.random() / 10) for _ in range(40)] + [(50 + i / 8, 10.5) for i in range(10)] + [(-60.0, 170.0)]
    positions = [(n, f"S{n:02d}", *map(lambda x: round(x * 64) / 64, spot)) for n, spot in enumerate(spots)]
    positions += [(90, "S03", *positions[3][2:]), (91, "S04", 48.0, 12.0)]
    places = [(f"c{i}", 49.5 + i / 8, 10.0 + i / 16) for i in range(12)] + [("remote", 70.0, -150.0)]
    readings = []
    for day in range(30):
        date = datetime.date(2000, 1, 1) + datetime.timedelta(day)
        for _, station, *_ in rng.sample(positions, rng.choice([1, 3, 6, 20, 50])):
            readings += [(station, date, rng.choice([None, 1.0, 2.5, 7.0]))] * rng.choice([1, 1, 1, 2])
    args = (spark.createDataFrame(places, "city string, latitude float, longitude float"),
            spark.createDataFrame(positions, "line_no long, station_id string, latitude float, longitude float"),
            spark.createDataFrame(readings, "station_id string, date date, value float"))

    expected = set()
    for city, lat, lon in places:
        for date in {r[1] for r in readings}:
            near = sorted((math.sqrt((lat - y) ** 2 + (lon - x) ** 2), s, v is None, v or 0)
                          for s, d, v in readings if d == date for _, t, y, x in positions if s == t)
            expected |= {(city, date, n + 1, s, round(far, 9), None if none else v) for n, (far, s, none, v) in enumerate(near[:5])}
    for listed, block in ((4, 5), (32, 100)):
        found = nearest_readings_per_day(*args, k=5, listed=listed, block=block).collect()
        assert {(r["city"], r["date"], r["rank"], r["station_id"], round(r["distance"], 9), r["value"]) for r in found} == expected
        assert len(found) == len(expected)
