"""The k-nearest search against a comparison of every point with every site."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlake.functions.distance import great_circle_miles, planar_degrees
from stationlake.operators import nearest


def _crowded(rng):
    """Invented sites: nearly all in one small spot, some on one position, one far away."""
    return ([(50 + rng.gauss(0, 1e-3), 10 + rng.gauss(0, 1e-3)) for _ in range(1500)] + [(50.0, 10.0)] * 30
            + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(40)] + [(-89.0, 179.9)])


@pytest.mark.parametrize("metric", [nearest.PLANAR, nearest.SPHERE])
@pytest.mark.parametrize("k,with_ties", [(1, False), (5, True), (2000, False)])
def test_crowded_sites(spark, metric, k, with_ties):
    rng = random.Random(7)
    spots = _crowded(rng)
    sites = spark.createDataFrame([(n, *spot) for n, spot in enumerate(spots)], "site long, s_lat double, s_lon double")
    places = [(50.0, 10.0), (0.0, 0.0), (-90.0, 0.0), (50.002, 9.999), (89.9, -179.9)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points = spark.createDataFrame([(n, *place) for n, place in enumerate(places)], "point long, p_lat double, p_lon double")
    tie_break = [] if with_ties else ["site"]
    found = nearest.k_nearest(points, sites, k, point_key=["point"], metric=metric, tie_break=tie_break, with_ties=with_ties)
    measure = great_circle_miles if metric == nearest.SPHERE else planar_degrees
    pairs = points.crossJoin(sites).withColumn("distance", measure(*map(F.col, ("p_lat", "p_lon", "s_lat", "s_lon"))))
    rank = F.rank() if with_ties else F.row_number()
    expected = pairs.withColumn("rank", rank.over(Window.partitionBy("point").orderBy("distance", *tie_break))).where(F.col("rank") <= k)
    columns = ["point", "site", "distance", "rank"]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))


def test_no_box_holds_many_of_the_crowded_sites():
    spots = np.array(_crowded(random.Random(7)))
    counts = np.bincount(nearest._tree(spots, 8).boxes(spots))
    assert counts.max() <= 40


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "site long, s_lat double, s_lon double")
    points = spark.createDataFrame([(1, 0.0, 0.0)], "point long, p_lat double, p_lon double")
    assert nearest.k_nearest(points, none, 3, point_key=["point"]).collect() == []
    assert nearest.k_nearest(points.limit(0), none, 3, point_key=["point"]).collect() == []
