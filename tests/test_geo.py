"""Proximity and region jobs against brute-force SQL and a plain point-in-polygon check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationlake.plans import geo

from conftest import assert_same_rows, duck_for

CASES = [
    (geo.city_station_distances, geo.CITY_STATION_DISTANCES_SQL),
    (geo.assign_station_city, geo.ASSIGN_STATION_CITY_SQL),
    (geo.nearest_city_reference_axes, geo.NEAREST_CITY_REFERENCE_AXES_SQL),
    (geo.nearest_readings_per_city_day, geo.NEAREST_READINGS_PER_CITY_DAY_SQL),
    (geo.daily_city_tmax, geo.DAILY_CITY_TMAX_SQL),
    (geo.city_temperature_report, geo.CITY_TEMPERATURE_REPORT_SQL),
    (geo.city_report_first_five, geo.CITY_REPORT_FIRST_FIVE_SQL),
    (geo.city_report_fixed_neighbours, geo.CITY_REPORT_FIXED_NEIGHBOURS_SQL),
    (geo.city_monthly_mean, geo.CITY_MONTHLY_MEAN_SQL),
    (geo.city_yearly_max, geo.CITY_YEARLY_MAX_SQL),
    (geo.first_n_stations, geo.FIRST_N_STATIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    input_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, input_dir), duck_for(input_dir), sql)
