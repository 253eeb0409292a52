"""Load jobs, quality reports and table maintenance against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationlake.plans import checks, loads
from stationlake.sinks.tables import current_version

from conftest import assert_same_rows, duck_for

CASES = [
    (checks.fetch_outcome_summary, checks.FETCH_OUTCOME_SUMMARY_SQL),
    (loads.prune_unreadable_stations, checks.UNREADABLE_STATIONS_SQL),
    (checks.station_manifest, checks.STATION_MANIFEST_SQL),
    (checks.duplicate_station_ids, checks.DUPLICATE_STATION_IDS_SQL),
    (checks.orphan_observation_files, checks.ORPHAN_OBSERVATION_FILES_SQL),
    (checks.repeated_lines_report, checks.REPEATED_LINES_REPORT_SQL),
    (checks.conflicting_revisions, checks.CONFLICTING_REVISIONS_SQL),
    (loads.load_stations, loads.LOAD_STATIONS_SQL),
    (loads.load_stations_reference_layout, loads.LOAD_STATIONS_REFERENCE_LAYOUT_SQL),
    (loads.load_cities, loads.LOAD_CITIES_SQL),
    (loads.load_observations, loads.LOAD_OBSERVATIONS_SQL),
    (loads.observation_line_rejects, loads.OBSERVATION_LINE_REJECTS_SQL),
    (loads.split_by_element, loads.SPLIT_BY_ELEMENT_SQL),
    (loads.select_where, loads.SELECT_WHERE_SQL),
    (loads.update_where, loads.UPDATE_WHERE_SQL),
    (loads.insert_values, loads.INSERT_VALUES_SQL),
    (loads.delete_where, loads.DELETE_WHERE_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    input_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, input_dir), duck_for(input_dir), sql)


def test_reload_replaces_table(spark, sf_small):
    first = loads.load_stations(spark, sf_small).count()
    again = loads.load_stations(spark, sf_small)
    assert again.count() == first


def test_publish_is_versioned(spark, sf_small, tmp_path):
    from stationlake.sinks.tables import publish, read_published
    path = str(tmp_path / "t")
    assert current_version(spark, path) is None
    publish(spark.range(3), path)
    v1 = current_version(spark, path)
    publish(spark.range(5), path)
    v2 = current_version(spark, path)
    assert v1 != v2 and read_published(spark, path).count() == 5


def test_rejects_and_loaded_partition_the_lines(spark, sf_small):
    classified = loads.classified_frame(spark, sf_small)
    total = classified.count()
    ok = classified.where(F.col("reason").isNull()).count()
    assert ok + loads.observation_line_rejects(spark, sf_small).count() == total


def test_update_swaps_with_old_values(spark):
    from stationlake.operators.maintenance import update_where
    df = spark.createDataFrame([("GMX001", 1.0, 2.0), ("XX", 3.0, 4.0), (None, 5.0, 6.0)],
                               "id string, latitude double, longitude double")
    out = update_where(df, {"latitude": "longitude", "longitude": "latitude"}, "id LIKE 'GMX%'")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("GMX001", 2.0, 1.0), ("XX", 3.0, 4.0), (None, 5.0, 6.0)], key=str)


def test_delete_keeps_null_predicate_rows(spark):
    from stationlake.operators.maintenance import delete_where, insert_values
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3000.0)], "id string, elevation double")
    assert sorted(r.id for r in delete_where(df, "elevation > 2000").collect()) == ["a", "b"]
    added = insert_values(df, {"id": "z"})
    assert added.where("id = 'z' AND elevation IS NULL").count() == 1


def test_add_column_twice_is_harmless(spark):
    from stationlake.operators.maintenance import add_column, update_from
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    once = add_column(df, "city", "string")
    twice = add_column(once, "city", "string")
    assert twice.columns == ["id", "city"]
    lookup = spark.createDataFrame([("a", "X")], "id string, city string")
    out = {r.id: r.city for r in update_from(twice, lookup, ["id"], "city").collect()}
    assert out == {"a": "X", "b": None}


def test_city_rows_can_have_several_faults(spark):
    from stationlake.operators.cities import key_violations
    rows = [("A", "1.5", " 2"), ("A", "1,5", "2"), (None, "x", "2"), (None, None, None), ("a", None, "3"), ("B", "4", "-")]
    got = {tuple(row) for row in key_violations(spark.createDataFrame(rows, "city string, lat string, lng string")).collect()}
    assert got == {("repeated_key", "A", 2), ("bad_coordinate", "A", 1), ("null_key", None, 2), ("bad_coordinate", None, 1), ("bad_coordinate", "B", 1)}
