"""Reports, maintained tables, streaming jobs and outline tests."""

from __future__ import annotations

import json
import math
import os
import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stationlake.plans import geo, loads, reports, timeseries

from conftest import assert_same_rows, duck_for


def _close(a, b):
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_monthly_report_document_matches_sql(spark, sf_small):
    got = reports.monthly_report_document(spark, sf_small).collect()
    assert len(got) == 1
    want = duck_for(sf_small).sql(reports.MONTHLY_REPORT_DOCUMENT_SQL).fetchall()[0][0]
    assert _close(json.loads(got[0]["document"]), json.loads(want))


def test_monthly_report_lines_agree_with_document(spark, sf_small):
    lines = {r["station_id"]: r["max_avg"] for r in reports.monthly_report(spark, sf_small).collect()}
    doc = json.loads(reports.monthly_report_document(spark, sf_small).first()["document"])
    assert lines.keys() == doc.keys()
    for sid, months in lines.items():
        assert _close(dict(months), doc[sid]["max_avg"])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_daily_median_table_matches_and_rerun_is_stable(spark, request, which):
    d = request.getfixturevalue(which)
    first = reports.daily_median_table(spark, d)
    assert_same_rows(first, duck_for(d), reports.DAILY_MEDIAN_TABLE_SQL)
    again = reports.daily_median_table(spark, d)
    assert_same_rows(again, duck_for(d), reports.DAILY_MEDIAN_TABLE_SQL)


def _links(source, folder, names):
    """Folder with links to some tables of another."""
    folder.mkdir()
    for name in names:
        os.symlink(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    return folder


def _bucket_files(path):
    """Names and times of change of the files in each bucket."""
    root = Path(path.removeprefix("file:"))
    return {folder.name: {(f.name, f.stat().st_mtime_ns) for f in folder.glob("*.parquet")} for folder in root.glob("bucket=*")}


def test_named_query_registry(spark, sf_small):
    out = reports.run_named_query(spark, sf_small, "yearly_max")
    assert_same_rows(out, duck_for(sf_small), timeseries.YEARLY_MAX_SQL)
    with pytest.raises(KeyError):
        reports.named_query(spark, sf_small, "drop_everything")


@pytest.fixture(scope="module")
def arriving(tmp_path_factory, sf_small):
    """The small tables, with observation lines and the download log cut into several files by time."""
    folder = tmp_path_factory.mktemp("arriving")
    for name in ["station_registry", "city_list", "country_outline"]:
        pq.write_table(pq.read_table(os.path.join(sf_small, f"{name}.parquet")), folder / f"{name}.parquet")
    for name in ["observation_lines", "fetch_log"]:
        table = pq.read_table(os.path.join(sf_small, f"{name}.parquet"))
        table = table.sort_by([("fetched_at", "ascending")])
        times = sorted(set(table.column("fetched_at").to_pylist()))
        cuts = [times[len(times) * i // 4] for i in range(1, 4)]
        bounds = [None, *cuts, None]
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            mask = None
            if lo is not None:
                mask = pc.greater_equal(table.column("fetched_at"), lo)
            if hi is not None:
                upper = pc.less(table.column("fetched_at"), hi)
                mask = upper if mask is None else pc.and_(mask, upper)
            part = table if mask is None else table.filter(mask)
            pq.write_table(part, folder / f"{name}_{i}.parquet")
        # the whole table also sits under its plain name for the readers of its schema
    for name in ["observation_lines", "fetch_log"]:
        pq.write_table(pq.read_table(folder / f"{name}_0.parquet").slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


def _inside(px, py, rings):
    def crossings(ring):
        pts = list(ring)
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        n = 0
        for a, b in zip(pts[:-1], pts[1:]):
            if (a["lat"] > py) != (b["lat"] > py):
                x = (b["lon"] - a["lon"]) * (py - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
                if px < x:
                    n += 1
        return n

    def on(ring):
        pts = list(ring)
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        for a, b in zip(pts[:-1], pts[1:]):
            cross = (b["lon"] - a["lon"]) * (py - a["lat"]) - (b["lat"] - a["lat"]) * (px - a["lon"])
            if cross == 0 and min(a["lon"], b["lon"]) <= px <= max(a["lon"], b["lon"]) \
                    and min(a["lat"], b["lat"]) <= py <= max(a["lat"], b["lat"]):
                return True
        return False

    outer, holes = rings[0], rings[1:]
    if on(outer) or crossings(outer) % 2 == 0:
        return False
    return not any(on(h) or crossings(h) % 2 == 1 for h in holes)


def _inside_region(spark, input_dir, region):
    """Station positions inside a region, by a plain check."""
    stations = {(r["id"], r["latitude"], r["longitude"]) for r in geo._all_positions(spark, input_dir).collect()}
    pieces = [r["rings"] for r in spark.read.parquet(os.path.join(input_dir, "country_outline.parquet"))
              .where(F.col("region") == region).collect()]
    return {s for s in stations if any(_inside(float(s[2]), float(s[1]), p) for p in pieces)}


def test_filter_in_region_matches_plain_check(spark, sf_small):
    got = {tuple(r) for r in geo.filter_in_region(spark, sf_small).collect()}
    assert got == _inside_region(spark, sf_small, "DE") and got


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_values_of_a_region(spark, request, which):
    input_dir = request.getfixturevalue(which)
    members = ", ".join(f"'{s[0]}'" for s in _inside_region(spark, input_dir, "DE"))
    tmax = timeseries.READINGS_SQL + f", inside AS (SELECT * FROM readings WHERE element = 'TMAX' AND station_id IN ({members}))"
    assert_same_rows(geo.region_monthly_mean(spark, input_dir).where("region = 'DE'"), duck_for(input_dir), tmax + """
        SELECT 'DE' AS region, month(date) AS month, avg(CAST(value AS DOUBLE)) AS avg_temperature
        FROM inside WHERE year(date) BETWEEN 1990 AND 2000 GROUP BY 2""")
    assert assert_same_rows(geo.national_daily_median(spark, input_dir), duck_for(input_dir), tmax + """
        SELECT date, quantile_cont(CAST(value AS DOUBLE), 0.5) AS median_value, count(DISTINCT station_id) AS n_stations
        FROM inside GROUP BY 1""") > 0


def test_scheduled_run_reports_refused_cities(spark, sf_tiny):
    """The city list repeats names, so its load is refused; all other steps give rows."""
    steps = {r["step"]: (r["outcome"], r["n_rows"]) for r in reports.monthly_refresh_run(spark, sf_tiny).collect()}
    assert steps.pop("load_cities") == ("refused", loads.load_cities(spark, sf_tiny).count())
    assert len(steps) == 6 and all(outcome == "done" and n > 0 for outcome, n in steps.values())
