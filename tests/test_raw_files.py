"""The load from raw files and the download history, against plain versions of both."""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections import Counter
from datetime import datetime

import pytest

from stationlake.operators import observations
from stationlake.plans import loads
from stationlake.session import table_path
from stationlake.sinks.tables import read_published
from stationlake.sources import archive


def _plain_load(files: dict[str, bytes]) -> tuple[Counter, set[str]]:
    """Loaded (station, id, date, element, value) rows with their counts, and the unreadable files."""
    ids = {line[:11].strip() for path, body in files.items() if path.startswith("stations/") for line in body.decode().split("\n")}
    loaded, unreadable = Counter(), set()
    for path, body in files.items():
        name = path.rsplit("/", 1)[-1]
        if not path.startswith("daily/"):
            continue
        try:
            text = gzip.decompress(body).decode()
        except (OSError, EOFError, zlib.error):
            unreadable.add(name)
            continue
        station = name.removesuffix(".csv.gz")
        if station not in ids or not station.startswith("GM"):
            continue
        for fields in csv.reader(io.StringIO(text)):
            if not fields:
                continue
            id_, date, element, value = (field or None for field in (fields + [""] * 4)[:4])
            try:
                day = datetime.strptime(date, "%Y%m%d").date() if date and len(date) == 8 and date.isdigit() else None
                number = None if value is None else float(value.strip(" "))
            except ValueError:
                continue
            if id_ and day and element:
                loaded[station, id_, day, element, number] += 1
    return loaded, unreadable


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_raw_files_load_as_in_a_plain_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    files = {row["path"]: bytes(row["body"]) for row in archive.archive_files(spark, folder).collect()}
    want, unreadable = _plain_load(files)
    for _ in range(2):
        got = Counter(tuple(row) for row in loads.load_raw_files(spark, folder).collect())
        assert got == want and got
    reported = read_published(spark, table_path(spark, folder, "archive", "unreadable_files"))
    assert {row["source_file"] for row in reported.collect()} == unreadable
    assert read_published(spark, table_path(spark, folder, "archive", "stations")).count() > 0


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_comparison_with_archive(spark, request, which):
    """Each side's readings are the largest values of its load; swapped sides swap what is added and removed."""
    folder = request.getfixturevalue(which)
    loaded = [loads.load_observations(spark, folder), loads.load_raw_files(spark, folder)]
    old, new = ({}, {})
    for side, frame in zip((old, new), loaded):
        for row in frame.where("data_value is not null").collect():
            key = row["station_id"], row["date"], row["element"]
            side[key] = max(side.get(key, row["data_value"]), row["data_value"])
    want = {}
    for key in old.keys() | new.keys():
        counts = want.setdefault((key[0], key[2]), [0, 0, 0, 0, None])
        if key in old and key in new:
            counts[old[key] != new[key]] += 1
            if old[key] != new[key]:
                counts[4] = max(counts[4] or 0, abs(old[key] - new[key]))
        else:
            counts[2 + (key in old)] += 1
    assert want and {tuple(row)[:2]: list(row)[2:] for row in loads.compare_with_archive(spark, folder).collect()} == want
    swapped = {tuple(row)[:2]: list(row)[2:] for row in observations.changes(*reversed(loaded)).collect()}
    assert swapped == {key: [same, changed, removed, added, most] for key, (same, changed, added, removed, most) in want.items()}


def test_files_below_a_folder(spark, sf_tiny, tmp_path):
    files = {row["path"]: bytes(row["body"]) for row in archive.archive_files(spark, sf_tiny).collect()}
    for path, body in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body)
    assert {row["path"]: bytes(row["body"]) for row in archive.files_below(spark, f"file:{tmp_path}").collect()} == files
