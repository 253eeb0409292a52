"""Fetching of station files from a folder that stands for the remote archive."""

from __future__ import annotations

from pathlib import Path

from stationlake.plans import checks, downloads
from stationlake.sources import archive, fetch


def _laid_out(spark, folder, root):
    files = {row["path"]: bytes(row["body"]) for row in archive.archive_files(spark, folder).collect()}
    for path, body in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(body)
    return {path.rsplit("/", 1)[-1]: body for path, body in files.items() if path.startswith("daily/")}


def test_station_files_are_fetched_once(spark, sf_tiny, tmp_path):
    offered = _laid_out(spark, sf_tiny, tmp_path / "remote")
    base = f"file://{tmp_path}/remote/daily/by_station/"
    wanted = {row["file_name"] for row in checks.station_manifest(spark, sf_tiny, base).collect()}
    first = {row["file_name"]: row for row in downloads.fetch_station_files(spark, sf_tiny, base, tasks=4).collect()}
    assert first.keys() == wanted and wanted & offered.keys() and wanted - offered.keys()
    store = Path(downloads.station_files_folder(spark, sf_tiny).removeprefix("file:"))
    for name, row in first.items():
        if name in offered:
            assert (row["error"], row["bytes_received"], bytes(row["head_bytes"])) == (None, len(offered[name]), offered[name][:8])
        else:
            assert row["error"] and row["bytes_received"] == 0
    assert {f.name: f.read_bytes() for f in store.iterdir() if not f.name.startswith(".")} == {n: offered[n] for n in wanted & offered.keys()}

    # made up for the test: the archive changes a file and adds one; only the new one is copied
    kept, added = sorted(wanted & offered.keys())[0], sorted(wanted - offered.keys())[0]
    (tmp_path / "remote/daily/by_station" / kept).write_bytes(b"changed")
    (tmp_path / "remote/daily/by_station" / added).write_bytes(b"new")
    again = {row["file_name"]: row for row in downloads.fetch_station_files(spark, sf_tiny, base, tasks=3).collect()}
    assert again.pop(added)["bytes_received"] == 3 and (store / kept).read_bytes() == offered[kept]
    assert all(again[name] == first[name] for name in wanted & offered.keys())


def test_manifest_rows_without_url_and_repeated_ones(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"")
    rows = [("s", f"file://{tmp_path}/a", "a"), ("s", f"file://{tmp_path}/a", "a"), ("t", None, "b"), ("u", f"file://{tmp_path}/a", None)]
    manifest = spark.createDataFrame(rows, "station_id string, url string, file_name string")
    got = fetch.fetch_files(manifest, f"file://{tmp_path}/kept", 2).collect()
    assert [(r["file_name"], r["bytes_received"], r["error"]) for r in got] == [("a", 0, None)]
    assert fetch.fetch_files(manifest.limit(0), f"file://{tmp_path}/kept", 2).collect() == []
