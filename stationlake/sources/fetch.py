"""Fetching of remote files into shared storage, each by one task on an executor.

A file is first written under a name of its own and then renamed, so that a task that is lost, retried or run
twice never leaves a partly written file under the final name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20
TIMEOUT_SECONDS = 60
HEAD_BYTES = 8
OUTCOME_SCHEMA = ("station_id string, url string, file_name string, fetched_at timestamp_ntz, http_status int, "
                  "content_length long, bytes_received long, head_bytes binary, error string")
COLUMNS = [field.split()[0] for field in OUTCOME_SCHEMA.split(", ")]


def _copy(url: str, store: fs.FileSystem, path: str) -> None:
    """Copy the bytes behind a url to `path`, or raise."""
    incoming, received = f"{path}.{uuid.uuid4().hex}.incoming", 0
    with urlopen(url, timeout=TIMEOUT_SECONDS) as source:
        announced = source.headers.get("Content-Length")
        with store.open_output_stream(incoming, compression=None) as target:
            while chunk := source.read(CHUNK_BYTES):
                target.write(chunk)
                received += len(chunk)
    if announced is not None and received != int(announced):
        store.delete_file(incoming)
        raise ConnectionError(f"{received} of {announced} bytes received")
    store.move(incoming, path)


def _outcome(url: str, store: fs.FileSystem, path: str) -> tuple:
    """Make sure that the file is there; returns the columns after file_name."""
    status, error = 200, None
    if store.get_file_info(path).type == fs.FileType.NotFound:
        try:
            _copy(url, store, path)
        except HTTPError as err:
            status, error = err.code, str(err)
        except OSError as err:
            status, error = None, str(err)
    if error:
        return datetime.now(UTC).replace(tzinfo=None), status, None, 0, None, error
    info = store.get_file_info(path)
    with store.open_input_stream(path, compression=None) as stored:
        head = stored.read(HEAD_BYTES)
    return info.mtime.astimezone(UTC).replace(tzinfo=None), status, info.size, info.size, head, None


def fetch_files(manifest: DataFrame, target: str, tasks: int) -> DataFrame:
    """Copy the file of each manifest row into the folder `target`, unless it is there already.

    `manifest` needs station_id, url and file_name; `target` is a URI that all executors can write to, and urls may begin
    with http, https, ftp or file. Returns one row per file in the columns of the download log, whether this run copied the file or an
    earlier one did, so that a repeated task gives the same rows. A file that can't be fetched has an error and is tried again by the next run.
    Rows without url or file_name are skipped. The copies are made when the result is computed.
    """
    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            rows = [(station_id, url, name, *_outcome(url, store, f"{folder.rstrip('/')}/{name}"))
                    for station_id, url, name in zip(batch["station_id"], batch["url"], batch["file_name"])]
            yield pd.DataFrame(rows, columns=COLUMNS).astype({"http_status": "Int32", "content_length": "Int64"})

    wanted = manifest.where("url is not null and file_name is not null").select("station_id", "url", "file_name").dropDuplicates(["file_name"])
    return wanted.repartition(tasks, "file_name").mapInPandas(copies, OUTCOME_SCHEMA)
