"""Shared fixtures: one local Spark session, the test tables and an SQL comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from stationlake.session import WAREHOUSE_KEY, build_session

PROJECT_TABLES = ["observation_lines", "fetch_log", "station_registry", "city_list", "country_outline"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="6g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-test-ckpt-"))
    session.conf.set(WAREHOUSE_KEY, tempfile.mkdtemp(prefix="stationlake-test-wh-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(input_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(input_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, (dict, list, tuple)):
        return (2, repr(v))
    return (3, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, float_tol: float = 1e-9) -> int:
    """Compare a Spark result with an SQL result as multisets of rows; return the count."""
    duck = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck.columns], (
        spark_df.columns, duck.columns)
    left = sorted(rows_of_spark(spark_df), key=lambda r: tuple(_norm(v) for v in r))
    right = sorted(duck.fetchall(), key=lambda r: tuple(_norm(v) for v in r))
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(left)
