"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LINE_TABLES = [
    "score_lines",
    "score_resends",
    "roster_lines",
    "person_lines",
    "address_lines",
    "point_lines",
    "center_lines",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortkit-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return f"{data_root}/odd"


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="cohortkit-out-", dir="/tmp") + "/out"


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every line table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[str]:
    """Rows as sorted text with floats rounded, for order-free multiset comparison."""
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


def assert_matches_sql(df, sql: str, sf_dir: str) -> None:
    got = rows_of(df.collect())
    want = rows_of(duck(sf_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
