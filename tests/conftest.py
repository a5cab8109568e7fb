"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def normalise(value):
    """Make Spark and DuckDB values comparable: round floats, unify numbers."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in ("race_results", "race_calendar", "driver_roster", "team_roster", "feed_documents"):
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in cur.fetchall()), key=repr)
    return cols, rows
