"""Shared fixtures: one local Spark session, the test tables, and DuckDB views of them."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["station_msgs", "weather_msgs", "alert_msgs", "station_docs", "weather_docs", "status_history"]


def _root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The checkpoint folder comes from spark.checkpoint.dir when the environment
    # sets it; otherwise the library gives a local session a fresh folder.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dockpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duck_for(sf001)
    yield con
    con.close()
