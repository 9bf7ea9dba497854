"""Shared fixtures: one local Spark session, the test data folder and DuckDB.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from larchmere.session import checkpoint_root

TABLES = ("price_paid", "housing", "frame_files", "model_outputs", "label_files", "district_colors")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("larchmere-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "10000")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    try:
        checkpoint_root(session)
    except RuntimeError:
        # Only a test machine lacks a shared folder; give it a local one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larchmere-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="larchmere-test-")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_rows(seq):
    rows = [tuple(norm(x) for x in r) for r in seq]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(df, con, sql):
    got = as_rows(df.collect())
    expected = as_rows(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def plan_text(df) -> str:
    """The executed physical plan, with scan metadata untruncated."""
    return df._jdf.queryExecution().executedPlan().toString()
