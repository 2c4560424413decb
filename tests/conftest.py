"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.oracle import duckdb_over


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bazaar-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("bazaar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    return odd if os.path.isdir(odd) else data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)
