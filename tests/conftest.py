"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
Hot-key slicing is switched on at a tiny slice size, so every sequence and
as-of job in the tests also runs its multi-slice path.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from repayflow.session import SEGMENT_ROWS_CONF

TEST_SLICE_ROWS = 25


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="repayflow-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("repayflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config(SEGMENT_ROWS_CONF, str(TEST_SLICE_ROWS))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables("sf0.001")
