"""Shared Spark session and table locations for the tests.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sipsentry-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="sipsentry-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sipsentry-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def table_folder(data_root: str, which: str) -> str:
    """A table folder under the test-data root; skips the test when that folder is absent."""
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables under {data_root}")
    return folder


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return table_folder(data_root, "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the session's checkpoint folder."""
    from sipsentry.session import fresh_folder

    return fresh_folder(spark, "test")
