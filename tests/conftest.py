"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tables_root: str) -> str:
    path = os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlake-test-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.marketlake.output.dir", os.path.join(scratch, "outputs"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
