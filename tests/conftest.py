"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# The folder that holds sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="checkpoint-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="logweave-test-")
