"""Shared fixtures: one local Spark session and the test-data folder."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from caresheet.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The shared folder can only be set as a session starts; build_session then configures that session.
    (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
     .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="caresheet-tests-")).getOrCreate())
    session = build_session("caresheet-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="caresheet-test-")
