"""Shared fixtures: one local Spark session and the test tables folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from vitrina.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitrina-test-")
    session = build_session(
        master="local[4]", app_name="vitrina-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
