"""Shared fixtures: one local Spark session, the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from thermocast.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    # tests name their own scratch checkpoint folder
    scratch = tempfile.mkdtemp(prefix="thermocast-test-")
    s = build_session("local[*]", 8, "thermocast-tests",
                      {"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    s.sparkContext.setCheckpointDir(scratch)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="thermocast-run-")
