"""Shared fixtures: one local Spark session and the sample table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from skyfare.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skyfare-tests-")
    session = build_session(
        master="local[8]", app_name="skyfare-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    """Oracle checks run on the sample tables and on the copy with nulls and repeated rows."""
    return data_dir(request.param)
