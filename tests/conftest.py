"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.helpers import LARGE_SCALE_CONF
from webtally.runtime import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    """Return a directory of sample tables large enough to measure the accuracy of estimates."""
    return f"{data_root}/{request.param}"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
