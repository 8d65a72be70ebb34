"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tests.odd_feeds import write_dirty_feeds
from wattloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The test data spans a DST transition in this zone, which exposes any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Europe/Helsinki",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_dirty_feeds(tmp_path_factory.mktemp("odd-feeds"))
