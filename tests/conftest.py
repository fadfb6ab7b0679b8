"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest

from millrace import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.hadoop.fs.viewfs.mounttable.store.link./mounted": tmp_path_factory.mktemp(
                "mounted"
            ).as_uri(),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def work(tmp_path) -> str:
    """Return a working directory path that requires URI escaping."""
    return str(tmp_path / "work é+1")


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(sample_data, tmp_path_factory) -> str:
    return awkward_tables.write(
        sample_data / "sf0.001",
        tmp_path_factory.mktemp("awkward"),
        awkward_tables.ROWS_BY_TABLE,
    )


@pytest.fixture(scope="session")
def empty_tables(sample_data, tmp_path_factory) -> str:
    empty_rows_by_table = dict.fromkeys(awkward_tables.ROWS_BY_TABLE, [])
    return awkward_tables.write(
        sample_data / "sf0.001", tmp_path_factory.mktemp("empty"), empty_rows_by_table
    )
