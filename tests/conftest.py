"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from skyledger.session import create_session
from skyledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "skyledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to catch expressions that apply the session time zone to wall-clock times.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of realistic test tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many ties, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward_dir", "data_dir"])
def any_dir(request) -> str:
    """Parametrize a test over both data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
