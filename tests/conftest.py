"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session, create_small_dataframe
from skyledger.sources.folder import Folder
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. No result should depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return str(write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, *rows: create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that builds a named ``Folder`` under the test's temporary directory."""
    return lambda name: Folder(spark, tmp_path / name)
