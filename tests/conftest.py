"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shoppulse.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.support import append_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a DST time zone to catch results that depend on the session zone."""
    session = (
        session_builder("shoppulse-tests")
        .master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder with the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, pa.Table]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_data(
    awkward: dict[str, pa.Table], tmp_path_factory: pytest.TempPathFactory
) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in awkward.items():
        append_table_file(data_dir, name, table)
    return str(data_dir)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
