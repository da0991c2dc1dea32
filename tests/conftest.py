"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barolake.session import get_spark
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, which must not affect results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("barolake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_dataset_path(name: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{data_dir}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
