import os
from pathlib import Path

import pytest

from spindlewatch.session import build_session
from spindlewatch.sources.storage import Folder, read_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("spindlewatch-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_tables(
        {"model_bundles": made_up.make_bundles()}, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def small_readings(spark, small_data):
    return read_table(spark, small_data, "sensor_readings")


@pytest.fixture(scope="session")
def medium_readings(spark, medium_data):
    return read_table(spark, medium_data, "sensor_readings")
