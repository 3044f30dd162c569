"""Shared fixtures for Spark sessions and input directories."""

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from tests import messy_logs
from weekledger import tuning
from weekledger.session import build_session
from weekledger.warehouse.layout import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# Force large-table query plans on small inputs, and use a time zone with daylight saving time.
LARGE_SCALE_CONF = {
    tuning.MIN_SLICE_ROWS: "10",
    tuning.MAX_BROADCAST_ROWS: "0",
    tuning.MIN_DAY_ROWS: "20",
    tuning.FILE_ROWS: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override the session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def spark_as_if_large(spark) -> SparkSession:
    """Create a separate session with `LARGE_SCALE_CONF` for work shared across tests."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse with an empty input directory."""
    (tmp_path / "input").mkdir()
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "input"))


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy_logs.write(tmp_path_factory.mktemp("messy"))
