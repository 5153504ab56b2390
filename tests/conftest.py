"""Shared fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from voltmere.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("voltmere-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def set_conf(key: str, value: object) -> None:
        overridden_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    """Generate synthetic edge-case tables, skewed so one device has a third of the samples."""
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    odd: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
