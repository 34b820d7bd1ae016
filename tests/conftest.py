"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from vouchbook.session import session_builder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a DST time zone; results must not depend on the session time zone."""
    # On tables this small the JVM's optimising compiler costs more time than it saves.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    java_options += f" -Dderby.system.home={tmp_path_factory.mktemp('database')}"
    session = (
        session_builder("vouchbook-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``sf0.01`` to its data directory."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return lambda scale_factor: os.path.join(data_dir, scale_factor)
