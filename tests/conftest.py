"""Shared fixtures: the Spark session, sample data directories and example settings."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farelens import Settings
from farelens.session import get_session
from farelens.sources.settings_json import settings_from_json
from tests.builders import EXAMPLE_SETTINGS
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, so explain output, class loading and JIT compilation dominate the runtime.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows added."""
    return write_tables_with_edge_cases(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def settings(spark: SparkSession) -> Settings:
    return settings_from_json(spark, EXAMPLE_SETTINGS.read_text())
