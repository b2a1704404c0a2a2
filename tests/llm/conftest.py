"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three shuffle partitions: iterative operators run many tiny stages, and three still exercise every shuffle."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "3")
    yield
    spark.conf.set(config_key, original_value)
