"""Assertion helpers for DataFrame contents and physical plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import SCHEMAS

# Matches Cartesian products, nested loop joins, Python and pandas UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|windowspecdefinition\(specifiedwindow"
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    cursor = connect_duckdb(data_dir).execute(sql)
    assert actual_df.columns == [column[0] for column in cursor.description]
    expected_rows = cursor.fetchall()
    assert expected_rows, "A comparison of two empty results proves nothing"
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order: doubles to nine significant digits, everything else exactly."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that, on exit, holds the physical plan of each DataFrame checkpointed or collected in the block."""
    df_class, plans = type(spark.range(0)), []
    with (
        mock.patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as checkpoint_spy,
        mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy,
    ):
        yield plans
    plans += (
        get_physical_plan(call.args[0])
        for call in checkpoint_spy.call_args_list + collect_spy.call_args_list
    )


@contextmanager
def assert_scalable_plans(spark: SparkSession) -> Iterator[None]:
    with recorded_plans(spark) as plans:
        yield
    assert not UNSCALABLE_PLAN_PATTERN.findall("".join(plans))


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Sort by strings and integers first, so floating-point error only affects the order of otherwise equal rows."""
    exact_values = [repr(value) for value in row if isinstance(value, (str, int))]
    return (
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        [v is None for v in row],
    )
