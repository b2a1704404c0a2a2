"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "score",
    "label",
    "count",
    "lines",
    "n_tokens",
    "rank",
    "host",
    "term",
    "node",
    "a.b",
)
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n"),
    (None, "a text whose id is missing"),
    (903, "a row that came twice"),
    (903, "a row that came twice"),
    (904, "one id"),
    (904, "with two texts"),
    (905, "Ünḯcode 日本語 \U0001f600 \x00 no break"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, adding extra columns whose names collide with those the operators use."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    ]
    return spark.createDataFrame(arrow_table, struct_type).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, label int")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random pseudo-words, with about a third of the words being stop words."""
    syllables = "ba de fi go lu ma ne pi ro su ta ve wi xo zu an er ing".split()
    stop_words = "the of and to a in is it".split()
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )
    return " ".join(words)


def run_duckdb_query(query: str, data_dir: str) -> Counter:
    """Run a DuckDB query against the corpus tables in `data_dir` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(query).fetchall())
