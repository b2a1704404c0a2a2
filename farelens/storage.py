"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster the executors would not share it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="farelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared directory that ends in ``name``."""
    return f"{get_shared_dir(spark)}/{uuid.uuid4().hex}-{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, so that later actions never rescan the tickets."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Unlike ``createDataFrame``, this needs no Python workers."""
    rows_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty and prune it from any plan."""
    return create_literal_table(spark, [], schema).limit(0)
