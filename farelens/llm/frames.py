"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.storage import save_table, new_scratch_path

MAX_BROADCAST_ROWS = 500_000


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage, so the result survives executor loss."""
    return save_table(df, new_scratch_path(df.sparkSession, name))


def broadcast_if_small(
    checkpointed_df: DataFrame, row_weight: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed table if it is small enough; otherwise its join shuffles.

    For rows containing arrays or free text, ``row_weight`` gives each row's size as an equivalent number of narrow rows.
    """
    row_count = (
        checkpointed_df.count()
        if row_weight is None
        else checkpointed_df.agg(F.sum(row_weight)).first()[0] or 0
    )
    return (
        F.broadcast(checkpointed_df)
        if row_count <= MAX_BROADCAST_ROWS
        else checkpointed_df
    )


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a hash of the text, since ids can be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the key as ``doc`` and nest the input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the keys in the ``doc`` column of ``excluded``, preserving all columns."""
    excluded_keys = broadcast_if_small(
        checkpoint_to_parquet(excluded.select("doc"), "unwanted")
    )
    return to_keyed_rows(docs).join(excluded_keys, "doc", "left_anti").select("row.*")


def sample_by_hash(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest 64-bit hash, in hash order, independent of partitioning."""
    # Pre-filter to twice the required fraction of the hash range, so each task sends only a few rows to the sort.
    fraction = 2 * (sample_size + 10) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def coalesce_small_partitions(df: DataFrame, partition_bytes: int) -> DataFrame:
    """Coalesce partitions to about ``partition_bytes`` each without a shuffle, keeping enough to use all cores."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    num_partitions = max(
        estimated_bytes // partition_bytes + 1,
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(min(num_partitions, 2**31 - 1))
