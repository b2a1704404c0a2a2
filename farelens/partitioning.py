"""Repartitioning helpers that keep partition sizes bounded as data volume grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 200_000
KEY_COUNTERS = 1024
MAX_OVERFILL = 3


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition up to ``size`` rows by ``keys``, targeting at most ``ROWS_PER_PARTITION`` rows per partition.

    Window functions and high-cardinality aggregations hold an entire partition in memory. By default, Spark creates
    at most ``spark.sql.shuffle.partitions`` partitions and coalesces them by compressed size, which is a fraction of
    their in-memory size. Downstream windows and aggregations whose keys include ``keys`` need no further shuffle.
    """
    if size <= ROWS_PER_PARTITION:
        return rows.repartition(*keys)
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(size / ROWS_PER_PARTITION), default_parallelism), *keys
    )


def repartition_and_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)``, optimized for mostly unique keys.

    Map-side aggregation of such rows holds a whole input split in memory without reducing the shuffle, so they are
    repartitioned first. That alone would send all rows of a skewed key to one task, so a first pass counts rows in a
    fixed number of hash buckets, and rows in any oversized buckets use a regular aggregation instead.
    """
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_COUNTERS))
    bucket_counts = dict(rows.groupBy(hash_bucket).count().collect())
    skew_threshold = max(
        ROWS_PER_PARTITION, 2 * sum(bucket_counts.values()) / KEY_COUNTERS
    )
    is_skewed = hash_bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    )
    non_skewed_df = _repartition_for_bypass_merge(
        rows.filter(~is_skewed),
        sum(count for count in bucket_counts.values() if count <= skew_threshold),
        *keys,
    )
    skewed_df = rows.filter(is_skewed)
    return (
        non_skewed_df.groupBy(*keys)
        .agg(*aggregates)
        .unionByName(skewed_df.groupBy(*keys).agg(*aggregates))
    )


def _repartition_for_bypass_merge(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition with ``spread``, allowing partitions up to ``MAX_OVERFILL`` times larger if that avoids a shuffle sort.

    Up to the bypass merge threshold, tasks stream rows to the shuffle files. With more partitions, they buffer and sort.
    """
    bypass_threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    max_bypass_rows = bypass_threshold * ROWS_PER_PARTITION
    return spread(
        rows,
        (
            max_bypass_rows
            if max_bypass_rows < size <= MAX_OVERFILL * max_bypass_rows
            else size
        ),
        *keys,
    )
