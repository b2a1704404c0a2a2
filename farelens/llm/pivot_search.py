"""Exact top-k inner-product search using a pivot-distance index (iDistance; Jagadish et al., 2005).

Vectors are keyed and sorted by nearest pivot and distance to that pivot, so any contiguous key range forms a ring
(annulus) around one pivot. By the triangle inequality, the distance from a query to any vector in a ring is at least
the difference between their pivot distances. ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` converts this to a score bound.

The bound prunes at two levels. A query searches its nearest shard first, then only the shards that could beat its
k-th score. Within a shard, it scans rings in descending bound order and stops at the first that cannot beat that
score. Results are exact for any choice of pivots; pruning efficiency depends on how clustered the vectors are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import (
    sample_by_hash,
    broadcast_if_small,
    checkpoint_to_parquet,
)
from farelens.llm.tasks import map_batches

PIVOTS = 64
SAMPLE_SIZE = 4096
SHARD_SIZE = 32_768
RING_SIZE = 256
QUERIES_PER_TASK = 32_768
_QUERIES_AT_ONCE = 1024
_SHARD = ["pivot", "stretch"]
_ROUNDING = 1e-6
_LOWEST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class PivotIndex:
    """A vector index holding the ``pivots``, the keyed vectors (``entries``) and per-shard bounds (``shards``)."""

    pivots: np.ndarray
    entries: DataFrame
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = PIVOTS,
        sample_size: int = SAMPLE_SIZE,
        shard_size: int = SHARD_SIZE,
    ) -> PivotIndex:
        """Index all valid rows of ``vec_id`` and integer ``vector``, fitting the pivots on ``sample_size`` rows.

        Rows are dropped if the id, the vector or a component is null, or if the squared norm exceeds 9e18, where
        scores would overflow 64 bits. Shorter vectors are treated as zero-padded. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors)
        sample = sample_by_hash(valid_df, F.xxhash64("vec_id"), sample_size).toArrow()
        centroids = _fit_kmeans(_to_matrix(sample["vector"]).astype(float), pivots)
        # Including the id in the range key avoids skew from duplicate vectors; the row number caps the shard size.
        range_keys = ["pivot", "distance", "vec_id"]
        sorted_df = (
            _assign_to_pivots(valid_df, centroids, False)
            .repartitionByRange(*range_keys)
            .sortWithinPartitions(*range_keys)
        )
        entries = checkpoint_to_parquet(
            sorted_df.selectExpr(
                "*", f"monotonically_increasing_id() DIV {shard_size} AS stretch"
            ),
            "index",
        )
        shards = entries.groupBy(*_SHARD).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
        )
        return cls(centroids, entries, checkpoint_to_parquet(shards, "shards"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        ring_size: int = RING_SIZE,
        queries_per_task: int = QUERIES_PER_TASK,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

        Queries use the same schema and validation as the indexed table. Ties are broken by the lower id, and rows
        with the query's own id are excluded. Duplicate rows count separately, both as queries and as candidates.
        A query with fewer than ``k`` candidates returns all of them, so an empty index returns no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        assigned_df = _assign_to_pivots(
            _filter_valid_vectors(queries), self.pivots, True
        ).withColumnRenamed("vec_id", "query_id")
        queries_df = checkpoint_to_parquet(
            assigned_df.withColumn("query_no", F.monotonically_increasing_id()),
            "queries",
        )
        shards = broadcast_if_small(self.shards)
        search_shards = partial(
            self._visit, k=k, ring_size=ring_size, queries_per_task=queries_per_task
        )

        shard_gap = F.greatest(
            F.col("inner") - F.col("distance"), F.col("distance") - F.col("outer")
        )
        nearest_shards = (
            queries_df.join(shards, "pivot")
            .groupBy("query_no")
            .agg(F.min_by("stretch", shard_gap).alias("stretch"))
        )
        first_pass_queries = checkpoint_to_parquet(
            queries_df.join(nearest_shards, "query_no"), "queries"
        )
        first_pass_results = checkpoint_to_parquet(
            search_shards(first_pass_queries), "neighbours"
        )

        thresholds = first_pass_results.groupBy("query_no").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        upper_bound = _score_upper_bound(
            *map(F.col, ("norm", "distance", "inner", "outer", "longest")),
            maximum=F.greatest,
        )
        second_pass_queries = (
            first_pass_queries.withColumn("home", F.struct(*_SHARD))
            .drop(*_SHARD, "distance")
            .join(thresholds, "query_no", "left")
            .select("*", F.posexplode("distances").alias("pivot", "distance"))
            .join(shards, "pivot")
            .filter(
                (F.struct(*_SHARD) != F.col("home"))
                & (F.col("floor").isNull() | (upper_bound >= F.col("floor")))
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
        )
        ranked_df = first_pass_results.union(search_shards(second_pass_queries)).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def _visit(
        self, routed_queries: DataFrame, k: int, ring_size: int, queries_per_task: int
    ) -> DataFrame:
        """Search each shard for the queries routed to it, salting hot shards across several tasks."""
        salt_counts = routed_queries.groupBy(*_SHARD).agg(
            F.ceil(F.count("*") / queries_per_task).alias("blocks")
        )
        salt_counts = broadcast_if_small(checkpoint_to_parquet(salt_counts, "loads"))
        threshold = (
            F.coalesce("floor", F.lit(_LOWEST))
            if "floor" in routed_queries.columns
            else F.lit(_LOWEST)
        )
        salted_queries = routed_queries.join(salt_counts, _SHARD).select(
            F.struct(
                *_SHARD, F.pmod(F.xxhash64("query_no"), "blocks").alias("block")
            ).alias("task"),
            *(
                "query_no",
                "query_id",
                "vector",
                "norm",
                "distance",
                threshold.alias("floor"),
            ),
        )
        replicated_entries = self.entries.join(salt_counts, _SHARD).selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        replicated_entries = replicated_entries.select(
            F.struct(*_SHARD, "block").alias("task"),
            "vec_id",
            "vector",
            "norm",
            "distance",
        )
        cogrouped = salted_queries.groupBy("task").cogroup(
            replicated_entries.groupBy("task")
        )
        return cogrouped.applyInArrow(
            lambda queries, shard: _search_shard(queries, shard, k, ring_size),
            "query_no bigint, query_id bigint, vec_id bigint, score bigint",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & (squared_norm <= 9e18))


def _score_upper_bound(
    norm, distance, inner_radius, outer_radius, max_norm, maximum: Callable
):
    """Return an upper bound on a query's score in a ring, allowing for rounding error. Accepts arrays or columns."""
    gap = maximum(inner_radius - distance, distance - outer_radius) - _ROUNDING * (
        norm + max_norm + outer_radius
    )
    gap = maximum(gap, gap * 0)
    return ((norm * norm + max_norm * max_norm) * (1 + _ROUNDING) - gap * gap) / 2


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors), np.int64)
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * _products(points, pivots)
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_kmeans(
    sample: np.ndarray, n_clusters: int, n_iterations: int = 8
) -> np.ndarray:
    if not sample.size:
        return np.zeros((1, 1))
    centroids = sample[:n_clusters]
    for _ in range(n_iterations):
        assignments = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


def _assign_to_pivots(
    vectors: DataFrame, pivots: np.ndarray, include_all_distances: bool
) -> DataFrame:
    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"]).astype(float)
            distances = _pairwise_distances(points, pivots)
            new_columns = {
                "norm": np.linalg.norm(points, axis=1),
                "pivot": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            if include_all_distances:
                new_columns["distances"] = pa.array(
                    list(distances), pa.list_(pa.float64())
                )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **new_columns}
            )

    schema = (
        "vec_id bigint, vector array<bigint>, norm double, pivot int, distance double"
    )
    return map_batches(
        vectors,
        assign_batches,
        schema + ", distances array<double>" * include_all_distances,
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, ring_size: int
) -> pa.Table:
    shard = shard.sort_by("distance")
    ids, distance, norm = (
        shard[name].to_numpy() for name in ("vec_id", "distance", "norm")
    )
    ring_starts = np.arange(0, len(ids), ring_size)
    ring_stats = (
        distance[ring_starts],
        np.maximum.reduceat(distance, ring_starts),
        np.maximum.reduceat(norm, ring_starts),
    )
    # Doubles are much faster, and exact as long as no partial sum can exceed 2**53.
    dtype = float if pc.max(queries["norm"]).as_py() * norm.max() < 2**52 else np.int64
    points = _to_matrix(shard["vector"]).astype(dtype)

    results = []
    for batch in queries.to_batches(_QUERIES_AT_ONCE):
        upper_bounds = _score_upper_bound(
            *(batch[name].to_numpy()[:, None] for name in ("norm", "distance")),
            *ring_stats,
            np.maximum,
        )
        query_idx, vec_id, score = _search_rings(
            batch, upper_bounds, ids, points, k, ring_size
        )
        query_keys = batch.select(["query_no", "query_id"]).take(query_idx)
        results.append(
            query_keys.append_column("vec_id", pa.array(vec_id)).append_column(
                "score", pa.array(score)
            )
        )
    return pa.Table.from_batches(results)


def _search_rings(
    batch: pa.RecordBatch,
    upper_bounds: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
    ring_size: int,
) -> np.ndarray:
    """Return each query's top ``k`` in a shard as three rows: query index in ``batch``, vector id and score."""
    vectors = _to_matrix(batch["vector"]).astype(points.dtype)
    query_ids = batch["query_id"].to_numpy()
    thresholds = batch["floor"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    active = np.arange(len(upper_bounds))
    for next_ring in np.argsort(-upper_bounds, axis=1, kind="stable").T:
        active = active[upper_bounds[active, next_ring[active]] >= thresholds[active]]
        if not len(active):
            break
        candidates = [top_k]
        for ring in np.unique(next_ring[active]):
            query_idx = active[next_ring[active] == ring]
            ring_slice = slice(ring * ring_size, (ring + 1) * ring_size)
            scores = _products(vectors[query_idx], points[ring_slice]).astype(np.int64)
            row, column = np.nonzero(
                (scores >= thresholds[query_idx, None])
                & (ids[ring_slice] != query_ids[query_idx, None])
            )
            candidates.append(
                np.array([query_idx[row], ids[ring_slice][column], scores[row, column]])
            )
        top_k = np.concatenate(candidates, axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k
