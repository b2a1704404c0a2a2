"""Tests for top-k vector search with the pivot index, checked against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from farelens.llm import pivot_search
from farelens.llm.pivot_search import PivotIndex
from farelens.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tests.llm.corpus import to_multiset, run_duckdb_query, table


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_knn(queries, rows, k):
    neighbours = Counter()
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        )
    return neighbours


def test_handles_clusters_ties_and_skew_across_shards(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-50, 50, (6, 3))[rng.integers(6, size=600)] + rng.integers(
        -3, 4, (600, 3)
    )
    points[::3] = points[0]
    rows = list(zip(rng.permutation(600).tolist(), points.tolist()))
    queries = [*rows[:60], (1000, [0, 0, 0])]
    index = PivotIndex.build(
        make_vectors_df(spark, rows), pivots=5, sample_size=50, shard_size=64
    )
    result_df = index.search(
        make_vectors_df(spark, queries), 7, ring_size=8, queries_per_task=16
    )
    assert to_multiset(result_df) == brute_force_knn(queries, rows, 7)
    assert max(to_multiset(index.entries, "pivot", "stretch").values()) <= 64


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    int32_max = 2**31 - 1
    valid_rows = [
        (1, [int32_max, 1]),
        (2, [int32_max, 2]),
        (3, [int32_max, 3]),
        (4, []),
        (5, [1, 2, 3]),
        (6, [-1]),
        (6, [-1]),
        (6, [4]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1, 1]), (7, None), (8, [1, None]), (9, [2**40, 0])]
    )
    assert to_multiset(
        PivotIndex.build(vectors_df).search(vectors_df, 10)
    ) == brute_force_knn(valid_rows, valid_rows, 10)


def test_empty_index_returns_no_rows(spark):
    assert (
        PivotIndex.build(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1])]), 3)
        .isEmpty()
    )


def test_shard_search_prunes_distant_rings(monkeypatch):
    angles = np.linspace(0, np.pi, 1000)
    points = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        int
    )
    index_columns = {
        "norm": np.linalg.norm(points, axis=1),
        "distance": np.linalg.norm(points - points[0], axis=1),
    }
    shard = pa.table(
        {"vec_id": np.arange(1000), "vector": list(points), **index_columns}
    )
    query = pa.table(
        {
            **shard.slice(300, 1).to_pydict(),
            "query_no": [0],
            "query_id": [300],
            "floor": [-(2**63)],
        }
    )
    scored_counts = []
    monkeypatch.setattr(
        pivot_search,
        "_products",
        lambda left, right: scored_counts.append(len(right)) or left @ right.T,
    )

    result = pivot_search._search_shard(query, shard, k=4, ring_size=10)

    expected = brute_force_knn([(300, points[300])], list(enumerate(points)), 4)
    assert result["vec_id"].to_pylist() == [vec_id for _, _, vec_id, _ in expected]
    assert sum(scored_counts) <= 50


def test_job_floors_components_and_skips_invalid_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, -0.0001]),
        (1, [0.5, 1]),
        (2, [nan, 1]),
        (3, [-inf, 1]),
        (100, None),
        (200, [None, 1]),
    ]
    table(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert to_multiset(nearest_vectors(spark, str(tmp_path))) == {
        (0, 1, 1, 1024 * 512 - 1024): 1
    }


def test_job_matches_reference_sql(spark, small):
    result_df = nearest_vectors(spark, small)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result_df) == run_duckdb_query(NEAREST_VECTORS_SQL, small) != {}
