"""Connected components by iterative graph contraction, without collecting data to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import broadcast_if_small, checkpoint_to_parquet


def merge_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``vertices`` so components connected by ``edges`` (``one``, ``other``) share one ``component`` label.

    In each iteration, every component adopts the label with the lowest hash among itself and its neighbours. Stars
    and cliques of any size converge in one or two iterations, and chains in roughly O(log n).
    """
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        endpoints = F.array("one", "other")
        min_hash_label = F.when(
            F.xxhash64("one") < F.xxhash64("other"), F.col("one")
        ).otherwise(F.col("other"))
        candidates = edges.select(
            F.explode(endpoints).alias("old"), min_hash_label.alias("offer")
        )
        new_labels = candidates.groupBy("old").agg(
            F.min_by("offer", F.xxhash64("offer")).alias("new")
        )
        label_mapping = broadcast_if_small(
            checkpoint_to_parquet(new_labels.filter("old != new"), "renames")
        )
        vertices = _relabel_components(vertices, "component", label_mapping)
        edges = _deduplicate_edges(
            _relabel_components(
                _relabel_components(edges, "one", label_mapping), "other", label_mapping
            )
        )
    return vertices


def _relabel_components(
    df: DataFrame, label_col: str, label_mapping: DataFrame
) -> DataFrame:
    joined = df.join(
        label_mapping.withColumnRenamed("old", label_col), label_col, "left"
    )
    return joined.withColumn(label_col, F.coalesce("new", label_col)).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return checkpoint_to_parquet(canonical_edges.distinct(), "links")
