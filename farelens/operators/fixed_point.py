"""Distributed solver for ``value = base + weighted sum of in-neighbour values`` on a graph."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.lookup import join_lookup
from farelens.storage import materialize

STEPS_PER_CHECKPOINT = 10
# Nodes with a higher out-degree are salted to spread their edges across several tasks.
LINKS_PER_TASK = 20_000


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve for the ``value`` of each node, given ``nodes(node, base)`` and ``edges(source, target, weight)``.

    Each node's outgoing weights must sum to less than 1, which guarantees a unique solution. The solver converges
    when the L1 norm of the residual is at most ``tolerance`` times the L1 norm of the base values.

    Propagating the residual along the edges reduces it at every step, but convergence is slow on tightly
    clustered graphs. Every few steps, the residuals are therefore combined by least squares (restarted GMRES),
    and the combination replaces the last iterate if its residual is smaller.
    """
    salt_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.ceil(F.count("*") / LINKS_PER_TASK).alias("salts")
    )
    nodes = materialize(nodes.join(salt_counts, "node", "left").fillna({"salts": 1}))
    salted_edges = join_lookup(
        edges, nodes.selectExpr("node AS source", "salts"), ["source"]
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), salts) AS salt",
        "target",
        "weight",
        "false AS is_loop",
    )
    # Self-loops carry each node's state to the next step, so each step reads its input only once.
    edges = materialize(
        salted_edges.union(nodes.selectExpr("node", "0", "node", "0D", "true"))
    )
    state = nodes.selectExpr("node", "salts", "0D AS value", "base AS residual_0")
    residual_norm, has_skew = nodes.selectExpr(
        "coalesce(sum(abs(base)), 0D)", "max(salts) > 1"
    ).first()
    # Joining on the salt costs a second shuffle per step, so only do it when the graph is skewed.
    join_keys = ["source", "salt"] if has_skew else ["source"]
    threshold = tolerance * residual_norm
    while residual_norm > threshold:
        for step in range(STEPS_PER_CHECKPOINT):
            state = _propagate_residuals(state, edges, join_keys, step)
        state = materialize(state)
        candidate_weights = [
            np.ones(STEPS_PER_CHECKPOINT),
            _solve_residual_weights(state),
        ]
        norms = state.agg(
            *(F.sum(F.abs(_updated_residual(weights))) for weights in candidate_weights)
        ).first()
        residual_norm, weights = min(
            zip(norms, candidate_weights), key=lambda candidate: candidate[0]
        )
        value = F.col("value") + _combine_residuals(weights)
        state = state.select(
            "node",
            "salts",
            value.alias("value"),
            _updated_residual(weights).alias("residual_0"),
        )
    return state.select("node", "value")


def _propagate_residuals(
    state: DataFrame, edges: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    state_cols = ["salts", "value", *(f"residual_{i}" for i in range(step + 1))]
    sources = state.selectExpr(
        "node AS source", "explode(sequence(0, salts - 1)) AS salt", *state_cols
    )
    return (
        edges.join(sources.hint("shuffle_hash"), join_keys)
        .groupBy(F.col("target").alias("node"))
        .agg(
            *(F.expr(f"sum(if(is_loop, {name}, 0)) AS {name}") for name in state_cols),
            F.expr(f"sum(weight * residual_{step}) AS residual_{step + 1}"),
        )
    )


def _solve_residual_weights(state: DataFrame) -> np.ndarray:
    """Return the least-squares weight of each step's residual in the update that minimizes the new residual."""
    size = STEPS_PER_CHECKPOINT + 1
    row_idx, col_idx = np.triu_indices(size)
    dot_products = state.selectExpr(
        *(f"sum(residual_{i} * residual_{j})" for i, j in zip(row_idx, col_idx))
    ).first()
    if not all(map(math.isfinite, dot_products)):
        raise ValueError("Bases and link weights must be finite")
    gram = np.zeros((size, size))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = dot_products
    # Adding one step's residual to the values replaces that residual with the next step's.
    diff_matrix = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    normal = diff_matrix.T @ gram @ diff_matrix
    scale = np.sqrt(np.where(np.diag(normal) > 0, np.diag(normal), 1.0))
    return (
        np.linalg.lstsq(
            normal / np.outer(scale, scale),
            diff_matrix.T @ gram[0] / scale,
            rcond=1e-14,
        )[0]
        / scale
    )


def _updated_residual(weights: np.ndarray) -> Column:
    return _combine_residuals(np.append(1.0, weights) - np.append(weights, 0.0))


def _combine_residuals(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{float(weight)!r}D * residual_{step}"
            for step, weight in enumerate(weights)
        )
    )
