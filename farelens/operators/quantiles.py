"""Exact weighted quantiles per group, computed without sorting entire groups.

The first pass builds a histogram of logarithmic slices per group and keeps the slices that contain a quantile.
If such a slice has one distinct value, as in most small groups, that value is the quantile. Slices with too
many rows for one task are subdivided until they fit. The final pass sorts only the values in the remaining
slices. Every pass uses map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_add, exact_sum, safe_ratio
from farelens.operators.lookup import join_lookup
from farelens.storage import materialize

# Values in the same initial bin are within about 6% of each other.
BINS_PER_LOG_UNIT = 16
SUB_BINS_PER_SPLIT = 4096
# Splitting requires a full scan, so only split a slice once its values could occupy a few hundred megabytes.
MAX_SLICE_ROWS = 10_000_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_expr: str = "1",
    sum_exprs: Mapping[str, str] | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight fraction reaches each of ``levels``.

    Keys and values must not be null and weights must be positive. The result also includes ``row_count``,
    ``total_weight`` and the sum of each SQL expression in ``sum_exprs``, which saves callers another pass.
    """
    binned = df.withColumn(
        "bin",
        F.expr(
            f"floor(sign({value_col}) * log1p(abs({value_col})) * {BINS_PER_LOG_UNIT})"
        ),
    )
    bin_key = [*keys, "bin"]
    slice_aggs = [
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        F.count("*").alias("slice_rows"),
        exact_sum(weight_expr).alias("slice_weight"),
    ]

    def get_slice_rows(selected_slices: DataFrame) -> DataFrame:
        bounds = selected_slices.select(*bin_key, "slice", "lowest", "highest")
        return join_lookup(binned, bounds, bin_key).filter(
            f"{value_col} BETWEEN lowest AND highest"
        )

    sum_exprs, group_window = sum_exprs or {}, Window.partitionBy(*keys)
    totals = {
        "row_count": F.sum("slice_rows").over(group_window),
        "total_weight": exact_sum("slice_weight", group_window),
    }
    totals |= {name: exact_sum(name, group_window) for name in sum_exprs}
    bins = binned.groupBy(*bin_key).agg(
        *slice_aggs, *(exact_sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    slices = _select_quantile_slices(
        bins.withColumns(totals | {"below": F.lit(0.0)}), keys, levels.values()
    )

    needs_split = F.expr(f"lowest < highest AND slice_rows > {max_slice_rows}")
    while not slices.filter(needs_split).isEmpty():
        sub_bin = F.expr(
            f"floor(({value_col} - lowest) / (highest - lowest) * {SUB_BINS_PER_SPLIT}) AS part"
        )
        sub_slices = (
            get_slice_rows(slices.filter(needs_split))
            .groupBy("slice", sub_bin)
            .agg(*slice_aggs)
            .drop("part")
        )
        sub_slices = sub_slices.join(
            slices.select("slice", *bin_key, "below", *totals), "slice"
        )
        slices = _select_quantile_slices(
            sub_slices.unionByName(slices.filter(~needs_split)),
            ["slice"],
            levels.values(),
        )

    cumulative_weights = (
        get_slice_rows(slices.filter("lowest < highest"))
        .groupBy("slice", value_col)
        .agg(exact_sum(weight_expr).alias("at_value"))
        .withColumn(
            "so_far",
            exact_sum("at_value", Window.partitionBy("slice").orderBy(value_col)),
        )
    )
    cdf = safe_ratio("below + coalesce(so_far, slice_weight)", "total_weight")
    candidate = F.coalesce(value_col, "lowest")
    return (
        slices.join(cumulative_weights, "slice", "left")
        .groupBy(*keys, *totals)
        .agg(
            *(
                F.min(F.when(cdf >= level, candidate)).alias(name)
                for name, level in levels.items()
            )
        )
    )


def _select_quantile_slices(
    slices: DataFrame, parent_keys: Sequence[str], levels: Collection[float]
) -> DataFrame:
    """Keep the slices that contain a quantile and assign each a unique ID.

    On input, ``below`` is the cumulative weight below the parent range; on output, it is the weight below each slice.
    """
    preceding_window = (
        Window.partitionBy(*parent_keys)
        .orderBy("lowest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cdf_start = safe_ratio("below", "total_weight")
    cdf_end = safe_ratio("below + slice_weight", "total_weight")
    return materialize(
        slices.withColumn("in_siblings", exact_sum("slice_weight", preceding_window))
        .withColumn("below", exact_add("below", "in_siblings"))
        .filter(
            reduce(or_, ((cdf_start < level) & (cdf_end >= level) for level in levels))
        )
        .withColumn("slice", F.monotonically_increasing_id())
        .drop("in_siblings")
    )
