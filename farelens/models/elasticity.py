"""Price elasticity of demand, estimated by panel regression with metro pair and period fixed effects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.totals import ROW_TOTALS
from farelens.keys import METRO_PAIR_KEY
from farelens.operators.facts import aggregate_totals
from farelens.operators.lookup import join_lookup
from farelens.storage import materialize

DISTANCE_BUCKET_COLUMN = "metro_distance_bucket"


def estimate_demand_elasticity(
    quarterly: DataFrame,
    distance_buckets: DataFrame,
    min_pairs: int = 10,
    min_variation: float = 1e-6,
) -> DataFrame:
    """Estimate the slope of log traffic on log fare per distance bucket, with standard errors clustered by metro pair.

    ``distance_buckets`` maps each metro pair to its bucket. An observation is a pair in a period with at least one
    passenger a day and positive revenue. Both fixed effects are removed from traffic and fare, and the slope is fitted
    to the residuals. It is null if fewer than ``min_pairs`` pairs appear in multiple periods, or if the fixed effects
    explain all fare variation.
    """
    observations = (
        aggregate_totals(quarterly, *METRO_PAIR_KEY, "period", "days")
        .filter(ROW_TOTALS.pax_day() >= 1)
        .filter("total_revenue > 0")
    )
    panel = materialize(
        observations.select(
            *METRO_PAIR_KEY,
            "period",
            F.ln(ROW_TOTALS.fares().total).alias("x"),
            F.ln(ROW_TOTALS.pax_day()).alias("y"),
        )
        .join(
            distance_buckets.select(*METRO_PAIR_KEY, DISTANCE_BUCKET_COLUMN).dropna(),
            list(METRO_PAIR_KEY),
        )
        .transform(_demean_by_pair)
        .withColumn(
            "periods",
            F.collect_list("period").over(Window.partitionBy(*METRO_PAIR_KEY)),
        )
    )
    pair_stats = materialize(
        join_lookup(
            panel.drop("periods"),
            _estimate_period_effects(panel),
            [DISTANCE_BUCKET_COLUMN, "period"],
        )
        .withColumns({name: F.col(name) - F.col(f"{name}_effect") for name in "xy"})
        .transform(_demean_by_pair)
        .groupBy(*METRO_PAIR_KEY, DISTANCE_BUCKET_COLUMN)
        .agg(
            F.count("*").alias("observations"),
            F.expr("sum(x * x) AS xx"),
            F.expr("sum(x * y) AS xy"),
        )
    )
    is_estimable = (F.expr("count_if(observations > 1)") >= min_pairs) & (
        F.sum("xx") >= min_variation
    )
    slopes = pair_stats.groupBy(DISTANCE_BUCKET_COLUMN).agg(
        F.when(is_estimable, F.try_divide(F.sum("xy"), F.sum("xx"))).alias("slope")
    )
    return (
        join_lookup(pair_stats, slopes, [DISTANCE_BUCKET_COLUMN])
        .groupBy(DISTANCE_BUCKET_COLUMN)
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("observations").alias("observation_count"),
            F.max("slope").alias("elasticity"),
            F.expr(
                "try_divide(sqrt(sum(pow(xy - slope * xx, 2))), sum(xx)) AS standard_error"
            ),
        )
    )


def _demean_by_pair(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.col(name) - F.avg(name).over(Window.partitionBy(*METRO_PAIR_KEY))
            for name in "xy"
        }
    )


def _estimate_period_effects(panel: DataFrame) -> DataFrame:
    """Estimate the period fixed effects of ``x`` and ``y``.

    With the pair effects eliminated, each distance bucket has one equation per period.
    """

    def solve_normal_equations(entries: pa.Table) -> pa.Table:
        periods, row_indices = np.unique(entries["period"], return_inverse=True)
        col_indices = np.searchsorted(periods, entries["other"])
        matrix = np.zeros((len(periods), len(periods)))
        rhs = np.zeros((len(periods), 2))
        matrix[row_indices, col_indices] = entries["weight"]
        np.add.at(rhs, row_indices, np.column_stack([entries["x"], entries["y"]]))
        x_effect, y_effect = np.linalg.lstsq(matrix, rhs, rcond=1e-11)[0].T
        bucket = entries[DISTANCE_BUCKET_COLUMN][: len(periods)]
        return pa.table(
            {
                DISTANCE_BUCKET_COLUMN: bucket,
                "period": periods,
                "x_effect": x_effect,
                "y_effect": y_effect,
            }
        )

    return (
        panel.selectExpr("*", "size(periods) AS seen", "explode(periods) AS other")
        .groupBy(DISTANCE_BUCKET_COLUMN, "period", "other")
        .agg(
            F.expr("sum(int(period = other) - 1 / seen) AS weight"),
            *(F.expr(f"sum(if(period = other, {name}, 0)) AS {name}") for name in "xy"),
        )
        .groupBy(DISTANCE_BUCKET_COLUMN)
        .applyInArrow(
            solve_normal_equations,
            f"{DISTANCE_BUCKET_COLUMN} double, period bigint, x_effect double, y_effect double",
        )
    )
