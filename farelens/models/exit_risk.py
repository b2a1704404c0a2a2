"""Predict which carriers are likely to exit which markets."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, daily_rate, plain_sum
from farelens.keys import MARKET_KEY
from farelens.operators.facts import collect_periods
from farelens.settings import SERVICE_FLOOR
from farelens.storage import materialize

ROUTE_KEY = (*MARKET_KEY, "carrier")
# Route features as of the end of a quarter; ``quarters`` is the number of periods in the data up to that point.
FEATURES = (
    "ln(pax_day)",
    "ln(records)",
    "log1p(traffic_so_far / quarters)",
    "log1p(records_so_far / quarters)",
    "(served_so_far - 0.5) / quarters",
    "(seen_so_far - 0.5) / quarters",
    "log1p(market_so_far / quarters)",
    "traffic_so_far / market_so_far",
    "1 / quarters",
)


def predict_exits(
    quarterly_facts: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Predict the exit risk of each route served in the quarter before the latest period.

    Trains a logistic regression on all earlier pairs of consecutive quarters. If the training data does not
    contain both classes, falls back to a heuristic score that decreases with the route's average traffic.
    """
    routes = materialize(_build_route_histories(quarterly_facts, service_floor))
    periods = collect_periods(routes)
    latest_period = max(periods, default=0)
    served_routes = (
        routes.filter(F.col("pax_day") >= service_floor)
        .withColumn(
            "quarters",
            F.array_position(F.lit(periods).cast("array<bigint>"), F.col("period")),
        )
        .withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
        )
        .withColumn("label", F.col("exited").cast("double"))
    )
    training_periods = [
        period
        for period in periods
        if period + 1 in periods and period + 1 < latest_period
    ]
    training_df = served_routes.filter(F.col("period").isin(training_periods))
    inference_df = served_routes.filter(F.col("period") == latest_period - 1)

    if training_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
        scored_df = model.transform(inference_df).withColumn(
            "exit_risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored_df = inference_df.withColumn(
            "exit_risk",
            F.expr("1 / (1 + sqrt(traffic_so_far * records_so_far) / quarters)"),
        )
    return scored_df.select(
        *ROUTE_KEY, F.col("pax_day").alias("previous_pax_day"), "exited", "exit_risk"
    )


def compute_auc(predictions: DataFrame, num_bins: int = 10_000) -> Row:
    """Compute the area under the ROC curve (``auc``) of the exit predictions; a random classifier scores 0.5.

    The result is exact, with ties counted as half. Scores are sorted only within each of ``num_bins`` equal-width
    bins, which avoids sorting all predictions in a single task.
    """
    score_counts = predictions.groupBy(
        F.floor(F.col("exit_risk") * num_bins).alias("bin"), "exit_risk"
    ).agg(F.count_if("exited").alias("exits"), F.expr("count_if(NOT exited) AS stays"))
    negatives_below = (
        F.sum("stays").over(Window.partitionBy("bin").orderBy("exit_risk"))
        - F.col("stays") / 2
    )
    bin_totals = (
        score_counts.withColumn("wins", F.col("exits") * negatives_below)
        .groupBy("bin")
        .sum("exits", "stays", "wins")
    )
    _, positives, negatives, concordant = (
        np.array(sorted(bin_totals.collect()), dtype=float).reshape(-1, 4).T
    )
    num_pairs = positives.sum() * negatives.sum()
    return Row(
        auc=(
            float(
                (concordant.sum() + positives @ (negatives.cumsum() - negatives))
                / num_pairs
            )
            if num_pairs
            else None
        )
    )


def _build_route_histories(
    quarterly_facts: DataFrame, service_floor: float
) -> DataFrame:
    """Compute running totals per period and route, and flag whether the route ``exited`` in the next period."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("period")
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("period")
    is_served = F.col("pax_day") >= service_floor
    next_served_period = F.lead(F.when(is_served, F.col("period"))).over(route_window)
    return (
        quarterly_facts.repartition(*MARKET_KEY)
        .groupBy("period", *ROUTE_KEY, "days")
        .agg(
            exact_sum("passengers").alias("passengers"),
            F.sum("record_count").alias("record_count"),
        )
        .select(
            "period",
            *ROUTE_KEY,
            daily_rate("passengers").alias("pax_day"),
            daily_rate("record_count").alias("records"),
        )
        .withColumns(
            {
                "traffic_so_far": plain_sum("greatest(pax_day, 0D)", route_window),
                "records_so_far": plain_sum("records", route_window),
                "served_so_far": F.count_if(is_served).over(route_window),
                "seen_so_far": F.count("*").over(route_window),
                "market_so_far": plain_sum("greatest(pax_day, 0D)", market_window),
                "exited": ~next_served_period.eqNullSafe(F.col("period") + 1),
            }
        )
    )
