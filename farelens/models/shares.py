"""Predict each carrier's passenger share in the markets it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, pax_per_day, daily_rate, safe_ratio
from farelens.keys import MARKET_KEY
from farelens.storage import materialize

# Candidate per-quarter decay factors for past bookings. The best one is selected by backtesting on earlier periods.
DECAY_FACTORS = (0.5, 0.7, 0.85, 1.0)
# Additive smoothing: daily bookings added to every incumbent so that none gets zero weight.
PRIOR_BOOKINGS = 0.2


def predict_shares(quarterly_facts: DataFrame, min_pax_day: float = 10.0) -> DataFrame:
    """Predict latest-period shares in markets with at least ``min_pax_day``, given only which carriers serve them.

    Incumbents split a market in proportion to their exponentially decayed past bookings there. Bookings vary less
    than passenger counts because a large party counts once. An entrant gets a fraction of an equal share. Both the
    decay factor and the entrant fraction are estimated by backtesting on earlier periods.
    """
    routes = materialize(
        _build_share_history(quarterly_facts).withColumn(
            "large", pax_per_day("total") >= min_pax_day
        )
    )
    first_period, latest_period = routes.agg(F.min("period"), F.max("period")).first()
    *decay_errors, entrant_fraction = (
        routes.filter(
            (F.col("period") < latest_period) & F.expr("large AND entrants < carriers")
        )
        .selectExpr(
            *(
                f"sum(if(entrants = 0, abs(by_memory[{i}] - actual_share), 0))"
                for i in range(len(DECAY_FACTORS))
            ),
            # Most early "entrants" are just carriers not yet observed, so later entries get much higher weight.
            "try_divide(sum(if(is_entrant, pow(market_age, 4) * actual_share, 0)),"
            " sum(if(is_entrant, pow(market_age, 4) / carriers, 0)))",
        )
        .first()
    )
    best_decay_idx = min(range(len(DECAY_FACTORS)), key=lambda i: decay_errors[i] or 0)
    entrant_share = F.expr(
        f"if(entrants < carriers, {min(entrant_fraction or 0.5, 1.0)}D, 1) / carriers"
    )
    incumbent_share = (1 - F.col("entrants") * entrant_share) * F.col("by_memory")[
        best_decay_idx
    ]
    return routes.filter(
        (F.col("period") == latest_period)
        & (F.col("period") > first_period)
        & F.col("large")
    ).select(
        *MARKET_KEY,
        "carrier",
        "is_entrant",
        "actual_share",
        F.when(F.col("is_entrant"), entrant_share)
        .otherwise(incumbent_share)
        .alias("predicted_share"),
    )


def evaluate_share_predictions(predictions: DataFrame) -> Row:
    """Compute the mean absolute error of ``predict_shares`` and an equal-share baseline, overall and for entrants."""
    errors = predictions.select(
        "is_entrant",
        F.abs(F.col("predicted_share") - F.col("actual_share")).alias("model"),
        F.abs(
            1 / F.count("*").over(Window.partitionBy(*MARKET_KEY))
            - F.col("actual_share")
        ).alias("baseline"),
    )
    return errors.selectExpr(
        *(f"avg({name}) AS {name}_error" for name in ("model", "baseline")),
        *(
            f"avg(if(is_entrant, {name}, NULL)) AS entrant_{name}_error"
            for name in ("model", "baseline")
        ),
    ).first()


def _build_share_history(quarterly_facts: DataFrame) -> DataFrame:
    """Compute each carrier's actual share per period and market.

    ``by_memory`` holds its share of the incumbents' decayed past bookings, with one element per decay factor.
    """
    market_period_window = Window.partitionBy(*MARKET_KEY, "period")
    history_window = (
        Window.partitionBy(*MARKET_KEY, "carrier")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    decayed_booking_exprs = (
        f"if(is_entrant, 0, aggregate(past, {PRIOR_BOOKINGS}D,"
        f" (total, was) -> total + was.bookings * pow({decay}D, period - 1 - was.period)))"
        for decay in DECAY_FACTORS
    )
    return (
        quarterly_facts.repartition(*MARKET_KEY)
        .groupBy(*MARKET_KEY, "carrier", "period", "days")
        .agg(
            exact_sum("passengers").alias("passengers"),
            F.sum("record_count").alias("records"),
        )
        .filter("passengers > 0")
        .withColumn(
            "past",
            F.collect_list(
                F.struct("period", daily_rate("records").alias("bookings"))
            ).over(history_window),
        )
        .withColumn("is_entrant", F.size("past") == 0)
        .withColumn("remembered", F.array(*map(F.expr, decayed_booking_exprs)))
        .drop("past")
        .withColumns(
            {
                "total": exact_sum("passengers", market_period_window),
                "carriers": F.count("*").over(market_period_window),
                "entrants": F.count_if("is_entrant").over(market_period_window),
                "market_age": F.dense_rank().over(
                    Window.partitionBy(*MARKET_KEY).orderBy("period")
                )
                - 1,
                "by_memory": F.array(
                    *(
                        F.try_divide(
                            bookings, F.sum(bookings).over(market_period_window)
                        )
                        for bookings in (
                            F.col("remembered")[i] for i in range(len(DECAY_FACTORS))
                        )
                    )
                ),
            }
        )
        .withColumn("actual_share", safe_ratio("passengers", "total"))
    )
