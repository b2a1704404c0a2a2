"""Passenger demand models for metro pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelens.functions.arithmetic import plain_sum
from farelens.functions.calendar import QUARTERS_PER_YEAR
from farelens.functions.totals import ROW_TOTALS
from farelens.keys import METRO_PAIR_KEY
from farelens.models.least_squares import fit_linear
from farelens.operators.facts import aggregate_totals, aggregate_traffic
from farelens.storage import create_literal_table, materialize

# Shrinkage prior: a metro's seasonal effect gets half weight at this many expected daily passengers in that season.
PRIOR_PAX_DAY = 100.0


def gravity_demand_model(facts: DataFrame) -> DataFrame:
    """Predict each metro pair's traffic from metro sizes and distance, and compute the actual-to-expected ratio."""
    pairs = materialize(
        aggregate_totals(facts, *METRO_PAIR_KEY, "days")
        .filter("origin_metro <> dest_metro AND passengers > 0 AND pax_miles > 0")
        .select(
            *METRO_PAIR_KEY,
            ROW_TOTALS.pax_day().alias("pax_day"),
            ROW_TOTALS.mean_miles().alias("mean_miles"),
        )
    )
    origin_sizes = pairs.groupBy("origin_metro").agg(
        F.sum("pax_day").alias("origin_size")
    )
    dest_sizes = pairs.groupBy("dest_metro").agg(F.sum("pax_day").alias("dest_size"))
    features = materialize(
        pairs.join(origin_sizes, "origin_metro").join(dest_sizes, "dest_metro")
    )
    expected = F.exp(
        fit_linear(
            features,
            "ln(pax_day)",
            ["ln(origin_size)", "ln(dest_size)", "ln(mean_miles)"],
        )
    )
    return features.select(
        *pairs.columns,
        "origin_size",
        "dest_size",
        expected.alias("expected_pax_day"),
        F.try_divide("pax_day", expected).alias("demand_ratio"),
    )


def forecast_traffic(quarterly: DataFrame) -> DataFrame:
    """Forecast each metro pair's daily passengers in the latest period from the earlier ones.

    Traffic is modeled as the network total, times the pair's share, times a seasonal index for each of its metros.
    Seasonality is estimated per metro because a single pair's data is too noisy. Shares are averaged on a square-root
    scale, which dampens outliers from large parties and approximates the median, the minimizer of absolute error.
    """
    traffic = materialize(
        aggregate_traffic(quarterly, "period", *METRO_PAIR_KEY).select(
            "period", *METRO_PAIR_KEY, "pax_day"
        )
    )
    traffic = traffic.withColumn("flown", F.expr("greatest(pax_day, 0D)"))
    totals = dict(traffic.groupBy("period").agg(F.sum("flown")).collect())
    latest_period = max(totals, default=0)
    totals.pop(latest_period, None)

    # The latest period has a null network total, so its traffic is excluded from the shares.
    network_rows = [
        {"period": period, "network": total} for period, total in totals.items()
    ]
    features = traffic.join(
        create_literal_table(
            traffic.sparkSession, network_rows, "period bigint, network double"
        ),
        "period",
        "left",
    )
    seasonal_indexes = _compute_seasonal_indexes(
        traffic.filter(F.col("period") < latest_period), totals
    )
    for metro_col in METRO_PAIR_KEY:
        features = features.join(
            seasonal_indexes.toDF(metro_col, f"{metro_col}_index"), metro_col
        )
    mean_sqrt_share = plain_sum(
        f"sqrt(try_divide(flown, network * {_pair_seasonality_sql('period')}))"
    ) / max(len(totals), 1)
    forecast = (
        mean_sqrt_share**2
        * F.expr(f"max({_pair_seasonality_sql(latest_period)})")
        * _forecast_network_total(totals, latest_period)
    )
    return (
        features.groupBy(*METRO_PAIR_KEY)
        .agg(
            F.min("period").alias("first_period"),
            plain_sum(
                f"if(period = {max(totals, default=latest_period)}, pax_day, NULL)"
            ).alias("previous_pax_day"),
            plain_sum(f"if(period = {latest_period}, pax_day, NULL)").alias(
                "actual_pax_day"
            ),
            forecast.alias("forecast_pax_day"),
        )
        .filter(F.col("first_period") < latest_period)
        .drop("first_period")
    )


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of ``forecast_traffic`` and of a naive previous-period baseline."""
    return forecasts.selectExpr(
        "avg(abs(forecast_pax_day - actual_pax_day)) AS model_error",
        "avg(abs(previous_pax_day - actual_pax_day)) AS baseline_error",
    ).first()


def _compute_seasonal_indexes(
    history: DataFrame, totals: Mapping[int, float]
) -> DataFrame:
    """Return an array of seasonal indexes per metro: observed traffic over that expected from network seasonality."""
    grand_total = sum(totals.values()) or 1.0
    indexes = []
    for season in range(QUARTERS_PER_YEAR):
        season_share = (
            sum(
                total
                for period, total in totals.items()
                if period % QUARTERS_PER_YEAR == season
            )
            / grand_total
        )
        observed = plain_sum(
            f"if(pmod(period, {QUARTERS_PER_YEAR}) = {season}, flown, NULL)"
        )
        indexes.append(
            (observed + PRIOR_PAX_DAY) / (F.sum("flown") * season_share + PRIOR_PAX_DAY)
        )
    return (
        history.withColumn("metro", F.explode(F.array(*METRO_PAIR_KEY)))
        .groupBy("metro")
        .agg(F.array(*indexes))
    )


def _pair_seasonality_sql(period: str | int) -> str:
    """Build the SQL expression for the product of both metros' seasonal indexes in a period."""
    return " * ".join(
        f"{metro_col}_index[int(pmod({period}, {QUARTERS_PER_YEAR}))]"
        for metro_col in METRO_PAIR_KEY
    )


def _forecast_network_total(totals: Mapping[int, float], period: int) -> float:
    """Forecast the network total as the same quarter a year earlier times historical year-over-year growth.

    If that quarter is missing or zero, fall back to the mean of the last four available quarters.
    """
    prior_year_totals = {
        past_period + QUARTERS_PER_YEAR: total
        for past_period, total in totals.items()
        if total
    }
    if period not in prior_year_totals:
        recent_totals = [
            totals[past_period] for past_period in sorted(totals)[-QUARTERS_PER_YEAR:]
        ]
        return sum(recent_totals) / max(len(recent_totals), 1)
    common_periods = totals.keys() & prior_year_totals.keys()
    growth = (
        sum(map(totals.get, common_periods))
        / sum(map(prior_year_totals.get, common_periods))
        if common_periods
        else 1.0
    )
    return prior_year_totals[period] * growth
