"""Passenger-flow validation.

Most passengers make round trips, so both directions of a route should carry similar traffic over a quarter.
A file with many imbalanced routes is probably incomplete. These checks only report; they do not modify tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_add, exact_sum, pax_per_day, safe_ratio
from farelens.functions.calendar import QUARTER_LENGTHS, days_in_quarter
from farelens.functions.tickets import sorted_airport_pair, has_invalid_carrier
from farelens.keys import AIRPORT_PAIR_KEY, MARKET_KEY, PERIOD_KEY
from farelens.operators.facts import (
    drop_invalid_carriers,
    period_at_first_line,
    infer_source_periods,
)
from farelens.settings import PLACEHOLDER_CARRIERS, FlowLimits


def directional_flows(
    tickets: DataFrame, invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS
) -> DataFrame:
    """Compute daily passengers per source and market, using each source's own day count."""
    return (
        drop_invalid_carriers(tickets, invalid_carriers)
        .filter("origin IS NOT NULL AND dest IS NOT NULL")
        .groupBy("source_id", *MARKET_KEY)
        .agg(exact_sum("passengers").alias("passengers"))
        .join(infer_source_periods(tickets), "source_id", "left")
        .select("source_id", *MARKET_KEY, pax_per_day("passengers").alias("pax_day"))
    )


def direction_aggregates() -> list[Column]:
    """Return passenger sums by direction: right is ``airport_x`` to ``airport_y``, and left is the reverse."""
    return [
        exact_sum("if(origin < dest, passengers, NULL)").alias("right_passengers"),
        exact_sum("if(origin > dest, passengers, NULL)").alias("left_passengers"),
    ]


def compare_directions(
    pair_sums: DataFrame, sources: DataFrame, limits: FlowLimits
) -> DataFrame:
    """Convert the directional sums of each source and airport pair to daily flows, and flag imbalances.

    A pair is flagged when it exceeds both the absolute and relative thresholds. The relative difference uses the
    left direction as its denominator, and its threshold counts as exceeded when that direction has no passengers.
    """
    return (
        pair_sums.join(sources.select("source_id", "days"), "source_id", "left")
        .transform(_with_flow_gap)
        .select(
            "source_id",
            *AIRPORT_PAIR_KEY,
            F.concat_ws("-", *AIRPORT_PAIR_KEY).alias("route"),
            pax_per_day("right_passengers").alias("right_pax_day"),
            pax_per_day("left_passengers").alias("left_pax_day"),
            pax_per_day("gap").alias("diff_pax_day"),
            safe_ratio("gap", "left_passengers").alias("relative_diff"),
            _is_imbalanced(limits).alias("flagged"),
        )
    )


def flow_pairs(
    tickets: DataFrame,
    limits: FlowLimits = FlowLimits(),
    invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
) -> DataFrame:
    """Return the daily flow in both directions for each source and route, with an imbalance flag."""
    return compare_directions(
        _aggregate_pairs(tickets, invalid_carriers),
        infer_source_periods(tickets),
        limits,
    )


def flow_imbalances(pairs: DataFrame) -> DataFrame:
    """Summarize the frequency, direction and persistence of the imbalance for each route flagged in any source."""
    always_flagged = F.expr("source_count >= 2 AND flagged_count = source_count")
    return (
        pairs.groupBy(*AIRPORT_PAIR_KEY)
        .agg(
            F.count("*").alias("source_count"),
            F.count_if("flagged").alias("flagged_count"),
            F.expr("count_if(flagged AND diff_pax_day > 0) AS right_heavy_count"),
            F.expr(
                "count_if(flagged AND (right_pax_day = 0 OR left_pax_day = 0)) AS one_way_count"
            ),
            F.expr("max(if(flagged, abs(diff_pax_day), NULL)) AS max_abs_diff"),
        )
        .filter("flagged_count > 0")
        .withColumn(
            "persistent",
            always_flagged & F.expr("right_heavy_count IN (0, flagged_count)"),
        )
    )


def flow_summary(
    tickets: DataFrame,
    limits: FlowLimits = FlowLimits(),
    invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
) -> DataFrame:
    """Return each source's period, route count, and count and percentage of flagged routes.

    Flagged routes are counted for every possible quarter length, and the source's period then selects the matching
    count. This requires only one scan of the tickets and no join.
    """
    flagged_counts = (
        F.count_if(F.expr("airport_x IS NOT NULL") & _is_imbalanced(limits, str(days)))
        for days in QUARTER_LENGTHS
    )
    return (
        aggregate_pairs_with_period(tickets, invalid_carriers)
        .transform(_with_flow_gap)
        .groupBy("source_id")
        .agg(
            *(F.min_by(name, "first_line").alias(name) for name in PERIOD_KEY),
            F.count("airport_x").alias("pair_count"),
            F.array(*flagged_counts).alias("flagged_count"),
        )
        .withColumn(
            "flagged_count",
            F.get(
                "flagged_count", days_in_quarter(*PERIOD_KEY) - QUARTER_LENGTHS.start
            ),
        )
        .withColumn(
            "flagged_percent",
            F.expr("rint(try_divide(10000 * flagged_count, pair_count)) / 100"),
        )
    )


def aggregate_pairs_with_period(
    tickets: DataFrame, invalid_carriers: Sequence[str]
) -> DataFrame:
    """Return the directional sums, ``first_line`` and that line's period for each source and airport pair.

    Tickets excluded from flows are grouped under null airports, since they may include the source's first line.
    """
    is_valid_flow = F.expr("origin <> dest") & ~has_invalid_carrier(invalid_carriers)
    return (
        tickets.withColumns(
            {
                endpoint: F.when(is_valid_flow, F.col(endpoint))
                for endpoint in MARKET_KEY
            }
        )
        .groupBy("source_id", *sorted_airport_pair())
        .agg(
            *direction_aggregates(),
            F.min("line_no").alias("first_line"),
            *period_at_first_line(),
        )
    )


def _with_flow_gap(pair_sums: DataFrame) -> DataFrame:
    return pair_sums.withColumn(
        "gap", exact_add("right_passengers", "-left_passengers")
    )


def _is_imbalanced(limits: FlowLimits, days_expr: str = "days") -> Column:
    exceeds_fraction = (F.col("left_passengers") == 0) | (
        F.abs(safe_ratio("gap", "left_passengers")) > limits.fraction
    )
    return (F.abs(pax_per_day("gap", days_expr)) > limits.quantity) & exceeds_fraction


def _aggregate_pairs(tickets: DataFrame, invalid_carriers: Sequence[str]) -> DataFrame:
    flow_tickets = drop_invalid_carriers(tickets, invalid_carriers).filter(
        "origin <> dest"
    )
    return flow_tickets.groupBy("source_id", *sorted_airport_pair()).agg(
        *direction_aggregates()
    )
