"""Remove low-volume traffic, whose small sample sizes would distort yield benchmarks.

Removing a fact lowers its market and metro pair totals, which can push other facts below a threshold, so the
limits are applied in rounds until no more facts are removed. Every limit is evaluated within one metro pair:
all windows share a single shuffle, and a pair that is unchanged after a round has converged.
"""

from __future__ import annotations

from dataclasses import fields
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, pax_per_day, safe_ratio
from farelens.keys import MARKET_KEY, METRO_PAIR_KEY
from farelens.partitioning import spread
from farelens.settings import PruningLimits
from farelens.storage import materialize

OUTCOME_COLUMNS = ("outcome", "removed_in_round")
RETAINED_PREDICATE = "removed_in_round IS NULL"
ROUNDS_PER_SHUFFLE = 2


def carrier_floor(facts: DataFrame, floor: float | Column) -> DataFrame:
    """Keep the facts with at least ``floor`` passengers a day."""
    return facts.filter(pax_per_day("passengers") >= floor)


def market_floor(facts: DataFrame, floor: float) -> DataFrame:
    """Keep the markets with at least ``floor`` passengers a day."""
    return _apply_group_floor(facts, MARKET_KEY, floor)


def metro_floor(facts: DataFrame, floor: float) -> DataFrame:
    """Keep the metro pairs with at least ``floor`` passengers a day."""
    return _apply_group_floor(facts, METRO_PAIR_KEY, floor)


def apply_share_filter(facts: DataFrame, limits: PruningLimits) -> DataFrame:
    """Keep the facts that meet both minimum shares or are large enough to be exempt from them."""
    meets_market_share, meets_metro_share, is_exempt = _build_share_predicates(limits)
    total_columns = _market_total_columns("passengers") | _metro_total_columns(
        "passengers"
    )
    return (
        facts.repartition(*METRO_PAIR_KEY)
        .withColumns(total_columns)
        .filter(meets_market_share & meets_metro_share | is_exempt)
        .drop(*total_columns)
    )


def prune_thin_traffic(
    facts: DataFrame, limits: PruningLimits = PruningLimits(), *scope: str
) -> DataFrame:
    """Return the facts retained after pruning. This operation is idempotent."""
    return (
        prune_until_converged(facts, limits, *scope)
        .filter(RETAINED_PREDICATE)
        .drop(*OUTCOME_COLUMNS)
    )


def audit_pruning(facts: DataFrame, limits: PruningLimits) -> DataFrame:
    """Return every fact with its outcome from ``prune_until_converged``. The carrier floor counts as round 0."""
    facts = materialize(facts)
    below_floor = facts.filter(pax_per_day("passengers") < limits.carrier_floor)
    floor_outcome = {"outcome": F.lit("carrier_floor"), "removed_in_round": F.lit(0)}
    return below_floor.withColumns(floor_outcome).unionByName(
        prune_until_converged(facts, limits)
    )


def prune_until_converged(
    facts: DataFrame, limits: PruningLimits, *scope: str
) -> DataFrame:
    """Return the facts that meet the carrier floor, labeled with the outcome of iteratively applying the other limits.

    ``outcome`` is the limit that removed the fact, or ``kept`` or ``exempt``; ``removed_in_round`` is the round
    in which it was removed. Each combination of ``scope`` column values is pruned independently.
    """
    partition_keys = (*METRO_PAIR_KEY, *scope)
    initial_outcome = {
        "outcome": F.lit("kept"),
        "removed_in_round": F.lit(None).cast("int"),
    }
    pending = materialize(carrier_floor(facts, limits.carrier_floor)).withColumns(
        initial_outcome
    )
    pending_count = pending.count()
    finalized_dfs = []
    for start_round in count(1, ROUNDS_PER_SHUFFLE):
        labeled = spread(pending, pending_count, *partition_keys)
        for round_number in range(start_round, start_round + ROUNDS_PER_SHUFFLE):
            labeled = _apply_pruning_round(labeled, limits, round_number, scope)
        if _converges_in_two_rounds(limits):
            return labeled
        pair_changed = (
            F.max("removed_in_round")
            .over(Window.partitionBy(*partition_keys))
            .eqNullSafe(round_number)
        )
        labeled = materialize(
            labeled.withColumn("undecided", F.expr(RETAINED_PREDICATE) & pair_changed)
        )
        finalized_dfs.append(labeled.filter("NOT undecided").drop("undecided"))
        pending = labeled.filter("undecided").drop("undecided")
        pending_count = pending.count()
        if pending_count == 0:
            return reduce(DataFrame.unionByName, finalized_dfs)


def _converges_in_two_rounds(limits: PruningLimits) -> bool:
    """Return whether the limits alone guarantee that a third round would remove nothing.

    With a positive carrier floor at or above both group floors, no group can fall below its floor. Market
    shares then only increase, so they remove facts only in the first round. The second removes every non-exempt
    fact of each carrier that has dropped below the minimum metro share, which only increases the other shares.
    """
    if any(isinstance(getattr(limits, field.name), Column) for field in fields(limits)):
        return False
    return limits.carrier_floor > 0 and limits.carrier_floor >= max(
        limits.market_floor, limits.metro_floor
    )


def _apply_pruning_round(
    facts: DataFrame, limits: PruningLimits, round_number: int, scope: tuple[str, ...]
) -> DataFrame:
    """Apply the market floor, metro floor and share limits in order, each to the facts retained by the previous step."""
    meets_market_floor = pax_per_day("market_total") >= limits.market_floor
    meets_market_share, meets_metro_share, is_exempt = _build_share_predicates(limits)
    outcome = (
        F.when(~F.expr(RETAINED_PREDICATE), F.col("outcome"))
        .when(~meets_market_floor, "market_floor")
        .when(pax_per_day("metro_total") < limits.metro_floor, "metro_floor")
        .when(meets_market_share & meets_metro_share, "kept")
        .when(is_exempt, "exempt")
        .when(~meets_market_share, "market_share")
        .otherwise("metro_share")
    )
    removal_round = F.when(~F.col("outcome").isin("kept", "exempt"), round_number)
    return (
        facts.withColumns(
            _market_total_columns(f"if({RETAINED_PREDICATE}, passengers, NULL)", *scope)
        )
        .withColumn(
            "in_busy_market",
            F.when(
                F.expr(RETAINED_PREDICATE) & meets_market_floor, F.col("passengers")
            ),
        )
        .withColumns(_metro_total_columns("in_busy_market", *scope))
        .withColumn("outcome", outcome)
        .withColumn("removed_in_round", F.coalesce("removed_in_round", removal_round))
        .drop("market_total", "in_busy_market", "metro_total", "carrier_total")
    )


def _apply_group_floor(
    facts: DataFrame, group_keys: tuple[str, ...], floor: float
) -> DataFrame:
    total = exact_sum("passengers", Window.partitionBy(*group_keys))
    return (
        facts.withColumn("group_total", total)
        .filter(pax_per_day("group_total") >= floor)
        .drop("group_total")
    )


def _market_total_columns(passengers_expr: str, *scope: str) -> dict[str, Column]:
    return {
        "market_total": exact_sum(
            passengers_expr, Window.partitionBy(*METRO_PAIR_KEY, *scope, *MARKET_KEY)
        )
    }


def _metro_total_columns(passengers_expr: str, *scope: str) -> dict[str, Column]:
    return {
        "metro_total": exact_sum(
            passengers_expr, Window.partitionBy(*METRO_PAIR_KEY, *scope)
        ),
        "carrier_total": exact_sum(
            passengers_expr, Window.partitionBy(*METRO_PAIR_KEY, *scope, "carrier")
        ),
    }


def _build_share_predicates(limits: PruningLimits) -> tuple[Column, Column, Column]:
    """Build predicates for the minimum market share, the minimum metro share and the exemption from both.

    A share check evaluates to false when its denominator is 0.
    """
    return (
        (
            safe_ratio("passengers", "market_total") >= limits.min_market_share
        ).eqNullSafe(True),
        (
            safe_ratio("carrier_total", "metro_total") >= limits.min_metro_share
        ).eqNullSafe(True),
        pax_per_day("passengers") > limits.exempt_above,
    )
