"""Fare, yield, share and premium metrics by market and by metro pair.

Each set of metrics is defined once, as named column expressions over group totals. The operators here return each
set at its own grain; the report evaluates the same expressions on every fact row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window

from farelens.functions.arithmetic import alias_columns
from farelens.functions.totals import ROW_TOTALS, Totals
from farelens.keys import FACT_KEY, MARKET_KEY, METRO_PAIR_KEY
from farelens.operators.facts import aggregate_totals
from farelens.partitioning import spread

MARKET_TOTALS = Totals("market_")
METRO_TOTALS = Totals("metro_")
CARRIER_METRO_TOTALS = Totals("carrier_metro_")


def carrier_fare_columns() -> dict[str, Column]:
    """Return row-level fare and yield columns."""
    fares = ROW_TOTALS.fares()
    return fares.as_fares("carrier") | fares.per("miles").as_yields("carrier")


def market_columns() -> dict[str, Column]:
    """Return market traffic, fare and yield columns. Yields use the row's distance, as a market can have several."""
    fares = MARKET_TOTALS.fares()
    return (
        MARKET_TOTALS.daily_traffic("market")
        | fares.as_fares("market")
        | fares.per("miles").as_yields("market")
    )


def market_premium_columns() -> dict[str, Column]:
    """Return columns for the row's share and fare premiums relative to its market."""
    premiums = ROW_TOTALS.fares().against(MARKET_TOTALS.fares())
    return {
        "carrier_market_share": ROW_TOTALS.share_of(MARKET_TOTALS)
    } | premiums.as_fare_premiums("carrier_market")


def carrier_metro_columns(carrier_totals: Totals) -> dict[str, Column]:
    """Return traffic and yield columns from a carrier's totals in a metro pair."""
    return carrier_totals.daily_traffic(
        "carrier_metro"
    ) | carrier_totals.yields().as_yields("carrier_metro")


def metro_columns() -> dict[str, Column]:
    """Return traffic, fare and yield columns for the whole metro pair."""
    return (
        METRO_TOTALS.daily_traffic("metro")
        | METRO_TOTALS.fares().as_fares("metro")
        | METRO_TOTALS.yields_at_mean_distance().as_yields("metro")
    )


def metro_premium_columns(carrier_totals: Totals) -> dict[str, Column]:
    """Return metro share and premium columns. Premiums use fares per mile, as a pair's routes differ in length."""
    premiums = carrier_totals.yields().against(METRO_TOTALS.yields_at_mean_distance())
    return {
        "carrier_metro_share": carrier_totals.share_of(METRO_TOTALS)
    } | premiums.as_fare_premiums("carrier_metro")


def with_market_totals(df: DataFrame) -> DataFrame:
    """Add the ``MARKET_TOTALS`` columns as window sums over each market."""
    return df.withColumns(MARKET_TOTALS.sums(Window.partitionBy(*MARKET_KEY)))


def with_metro_totals(df: DataFrame) -> DataFrame:
    """Add the ``METRO_TOTALS`` columns as window sums over each metro pair."""
    return df.withColumns(METRO_TOTALS.sums(Window.partitionBy(*METRO_PAIR_KEY)))


def with_route_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Add totals for each fact's market, metro pair, and carrier within that pair.

    All three windows include the metro pair in their partition key, so they share one shuffle. Sizing that shuffle
    triggers a count, so ``facts`` should be materialized.
    """
    partition_cols = (*METRO_PAIR_KEY, *group_cols)
    return spread(facts, facts.count(), *partition_cols).withColumns(
        MARKET_TOTALS.sums(Window.partitionBy(*partition_cols, *MARKET_KEY))
        | METRO_TOTALS.sums(Window.partitionBy(*partition_cols))
        | CARRIER_METRO_TOTALS.sums(Window.partitionBy(*partition_cols, "carrier"))
    )


def carrier_fares(facts: DataFrame) -> DataFrame:
    """Compute the average fare and yield for each fact."""
    return facts.select(*FACT_KEY, *alias_columns(carrier_fare_columns()))


def market_metrics(facts: DataFrame) -> DataFrame:
    """Compute traffic, fares and yields across all carriers for each market and distance."""
    distance_totals = aggregate_totals(
        facts.repartition(*MARKET_KEY), *MARKET_KEY, "miles", "days"
    )
    return with_market_totals(distance_totals).select(
        *MARKET_KEY, "miles", *alias_columns(market_columns())
    )


def market_premiums(facts: DataFrame) -> DataFrame:
    """Compute each fact's share and fare premiums relative to its market."""
    return with_market_totals(facts).select(
        *FACT_KEY, *alias_columns(market_premium_columns())
    )


def carrier_metro_metrics(facts: DataFrame) -> DataFrame:
    """Compute traffic and yields for each metro pair and carrier."""
    carriers = aggregate_totals(facts, *METRO_PAIR_KEY, "carrier", "days")
    return carriers.select(
        *METRO_PAIR_KEY, "carrier", *alias_columns(carrier_metro_columns(ROW_TOTALS))
    )


def metro_metrics(facts: DataFrame) -> DataFrame:
    """Compute traffic, fares and yields across all carriers for each metro pair."""
    return aggregate_totals(facts, *METRO_PAIR_KEY, "days", into=METRO_TOTALS).select(
        *METRO_PAIR_KEY, *alias_columns(metro_columns())
    )


def metro_premiums(facts: DataFrame) -> DataFrame:
    """Compute each carrier's share and yield-based premiums within each metro pair."""
    carriers = aggregate_totals(
        facts.repartition(*METRO_PAIR_KEY), *METRO_PAIR_KEY, "carrier"
    )
    return with_metro_totals(carriers).select(
        *METRO_PAIR_KEY, "carrier", *alias_columns(metro_premium_columns(ROW_TOTALS))
    )
