"""Aggregate ticket records into facts, with one row per origin, destination, carrier and distance.

Each fact stores its sample sums along with ``days``, the length of the analysis period. Downstream steps aggregate
the sums before dividing by days, which keeps threshold checks exact and lets pure ratios skip the day count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    alias_columns,
    exact_add,
    exact_sum,
    pax_per_day,
    daily_rate,
)
from farelens.functions.calendar import (
    is_valid_quarter,
    days_in_quarter,
    to_quarter_index,
)
from farelens.functions.tickets import has_invalid_carrier, is_valid_ticket
from farelens.functions.totals import ROW_TOTALS, Totals
from farelens.keys import FACT_KEY, MARKET_KEY, PERIOD_KEY
from farelens.operators.lookup import join_lookup
from farelens.settings import PLACEHOLDER_CARRIERS, Settings

# Maps each daily rate column to the sample sum column it is derived from.
DAILY_RATES = {
    "pax_day": "passengers",
    "adj_pax_day": "adj_passengers",
    "revenue_day": "revenue",
    "total_revenue_day": "total_revenue",
}


def union_sources(*tables: DataFrame) -> DataFrame:
    """Union ticket tables, interleaving their source IDs to avoid collisions between tables."""
    renumbered = (
        table.withColumn("source_id", F.col("source_id") * len(tables) + index)
        for index, table in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, renumbered)


def period_at_first_line(line_col: str = "line_no") -> list[Column]:
    """Return aggregate expressions for a source's period: the year and quarter at its lowest line number."""
    return [
        F.min_by("ticket_year", line_col).alias("period_year"),
        F.min_by("ticket_quarter", line_col).alias("period_quarter"),
    ]


def infer_source_periods(tickets: DataFrame) -> DataFrame:
    """Infer the period and ``days`` of each ``source_id`` from all its tickets, including invalid ones."""
    return (
        tickets.groupBy("source_id")
        .agg(*period_at_first_line())
        .withColumn("days", days_in_quarter(*PERIOD_KEY))
    )


def analysis_days(sources: DataFrame) -> DataFrame:
    """Return a single row with the total days across sources. A quarter delivered twice is counted twice."""
    return sources.agg(F.zeroifnull(F.sum("days")).alias("analysis_days"))


def preaggregate_tickets(tickets: DataFrame) -> DataFrame:
    """Reduce tickets to one record per source and fact key, preserving the derived periods, flows and facts."""
    return tickets.groupBy("source_id", *FACT_KEY).agg(
        F.min("line_no").alias("line_no"),
        *(
            F.min_by(name, "line_no").alias(name)
            for name in ("ticket_year", "ticket_quarter")
        ),
        *(exact_sum(name).alias(name) for name in ("passengers", "market_fare")),
    )


def drop_invalid_carriers(
    tickets: DataFrame, invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS
) -> DataFrame:
    """Drop tickets whose carrier is in ``invalid_carriers``. Tickets with a null carrier are kept."""
    return tickets.filter(~has_invalid_carrier(invalid_carriers))


def filter_valid_tickets(
    tickets: DataFrame, invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS
) -> DataFrame:
    """Return the tickets that are valid for building facts."""
    return tickets.filter(is_valid_ticket(invalid_carriers))


def ticket_aggregates() -> list[Column]:
    """Return ticket aggregate expressions. A record's fare covers all its passengers, so it is summed unweighted."""
    return [
        F.count("*").alias("record_count"),
        exact_sum("passengers").alias("passengers"),
        exact_sum("market_fare").alias("revenue"),
    ]


def aggregate_by_fact_key(valid_tickets: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate valid tickets by the fact key and any additional ``group_cols``."""
    return valid_tickets.groupBy(*group_cols, *FACT_KEY).agg(*ticket_aggregates())


def compute_route_sums(
    tickets: DataFrame, invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS
) -> DataFrame:
    """Aggregate valid tickets by fact key and add the total ``days`` of the analysis period."""
    days = analysis_days(infer_source_periods(tickets)).scalar()
    return aggregate_by_fact_key(
        filter_valid_tickets(tickets, invalid_carriers)
    ).withColumn("days", days)


def with_carrier_rules(df: DataFrame, settings: Settings) -> DataFrame:
    """Add each carrier's ``ancillary``, ``extra_seats`` and ``ulcc``, filling nulls with the defaults."""
    rules = settings.carrier_rules.select("carrier", "ancillary", "extra_seats", "ulcc")
    return df.join(rules, "carrier", "left").fillna(
        {
            "ancillary": settings.default_ancillary,
            "extra_seats": settings.default_extra_seats,
            "ulcc": False,
        }
    )


def density_adjusted_passengers() -> Column:
    """Return passengers normalized to standard seat density, so that revenue per flight is comparable."""
    return F.expr("try_divide(passengers, 1 + extra_seats)")


def revenue_with_fees() -> Column:
    """Return revenue plus the carrier's assumed ancillary fees, which reported fares exclude."""
    return exact_add("revenue", "ancillary * passengers")


def with_measures(route_sums: DataFrame) -> DataFrame:
    """Add derived measures to route sums that already have the carrier rule columns."""
    adj_passengers = density_adjusted_passengers()
    return route_sums.withColumns(
        {
            "adj_passengers": adj_passengers,
            "total_revenue": revenue_with_fees(),
            "pax_miles": F.expr("passengers * miles"),
            "adj_pax_miles": adj_passengers * F.col("miles"),
        }
    )


def with_daily_rates(df: DataFrame) -> DataFrame:
    """Add a daily rate column for each sample sum column present in ``df``."""
    rate_cols = {
        rate: total for rate, total in DAILY_RATES.items() if total in df.columns
    }
    return df.withColumns(
        {
            rate: pax_per_day(total) if total == "passengers" else daily_rate(total)
            for rate, total in rate_cols.items()
        }
    )


def build_airport_metro_lookup(metro_areas: DataFrame, *group_cols: str) -> DataFrame:
    """Map each listed ``airport`` to the last ``metro`` that lists it, and count the distinct metros that do."""
    listings = metro_areas.withColumn("airport", F.explode("airports")).filter(
        "airport IS NOT NULL"
    )
    return listings.groupBy(*group_cols, "airport").agg(
        F.max_by("metro", "listing_no").alias("metro"),
        F.count_distinct("metro").alias("metro_count"),
    )


def assign_metros(df: DataFrame, metro_areas: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``origin_metro`` and ``dest_metro``, falling back to the airport code for unlisted airports."""
    metros = build_airport_metro_lookup(metro_areas, *group_cols)
    for endpoint in MARKET_KEY:
        endpoint_metros = metros.selectExpr(
            *group_cols, f"airport AS {endpoint}", f"metro AS {endpoint}_metro"
        )
        df = df.join(endpoint_metros, [*group_cols, endpoint], "left")
    return df.withColumns(
        {
            f"{endpoint}_metro": F.coalesce(f"{endpoint}_metro", endpoint)
            for endpoint in MARKET_KEY
        }
    )


def facts_from_sums(route_sums: DataFrame, settings: Settings) -> DataFrame:
    """Build facts from route sums that have a ``days`` column."""
    measures = with_measures(with_carrier_rules(route_sums, settings)).drop(
        "ancillary", "extra_seats"
    )
    return with_daily_rates(assign_metros(measures, settings.metro_areas))


def build_facts(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Build facts across all tickets, with sums, daily rates, metros and the ``ulcc`` flag."""
    return facts_from_sums(
        compute_route_sums(tickets, settings.invalid_carriers), settings
    )


def get_valid_source_periods(tickets: DataFrame) -> DataFrame:
    """Return each source with a valid quarter, its index (``period``) and the total ``days`` of that period's sources."""
    return (
        infer_source_periods(tickets)
        .filter(is_valid_quarter(*PERIOD_KEY))
        .withColumn("period", to_quarter_index(*PERIOD_KEY))
        .select(
            "source_id",
            "period",
            F.sum("days").over(Window.partitionBy("period")).alias("days"),
        )
    )


def quarterly_facts(
    tickets: DataFrame, settings: Settings, sources: DataFrame | None = None
) -> DataFrame:
    """Build facts for each ``period``, using only that period's sources and their days.

    Late-arriving records are assigned to their source's period. Pass the result of ``get_valid_source_periods``
    as ``sources`` to avoid recomputing it.
    """
    sources = get_valid_source_periods(tickets) if sources is None else sources
    period_tickets = join_lookup(
        filter_valid_tickets(tickets, settings.invalid_carriers), sources, ["source_id"]
    )
    return facts_from_sums(
        aggregate_by_fact_key(period_tickets, "period", "days"), settings
    )


def collect_periods(quarterly_df: DataFrame) -> list[int]:
    """Collect the distinct periods in ascending order. The result size is bounded by the number of sources."""
    return sorted(
        period for (period,) in quarterly_df.select("period").distinct().collect()
    )


def aggregate_totals(
    facts: DataFrame, *keys: str | Column, into: Totals = ROW_TOTALS
) -> DataFrame:
    """Sum the measures by ``keys``. Include ``days`` in the keys to derive daily rates afterwards."""
    return facts.groupBy(*keys).agg(*alias_columns(into.sums()))


def aggregate_traffic(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate facts or route sums by ``keys``, returning sampled ``passengers``, ``days`` and ``pax_day``."""
    return with_daily_rates(
        df.groupBy(*keys, "days").agg(exact_sum("passengers").alias("passengers"))
    )
