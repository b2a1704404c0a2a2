"""Estimated totals for all tickets, scaled up from the sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import SAMPLE_FACTOR, alias_columns
from farelens.functions.totals import ROW_TOTALS
from farelens.keys import MARKET_KEY
from farelens.operators.facts import (
    assign_metros,
    aggregate_by_fact_key,
    filter_valid_tickets,
    with_carrier_rules,
    with_measures,
)
from farelens.settings import Settings


def estimated_total_columns() -> list[Column]:
    """Return passengers, revenue and revenue including fees, scaled from the sample to all tickets."""
    measures = ("passengers", "revenue", "total_revenue")
    return [
        (F.col(measure) * SAMPLE_FACTOR).alias(f"est_{measure}") for measure in measures
    ]


def compute_traffic_rollup(tickets: DataFrame, settings: Settings) -> DataFrame:
    """Compute a cube of totals over travel year, origin metro and carrier; a null dimension means "all".

    Years and carriers are rolled up within each market first. The distinct market count is then a plain row count,
    since each market has exactly one origin metro.
    """
    valid_tickets = filter_valid_tickets(tickets, settings.invalid_carriers).filter(
        "ticket_year IS NOT NULL"
    )
    routes = with_measures(
        with_carrier_rules(
            aggregate_by_fact_key(valid_tickets, "ticket_year"), settings
        )
    )
    aggregations = [
        F.sum("record_count").alias("record_count"),
        *alias_columns(ROW_TOTALS.sums()),
    ]
    market_keys = ["origin_metro", *MARKET_KEY]
    grouping_sets = ([], ["ticket_year"], ["carrier"], ["ticket_year", "carrier"])
    dimensions = ["ticket_year", "origin_metro", "carrier"]
    return (
        assign_metros(routes, settings.metro_areas)
        .groupingSets(
            [market_keys + grouping_set for grouping_set in grouping_sets],
            *market_keys,
            "ticket_year",
            "carrier",
        )
        .agg(*aggregations)
        .groupingSets([dimensions, ["ticket_year", "carrier"]], *dimensions)
        .agg(F.count("*").alias("market_count"), *aggregations)
        .select(
            *dimensions,
            "record_count",
            "market_count",
            *estimated_total_columns(),
            ROW_TOTALS.yields().total.alias("total_yield"),
        )
    )
