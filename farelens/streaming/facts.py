"""Incrementally maintained fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.calendar import days_in_quarter
from farelens.functions.tickets import is_valid_ticket
from farelens.keys import FACT_KEY, PERIOD_KEY
from farelens.operators.facts import (
    analysis_days,
    facts_from_sums,
    period_at_first_line,
    ticket_aggregates,
)
from farelens.settings import Settings
from farelens.streaming.running_sums import StreamingAggregate


class LiveFacts(StreamingAggregate):
    """Streaming fact table whose daily rates adjust as the analysis period grows.

    The state has one row per route and one per source. Rates are computed at read time, so a new source lowers
    the rates of all routes without rewriting their rows.
    """

    KEYS = ("source_id", *FACT_KEY)
    SCHEMA = (
        "source_id bigint, origin string, dest string, carrier string, miles double, "
        "record_count bigint, passengers double, revenue double, period_year int, period_quarter int"
    )

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        super().__init__(spark, root)
        self.settings = settings

    def aggregate(self, tickets_df: DataFrame) -> DataFrame:
        grouped = tickets_df.groupingSets([["source_id"], list(FACT_KEY)], *self.KEYS)
        return grouped.agg(*ticket_aggregates(), *period_at_first_line())

    def read(self) -> DataFrame:
        sums_df = self.sums.read()
        sources_df = sums_df.filter("source_id IS NOT NULL").withColumn(
            "days", days_in_quarter(*PERIOD_KEY)
        )
        routes_df = sums_df.filter(
            is_valid_ticket(self.settings.invalid_carriers)
        ).drop("source_id", *PERIOD_KEY)
        return facts_from_sums(
            routes_df.withColumn("days", analysis_days(sources_df).scalar()),
            self.settings,
        )
