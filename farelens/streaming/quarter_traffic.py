"""Running totals per travel quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.calendar import is_valid_quarter
from farelens.operators.facts import (
    revenue_with_fees,
    ticket_aggregates,
    filter_valid_tickets,
    with_carrier_rules,
)
from farelens.operators.rollup import estimated_total_columns
from farelens.settings import Settings
from farelens.streaming.running_sums import StreamingAggregate


class LiveQuarterTraffic(StreamingAggregate):
    """Estimated quarterly totals per origin and carrier. Late-arriving tickets count toward their travel quarter."""

    KEYS = ("ticket_year", "ticket_quarter", "origin", "carrier")
    SCHEMA = (
        "ticket_year int, ticket_quarter int, origin string, carrier string, "
        "record_count bigint, passengers double, revenue double"
    )

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        super().__init__(spark, root)
        self.settings = settings

    def aggregate(self, tickets_df: DataFrame) -> DataFrame:
        valid_period_df = tickets_df.filter(
            is_valid_quarter("ticket_year", "ticket_quarter")
        )
        return (
            filter_valid_tickets(valid_period_df, self.settings.invalid_carriers)
            .groupBy(*self.KEYS)
            .agg(*ticket_aggregates())
        )

    def read(self) -> DataFrame:
        totals_df = with_carrier_rules(self.sums.read(), self.settings).withColumn(
            "total_revenue", revenue_with_fees()
        )
        return totals_df.select(*self.KEYS, "record_count", *estimated_total_columns())
