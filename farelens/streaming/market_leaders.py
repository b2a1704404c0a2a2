"""Incrementally maintained table of each market's leading carrier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, safe_ratio
from farelens.functions.totals import max_by_passengers
from farelens.keys import MARKET_KEY
from farelens.operators.facts import ticket_aggregates, filter_valid_tickets
from farelens.settings import PLACEHOLDER_CARRIERS
from farelens.sources.versioned import NUM_BUCKETS, UpsertTable
from farelens.streaming.running_sums import StreamingAggregate


class LiveMarketLeaders(StreamingAggregate):
    """Tracks the largest carrier in each market with traffic, along with its market share and fare premium."""

    KEYS = (*MARKET_KEY, "carrier")
    BUCKET_BY = MARKET_KEY
    SCHEMA = "origin string, dest string, carrier string, record_count bigint, passengers double, revenue double"
    LEADERS = (
        "origin string, dest string, passenger_sum double, carrier_count bigint, leader string, "
        "leader_share double, leader_fare_premium double"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self.invalid_carriers = invalid_carriers
        self.leaders = UpsertTable(
            spark, f"{root}/leaders", self.LEADERS, MARKET_KEY, self.BUCKET_BY, buckets
        )

    def aggregate(self, tickets_df: DataFrame) -> DataFrame:
        return (
            filter_valid_tickets(tickets_df, self.invalid_carriers)
            .groupBy(*self.KEYS)
            .agg(*ticket_aggregates())
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        super().store(changes_df, batch_id)
        carriers_df = self.sums.read(
            matching=self.sums.written_in(batch_id).select(*MARKET_KEY)
        )
        markets_df = carriers_df.groupBy(*MARKET_KEY).agg(
            exact_sum("passengers").alias("passenger_sum"),
            exact_sum("revenue").alias("fare_sum"),
            F.count("*").alias("carrier_count"),
            max_by_passengers("carrier", "revenue").alias("top"),
        )
        premium = F.try_divide(
            F.try_divide("top.revenue", "top.passengers"),
            F.try_divide("fare_sum", "passenger_sum"),
        )
        leaders_df = markets_df.select(
            *MARKET_KEY,
            "passenger_sum",
            "carrier_count",
            F.col("top.carrier").alias("leader"),
            safe_ratio("top.passengers", "passenger_sum").alias("leader_share"),
            premium.alias("leader_fare_premium"),
        )
        self.leaders.upsert(leaders_df, batch_id)

    def read(self) -> DataFrame:
        return self.leaders.read().filter("passenger_sum > 0")
