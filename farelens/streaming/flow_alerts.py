"""Streaming alerts for directional imbalances in passenger flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import days_in_quarter
from farelens.keys import AIRPORT_PAIR_KEY, PERIOD_KEY
from farelens.operators.flows import compare_directions, aggregate_pairs_with_period
from farelens.settings import PLACEHOLDER_CARRIERS, FlowLimits
from farelens.sources.versioned import NUM_BUCKETS, UpsertTable
from farelens.streaming.running_sums import StreamingAggregate


class LiveFlowAlerts(StreamingAggregate):
    """Tracks routes whose two directions are currently imbalanced. An alert clears once the return traffic arrives.

    A batch may contain a source's first line, which can change the day count used for all of its flows. Every route
    of each source in the batch is therefore re-evaluated. Only those sources' buckets are read, and only changed
    alerts are written.
    """

    KEYS = ("source_id", *AIRPORT_PAIR_KEY)
    BUCKET_BY = ("source_id",)
    SCHEMA = (
        "source_id bigint, airport_x string, airport_y string, right_passengers double, "
        "left_passengers double, first_line bigint, period_year int, period_quarter int"
    )
    ALERTS = (
        "source_id bigint, airport_x string, airport_y string, route string, right_pax_day double, "
        "left_pax_day double, diff_pax_day double, relative_diff double, flagged boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        limits: FlowLimits = FlowLimits(),
        invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, root, buckets)
        self.limits = limits
        self.invalid_carriers = invalid_carriers
        self.alerts = UpsertTable(
            spark, f"{root}/alerts", self.ALERTS, self.KEYS, self.BUCKET_BY, buckets
        )

    def aggregate(self, tickets_df: DataFrame) -> DataFrame:
        return aggregate_pairs_with_period(tickets_df, self.invalid_carriers)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        super().store(changes_df, batch_id)
        updated_sources_df = (
            self.sums.written_in(batch_id).select("source_id").distinct()
        )
        pairs_df = self.sums.read(matching=updated_sources_df)
        sources_df = (
            pairs_df.groupBy("source_id")
            .agg(*(F.min_by(name, "first_line").alias(name) for name in PERIOD_KEY))
            .withColumn("days", days_in_quarter(*PERIOD_KEY))
        )
        flows_df = compare_directions(
            pairs_df.filter("airport_x IS NOT NULL"), sources_df, self.limits
        )
        alert = F.struct(*flows_df.columns)
        open_alerts_df = (
            self.alerts.read(matching=updated_sources_df)
            .filter("flagged")
            .select(*self.KEYS, alert.alias("before"))
        )
        has_changed = ~F.when(F.col("flagged"), alert).eqNullSafe(F.col("before"))
        self.alerts.upsert(
            flows_df.join(open_alerts_df, list(self.KEYS), "left")
            .filter(has_changed)
            .drop("before"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter("flagged").drop("flagged")
