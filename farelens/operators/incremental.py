"""Incrementally update stored route sums from new deliveries, without reprocessing earlier ones.

Each run commits its sums and source metadata atomically as one new version, so an interrupted run changes
nothing and is safe to retry. A source must not be split across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, daily_rate
from farelens.keys import FACT_KEY, PERIOD_KEY
from farelens.operators.facts import (
    analysis_days,
    aggregate_by_fact_key,
    infer_source_periods,
    filter_valid_tickets,
)
from farelens.operators.lookup import join_lookup
from farelens.operators.quality import get_deliveries
from farelens.settings import PLACEHOLDER_CARRIERS
from farelens.sources.versioned import VersionStore
from farelens.storage import create_empty_table, materialize

_PERIOD_SCHEMA = "period_year int, period_quarter int"
_ROUTE_SCHEMA = "origin string, dest string, carrier string, miles double"
_SUM_COLUMN_NAMES = {"passengers": "passenger_sum", "revenue": "fare_sum"}


class RouteTotals:
    """Cumulative route totals across all merged sources, with each source counted exactly once."""

    SOURCES = f"source_id bigint, {_PERIOD_SCHEMA}, days int"
    TOTALS = f"{_ROUTE_SCHEMA}, record_count bigint, source_count bigint, passenger_sum double, fare_sum double"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
    ):
        self._versions = VersionStore(spark, root)
        self._invalid_carriers = invalid_carriers

    def merge(self, tickets: DataFrame) -> bool:
        """Merge new sources from ``tickets``, skipping those already merged. Return whether any were new."""
        next_version = self._versions.next_number()
        stored = self._stored()
        new_sources = materialize(
            infer_source_periods(tickets).join(
                stored["sources"], "source_id", "left_anti"
            )
        )
        if new_sources.isEmpty():
            return False
        new_tickets = join_lookup(
            filter_valid_tickets(tickets, self._invalid_carriers),
            new_sources.select("source_id"),
            ["source_id"],
        )
        totals = (
            aggregate_by_fact_key(new_tickets, "source_id")
            .withColumnsRenamed(_SUM_COLUMN_NAMES)
            .drop("source_id")
            .withColumn("source_count", F.lit(1))
            .unionByName(stored["totals"])
            .groupBy(*FACT_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in ("record_count", "source_count")),
                *(exact_sum(name).alias(name) for name in _SUM_COLUMN_NAMES.values()),
            )
        )
        with self._versions.commit(next_version) as version_dir:
            totals.write.parquet(f"{version_dir}/totals")
            stored["sources"].unionByName(new_sources).write.parquet(
                f"{version_dir}/sources"
            )
        return True

    def sources(self) -> DataFrame:
        """Return the merged sources with their periods and day counts."""
        return self._stored()["sources"]

    def read(self) -> DataFrame:
        """Return the totals, with daily rates computed over the total days of all merged sources."""
        stored = self._stored()
        return (
            stored["totals"]
            .withColumn("analysis_days", analysis_days(stored["sources"]).scalar())
            .withColumn("pax_day", daily_rate("passenger_sum", "analysis_days"))
            .withColumn("revenue_day", daily_rate("fare_sum", "analysis_days"))
        )

    def _stored(self) -> dict[str, DataFrame]:
        return self._versions.read_latest(totals=self.TOTALS, sources=self.SOURCES)


class CurrentQuarters:
    """Route sums partitioned by period, using only the latest delivery for each period."""

    SOURCES = (
        f"source_id bigint, {_PERIOD_SCHEMA}, received_at timestamp_ntz, version bigint"
    )
    ROUTES = f"{_PERIOD_SCHEMA}, source_id bigint, {_ROUTE_SCHEMA}, record_count bigint, passenger_sum double, fare_sum double"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, root)
        self._invalid_carriers = invalid_carriers

    def apply(self, tickets: DataFrame, delivery_log: DataFrame) -> bool:
        """Upsert each period for which ``tickets`` contains a newer delivery. Return whether any period changed.

        A null ``received_at`` is treated as the oldest, and ties are broken by highest source ID. Files for
        other periods are not rewritten.
        """
        latest_first = Window.partitionBy(*PERIOD_KEY).orderBy(
            F.desc_nulls_last("received_at"),
            F.desc("source_id"),
            F.desc_nulls_last("version"),
        )
        next_version = self._versions.next_number()
        candidates = self.sources().unionByName(
            get_deliveries(tickets, delivery_log), allowMissingColumns=True
        )
        latest_sources = materialize(
            candidates.withColumn("place", F.row_number().over(latest_first))
            .filter("place = 1")
            .drop("place")
        )
        new_sources = latest_sources.filter("version IS NULL").select(
            "source_id", *PERIOD_KEY
        )
        if new_sources.isEmpty():
            return False
        new_tickets = join_lookup(
            filter_valid_tickets(tickets, self._invalid_carriers),
            new_sources,
            ["source_id"],
        )
        routes = aggregate_by_fact_key(
            new_tickets, *PERIOD_KEY, "source_id"
        ).withColumnsRenamed(_SUM_COLUMN_NAMES)
        with self._versions.commit(next_version) as version_dir:
            routes.write.partitionBy(*PERIOD_KEY).parquet(f"{version_dir}/routes")
            latest_sources.fillna({"version": next_version}).write.parquet(
                f"{version_dir}/sources"
            )
        return True

    def sources(self) -> DataFrame:
        """Return the current source for each period and the version that stores its sums."""
        return self._versions.read_latest(sources=self.SOURCES)["sources"]

    def read(self) -> DataFrame:
        """Return the route sums from each period's current source."""
        sources_by_version = (
            self.sources().groupBy("version").agg(F.collect_list("source_id")).collect()
        )
        routes = create_empty_table(self._spark, self.ROUTES)
        for version, source_ids in sources_by_version:
            stored = self._spark.read.schema(self.ROUTES).parquet(
                f"{self._versions.folder(version)}/routes"
            )
            routes = routes.unionByName(
                stored.filter(F.col("source_id").isin(source_ids))
            )
        return routes
