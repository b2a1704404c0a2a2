"""Data quality checks on delivered ticket files: coverage, rejected records, duplicates and conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import distance_bucket, exact_sum
from farelens.functions.calendar import days_in_quarter
from farelens.functions.tickets import sorted_airport_pair, has_invalid_carrier
from farelens.keys import AIRPORT_PAIR_KEY, PERIOD_KEY, RECORD_COLUMNS
from farelens.operators.facts import period_at_first_line, infer_source_periods
from farelens.operators.lookup import join_lookup
from farelens.partitioning import spread, repartition_and_aggregate
from farelens.settings import BUCKET_SIZE, PLACEHOLDER_CARRIERS
from farelens.storage import materialize


def compute_source_coverage(tickets: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return the record count, period, day count and off-period record count of each delivered or expected source."""
    source_stats = materialize(
        tickets.groupBy("source_id", "ticket_year", "ticket_quarter")
        .agg(F.count("*").alias("records"), F.min("line_no").alias("first_line"))
        .groupBy("source_id")
        .agg(
            F.sum("records").alias("record_count"),
            *period_at_first_line("first_line"),
            F.expr("sum(records) - min_by(records, first_line) AS off_period_count"),
        )
        .withColumn("period_days", days_in_quarter(*PERIOD_KEY))
    )
    return (
        source_stats.join(delivery_log, "source_id", "full")
        .select(
            "source_id",
            "file_path",
            "record_count",
            *PERIOD_KEY,
            "period_days",
            "off_period_count",
        )
        .withColumn("analysis_days", source_stats.agg(F.sum("period_days")).scalar())
        .fillna(0, ["record_count", "period_days", "off_period_count", "analysis_days"])
    )


def with_outcome(
    tickets: DataFrame, invalid_carriers: Sequence[str] = PLACEHOLDER_CARRIERS
) -> DataFrame:
    """Add an ``outcome`` column: ``usable``, or the first reason the ticket is excluded from the facts."""
    return tickets.withColumn(
        "outcome",
        F.when(has_invalid_carrier(invalid_carriers), "invalid_carrier")
        .when(F.expr("carrier IS NULL"), "missing_carrier")
        .when(F.expr("origin IS NULL OR dest IS NULL"), "missing_airport")
        .when(F.expr("miles IS NULL OR isnan(miles)"), "missing_miles")
        .otherwise("usable"),
    )


def summarize_outcomes(labeled_tickets: DataFrame) -> DataFrame:
    """Aggregate records, passengers and fares by source and outcome, with each outcome's share of the source's records."""
    return (
        labeled_tickets.groupBy("source_id", "outcome")
        .agg(
            F.count("*").alias("record_count"),
            exact_sum("passengers").alias("passenger_sum"),
            exact_sum("market_fare").alias("fare_sum"),
        )
        .withColumn(
            "record_share",
            F.expr("record_count / sum(record_count) OVER (PARTITION BY source_id)"),
        )
    )


def find_mileage_conflicts(
    valid_tickets: DataFrame, bucket_size: float = BUCKET_SIZE
) -> DataFrame:
    """Find airport pairs reported with multiple distances or a non-positive distance."""
    return (
        valid_tickets.filter("origin <> dest")
        .groupBy(*sorted_airport_pair(), "miles")
        .agg(F.count("*").alias("records"))
        .groupBy(*AIRPORT_PAIR_KEY)
        .agg(
            F.count("*").alias("mileage_count"),
            F.min("miles").alias("min_miles"),
            F.max("miles").alias("max_miles"),
            F.max(F.struct("records", "miles"))["miles"].alias("usual_miles"),
            F.sum("records").alias("record_count"),
            F.expr("sum(records) - max(records) AS other_records"),
        )
        .filter("mileage_count > 1 OR min_miles <= 0")
        .withColumn(
            "crosses_bucket",
            distance_bucket("min_miles", bucket_size)
            != distance_bucket("max_miles", bucket_size),
        )
    )


def count_duplicate_records(tickets: DataFrame) -> DataFrame:
    """Count records and passengers per source: raw, deduplicated by line number, and deduplicated by record content."""
    line_stats = (
        repartition_and_aggregate(
            tickets, ["source_id", "line_no"], F.max("passengers").alias("passengers")
        )
        .groupBy("source_id")
        .agg(
            F.count("*").alias("distinct_lines"),
            exact_sum("passengers").alias("line_passenger_sum"),
        )
    )
    record_stats = (
        repartition_and_aggregate(
            tickets, ["source_id", *RECORD_COLUMNS], F.count("*").alias("copies")
        )
        .groupBy("source_id")
        .agg(
            F.sum("copies").alias("record_count"),
            F.count("*").alias("distinct_records"),
            exact_sum("passengers * copies").alias("passenger_sum"),
            exact_sum("passengers").alias("record_passenger_sum"),
            F.max("copies").alias("max_copies"),
        )
    )
    return record_stats.join(line_stats, "source_id").select(
        "source_id",
        "record_count",
        "distinct_lines",
        "distinct_records",
        "passenger_sum",
        "line_passenger_sum",
        "record_passenger_sum",
        "max_copies",
    )


def get_deliveries(tickets: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return each ticket source with its period and, if present in the delivery log, its received timestamp."""
    received_times = delivery_log.select("source_id", "received_at")
    return (
        infer_source_periods(tickets)
        .select("source_id", *PERIOD_KEY)
        .join(received_times, "source_id", "left")
    )


def diff_reissued_deliveries(tickets: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return the records whose counts differ between consecutive deliveries of the same period.

    Records have no primary key, so deliveries are compared as multisets: a corrected fare is a delete plus an insert.
    """
    delivery_window = Window.partitionBy(*PERIOD_KEY).orderBy(
        F.asc_nulls_first("received_at"), "source_id"
    )
    delivery_pairs = (
        get_deliveries(tickets, delivery_log)
        .select(
            F.lag("source_id").over(delivery_window).alias("old_source_id"),
            F.col("source_id").alias("new_source_id"),
        )
        .filter("old_source_id IS NOT NULL")
        .withColumn("source_id", F.explode(F.array("old_source_id", "new_source_id")))
    )
    records = join_lookup(tickets, delivery_pairs, ["source_id"])
    group_keys = ("old_source_id", "new_source_id", *RECORD_COLUMNS)
    # Records in a delivery are mostly unique, so map-side aggregation would use memory without reducing the shuffle.
    return (
        spread(records, records.count(), *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(source_id = old_source_id) AS old_count"),
            F.expr("count_if(source_id = new_source_id) AS new_count"),
        )
        .filter("old_count <> new_count")
    )
