"""Data quality checks for the source ticket data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import quality
from farelens.plans.inputs import WITH_FACTS, read_usable_tickets
from farelens.sources.tables import nan_as_null, read_table, read_tickets
from farelens.sources.versioned import VersionStore
from farelens.storage import new_scratch_path


def source_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quarter and number of days that each file covers, along with the total analysis days.

    A file's quarter is inferred from its first line, so a large ``off_period_count`` suggests that the inferred
    quarter is wrong. Files that were expected but never delivered have zero records and zero days.
    """
    return quality.compute_source_coverage(
        read_tickets(spark, folder), read_table(spark, folder, "ticket_sources")
    )


SOURCE_PERIODS_SQL = f"""{WITH_FACTS}
SELECT source_id, file_path, count(line_no) AS record_count, period_year, period_quarter,
       coalesce(days, 0) AS period_days,
       count(*) FILTER (ticket_year IS DISTINCT FROM period_year OR ticket_quarter IS DISTINCT FROM period_quarter)
           AS off_period_count,
       (SELECT coalesce(sum(days), 0)::BIGINT FROM sources) AS analysis_days
FROM records JOIN sources USING (source_id) FULL JOIN ticket_sources USING (source_id)
GROUP BY source_id, file_path, period_year, period_quarter, days"""


def excluded_tickets(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Summarize how much of each file is excluded because of placeholder carrier codes or missing keys.

    Excluded rows are written unchanged, with their ``outcome``, to the ``tickets`` table in a new version at
    ``quarantine``.
    """
    classified_df = quality.with_outcome(read_table(spark, folder, "tickets"))
    VersionStore(spark, quarantine or new_scratch_path(spark, "quarantine")).save(
        tickets=classified_df.filter("outcome <> 'usable'")
    )
    return quality.summarize_outcomes(nan_as_null(classified_df))


EXCLUDED_TICKETS_SQL = f"""{WITH_FACTS}
SELECT source_id,
       CASE WHEN carrier IN ('--', '99') THEN 'invalid_carrier' WHEN carrier IS NULL THEN 'missing_carrier'
            WHEN origin IS NULL OR dest IS NULL THEN 'missing_airport' WHEN miles IS NULL THEN 'missing_miles'
            ELSE 'usable' END AS outcome,
       count(*) AS record_count, coalesce(sum(passengers), 0) AS passenger_sum,
       coalesce(sum(market_fare), 0) AS fare_sum,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS record_share
FROM records GROUP BY 1, 2"""


def mileage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find airport pairs with conflicting or non-positive distances, which split fact rows and distort yields."""
    return quality.find_mileage_conflicts(read_usable_tickets(spark, folder))


MILEAGE_CONFLICTS_SQL = f"""{WITH_FACTS},
mileages AS (
    SELECT least(origin, dest) AS airport_x, greatest(origin, dest) AS airport_y, miles,
           count(*) OVER (PARTITION BY airport_x, airport_y, miles) AS votes
    FROM usable WHERE origin <> dest)
SELECT airport_x, airport_y, count(DISTINCT miles) AS mileage_count, min(miles) AS min_miles,
       max(miles) AS max_miles, first(miles ORDER BY votes DESC, miles DESC) AS usual_miles,
       count(*) AS record_count, count(*) - max(votes) AS other_records,
       floor(min_miles / 200) <> floor(max_miles / 200) AS crosses_bucket
FROM mileages GROUP BY 1, 2 HAVING mileage_count > 1 OR min_miles <= 0"""


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each file's traffic comes from duplicate lines and from identical records.

    The report does not deduplicate rows. A line loaded more than once is an ingestion error, whereas identical
    records on different lines can be separate bookings at the same fare.
    """
    return quality.count_duplicate_records(read_tickets(spark, folder))


REPEATED_RECORDS_SQL = f"""{WITH_FACTS},
numbered AS (
    SELECT source_id, passengers, row_number() OVER (PARTITION BY source_id, line_no) AS of_line,
           row_number() OVER (PARTITION BY source_id, ticket_year, ticket_quarter, origin, dest, carrier,
                                           passengers, market_fare, miles) AS of_record
    FROM records)
SELECT source_id, count(*) AS record_count, count(*) FILTER (of_line = 1) AS distinct_lines,
       count(*) FILTER (of_record = 1) AS distinct_records, coalesce(sum(passengers), 0) AS passenger_sum,
       coalesce(sum(passengers) FILTER (of_line = 1), 0) AS line_passenger_sum,
       coalesce(sum(passengers) FILTER (of_record = 1), 0) AS record_passenger_sum, max(of_record) AS max_copies
FROM numbered GROUP BY 1"""


def reissue_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records added or removed by a corrected delivery of a quarter.

    Each delivery is diffed against the previous one for the same quarter, so a correction can be reviewed before it
    replaces existing data.
    """
    return quality.diff_reissued_deliveries(
        read_tickets(spark, folder), read_table(spark, folder, "ticket_sources")
    )


REISSUE_DIFFERENCES_SQL = f"""{WITH_FACTS},
compared AS (
    SELECT source_id AS new_source_id, lag(source_id) OVER (
        PARTITION BY period_year, period_quarter ORDER BY received_at NULLS FIRST, source_id) AS old_source_id
    FROM sources LEFT JOIN ticket_sources USING (source_id) QUALIFY old_source_id IS NOT NULL)
SELECT old_source_id, new_source_id, ticket_year, ticket_quarter, origin, dest, carrier, passengers, market_fare,
       miles, count(*) FILTER (source_id = old_source_id) AS old_count,
       count(*) FILTER (source_id = new_source_id) AS new_count
FROM compared JOIN records ON source_id IN (old_source_id, new_source_id)
GROUP BY ALL HAVING old_count <> new_count"""
