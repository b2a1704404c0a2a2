"""Build the market report from loaded tickets or directly from quarterly CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import days_in_quarter, from_quarter_index
from farelens.keys import PERIOD_KEY
from farelens.operators import report
from farelens.operators.facts import (
    preaggregate_tickets,
    aggregate_by_fact_key,
    facts_from_sums,
    filter_valid_tickets,
)
from farelens.operators.flows import flow_summary
from farelens.plans import distance, markets
from farelens.plans.endpoints import SELECT_ENDPOINT_ALL_ROLES
from farelens.plans.inputs import (
    WITH_FACTS,
    has_stored_facts,
    read_facts,
    read_quarterly_facts,
    read_settings,
)
from farelens.plans.pruning import WITH_RETAINED_FACTS
from farelens.settings import ReportLimits, Settings
from farelens.sources import report_csv
from farelens.sources.settings_json import settings_from_json
from farelens.sources.tables import read_default_settings, read_tickets
from farelens.sources.text_files import list_files
from farelens.sources.ticket_csv import load_ticket_files
from farelens.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)


def report_from_files(
    spark: SparkSession,
    output: str,
    inputs: Sequence[str],
    settings: Settings | str,
    staging_path: str | None = None,
) -> DataFrame:
    """Run the end-to-end job: load quarterly CSV files and write the sorted market report as CSV.

    ``settings`` may be a JSON document. Parsed tickets and quarantined lines are stored in the new folder
    ``staging_path``, which defaults to a path in the shared scratch folder. Nothing is written to ``output`` if the
    arguments are invalid or no file contains a readable ticket.
    """
    report_csv.validate_report_path(spark, output)
    files = list_files(spark, inputs)
    if isinstance(settings, str):
        settings = settings_from_json(spark, settings)
    staging_path = staging_path or new_scratch_path(spark, "loaded")
    for source_id, path in files.items():
        log.info("Source %d is %s", source_id, path)
    tickets = load_ticket_files(spark, files, staging_path).tickets()
    if tickets.isEmpty():
        raise ValueError(
            f"None of the {len(files)} input files holds a readable ticket; see {staging_path}"
        )
    log.info("Tickets and quarantined lines are in %s", staging_path)
    return publish_report(tickets, settings, output)


def publish_report(tickets: DataFrame, settings: Settings, output: str) -> DataFrame:
    """Log flow imbalances per source, write the report to ``output`` (overwriting any previous one), and return it."""
    report_csv.validate_report_path(tickets.sparkSession, output)
    tickets = materialize(preaggregate_tickets(tickets))
    summary = flow_summary(tickets, settings.flows, settings.invalid_carriers)
    sources = summary.withColumn("days", days_in_quarter(*PERIOD_KEY)).collect()
    for source in sources:
        log.log(
            logging.WARNING if source.flagged_count else logging.INFO,
            "Source %(source_id)d (%(period_year)s Q%(period_quarter)s): %(flagged_count)d of %(pair_count)d "
            "routes have uneven passenger flows (%(flagged_percent).2f%%)",
            source.asDict() | {"flagged_percent": source.flagged_percent or 0.0},
        )
    total_days = F.lit(sum(source.days for source in sources)).cast("bigint")
    sums = aggregate_by_fact_key(
        filter_valid_tickets(tickets, settings.invalid_carriers)
    ).withColumn("days", total_days)
    return _write_report(facts_from_sums(sums, settings), settings, output)


def _write_report(facts: DataFrame, settings: Settings, output: str) -> DataFrame:
    report_df = materialize(report.market_report(facts, settings))
    report_csv.write_report_csv(report_df, output)
    log.info("The report is in %s", output)
    return report_df


def report_filter(
    spark: SparkSession, folder: str, limits: ReportLimits = ReportLimits()
) -> DataFrame:
    """Flag whether each fact qualifies for the report and which thresholds it fails."""
    return report.evaluate_report_limits(read_facts(spark, folder), limits)


_SELECT_REPORT_FILTER = """
SELECT origin, dest, carrier, miles, p AS pax_day, in_pair::DOUBLE * 10 / days AS metro_pax_day,
       carrier_in_pair::DOUBLE / nullif(in_pair, 0) AS carrier_metro_share,
       heads * 10 >= days AS passes_carrier_floor, in_pair >= days AS passes_metro_floor,
       in_pair <> 0 AND carrier_in_pair * sign(in_pair) >= 0.01 * abs(in_pair) AS passes_metro_share,
       passes_carrier_floor AND passes_metro_floor AND passes_metro_share AS kept
FROM facts NATURAL JOIN (SELECT origin_metro, dest_metro, sum(heads) AS in_pair FROM facts GROUP BY ALL)
NATURAL JOIN (SELECT origin_metro, dest_metro, carrier, sum(heads) AS carrier_in_pair FROM facts GROUP BY ALL)"""
REPORT_FILTER_SQL = WITH_FACTS + _SELECT_REPORT_FILTER


def enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all metrics for each reportable fact, without pruning."""
    return report.enrich_facts(read_facts(spark, folder), read_settings(spark, folder))


_SELECT_ENRICHED = f"""
SELECT * EXCLUDE (adj_pax_miles_day)
FROM (SELECT origin, dest, carrier, miles, origin_metro, dest_metro, p AS carrier_pax_day, a AS carrier_adj_pax_day
      FROM facts JOIN ({_SELECT_REPORT_FILTER}) USING (origin, dest, carrier, miles) WHERE kept)
NATURAL LEFT JOIN ({markets.SELECT_CARRIER_FARES})
NATURAL LEFT JOIN ({markets.SELECT_MARKET_METRICS})
NATURAL LEFT JOIN ({markets.SELECT_MARKET_PREMIUMS})
NATURAL LEFT JOIN ({markets.SELECT_CARRIER_METRO_METRICS})
NATURAL LEFT JOIN ({markets.SELECT_METRO_METRICS})
NATURAL LEFT JOIN ({markets.SELECT_METRO_PREMIUMS})
NATURAL LEFT JOIN ({SELECT_ENDPOINT_ALL_ROLES})
NATURAL LEFT JOIN ({distance.SELECT_DISTANCE_PREMIUMS})
NATURAL LEFT JOIN ({distance.SELECT_METRO_DISTANCE_PREMIUMS})
NATURAL LEFT JOIN ({distance.SELECT_ORIGIN_DISTANCE_PREMIUM})
NATURAL LEFT JOIN ({distance.SELECT_ORIGIN_AVERAGE_PREMIUM})
NATURAL LEFT JOIN ({distance.SELECT_YIELD_MILES})"""
ENRICH_SQL = WITH_FACTS + _SELECT_ENRICHED


def blend_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all metrics for each reportable fact, using the facts retained after pruning for yields and premiums."""
    return report.blend_populations(
        read_facts(spark, folder), read_settings(spark, folder)
    )


_POST_PRUNING_METRIC_PREDICATE = (
    "regexp_matches(name, '(yield|premium|premium_miles)$') AND name <> 'carrier_yield'"
)
_WITH_BLENDED = f"""{WITH_RETAINED_FACTS},
blended AS (
    FROM (SELECT COLUMNS(lambda name: NOT ({_POST_PRUNING_METRIC_PREDICATE})) FROM ({_SELECT_ENRICHED}))
    LEFT JOIN (SELECT origin, dest, carrier, miles, COLUMNS(lambda name: {_POST_PRUNING_METRIC_PREDICATE})
               FROM (WITH facts AS (FROM survivors) {_SELECT_ENRICHED}))
    USING (origin, dest, carrier, miles))"""
BLEND_POPULATIONS_SQL = f"{_WITH_BLENDED} SELECT * FROM blended"


def market_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return traffic, fares, yields and premiums per carrier and route, and write them to ``output`` as CSV."""
    output = output or new_scratch_path(spark, "market_report.csv")
    if has_stored_facts(spark, folder):
        return _write_report(
            read_facts(spark, folder), read_settings(spark, folder), output
        )
    return publish_report(
        read_tickets(spark, folder), read_default_settings(spark, folder), output
    )


MARKET_REPORT_SQL = f"""{_WITH_BLENDED}
SELECT {", ".join(report_csv.COLUMNS)}
FROM (SELECT *, dest AS destination, dest_metro AS destination_metro, miles AS nonstop_miles,
             carrier_origin_metro_market_share AS carrier_origin_metro_share
      FROM blended)"""


def write_report_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the market report as CSV and read it back. The round trip must be lossless."""
    output = output or new_scratch_path(spark, "market_report.csv")
    market_report(spark, folder, output)
    return report_csv.read_report_csv(spark, output)


WRITE_REPORT_CSV_SQL = MARKET_REPORT_SQL


def quarterly_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build a separate market report for each quarter in a single pass over the tickets."""
    reports = report.market_report(
        read_quarterly_facts(spark, folder),
        read_default_settings(spark, folder),
        "period",
    )
    return reports.select(*from_quarter_index("period"), *report_csv.COLUMNS)
