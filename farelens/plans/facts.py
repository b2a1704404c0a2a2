"""Jobs that build the fact table and expose its intermediate steps for inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.calendar import from_quarter_index
from farelens.keys import FACT_KEY, METRO_PAIR_KEY, PERIOD_KEY
from farelens.operators import facts
from farelens.operators.distance import with_distance_bucket
from farelens.plans.inputs import (
    WITH_FACTS,
    get_quarterly_table,
    read_facts,
    read_settings,
    read_usable_tickets,
)
from farelens.sources.tables import read_default_settings, read_tickets
from farelens.sources.versioned import VersionStore
from farelens.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

FACT_COLUMNS = (*FACT_KEY, *METRO_PAIR_KEY, *facts.DAILY_RATES)
SELECT_FACT_COLUMNS = """
SELECT origin, dest, carrier, miles, origin_metro, dest_metro,
       p AS pax_day, a AS adj_pax_day, r AS revenue_day, t AS total_revenue_day"""


def build_facts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute daily passengers and revenue per carrier and route, and save them as a new version at ``output``.

    The sample sums and the effective settings are saved too, so downstream jobs can use ``output`` as their folder.
    """
    settings = read_settings(spark, folder)
    saved_tables = VersionStore(spark, output or new_scratch_path(spark, "facts")).save(
        facts=read_facts(spark, folder),
        carrier_rules=settings.carrier_rules,
        metro_areas=settings.metro_areas,
    )
    return saved_tables["facts"].select(*FACT_COLUMNS)


BUILD_FACTS_SQL = f"{WITH_FACTS} {SELECT_FACT_COLUMNS} FROM facts"


def quarterly_facts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the facts for each quarter and write them to ``output``, partitioned by period.

    A run overwrites every partition that its sources cover, even if it yields no rows for that period, and leaves
    the other partitions unchanged. Trend and model jobs can use ``output`` as their folder.
    """
    table = get_quarterly_table(
        spark, output or new_scratch_path(spark, "quarterly_facts")
    )
    tickets = read_tickets(spark, folder)
    source_periods = materialize(facts.get_valid_source_periods(tickets))
    facts_df = facts.quarterly_facts(
        tickets, read_default_settings(spark, folder), source_periods
    )
    table.replace(
        facts_df.select("*", *from_quarter_index("period")),
        source_periods.select(*from_quarter_index("period")),
    )
    log.info("Stored quarterly facts under %s", table.root)
    return table.read().select(*PERIOD_KEY, *FACT_COLUMNS)


QUARTERLY_FACTS_SQL = f"""{WITH_FACTS}
SELECT period_year, period_quarter, origin, dest, carrier, miles, origin_metro, dest_metro,
       p AS pax_day, a AS adj_pax_day, r AS revenue_day, t AS total_revenue_day
FROM quarterly"""


def quarter_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarter that each source covers and the number of days in that quarter."""
    return facts.infer_source_periods(read_tickets(spark, folder))


QUARTER_DAYS_SQL = f"{WITH_FACTS} SELECT * FROM sources"


def analysis_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days in the analysis period, the denominator of all daily rates."""
    return facts.analysis_days(quarter_days(spark, folder))


ANALYSIS_DAYS_SQL = (
    f"{WITH_FACTS} SELECT coalesce(sum(days), 0)::BIGINT AS analysis_days FROM sources"
)


def drop_invalid_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out tickets with a placeholder carrier code."""
    return facts.drop_invalid_carriers(read_tickets(spark, folder))


DROP_INVALID_CARRIERS_SQL = (
    f"{WITH_FACTS} SELECT * FROM records WHERE (carrier IN ('--', '99')) IS NOT TRUE"
)


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sampled record counts, passengers and fares by carrier, route and distance."""
    return facts.aggregate_by_fact_key(read_usable_tickets(spark, folder))


CONSOLIDATE_SQL = f"""{WITH_FACTS}
SELECT origin, dest, carrier, miles, record_count, heads::DOUBLE AS passengers, paid::DOUBLE AS revenue
FROM facts"""


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the sample up to estimate total passengers and revenue per day."""
    route_sums = facts.compute_route_sums(read_tickets(spark, folder))
    return facts.with_daily_rates(route_sums).select(
        *FACT_KEY, "pax_day", "revenue_day"
    )


DAILY_RATES_SQL = f"{WITH_FACTS} SELECT origin, dest, carrier, miles, p AS pax_day, r AS revenue_day FROM facts"


def density_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily passengers before and after adjusting for the carrier's seat density."""
    return read_facts(spark, folder).select(*FACT_KEY, "pax_day", "adj_pax_day")


DENSITY_ADJUST_SQL = f"""{WITH_FACTS}
SELECT origin, dest, carrier, miles, p AS pax_day, a AS adj_pax_day FROM facts"""


def ancillary_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue before and after adding the carrier's assumed ancillary fees."""
    return read_facts(spark, folder).select(
        *FACT_KEY, "revenue_day", "total_revenue_day"
    )


ANCILLARY_REVENUE_SQL = f"""{WITH_FACTS}
SELECT origin, dest, carrier, miles, r AS revenue_day, t AS total_revenue_day FROM facts"""


def assign_metros(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin and destination metro of each fact row."""
    return read_facts(spark, folder).select(*FACT_KEY, *METRO_PAIR_KEY)


ASSIGN_METROS_SQL = f"{WITH_FACTS} SELECT origin, dest, carrier, miles, origin_metro, dest_metro FROM facts"


def distance_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance bucket of each fact row."""
    return with_distance_bucket(consolidate(spark, folder)).select(
        *FACT_KEY, "distance_bucket"
    )


DISTANCE_BUCKET_SQL = (
    f"{WITH_FACTS} SELECT origin, dest, carrier, miles, distance_bucket FROM facts"
)


def parameter_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective metro, fees, extra seats and ULCC flag for each carrier and airport in the tickets."""
    settings = read_default_settings(spark, folder)
    carrier_airports = consolidate(spark, folder).selectExpr(
        "carrier", "explode(array(origin, dest)) AS airport"
    )
    return (
        facts.with_carrier_rules(carrier_airports.distinct(), settings)
        .join(facts.build_airport_metro_lookup(settings.metro_areas), "airport", "left")
        .withColumn("metro", F.coalesce("metro", "airport"))
        .select("carrier", "airport", "metro", "ancillary", "extra_seats", "ulcc")
    )


PARAMETER_TABLES_SQL = f"""{WITH_FACTS}
SELECT carrier, origin AS airport, origin_metro AS metro, ancillary, extra_seats, ulcc FROM facts
UNION SELECT carrier, dest, dest_metro, ancillary, extra_seats, ulcc FROM facts"""
