"""Input readers shared by most jobs, and their SQL equivalents.

A job that needs only facts accepts the output folder of ``build_facts`` or ``quarterly_facts`` in place of the
folder of input tables. In that case it does not read any tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.totals import MEASURES
from farelens.keys import METRO_PAIR_KEY, PERIOD_KEY
from farelens.operators.facts import (
    DAILY_RATES,
    build_facts,
    quarterly_facts,
    filter_valid_tickets,
)
from farelens.settings import Settings
from farelens.sources import filesystem
from farelens.sources.tables import SCHEMAS, read_default_settings, read_tickets
from farelens.sources.versioned import PartitionedTable, VersionStore

_FACT_SCHEMA = ", ".join(
    [
        "days bigint, record_count bigint, ulcc boolean",
        *(f"{name} string" for name in ("origin", "dest", "carrier", *METRO_PAIR_KEY)),
        *(f"{name} double" for name in ("miles", *MEASURES, *DAILY_RATES)),
    ]
)


def read_usable_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's tickets and keep those that are valid for the fact table."""
    return filter_valid_tickets(read_tickets(spark, folder))


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's stored facts if present, or build them from its tickets and default settings."""
    if has_stored_facts(spark, folder):
        return VersionStore(spark, folder).read_latest(facts=_FACT_SCHEMA)["facts"]
    return build_facts(
        read_tickets(spark, folder), read_default_settings(spark, folder)
    )


def read_settings(spark: SparkSession, folder: str) -> Settings:
    """Read the settings used to build the facts that ``read_facts`` returns."""
    if has_stored_facts(spark, folder):
        schemas = {name: SCHEMAS[name] for name in ("carrier_rules", "metro_areas")}
        return Settings(**VersionStore(spark, folder).read_latest(**schemas))
    return read_default_settings(spark, folder)


def read_quarterly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's stored quarterly facts if present, or build them per period from its tickets."""
    if VersionStore(spark, folder).committed() and not has_stored_facts(spark, folder):
        return get_quarterly_table(spark, folder).read().drop(*PERIOD_KEY)
    return quarterly_facts(
        read_tickets(spark, folder), read_default_settings(spark, folder)
    )


def has_stored_facts(spark: SparkSession, root: str) -> bool:
    """Return whether the latest version at ``root`` contains the output of ``build_facts``."""
    latest_version = VersionStore(spark, root).latest()
    return latest_version is not None and filesystem.exists(
        spark, f"{latest_version}/facts"
    )


def get_quarterly_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the partitioned table that ``quarterly_facts`` writes at ``root``."""
    return PartitionedTable(
        spark,
        root,
        f"period_year int, period_quarter int, period bigint, {_FACT_SCHEMA}",
        PERIOD_KEY,
    )


# In the facts and quarterly CTEs, p, a, r and t are daily passengers, adjusted passengers, revenue and total revenue.
# Thresholds are checked against the decimal sample sums: heads (passengers), paid (fares) and paid_in_all (with fees).
WITH_FACTS = """
WITH RECURSIVE
records AS (
    SELECT * REPLACE (if(isnan(passengers), NULL, passengers) AS passengers,
                      if(isnan(market_fare), NULL, market_fare) AS market_fare,
                      if(isnan(miles), NULL, miles) AS miles)
    FROM tickets),
sources AS (
    SELECT source_id,
           arg_min_null(ticket_year, line_no) AS period_year,
           arg_min_null(ticket_quarter, line_no) AS period_quarter,
           CASE WHEN period_quarter = 1 AND period_year % 4 = 0 THEN 91 WHEN period_quarter = 1 THEN 90
                WHEN period_quarter = 2 THEN 91 ELSE 92 END AS days
    FROM records GROUP BY source_id),
periods AS (
    SELECT period_year, period_quarter, 4 * period_year + period_quarter AS period, sum(days)::BIGINT AS days
    FROM sources WHERE period_year IS NOT NULL AND period_quarter BETWEEN 1 AND 4 GROUP BY ALL),
metros AS (
    SELECT airport, arg_max(metro, listing_no) AS metro
    FROM (SELECT *, unnest(airports) AS airport FROM metro_areas) GROUP BY airport),
usable AS (
    SELECT records.*, coalesce(o.metro, origin) AS origin_metro, coalesce(d.metro, dest) AS dest_metro,
           coalesce(ancillary, 7) AS ancillary, coalesce(extra_seats, 0) AS extra_seats,
           coalesce(ulcc, false) AS ulcc
    FROM records LEFT JOIN carrier_rules USING (carrier)
    LEFT JOIN metros o ON o.airport = origin LEFT JOIN metros d ON d.airport = dest
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND miles IS NOT NULL AND carrier NOT IN ('--', '99')),
sampled AS (
    SELECT period_year, period_quarter, period, days, origin, dest, carrier, miles, origin_metro, dest_metro,
           ancillary, extra_seats, ulcc, count(*) AS record_count,
           coalesce(sum(passengers::DECIMAL(18, 4)), 0) AS heads,
           coalesce(sum(market_fare::DECIMAL(18, 4)), 0) AS paid
    FROM (SELECT usable.*, periods.*
          FROM usable JOIN sources USING (source_id) JOIN periods USING (period_year, period_quarter)
          UNION ALL BY NAME
          SELECT *, (SELECT sum(days)::BIGINT FROM sources) AS days FROM usable)
    GROUP BY ALL),
rated AS (
    SELECT *, 200 * floor(miles / 200) + 100 AS distance_bucket,
           paid + ancillary::DECIMAL(9, 4) * heads AS paid_in_all,
           heads::DOUBLE * 10 / days AS p, p / nullif(1 + extra_seats, 0) AS a,
           paid::DOUBLE * 10 / days AS r, paid_in_all::DOUBLE * 10 / days AS t
    FROM sampled),
facts AS (SELECT * EXCLUDE (period_year, period_quarter, period) FROM rated WHERE period IS NULL),
quarterly AS (SELECT * FROM rated WHERE period IS NOT NULL)
"""

# Aggregate metrics for any grouping of facts. The *_at_mean columns divide the group's fares by its mean distance.
GROUP_METRICS = """
    sum(p) AS pax_day, coalesce(sum(a), 0) AS adj_pax_day,
    sum(p * miles) / nullif(sum(p), 0) AS mean_miles,
    sum(r) / nullif(sum(p), 0) AS fare, sum(t) / nullif(sum(p), 0) AS total_fare,
    sum(t) / nullif(sum(a), 0) AS adj_fare,
    sum(r) / nullif(sum(p * miles), 0) AS base_yield, sum(t) / nullif(sum(p * miles), 0) AS total_yield,
    sum(t) / nullif(sum(a * miles), 0) AS adj_yield,
    fare / nullif(mean_miles, 0) AS base_at_mean, total_fare / nullif(mean_miles, 0) AS total_at_mean,
    adj_fare / nullif(mean_miles, 0) AS adj_at_mean
"""
