"""Jobs that prune low-volume traffic, audit the removals, measure their effect and apply each threshold separately.

With the default thresholds, the market and metro floors remove nothing, so the diagnostic jobs default to
``STRICT_PRUNING``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.keys import FACT_KEY, METRO_PAIR_KEY
from farelens.operators import pruning, report
from farelens.plans.facts import FACT_COLUMNS, SELECT_FACT_COLUMNS
from farelens.plans.inputs import GROUP_METRICS, WITH_FACTS, read_facts
from farelens.settings import STRICT_PRUNING, PruningLimits
from farelens.sources.tables import read_default_settings

# Expects a "limited" CTE: facts plus a scope and the six thresholds. "sweeps" holds each iteration's input rows.
PRUNING_CTES = """
sweeps AS (
    SELECT *, 0 AS sweep, if(heads * 10 < carrier_floor * days, 'carrier_floor', 'kept') AS outcome FROM limited
    UNION ALL
    SELECT * EXCLUDE (in_market, busy, in_pair, carrier_in_pair, market_ok, metro_ok) REPLACE (
        sweep + 1 AS sweep,
        CASE WHEN NOT busy THEN 'market_floor' WHEN in_pair * 10 < metro_floor * days THEN 'metro_floor'
             WHEN market_ok AND metro_ok THEN 'kept' WHEN heads * 10 > exempt_above * days THEN 'exempt'
             WHEN NOT market_ok THEN 'market_share' ELSE 'metro_share' END AS outcome)
    FROM (SELECT *, sum(heads) FILTER (busy) OVER (PARTITION BY scope, origin_metro, dest_metro) AS in_pair,
                 sum(heads) FILTER (busy) OVER (PARTITION BY scope, origin_metro, dest_metro, carrier)
                     AS carrier_in_pair,
                 in_market <> 0 AND heads * sign(in_market) >= min_market_share * abs(in_market) AS market_ok,
                 in_pair <> 0 AND carrier_in_pair * sign(in_pair) >= min_metro_share * abs(in_pair) AS metro_ok
          FROM (SELECT *, sum(heads) OVER (PARTITION BY scope, origin, dest) AS in_market,
                       in_market * 10 >= market_floor * days AS busy
                FROM (FROM sweeps
                      QUALIFY bool_or(sweep = 0 OR outcome NOT IN ('kept', 'exempt')) OVER (PARTITION BY scope))
                WHERE outcome IN ('kept', 'exempt')))),
audited AS (FROM sweeps QUALIFY sweep = max(sweep) OVER (PARTITION BY scope, origin, dest, carrier, miles)),
survivors AS (FROM audited WHERE outcome IN ('kept', 'exempt'))"""
DEFAULT_LIMITS = """1 AS carrier_floor, 1 AS market_floor, 1 AS metro_floor,
    0.01 AS min_market_share, 0.005 AS min_metro_share, 30 AS exempt_above"""
WITH_RETAINED_FACTS = f"{WITH_FACTS}, limited AS (SELECT *, 0 AS scope, {DEFAULT_LIMITS} FROM facts), {PRUNING_CTES}"


def prune_thin_traffic(
    spark: SparkSession, folder: str, limits: PruningLimits = PruningLimits()
) -> DataFrame:
    """Remove low-volume carriers, markets and metro pairs until convergence, and return the remaining facts."""
    return pruning.prune_thin_traffic(read_facts(spark, folder), limits).select(
        *FACT_COLUMNS
    )


PRUNE_THIN_TRAFFIC_SQL = f"{WITH_RETAINED_FACTS} {SELECT_FACT_COLUMNS} FROM survivors"


def pruning_audit(
    spark: SparkSession, folder: str, limits: PruningLimits = STRICT_PRUNING
) -> DataFrame:
    """Report which threshold removed each fact row and in which iteration, or why the row was retained."""
    facts = read_facts(spark, folder).select(
        *FACT_KEY, *METRO_PAIR_KEY, "passengers", "days", "pax_day"
    )
    return pruning.audit_pruning(facts, limits).select(
        *FACT_KEY, "pax_day", *pruning.OUTCOME_COLUMNS
    )


PRUNING_AUDIT_SQL = f"""{WITH_FACTS},
limited AS (
    SELECT *, 0 AS scope, 2 AS carrier_floor, 40 AS market_floor, 70 AS metro_floor,
           0.08 AS min_market_share, 0.10 AS min_metro_share, 15 AS exempt_above
    FROM facts), {PRUNING_CTES}
SELECT origin, dest, carrier, miles, p AS pax_day, outcome,
       if(outcome IN ('kept', 'exempt'), NULL, sweep) AS removed_in_round
FROM audited"""


def pruning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each metro pair's traffic, yield and distance bucket before and after pruning."""
    return report.compute_pruning_effect(
        read_facts(spark, folder), read_default_settings(spark, folder)
    )


PRUNING_EFFECT_SQL = f"""{WITH_RETAINED_FACTS}
SELECT origin_metro, dest_metro,
       whole.size AS full_facts, whole.pax_day AS full_pax_day, whole.total_at_mean AS full_total_yield,
       200 * floor(round(whole.mean_miles, 9) / 200) + 100 AS full_bucket,
       coalesce(kept.size, 0) AS kept_facts, coalesce(kept.pax_day, 0) AS kept_pax_day,
       kept.total_at_mean AS kept_total_yield, 200 * floor(round(kept.mean_miles, 9) / 200) + 100 AS kept_bucket
FROM (SELECT origin_metro, dest_metro, count(*) AS size, {GROUP_METRICS} FROM facts GROUP BY 1, 2) whole
LEFT JOIN (SELECT origin_metro, dest_metro, count(*) AS size, {GROUP_METRICS} FROM survivors GROUP BY 1, 2) kept
USING (origin_metro, dest_metro)"""


def carrier_floor(
    spark: SparkSession, folder: str, floor: float = STRICT_PRUNING.carrier_floor
) -> DataFrame:
    """Return the fact rows with at least ``floor`` passengers per day."""
    return pruning.carrier_floor(read_facts(spark, folder), floor).select(*FACT_COLUMNS)


CARRIER_FLOOR_SQL = (
    f"{WITH_FACTS} {SELECT_FACT_COLUMNS} FROM facts WHERE heads * 10 >= 2 * days"
)


def market_floor(
    spark: SparkSession, folder: str, floor: float = STRICT_PRUNING.market_floor
) -> DataFrame:
    """Return the fact rows of markets with at least ``floor`` passengers per day."""
    return pruning.market_floor(read_facts(spark, folder), floor).select(*FACT_COLUMNS)


MARKET_FLOOR_SQL = f"""{WITH_FACTS} {SELECT_FACT_COLUMNS}
FROM facts NATURAL JOIN (SELECT origin, dest FROM facts GROUP BY ALL HAVING sum(heads) * 10 >= 40 * max(days))"""


def metro_floor(
    spark: SparkSession, folder: str, floor: float = STRICT_PRUNING.metro_floor
) -> DataFrame:
    """Return the fact rows of metro pairs with at least ``floor`` passengers per day."""
    return pruning.metro_floor(read_facts(spark, folder), floor).select(*FACT_COLUMNS)


METRO_FLOOR_SQL = f"""{WITH_FACTS} {SELECT_FACT_COLUMNS} FROM facts
NATURAL JOIN (SELECT origin_metro, dest_metro FROM facts GROUP BY ALL HAVING sum(heads) * 10 >= 70 * max(days))"""


def share_filter(
    spark: SparkSession, folder: str, limits: PruningLimits = STRICT_PRUNING
) -> DataFrame:
    """Return the fact rows that meet both minimum shares, computed over the unpruned facts, or are exempt."""
    return pruning.apply_share_filter(read_facts(spark, folder), limits).select(
        *FACT_COLUMNS
    )


SHARE_FILTER_SQL = f"""{WITH_FACTS} {SELECT_FACT_COLUMNS} FROM facts
NATURAL JOIN (SELECT origin, dest, nullif(sum(heads), 0) AS in_market FROM facts GROUP BY ALL)
NATURAL JOIN (SELECT origin_metro, dest_metro, nullif(sum(heads), 0) AS in_pair FROM facts GROUP BY ALL)
NATURAL JOIN (SELECT origin_metro, dest_metro, carrier, sum(heads) AS carrier_in_pair FROM facts GROUP BY ALL)
WHERE heads * 10 > 15 * days OR (heads >= 0.08 * in_market AND carrier_in_pair >= 0.10 * in_pair)"""
