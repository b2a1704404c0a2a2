"""Data quality checks that outbound and return passenger counts roughly balance in each source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import flows
from farelens.plans.inputs import WITH_FACTS
from farelens.settings import FlowLimits
from farelens.sources.tables import read_tickets

_WITH_FLOWS = f"""{WITH_FACTS},
flows AS (
    SELECT source_id, origin, dest, days, coalesce(sum(passengers::DECIMAL(18, 4)), 0) AS heads
    FROM records JOIN sources USING (source_id)
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND (carrier IN ('--', '99')) IS NOT TRUE GROUP BY ALL),
both_ways AS (
    SELECT source_id, airport_x, airport_y, days, coalesce(out.heads, 0) AS there, coalesce(home.heads, 0) AS back
    FROM (SELECT * RENAME (origin AS airport_x, dest AS airport_y) FROM flows WHERE origin < dest) out
    FULL JOIN (SELECT * RENAME (dest AS airport_x, origin AS airport_y) FROM flows WHERE origin > dest) home
    USING (source_id, airport_x, airport_y, days)),
pairs AS (
    SELECT source_id, airport_x, airport_y, airport_x || '-' || airport_y AS route,
           there::DOUBLE * 10 / days AS right_pax_day, back::DOUBLE * 10 / days AS left_pax_day,
           (there - back)::DOUBLE * 10 / days AS diff_pax_day,
           there::DOUBLE / nullif(back, 0) - 1 AS relative_diff,
           abs(there - back) * 10 > 5 * days AND (back = 0 OR abs(there - back) * 20 > abs(back)) AS flagged
    FROM both_ways)"""


def directional_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily passengers per source and market, summed over all carriers."""
    return flows.directional_flows(read_tickets(spark, folder))


DIRECTIONAL_FLOWS_SQL = f"""{_WITH_FLOWS}
SELECT source_id, origin, dest, heads::DOUBLE * 10 / days AS pax_day FROM flows"""


def flow_pairs(
    spark: SparkSession, folder: str, limits: FlowLimits = FlowLimits()
) -> DataFrame:
    """Compare both directions of each route per source, and flag differences that exceed the thresholds."""
    return flows.flow_pairs(read_tickets(spark, folder), limits)


FLOW_PAIRS_SQL = f"{_WITH_FLOWS} SELECT * FROM pairs"


def flow_imbalances(
    spark: SparkSession, folder: str, limits: FlowLimits = FlowLimits()
) -> DataFrame:
    """Summarize the flagged routes, distinguishing single-file anomalies from imbalances present in every file."""
    return flows.flow_imbalances(flow_pairs(spark, folder, limits))


FLOW_IMBALANCES_SQL = f"""{_WITH_FLOWS}
SELECT airport_x, airport_y, count(*) AS source_count, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND right_pax_day > left_pax_day) AS right_heavy_count,
       count(*) FILTER (flagged AND right_pax_day * left_pax_day = 0) AS one_way_count,
       max(abs(diff_pax_day)) FILTER (flagged) AS max_abs_diff,
       count(*) >= 2 AND bool_and(flagged) AND count(DISTINCT sign(diff_pax_day)) = 1 AS persistent
FROM pairs GROUP BY ALL HAVING bool_or(flagged)"""


def flow_summary(
    spark: SparkSession, folder: str, limits: FlowLimits = FlowLimits()
) -> DataFrame:
    """Count the routes flagged for directional imbalance in each source.

    Most passengers make a round trip, so a file with many flagged routes is probably missing records. This check
    does not drop any tickets.
    """
    return flows.flow_summary(read_tickets(spark, folder), limits)


FLOW_SUMMARY_SQL = f"""{_WITH_FLOWS}
SELECT source_id, period_year, period_quarter, count(flagged) AS pair_count,
       count(*) FILTER (flagged) AS flagged_count,
       round_even(10000 * flagged_count / nullif(pair_count, 0), 0) / 100 AS flagged_percent
FROM sources LEFT JOIN pairs USING (source_id) GROUP BY 1, 2, 3"""
