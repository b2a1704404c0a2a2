"""Traffic and fare trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import rollup, trends
from farelens.operators.facts import get_valid_source_periods, quarterly_facts
from farelens.plans.inputs import WITH_FACTS, read_quarterly_facts
from farelens.sources.tables import read_default_settings, read_tickets
from farelens.storage import materialize


def year_over_year_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year traffic and fare growth per market and quarter.

    Comparing the same quarter removes seasonality. ``pax_ratio`` is null for a new market and 0 for a discontinued one.
    """
    return trends.year_over_year_markets(read_quarterly_facts(spark, folder))


YEAR_OVER_YEAR_MARKETS_SQL = f"""{WITH_FACTS}
SELECT periods.period_year, periods.period_quarter, origin, dest,
       sum(if(q.period = periods.period, p, 0)) AS pax_day,
       sum(if(q.period < periods.period, p, 0)) AS prior_pax_day,
       pax_day / nullif(prior_pax_day, 0) AS pax_ratio,
       sum(t) FILTER (q.period = periods.period) / nullif(pax_day, 0) AS total_fare_pax,
       sum(t) FILTER (q.period < periods.period) / nullif(prior_pax_day, 0) AS prior_total_fare_pax,
       total_fare_pax / nullif(prior_total_fare_pax, 0) AS fare_ratio
FROM periods JOIN quarterly q ON q.period IN (periods.period, periods.period - 4)
WHERE periods.period IN (SELECT period FROM quarterly INTERSECT SELECT period + 4 FROM quarterly)
GROUP BY 1, 2, 3, 4"""


def trailing_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's share and yield per origin metro over a rolling four-quarter window.

    The window removes seasonality. ``window_days`` shows when a window is incomplete or counts a quarter twice.
    """
    tickets = read_tickets(spark, folder)
    source_periods = materialize(get_valid_source_periods(tickets))
    facts = quarterly_facts(
        tickets, read_default_settings(spark, folder), source_periods
    )
    return trends.compute_trailing_year_shares(facts, source_periods)


TRAILING_YEAR_SHARES_SQL = f"""{WITH_FACTS},
windows AS (
    SELECT last.period_year, last.period_quarter, last.period, sum(part.days)::BIGINT AS window_days
    FROM periods last JOIN periods part ON last.period - part.period BETWEEN 0 AND 3
    WHERE last.period IN (SELECT period FROM quarterly) GROUP BY ALL)
SELECT w.period_year, w.period_quarter, origin_metro, carrier, window_days,
       sum(heads)::DOUBLE * 10 / window_days AS pax_day,
       sum(heads)::DOUBLE
           / nullif(sum(sum(heads)) OVER (PARTITION BY w.period_year, w.period_quarter, origin_metro), 0)
           AS metro_share,
       sum(paid_in_all) / nullif(sum(heads * miles), 0) AS total_yield
FROM windows w JOIN quarterly q ON w.period - q.period BETWEEN 0 AND 3 GROUP BY 1, 2, 3, 4, 5"""


def route_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect carriers entering or exiting markets between consecutive quarters.

    A change requires at least one passenger per day in one quarter and no tickets in the other, which excludes
    low-volume routes that appear in the sample only intermittently.
    """
    return trends.route_entries_exits(read_quarterly_facts(spark, folder))


ROUTE_ENTRIES_EXITS_SQL = f"""{WITH_FACTS},
routes AS (
    SELECT period, origin, dest, carrier, sum(heads) * 10 >= max(days) AS served, sum(p) AS pax_day,
           sum(r) / nullif(sum(p), 0) AS fare_pax,
           sum(p) / nullif(sum(sum(p)) OVER (PARTITION BY period, origin, dest), 0) AS market_share
    FROM quarterly GROUP BY 1, 2, 3, 4),
candidates AS (
    SELECT *, 'entry' AS change_kind, period - 1 AS absent_in FROM routes WHERE served
    UNION ALL SELECT *, 'exit', period + 1 FROM routes WHERE served)
SELECT period_year, period_quarter, origin, dest, carrier, change_kind, pax_day, fare_pax, market_share
FROM candidates c JOIN periods ON periods.period = greatest(c.period, absent_in)
WHERE absent_in IN (SELECT period FROM routes)
  AND NOT EXISTS (FROM routes r WHERE r.period = absent_in AND r.origin = c.origin AND r.dest = c.dest
                                  AND r.carrier = c.carrier)"""


def ulcc_entry_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of ultra-low-cost carrier (ULCC) entry on other carriers' fares.

    Metro pairs without a ULCC are the control group for seasonality and inflation. A ``relative_effect`` of 0.9
    means that the entry lowered fares by 10% relative to the control group.
    """
    return trends.ulcc_entry_effect(read_quarterly_facts(spark, folder))


ULCC_ENTRY_EFFECT_SQL = f"""{WITH_FACTS},
pairs AS (
    SELECT period, period_year, period_quarter, origin_metro, dest_metro,
           sum(p) FILTER (ulcc) AS ulcc_pax_day, sum(heads) FILTER (ulcc) * 10 >= max(days) AS ulcc_serves,
           sum(p) FILTER (NOT ulcc) AS traffic, sum(r) FILTER (NOT ulcc) / traffic AS fare
    FROM quarterly GROUP BY 1, 2, 3, 4, 5
    HAVING sum(heads) FILTER (NOT ulcc) > 0 AND sum(paid) FILTER (NOT ulcc) > 0),
steps AS (
    SELECT later.*, earlier.traffic AS traffic_before, earlier.fare AS fare_before
    FROM pairs later JOIN pairs earlier USING (origin_metro, dest_metro)
    WHERE later.period = earlier.period + 1 AND earlier.ulcc_pax_day IS NULL)
SELECT period_year, period_quarter, origin_metro, dest_metro, ulcc_pax_day, fare_before, fare AS fare_after,
       fare / fare_before AS fare_ratio, control_ratio, fare_ratio / control_ratio AS relative_effect
FROM steps LEFT JOIN (
    SELECT period, sum(traffic_before * fare) / sum(traffic_before * fare_before) AS control_ratio
    FROM steps WHERE ulcc_pax_day IS NULL GROUP BY 1) USING (period)
WHERE ulcc_serves"""


def fare_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each carrier's quarter-over-quarter change in average fare into price and route mix effects.

    The average fare also rises when a carrier shifts to longer routes. ``price_index`` is the like-for-like change
    on routes flown in both quarters, and ``price_index * mix_index`` equals ``fare_ratio``.
    """
    return trends.fare_change_breakdown(read_quarterly_facts(spark, folder))


FARE_CHANGE_BREAKDOWN_SQL = f"""{WITH_FACTS},
routes AS (
    SELECT period, carrier, origin, dest, sum(p) AS p, sum(r) AS r
    FROM quarterly GROUP BY ALL HAVING sum(heads) > 0 AND sum(paid) > 0),
fares AS (SELECT period, carrier, sum(r) / sum(p) AS fare_pax FROM routes GROUP BY ALL),
matched AS (
    SELECT later.period, carrier, count(*) AS markets,
           sum(earlier.p * later.r / later.p) / sum(earlier.r) AS price_index
    FROM routes later JOIN routes earlier USING (carrier, origin, dest)
    WHERE later.period = earlier.period + 1 GROUP BY ALL)
SELECT period_year, period_quarter, carrier, fare_pax, prior_fare_pax, fare_pax / prior_fare_pax AS fare_ratio,
       coalesce(markets, 0) AS matched_markets, price_index, fare_ratio / price_index AS mix_index
FROM fares NATURAL JOIN (SELECT period + 1 AS period, carrier, fare_pax AS prior_fare_pax FROM fares)
JOIN periods USING (period) LEFT JOIN matched USING (period, carrier)"""


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate estimated passengers and revenue into a cube over year, origin metro and carrier.

    Distinct market counts are not additive, so every subtotal is precomputed for dashboards. A null dimension means
    all values. Tickets are attributed to their year of travel, regardless of source file.
    """
    return rollup.compute_traffic_rollup(
        read_tickets(spark, folder), read_default_settings(spark, folder)
    )


TRAFFIC_ROLLUP_SQL = f"""{WITH_FACTS}
SELECT ticket_year, origin_metro, carrier, count(*) AS record_count,
       count(DISTINCT (origin, dest)) AS market_count, 10 * coalesce(sum(passengers), 0) AS est_passengers,
       10 * coalesce(sum(market_fare), 0) AS est_revenue,
       est_revenue + 10 * coalesce(sum(ancillary * passengers), 0) AS est_total_revenue,
       est_total_revenue / nullif(10 * sum(passengers * miles), 0) AS total_yield
FROM usable WHERE ticket_year IS NOT NULL
GROUP BY CUBE (ticket_year, origin_metro, carrier) HAVING count(*) > 0"""
