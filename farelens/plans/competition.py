"""Jobs that analyze competition between carriers and between airports across all facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import competition, mergers
from farelens.plans.distance import PER_BUCKET
from farelens.plans.inputs import WITH_FACTS, read_facts
from farelens.plans.markets import PER_METRO_PAIR

_WITH_SERVED_PAIRS = f"""{WITH_FACTS},
served AS (
    SELECT origin_metro, dest_metro, carrier, sum(p) AS p, sum(t) AS t
    FROM facts GROUP BY ALL HAVING sum(heads) * 10 >= max(days))"""


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and leading carrier of each metro pair.

    High concentration usually explains high fares. ``hhi`` is 10000 for a monopoly and 10000 / n for n equal carriers.
    Carriers without passengers are excluded.
    """
    return competition.market_concentration(read_facts(spark, folder))


MARKET_CONCENTRATION_SQL = f"""{WITH_FACTS},
carriers AS (
    SELECT origin_metro, dest_metro, carrier, sum(heads) AS size, sum(p) AS traffic,
           traffic / sum(sum(p)) OVER (PARTITION BY origin_metro, dest_metro) AS part
    FROM facts GROUP BY 1, 2, 3 HAVING sum(heads) > 0)
SELECT origin_metro, dest_metro, count(*) AS carrier_count, sum(traffic) AS pax_day,
       10000 * sum(part * part) AS hhi, first(carrier ORDER BY size DESC, carrier) AS leader,
       max(part) AS leader_share
FROM carriers GROUP BY ALL"""


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per carrier with its network size, traffic share, reliance on fees and distance-adjusted yield.

    A ``yield_index`` above 1 means that the carrier earns more than others would on the same mix of distances.
    ``base_revenue_share`` is the fraction of its revenue that comes from fares rather than fees.
    """
    return competition.carrier_scorecard(read_facts(spark, folder))


CARRIER_SCORECARD_SQL = f"""{WITH_FACTS}
SELECT carrier, count(DISTINCT (origin, dest)) AS market_count,
       len(list_distinct(list(origin) || list(dest))) AS airport_count,
       sum(p) AS pax_day, sum(p) / (SELECT nullif(sum(p), 0) FROM facts) AS pax_share,
       sum(t) AS total_revenue_day, sum(r) / nullif(sum(t), 0) AS base_revenue_share,
       sum(p * miles) / nullif(sum(p), 0) AS mean_miles, sum(t) / nullif(sum(p * miles), 0) AS total_yield,
       sum(t) / nullif(sum(a * miles * band.adj_yield), 0) AS yield_index
FROM facts JOIN {PER_BUCKET} band USING (distance_bucket) GROUP BY carrier"""


def hub_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the distance-adjusted yield of each airport's leading carrier with its yield at other airports.

    A ``hub_premium`` well above 1 combined with a large ``leader_share`` indicates a fortress hub. The premium is
    null if the leading carrier has no other origin airport.
    """
    return competition.hub_premiums(read_facts(spark, folder))


HUB_PREMIUMS_SQL = f"""{WITH_FACTS},
stations AS (
    SELECT origin, carrier, sum(heads) AS size, sum(p) AS p, sum(t) AS t,
           sum(p * miles * coalesce(band.total_yield, 0)) AS expected
    FROM facts JOIN {PER_BUCKET} band USING (distance_bucket) GROUP BY ALL),
hubs AS (
    SELECT origin, sum(p) AS pax_day, first(carrier ORDER BY size DESC, carrier) AS leader,
           max(p) / sum(p) AS leader_share
    FROM stations GROUP BY origin HAVING sum(size) > 0)
SELECT *,
       (SELECT sum(t) / nullif(sum(expected), 0) FROM stations WHERE carrier = leader AND origin = hubs.origin)
           AS hub_index,
       (SELECT sum(t) / nullif(sum(expected), 0) FROM stations WHERE carrier = leader AND origin <> hubs.origin)
           AS elsewhere_index,
       (SELECT sum(t) FILTER (origin = hubs.origin) / nullif(sum(expected) FILTER (origin = hubs.origin), 0)
               * nullif(sum(expected) FILTER (origin <> hubs.origin), 0)
               / nullif(sum(t) FILTER (origin <> hubs.origin), 0)
        FROM stations WHERE carrier = leader) AS hub_premium
FROM hubs"""


def carrier_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's traffic overlap with each competitor and their fare ratio on shared metro pairs.

    A metro pair is shared if both carriers have at least one passenger per day there. ``exposure`` shows whose price
    changes affect the carrier most; a ``fare_ratio`` above 1 means that its passengers would pay less with the competitor.
    """
    return competition.carrier_overlap(read_facts(spark, folder))


CARRIER_OVERLAP_SQL = f"""{_WITH_SERVED_PAIRS}
SELECT own.carrier, other.carrier AS rival, count(*) AS shared_pairs, sum(own.p) AS shared_pax_day,
       sum(own.p) / (SELECT sum(p) FROM served WHERE carrier = own.carrier) AS exposure,
       sum(own.t) / nullif(sum(own.p * other.t / other.p), 0) AS fare_ratio
FROM served own JOIN served other USING (origin_metro, dest_metro)
WHERE own.carrier <> other.carrier GROUP BY 1, 2"""


def ulcc_yield_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare other carriers' yields with and without ultra-low-cost carrier (ULCC) competition, per distance bucket.

    A metro pair is contested if ULCCs have at least a 1% share. A ``yield_ratio`` below 1 indicates ULCC price pressure.
    """
    return competition.ulcc_yield_gap(read_facts(spark, folder))


ULCC_YIELD_GAP_SQL = f"""{WITH_FACTS}
SELECT distance_bucket, coalesce(sum(p) FILTER (contested), 0) AS contested_pax_day,
       sum(t) FILTER (contested) / nullif(sum(p * miles) FILTER (contested), 0) AS contested_total_yield,
       coalesce(sum(p) FILTER (NOT contested), 0) AS uncontested_pax_day,
       sum(t) FILTER (NOT contested) / nullif(sum(p * miles) FILTER (NOT contested), 0)
           AS uncontested_total_yield,
       contested_total_yield / nullif(uncontested_total_yield, 0) AS yield_ratio
FROM facts NATURAL JOIN (
    SELECT origin_metro, dest_metro, sum(heads) > 0 AND sum(if(ulcc, heads, 0)) * 100 >= sum(heads) AS contested
    FROM facts GROUP BY ALL)
WHERE NOT ulcc GROUP BY 1"""


def metro_airport_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's traffic share and relative fare level within multi-airport metros.

    ``fare_index`` controls for destination mix, so an airport does not appear cheap just because its routes are short.
    """
    return competition.metro_airport_split(read_facts(spark, folder))


METRO_AIRPORT_SPLIT_SQL = f"""{WITH_FACTS}
SELECT origin_metro, origin, sum(p) AS pax_day, sum(p) / nullif(max(departing), 0) AS metro_share,
       sum(if(ulcc, p, 0)) / nullif(sum(p), 0) AS ulcc_share,
       sum(t) / nullif(sum(p * pair.total_fare), 0) AS fare_index
FROM facts JOIN {PER_METRO_PAIR} pair USING (origin_metro, dest_metro)
JOIN (SELECT origin_metro, sum(p) AS departing FROM facts GROUP BY 1 HAVING count(DISTINCT origin) > 1)
USING (origin_metro)
GROUP BY 1, 2"""


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest destinations of every origin metro.

    ``cumulative_share`` shows how much of the metro's traffic depends on them. Trips within a metro are left out.
    """
    return competition.top_destinations(read_facts(spark, folder))


TOP_DESTINATIONS_SQL = f"""{WITH_FACTS}
SELECT origin_metro, dest_metro, (row_number() OVER by_traffic)::INTEGER AS traffic_rank, sum(p) AS pax_day,
       sum(t) / sum(p) AS total_fare_pax, sum(p) / sum(sum(p)) OVER (PARTITION BY origin_metro) AS origin_share,
       sum(sum(p)) OVER by_traffic / sum(sum(p)) OVER (PARTITION BY origin_metro) AS cumulative_share
FROM facts WHERE origin_metro <> dest_metro GROUP BY 1, 2 HAVING sum(heads) > 0
WINDOW by_traffic AS (PARTITION BY origin_metro ORDER BY sum(heads) DESC, dest_metro)
QUALIFY traffic_rank <= 10"""


def route_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's twenty largest unserved metro pairs whose endpoints are both already in its network.

    The carrier could open these routes without a new station. Only pairs with at least ten passengers per day
    qualify, and ``rival_count`` is the number of carriers already serving the pair.
    """
    return competition.route_opportunities(read_facts(spark, folder))


ROUTE_OPPORTUNITIES_SQL = f"""{_WITH_SERVED_PAIRS},
networks AS (SELECT carrier, list(origin_metro) || list(dest_metro) AS present FROM served GROUP BY 1),
pairs AS (
    SELECT origin_metro, dest_metro, sum(heads) AS size, sum(p) AS pax_day,
           sum(t) / nullif(sum(p * miles), 0) AS total_yield
    FROM facts WHERE origin_metro <> dest_metro GROUP BY ALL HAVING sum(heads) >= max(days))
SELECT carrier, origin_metro, dest_metro,
       (row_number() OVER (PARTITION BY carrier ORDER BY size DESC, origin_metro, dest_metro))::INTEGER
           AS opportunity_rank,
       pax_day, total_yield, coalesce(rivals, 0) AS rival_count
FROM pairs JOIN networks ON list_has_all(present, [origin_metro, dest_metro])
ANTI JOIN served USING (carrier, origin_metro, dest_metro)
LEFT JOIN (SELECT origin_metro, dest_metro, count(*) AS rivals FROM served GROUP BY ALL)
USING (origin_metro, dest_metro)
QUALIFY opportunity_rank <= 20"""


def cheapest_carrier_after_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the carrier with the lowest base fare in each market is still the cheapest after fees.

    Reported fares omit ancillary fees, which favors carriers that charge them. Only carriers with at least one
    passenger per day are compared.
    """
    return competition.cheapest_carrier_after_fees(read_facts(spark, folder))


CHEAPEST_CARRIER_AFTER_FEES_SQL = f"""{WITH_FACTS},
offers AS (
    SELECT origin, dest, carrier, sum(r) / sum(p) AS base, sum(t) / sum(p) AS total
    FROM facts GROUP BY ALL HAVING sum(heads) * 10 >= max(days))
SELECT origin, dest, count(*) AS carrier_count,
       min(carrier) FILTER (base - least_base <= 1e-6) AS base_carrier, min(base) AS lowest_base_fare,
       min(carrier) FILTER (total - least_total <= 1e-6) AS total_carrier, min(total) AS lowest_total_fare,
       base_carrier <> total_carrier AS cheapest_changes
FROM offers
NATURAL JOIN (SELECT origin, dest, min(base) AS least_base, min(total) AS least_total FROM offers GROUP BY ALL)
GROUP BY 1, 2 HAVING count(*) > 1"""


def merger_screen(
    spark: SparkSession, folder: str, max_hhi: int = 1800, max_rise: int = 100
) -> DataFrame:
    """Flag the metro pairs that would exceed the concentration thresholds under each possible two-carrier merger.

    A pair with at least 10 passengers per day is flagged if its HHI would exceed ``max_hhi`` and rise by more than
    ``max_rise``. ``strongest_rival`` is the largest remaining competitor, and ``affected_pax_day`` is the total
    traffic across the merger's flagged pairs.
    """
    return mergers.merger_screen(
        read_facts(spark, folder), max_hhi=max_hhi, max_rise=max_rise
    )


MERGER_SCREEN_SQL = f"""{WITH_FACTS},
sizes AS (
    SELECT origin_metro, dest_metro, carrier, days, (sum(heads) * 10000)::HUGEINT AS size
    FROM facts GROUP BY ALL HAVING size > 0),
carriers AS (
    SELECT *, sum(size) OVER pair AS total, sum(size * size) OVER pair AS squares
    FROM sizes WINDOW pair AS (PARTITION BY origin_metro, dest_metro)),
flagged AS (
    SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, a.origin_metro, a.dest_metro,
           a.total / 1000 / a.days AS pax_day, (a.size + b.size) / a.total AS combined_share,
           10000 * a.squares / (a.total * a.total) AS hhi_before,
           10000 * (a.squares + 2 * a.size * b.size) / (a.total * a.total) AS hhi_after,
           first(r.carrier ORDER BY r.size DESC, r.carrier) AS strongest_rival, max(r.size / r.total) AS rival_share
    FROM carriers a JOIN carriers b USING (origin_metro, dest_metro)
    LEFT JOIN carriers r ON r.origin_metro = a.origin_metro AND r.dest_metro = a.dest_metro
        AND r.carrier <> a.carrier AND r.carrier <> b.carrier
    WHERE a.carrier < b.carrier AND a.total >= 10000 * a.days AND 200 * a.size * b.size > a.total * a.total
        AND 50 * (a.squares + 2 * a.size * b.size) > 9 * a.total * a.total
    GROUP BY ALL)
SELECT *, sum(pax_day) OVER (PARTITION BY carrier_a, carrier_b) AS affected_pax_day FROM flagged"""
