"""Graph analysis of the route network, computed from the unpruned facts."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import neighbours, network
from farelens.plans.inputs import WITH_FACTS, read_facts, read_usable_tickets
from farelens.sources import filesystem
from farelens.sources.tables import read_table
from farelens.sources.versioned import VersionStore
from farelens.storage import materialize, new_scratch_path

log = logging.getLogger(__name__)

_WITH_LINKS = f"""{WITH_FACTS},
links AS MATERIALIZED (
    SELECT origin, dest, sum(p) AS pax_day FROM facts WHERE origin <> dest GROUP BY ALL HAVING sum(heads) > 0),
airports AS MATERIALIZED (
    SELECT airport, count(out) AS out_links, count(*) - count(out) AS in_links, sum(out) AS departures,
           sum(pax_day) / 2 AS target, count(*) OVER () AS size
    FROM (SELECT origin AS airport, pax_day, pax_day AS out FROM links
          UNION ALL SELECT dest, pax_day, NULL FROM links)
    GROUP BY airport)"""


def airport_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's PageRank centrality, a measure of network importance beyond its own traffic.

    The score is the fraction of time that a random walk weighted by passenger flows spends at the airport, so the
    scores sum to 1.
    """
    return network.airport_centrality(read_facts(spark, folder))


AIRPORT_CENTRALITY_SQL = f"""{_WITH_LINKS},
ranks AS (
    SELECT 0 AS step, airport, 1 / size AS centrality FROM airports
    UNION ALL
    SELECT step + 1, airport,
           0.15 / size + 0.85 * (coalesce(received, 0) + sum(if(out_links = 0, centrality, 0)) OVER () / size)
    FROM ranks JOIN airports USING (airport) LEFT JOIN (
        SELECT dest AS airport, sum(centrality * pax_day / departures) AS received
        FROM ranks JOIN airports USING (airport) JOIN links ON origin = airport GROUP BY dest) USING (airport)
    WHERE step < 200)
SELECT airport, out_links, in_links, centrality FROM ranks JOIN airports USING (airport) WHERE step = 200"""


def balance_airport_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Balance each airport's departures and arrivals by iterative proportional fitting of market traffic.

    Departures equal arrivals over time, so a difference indicates sampling noise or missing records.
    ``adjustment`` is the scaling factor applied to each market.
    """
    return network.balance_airport_flows(read_facts(spark, folder))


BALANCE_AIRPORT_FLOWS_SQL = f"""{_WITH_LINKS},
fitted AS (
    SELECT 0 AS step, origin, dest, pax_day, pax_day AS balanced_pax_day FROM links
    UNION ALL
    SELECT step + 1, origin, dest, pax_day,
           balanced_pax_day * target / sum(balanced_pax_day) OVER (PARTITION BY airport)
    FROM fitted JOIN airports ON airport = if(step % 2 = 0, origin, dest) WHERE step < 20)
SELECT * EXCLUDE (step), balanced_pax_day / pax_day AS adjustment FROM fitted WHERE step = 20"""


def cheapest_routings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cheapest path from each carrier's main hub to every airport reachable on its own routes.

    This shows the reach and cost of a carrier's network for passengers starting at its hub. A route needs at least
    one passenger per day to be included, and its edge weight is the average fare including fees.
    """
    return network.find_cheapest_routings(read_facts(spark, folder))


CHEAPEST_ROUTINGS_SQL = f"""{WITH_FACTS},
legs AS MATERIALIZED (
    SELECT carrier, origin, dest, sum(heads) AS size, sum(t) / sum(p) AS fare FROM facts WHERE origin <> dest
    GROUP BY ALL HAVING sum(heads) * 10 >= max(days) AND sum(paid_in_all) > 0),
chains AS (
    SELECT carrier, first(origin ORDER BY size DESC, origin) AS hub, hub AS airport, 0::DOUBLE AS price,
           0 AS length, count(*) AS longest
    FROM (SELECT carrier, origin, sum(size) AS size FROM legs GROUP BY ALL) GROUP BY carrier
    UNION ALL
    SELECT chains.carrier, hub, dest, min(price + fare), length + 1, longest
    FROM chains JOIN legs ON legs.carrier = chains.carrier AND origin = airport WHERE length < longest
    GROUP BY ALL)
SELECT carrier, hub, airport, min(price) AS lowest_fare, min(length) AS fewest_legs,
       min(price) FILTER (length = 1) AS direct_fare
FROM chains GROUP BY ALL"""


def split_ticket_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's direct fare with the cheapest two-ticket itinerary via a third airport.

    A ``fare_ratio`` below 1 means that two separate tickets cost less than the direct fare.
    """
    return network.split_ticket_savings(read_facts(spark, folder))


SPLIT_TICKET_SAVINGS_SQL = f"""{WITH_FACTS},
legs AS (
    SELECT origin, dest, sum(paid_in_all)::DECIMAL(18, 4)::DOUBLE / sum(heads)::DOUBLE AS fare
    FROM facts WHERE origin <> dest GROUP BY ALL HAVING sum(heads) * 10 >= max(days) AND sum(paid_in_all) > 0),
splits AS (
    SELECT a.origin, b.dest, a.dest AS via, a.fare + b.fare AS price FROM legs a JOIN legs b ON a.dest = b.origin)
SELECT origin, dest, fare AS direct_fare, count(via) AS via_count, first(via ORDER BY price, via) AS via_airport,
       min(price) AS split_fare, min(price) / fare AS fare_ratio
FROM legs LEFT JOIN splits USING (origin, dest) GROUP BY 1, 2, 3"""


def suggest_metro_areas(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer a metro for each airport from ticket mileages and return it alongside the configured metro.

    Airports within 50 miles are clustered under the busiest one, even if there is no traffic between them. Clusters
    of two or more airports are written to ``metro_areas.json`` in a new version at ``output``, ready to paste into
    a settings document.
    """
    configured_metros = read_table(spark, folder, "metro_areas")
    suggestions = materialize(
        neighbours.suggest_metro_areas(
            read_usable_tickets(spark, folder), configured_metros
        )
    )
    document = {
        "Metro areas": dict(
            sorted(neighbours.group_airports_by_metro(suggestions).collect())
        )
    }
    with VersionStore(
        spark, output or new_scratch_path(spark, "metro_areas")
    ).commit() as version_path:
        filesystem.create_file(
            spark,
            f"{version_path}/metro_areas.json",
            json.dumps(document, indent=2).encode(),
        )
    log.info("The suggested metros are in %s/metro_areas.json", version_path)
    return suggestions


SUGGEST_METRO_AREAS_SQL = f"""{WITH_FACTS},
both_ways AS (
    SELECT origin AS airport, dest AS other, origin_metro AS metro, miles, passengers FROM usable
    UNION ALL SELECT dest, origin, dest_metro, miles, passengers FROM usable),
airports AS (
    SELECT airport, metro, coalesce(sum(passengers::DECIMAL(18, 4)), 0) AS size FROM both_ways GROUP BY ALL),
distances AS (
    SELECT airport, other, miles FROM both_ways WHERE airport <> other AND miles > 0 GROUP BY airport, other, miles
    QUALIFY row_number() OVER (PARTITION BY airport, other ORDER BY count(*) DESC, miles DESC) = 1),
near AS (
    SELECT a.airport, b.airport AS other FROM distances a JOIN distances b USING (other) GROUP BY 1, 2
    HAVING count(*) >= 10 AND round(max(abs(a.miles - b.miles)), 6) <= 50
    EXCEPT SELECT airport, other FROM distances
    UNION SELECT airport, other FROM distances WHERE miles <= 50
    UNION SELECT airport, airport FROM airports),
pointers AS (
    SELECT near.airport, count(*) - 1 AS near_count, first(other ORDER BY size DESC, other) AS target
    FROM near JOIN airports ON airports.airport = other GROUP BY 1),
chains AS (
    SELECT *, 0 AS steps FROM pointers
    UNION ALL
    SELECT c.airport, c.near_count, p.target, steps + 1
    FROM chains c JOIN pointers p ON p.airport = c.target WHERE p.target <> c.target)
SELECT airport, size::DOUBLE AS passenger_sum, metro AS listed_metro, near_count,
       arg_max(target, steps) AS suggested_metro
FROM airports JOIN chains USING (airport) GROUP BY ALL"""
