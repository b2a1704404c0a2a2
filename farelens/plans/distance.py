"""Jobs that benchmark yields against trips of similar length across all facts. ``size`` is the distance bucket width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import distance
from farelens.plans.inputs import GROUP_METRICS, WITH_FACTS, read_facts
from farelens.plans.markets import PER_FACT, PER_MARKET, PER_METRO_PAIR
from farelens.settings import BUCKET_SIZE

PER_BUCKET = f"(SELECT distance_bucket, {GROUP_METRICS} FROM facts GROUP BY 1)"


def bucket_yields(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute the benchmark yields for each distance bucket.

    Yield falls steeply with distance, so only trips of similar length can be compared.
    """
    return distance.bucket_yields(read_facts(spark, folder), size)


_SELECT_BUCKET_YIELDS = f"""
SELECT distance_bucket, base_yield AS distance_bucket_yield, total_yield AS distance_bucket_total_yield,
       adj_yield AS distance_bucket_adj_yield
FROM {PER_BUCKET}"""
BUCKET_YIELDS_SQL = WITH_FACTS + _SELECT_BUCKET_YIELDS


def distance_premiums(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute each route's carrier and market yield premiums relative to its distance bucket."""
    return distance.distance_premiums(read_facts(spark, folder), size)


SELECT_DISTANCE_PREMIUMS = f"""
SELECT origin, dest, carrier, miles, band.*,
       own.base_yield / nullif(distance_bucket_yield, 0) AS distance_yield_premium,
       own.total_yield / nullif(distance_bucket_total_yield, 0) AS distance_total_yield_premium,
       own.adj_yield / nullif(distance_bucket_adj_yield, 0) AS distance_total_flight_yield_premium,
       market.fare / nullif(miles * distance_bucket_yield, 0) AS markets_distance_yield_premium,
       market.total_fare / nullif(miles * distance_bucket_total_yield, 0)
           AS markets_distance_total_yield_premium,
       market.adj_fare / nullif(miles * distance_bucket_adj_yield, 0)
           AS markets_distance_total_flight_yield_premium
FROM facts JOIN {PER_FACT} own USING (origin, dest, carrier, miles)
JOIN {PER_MARKET} market USING (origin, dest) JOIN ({_SELECT_BUCKET_YIELDS}) band USING (distance_bucket)"""
DISTANCE_PREMIUMS_SQL = WITH_FACTS + SELECT_DISTANCE_PREMIUMS


def metro_distance_bucket(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute the passenger-weighted mean distance and distance bucket of each metro pair."""
    return distance.metro_distance_bucket(read_facts(spark, folder), size)


_SELECT_METRO_DISTANCE_BUCKET = f"""
SELECT origin_metro, dest_metro, mean_miles AS metro_distance,
       200 * floor(round(mean_miles, 9) / 200) + 100 AS metro_distance_bucket
FROM {PER_METRO_PAIR}"""
METRO_DISTANCE_BUCKET_SQL = WITH_FACTS + _SELECT_METRO_DISTANCE_BUCKET


def metro_bucket_yields(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute benchmark yields per distance bucket, assigning each metro pair to a bucket by its mean distance."""
    return distance.metro_bucket_yields(read_facts(spark, folder), size)


_SELECT_METRO_BUCKET_YIELDS = f"""
SELECT metro_distance_bucket, sum(r) / nullif(sum(p * miles), 0) AS metro_distance_bucket_yield,
       sum(t) / nullif(sum(p * miles), 0) AS metro_distance_bucket_total_yield,
       sum(t) / nullif(sum(a * miles), 0) AS metro_distance_bucket_adj_yield
FROM (SELECT DISTINCT origin_metro, dest_metro, carrier, miles, p, a, r, t FROM facts)
JOIN ({_SELECT_METRO_DISTANCE_BUCKET}) USING (origin_metro, dest_metro)
WHERE metro_distance_bucket IS NOT NULL GROUP BY 1"""
METRO_BUCKET_YIELDS_SQL = WITH_FACTS + _SELECT_METRO_BUCKET_YIELDS


def metro_distance_premiums(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute each route's carrier and metro pair yield premiums relative to metro pairs of similar distance."""
    return distance.metro_distance_premiums(read_facts(spark, folder), size)


SELECT_METRO_DISTANCE_PREMIUMS = f"""
SELECT origin, dest, carrier, miles, band.*,
       own.base_yield / nullif(metro_distance_bucket_yield, 0) AS metro_distance_yield_premium,
       own.total_yield / nullif(metro_distance_bucket_total_yield, 0) AS metro_distance_total_yield_premium,
       own.adj_yield / nullif(metro_distance_bucket_adj_yield, 0) AS metro_distance_total_flight_yield_premium,
       pair.base_at_mean / nullif(metro_distance_bucket_yield, 0) AS metros_distance_yield_premium,
       pair.total_at_mean / nullif(metro_distance_bucket_total_yield, 0)
           AS metros_distance_total_yield_premium,
       pair.adj_at_mean / nullif(metro_distance_bucket_adj_yield, 0)
           AS metros_distance_total_flight_yield_premium
FROM facts JOIN {PER_FACT} own USING (origin, dest, carrier, miles)
JOIN {PER_METRO_PAIR} pair USING (origin_metro, dest_metro)
JOIN ({_SELECT_METRO_DISTANCE_BUCKET}) USING (origin_metro, dest_metro)
LEFT JOIN ({_SELECT_METRO_BUCKET_YIELDS}) band USING (metro_distance_bucket)"""
METRO_DISTANCE_PREMIUMS_SQL = WITH_FACTS + SELECT_METRO_DISTANCE_PREMIUMS


def origin_distance_premium(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compare each carrier's density-adjusted yield per origin and distance bucket with the bucket's overall yield."""
    return distance.origin_distance_premium(read_facts(spark, folder), size)


SELECT_ORIGIN_DISTANCE_PREMIUM = f"""
SELECT origin, carrier, distance_bucket, own.adj_yield AS carrier_origin_distance_flight_yield,
       band.adj_yield AS distance_flight_yield,
       own.adj_yield / nullif(band.adj_yield, 0) AS carrier_origin_distance_total_flight_yield_premium
FROM (SELECT origin, carrier, distance_bucket, {GROUP_METRICS} FROM facts GROUP BY 1, 2, 3) own
JOIN {PER_BUCKET} band USING (distance_bucket)"""
ORIGIN_DISTANCE_PREMIUM_SQL = WITH_FACTS + SELECT_ORIGIN_DISTANCE_PREMIUM


def yield_miles(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Weight each route's adjusted passenger miles by the carrier's yield premium for that origin and distance bucket."""
    return distance.yield_miles(read_facts(spark, folder), size)


SELECT_YIELD_MILES = f"""
SELECT origin, dest, carrier, miles, distance_bucket,
       a * miles * carrier_origin_distance_total_flight_yield_premium AS yield_premium_miles,
       yield_premium_miles / 1000 AS yield_miles_1000
FROM facts JOIN ({SELECT_ORIGIN_DISTANCE_PREMIUM}) USING (origin, carrier, distance_bucket)"""
YIELD_MILES_SQL = WITH_FACTS + SELECT_YIELD_MILES


def origin_average_premium(
    spark: SparkSession, folder: str, size: float = BUCKET_SIZE
) -> DataFrame:
    """Compute the average distance-adjusted yield premium per origin and carrier, as a measure of pricing power."""
    return distance.origin_average_premium(read_facts(spark, folder), size)


SELECT_ORIGIN_AVERAGE_PREMIUM = f"""
SELECT origin, carrier, coalesce(sum(a * miles), 0) AS adj_pax_miles_day,
       coalesce(sum(yield_premium_miles), 0) / nullif(adj_pax_miles_day, 0)
           AS carrier_origin_average_yield_premium
FROM facts JOIN ({SELECT_YIELD_MILES}) USING (origin, dest, carrier, miles) GROUP BY 1, 2"""
ORIGIN_AVERAGE_PREMIUM_SQL = WITH_FACTS + SELECT_ORIGIN_AVERAGE_PREMIUM
