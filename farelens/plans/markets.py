"""Fares, yields, shares and premiums per market and per metro pair, computed from the unpruned facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import markets
from farelens.plans.inputs import GROUP_METRICS, WITH_FACTS, read_facts

PER_FACT = f"(SELECT origin, dest, carrier, miles, {GROUP_METRICS} FROM facts GROUP BY 1, 2, 3, 4)"
PER_MARKET = f"(SELECT origin, dest, {GROUP_METRICS} FROM facts GROUP BY 1, 2)"
PER_METRO_PAIR = (
    f"(SELECT origin_metro, dest_metro, {GROUP_METRICS} FROM facts GROUP BY 1, 2)"
)
_PER_CARRIER_METRO_PAIR = f"(SELECT origin_metro, dest_metro, carrier, {GROUP_METRICS} FROM facts GROUP BY 1, 2, 3)"


def carrier_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average fare and yield per carrier and route: base, including fees, and density-adjusted."""
    return markets.carrier_fares(read_facts(spark, folder))


SELECT_CARRIER_FARES = f"""
SELECT origin, dest, carrier, miles,
       fare AS carrier_fare_pax, total_fare AS carrier_total_fare_pax, adj_fare AS carrier_adj_fare_pax,
       base_yield AS carrier_yield, total_yield AS carrier_total_yield, adj_yield AS carrier_adj_yield
FROM {PER_FACT}"""
CARRIER_FARES_SQL = WITH_FACTS + SELECT_CARRIER_FARES


def market_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute passenger volume, fares and yields for each directional airport market."""
    return markets.market_metrics(read_facts(spark, folder))


SELECT_MARKET_METRICS = f"""
SELECT origin, dest, miles, pax_day AS market_pax_day, adj_pax_day AS market_adj_pax_day,
       fare AS market_fare_pax, total_fare AS market_total_fare_pax, adj_fare AS market_adj_fare_pax,
       fare / nullif(miles, 0) AS market_yield, total_fare / nullif(miles, 0) AS market_total_yield,
       adj_fare / nullif(miles, 0) AS market_adj_yield
FROM (SELECT DISTINCT origin, dest, miles FROM facts) JOIN {PER_MARKET} USING (origin, dest)"""
MARKET_METRICS_SQL = WITH_FACTS + SELECT_MARKET_METRICS


def market_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's market share and fare premiums on each route."""
    return markets.market_premiums(read_facts(spark, folder))


SELECT_MARKET_PREMIUMS = f"""
SELECT origin, dest, carrier, miles, own.pax_day / nullif(market.pax_day, 0) AS carrier_market_share,
       own.fare / nullif(market.fare, 0) AS carrier_market_fare_premium,
       own.total_fare / nullif(market.total_fare, 0) AS carrier_market_total_fare_premium,
       own.adj_fare / nullif(market.adj_fare, 0) AS carrier_market_total_flight_premium
FROM {PER_FACT} own JOIN {PER_MARKET} market USING (origin, dest)"""
MARKET_PREMIUMS_SQL = WITH_FACTS + SELECT_MARKET_PREMIUMS


def carrier_metro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's traffic and yields per metro pair, aggregated over all airports in both metros."""
    return markets.carrier_metro_metrics(read_facts(spark, folder))


SELECT_CARRIER_METRO_METRICS = f"""
SELECT origin_metro, dest_metro, carrier, pax_day AS carrier_metro_pax_day,
       adj_pax_day AS carrier_metro_adj_pax_day, base_yield AS carrier_metro_yield,
       total_yield AS carrier_metro_total_yield, adj_yield AS carrier_metro_adj_yield
FROM {_PER_CARRIER_METRO_PAIR}"""
CARRIER_METRO_METRICS_SQL = WITH_FACTS + SELECT_CARRIER_METRO_METRICS


def metro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute passenger volume, fares and yields for each directional metro pair."""
    return markets.metro_metrics(read_facts(spark, folder))


SELECT_METRO_METRICS = f"""
SELECT origin_metro, dest_metro, pax_day AS metro_pax_day, adj_pax_day AS metro_adj_pax_day,
       fare AS metro_fare_pax, total_fare AS metro_total_fare_pax, adj_fare AS metro_adj_fare_pax,
       base_at_mean AS metro_yield, total_at_mean AS metro_total_yield, adj_at_mean AS metro_adj_yield
FROM {PER_METRO_PAIR}"""
METRO_METRICS_SQL = WITH_FACTS + SELECT_METRO_METRICS


def metro_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's share and premiums per metro pair, where neighbouring airports compete."""
    return markets.metro_premiums(read_facts(spark, folder))


SELECT_METRO_PREMIUMS = f"""
SELECT origin_metro, dest_metro, carrier, own.pax_day / nullif(pair.pax_day, 0) AS carrier_metro_share,
       own.base_yield / nullif(pair.base_at_mean, 0) AS carrier_metro_fare_premium,
       own.total_yield / nullif(pair.total_at_mean, 0) AS carrier_metro_total_fare_premium,
       own.adj_yield / nullif(pair.adj_at_mean, 0) AS carrier_metro_total_flight_premium
FROM {_PER_CARRIER_METRO_PAIR} own JOIN {PER_METRO_PAIR} pair USING (origin_metro, dest_metro)"""
METRO_PREMIUMS_SQL = WITH_FACTS + SELECT_METRO_PREMIUMS
