"""Operators based on fixed-size sketches whose memory use is independent of input size. Inputs are valid tickets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, safe_ratio
from farelens.keys import MARKET_KEY
from farelens.operators.distance import with_distance_bucket
from farelens.operators.distributions import priced_tickets
from farelens.operators.lookup import join_lookup
from farelens.settings import BUCKET_SIZE
from farelens.storage import materialize

FARE_QUANTILES = {"fare_p10": 0.1, "fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
SKETCH_PRECISION_BITS = 14
COUNTERS_PER_HEAVY_HITTER = 32


def approx_fare_quantiles(
    tickets_df: DataFrame, bucket_size: float = BUCKET_SIZE, accuracy: int = 1000
) -> DataFrame:
    """Estimate fare percentiles per carrier and distance bucket, with a rank error of at most ``1 / accuracy``."""
    return (
        with_distance_bucket(priced_tickets(tickets_df), bucket_size)
        .groupBy("carrier", "distance_bucket")
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx(
                "fare_pax", list(FARE_QUANTILES.values()), accuracy
            ).alias("fares"),
        )
        .withColumns(
            {name: F.col("fares")[index] for index, name in enumerate(FARE_QUANTILES)}
        )
        .drop("fares")
    )


def build_market_sketches(tickets_df: DataFrame) -> DataFrame:
    """Build a record count and a persistable HyperLogLog sketch of markets per source, carrier and travel year."""
    return (
        tickets_df.filter("ticket_year IS NOT NULL")
        .groupBy("source_id", "carrier", "ticket_year")
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg(F.xxhash64(*MARKET_KEY), SKETCH_PRECISION_BITS).alias(
                "markets"
            ),
        )
    )


def estimate_network_breadth(sketches_df: DataFrame) -> DataFrame:
    """Merge ``build_market_sketches`` rows to estimate each carrier's distinct markets per year and overall (null year)."""
    return sketches_df.groupingSets(
        [["carrier", "ticket_year"], ["carrier"]], "carrier", "ticket_year"
    ).agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("markets")).alias("market_estimate"),
    )


def find_heavy_hitter_markets(
    tickets_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the markets with at least ``min_share`` of all passengers, along with their exact passenger counts.

    The first pass hashes markets into a fixed number of counters, regardless of market cardinality. A heavy hitter
    alone brings its counter up to the threshold, and at most ``1 / min_share`` counters can reach it. The second
    pass aggregates only the markets that hash to those counters.
    """
    counter_id = F.pmod(
        F.xxhash64(*MARKET_KEY), F.lit(math.ceil(COUNTERS_PER_HEAVY_HITTER / min_share))
    )
    hashed_df = tickets_df.filter("passengers > 0").withColumn("counter", counter_id)
    passenger_sum = exact_sum("passengers").alias("passenger_estimate")
    is_heavy_hitter = safe_ratio("passenger_estimate", "total_passengers") >= min_share
    counters_df = materialize(hashed_df.groupBy("counter").agg(passenger_sum))
    counters_with_total_df = counters_df.withColumn(
        "total_passengers", counters_df.agg(exact_sum("passenger_estimate")).scalar()
    )
    return (
        join_lookup(
            hashed_df,
            counters_with_total_df.filter(is_heavy_hitter).drop("passenger_estimate"),
            ["counter"],
        )
        .groupBy(*MARKET_KEY)
        .agg(passenger_sum, F.max("total_passengers").alias("total_passengers"))
        .filter(is_heavy_hitter)
    )
