"""Benchmark yields against trips of similar distance.

Yield falls steeply with distance, so raw yield is a poor measure of pricing power unless it is normalised by
the yield of its distance bucket. Buckets are few and can be heavily skewed, so their totals are aggregated and
joined back as a lookup table rather than shuffling rows by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    alias_columns,
    distance_bucket,
    daily_rate,
    plain_sum,
)
from farelens.functions.totals import ROW_TOTALS, Totals
from farelens.keys import FACT_KEY, METRO_PAIR_KEY
from farelens.operators.facts import aggregate_totals
from farelens.operators.lookup import join_lookup
from farelens.operators.markets import (
    MARKET_TOTALS,
    METRO_TOTALS,
    with_market_totals,
    with_metro_totals,
)
from farelens.partitioning import spread
from farelens.settings import BUCKET_SIZE
from farelens.storage import materialize

BUCKET_TOTALS = Totals("bucket_")
METRO_BUCKET_TOTALS = Totals("metro_bucket_")
ORIGIN_BUCKET_KEY = ("origin", "carrier", "distance_bucket")
ORIGIN_PREMIUM_COLUMN = "carrier_origin_distance_total_flight_yield_premium"
ORIGIN_BUCKET_METRICS = (
    "carrier_origin_distance_flight_yield",
    "distance_flight_yield",
    ORIGIN_PREMIUM_COLUMN,
)
ORIGIN_AVG_PREMIUM_COLUMN = "carrier_origin_average_yield_premium"


def with_distance_bucket(
    df: DataFrame, size: Column | float = BUCKET_SIZE
) -> DataFrame:
    """Add a ``distance_bucket`` column holding the midpoint of the bucket that contains ``miles``."""
    return df.withColumn("distance_bucket", distance_bucket("miles", size))


def mean_distance_bucket(totals: Totals, size: float) -> Column:
    """Return the bucket of a group's mean distance. Rounding keeps a mean on a boundary in the upper bucket."""
    return distance_bucket(F.round(totals.mean_miles(), 9), size)


def with_bucket_totals(df: DataFrame, facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``facts`` by ``distance_bucket`` and left join the totals onto ``df``."""
    join_keys = [*group_cols, "distance_bucket"]
    return join_lookup(
        df, aggregate_totals(facts, *join_keys, into=BUCKET_TOTALS), join_keys, "left"
    )


def metro_bucket_totals(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate totals per ``metro_distance_bucket``, deduplicating a metro pair's facts that differ only by airport.

    ``facts`` should be materialized, because it is counted to size the shuffle.
    """
    dedup_keys = (
        *METRO_PAIR_KEY,
        "carrier",
        "miles",
        F.col("passengers").alias("size"),
        F.round("revenue", 2),
    )
    deduplicated_facts = (
        spread(
            facts.filter("metro_distance_bucket IS NOT NULL"),
            facts.count(),
            *group_cols,
            *METRO_PAIR_KEY,
        )
        .groupBy(*group_cols, "metro_distance_bucket", *dedup_keys)
        .agg(*(F.min(measure).alias(measure) for measure in ROW_TOTALS.names))
    )
    return aggregate_totals(
        deduplicated_facts,
        *group_cols,
        "metro_distance_bucket",
        into=METRO_BUCKET_TOTALS,
    )


def compute_origin_premiums(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute bucket totals and the carrier's in-bucket and average origin premiums per ``ORIGIN_BUCKET_KEY``."""
    origin_window = Window.partitionBy("origin", "carrier", *group_cols)
    weighted_sum = plain_sum(f"adj_pax_miles * {ORIGIN_PREMIUM_COLUMN}", origin_window)
    avg_premium = F.try_divide(weighted_sum, plain_sum("adj_pax_miles", origin_window))
    origin_buckets = _with_bucket_comparison(
        aggregate_totals(facts, *group_cols, *ORIGIN_BUCKET_KEY), facts, *group_cols
    )
    return origin_buckets.withColumn(ORIGIN_AVG_PREMIUM_COLUMN, avg_premium).drop(
        *ROW_TOTALS.names
    )


def distance_premium_columns() -> dict[str, Column]:
    """Build columns for the distance bucket's yields and the row and market premiums relative to them."""
    benchmark = BUCKET_TOTALS.yields()
    return (
        benchmark.as_yields("distance_bucket")
        | ROW_TOTALS.yields().against(benchmark).as_yield_premiums("distance")
        | MARKET_TOTALS.fares()
        .per("miles")
        .against(benchmark)
        .as_yield_premiums("markets_distance")
    )


def metro_distance_premium_columns() -> dict[str, Column]:
    """Build columns for the metro distance bucket's yields and the row and metro pair premiums relative to them."""
    benchmark = METRO_BUCKET_TOTALS.yields()
    return (
        benchmark.as_yields("metro_distance_bucket")
        | ROW_TOTALS.yields().against(benchmark).as_yield_premiums("metro_distance")
        | METRO_TOTALS.yields_at_mean_distance()
        .against(benchmark)
        .as_yield_premiums("metros_distance")
    )


def yield_mile_columns() -> dict[str, Column]:
    """Build columns for the row's daily adjusted passenger miles multiplied by its origin premium."""
    weighted_miles = daily_rate("adj_pax_miles") * F.col(ORIGIN_PREMIUM_COLUMN)
    return {
        "yield_premium_miles": weighted_miles,
        "yield_miles_1000": weighted_miles / 1000,
    }


def bucket_yields(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compute the benchmark yields for each distance bucket."""
    buckets = aggregate_totals(with_distance_bucket(facts, size), "distance_bucket")
    return buckets.select(
        "distance_bucket",
        *alias_columns(ROW_TOTALS.yields().as_yields("distance_bucket")),
    )


def distance_premiums(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compute the yield premiums of each fact and its market relative to its distance bucket."""
    facts = _materialize_bucketed_facts(facts, size)
    enriched_facts = with_bucket_totals(with_market_totals(facts), facts)
    return enriched_facts.select(
        *FACT_KEY, "distance_bucket", *alias_columns(distance_premium_columns())
    )


def metro_distance_bucket(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compute each metro pair's passenger-weighted mean distance and the corresponding bucket."""
    return aggregate_totals(facts, *METRO_PAIR_KEY).select(
        *METRO_PAIR_KEY,
        ROW_TOTALS.mean_miles().alias("metro_distance"),
        mean_distance_bucket(ROW_TOTALS, size).alias("metro_distance_bucket"),
    )


def metro_bucket_yields(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compute the benchmark yields for each distance bucket, bucketing whole metro pairs by mean distance."""
    yields = METRO_BUCKET_TOTALS.yields().as_yields("metro_distance_bucket")
    facts = materialize(
        _with_metro_distance_bucket(
            facts.select(*FACT_KEY, *METRO_PAIR_KEY, *ROW_TOTALS.names), size
        )
    )
    return metro_bucket_totals(facts).select(
        "metro_distance_bucket", *alias_columns(yields)
    )


def metro_distance_premiums(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compute the yield premiums of each fact and its metro pair relative to metro pairs of similar distance."""
    facts = materialize(
        _with_metro_distance_bucket(
            facts.select(*FACT_KEY, *METRO_PAIR_KEY, *ROW_TOTALS.names), size
        )
    )
    enriched_facts = join_lookup(
        facts, metro_bucket_totals(facts), ["metro_distance_bucket"], "left"
    )
    return enriched_facts.select(
        *FACT_KEY,
        "metro_distance_bucket",
        *alias_columns(metro_distance_premium_columns()),
    )


def origin_distance_premium(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Compare the density-adjusted yield per origin, carrier and bucket with the bucket's overall yield."""
    origin_buckets = materialize(
        aggregate_totals(with_distance_bucket(facts, size), *ORIGIN_BUCKET_KEY)
    )
    return _with_bucket_comparison(origin_buckets, origin_buckets).select(
        *ORIGIN_BUCKET_KEY, *ORIGIN_BUCKET_METRICS
    )


def yield_miles(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Weight each fact's daily adjusted passenger miles by its carrier's premium for that origin and bucket."""
    facts = _materialize_bucketed_facts(facts, size, "days")
    enriched_facts = join_lookup(
        facts, compute_origin_premiums(facts), ORIGIN_BUCKET_KEY, "left"
    )
    return enriched_facts.select(
        *FACT_KEY, "distance_bucket", *alias_columns(yield_mile_columns())
    )


def origin_average_premium(facts: DataFrame, size: float = BUCKET_SIZE) -> DataFrame:
    """Average the bucket premiums per origin and carrier, weighted by adjusted passenger miles."""
    origin_buckets = materialize(
        aggregate_totals(with_distance_bucket(facts, size), *ORIGIN_BUCKET_KEY, "days")
    )
    return (
        _with_bucket_comparison(origin_buckets, origin_buckets)
        .groupBy("origin", "carrier", "days")
        .agg(
            plain_sum("adj_pax_miles").alias("flown"),
            plain_sum(f"adj_pax_miles * {ORIGIN_PREMIUM_COLUMN}").alias("weighted"),
        )
        .select(
            "origin",
            "carrier",
            daily_rate("flown").alias("adj_pax_miles_day"),
            F.try_divide("weighted", "flown").alias(ORIGIN_AVG_PREMIUM_COLUMN),
        )
    )


def _materialize_bucketed_facts(
    facts: DataFrame, size: float, *extra_cols: str
) -> DataFrame:
    return materialize(
        with_distance_bucket(
            facts.select(*FACT_KEY, *ROW_TOTALS.names, *extra_cols), size
        )
    )


def _with_metro_distance_bucket(facts: DataFrame, size: float) -> DataFrame:
    return with_metro_totals(facts).withColumn(
        "metro_distance_bucket", mean_distance_bucket(METRO_TOTALS, size)
    )


def _with_bucket_comparison(
    origin_buckets: DataFrame, facts: DataFrame, *group_cols: str
) -> DataFrame:
    carrier_yield = ROW_TOTALS.yields().adjusted
    bucket_yield = BUCKET_TOTALS.yields().adjusted
    metrics = zip(
        ORIGIN_BUCKET_METRICS,
        (carrier_yield, bucket_yield, F.try_divide(carrier_yield, bucket_yield)),
    )
    return with_bucket_totals(origin_buckets, facts, *group_cols).withColumns(
        dict(metrics)
    )
