"""Sampling error and confidence intervals for metrics estimated from a 10% sample. Inputs are valid tickets."""

from __future__ import annotations

import math
from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    SAMPLE_FACTOR,
    exact_sum,
    to_cents_sql,
    daily_rate,
    plain_sum,
)
from farelens.keys import MARKET_KEY

# The z-score for a 95% confidence interval, multiplied by the finite population correction.
MARGIN_OF_ERROR_FACTOR = 1.96 * math.sqrt(1 - 1 / SAMPLE_FACTOR)

NUM_RESAMPLES = 200
# Each draw uses ten hash bits, so one hash and one aggregation hash map lookup cover six resamples.
_BITS_PER_DRAW = 10
_DRAWS_PER_HASH = 64 // _BITS_PER_DRAW
# Large groups of duplicate records are distributed across tasks in chunks of this size.
_COPIES_PER_CHUNK = 1000


def estimate_sampling_error(tickets_df: DataFrame, days: Column) -> DataFrame:
    """Estimate 95% margins of error for each market's daily passengers and average fare over a period of ``days``.

    Fare residuals depend on the market's average fare. Aggregating a mean and variance per party size computes
    them in a single pass over the tickets and avoids the catastrophic cancellation of a sum of squares.
    """
    market_window = Window.partitionBy(*MARKET_KEY)
    return (
        tickets_df.fillna(0.0, ["passengers", "market_fare"])
        .groupBy(*MARKET_KEY, F.col("passengers").alias("party"))
        .agg(
            F.count("*").alias("records"),
            exact_sum("market_fare").alias("revenue"),
            F.var_pop("market_fare").alias("variance"),
        )
        .withColumn(
            "fare_pax",
            F.try_divide(
                exact_sum("revenue", market_window),
                exact_sum("party * records", market_window),
            ),
        )
        .groupBy(*MARKET_KEY, "fare_pax")
        .agg(
            F.sum("records").alias("record_count"),
            exact_sum("party * records").alias("passengers"),
            plain_sum("party * party * records").alias("party_squares"),
            plain_sum(
                "records * (variance + pow(revenue / records - fare_pax * party, 2))"
            ).alias("residuals"),
        )
        .withColumns(
            {
                "days": days,
                "margin": F.expr("try_divide(sqrt(residuals), abs(passengers))")
                * MARGIN_OF_ERROR_FACTOR,
            }
        )
        .select(
            *MARKET_KEY,
            "record_count",
            daily_rate("passengers").alias("pax_day"),
            (daily_rate("sqrt(party_squares)") * MARGIN_OF_ERROR_FACTOR).alias(
                "pax_day_margin"
            ),
            "fare_pax",
            F.expr("fare_pax - margin AS fare_low"),
            F.expr("fare_pax + margin AS fare_high"),
        )
    )


def bootstrap_yield_intervals(
    tickets_df: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    min_records: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute base yield per origin and carrier with a 95% bootstrap interval (null bounds below ``min_records``).

    Uses the Poisson bootstrap: each record gets an independent Poisson(1) weight in each resample, so no task
    needs to hold an entire group. Weights are derived from record hashes, which makes the intervals
    deterministic regardless of row order, partitioning and task retries.
    """
    group_keys = ("origin", "carrier")
    eligible_df = tickets_df.filter(
        "passengers > 0 AND miles > 0 AND market_fare IS NOT NULL"
    )
    eligible_df = eligible_df.withColumn("pax_miles", F.expr("passengers * miles"))
    record_counts_df = eligible_df.groupBy(*group_keys, "market_fare", "pax_miles").agg(
        F.count("*").alias("copies")
    )
    observed_df = eligible_df.groupBy(*group_keys).agg(
        F.count("*").alias("record_count"),
        F.try_divide(exact_sum("market_fare"), exact_sum("pax_miles")).alias(
            "base_yield"
        ),
        F.expr("min(market_fare / pax_miles) AS lowest"),
        F.expr("max(market_fare / pax_miles) AS highest"),
    )
    intervals_df = (
        _compute_resampled_yields(record_counts_df, group_keys, num_resamples, seed)
        .groupBy(*group_keys)
        .agg(F.percentile("resampled", [0.025, 0.975]).alias("bounds"))
    )
    lower_bound, upper_bound = (
        F.when(
            F.col("record_count") >= min_records,
            F.expr(f"least(greatest(bounds[{index}], lowest), highest)"),
        )
        for index in (0, 1)
    )
    return observed_df.join(intervals_df, list(group_keys), "left").select(
        *group_keys,
        "record_count",
        "base_yield",
        lower_bound.alias("yield_low"),
        upper_bound.alias("yield_high"),
    )


def _compute_resampled_yields(
    record_counts_df: DataFrame,
    group_keys: tuple[str, ...],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return at least ``num_resamples`` rows per group, each with one resample's yield in ``resampled``.

    Each record copy is weighted by using a slice of its hash bits to index a table of Poisson quantiles.
    """
    num_quantiles = 2**_BITS_PER_DRAW
    weight_columns = {
        f"times_{draw}": F.expr(
            f"get(quantiles, int(bits >>> {draw * _BITS_PER_DRAW} & {num_quantiles - 1}))"
        )
        for draw in range(_DRAWS_PER_HASH)
    }
    yield_exprs = (
        F.expr(f"try_divide(sum({weight_col} * paid), sum({weight_col} * flown))")
        for weight_col in weight_columns
    )
    return (
        _explode_record_copies(record_counts_df)
        .withColumns(
            {
                "paid": F.expr(to_cents_sql("market_fare")),
                "flown": F.expr(to_cents_sql("pax_miles")),
                "record": F.xxhash64(
                    F.lit(seed), *group_keys, "market_fare", "pax_miles", "copy"
                ),
            }
        )
        .withColumn(
            "hash_no",
            F.expr(
                f"explode(sequence(1, {math.ceil(num_resamples / _DRAWS_PER_HASH)}))"
            ),
        )
        .withColumns(
            {
                "bits": F.xxhash64("record", "hash_no"),
                "quantiles": _poisson_quantiles(num_quantiles),
            }
        )
        .withColumns(weight_columns)
        .groupBy(*group_keys, "hash_no")
        .agg(F.array(*yield_exprs).alias("yields"))
        .select(*group_keys, F.explode("yields").alias("resampled"))
    )


def _explode_record_copies(record_counts_df: DataFrame) -> DataFrame:
    """Explode each record into one row per ``copy``. Only the chunks after a record's first are shuffled."""
    chunk_size = _COPIES_PER_CHUNK
    extra_chunks_df = record_counts_df.filter(f"copies > {chunk_size}").selectExpr(
        "*", f"explode(sequence({chunk_size}, copies - 1, {chunk_size})) AS skip"
    )
    # Set the partition count explicitly, since Spark would size partitions by the few chunk rows, not the exploded rows.
    num_partitions = int(
        record_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = record_counts_df.withColumn("skip", F.lit(0)).union(
        extra_chunks_df.repartition(num_partitions, *extra_chunks_df.columns)
    )
    return chunks_df.withColumn(
        "copy",
        F.expr(f"explode(sequence(skip + 1, least(skip + {chunk_size}, copies)))"),
    )


def _poisson_quantiles(num_quantiles: int) -> Column:
    """Return an array column of Poisson(1) quantiles at evenly spaced probabilities."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
    quantiles = [
        bisect(cdf, (index + 0.5) / num_quantiles) for index in range(num_quantiles)
    ]
    return F.split(F.lit(",".join(map(str, quantiles))), ",").cast("array<double>")
