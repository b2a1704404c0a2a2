"""Suffix array construction by distributed prefix doubling, and repeat detection using LCP intervals.

Only built-in DataFrame operations are used. The input consists of many separate sequences, each occupying the
half-open position range [``start``, ``end``).

A suffix's ``rank`` is the number of suffixes known to be smaller. Suffixes with the same first ``width`` symbols
therefore share a rank: the suffix array index at which their longest-common-prefix (LCP) interval begins. Such a
rank is final once it is unique (Larsson and Sadakane, 2007), so a sequence is dropped from the doubling as soon as
all its suffixes are resolved, and later iterations process only sequences containing long repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import checkpoint_to_parquet
from farelens.storage import create_empty_table

# Role of a suffix within an LCP interval.
_ALONE, _EARLIEST, _LATER = range(3)


def add_prefix_sum(
    df: DataFrame, partition_cols: list[str], order_col: str, bucket_expr: Column
) -> DataFrame:
    """Add ``smaller``, the exclusive prefix sum of ``size`` within ``partition_cols``, ordered by ``order_col``.

    The sum is computed within range buckets and then across them, so no single task processes a whole window partition.
    """
    bucketed_df = df.withColumn("slice", bucket_expr)

    def exclusive_sum(keys: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_keys = [*partition_cols, "slice"]
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, exclusive_sum(partition_cols, "slice").alias("carried")
    ).filter("carried > 0")
    return (
        bucketed_df.withColumn("smaller", exclusive_sum(bucket_keys, order_col))
        .join(bucket_offsets, bucket_keys, "left")
        .select(
            *df.columns,
            (F.col("smaller") + F.coalesce("carried", F.lit(0))).alias("smaller"),
        )
    )


@dataclass(frozen=True)
class SuffixArray:
    """``levels[k]`` ranks suffixes by their first 2**k symbols; ``tied`` flags those sharing a prefix that long."""

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, initial_ranks: DataFrame) -> SuffixArray:
        """Sort all suffixes, given a persisted table of ``pos``, ``start``, ``end``, ``rank`` and ``tied`` at width 1."""
        levels = [initial_ranks.select("pos", "start", "end", "rank", "tied")]
        # Buckets of about sqrt(n) ranks limit each prefix-sum window partition to about sqrt(n) rows.
        width = 1
        bucket_bits = initial_ranks.count().bit_length() // 2
        while (
            not levels[-1]
            .filter(F.col("tied") & (F.col("pos") + width < F.col("end")))
            .isEmpty()
        ):
            levels.append(
                checkpoint_to_parquet(
                    _double_prefix_length(levels[-1], width, bucket_bits), "suffixes"
                )
            )
            width *= 2
        return cls(tuple(levels))

    def ranks(self) -> DataFrame:
        """Return the final ``rank`` of the suffix at each ``pos``. Identical suffixes share a rank."""
        return (
            reduce(DataFrame.union, self.levels)
            .groupBy("pos")
            .agg(F.max("rank").alias("rank"))
        )

    def longest_earlier_matches(self) -> DataFrame:
        """Return ``pos`` and ``depth``, the length of each suffix's longest common prefix with any earlier suffix.

        This is the depth of the deepest LCP interval in which the suffix is not the earliest member. All suffixes
        are processed together, halving the step size at each level. Suffixes with no earlier match are omitted.
        """
        matches = create_empty_table(
            self.levels[0].sparkSession,
            "pos bigint, depth bigint, interval array<bigint>, role int",
        )
        for exponent, level in reversed(list(enumerate(self.levels))):
            matches = checkpoint_to_parquet(
                _extend_matches(matches, level.filter("tied"), 2**exponent), "intervals"
            )
        return matches.filter(F.col("role") == _LATER).select("pos", "depth")


def _double_prefix_length(level: DataFrame, width: int, bucket_bits: int) -> DataFrame:
    """Split each interval by the rank of the suffix ``width`` symbols ahead. The end of a sequence sorts first."""
    sequence_window = Window.partitionBy("start")
    rank_pairs = (
        level.withColumn(
            "following", F.lead("rank", width, -1).over(sequence_window.orderBy("pos"))
        )
        .withColumn("unfinished", F.max("tied").over(sequence_window))
        .filter("unfinished")
    )
    pair_counts = (
        rank_pairs.filter("tied")
        .groupBy("rank", "following")
        .agg(F.count("*").alias("size"))
    )
    rank_offsets = add_prefix_sum(
        pair_counts, ["rank"], "following", F.shiftright("following", bucket_bits)
    )
    return rank_pairs.join(rank_offsets, ["rank", "following"], "left").select(
        "pos",
        "start",
        "end",
        (F.col("rank") + F.coalesce("smaller", F.lit(0))).alias("rank"),
        (
            (F.coalesce("size", F.lit(0)) > 1)
            & (F.col("pos") + 2 * width <= F.col("end"))
        ).alias("tied"),
    )


def _extend_matches(
    matches: DataFrame, tied_suffixes: DataFrame, width: int
) -> DataFrame:
    """Extend each suffix's match by ``width`` symbols if an earlier suffix shares the longer prefix.

    An interval is keyed by its depth and the ranks of the blocks that form its prefix. A suffix is kept in the
    deepest interval where it is a later member, and in every interval where it is the earliest of several members.
    """
    blocks = tied_suffixes.select(F.col("pos").alias("next"), "start", "rank")
    initial_matches = tied_suffixes.select(
        "pos",
        F.lit(width).cast("long").alias("depth"),
        F.array("rank").alias("interval"),
    )
    members = initial_matches.union(
        matches.join(
            blocks,
            (F.col("next") == F.col("pos") + F.col("depth"))
            & (F.col("start") <= F.col("pos")),
        ).select(
            "pos", F.col("depth") + width, F.array_append("interval", F.col("rank"))
        )
    )
    earliest_members = members.groupBy("depth", "interval").agg(
        F.min("pos").alias("pos"),
        F.when(F.count("*") > 1, _EARLIEST).otherwise(_ALONE).alias("role"),
    )
    max_match_depth = F.max(F.when(F.col("role") == _LATER, F.col("depth"))).over(
        Window.partitionBy("pos")
    )
    return (
        matches.unionByName(members.withColumn("role", F.lit(_LATER)))
        .unionByName(earliest_members)
        .repartition("pos")
        .groupBy("pos", "depth", "interval")
        .agg(F.min("role").alias("role"))
        .withColumn(
            "stays", (F.col("role") == _EARLIEST) | (F.col("depth") == max_match_depth)
        )
        .filter("stays")
        .drop("stays")
    )
