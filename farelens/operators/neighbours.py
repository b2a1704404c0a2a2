"""Infer nearby airports and suggest metro areas from the mileages on valid tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import alias_columns, exact_sum
from farelens.functions.tickets import sorted_airport_pair
from farelens.functions.totals import max_by_passengers
from farelens.keys import AIRPORT_PAIR_KEY
from farelens.operators.facts import build_airport_metro_lookup
from farelens.operators.lookup import LookupTable, join_lookup
from farelens.storage import materialize

NEAR_MILES = 50.0
MIN_WITNESSES = 10
# Number of top-ranked reference airports used to prefilter candidate pairs. Affects performance only, not results.
SCREENING_WITNESSES = 12


def suggest_metro_areas(
    valid_tickets: DataFrame,
    metro_areas: DataFrame,
    near_miles: float = NEAR_MILES,
    min_references: int = MIN_WITNESSES,
) -> DataFrame:
    """Return each airport's traffic, listed metro, number of nearby airports and suggested metro.

    Two airports are nearby if their distance (the most frequent mileage between them) is at most ``near_miles``. With
    no direct distance, they are nearby if at least ``min_references`` reference airports have a distance to both, and
    the two distances differ by at most ``near_miles`` for every such reference. Each airport's parent is the busiest
    among itself and its neighbours, and the root of the resulting tree is its suggested metro.
    """
    mileages = materialize(
        valid_tickets.groupBy(*sorted_airport_pair(), "miles").agg(
            F.count("*").alias("records"), exact_sum("passengers").alias("passengers")
        )
    )
    airports = materialize(
        mileages.select(
            F.explode(F.array(*AIRPORT_PAIR_KEY)).alias("airport"), "passengers"
        )
        .groupBy("airport")
        .agg(exact_sum("passengers").alias("passengers"))
    )
    distances = materialize(
        mileages.filter("airport_x <> airport_y AND miles > 0")
        .groupBy(*AIRPORT_PAIR_KEY)
        .agg(F.max_by("miles", F.struct("records", "miles")).alias("miles"))
    )
    nearby_pairs = distances.filter(F.col("miles") <= near_miles).select(
        *AIRPORT_PAIR_KEY
    )
    nearby_pairs = nearby_pairs.union(
        _infer_nearby_pairs(distances, near_miles, min_references)
    )
    parents = materialize(
        nearby_pairs.selectExpr(
            "stack(2, airport_x, airport_y, airport_y, airport_x) AS (airport, target)"
        )
        .union(airports.select("airport", "airport"))
        .join(airports.toDF("target", "passengers"), "target")
        .groupBy("airport")
        .agg(
            (F.count("*") - 1).alias("near_count"),
            max_by_passengers("target")["target"].alias("target"),
        )
    )
    return (
        airports.join(_resolve_roots(parents), "airport")
        .join(build_airport_metro_lookup(metro_areas), "airport", "left")
        .selectExpr(
            "airport",
            "passengers AS passenger_sum",
            "coalesce(metro, airport) AS listed_metro",
            "near_count",
            "target AS suggested_metro",
        )
    )


def group_airports_by_metro(suggestions: DataFrame) -> DataFrame:
    """Return each suggested ``metro`` that has at least two airports, with its ``airports`` sorted by code."""
    grouped = suggestions.groupBy(F.col("suggested_metro").alias("metro"))
    return grouped.agg(
        F.sort_array(F.collect_list("airport")).alias("airports")
    ).filter("size(airports) > 1")


def _infer_nearby_pairs(
    distances: DataFrame, near_miles: float, min_references: int
) -> DataFrame:
    """Find nearby pairs that have no direct distance by comparing their distances to shared reference airports.

    A single mismatch rules out a pair, so candidates are prefiltered against a few top-ranked references and only
    the remaining pairs are checked against all of them.
    """
    references = _rank_reference_airports(distances, min_references)
    pairs = _candidates(references, near_miles, min_references).join(
        distances, list(AIRPORT_PAIR_KEY), "left_anti"
    )
    prefiltered = _undisputed(
        pairs,
        references.filter(F.col("place") <= SCREENING_WITNESSES),
        references,
        near_miles,
    )
    confirmed = _undisputed(prefiltered, references, references, near_miles)
    return confirmed.filter(F.col("witnesses") >= min_references).select(
        *AIRPORT_PAIR_KEY
    )


def _rank_reference_airports(distances: DataFrame, min_references: int) -> DataFrame:
    """Rank each airport's reference airports by degree, dropping airports with fewer than ``min_references``.

    Each row has an ``airport``, a reference (``witness``), the ``miles`` between them and the reference's rank
    (``place``). ``hubs`` holds the airport's top two references, at distances ``first_miles`` and ``second_miles``.
    """
    edges = distances.selectExpr(
        "stack(2, airport_x, airport_y, airport_y, airport_x) AS (airport, witness)",
        "miles",
    )
    rank_window = Window.partitionBy("airport").orderBy(F.desc("reach"), "witness")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = join_lookup(
        edges, edges.groupBy("witness").agg(F.count("*").alias("reach")), ["witness"]
    ).select(
        *edges.columns,
        F.row_number().over(rank_window).alias("place"),
        F.count("*").over(full_window).alias("witnesses"),
        F.array(
            F.first("witness").over(full_window),
            F.nth_value("witness", 2).over(full_window),
        ).alias("hubs"),
        F.first("miles").over(full_window).alias("first_miles"),
        F.coalesce(F.nth_value("miles", 2).over(full_window), "miles").alias(
            "second_miles"
        ),
    )
    return materialize(
        ranked.filter(F.col("witnesses") >= min_references).drop("witnesses")
    )


def _candidates(seen: DataFrame, near_miles: float, min_references: int) -> DataFrame:
    """Generate a superset of the inferred nearby pairs from the ranked reference distances in ``seen``.

    In a dense network, almost any two airports are equidistant from some reference, so one match is not selective.
    A nearby pair matches on every shared reference, so airports with the same hubs are paired only if both match.

    Airports with different hubs are matched on their lowest-ranked shared reference, which is never in the top
    ``min_references - 1`` of either. At least one of the two must differ from the most common ``hubs`` value for that
    reference, so one side of the join is restricted to those outliers.
    """
    hub_distances = seen.filter("place = 1")
    same_hub_pairs = _join_on_similar_distances(
        hub_distances,
        hub_distances,
        "hubs",
        ["first_miles", "second_miles"],
        near_miles,
    )

    low_ranked = seen.filter(F.col("place") >= min_references)
    hub_counts = low_ranked.groupBy("witness", "hubs").count()
    most_common_hubs = hub_counts.groupBy("witness").agg(
        F.max_by("hubs", "count").alias("usual")
    )
    outliers = join_lookup(low_ranked, most_common_hubs, ["witness"]).filter(
        "hubs <> usual"
    )
    return same_hub_pairs.union(
        _join_on_similar_distances(
            low_ranked, outliers, "witness", ["miles"], near_miles
        )
    ).distinct()


def _join_on_similar_distances(
    left: DataFrame,
    right: DataFrame,
    key: str,
    distance_cols: Sequence[str],
    near_miles: float,
) -> DataFrame:
    """Return airport pairs with the same ``key`` whose ``distance_cols`` all match within ``near_miles``.

    Distances are bucketed so that only rows in the same or adjacent buckets are compared.
    """
    buckets = {
        f"{name}_ring": F.rint(F.col(name) / (near_miles + 1)) for name in distance_cols
    }
    left = left.select(
        key, F.struct("airport", *distance_cols).alias("one"), *alias_columns(buckets)
    )
    right = right.select(
        key, F.struct("airport", *distance_cols).alias("other"), *alias_columns(buckets)
    )
    for bucket in buckets:
        right = right.withColumn(
            bucket, F.expr(f"explode(array({bucket} - 1, {bucket}, {bucket} + 1))")
        )
    pairs = left.join(right, [key, *buckets]).filter("one.airport <> other.airport")
    for name in distance_cols:
        pairs = pairs.filter(
            _is_within_tolerance(f"one.{name}", f"other.{name}", near_miles)
        )
    airport_cols = ("one.airport", "other.airport")
    return pairs.select(F.least(*airport_cols), F.greatest(*airport_cols)).toDF(
        *AIRPORT_PAIR_KEY
    )


def _undisputed(
    pairs: DataFrame, heard: DataFrame, seen: DataFrame, near_miles: float
) -> DataFrame:
    """Keep the pairs whose distances to every shared reference match, counting those references in ``witnesses``.

    ``heard`` provides the references to check for ``airport_x``, and ``seen`` provides those of ``airport_y``.
    """
    x_references = heard.selectExpr(
        "airport AS airport_x", "witness", "miles AS miles_x"
    )
    y_references = seen.selectExpr(
        "airport AS airport_y", "witness", "miles AS miles_y"
    )
    return (
        pairs.join(x_references, "airport_x")
        .join(y_references, ["airport_y", "witness"], "left")
        .groupBy(*AIRPORT_PAIR_KEY)
        .agg(
            F.count("miles_y").alias("witnesses"),
            F.count_if(~_is_within_tolerance("miles_x", "miles_y", near_miles)).alias(
                "dissenters"
            ),
        )
        .filter("dissenters = 0")
        .drop("dissenters")
    )


def _is_within_tolerance(first: str, second: str, near_miles: float) -> Column:
    return F.abs(F.col(first) - F.col(second)) <= near_miles + 1e-9


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``target`` to its root by pointer jumping, which halves the path lengths on each iteration."""
    while True:
        grandparents = materialize(
            join_lookup(
                parents,
                parents.selectExpr("airport AS target", "target AS next"),
                ["target"],
            )
        )
        if grandparents.filter("target <> next").isEmpty():
            return parents
        parents = grandparents.drop("target").withColumnRenamed("next", "target")
