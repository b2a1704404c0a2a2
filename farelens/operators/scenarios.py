"""What-if analysis: evaluate the same tickets under every settings profile.

Tickets are aggregated once. Only the aggregates are replicated per profile, and all profiles share one query plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    alias_columns,
    exact_sum,
    daily_rate,
    safe_ratio,
)
from farelens.functions.totals import ROW_TOTALS
from farelens.keys import MARKET_KEY, METRO_PAIR_KEY
from farelens.operators import pruning
from farelens.operators.competition import carrier_yields
from farelens.operators.distance import with_distance_bucket
from farelens.operators.facts import (
    assign_metros,
    compute_route_sums,
    aggregate_totals,
    filter_valid_tickets,
    with_measures,
)
from farelens.settings import PruningLimits
from farelens.sources import settings_json
from farelens.storage import materialize

# Maps each settings section that lists codes to (whether they are airport codes, SQL to extract them from a profile).
_CODE_SECTIONS = {
    "Ancillary revenue per passenger": (
        False,
        "array_remove(map_keys(ancillary_by_carrier), 'Default')",
    ),
    "Extra seats": (False, "array_remove(map_keys(extra_seats_by_carrier), 'Default')"),
    "ULCCs": (False, "ulccs"),
    "Metro areas": (True, "flatten(map_values(airports_by_metro))"),
}


def build_carrier_lookup(tickets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve fees, seats and flags for each profile and carrier in the tickets, indicating which are defaults."""
    carriers = tickets.filter("carrier IS NOT NULL").select("carrier").distinct()
    return _cross_join_profiles(carriers, profiles).select(
        "profile", "carrier", *alias_columns(settings_json.carrier_setting_columns())
    )


def evaluate_settings_scenarios(tickets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each carrier's traffic, revenue and yield under each profile's fees, seats and distance buckets."""
    distance_totals = (
        compute_route_sums(tickets, invalid_carriers=())
        .groupBy("carrier", "miles", "days")
        .agg(
            exact_sum("passengers").alias("passengers"),
            exact_sum("revenue").alias("revenue"),
        )
    )
    facts = with_distance_bucket(
        with_measures(_get_valid_rows_per_profile(distance_totals, profiles)),
        F.col("bucket_size"),
    )
    bucket_totals = materialize(
        aggregate_totals(facts, "profile", "carrier", "distance_bucket", "days")
    )
    profile_revenue = exact_sum("total_revenue", Window.partitionBy("profile"))
    return carrier_yields(bucket_totals, "profile").select(
        "profile",
        "carrier",
        ROW_TOTALS.pax_day().alias("pax_day"),
        daily_rate("total_revenue").alias("total_revenue_day"),
        F.try_divide("total_revenue", profile_revenue).alias("revenue_share"),
        ROW_TOTALS.yields().adjusted.alias("adj_yield"),
        "yield_index",
    )


def evaluate_pruning_scenarios(tickets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize the traffic retained and the pruning rounds required under each profile's limits and metro areas."""
    route_sums = materialize(
        compute_route_sums(tickets, invalid_carriers=()).select(
            *MARKET_KEY, "carrier", "passengers", "days"
        )
    )
    carrier_totals = route_sums.groupBy("carrier").agg(
        F.count("*").alias("facts"), F.sum(ROW_TOTALS.pax_day()).alias("pax_day")
    )
    before_pruning = (
        _get_valid_rows_per_profile(carrier_totals, profiles)
        .groupBy("profile")
        .agg(F.sum("facts").alias("full_facts"), F.sum("pax_day").alias("full_pax_day"))
    )
    with_limits = _get_valid_rows_per_profile(route_sums, profiles).select(
        "profile", *route_sums.columns, *settings_json.PRUNING_COLUMNS
    )
    facts = assign_metros(with_limits, settings_json.metro_areas(profiles), "profile")
    is_retained = F.expr(pruning.RETAINED_PREDICATE)
    after_pruning = (
        pruning.prune_until_converged(facts, PruningLimits.from_columns(), "profile")
        .groupBy("profile", *METRO_PAIR_KEY)
        .agg(
            F.count_if(is_retained).alias("facts"),
            F.sum(F.when(is_retained, ROW_TOTALS.pax_day())).alias("pax_day"),
            F.count_distinct(F.when(is_retained, F.col("origin")), "dest").alias(
                "markets"
            ),
            F.max("removed_in_round").alias("last_sweep"),
        )
        .groupBy("profile")
        .agg(
            *(
                F.sum(name).alias(f"kept_{name}")
                for name in ("facts", "pax_day", "markets")
            ),
            F.count_if(F.col("facts") > 0).alias("kept_metro_pairs"),
            F.max("last_sweep").alias("removing_rounds"),
        )
    )
    return (
        profiles.select("profile")
        .join(before_pruning, "profile", "left")
        .join(after_pruning, "profile", "left")
        .fillna(0)
    )


def compute_settings_coverage(tickets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Measure how well the codes listed in each settings section cover each profile's valid tickets."""
    traffic = (
        filter_valid_tickets(tickets, invalid_carriers=())
        .groupBy("carrier", *MARKET_KEY)
        .agg(exact_sum("passengers").alias("passengers"))
        .selectExpr(
            "carrier",
            "passengers",
            "stack(3, false, carrier, true, origin, true, dest) AS (airports, code)",
        )
        .groupBy("carrier", "airports", "code")
        .agg(exact_sum("passengers").alias("passengers"))
    )
    traffic_by_code = _get_valid_rows_per_profile(traffic, profiles).groupBy(
        "profile", "airports", "code"
    )
    stack_args = (
        f"'{name}', {is_airport}, array_distinct({codes_expr})"
        for name, (is_airport, codes_expr) in _CODE_SECTIONS.items()
    )
    stack_expr = f"stack({len(_CODE_SECTIONS)}, {', '.join(stack_args)}) AS (section, airports, codes)"
    return (
        profiles.selectExpr("profile", stack_expr)
        .join(
            traffic_by_code.agg(exact_sum("passengers").alias("passengers")),
            ["profile", "airports"],
            "left",
        )
        .withColumn("listed", F.expr("array_contains(codes, code)"))
        .groupBy(
            "profile", "section", F.size("codes").cast("bigint").alias("listed_count")
        )
        .agg(
            F.count_if("listed").alias("matched"),
            F.expr("count_if(NOT listed) AS unlisted_count"),
            exact_sum("if(listed, passengers, NULL)").alias("covered"),
            exact_sum("passengers").alias("total"),
            F.expr(
                "min(if(NOT listed, struct(-passengers, code), NULL)).code AS largest_unlisted"
            ),
        )
        .select(
            "profile",
            "section",
            "listed_count",
            F.expr("listed_count - matched AS unseen_count"),
            "unlisted_count",
            safe_ratio("covered", "total").alias("listed_share"),
            "largest_unlisted",
        )
    )


def _cross_join_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replicate each row per profile and join that profile's settings. Profiles are hand-written, so there are few."""
    profile_names = profiles.agg(F.collect_list("profile")).scalar()
    return (
        df.withColumn("names", profile_names)
        .withColumn("profile", F.explode("names"))
        .join(profiles, "profile")
    )


def _get_valid_rows_per_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    return (
        _cross_join_profiles(df, profiles)
        .withColumns(settings_json.carrier_setting_columns())
        .filter("NOT is_invalid")
    )
