"""Carrier competition metrics: market concentration, network overlap and relative pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    alias_columns,
    exact_sum,
    daily_rate,
    plain_sum,
    safe_ratio,
)
from farelens.functions.totals import ROW_TOTALS, Totals, max_by_passengers
from farelens.keys import MARKET_KEY, METRO_PAIR_KEY
from farelens.operators.distance import (
    BUCKET_TOTALS,
    ORIGIN_BUCKET_KEY,
    with_bucket_totals,
    with_distance_bucket,
)
from farelens.operators.facts import aggregate_totals, aggregate_traffic
from farelens.operators.lookup import LookupTable, join_lookup
from farelens.operators.markets import METRO_TOTALS, with_metro_totals
from farelens.operators.rivalry import aggregate_carrier_pairs
from farelens.settings import BUCKET_SIZE, SERVICE_FLOOR
from farelens.storage import materialize

# Average fares within this tolerance are treated as equal.
FARE_TOLERANCE = 1e-6


def market_concentration(facts: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (10000 is a monopoly) and top carrier of each metro pair with traffic."""
    return (
        aggregate_traffic(
            facts.repartition(*METRO_PAIR_KEY), *METRO_PAIR_KEY, "carrier"
        )
        .filter("passengers > 0")
        .groupBy(*METRO_PAIR_KEY, "days")
        .agg(
            F.count("*").alias("carrier_count"),
            exact_sum("passengers").alias("total"),
            plain_sum("passengers * passengers").alias("squares"),
            max_by_passengers("carrier").alias("top"),
        )
        .select(
            *METRO_PAIR_KEY,
            "carrier_count",
            daily_rate("total").alias("pax_day"),
            F.expr("10000 * (squares / (total * total)) AS hhi"),
            F.col("top.carrier").alias("leader"),
            safe_ratio("top.passengers", "total").alias("leader_share"),
        )
    )


def carrier_yields(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each carrier's totals and ``yield_index`` from materialized facts with a ``distance_bucket`` column.

    The index is actual revenue divided by expected revenue, i.e. adjusted passenger miles priced at the yield of
    their distance bucket. A value of 1 means the carrier earns what its distance mix predicts.
    """
    carrier_buckets = aggregate_totals(
        facts, *group_cols, "carrier", "distance_bucket", "days"
    )
    return (
        with_bucket_totals(carrier_buckets, facts, *group_cols)
        .withColumn(
            "expected", F.col("adj_pax_miles") * BUCKET_TOTALS.yields().adjusted
        )
        .groupBy(*group_cols, "carrier", "days")
        .agg(*alias_columns(ROW_TOTALS.sums()), plain_sum("expected").alias("expected"))
        .withColumn("yield_index", F.try_divide("total_revenue", "expected"))
    )


def carrier_scorecard(facts: DataFrame, bucket_size: float = BUCKET_SIZE) -> DataFrame:
    """Summarise each carrier's network size, overall traffic share, reliance on fees and distance-adjusted yield."""
    facts = with_distance_bucket(facts, bucket_size)
    facts = materialize(
        facts.select(
            *MARKET_KEY, "carrier", "distance_bucket", "days", *ROW_TOTALS.names
        )
    )
    market_counts = facts.groupBy("carrier").agg(
        F.count_distinct(*MARKET_KEY).alias("market_count")
    )
    airport_counts = (
        facts.select("carrier", F.explode(F.array(*MARKET_KEY)).alias("airport"))
        .groupBy("carrier")
        .agg(F.count_distinct("airport").alias("airport_count"))
    )
    total_passengers = facts.agg(exact_sum("passengers")).scalar()
    return (
        carrier_yields(facts)
        .join(market_counts, "carrier")
        .join(airport_counts, "carrier")
        .select(
            "carrier",
            "market_count",
            "airport_count",
            ROW_TOTALS.pax_day().alias("pax_day"),
            F.try_divide("passengers", total_passengers).alias("pax_share"),
            daily_rate("total_revenue").alias("total_revenue_day"),
            safe_ratio("revenue", "total_revenue").alias("base_revenue_share"),
            ROW_TOTALS.mean_miles().alias("mean_miles"),
            ROW_TOTALS.yields().total.alias("total_yield"),
            "yield_index",
        )
    )


def hub_premiums(facts: DataFrame, bucket_size: float = BUCKET_SIZE) -> DataFrame:
    """For each origin with traffic, compare the leading carrier's yield index there with the rest of its network.

    Both indexes are actual revenue divided by the revenue expected from the distance buckets.
    """
    origin_buckets = materialize(
        aggregate_totals(
            with_distance_bucket(facts, bucket_size), *ORIGIN_BUCKET_KEY, "days"
        )
    )
    carrier_origin_totals = materialize(
        with_bucket_totals(origin_buckets, origin_buckets)
        .withColumn("expected", F.col("pax_miles") * BUCKET_TOTALS.yields().total)
        .groupBy("origin", "carrier", "days")
        .agg(*alias_columns(ROW_TOTALS.sums()), plain_sum("expected").alias("expected"))
    )
    network_totals = carrier_origin_totals.groupBy("carrier").agg(
        exact_sum("total_revenue").alias("network_revenue"),
        plain_sum("expected").alias("network_expected"),
    )
    index_columns = {
        "hub_index": F.expr("try_divide(total_revenue, expected)"),
        "elsewhere_index": F.expr(
            "try_divide(network_revenue - total_revenue, network_expected - expected)"
        ),
    }
    return (
        join_lookup(carrier_origin_totals, network_totals, ["carrier"])
        .withColumns(index_columns)
        .groupBy("origin", "days")
        .agg(
            exact_sum("passengers").alias("total"),
            max_by_passengers("carrier", *index_columns).alias("top"),
        )
        .filter("total > 0")
        .select(
            "origin",
            daily_rate("total").alias("pax_day"),
            F.col("top.carrier").alias("leader"),
            safe_ratio("top.passengers", "total").alias("leader_share"),
            "top.hub_index",
            "top.elsewhere_index",
            F.try_divide("top.hub_index", "top.elsewhere_index").alias("hub_premium"),
        )
    )


def carrier_overlap(
    facts: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Compute the number of shared metro pairs, the overlapping traffic and the fare ratio per carrier and rival."""
    carrier_totals = aggregate_totals(
        facts, *METRO_PAIR_KEY, "carrier", "days"
    ).withColumns(
        {
            "pax_day": ROW_TOTALS.pax_day(),
            "paid": daily_rate("total_revenue"),
            "fare": ROW_TOTALS.fares().total,
            "serves": F.lit(1.0),
        }
    )
    served_routes = materialize(
        carrier_totals.filter(F.col("pax_day") >= service_floor).drop(*ROW_TOTALS.names)
    )
    network_totals = served_routes.groupBy("carrier").agg(
        F.sum("pax_day").alias("network")
    )
    products = {
        "shared_pax_day": ("pax_day", "serves"),
        "paid": ("paid", "serves"),
        "at_rival_fares": ("pax_day", "fare"),
    }
    return (
        aggregate_carrier_pairs(served_routes, METRO_PAIR_KEY, products)
        .join(network_totals, "carrier")
        .select(
            "carrier",
            "rival",
            F.col("meetings").alias("shared_pairs"),
            "shared_pax_day",
            F.try_divide("shared_pax_day", "network").alias("exposure"),
            F.try_divide("paid", "at_rival_fares").alias("fare_ratio"),
        )
    )


def ulcc_yield_gap(
    facts: DataFrame, bucket_size: float = BUCKET_SIZE, min_share: float = 0.01
) -> DataFrame:
    """Compare non-ULCC yields in metro pairs with and without ULCC competition, per distance bucket."""
    pair_window = Window.partitionBy(*METRO_PAIR_KEY)
    pair_totals = {
        "pair_total": exact_sum("passengers", pair_window),
        "ulcc_total": exact_sum("if(ulcc, passengers, NULL)", pair_window),
    }
    contested = Totals("contested_")
    uncontested = Totals("uncontested_")
    return (
        with_distance_bucket(facts, bucket_size)
        .withColumns(pair_totals)
        .withColumn(
            "contested",
            (F.col("pair_total") > 0)
            & (safe_ratio("ulcc_total", "pair_total") >= min_share),
        )
        .filter("NOT ulcc")
        .groupBy("distance_bucket", "days")
        .agg(
            *alias_columns(
                contested.sums(where="contested")
                | uncontested.sums(where="NOT contested")
            )
        )
        .select(
            "distance_bucket",
            contested.pax_day().alias("contested_pax_day"),
            contested.yields().total.alias("contested_total_yield"),
            uncontested.pax_day().alias("uncontested_pax_day"),
            uncontested.yields().total.alias("uncontested_total_yield"),
        )
        .withColumn(
            "yield_ratio",
            F.try_divide("contested_total_yield", "uncontested_total_yield"),
        )
    )


def metro_airport_split(facts: DataFrame) -> DataFrame:
    """Compute the traffic share and fare index of each airport in a multi-airport metro.

    The index compares the airport's fares with the metro's average fares to the same destinations.
    """
    metro_window = Window.partitionBy("origin_metro")
    return (
        with_metro_totals(facts)
        .withColumn("at_metro_fares", F.col("passengers") * METRO_TOTALS.fares().total)
        .groupBy("origin_metro", "origin", "days")
        .agg(
            *alias_columns(ROW_TOTALS.sums()),
            exact_sum("if(ulcc, passengers, NULL)").alias("on_ulccs"),
            plain_sum("at_metro_fares").alias("at_metro_fares"),
        )
        .withColumns(
            {
                "airports": F.count("*").over(metro_window),
                "metro_total": exact_sum("passengers", metro_window),
            }
        )
        .filter("airports >= 2")
        .select(
            "origin_metro",
            "origin",
            ROW_TOTALS.pax_day().alias("pax_day"),
            safe_ratio("passengers", "metro_total").alias("metro_share"),
            safe_ratio("on_ulccs", "passengers").alias("ulcc_share"),
            F.try_divide("total_revenue", "at_metro_fares").alias("fare_index"),
        )
    )


def top_destinations(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` destinations by traffic for each origin metro, with fares and traffic shares."""
    metro_pairs = aggregate_totals(facts, *METRO_PAIR_KEY, "days").filter(
        "origin_metro <> dest_metro AND passengers > 0"
    )
    metro_pairs = materialize(
        metro_pairs.select(*METRO_PAIR_KEY, "days", "passengers", "total_revenue")
    )
    origin_totals = metro_pairs.groupBy("origin_metro").agg(
        exact_sum("passengers").alias("origin_total")
    )
    rank_window = Window.partitionBy("origin_metro").orderBy(
        F.desc("passengers"), "dest_metro"
    )
    return (
        metro_pairs.withColumn("traffic_rank", F.row_number().over(rank_window))
        .filter(F.col("traffic_rank") <= count)
        .withColumn("so_far", exact_sum("passengers", rank_window))
        .join(origin_totals, "origin_metro")
        .select(
            *METRO_PAIR_KEY,
            "traffic_rank",
            ROW_TOTALS.pax_day().alias("pax_day"),
            ROW_TOTALS.fares().total.alias("total_fare_pax"),
            safe_ratio("passengers", "origin_total").alias("origin_share"),
            safe_ratio("so_far", "origin_total").alias("cumulative_share"),
        )
    )


def route_opportunities(
    facts: DataFrame,
    count: int = 20,
    min_pax_day: float = 10.0,
    service_floor: float = SERVICE_FLOOR,
) -> DataFrame:
    """Return the largest metro pairs that each carrier does not serve despite operating at both endpoints."""
    carrier_totals = materialize(
        aggregate_totals(facts, *METRO_PAIR_KEY, "carrier", "days")
    )
    is_served = ROW_TOTALS.pax_day() >= service_floor
    served_metros = carrier_totals.filter(is_served).select(
        "carrier", F.explode(F.array(*METRO_PAIR_KEY)).alias("metro")
    )
    carriers_by_metro = LookupTable.of(
        served_metros.groupBy("metro").agg(F.collect_set("carrier").alias("carriers"))
    )
    metro_pairs = (
        carrier_totals.groupBy(*METRO_PAIR_KEY, "days")
        .agg(
            *alias_columns(METRO_TOTALS.sums()),
            F.collect_list(F.when(is_served, F.col("carrier"))).alias("rivals"),
        )
        .filter(
            (METRO_TOTALS.pax_day() >= min_pax_day)
            & F.expr("origin_metro <> dest_metro")
        )
    )
    # Intersect the carrier lists of both endpoints before exploding to one row per carrier, to limit fan-out.
    for metro_col in METRO_PAIR_KEY:
        metro_pairs = carriers_by_metro.part(
            lambda df: df.toDF(metro_col, f"at_{metro_col}")
        ).attach(metro_pairs, [metro_col])
    candidates = F.array_except(
        F.array_intersect("at_origin_metro", "at_dest_metro"), "rivals"
    )
    rank_window = Window.partitionBy("carrier").orderBy(
        F.desc("metro_passengers"), *METRO_PAIR_KEY
    )
    return (
        metro_pairs.withColumn("carrier", F.explode(candidates))
        .select(
            "carrier",
            *METRO_PAIR_KEY,
            F.row_number().over(rank_window).alias("opportunity_rank"),
            METRO_TOTALS.pax_day().alias("pax_day"),
            METRO_TOTALS.yields().total.alias("total_yield"),
            F.size("rivals").cast("bigint").alias("rival_count"),
        )
        .filter(F.col("opportunity_rank") <= count)
    )


def cheapest_carrier_after_fees(
    facts: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Find the cheapest carrier before and after fees in each market served by at least two carriers."""
    market_window = Window.partitionBy(*MARKET_KEY)
    fares = ROW_TOTALS.fares()
    served_routes = aggregate_totals(
        facts.repartition(*MARKET_KEY), *MARKET_KEY, "carrier", "days"
    ).filter(ROW_TOTALS.pax_day() >= service_floor)
    agg_exprs = []
    for fare_type, fare in (("base", fares.base), ("total", fares.total)):
        served_routes = served_routes.withColumn(
            f"{fare_type}_excess", fare - F.min(fare).over(market_window)
        )
        agg_exprs += [
            F.min(
                F.when(F.col(f"{fare_type}_excess") <= FARE_TOLERANCE, F.col("carrier"))
            ).alias(f"{fare_type}_carrier"),
            F.min(fare).alias(f"lowest_{fare_type}_fare"),
        ]
    return (
        served_routes.groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("carrier_count"), *agg_exprs)
        .filter("carrier_count >= 2")
        .withColumn("cheapest_changes", F.expr("base_carrier <> total_carrier"))
    )
