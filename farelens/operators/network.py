"""Graph analytics on the route network, with airports as nodes and markets as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum, plain_sum
from farelens.functions.totals import ROW_TOTALS, max_by_passengers
from farelens.keys import MARKET_KEY
from farelens.operators.facts import aggregate_totals, aggregate_traffic
from farelens.operators.fixed_point import LINKS_PER_TASK, solve_fixed_point
from farelens.operators.lookup import LookupTable
from farelens.settings import SERVICE_FLOOR
from farelens.storage import materialize

FITTINGS_PER_CHECKPOINT = 5
# Each hub market can fan out to as many candidates as the hub has legs, so keep the markets per task low.
MARKETS_PER_TASK = 200


def airport_centrality(sums: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's in-degree, out-degree and PageRank, weighting edges by daily passengers.

    A dangling node (an airport with no departures) distributes its score uniformly. This adds the same amount
    to every node, so it is sufficient to drop those contributions and normalize the scores to sum to 1.
    """
    markets = _get_active_markets(sums)
    airports = materialize(
        _unpivot_endpoints(markets)
        .groupBy("airport")
        .agg(
            F.count_if("departing").alias("out_links"),
            F.expr("count_if(NOT departing) AS in_links"),
            plain_sum("if(departing, pax_day, NULL)").alias("departures"),
        )
    )
    edges = markets.join(airports, F.col("origin") == F.col("airport")).select(
        F.col("origin").alias("source"),
        F.col("dest").alias("target"),
        (F.try_divide("pax_day", "departures") * damping).alias("weight"),
    )
    scores = solve_fixed_point(
        airports.selectExpr("airport AS node", "1D AS base"), edges
    )
    return airports.join(scores.withColumnRenamed("node", "airport"), "airport").select(
        "airport",
        "out_links",
        "in_links",
        (F.col("value") / scores.agg(F.sum("value")).scalar()).alias("centrality"),
    )


def balance_airport_flows(sums: DataFrame, fittings: int = 10) -> DataFrame:
    """Adjust each market's traffic to balanced airport totals using iterative proportional fitting.

    An airport's target is the mean of its departures and arrivals. Each iteration scales the origins to their
    targets, then the destinations. Only per-airport scaling factors are updated; market rows are never rewritten.
    """
    if fittings < 1:
        raise ValueError("At least one fitting is needed")
    markets = _get_active_markets(sums)
    targets = (
        _unpivot_endpoints(markets)
        .groupBy("airport")
        .agg(F.sum("pax_day") / 2, F.ceil(F.count("*") / LINKS_PER_TASK))
    )
    targets = LookupTable.of(targets.toDF("airport", "target", "salts"))
    for end in MARKET_KEY:
        markets = targets.part(
            lambda df: df.toDF(end, f"{end}_target", f"{end}_salts")
        ).attach(markets, [end])
        markets = markets.withColumn(
            f"{end}_salt", F.pmod(F.xxhash64(*MARKET_KEY), f"{end}_salts")
        )
    markets = materialize(markets)
    needs_salting = not targets.values.filter("salts > 1").isEmpty()

    dest_factors = (
        markets.select("dest", "dest_salt")
        .distinct()
        .withColumn("dest_factor", F.lit(1.0))
    )
    for iteration in range(1, fittings + 1):
        origin_factors = _compute_scaling_factors(
            markets, "origin", dest_factors, "dest", needs_salting
        )
        if (fittings - iteration) % FITTINGS_PER_CHECKPOINT == 0:
            origin_factors = materialize(origin_factors)
        dest_factors = _compute_scaling_factors(
            markets, "dest", origin_factors, "origin", needs_salting
        )
    return (
        markets.join(origin_factors, ["origin", "origin_salt"])
        .join(dest_factors, ["dest", "dest_salt"])
        .withColumn("adjustment", F.expr("origin_factor * dest_factor"))
        .selectExpr(
            *MARKET_KEY,
            "pax_day",
            "pax_day * adjustment AS balanced_pax_day",
            "adjustment",
        )
    )


def find_cheapest_routings(
    facts: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Find the lowest fare and the fewest legs from each carrier's busiest origin to every reachable airport.

    A single Bellman-Ford search covers all carriers and extends only the paths improved in the previous iteration.
    """
    legs = _legs(facts, service_floor, "carrier")
    hubs = materialize(
        legs.groupBy("carrier", "origin")
        .agg(exact_sum("passengers").alias("passengers"))
        .groupBy("carrier")
        .agg(max_by_passengers("origin")["origin"].alias("hub"))
    )
    direct_legs = legs.join(
        hubs.withColumnRenamed("hub", "origin"), ["carrier", "origin"]
    )
    frontier = direct_legs.selectExpr(
        "carrier", "dest AS airport", "fare AS lowest_fare", "1 AS fewest_legs"
    )
    best_paths = frontier.union(hubs.selectExpr("carrier", "hub", "0D", "0"))
    while not frontier.isEmpty():
        candidate_paths = frontier.withColumnRenamed("airport", "origin").join(
            legs, ["carrier", "origin"]
        )
        merged = materialize(
            best_paths.withColumn("is_new", F.lit(False))
            .union(
                candidate_paths.selectExpr(
                    "carrier", "dest", "lowest_fare + fare", "fewest_legs + 1", "true"
                )
            )
            .groupBy("carrier", "airport")
            .agg(
                F.min("lowest_fare").alias("lowest_fare"),
                F.min("fewest_legs").alias("fewest_legs"),
                F.expr("min(if(is_new, NULL, lowest_fare)) AS earlier_fare"),
            )
        )
        best_paths = merged.drop("earlier_fare")
        frontier = merged.filter(
            "earlier_fare IS NULL OR lowest_fare < earlier_fare"
        ).drop("earlier_fare")
    return (
        best_paths.join(hubs, "carrier")
        .join(
            direct_legs.selectExpr("carrier", "dest AS airport", "fare AS direct_fare"),
            ["carrier", "airport"],
            "left",
        )
        .select(
            "carrier", "hub", "airport", "lowest_fare", "fewest_legs", "direct_fare"
        )
    )


def split_ticket_savings(
    facts: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Compare each market's fare with the cheapest two-leg itinerary through a third airport.

    Joining every arrival at a hub to every departure would be quadratic in the hub's degree. Instead, each
    market generates candidates from the endpoint with fewer legs and then joins to find the other leg.
    """
    legs = _legs(facts, service_floor).select(*MARKET_KEY, "fare")
    first_legs = legs.toDF("origin", "via_airport", "first_fare")
    second_legs = legs.toDF("via_airport", "dest", "second_fare")
    degrees = LookupTable.of(
        legs.selectExpr("stack(2, origin, true, dest, false) AS (airport, departing)")
        .groupBy("airport")
        .agg(
            F.count_if("departing").alias("origin_legs"),
            F.expr("count_if(NOT departing) AS dest_legs"),
        )
    )
    markets = legs.select(*MARKET_KEY)
    for end in MARKET_KEY:
        markets = degrees.part(
            lambda df: df.selectExpr(f"airport AS {end}", f"{end}_legs")
        ).attach(markets, [end])
    # Fix the partition count, since Spark would size partitions by the small input rather than the join fan-out.
    markets = markets.repartition(
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *MARKET_KEY
    )
    legs_lookup = LookupTable.of(legs)
    origin_candidates = legs_lookup.part(
        lambda df: df.toDF(*first_legs.columns)
    ).attach(
        markets.filter("origin_legs <= dest_legs"),
        ["origin"],
        rows_per_task=MARKETS_PER_TASK,
    )
    dest_candidates = legs_lookup.part(lambda df: df.toDF(*second_legs.columns)).attach(
        markets.filter("origin_legs > dest_legs"),
        ["dest"],
        rows_per_task=MARKETS_PER_TASK,
    )
    best_splits = (
        origin_candidates.join(second_legs, ["via_airport", "dest"])
        .unionByName(dest_candidates.join(first_legs, ["origin", "via_airport"]))
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("via_count"),
            F.expr(
                "min(struct(first_fare + second_fare AS split_fare, via_airport)) AS best"
            ),
        )
    )
    return legs.join(best_splits, list(MARKET_KEY), "left").selectExpr(
        *MARKET_KEY,
        "fare AS direct_fare",
        "coalesce(via_count, 0) AS via_count",
        "best.via_airport",
        "best.split_fare",
        "try_divide(best.split_fare, fare) AS fare_ratio",
    )


def _get_active_markets(sums: DataFrame) -> DataFrame:
    markets = aggregate_traffic(sums, *MARKET_KEY).filter(
        "origin <> dest AND passengers > 0"
    )
    return materialize(markets.select(*MARKET_KEY, "pax_day"))


def _unpivot_endpoints(markets: DataFrame) -> DataFrame:
    return markets.selectExpr(
        "stack(2, origin, true, dest, false) AS (airport, departing)", "pax_day"
    )


def _legs(facts: DataFrame, service_floor: float, *keys: str) -> DataFrame:
    """Return bookable markets: those with distinct endpoints, a positive fare and traffic meeting ``service_floor``."""
    markets = aggregate_totals(facts, *keys, *MARKET_KEY, "days").filter(
        "origin <> dest AND total_revenue > 0"
    )
    served_markets = markets.filter(ROW_TOTALS.pax_day() >= service_floor)
    return materialize(
        served_markets.select(
            *keys, *MARKET_KEY, "passengers", ROW_TOTALS.fares().total.alias("fare")
        )
    )


def _compute_scaling_factors(
    markets: DataFrame,
    end: str,
    opposite_factors: DataFrame,
    opposite_end: str,
    salted: bool,
) -> DataFrame:
    """Compute the factors that scale one market endpoint to its targets, given the opposite endpoint's factors.

    A hub's factor is replicated once per salt value to distribute the skewed join across several tasks.
    """
    return (
        markets.join(
            opposite_factors.hint("shuffle_hash"),
            [opposite_end, f"{opposite_end}_salt"] if salted else opposite_end,
        )
        .groupBy(end, f"{end}_salts")
        .agg(
            F.expr(
                f"max({end}_target) / sum(pax_day * {opposite_end}_factor) AS {end}_factor"
            )
        )
        .selectExpr(
            end, f"{end}_factor", f"explode(sequence(0, {end}_salts - 1)) AS {end}_salt"
        )
    )
