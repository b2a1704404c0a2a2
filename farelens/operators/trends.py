"""Time-series operators over quarterly facts. ``period`` is a sequential quarter index, so a year is 4 periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    alias_columns,
    exact_sum,
    daily_rate,
    plain_sum,
    safe_ratio,
)
from farelens.functions.calendar import QUARTERS_PER_YEAR, from_quarter_index
from farelens.functions.totals import ROW_TOTALS
from farelens.keys import MARKET_KEY, METRO_PAIR_KEY
from farelens.operators.facts import collect_periods, aggregate_totals, with_daily_rates
from farelens.settings import SERVICE_FLOOR
from farelens.storage import materialize


def year_over_year_markets(quarterly: DataFrame) -> DataFrame:
    """Compare traffic and fare per period and market with the same quarter of the previous year.

    Periods are compared only if both have facts, so missing source data is not mistaken for a discontinued market.
    """
    metrics = {
        "pax_day": ROW_TOTALS.pax_day(),
        "total_fare_pax": ROW_TOTALS.fares().total,
    }
    markets_df = materialize(
        aggregate_totals(quarterly, "period", *MARKET_KEY, "days").select(
            "period", *MARKET_KEY, *alias_columns(metrics)
        )
    )
    prior_year_df = markets_df.selectExpr(
        f"period + {QUARTERS_PER_YEAR} AS period",
        *MARKET_KEY,
        *(f"{name} AS prior_{name}" for name in metrics),
    )
    periods = collect_periods(markets_df)
    is_comparable = F.col("period").isin(
        [period for period in periods if period - QUARTERS_PER_YEAR in periods]
    )
    return (
        markets_df.filter(is_comparable)
        .join(prior_year_df.filter(is_comparable), ["period", *MARKET_KEY], "full")
        .fillna(0.0, ["pax_day", "prior_pax_day"])
        .select(
            *from_quarter_index("period"),
            *MARKET_KEY,
            "pax_day",
            "prior_pax_day",
            F.try_divide("pax_day", "prior_pax_day").alias("pax_ratio"),
            "total_fare_pax",
            "prior_total_fare_pax",
            F.try_divide("total_fare_pax", "prior_total_fare_pax").alias("fare_ratio"),
        )
    )


def compute_trailing_year_shares(
    quarterly: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Compute share and yield per period, origin metro and carrier over a rolling four-quarter window.

    ``sources_df`` comes from ``get_valid_source_periods``. A source with no valid tickets still adds its days to a window.
    """
    window_end_period = F.expr(
        f"explode(sequence(period, period + {QUARTERS_PER_YEAR - 1}))"
    )
    totals_df = materialize(
        aggregate_totals(quarterly, "period", "origin_metro", "carrier")
    )
    window_days_df = (
        sources_df.select("period", "days")
        .distinct()
        .withColumn("period", window_end_period)
        .groupBy("period")
        .agg(F.sum("days").alias("days"))
        .join(totals_df.select("period").distinct(), "period", "left_semi")
    )
    return (
        aggregate_totals(
            totals_df.withColumn("period", window_end_period),
            "period",
            "origin_metro",
            "carrier",
        )
        .withColumn(
            "metro_total",
            exact_sum("passengers", Window.partitionBy("period", "origin_metro")),
        )
        .join(window_days_df, "period")
        .select(
            *from_quarter_index("period"),
            "origin_metro",
            "carrier",
            F.col("days").alias("window_days"),
            ROW_TOTALS.pax_day().alias("pax_day"),
            safe_ratio("passengers", "metro_total").alias("metro_share"),
            ROW_TOTALS.yields().total.alias("total_yield"),
        )
    )


def route_entries_exits(
    quarterly: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Find carriers that serve a market in one quarter but sell no tickets there in the previous (entry) or next (exit).

    Metrics refer to the quarter in which the carrier was active. A quarter with no facts is treated as missing
    source data and produces neither entries nor exits.
    """
    totals_df = aggregate_totals(quarterly, "period", *MARKET_KEY, "carrier", "days")
    routes_df = materialize(
        totals_df.select(
            "period", *MARKET_KEY, "carrier", "days", "passengers", "revenue"
        )
    )
    periods = collect_periods(routes_df)
    period = F.col("period")
    route_window = Window.partitionBy(*MARKET_KEY, "carrier").orderBy("period")
    absence_flags = {
        name: (period + offset).isin(periods)
        & ~F.lead(period, offset).over(route_window).eqNullSafe(period + offset)
        for name, offset in (("absent_before", -1), ("absent_after", 1))
    }
    return (
        routes_df.repartition(*MARKET_KEY)
        .withColumns(
            absence_flags
            | {
                "market_total": exact_sum(
                    "passengers", Window.partitionBy(*MARKET_KEY, "period")
                )
            }
        )
        .filter(ROW_TOTALS.pax_day() >= service_floor)
        .withColumn("change_kind", F.explode(F.lit(["entry", "exit"])))
        .filter("if(change_kind = 'entry', absent_before, absent_after)")
        .withColumn("period", F.expr("if(change_kind = 'entry', period, period + 1)"))
        .select(
            *from_quarter_index("period"),
            *MARKET_KEY,
            "carrier",
            "change_kind",
            ROW_TOTALS.pax_day().alias("pax_day"),
            ROW_TOTALS.fares().base.alias("fare_pax"),
            safe_ratio("passengers", "market_total").alias("market_share"),
        )
    )


def ulcc_entry_effect(
    quarterly: DataFrame, service_floor: float = SERVICE_FLOOR
) -> DataFrame:
    """Measure the change in non-ULCC fares when a ULCC enters a metro pair, using pairs without ULCCs as the control."""
    metro_pairs_df = (
        quarterly.groupBy("period", *METRO_PAIR_KEY, "days")
        .agg(
            *alias_columns(ROW_TOTALS.sums(where="NOT ulcc")),
            F.bool_or("ulcc").alias("has_ulcc"),
            exact_sum("if(ulcc, passengers, NULL)").alias("on_ulccs"),
        )
        .filter("passengers > 0 AND revenue > 0")
        .select(
            "period",
            *METRO_PAIR_KEY,
            "has_ulcc",
            daily_rate("on_ulccs").alias("ulcc_pax_day"),
            ROW_TOTALS.pax_day().alias("pax_day"),
            ROW_TOTALS.fares().base.alias("fare"),
        )
    )
    no_prior_ulcc_df = materialize(
        _with_previous_quarter(
            metro_pairs_df, METRO_PAIR_KEY, "has_ulcc", "pax_day", "fare"
        ).filter("NOT prior_has_ulcc")
    )
    control_df = (
        no_prior_ulcc_df.filter("NOT has_ulcc")
        .groupBy("period")
        .agg(
            F.expr(
                "sum(prior_pax_day * fare) / sum(prior_pax_day * prior_fare) AS control_ratio"
            )
        )
    )
    return (
        no_prior_ulcc_df.filter(
            F.col("has_ulcc") & (F.col("ulcc_pax_day") >= service_floor)
        )
        .join(control_df, "period", "left")
        .select(
            *from_quarter_index("period"),
            *METRO_PAIR_KEY,
            "ulcc_pax_day",
            F.col("prior_fare").alias("fare_before"),
            F.col("fare").alias("fare_after"),
            F.try_divide("fare", "prior_fare").alias("fare_ratio"),
            "control_ratio",
        )
        .withColumn("relative_effect", F.try_divide("fare_ratio", "control_ratio"))
    )


def fare_change_breakdown(quarterly: DataFrame) -> DataFrame:
    """Decompose the change in average fare per period and carrier into a price index and a route-mix index.

    The price index is a Laspeyres index: it reprices the previous quarter's traffic at the current quarter's fares.
    """
    totals_df = aggregate_totals(
        quarterly.repartition("carrier", *MARKET_KEY),
        "period",
        "carrier",
        *MARKET_KEY,
        "days",
    )
    routes_df = with_daily_rates(totals_df.filter("passengers > 0 AND revenue > 0"))
    carriers_df = (
        _with_previous_quarter(
            routes_df, ("carrier", *MARKET_KEY), "pax_day", "revenue_day"
        )
        .groupBy("period", "carrier")
        .agg(
            (plain_sum("revenue") / plain_sum("passengers")).alias("fare_pax"),
            F.count("prior_pax_day").alias("matched_markets"),
            F.expr(
                "sum(prior_pax_day * revenue / passengers) / sum(prior_revenue_day) AS price_index"
            ),
        )
    )
    return (
        _with_previous_quarter(carriers_df, ("carrier",), "fare_pax")
        .filter("prior_fare_pax IS NOT NULL")
        .select(
            *from_quarter_index("period"),
            "carrier",
            "fare_pax",
            "prior_fare_pax",
            F.try_divide("fare_pax", "prior_fare_pax").alias("fare_ratio"),
            "matched_markets",
            "price_index",
        )
        .withColumn("mix_index", F.try_divide("fare_ratio", "price_index"))
    )


def _with_previous_quarter(
    df: DataFrame, keys: Sequence[str], *column_names: str
) -> DataFrame:
    """Add ``prior_<name>`` columns with the previous calendar quarter's values for the same keys, or null if absent."""
    window = Window.partitionBy(*keys).orderBy("period")
    is_consecutive = F.lag("period").over(window) == F.col("period") - 1
    return df.withColumns(
        {
            f"prior_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in column_names
        }
    )
