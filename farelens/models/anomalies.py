"""Detect quarters in which a carrier's tickets may not have been sampled at random.

Carriers draw the sample themselves. Omitting expensive tickets, large parties, some routes or one direction would
shift a signal away from the carrier's own history in a quarter when its competitors' signals are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import exact_sum
from farelens.functions.calendar import from_quarter_index
from farelens.keys import METRO_PAIR_KEY
from farelens.storage import materialize

SIGNALS = ("fare_level", "party_size", "route_mix", "flow_balance")
# Quarter-to-quarter drift expected in a signal for ordinary business reasons, regardless of carrier size.
BASELINE_DRIFT = 0.02
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826


def detect_reporting_anomalies(
    quarterly: DataFrame, threshold: float = 5.0, min_records: int = 100
) -> DataFrame:
    """Return a robust z-score for each signal, the largest absolute score, and a flag, per period and carrier.

    Each signal is centered first on the carrier's median over all periods, then on the median of all carriers
    in that period. The residual is divided by the noise expected for the sample size. A score is null if the
    signal cannot be measured. Only samples with at least ``min_records`` records can be flagged.
    """
    carrier_window = Window.partitionBy("carrier")
    period_window = Window.partitionBy("period")
    has_min_records = F.col("record_count") >= min_records
    period_medians = {
        name: F.zeroifnull(
            F.median(F.when(has_min_records, F.col(name))).over(period_window)
        )
        for name in SIGNALS
    }
    residuals = materialize(
        _compute_signals(quarterly)
        .withColumns(
            {
                name: F.col(name) - F.median(name).over(carrier_window)
                for name in SIGNALS
            }
        )
        .withColumns({name: F.col(name) - period_medians[name] for name in SIGNALS})
    )
    mad_aggs = [
        F.expr(f"approx_percentile(abs({name}) * sqrt(record_count), 0.5) AS {name}")
        for name in SIGNALS
    ]
    score_exprs = [
        f"{name} / hypot({MAD_TO_SIGMA}D * noise.{name} / sqrt(record_count), {BASELINE_DRIFT}D) AS {name}_score"
        for name in SIGNALS
    ]
    top_signal = F.greatest(
        *(
            F.expr(f"struct(abs({name}_score) AS score, '{name}' AS signal)")
            for name in SIGNALS
        )
    )
    return (
        residuals.withColumn("noise", residuals.agg(F.struct(*mad_aggs)).scalar())
        .select(
            *from_quarter_index("period"),
            "carrier",
            "record_count",
            *map(F.expr, score_exprs),
        )
        .withColumn("anomaly_score", F.zeroifnull(top_signal["score"]))
        .withColumn(
            "main_signal", F.when(F.col("anomaly_score") > 0, top_signal["signal"])
        )
        .withColumn("flagged", has_min_records & (F.col("anomaly_score") > threshold))
    )


def _compute_signals(quarterly: DataFrame) -> DataFrame:
    """Compute four signals per period and carrier, each invariant to sample size.

    * ``fare_level``: mean log ratio of the carrier's fare to its competitors' fare in the same metro pairs.
    * ``party_size``: log of its passengers per record.
    * ``route_mix``: total variation distance between its route mix and its route mix over all periods.
    * ``flow_balance``: share of its records that have no counterpart in the opposite direction.
    """
    route_totals = materialize(
        quarterly.groupBy("period", *METRO_PAIR_KEY, "carrier").agg(
            F.sum("record_count").alias("records"),
            exact_sum("passengers").alias("passengers"),
            exact_sum("total_revenue").alias("total_revenue"),
        )
    )
    sample_sizes = (
        route_totals.groupBy("period", "carrier")
        .agg(F.sum("records").alias("record_count"))
        .withColumn(
            "all_records", F.sum("record_count").over(Window.partitionBy("carrier"))
        )
    )
    undirected_key = ("metro_x", "metro_y")
    pair_window = Window.partitionBy(*undirected_key, "period", "origin_metro")
    route_window = Window.partitionBy(*undirected_key, "carrier", "origin_metro")
    undirected_window = Window.partitionBy(*undirected_key, "period", "carrier")
    competitor_fare = F.try_divide(
        *(
            exact_sum(name, pair_window) - F.col(name)
            for name in ("total_revenue", "passengers")
        )
    )
    net_outbound = F.expr(
        "sum(records * (int(origin_metro < dest_metro) - int(origin_metro > dest_metro)))"
    )
    return (
        route_totals.join(sample_sizes, ["period", "carrier"])
        .withColumns(
            {
                "metro_x": F.least(*METRO_PAIR_KEY),
                "metro_y": F.greatest(*METRO_PAIR_KEY),
            }
        )
        .repartition(*undirected_key)
        .withColumns(
            {
                "fare_gap": F.ln(F.try_divide("total_revenue", "passengers"))
                - F.ln(competitor_fare),
                "usual_share": F.sum("records").over(route_window)
                / F.col("all_records"),
                "unmatched": F.abs(net_outbound.over(undirected_window))
                / F.sum("records").over(undirected_window),
            }
        )
        .groupBy("period", "carrier", "record_count")
        .agg(
            F.expr(
                "sum(records * fare_gap) / sum(if(fare_gap IS NULL, NULL, records)) AS fare_level"
            ),
            F.expr("ln(sum(passengers) / sum(records)) AS party_size"),
            F.expr("1 - sum(least(records / record_count, usual_share)) AS route_mix"),
            F.expr("sum(records * unmatched) / sum(records) AS flow_balance"),
        )
    )
