"""Cluster metro pairs into market segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import alias_columns, exact_sum, safe_ratio
from farelens.functions.totals import ROW_TOTALS
from farelens.keys import METRO_PAIR_KEY
from farelens.settings import SERVICE_FLOOR
from farelens.storage import materialize

CLUSTER_FEATURES = ("ln(pax_day)", "ln(mean_miles)", "ln(total_fare_pax)", "ulcc_share")
# Features whose standard deviation does not exceed this are dropped, as their variation is only rounding noise.
MIN_SPREAD = 1e-12


def cluster_markets(
    facts: DataFrame,
    num_segments: int = 6,
    seed: int = 0,
    service_floor: float = SERVICE_FLOOR,
) -> DataFrame:
    """Cluster regularly served metro pairs with k-means on standardised traffic, distance, fare and ULCC share."""
    metro_pairs = materialize(
        facts.groupBy(*METRO_PAIR_KEY, "days")
        .agg(
            *alias_columns(ROW_TOTALS.sums()),
            exact_sum("if(ulcc, passengers, NULL)").alias("on_ulccs"),
        )
        .filter(
            (ROW_TOTALS.pax_day() >= service_floor)
            & F.expr("pax_miles > 0 AND total_revenue > 0")
        )
        .select(
            *METRO_PAIR_KEY,
            ROW_TOTALS.pax_day().alias("pax_day"),
            ROW_TOTALS.mean_miles().alias("mean_miles"),
            ROW_TOTALS.fares().total.alias("total_fare_pax"),
            safe_ratio("on_ulccs", "passengers").alias("ulcc_share"),
        )
    )
    feature_stats = metro_pairs.selectExpr(
        *(f"array(avg({x}), coalesce(stddev_pop({x}), 0))" for x in CLUSTER_FEATURES)
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
        if stddev > MIN_SPREAD
    ]
    if not scaled_features:
        return metro_pairs.withColumn("segment", F.lit(0))
    features_df = metro_pairs.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=5e-3, maxIter=200, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
