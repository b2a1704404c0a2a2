"""Build the market report, which combines all metric families into one row per carrier and route.

Volumes and fares should reflect all traffic, while yields and premiums should not be skewed by a few outlier
tickets. Metrics are therefore computed for two populations, all facts and the facts retained after pruning,
and each column is taken from the appropriate one. Both share one query plan, distinguished by the ``pruned`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.arithmetic import alias_columns
from farelens.functions.totals import ROW_TOTALS, Totals
from farelens.keys import FACT_KEY, METRO_PAIR_KEY
from farelens.operators import distance, endpoints, markets, pruning
from farelens.operators.lookup import LookupTable
from farelens.operators.markets import CARRIER_METRO_TOTALS, METRO_TOTALS
from farelens.partitioning import spread
from farelens.settings import ReportLimits, Settings
from farelens.sources.report_csv import COLUMNS
from farelens.storage import materialize

ROUTE_KEY = (*FACT_KEY, *METRO_PAIR_KEY)
# Maps published column names to internal names where the two differ.
_INTERNAL_COLUMN_NAMES = {
    "destination": "dest",
    "destination_metro": "dest_metro",
    "nonstop_miles": "miles",
    "carrier_origin_metro_share": "carrier_origin_metro_market_share",
}
_REPORT_ROLES = ("origin", "origin_metro", "dest_metro")
_INPUT_COLUMNS = (*ROUTE_KEY, "ulcc", "days", *ROW_TOTALS.names)


def evaluate_report_limits(
    facts: DataFrame, limits: ReportLimits = ReportLimits()
) -> DataFrame:
    """Check each fact against the three report limits and flag it as ``kept`` if it meets all of them."""
    return markets.with_route_totals(materialize(facts)).select(
        *FACT_KEY,
        ROW_TOTALS.pax_day().alias("pax_day"),
        METRO_TOTALS.pax_day().alias("metro_pax_day"),
        CARRIER_METRO_TOTALS.share_of(METRO_TOTALS).alias("carrier_metro_share"),
        *alias_columns(_build_report_predicates(limits)),
    )


def enrich_facts(facts: DataFrame, settings: Settings, *scope: str) -> DataFrame:
    """Compute all metrics for each fact that meets the report limits.

    Totals and benchmarks still include facts below the limits. Each combination of ``scope`` column values is
    analysed independently, so quarterly facts can be enriched in a single call with the scope ``period``.
    """
    reportable, metrics, _ = _prepare_reportable_facts(
        materialize(facts.select(*scope, *_INPUT_COLUMNS)),
        settings,
        endpoints.ENDPOINT_ROLES,
        scope,
    )
    return reportable.withColumns(metrics).select(*scope, *ROUTE_KEY, *metrics)


def blend_populations(facts: DataFrame, settings: Settings, *scope: str) -> DataFrame:
    """Like ``enrich_facts``, but compute yields and premiums only over the facts retained after pruning.

    These columns come last and are null for facts that are pruned or fall below the report limits after pruning.
    """
    populations = _union_populations(facts, settings, scope)
    reportable, metrics, row_count = _prepare_reportable_facts(
        populations, settings, endpoints.ENDPOINT_ROLES, (*scope, "pruned")
    )
    return _merge_population_rows(
        reportable,
        row_count,
        {name: metrics[name] for name in sorted(metrics, key=_is_post_pruning_metric)},
        scope,
    )


def market_report(facts: DataFrame, settings: Settings, *scope: str) -> DataFrame:
    """Return the 52 published columns of ``blend_populations``."""
    internal_names = [_INTERNAL_COLUMN_NAMES.get(name, name) for name in COLUMNS]
    reportable, metrics, row_count = _prepare_reportable_facts(
        _union_populations(facts, settings, scope),
        settings,
        _REPORT_ROLES,
        (*scope, "pruned"),
    )
    blended = _merge_population_rows(
        reportable,
        row_count,
        {name: metrics[name] for name in internal_names if name not in ROUTE_KEY},
        scope,
    )
    return blended.select(*scope, *internal_names).toDF(*scope, *COLUMNS)


def compute_pruning_effect(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compare each metro pair's fact count, traffic, yield and distance bucket before (full) and after (kept) pruning."""
    aggregations, output_columns = {}, {}
    for population, predicate in (("full", "NOT pruned"), ("kept", "pruned")):
        totals = Totals(f"{population}_")
        aggregations |= totals.sums(where=predicate) | {
            f"{population}_facts": F.count_if(F.expr(predicate))
        }
        output_columns |= {
            f"{population}_facts": F.col(f"{population}_facts"),
            f"{population}_pax_day": totals.pax_day(),
            f"{population}_total_yield": totals.yields_at_mean_distance().total,
            f"{population}_bucket": distance.mean_distance_bucket(
                totals, settings.bucket_size
            ),
        }
    metro_pairs = (
        _union_populations(facts, settings, ())
        .groupBy(*METRO_PAIR_KEY, "days")
        .agg(*alias_columns(aggregations))
    )
    return metro_pairs.select(*METRO_PAIR_KEY, *alias_columns(output_columns))


def _union_populations(
    facts: DataFrame, settings: Settings, scope: Sequence[str]
) -> DataFrame:
    """Union all facts (``pruned`` is false) with the facts retained after pruning (``pruned`` is true)."""
    facts = materialize(facts.select(*scope, *_INPUT_COLUMNS))
    retained = materialize(pruning.prune_thin_traffic(facts, settings.pruning, *scope))
    return facts.withColumn("pruned", F.lit(False)).unionByName(
        retained.withColumn("pruned", F.lit(True))
    )


def _prepare_reportable_facts(
    facts: DataFrame, settings: Settings, roles: Sequence[str], scope: Sequence[str]
) -> tuple[DataFrame, dict[str, Column], int]:
    """Filter materialized facts for reporting and return them with group totals, the metric expressions and the row count."""
    with_totals = markets.with_route_totals(
        facts.select(*scope, *_INPUT_COLUMNS), *scope
    )
    metro_bucket = distance.mean_distance_bucket(METRO_TOTALS, settings.bucket_size)
    bucketed = distance.with_distance_bucket(with_totals, settings.bucket_size)
    facts = materialize(bucketed.withColumn("metro_distance_bucket", metro_bucket))

    endpoint_lookup, origin_premium_lookup, metro_bucket_lookup = LookupTable.of_each(
        endpoints.aggregate_by_role(facts, roles, *scope),
        distance.compute_origin_premiums(facts, *scope),
        distance.metro_bucket_totals(facts, *scope),
    )
    reportable = facts.filter(_build_report_predicates(settings.report)["kept"])
    row_count = reportable.count()
    reportable, endpoint_metrics = endpoints.join_endpoint_totals(
        reportable, endpoint_lookup, roles, *scope
    )
    reportable = origin_premium_lookup.attach(
        reportable, [*scope, *distance.ORIGIN_BUCKET_KEY], "left"
    )
    reportable = metro_bucket_lookup.attach(
        reportable, [*scope, "metro_distance_bucket"], "left"
    )
    return (
        reportable,
        _route_metric_columns() | endpoint_metrics | _distance_metric_columns(),
        row_count,
    )


def _merge_population_rows(
    df: DataFrame, row_count: int, metrics: dict[str, Column], scope: Sequence[str]
) -> DataFrame:
    """Merge each fact's two population rows into one, taking each metric from the appropriate population."""
    metric_aggs = (
        F.expr(
            f"max(if(pruned = {_is_post_pruning_metric(name)}, {name}, NULL)) AS {name}"
        )
        for name in metrics
    )
    return (
        spread(df.withColumns(metrics), row_count, *scope, *ROUTE_KEY)
        .groupBy(*scope, *ROUTE_KEY)
        .agg(F.expr("bool_or(NOT pruned) AS reported"), *metric_aggs)
        .filter("reported")
        .drop("reported")
    )


def _build_report_predicates(limits: ReportLimits) -> dict[str, Column]:
    meets_carrier_floor = ROW_TOTALS.pax_day() >= limits.carrier_floor
    meets_metro_floor = METRO_TOTALS.pax_day() >= limits.metro_floor
    meets_metro_share = (
        CARRIER_METRO_TOTALS.share_of(METRO_TOTALS) >= limits.min_metro_share
    ).eqNullSafe(True)
    return {
        "passes_carrier_floor": meets_carrier_floor,
        "passes_metro_floor": meets_metro_floor,
        "passes_metro_share": meets_metro_share,
        "kept": meets_carrier_floor & meets_metro_floor & meets_metro_share,
    }


def _route_metric_columns() -> dict[str, Column]:
    return (
        ROW_TOTALS.daily_traffic("carrier")
        | markets.carrier_fare_columns()
        | markets.market_columns()
        | markets.market_premium_columns()
        | markets.carrier_metro_columns(CARRIER_METRO_TOTALS)
        | markets.metro_columns()
        | markets.metro_premium_columns(CARRIER_METRO_TOTALS)
    )


def _distance_metric_columns() -> dict[str, Column]:
    def passthrough_columns(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    return (
        passthrough_columns("distance_bucket")
        | distance.distance_premium_columns()
        | passthrough_columns("metro_distance_bucket")
        | distance.metro_distance_premium_columns()
        | passthrough_columns(
            *distance.ORIGIN_BUCKET_METRICS, distance.ORIGIN_AVG_PREMIUM_COLUMN
        )
        | distance.yield_mile_columns()
    )


def _is_post_pruning_metric(metric: str) -> bool:
    """Return whether the metric is a yield or premium, except ``carrier_yield``, which is reported even for pruned facts."""
    return (
        metric.endswith(("yield", "premium", "premium_miles"))
        and metric != "carrier_yield"
    )
