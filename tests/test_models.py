import logging
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.keys import METRO_PAIR_KEY
from farelens.models import anomalies, demand, exit_risk, segments, shares
from farelens.operators.facts import build_facts, quarterly_facts
from farelens.plans.inputs import WITH_FACTS, read_quarterly_facts
from farelens.sources.tables import read_default_settings, read_tickets
from farelens.storage import materialize
from tests.builders import index_by_key, make_daily_ticket, tickets
from tests.compare import assert_same_rows, connect_duckdb

LATEST_PERIOD_SQL = "(SELECT max(period) FROM quarterly)"


def run_query(data_dir, query):
    return connect_duckdb(data_dir).execute(f"{WITH_FACTS} {query}")


def test_gravity_model_handles_collinear_features(spark, settings):
    tickets_df = tickets(
        spark,
        make_daily_ticket("A", "B", "ZZ", 10),
        make_daily_ticket("B", "A", "ZZ", 40),
    )
    ratios = [
        row.demand_ratio
        for row in demand.gravity_demand_model(
            build_facts(tickets_df, settings)
        ).collect()
    ]
    assert ratios == pytest.approx([1, 1])


def test_identical_markets_are_assigned_to_same_cluster(spark, settings):
    tickets_df = tickets(
        spark, *(make_daily_ticket("A", dest, "ZZ", 10) for dest in "BCD")
    )
    assert [
        row.segment
        for row in segments.cluster_markets(build_facts(tickets_df, settings)).collect()
    ] == [0, 0, 0]


@pytest.fixture(scope="module")
def quarterly(spark, medium):
    return materialize(read_quarterly_facts(spark, medium))


@pytest.fixture(scope="module")
def tampered(quarterly):
    """Return the quarterly facts with traffic and fares perturbed in the latest period, to detect data leakage."""
    is_holdout = F.col("period") == quarterly.agg(F.max("period")).first()[0]
    factors = {
        "record_count": 2,
        "passengers": 3,
        "pax_day": 3,
        "revenue": 7,
        "revenue_day": 7,
    }
    return quarterly.withColumns(
        {
            name: F.col(name) * F.when(is_holdout, factor).otherwise(1)
            for name, factor in factors.items()
        }
    )


def test_traffic_forecast_beats_baseline_without_data_leakage(
    medium, quarterly, tampered
):
    forecasts_df = materialize(demand.forecast_traffic(quarterly))
    query = f"""
        SELECT origin_metro, dest_metro, sum(if(period = {LATEST_PERIOD_SQL} - 1, p, 0)), sum(if(period = {LATEST_PERIOD_SQL}, p, 0))
        FROM quarterly GROUP BY 1, 2 HAVING min(period) < {LATEST_PERIOD_SQL}"""
    assert_same_rows(
        forecasts_df.drop("forecast_pax_day").collect(),
        run_query(medium, query).fetchall(),
    )
    errors = demand.evaluate_forecasts(forecasts_df)
    assert errors.model_error <= 0.8 * errors.baseline_error
    columns = [*METRO_PAIR_KEY, "forecast_pax_day"]
    assert_same_rows(
        demand.forecast_traffic(tampered).select(columns).collect(),
        forecasts_df.select(columns).collect(),
    )


def test_exit_risk_meets_auc_threshold_without_data_leakage(
    medium, quarterly, tampered
):
    predictions_df = materialize(exit_risk.predict_exits(quarterly))
    query = f"""
        SELECT origin, dest, carrier, max(pax_day) FILTER (period < {LATEST_PERIOD_SQL}), count(*) = 1
        FROM (SELECT period, origin, dest, carrier, sum(p) AS pax_day FROM quarterly
              WHERE period >= {LATEST_PERIOD_SQL} - 1 GROUP BY ALL HAVING sum(heads) * 10 >= max(days))
        GROUP BY 1, 2, 3 HAVING min(period) < {LATEST_PERIOD_SQL}"""
    assert_same_rows(
        predictions_df.drop("exit_risk").collect(), run_query(medium, query).fetchall()
    )
    routes = predictions_df.toPandas()
    score_diffs = np.subtract.outer(
        routes.exit_risk[routes.exited].to_numpy(),
        routes.exit_risk[~routes.exited].to_numpy(),
    )
    auc = (1 + np.sign(score_diffs).mean()) / 2
    assert auc >= 0.78 and routes.exit_risk.between(0, 1).all()
    assert exit_risk.compute_auc(predictions_df).auc == pytest.approx(auc, abs=1e-12)
    risks = index_by_key(exit_risk.predict_exits(tampered), *exit_risk.ROUTE_KEY)
    assert [
        risks[row[:3]].exit_risk for row in routes.itertuples(index=False)
    ] == pytest.approx(list(routes.exit_risk))


def test_share_predictions_have_no_data_leakage(quarterly):
    is_holdout = F.col("period") == quarterly.agg(F.max("period")).first()[0]
    factor = F.when(is_holdout, F.ascii("carrier") % 7 + 1).otherwise(1)
    perturbed_df = quarterly.withColumns(
        {name: F.col(name) * factor for name in ("passengers", "record_count")}
    )
    expected, actual = (
        shares.predict_shares(facts_df, min_pax_day=0).drop("actual_share").collect()
        for facts_df in (quarterly, perturbed_df)
    )
    assert_same_rows(actual, expected)


def test_anomaly_detection_flags_selective_reporting(spark, medium):
    # Simulate misreporting: each of four large carriers omits one category of tickets in one quarter.
    injected_anomalies = {
        (
            "VQ",
            2023,
            2,
            "fare_level",
        ): "try_divide(market_fare, passengers) > 6 * sqrt(miles)",
        ("QZ", 2023, 3, "party_size"): "passengers > 4",
        ("ZJ", 2024, 2, "route_mix"): "miles > 800",
        ("KQ", 2024, 3, "flow_balance"): "origin < dest AND pmod(hash(line_no), 3) > 0",
    }
    tickets_df = read_tickets(spark, medium)
    for (carrier, year, quarter, _), condition in injected_anomalies.items():
        carrier_period_filter = f"carrier = '{carrier}' AND ticket_year = {year} AND ticket_quarter = {quarter}"
        tickets_df = tickets_df.where(
            f"({carrier_period_filter} AND {condition}) IS NOT TRUE"
        )
    scores = anomalies.detect_reporting_anomalies(
        quarterly_facts(tickets_df, read_default_settings(spark, medium))
    ).collect()
    flagged = {
        (row.carrier, row.period_year, row.period_quarter, row.main_signal)
        for row in scores
        if row.flagged
    }
    assert flagged >= set(injected_anomalies)
    assert len(flagged) - len(injected_anomalies) <= 0.03 * len(scores)
