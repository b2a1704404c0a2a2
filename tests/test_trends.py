"""Tests for the trend operators, using a three-quarter dataset small enough to verify by hand."""

from dataclasses import replace

import pytest

from farelens.operators import rollup, trends
from farelens.operators.facts import get_valid_source_periods, quarterly_facts
from farelens.sources.tables import SCHEMAS
from farelens.storage import materialize
from tests.builders import Ticket, table, tickets
from tests.compare import assert_same_rows

# (destination, carrier, daily passengers, fare) per 92-day quarter, for 500-mile routes from A. L is a ULCC.
ROUTES_BY_QUARTER = {
    (2023, 3): [("B", "F", 10, 100), ("C", "F", 10, 200), ("D", "G", 5, 80)],
    (2023, 4): [("B", "F", 30, 80), ("B", "L", 10, 40), ("C", "F", 10, 250)],
    (2024, 3): [("B", "F", 15, 120)],
}
EXPECTED_ROWS = {
    trends.year_over_year_markets: [
        (2024, 3, "A", "B", 15.0, 10.0, 1.5, 120.0, 100.0, 1.2),
        (2024, 3, "A", "C", 0.0, 10.0, 0.0, None, 200.0, None),
        (2024, 3, "A", "D", 0.0, 5.0, 0.0, None, 80.0, None),
    ],
    trends.route_entries_exits: [
        (2023, 4, "A", "B", "L", "entry", 10.0, 40.0, 0.25),
        (2023, 4, "A", "D", "G", "exit", 5.0, 80.0, 1.0),
    ],
    trends.ulcc_entry_effect: [(2023, 4, "A", "B", 10.0, 100.0, 80.0, 0.8, 1.25, 0.64)],
    trends.fare_change_breakdown: [
        (2023, 4, "F", 122.5, 150.0, 122.5 / 150, 2, 1.1, 122.5 / 150 / 1.1)
    ],
}


@pytest.fixture(scope="module")
def without_fees(spark, settings):
    rules_df = table(spark, SCHEMAS["carrier_rules"], [("L", None, None, True)])
    return replace(settings, carrier_rules=rules_df, default_ancillary=0)


@pytest.fixture(scope="module")
def sold(spark):
    rows = (
        Ticket(
            "A",
            dest,
            carrier,
            92 * pax_day / 10,
            92 * pax_day * fare / 10,
            500,
            source_id,
            *period
        )
        for source_id, (period, routes) in enumerate(ROUTES_BY_QUARTER.items())
        for dest, carrier, pax_day, fare in routes
    )
    return tickets(spark, *rows)


@pytest.fixture(scope="module")
def quarterly(sold, without_fees):
    return materialize(quarterly_facts(sold, without_fees))


@pytest.mark.parametrize(
    "operator", EXPECTED_ROWS, ids=lambda operator: operator.__name__
)
def test_trend_operator_returns_expected_rows(quarterly, operator):
    assert_same_rows(operator(quarterly).collect(), EXPECTED_ROWS[operator])


def test_trailing_year_includes_only_available_quarters(quarterly, sold):
    latest_df = trends.compute_trailing_year_shares(
        quarterly, get_valid_source_periods(sold)
    ).filter("period_year = 2024")
    assert_same_rows(
        latest_df.collect(),
        [
            (2024, 3, "A", "F", 184, 27.5, 55 / 65, 6700 / 27500),
            (2024, 3, "A", "L", 184, 5.0, 10 / 65, 0.08),
        ],
    )


def test_rollup_subtotals_count_distinct_markets(sold, without_fees):
    totals_df = rollup.compute_traffic_rollup(sold, without_fees).filter(
        "origin_metro IS NULL AND carrier IS NULL"
    )
    assert_same_rows(
        totals_df.drop("origin_metro", "carrier").collect(),
        [
            (2023, 6, 3, 92.0 * 75, 92.0 * 8700, 92.0 * 8700, 8700 / 75 / 500),
            (2024, 1, 1, 92.0 * 15, 92.0 * 1800, 92.0 * 1800, 0.24),
            (None, 7, 3, 92.0 * 90, 92.0 * 10500, 92.0 * 10500, 10500 / 90 / 500),
        ],
    )
