"""Tests for every competition operator, using a small network with hand-calculated results."""

from dataclasses import replace

import pytest

from farelens.operators import competition, mergers, rivalry
from farelens.operators.facts import build_facts
from farelens.sources.tables import SCHEMAS
from farelens.storage import materialize
from tests.builders import make_daily_ticket, table, tickets
from tests.compare import assert_same_rows

# All trips are 500 miles. They total 200 passengers and 28,000 in revenue per day, so the distance bucket's
# average fare is 140. Only the ultra-low-cost carrier L charges ancillary fees, at 50 per passenger.
NETWORK = [
    make_daily_ticket("JFK", "BOS", "F", 60, 200, miles=500),
    make_daily_ticket("JFK", "BOS", "G", 20, 90, miles=500),
    make_daily_ticket("LGA", "BOS", "L", 20, 60, miles=500),
    make_daily_ticket("JFK", "DCA", "F", 30, 100, miles=500),
    make_daily_ticket("JFK", "DCA", "L", 10, 70, miles=500),
    make_daily_ticket("BOS", "DCA", "G", 60, 130, miles=500),
]
EXPECTED_ROWS = {
    competition.market_concentration: [
        ("NYC", "BOS", 3, 100.0, 3600.0 + 400 + 400, "F", 0.6),
        ("NYC", "DCA", 2, 40.0, 5625.0 + 625, "F", 0.75),
        ("BOS", "DCA", 1, 60.0, 10000.0, "G", 1.0),
    ],
    competition.carrier_scorecard: [
        ("F", 2, 3, 90.0, 0.45, 15000.0, 1.0, 500.0, 15000 / 45000, 15000 / (90 * 140)),
        ("G", 2, 3, 80.0, 0.4, 9600.0, 1.0, 500.0, 0.24, 120 / 140),
        (
            "L",
            2,
            4,
            30.0,
            0.15,
            3400.0,
            1900 / 3400,
            500.0,
            3400 / 15000,
            3400 / (30 * 140),
        ),
    ],
    competition.hub_premiums: [
        ("JFK", 120.0, "F", 0.75, 15000 / (90 * 140), None, None),
        ("LGA", 20.0, "L", 1.0, 110 / 140, 120 / 140, 110 / 120),
        ("BOS", 60.0, "G", 1.0, 130 / 140, 90 / 140, 130 / 90),
    ],
    competition.carrier_overlap: [
        ("F", "G", 1, 60.0, 60 / 90, 200 / 90),
        ("F", "L", 2, 90.0, 1.0, 15000 / (60 * 110 + 30 * 120)),
        ("G", "F", 1, 20.0, 0.25, 90 / 200),
        ("G", "L", 1, 20.0, 0.25, 90 / 110),
        ("L", "F", 2, 30.0, 1.0, 3400 / (20 * 200 + 10 * 100)),
        ("L", "G", 1, 20.0, 20 / 30, 110 / 90),
    ],
    competition.ulcc_yield_gap: [
        (500.0, 110.0, 16800 / 55000, 60.0, 0.26, 16800 / 55000 / 0.26)
    ],
    competition.metro_airport_split: [
        ("NYC", "JFK", 120.0, 120 / 140, 10 / 120, 18000 / (80 * 160 + 40 * 105)),
        ("NYC", "LGA", 20.0, 20 / 140, 1.0, 110 / 160),
    ],
    competition.top_destinations: [
        ("NYC", "BOS", 1, 100.0, 160.0, 100 / 140, 100 / 140),
        ("NYC", "DCA", 2, 40.0, 105.0, 40 / 140, 1.0),
        ("BOS", "DCA", 1, 60.0, 130.0, 1.0, 1.0),
    ],
    competition.route_opportunities: [
        ("F", "BOS", "DCA", 1, 60.0, 0.26, 1),
        ("L", "BOS", "DCA", 1, 60.0, 0.26, 1),
        ("G", "NYC", "DCA", 1, 40.0, 0.21, 2),
    ],
    competition.cheapest_carrier_after_fees: [
        ("JFK", "BOS", 2, "G", 90.0, "G", 90.0, False),
        ("JFK", "DCA", 2, "L", 70.0, "F", 100.0, True),
    ],
    mergers.merger_screen: [
        ("F", "G", "NYC", "BOS", 100.0, 0.8, 4400.0, 6800.0, "L", 0.2, 100.0),
        ("F", "L", "NYC", "BOS", 100.0, 0.8, 4400.0, 6800.0, "G", 0.2, 140.0),
        ("G", "L", "NYC", "BOS", 100.0, 0.4, 4400.0, 5200.0, "F", 0.6, 100.0),
        ("F", "L", "NYC", "DCA", 40.0, 1.0, 6250.0, 10000.0, None, None, 140.0),
    ],
}


@pytest.fixture(scope="module")
def facts(spark, settings):
    rules_df = table(spark, SCHEMAS["carrier_rules"], [("L", 50.0, None, True)])
    custom_settings = replace(settings, carrier_rules=rules_df, default_ancillary=0)
    return materialize(build_facts(tickets(spark, *NETWORK), custom_settings))


@pytest.mark.parametrize(
    "operator", EXPECTED_ROWS, ids=lambda operator: operator.__name__
)
def test_operator_returns_expected_rows(facts, operator):
    assert_same_rows(operator(facts).collect(), EXPECTED_ROWS[operator])


def test_carrier_overlap_is_unchanged_when_large_blocks_are_split(facts, monkeypatch):
    monkeypatch.setattr(rivalry, "CARRIERS_PER_BLOCK", 2)
    assert_same_rows(
        competition.carrier_overlap(facts).collect(),
        EXPECTED_ROWS[competition.carrier_overlap],
    )


def test_hhi_increase_equal_to_threshold_is_not_flagged(spark, settings):
    tickets_df = tickets(
        spark,
        make_daily_ticket("A", "B", "F", 50),
        make_daily_ticket("A", "B", "G", 49),
        make_daily_ticket("A", "B", "H", 1),
    )
    assert [
        row[:2]
        for row in mergers.merger_screen(build_facts(tickets_df, settings)).collect()
    ] == [("F", "G")]
