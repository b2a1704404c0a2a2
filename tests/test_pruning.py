import random

import pytest

from farelens import PruningLimits
from farelens.keys import FACT_KEY
from farelens.operators import pruning
from farelens.operators.facts import build_facts
from farelens.settings import STRICT_PRUNING
from farelens.storage import materialize
from tests.builders import Ticket, index_by_key, make_daily_ticket, tickets
from tests.by_hand import reference_prune


@pytest.fixture
def survivors(spark, settings):
    def prune(*rows, limits=PruningLimits()):
        retained_df = pruning.prune_thin_traffic(
            build_facts(tickets(spark, *rows), settings), limits
        )
        return sorted((fact.origin, fact.carrier) for fact in retained_df.collect())

    return prune


def test_removal_cascades_to_other_routes_of_same_carrier(survivors):
    rows = (
        make_daily_ticket("JFK", "ORD", "AA", 1000),
        make_daily_ticket("JFK", "ORD", "ZZ", 9),
        make_daily_ticket("LGA", "MDW", "ZZ", 2),
    )
    assert survivors(*rows) == [("JFK", "AA")]


def test_exemption_threshold_is_exclusive(survivors):
    rows = (
        make_daily_ticket("ATL", "DEN", "DL", 4000),
        make_daily_ticket("ATL", "DEN", "YY", 31),
        make_daily_ticket("ATL", "DEN", "ZZ", 30),
    )
    assert survivors(*rows) == [("ATL", "DL"), ("ATL", "YY")]


def test_metro_floor_is_applied_after_market_floor(survivors):
    limits = PruningLimits(market_floor=10, metro_floor=20, exempt_above=0)
    assert (
        survivors(
            make_daily_ticket("JFK", "ORD", "AA", 15),
            make_daily_ticket("LGA", "MDW", "WN", 8),
            limits=limits,
        )
        == []
    )


def test_fact_exactly_at_every_threshold_is_retained(survivors):
    rows = Ticket("A", "B", "AA", 46, ticket_quarter=3), Ticket(
        "A", "B", "BB", 414, ticket_quarter=3
    )
    assert survivors(*rows, limits=PruningLimits(5, 50, 50, 0.1, 0.1, 1000)) == [
        ("A", "AA"),
        ("A", "BB"),
    ]


@pytest.fixture(scope="module")
def random_facts(spark, settings):
    rng = random.Random(7)
    rows = [
        Ticket(
            f"{pair_id}/{rng.randrange(4)}",
            "B",
            rng.choice("ABCDEFG"),
            round(rng.lognormvariate(3.8, 1.1)) - 5,
        )
        for pair_id in range(300)
        for _ in range(22)
    ]
    facts_df = build_facts(tickets(spark, *rows), settings)
    return materialize(
        facts_df.drop("origin_metro").selectExpr(
            "*", "split(origin, '/')[0] AS origin_metro"
        )
    )


@pytest.mark.parametrize(
    ("limits", "sweeps"),
    [
        (PruningLimits(1, 1, 1, 0.08, 0.10, 15), 2),
        (STRICT_PRUNING, 3),
        (PruningLimits(-5, 0, 0, 0, 0.05, 10000), 1),
    ],
)
def test_audit_matches_reference_implementation(random_facts, limits, sweeps):
    expected = reference_prune(random_facts.collect(), limits)
    assert max(round_number for _, round_number in expected.values()) >= sweeps
    audit_rows = index_by_key(pruning.audit_pruning(random_facts, limits), *FACT_KEY)
    assert len(audit_rows) == random_facts.count()
    outcomes = {
        key: (row.outcome, row.removed_in_round) for key, row in audit_rows.items()
    }
    removed = {
        key: outcome
        for key, outcome in outcomes.items()
        if outcome not in (("kept", None), ("exempt", None))
    }
    assert removed == {
        tuple(fact[key] for key in FACT_KEY): outcome
        for fact, outcome in expected.items()
    }


def test_pruning_is_idempotent(random_facts):
    pruned_df = pruning.prune_thin_traffic(random_facts, STRICT_PRUNING)
    assert (
        0
        < pruned_df.count()
        == pruning.prune_thin_traffic(pruned_df, STRICT_PRUNING).count()
        < random_facts.count()
    )
