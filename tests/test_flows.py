from farelens import FlowLimits
from farelens.operators import flows
from tests.builders import Ticket, index_by_key, make_daily_ticket, tickets
from tests.compare import assert_same_rows


def both_ways(airport, outbound_pax, inbound_pax, **kwargs):
    legs = [
        make_daily_ticket("A", airport, "AA", outbound_pax, **kwargs),
        make_daily_ticket(airport, "A", "AA", inbound_pax, **kwargs),
    ]
    return [leg for leg in legs if leg.passengers]


def test_route_is_flagged_only_when_both_thresholds_are_exceeded(spark):
    expected = {
        (200, 190.2): True,
        (190.2, 200): False,
        (6, 0): True,
        (0, 6): True,
        (4, 1): False,
        (1000, 990): False,
        (5, 0): False,
        (210, 200): False,
        (190, 200): False,
    }
    rows = [leg for flow in expected for leg in both_ways(f"B{flow}", *flow)]
    pairs = index_by_key(flows.flow_pairs(tickets(spark, *rows)), "airport_y")
    assert {flow: pairs[f"B{flow}"].flagged for flow in expected} == expected


def test_summary_applies_custom_limits_and_keeps_sources_without_routes(spark):
    tickets_df = tickets(
        spark,
        *both_ways("B", 4, 1),
        *both_ways("C", 4, 3),
        Ticket("A", "B", "99", source_id=2),
    )
    summary_df = flows.flow_summary(tickets_df, FlowLimits(quantity=0.5, fraction=0.5))
    assert_same_rows(
        summary_df.collect(), [(1, 2023, 1, 2, 1, 50.0), (2, 2023, 1, 0, 0, None)]
    )


def test_flagged_percent_rounds_half_to_even(spark):
    balanced_legs = [leg for i in range(31) for leg in both_ways(f"B{i}", 1, 1)]
    assert (
        flows.flow_summary(tickets(spark, *balanced_legs, *both_ways("C", 9, 0)))
        .first()
        .flagged_percent
        == 3.12
    )


def test_persistent_imbalance_requires_same_direction_in_every_source(spark):
    first_source = (
        both_ways("SAME", 20, 0)
        + both_ways("TURNS", 20, 1)
        + both_ways("HEALS", 20, 1)
        + both_ways("ONCE", 9, 0)
    )
    second_source = (
        both_ways("SAME", 30, 1)
        + both_ways("TURNS", 1, 20)
        + both_ways("HEALS", 20, 20)
    )
    tickets_df = tickets(
        spark,
        *first_source,
        *(ticket._replace(source_id=2) for ticket in second_source),
    )
    imbalances = index_by_key(
        flows.flow_imbalances(flows.flow_pairs(tickets_df)), "airport_y"
    )
    assert [airport for airport, row in imbalances.items() if row.persistent] == [
        "SAME"
    ]
    assert tuple(imbalances["SAME"])[2:] == (2, 2, 2, 1, 29.0, True)
