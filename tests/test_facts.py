import pytest

from farelens import cli
from farelens.keys import FACT_KEY, PERIOD_KEY
from farelens.operators import facts, markets
from farelens.operators.distance import with_distance_bucket
from farelens.plans import facts as jobs
from farelens.plans.inputs import read_facts
from farelens.sources.tables import SCHEMAS
from tests.builders import (
    Ticket,
    to_arrow_table,
    index_by_key,
    table,
    tickets,
    copy_tables,
)
from tests.compare import assert_same_rows, get_physical_plan


def test_source_day_count_is_inferred_from_first_line(spark):
    expected_days = {
        (2023, 1): 90,
        (2024, 1): 91,
        (2100, 1): 91,
        (None, 1): 90,
        (2023, 2): 91,
        (2023, 5): 92,
        (2023, None): 92,
    }
    rows = []
    for source_id, (year, quarter) in enumerate(expected_days):
        rows.append(
            Ticket("A", "B", "AA", source_id=source_id, ticket_quarter=3, line_no=9)
        )
        rows.append(
            Ticket(
                "A",
                "B",
                "--",
                source_id=source_id,
                ticket_year=year,
                ticket_quarter=quarter,
                line_no=2,
            )
        )
    periods = index_by_key(
        facts.infer_source_periods(tickets(spark, *rows)), *PERIOD_KEY
    )
    assert {period: row.days for period, row in periods.items()} == expected_days


def test_day_count_includes_sources_without_valid_tickets(spark, settings):
    tickets_df = tickets(
        spark,
        Ticket("JFK", "BOS", "NK", 81, 1800),
        Ticket("JFK", "BOS", "99", source_id=2),
    )
    fact_rows = (
        facts.build_facts(tickets_df, settings).select(*jobs.FACT_COLUMNS).collect()
    )
    assert_same_rows(
        fact_rows,
        [("JFK", "BOS", "NK", 740.0, "NYC", "BOS", 4.5, 4.0, 100.0, 100 + 70 * 4.5)],
    )


def test_market_fare_is_total_for_all_passengers_in_record(spark, settings):
    fares_df = markets.carrier_fares(
        facts.build_facts(tickets(spark, Ticket("A", "B", "AA", 3, 300, 0)), settings)
    )
    assert tuple(fares_df.drop(*FACT_KEY).first()) == (100, 114, 114, None, None, None)


def test_two_decimal_amounts_sum_exactly(spark):
    fares = [100.10, 200.20, -300.30] * 30
    sums_df = facts.with_daily_rates(
        facts.compute_route_sums(
            tickets(spark, *(Ticket("A", "B", "AA", 0.1, f) for f in fares))
        )
    )
    assert tuple(sums_df.select("pax_day", "revenue_day").first()) == (1.0, 0.0)


def test_metro_lookup_keeps_last_listing_per_airport(spark):
    metro_areas_df = table(
        spark,
        SCHEMAS["metro_areas"],
        [(2, "A", ["X", "X", None]), (1, "B", ["X", "Y"]), (3, "C", None)],
    )
    assert_same_rows(
        facts.build_airport_metro_lookup(metro_areas_df).collect(),
        [("X", "A", 2), ("Y", "B", 1)],
    )


def test_distance_bucket_is_labeled_by_midpoint(spark):
    midpoints = {-1.0: -100, 0.0: 100, 199.0: 100, 200.0: 300, 399.9: 300}
    assert (
        dict(
            with_distance_bucket(table(spark, "miles double", zip(midpoints))).collect()
        )
        == midpoints
    )


def test_union_treats_colliding_source_ids_as_distinct_sources(spark):
    tickets_df = tickets(spark, Ticket("A", "B", "AA"))
    sums = facts.with_daily_rates(
        facts.compute_route_sums(facts.union_sources(tickets_df, tickets_df))
    ).first()
    assert (sums.record_count, sums.days, sums.pax_day) == (2, 180, 1.0)


def test_large_offsetting_amounts_sum_to_exactly_zero(spark, settings):
    fares = {
        "AA": 673265518.58,
        "BB": -673265518,
        "CC": -0.58,
        "DD": 19999999999999.99,
        "EE": -2e13,
        "FF": 0.01,
    }
    tickets_df = tickets(
        spark, *(Ticket("A", "B", carrier, 1, fare) for carrier, fare in fares.items())
    )
    premiums_df = markets.market_premiums(facts.build_facts(tickets_df, settings))
    assert [row.carrier_market_fare_premium for row in premiums_df.collect()] == [
        None
    ] * 6


@pytest.mark.parametrize(
    ("store", "job"),
    [
        (jobs.build_facts, "market_report"),
        (jobs.quarterly_facts, "fare_change_breakdown"),
    ],
)
def test_job_reads_latest_stored_facts_without_tickets_table(
    spark, small, tmp_path, store, job
):
    store_path = str(tmp_path / "store")
    store(
        spark,
        copy_tables(
            small, tmp_path, tickets=to_arrow_table([Ticket("A", "B", "AA", 900)])
        ),
        store_path,
    )
    store(spark, small, store_path)
    assert_same_rows(
        cli.jobs()[job](spark, store_path).collect(),
        cli.jobs()[job](spark, small).collect(),
    )


def test_backfill_overwrites_only_periods_in_its_input(spark, small, tmp_path_factory):
    def backfill(*rows):
        data_dir = copy_tables(
            small, tmp_path_factory.mktemp("delivery"), tickets=to_arrow_table(rows)
        )
        return dict(
            jobs.quarterly_facts(spark, data_dir, output_path)
            .select("period_quarter", "dest")
            .collect()
        )

    output_path = str(tmp_path_factory.mktemp("store") / "quarterly")
    assert backfill(
        Ticket("A", "B", "AA"), Ticket("A", "C", "AA", source_id=2, ticket_quarter=2)
    ) == {1: "B", 2: "C"}
    assert backfill(Ticket("A", "D", "AA", ticket_quarter=2)) == {1: "B", 2: "D"}
    assert backfill(Ticket("A", "B", "99")) == {2: "D"}


@pytest.mark.parametrize("unneeded", ["line_no", "ticket_year", "listing_no"])
def test_ratio_only_plan_prunes_period_and_metro_columns(spark, small, unneeded):
    assert unneeded not in get_physical_plan(
        markets.market_premiums(read_facts(spark, small))
    )
