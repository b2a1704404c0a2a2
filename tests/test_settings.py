import json
from functools import reduce

import pyarrow.parquet as pq
import pytest

from farelens import FlowLimits, PruningLimits, ReportLimits
from farelens.operators.competition import carrier_scorecard
from farelens.operators.facts import build_airport_metro_lookup, build_facts
from farelens.plans import profiles as jobs
from farelens.sources.settings_json import (
    SettingsError,
    parse_profiles,
    settings_from_json,
    settings_from_profile,
)
from farelens.sources.tables import SCHEMAS, read_table, read_tickets
from tests.builders import EXAMPLE_SETTINGS, Ticket, to_arrow_table, index_by_key, table
from tests.by_hand import reference_prune
from tests.compare import assert_same_rows

EXAMPLE_DOCUMENT = EXAMPLE_SETTINGS.read_text()
MISSING = object()


def example_with_override(path, value):
    """Return the example settings JSON with the key at ``path`` set to ``value``, or removed if it is ``MISSING``."""
    document = json.loads(EXAMPLE_DOCUMENT)
    *parents, key = path.split(" > ")
    section = reduce(dict.get, parents, document)
    if value is MISSING:
        del section[key]
    else:
        section[key] = value
    return json.dumps(document)


def parse_documents(spark, documents):
    settings_df = table(
        spark,
        SCHEMAS["settings_files"],
        ((str(index), text) for index, text in enumerate(documents)),
    )
    return sorted(
        parse_profiles(settings_df).collect(), key=lambda row: int(row.profile)
    )


def test_example_settings_match_default_limits(settings):
    assert (settings.pruning, settings.report, settings.flows) == (
        PruningLimits(),
        ReportLimits(),
        FlowLimits(),
    )
    assert (
        settings.invalid_carriers,
        settings.bucket_size,
        settings.default_ancillary,
    ) == (("--", "99"), 200, 7)


def test_document_is_unreadable_unless_single_json_object(spark):
    documents = [
        None,
        "",
        "null",
        "7",
        f"[{EXAMPLE_DOCUMENT}]",
        EXAMPLE_DOCUMENT[:-9],
        f"{EXAMPLE_DOCUMENT} x",
        EXAMPLE_DOCUMENT.replace('"', "'"),
    ]
    assert {
        (row.status, row.bucket_size) for row in parse_documents(spark, documents)
    } == {("unreadable", None)}


def test_invalid_document_reports_offending_key(spark):
    invalid_overrides = [
        ("Ancillary revenue per passenger", {"AA": 1}),
        ("Ancillary revenue per passenger", {"Default": 1, "AA": "1"}),
        ("Distance bucket size", "200"),
        ("Distance bucket size", 0),
        ("Distance bucket size", True),
        ("Extra seats", {"Default": None}),
        ("Extra seats", [0]),
        ("Filters at beginning > Do not filter if", MISSING),
        ("Filters at beginning > Invalid carriers", ["--", 99]),
        ("Filters at beginning > Market share", None),
        ("Filters at end", []),
        ("Filters at end > Metro pax/day", {"a": 1}),
        ("Metro areas", {"NYC": "JFK"}),
        ("Metro areas", {"NYC": None}),
        ("Passenger flow validation > Percent different", MISSING),
        ("ULCCs", [None]),
        ("ULCCs", "NK"),
    ]
    rows = parse_documents(
        spark, [example_with_override(*override) for override in invalid_overrides]
    )
    assert [(row.status, row.offending_keys, row.carrier_floor) for row in rows] == [
        ("invalid", [path], None) for path, _ in invalid_overrides
    ]


def test_only_metro_share_and_flow_limits_accept_percentages(spark):
    share_docs = [
        example_with_override("Filters at end > Metro market share", value)
        for value in (0.5, 1, 5)
    ]
    flow_docs = [
        example_with_override("Passenger flow validation > Percent different", value)
        for value in (0.5, 1, -5)
    ]
    rows = parse_documents(
        spark,
        [
            *share_docs,
            *flow_docs,
            example_with_override("Filters at beginning > Market share", 5),
        ],
    )
    assert [row.report_metro_share for row in rows[:3]] == [0.5, 0.01, 0.05]
    assert [row.flow_fraction for row in rows[3:6]] == [0.5, 0.01, -0.05]
    assert rows[6].min_market_share == 5


def test_missing_limits_use_defaults_and_unknown_keys_are_ignored(spark):
    minimal_filters = {
        "Do not filter if": {},
        "Invalid carriers": [],
        "market share": "ignored",
    }
    settings = settings_from_json(
        spark, example_with_override("Filters at beginning", minimal_filters)
    )
    assert (settings.pruning, settings.invalid_carriers) == (
        PruningLimits(0, 0, 0, 0, 0, 10000),
        (),
    )


def test_metro_precedence_follows_document_order(spark):
    duplicate_metros = '{"Z": ["OLD"], "A": ["X", "X"], "Z": ["X", "Y"]}'
    settings = settings_from_json(
        spark,
        example_with_override("Metro areas", "here").replace(
            '"here"', duplicate_metros
        ),
    )
    assert_same_rows(
        build_airport_metro_lookup(settings.metro_areas).collect(),
        [("X", "A", 2), ("Y", "Z", 1)],
    )


def test_missing_profile_raises_settings_error(spark, small):
    with pytest.raises(SettingsError, match="no settings named 'absent'"):
        settings_from_profile(read_table(spark, small, "settings_files"), "absent")


@pytest.fixture(scope="module")
def documents(spark, small):
    """Return the valid sample settings documents, parsed with ``json`` and keyed by profile."""
    statuses = index_by_key(jobs.load_settings(spark, small), "profile")
    rows = pq.read_table(f"{small}/settings_files.parquet").to_pylist()
    return {
        row["profile"]: json.loads(row["settings_json"])
        for row in rows
        if statuses[row["profile"]].status == "ok"
    }


def test_lookup_tables_match_settings_documents(spark, small, documents):
    carriers = set(pq.read_table(f"{small}/tickets.parquet")["carrier"].to_pylist()) - {
        None
    }
    expected_rules, expected_metros = [], []
    for profile, document in documents.items():
        amount_maps = (
            document["Ancillary revenue per passenger"],
            document["Extra seats"],
        )
        carrier_lists = (
            document["ULCCs"],
            document["Filters at beginning"]["Invalid carriers"],
        )
        for code in carriers:
            values = [
                amounts.get(code, amounts["Default"]) * 1.0 for amounts in amount_maps
            ]
            flags = [code not in amounts for amounts in amount_maps] + [
                code in codes for codes in carrier_lists
            ]
            expected_rules.append((profile, code, *values, *flags))
        for airport in set().union(*document["Metro areas"].values()):
            matching_metros = [
                metro
                for metro, airports in document["Metro areas"].items()
                if airport in airports
            ]
            expected_metros.append(
                (profile, airport, matching_metros[-1], len(matching_metros))
            )
    assert_same_rows(
        jobs.settings_carrier_lookup(spark, small).collect(), expected_rules
    )
    assert_same_rows(
        jobs.settings_airport_metros(spark, small).collect(), expected_metros
    )


@pytest.fixture(scope="module")
def scenarios(spark, odd):
    return jobs.settings_scenarios(spark, odd).collect(), index_by_key(
        jobs.pruning_scenarios(spark, odd), "profile"
    )


@pytest.mark.parametrize("name", ["bare", "moderate", "strict"])
def test_scenario_matches_single_profile_run(spark, odd, scenarios, name):
    settings = settings_from_profile(read_table(spark, odd, "settings_files"), name)
    facts_df = build_facts(read_tickets(spark, odd), settings)
    revenue_rows, pruning_by_profile = scenarios

    columns = ["carrier", "pax_day", "total_revenue_day", "yield_index"]
    profile_rows = [row for row in revenue_rows if row.profile == name]
    expected = (
        carrier_scorecard(facts_df, settings.bucket_size).select(columns).collect()
    )
    assert_same_rows(
        ([row[column] for column in columns] for row in profile_rows), expected
    )
    assert sum(row.revenue_share for row in profile_rows) == pytest.approx(1)

    all_facts = facts_df.collect()
    for row in profile_rows:
        carrier_facts = [fact for fact in all_facts if fact.carrier == row.carrier]
        adj_pax_miles = sum(
            (fact.adj_pax_day or 0) * fact.miles for fact in carrier_facts
        )
        assert row.adj_yield == (
            pytest.approx(row.total_revenue_day / adj_pax_miles)
            if adj_pax_miles
            else None
        )

    pruned_facts = reference_prune(all_facts, settings.pruning)
    retained_facts = [fact for fact in all_facts if fact not in pruned_facts]
    assert tuple(pruning_by_profile[name])[1:] == pytest.approx(
        (
            len(all_facts),
            sum(fact.pax_day for fact in all_facts),
            len(retained_facts),
            sum(fact.pax_day for fact in retained_facts),
            len({(fact.origin, fact.dest) for fact in retained_facts}),
            len({(fact.origin_metro, fact.dest_metro) for fact in retained_facts}),
            max(iteration for _, iteration in pruned_facts.values()),
        )
    )


def test_coverage_matches_settings_documents(spark, small, documents):
    tickets_pdf = (
        pq.read_table(f"{small}/tickets.parquet")
        .to_pandas()
        .dropna(subset=["origin", "dest", "carrier", "miles"])
    )
    expected = []
    for profile, document in documents.items():
        valid_pdf = tickets_pdf[
            ~tickets_pdf.carrier.isin(
                document["Filters at beginning"]["Invalid carriers"]
            )
        ]
        pax_by_carrier = valid_pdf.groupby("carrier").passengers.sum()
        pax_by_airport = (
            valid_pdf.melt("passengers", ["origin", "dest"])
            .groupby("value")
            .passengers.sum()
        )
        carrier_sections = ("Ancillary revenue per passenger", "Extra seats", "ULCCs")
        sections = {
            section: (set(document[section]) - {"Default"}, pax_by_carrier)
            for section in carrier_sections
        }
        sections["Metro areas"] = (
            set().union(*document["Metro areas"].values()),
            pax_by_airport,
        )
        for section, (listed_codes, traffic) in sections.items():
            unlisted_traffic = traffic[~traffic.index.isin(listed_codes)]
            counts = (
                len(listed_codes),
                len(listed_codes - set(traffic.index)),
                len(unlisted_traffic),
            )
            expected.append(
                (
                    profile,
                    section,
                    *counts,
                    float(1 - unlisted_traffic.sum() / traffic.sum()),
                    unlisted_traffic.idxmax(),
                )
            )
    assert_same_rows(jobs.settings_coverage(spark, small).collect(), expected)


def test_settings_fallback_prefers_local_file_over_bundled_example(
    spark, tmp_path, monkeypatch, caplog
):
    pq.write_table(
        to_arrow_table([Ticket("JFK", "BOS", "AA")]), tmp_path / "tickets.parquet"
    )
    monkeypatch.chdir(tmp_path)
    coverage = index_by_key(jobs.settings_coverage(spark, str(tmp_path)), "section")
    assert tuple(coverage["Metro areas"]) == (
        "bundled example",
        "Metro areas",
        5,
        4,
        1,
        0.5,
        "BOS",
    )
    assert "using the bundled example" in caplog.text
    assert (
        "any code under 'ULCCs'" in caplog.text and "'Metro areas'" not in caplog.text
    )

    (tmp_path / "settings.json").write_text(EXAMPLE_DOCUMENT)
    assert (
        jobs.settings_coverage(spark, str(tmp_path)).first().profile == "settings.json"
    )
