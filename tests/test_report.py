import csv
import logging
import re
from pathlib import Path

import pytest

from farelens import cli, partitioning
from farelens.keys import PERIOD_KEY
from farelens.operators import distance, markets, report
from farelens.operators.facts import build_facts, infer_source_periods, union_sources
from farelens.plans import report as jobs
from farelens.sources import report_csv
from farelens.sources.settings_json import SettingsError
from farelens.sources.tables import read_default_settings, read_tickets
from tests.builders import EXAMPLE_SETTINGS, HEADER, make_daily_ticket, table, tickets
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_max_partition_rows,
    recorded_plans,
)

# Synthetic data for a 90-day quarter, small enough to verify by hand.
QUARTER = f"""{HEADER}
2023,1,JFK,ORD,AA,540,108000,740
2023,1,JFK,ORD,AA,360,72000,740
2023,1,JFK,ORD,NK,405,32400,740
2023,1,JFK,ORD,ZZ,9,900,740
2023,1,JFK,ORD,--,90,9000,740
2023,1,LGA,MDW,WN,387,58050,725
2023,1,LGA,MDW,ZZ,99,9900,725
2023,1,JFK,LAX,AA,450,180000,2475
2023,1,ORD,JFK,AA,882,167580,740
2023,1,BOS,BTV,B6,45,4500,181
"""
# Expected JFK-ORD metrics for AA, NK (an ultra-low-cost carrier) and ZZ (pruned).
EXPECTED_METRICS = {
    "Carrier pax/day": (100, 45, 1),
    "Market pax/day": (146, 146, 146),
    "Carrier market share": (0.684932, 0.308219, 0.006849),
    "Carrier metro share": (0.5, 0.225, 0.06),
    "Carrier fare/pax": (200, 80, 100),
    "Carrier total fare/pax": (214, 150, 107),
    "Market total fare/pax": (193.541096, 193.541096, 193.541096),
    "Metro total fare/pax": (180.925, 180.925, 180.925),
    "Carrier market total fare premium": (1.102309, 0.772647, None),
    "Carrier market total flight premium": (1.064298, 0.839254, None),
    "Carrier metro total fare premium": (1.173894, 0.822823, None),
    "Carrier total yield": (0.289189, 0.202703, None),
    "Market total yield": (0.262349, 0.262349, None),
    "Metro total yield": (0.246350, 0.246350, None),
    "Carrier Origin total yield premium": (1.006948, 0.958740, None),
    "Carrier Origin exc. ULCC total yield premium": (1, 0, None),
    "Carrier Origin metro exc. ULCC total yield premium": (1.008132, 0, None),
    "Yield miles (1000)": (81.458052, 25.693545, 0.407290),
    "Distance bucket": (700, 700, 700),
    "Distance bucket total yield": (0.256062, 0.256062, None),
    "Distance total yield premium": (1.129370, 0.791614, None),
    "Carrier origin distance total flight yield premium": (1.099068, 0.866672, None),
    "Carrier origin average yield premium": (1.037072, 0.866672, None),
}


def read_output_rows(output_dir):
    rows = []
    for part_file in sorted(output_dir.glob("part-*.csv")):
        with part_file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def make_keys_only_report(spark, rows):
    """Build a report with the five string key columns populated and all metrics null."""
    keys_df = table(
        spark, ", ".join(f"{name} string" for name in report_csv.SORT_ORDER), rows
    )
    null_metrics = (
        f"double(NULL) AS {name}"
        for name in report_csv.COLUMNS
        if name not in report_csv.SORT_ORDER
    )
    return keys_df.selectExpr("*", *null_metrics)


@pytest.fixture
def quarter(tmp_path):
    path = tmp_path / "2023 Q1 (1).csv"
    path.write_text(QUARTER)
    return str(path)


def test_cli_writes_expected_report(spark, quarter, tmp_path, caplog):
    output = tmp_path / "report.csv"
    with caplog.at_level(logging.WARNING):
        assert (
            cli.main(
                ["report", str(output), quarter, "--settings", str(EXAMPLE_SETTINGS)]
            )
            == 0
        )
    assert "3 of 4 routes have uneven passenger flows (75.00%)" in caplog.text

    rows = read_output_rows(output)
    assert (
        list(rows[0])
        == Path(__file__).with_name("report_headers.txt").read_text().splitlines()
    )
    assert [
        f"{row['Origin']}-{row['Destination']} {row['Carrier']}" for row in rows
    ] == [
        "ORD-JFK AA",
        "JFK-ORD AA",
        "JFK-ORD NK",
        "LGA-MDW WN",
        "JFK-ORD ZZ",
        "LGA-MDW ZZ",
        "JFK-LAX AA",
    ]
    for header, expected in EXPECTED_METRICS.items():
        cells = (row[header] for row in rows if row["Destination"] == "ORD")
        assert [float(cell) if cell else None for cell in cells] == pytest.approx(
            expected, abs=1e-6
        ), header


def test_invalid_arguments_raise_without_writing_report(
    spark, settings, quarter, tmp_path
):
    output = tmp_path / "report.csv"
    header_only = tmp_path / "empty.csv"
    header_only.write_text(HEADER)
    with pytest.raises(ValueError, match="must end in .csv"):
        jobs.report_from_files(spark, str(tmp_path / "report.txt"), [quarter], settings)
    with pytest.raises(ValueError, match="At least one input"):
        jobs.report_from_files(spark, str(output), [], settings)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        jobs.report_from_files(
            spark, str(output), [quarter, str(tmp_path / "absent.csv")], settings
        )
    with pytest.raises(SettingsError, match="ULCCs"):
        jobs.report_from_files(spark, str(output), [quarter], "{}")
    with pytest.raises(ValueError, match="readable ticket"):
        jobs.report_from_files(spark, str(output), [str(header_only)], settings)
    assert not output.exists()


def test_write_report_overwrites_only_previous_reports(spark, quarter, tmp_path):
    output = tmp_path / "report.csv"
    for carrier in ("OLD", "NEW"):
        report_csv.write_report_csv(
            make_keys_only_report(spark, [("A", "B", carrier, "A", "B")]), str(output)
        )
    assert [row["Carrier"] for row in read_output_rows(output)] == ["NEW"]

    (output / "_notes.txt").write_text("keep me")
    spark.range(3).write.csv(str(tmp_path / "other.csv"), header=True)
    for path in (str(output), quarter, str(tmp_path / "other.csv")):
        with pytest.raises(ValueError, match="other than an earlier report"):
            report_csv.write_report_csv(make_keys_only_report(spark, []), path)
    assert (output / "_notes.txt").exists()


def test_duplicating_all_sources_does_not_change_report(spark, small):
    tickets_df = read_tickets(spark, small)
    settings = read_default_settings(spark, small)
    report_df = report.market_report(
        build_facts(union_sources(tickets_df, tickets_df).repartition(5), settings),
        settings,
    )
    assert_matches_sql(report_df, small, jobs.MARKET_REPORT_SQL)


def test_quarterly_report_matches_report_on_filtered_sources(spark, small):
    tickets_df = read_tickets(spark, small)
    settings = read_default_settings(spark, small)
    period_filter = "period_year = 2024 AND period_quarter = 1"
    period_df = tickets_df.join(
        infer_source_periods(tickets_df).filter(period_filter), "source_id", "left_semi"
    )
    expected = report.market_report(
        build_facts(period_df, settings), settings
    ).collect()
    assert expected
    assert_same_rows(
        jobs.quarterly_market_report(spark, small)
        .filter(period_filter)
        .drop(*PERIOD_KEY)
        .collect(),
        expected,
    )


def test_partition_count_scales_with_facts_without_changing_reports(
    spark, small, monkeypatch
):
    expected = jobs.quarterly_market_report(spark, small).collect()
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 200)
    with recorded_plans(spark) as plans:
        reports_df = jobs.quarterly_market_report(spark, small).checkpoint()
    assert_same_rows(reports_df.collect(), expected)
    assert get_max_partition_rows(reports_df) <= 400 < len(expected)
    metro_pair_shuffles = re.findall(
        r"Exchange hashpartitioning\([^)]*origin_metro#\d+, dest_metro.*",
        "".join(plans),
    )
    assert len(metro_pair_shuffles) == 4 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in metro_pair_shuffles
    )


def test_only_metro_benchmark_deduplicates_facts_with_equal_values(spark, settings):
    rows = (
        make_daily_ticket("JFK", "ORD", "AA", 10),
        make_daily_ticket("JFK", "MDW", "AA", 10),
        make_daily_ticket("ATL", "DFW", "AA", 10, fare=300),
    )
    facts_df = build_facts(tickets(spark, *rows), settings)
    assert distance.bucket_yields(
        facts_df
    ).first().distance_bucket_total_yield == pytest.approx(0.244144, abs=1e-6)
    assert distance.metro_bucket_yields(facts_df).first()[2] == pytest.approx(
        0.289189, abs=1e-6
    )
    assert distance.yield_miles(facts_df).count() == 3


def test_bucket_and_metro_adjusted_yields_differ_for_mixed_cabins_and_distances(
    spark, settings
):
    rows = make_daily_ticket(
        "JFK", "ORD", "AA", 10, fare=86, miles=100
    ), make_daily_ticket("LGA", "MDW", "NK", 9, fare=30, miles=190)
    facts_df = build_facts(tickets(spark, *rows), settings)
    assert distance.bucket_yields(
        facts_df
    ).first().distance_bucket_adj_yield == pytest.approx(0.753968, abs=1e-6)
    assert markets.metro_metrics(facts_df).first().metro_adj_yield == pytest.approx(
        0.740057, abs=1e-6
    )
    assert distance.bucket_yields(facts_df, size=125).count() == 2


@pytest.mark.parametrize(
    "job",
    [
        "market_report",
        "metro_distance_premiums",
        "distance_premiums",
        "endpoint_all_roles",
    ],
)
def test_no_shuffle_joins_on_bucket_or_endpoint_keys(spark, small, job):
    with recorded_plans(spark) as plans:
        cli.jobs()[job](spark, small).collect()
    assert not re.findall(
        r"(?:SortMerge|ShuffledHash)Join \[[^]]*(?:bucket|origin|dest)", "".join(plans)
    )
