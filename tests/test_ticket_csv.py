import csv
import gzip
import random
import re

import pyarrow.parquet as pq
import pytest

from farelens.plans import files as jobs
from farelens.sources.tables import SCHEMAS, read_tickets
from farelens.sources.text_files import list_files
from farelens.sources.ticket_csv import load_ticket_files, parse_lines
from tests.builders import HEADER, table
from tests.by_hand import reference_parse_csv
from tests.compare import assert_same_rows, recorded_plans

VALID_LINE = "2023,1,AAA,BBB,QZ,2.00,214.50,740"
# Synthetic CSV files with deliberately malformed content, keyed by file ID.
LINES_BY_FILE = {
    1: [
        "",
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r",
        f"{VALID_LINE}\r\r",
        "\r",
        '2023,1," A,A","B""B",NA,NA,N/A,NULL',
        '2023,1,"",,07,NaN,"-3",""',
        "2022,4,AAA",
        ",",
        HEADER,
        f"{VALID_LINE},",
        '2023,1,"AAA,BBB,QZ,1,1,1',
        "2023.0,1,AAA,BBB,QZ,1,1,1",
        "2147483648,1,AAA,BBB,QZ,1,1,1",
        *(
            f"2023,1,AAA,BBB,QZ,1,{fare},1"
            for fare in ("1e3", " 5", "+5", "5.", ".5", "nan", '"1,204.50"', "٣")
        ),
    ],
    2: [
        '"NOTE","NONSTOP_MILES",MARKET_FARE,PASSENGERS,TICKET_CARRIER,DEST,ORIGIN,QUARTER,YEAR,YEAR,',
        '"' + 'a, ""b"" ñ' * 20_000 + '",740,1,2,99,B,A,2,2024,junk,',
    ],
    3: [HEADER],
    4: [HEADER.lower().replace("dest", "DEST"), VALID_LINE],
    5: ["", "\r"],
}


@pytest.fixture(scope="module", autouse=True)
def long_fields():
    original_limit = csv.field_size_limit(2**30)
    yield
    csv.field_size_limit(original_limit)


def number_lines(files):
    return [
        (file_id, 10 * index - 5, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]


def assert_matches_reference_parser(spark, lines):
    parsed = parse_lines(table(spark, SCHEMAS["csv_lines"], reversed(lines)))
    records, bad_lines = reference_parse_csv(lines)
    assert records and bad_lines
    assert_same_rows(parsed.records().collect(), records)
    assert_same_rows(
        parsed.quarantine().select("file_id", "line_no").collect(), bad_lines
    )


def test_malformed_files_match_reference_parser(spark):
    assert_matches_reference_parser(spark, number_lines(LINES_BY_FILE))


def test_random_quoting_matches_reference_parser(spark):
    rng = random.Random(3)
    fuzzed_lines = [
        "2023,1," + "".join(rng.choices('"",,1a ', k=rng.randrange(14)))
        for _ in range(3000)
    ]
    assert_matches_reference_parser(spark, number_lines({1: [HEADER, *fuzzed_lines]}))


def test_sample_files_match_reference_parser(spark, medium):
    lines = [
        tuple(line.values())
        for line in pq.read_table(f"{medium}/csv_lines.parquet").to_pylist()
    ]
    records, bad_lines = reference_parse_csv(lines)
    assert_same_rows(jobs.scan_tickets(spark, medium).collect(), records)
    assert_same_rows(
        jobs.quarantined_lines(spark, medium).select("file_id", "line_no").collect(),
        bad_lines,
    )
    assert (
        jobs.union_sources(spark, medium).count()
        == len(records) + read_tickets(spark, medium).count()
    )
    totals_df = jobs.check_ticket_files(spark, medium).selectExpr(
        "sum(ticket_count)", "sum(bad_line_count)"
    )
    assert tuple(totals_df.first()) == (len(records), len(bad_lines))


def test_each_file_is_validated_independently(spark):
    checks_df = parse_lines(
        table(spark, SCHEMAS["csv_lines"], number_lines(LINES_BY_FILE))
    ).file_checks()
    assert_same_rows(
        checks_df.collect(),
        [
            (1, "mixed_periods", None, 5, 13, 2023, 1, 2),
            (2, "ok", None, 1, 0, 2024, 2, 0),
            (3, "empty", None, 0, 0, None, None, 0),
            (4, "missing_columns", HEADER.replace("DEST,", ""), 0, 0, None, None, 0),
            (5, "missing_columns", HEADER, 0, 0, None, None, 0),
        ],
    )


def test_load_persists_records_quarantined_lines_and_rejected_files(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing [new] 100%"
    landing_dir.mkdir()
    (landing_dir / "a ñ#1.csv").write_text(f"{HEADER}\n{VALID_LINE}\nsee remark\n")
    (landing_dir / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n\r\n{VALID_LINE}".encode("utf-8-sig"))
    )
    (landing_dir / "c.csv").write_text(
        f"{HEADER.removesuffix(',NONSTOP_MILES')}\n{VALID_LINE}\n"
    )
    files = list_files(spark, [str(tmp_path / "*" / "*"), str(tmp_path / "*" / "*.gz")])

    loaded = load_ticket_files(spark, files, str(tmp_path / "loaded"))
    record = (2023, 1, "AAA", "BBB", "QZ", 2.0, 214.5, 740.0)
    assert_same_rows(
        loaded.records().collect(), [(1, 2, *record), (2, 3, *record), (4, 3, *record)]
    )
    assert_same_rows(
        loaded.quarantine().drop("file_path").collect(),
        [(1, 3, "YEAR is not a valid number", "see remark")],
    )
    assert_same_rows(
        loaded.rejected_files().select("file_id", "missing_columns").collect(),
        [(3, "NONSTOP_MILES")],
    )
    assert "c.csv: it lacks NONSTOP_MILES" in caplog.text


def load(spark, tmp_path, files, *inputs):
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    paths = [str(tmp_path / name) for name in inputs]
    return load_ticket_files(spark, list_files(spark, paths), str(tmp_path / "loaded"))


def test_line_numbers_are_preserved_across_splits_and_part_files(spark, tmp_path):
    line_numbers = [line_no for line_no in range(2002, 3000) if line_no % 7]
    lines = (
        [""] * 2000
        + [HEADER]
        + [
            f"2023,1,A,B,QZ,1,1,{line_no}" * (line_no % 7 > 0)
            for line_no in range(2002, 3000)
        ]
    )
    files = {
        "q/part-00000": [],
        "q/part-00001": lines[:2400],
        "q/part-00002": lines[2400:],
        "q/_SUCCESS": [],
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    try:
        loaded = load(spark, tmp_path, files | {"whole.csv": lines}, "q", "whole.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (file_id, line_no, float(line_no))
        for file_id in (1, 2)
        for line_no in line_numbers
    ]
    assert_same_rows(
        loaded.records().select("file_id", "line_no", "miles").collect(), expected
    )
    assert loaded.quarantine().isEmpty()


@pytest.mark.parametrize(
    ("names", "file_ids"),
    [(("q1.csv", "q2.csv"), (1, 2)), (("part-00000", "part-00001"), (1, 1))],
)
def test_each_file_in_directory_is_parsed_with_its_own_header(
    spark, tmp_path, names, file_ids
):
    swapped_column_lines = [
        HEADER.replace("ORIGIN,DEST", "DEST,ORIGIN"),
        "2023,2,BBB,AAA,QZ,1,1,1",
    ]
    loaded = load(
        spark,
        tmp_path,
        {
            f"in/{names[0]}": [HEADER, VALID_LINE],
            f"in/{names[1]}": swapped_column_lines,
        },
        "in",
    )
    actual = loaded.records().select("file_id", "ticket_quarter", "origin").collect()
    assert_same_rows(actual, [(file_ids[0], 1, "AAA"), (file_ids[1], 2, "AAA")])
    assert loaded.quarantine().isEmpty()


def test_rejects_directory_mixing_part_files_and_standalone_files(spark, tmp_path):
    with pytest.raises(ValueError, match="mixes the parts"):
        load(spark, tmp_path, {"in/part-00000": [HEADER], "in/q2.csv": [HEADER]}, "in")


def test_valid_lines_are_not_sorted_or_stored_as_raw_text(spark, tmp_path):
    with recorded_plans(spark) as plans:
        load(spark, tmp_path, {"q.csv": [HEADER, VALID_LINE, "junk"]}, "q.csv")
    raw_text_df = (
        spark.read.parquet(str(tmp_path / "loaded")).select("line_text").dropna()
    )
    assert {text for (text,) in raw_text_df.collect()} == {HEADER, "junk"}
    (header_scan_plan,) = (plan for plan in plans if "FileScan text" in plan)
    plan_nodes = re.findall(
        r"Sort|Exchange|HashAggregate", header_scan_plan.partition("FileScan text")[0]
    )
    assert plan_nodes[-1] == "HashAggregate"
