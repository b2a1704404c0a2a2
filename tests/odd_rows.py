"""Synthetic invalid and edge-case tickets to add to the sample tables."""

from __future__ import annotations

from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import Ticket, to_arrow_table, copy_tables

EDGE_CASE_ROUTES = [
    # Null and NaN values.
    Ticket(None, "BBB", "QZ"),
    Ticket("AAA", None, "QZ"),
    Ticket("AAA", "BBB", None, 700),
    Ticket("AAA", "BBB", "QZ", miles=None),
    Ticket("AAA", "BBB", "QZ", miles=nan),
    Ticket("AAA", "BBB", "QZ", None, 50),
    Ticket("AAA", "BBB", "QZ", nan, nan),
    Ticket("AAA", "CCC", "QZ", 400, None),
    Ticket("CCC", "AAA", "QZ", None, None),
    # Zeros, and amounts that sum to zero.
    Ticket("AAA", "DDD", "QZ", 0, 120),
    Ticket("AAA", "EEE", "VQ", 2000, 0, 0),
    Ticket("AAA", "EEE", "VQ", 3, -0.0, -0.0),
    Ticket("EEE", "AAA", "QZ", 25, 1000),
    Ticket("EEE", "AAA", "VQ", -25, -1000),
    *(Ticket("DDD", "AAA", "K1", 500, fare) for fare in (100.10, 200.20, -300.30)),
    Ticket("DDD", "BBB", "VQ", 900, 81000, -30),
    # Fractions that accumulate floating-point rounding error when summed.
    *(Ticket("BBB", "DDD", "VQ", 0.1, 10.01) for _ in range(30)),
    Ticket("BBB", "DDD", "QZ", 3, 700),
    # Codes that are padded, empty, long, non-ASCII, or contain CSV special characters.
    Ticket(" AAA", "BBB ", " 99", 3000, 410000),
    Ticket("", "BBB", "", 2),
    Ticket("A" * 5000, "BBB", "QZ", 2500, 390000),
    Ticket(
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{AIRPLANE DEPARTURE}",
        "Ñ",
        2600,
        370000,
    ),
    Ticket('A,"B"', "A\\B\nC", "#7", 2700, 350000),
    # Same origin and destination, two mileages for one route, ties, and near-duplicate facts within a metro.
    Ticket("FFF", "FFF", "QZ", 4000, 400000, 12.5),
    *(
        Ticket("FFF", "AAA", carrier, 1500, 150000, miles)
        for carrier in ("A1", "A2")
        for miles in (399, 401)
    ),
    *(Ticket("GGG", dest, "QZ", 3000, 450000, 400) for dest in ("MEK", "FXF", "ADO")),
    # An airport served only by an ultra-low-cost carrier, and a carrier with zero seat capacity.
    Ticket("HHH", "AAA", "Z1", 2200, 99000),
    Ticket("FFF", "BBB", "NS", 2300, 230000),
]
EDGE_CASE_SOURCES = {
    1: (2023, 1),
    2: (2023, 2),
    3: (2024, 1),
    4: (None, 1),
    5: (None, 1),
    6: (2023, 5),
    7: (2100, 1),
}


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy the tables and add edge-case tickets from sources that are not listed in ``ticket_sources``.

    Each added source omits a different seventh of ``EDGE_CASE_ROUTES``.
    """
    edge_case_tickets = to_arrow_table(
        ticket._replace(source_id=source_id, ticket_year=year, ticket_quarter=quarter)
        for source_id, (year, quarter) in EDGE_CASE_SOURCES.items()
        for index, ticket in enumerate(EDGE_CASE_ROUTES)
        if (index + source_id) % len(EDGE_CASE_SOURCES)
    )
    tickets = pq.read_table(f"{source_dir}/tickets.parquet").cast(
        edge_case_tickets.schema
    )
    rules = pq.read_table(f"{source_dir}/carrier_rules.parquet")
    zero_seats_rule = pa.Table.from_pylist(
        [{"carrier": "NS", "ancillary": 0.1, "extra_seats": -1.0, "ulcc": False}],
        rules.schema,
    )
    return copy_tables(
        source_dir,
        target_dir,
        tickets=pa.concat_tables(
            [
                edge_case_tickets,
                tickets,
                tickets.slice(100, 50),
                edge_case_tickets.slice(0, 1),
            ]
        ),
        carrier_rules=pa.concat_tables([rules, zero_seats_rule]),
    )
