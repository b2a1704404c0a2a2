"""Build small tables for tests. All test tickets are synthetic, even where they use real codes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.sources.settings_json import EXAMPLE_SETTINGS_PATH
from farelens.sources.tables import SCHEMAS

EXAMPLE_SETTINGS = Path(str(EXAMPLE_SETTINGS_PATH))
HEADER = "YEAR,QUARTER,ORIGIN,DEST,TICKET_CARRIER,PASSENGERS,MARKET_FARE,NONSTOP_MILES"
TICKET_SCHEMA = pa.schema(
    [
        ("source_id", pa.int64()),
        ("line_no", pa.int64()),
        ("ticket_year", pa.int32()),
        ("ticket_quarter", pa.int32()),
    ]
    + [(name, pa.string()) for name in ("origin", "dest", "carrier")]
    + [(name, pa.float64()) for name in ("passengers", "market_fare", "miles")]
)


class Ticket(NamedTuple):
    """A test ticket. Defaults to a 90-day source, where 9 sampled passengers scale to one passenger per day."""

    origin: str | None
    dest: str | None
    carrier: str | None
    passengers: float | None = 9
    market_fare: float | None = 900
    miles: float | None = 740
    source_id: int = 1
    ticket_year: int | None = 2023
    ticket_quarter: int | None = 1
    line_no: int | None = None


def make_daily_ticket(
    origin: str, dest: str, carrier: str, pax_day: float, fare: float = 100, **overrides
) -> Ticket:
    """Build a ticket that represents ``pax_day`` passengers per day, each paying ``fare``."""
    passengers = round(9 * pax_day, 2)
    return Ticket(
        origin, dest, carrier, passengers, round(passengers * fare, 2), **overrides
    )


def to_arrow_table(rows: Iterable[Ticket]) -> pa.Table:
    """Convert tickets to an Arrow table, filling in missing line numbers in input order."""
    numbered_rows = (
        row._replace(line_no=row.line_no or 1_000_000 + index)
        for index, row in enumerate(rows)
    )
    return pa.Table.from_pylist([row._asdict() for row in numbered_rows], TICKET_SCHEMA)


def tickets(spark: SparkSession, *rows: Ticket) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def copy_tables(source_dir: str, target_dir: Path, **overrides: pa.Table) -> str:
    """Copy a directory of tables, replacing those given in ``overrides``."""
    for name in SCHEMAS:
        arrow_table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{source_dir}/{name}.parquet")
        )
        pq.write_table(arrow_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def index_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect ``df`` into a dict of rows indexed by ``keys``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
