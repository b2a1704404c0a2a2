"""Calendar quarter helpers: day counts and a sequential index for quarter arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS_PER_YEAR = 4
QUARTER_LENGTHS = range(90, 93)


def days_in_quarter(year: str, quarter: str) -> Column:
    """Return the days in a quarter, treating every fourth year as a leap year. Unknown quarters default to 92."""
    is_q1 = F.col(quarter) == 1
    return (
        F.when(is_q1 & (F.col(year) % 4 == 0), 91)
        .when(is_q1, 90)
        .when(F.col(quarter) == 2, 91)
        .otherwise(92)
    )


def is_valid_quarter(year: str, quarter: str) -> Column:
    """Check that the year is not null and the quarter is between 1 and 4."""
    return F.col(year).isNotNull() & F.col(quarter).between(1, 4)


def to_quarter_index(year: str, quarter: str) -> Column:
    """Return the number of quarters since the start of year 0."""
    return F.expr(f"4L * {year} + {quarter} - 1")


def from_quarter_index(quarter_index: str, prefix: str = "period") -> list[Column]:
    """Invert ``to_quarter_index``, returning ``<prefix>_year`` and ``<prefix>_quarter`` columns."""
    return [
        F.expr(f"int(floor({quarter_index} / 4)) AS {prefix}_year"),
        F.expr(f"int(pmod({quarter_index}, 4) + 1) AS {prefix}_quarter"),
    ]
