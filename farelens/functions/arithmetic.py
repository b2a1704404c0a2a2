"""Arithmetic helpers that keep threshold comparisons and ties free of floating-point error.

Ticket amounts have two decimal places. Scaled to cents they are integers, which doubles sum exactly
in any order. A single division of two integers is correctly rounded, so a rate or share that falls
exactly on a threshold compares equal to it. Higher-precision amounts are rounded to eight decimal places.
This holds for amounts and sums up to 2e13; larger values are rounded to a double's 16 significant digits.

Amounts are passed as column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# The input is a 10% sample of all tickets.
SAMPLE_FACTOR = 10


def to_cents_sql(amount: str) -> str:
    """Return SQL that scales an amount to cents. The value is integral for amounts with up to two decimal places."""
    rounded_cents = f"rint(({amount}) * 1e2)"
    return f"if({rounded_cents} / 1e2 = ({amount}), {rounded_cents}, rint(({amount}) * 1e8) / 1e6)"


def plain_sum(amount: str, over: WindowSpec | None = None) -> Column:
    """Sum over a group or window, ignoring nulls. Returns 0 if there are no non-null values."""
    if over is None:
        return F.expr(f"coalesce(sum({amount}), 0D)")
    return F.zeroifnull(F.expr(f"sum({amount})").over(over))


def exact_sum(amount: str, over: WindowSpec | None = None) -> Column:
    """Like ``plain_sum``, but exact for amounts with up to two decimal places."""
    if over is None:
        return F.expr(f"coalesce(sum({to_cents_sql(amount)}), 0D) / 100D")
    return plain_sum(to_cents_sql(amount), over) / 100.0


def exact_add(left: str, right: str) -> Column:
    """Add two amounts, returning exactly 0 when they cancel out."""
    return F.expr(f"({to_cents_sql(left)} + {to_cents_sql(right)}) / 100D")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two amounts so the result is safe for threshold comparisons. Returns null if ``denominator`` is 0."""
    return F.expr(f"try_divide({to_cents_sql(numerator)}, {to_cents_sql(denominator)})")


def daily_rate(amount: str, days: str = "days") -> Column:
    """Scale a sampled amount up to the full ticket population and divide by the number of days."""
    return F.expr(f"try_divide(({amount}) * {SAMPLE_FACTOR}D, {days})")


def pax_per_day(passengers: str, days: str = "days") -> Column:
    """Compute ``daily_rate`` for passengers so the result is safe for threshold comparisons."""
    return daily_rate(to_cents_sql(passengers), f"100D * {days}")


def distance_bucket(miles: Column | str, bucket_size: Column | float) -> Column:
    """Return the midpoint of the distance bucket. With a bucket size of 200, 199 miles maps to 100 and 200 to 300."""
    return (F.floor(F.try_divide(miles, F.lit(bucket_size))) + 0.5) * bucket_size


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
