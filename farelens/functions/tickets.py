"""Row-level predicates and derived columns for ticket records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.keys import FACT_KEY


def has_invalid_carrier(invalid_carriers: Sequence[str]) -> Column:
    """Check whether the carrier is in ``invalid_carriers``. Returns false for a null carrier."""
    return F.col("carrier").isNotNull() & F.col("carrier").isin(list(invalid_carriers))


def is_valid_ticket(invalid_carriers: Sequence[str]) -> Column:
    """Check that a ticket has a non-null origin, destination and distance, and a valid carrier."""
    has_required_fields = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in FACT_KEY)
    )
    return has_required_fields & ~has_invalid_carrier(invalid_carriers)


def sorted_airport_pair() -> list[Column]:
    """Return the two airports sorted by code, so both directions of a route share the same key."""
    return [
        F.least("origin", "dest").alias("airport_x"),
        F.greatest("origin", "dest").alias("airport_y"),
    ]
