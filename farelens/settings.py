"""Analysis assumptions and thresholds. The defaults are the standard configuration."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder codes meaning "no single ticketing carrier".
PLACEHOLDER_CARRIERS = ("--", "99")
# Width of a distance bucket, in miles.
BUCKET_SIZE = 200.0
# Minimum passengers per day for a carrier to count as serving a market or a metro pair.
SERVICE_FLOOR = 1.0


@dataclass(frozen=True)
class PruningLimits:
    """Traffic thresholds for inclusion in yield benchmarks. Floors are in passengers per day."""

    carrier_floor: float | Column = 1.0
    market_floor: float | Column = 1.0
    metro_floor: float | Column = 1.0
    min_market_share: float | Column = 0.01
    min_metro_share: float | Column = 0.005
    exempt_above: float | Column = 30.0

    @classmethod
    def from_columns(cls) -> PruningLimits:
        """Read each limit from the column of the same name, so that many configurations can be evaluated at once."""
        return cls(**{field.name: F.col(field.name) for field in fields(cls)})


# Keeps only the main carriers on high-traffic routes.
STRICT_PRUNING = PruningLimits(
    carrier_floor=2.0,
    market_floor=40.0,
    metro_floor=70.0,
    min_market_share=0.08,
    min_metro_share=0.10,
    exempt_above=15.0,
)


@dataclass(frozen=True)
class ReportLimits:
    """Thresholds for including a fact in the report. Floors are in passengers per day."""

    carrier_floor: float = 1.0
    metro_floor: float = 10.0
    min_metro_share: float = 0.01


@dataclass(frozen=True)
class FlowLimits:
    """Tolerances for the imbalance between a route's two directions, in passengers per day and as a fraction."""

    quantity: float = 5.0
    fraction: float = 0.05


@dataclass(frozen=True)
class Settings:
    """Lookup tables and parameters for building a report from tickets.

    ``carrier_rules`` has one row per carrier: ``carrier``, ``ancillary`` (assumed fees per passenger),
    ``extra_seats`` (0.1 is a cabin with 10% more seats) and ``ulcc`` (ultra-low-cost carrier). Nulls and
    missing rows fall back to the defaults. ``metro_areas`` has ``listing_no``, ``metro`` and ``airports``.
    """

    carrier_rules: DataFrame
    metro_areas: DataFrame
    default_ancillary: float = 7.0
    default_extra_seats: float = 0.0
    invalid_carriers: tuple[str, ...] = PLACEHOLDER_CARRIERS
    bucket_size: float = BUCKET_SIZE
    pruning: PruningLimits = PruningLimits()
    report: ReportLimits = ReportLimits()
    flows: FlowLimits = FlowLimits()
