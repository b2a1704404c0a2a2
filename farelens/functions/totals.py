"""Fares, yields and premiums for any grouping of facts, computed as ratios of six additive measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from farelens.functions.arithmetic import (
    exact_sum,
    pax_per_day,
    daily_rate,
    plain_sum,
    safe_ratio,
)

# Aggregate function per measure. Density-adjusted amounts have no fixed decimal scale, so they use a plain sum.
MEASURES = {
    "passengers": exact_sum,
    "adj_passengers": plain_sum,
    "revenue": exact_sum,
    "total_revenue": exact_sum,
    "pax_miles": exact_sum,
    "adj_pax_miles": plain_sum,
}


class Prices:
    """Three variants of a price: base (as ticketed), total (with ancillary fees) and total adjusted for seat density.

    Expressions are stored as SQL strings until needed, which builds wide plans much faster than composing Columns.
    """

    def __init__(self, base: str, total: str, adjusted: str):
        self._views = (base, total, adjusted)

    @property
    def base(self) -> Column:
        return F.expr(self._views[0])

    @property
    def total(self) -> Column:
        return F.expr(self._views[1])

    @property
    def adjusted(self) -> Column:
        return F.expr(self._views[2])

    def per(self, divisor: str) -> Prices:
        """Divide each variant by the same expression, e.g. fare by distance."""
        return self.against(Prices(divisor, divisor, divisor))

    def against(self, benchmark: Prices) -> Prices:
        """Divide each variant by the corresponding benchmark variant. A ratio of 1 means parity."""
        return Prices(
            *(
                f"try_divide({price}, {baseline})"
                for price, baseline in zip(self._views, benchmark._views)
            )
        )

    def as_fares(self, prefix: str) -> dict[str, Column]:
        return self._named(prefix, "fare_pax", "total_fare_pax", "adj_fare_pax")

    def as_yields(self, prefix: str) -> dict[str, Column]:
        return self._named(prefix, "yield", "total_yield", "adj_yield")

    def as_fare_premiums(self, prefix: str) -> dict[str, Column]:
        return self._named(
            prefix, "fare_premium", "total_fare_premium", "total_flight_premium"
        )

    def as_yield_premiums(self, prefix: str) -> dict[str, Column]:
        return self._named(
            prefix, "yield_premium", "total_yield_premium", "total_flight_yield_premium"
        )

    def _named(self, prefix: str, *suffixes: str) -> dict[str, Column]:
        return {
            f"{prefix}_{suffix}": F.expr(sql)
            for suffix, sql in zip(suffixes, self._views)
        }


@dataclass(frozen=True)
class Totals:
    """A group's aggregated measures, stored in columns with a common prefix. Division by zero returns null."""

    prefix: str

    @property
    def names(self) -> list[str]:
        return [self.prefix + measure for measure in MEASURES]

    def sums(
        self, over: WindowSpec | None = None, where: str | None = None
    ) -> dict[str, Column]:
        """Return expressions that sum the row-level measures into these totals, optionally filtered by ``where``."""
        return {
            self.prefix
            + measure: sum_fn(
                measure if where is None else f"if({where}, {measure}, NULL)", over
            )
            for measure, sum_fn in MEASURES.items()
        }

    def pax_day(self) -> Column:
        return pax_per_day(self.prefix + "passengers")

    def daily_traffic(self, prefix: str) -> dict[str, Column]:
        """Return unadjusted and density-adjusted passengers per day."""
        return {
            f"{prefix}_pax_day": self.pax_day(),
            f"{prefix}_adj_pax_day": daily_rate(self.prefix + "adj_passengers"),
        }

    def share_of(self, overall: Totals) -> Column:
        return safe_ratio(self.prefix + "passengers", overall.prefix + "passengers")

    def mean_miles(self) -> Column:
        """Return the passenger-weighted mean distance."""
        return F.expr(self._ratio("pax_miles", "passengers"))

    def fares(self) -> Prices:
        """Revenue per passenger."""
        return Prices(
            self._ratio("revenue", "passengers"),
            self._ratio("total_revenue", "passengers"),
            self._ratio("total_revenue", "adj_passengers"),
        )

    def yields(self) -> Prices:
        """Revenue per passenger mile."""
        return Prices(
            self._ratio("revenue", "pax_miles"),
            self._ratio("total_revenue", "pax_miles"),
            self._ratio("total_revenue", "adj_pax_miles"),
        )

    def yields_at_mean_distance(self) -> Prices:
        """Return fares divided by the mean distance.

        The adjusted variant differs from that of ``yields`` when a group mixes both distances and cabins,
        because the mean distance is weighted by unadjusted passengers.
        """
        return self.fares().per(self._ratio("pax_miles", "passengers"))

    def _ratio(self, numerator: str, denominator: str) -> str:
        return f"try_divide({self.prefix}{numerator}, {self.prefix}{denominator})"


# Row-level measures, which have no column prefix.
ROW_TOTALS = Totals("")


def max_by_passengers(code_col: str, *extra_cols: str) -> Column:
    """Aggregate to a struct of the row with the most passengers, breaking ties by the smallest ``code_col``."""
    return F.min(
        F.struct(
            (-F.col("passengers")).alias("order"), code_col, "passengers", *extra_cols
        )
    )
