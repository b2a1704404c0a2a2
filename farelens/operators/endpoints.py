"""Compare carriers by endpoint: the origin or destination airport or metro.

Hubs can skew the data heavily, so facts are first aggregated by endpoint and carrier. Each window partition
then has one row per carrier. Undefined metrics in this module are 0, never null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.arithmetic import alias_columns
from farelens.functions.totals import ROW_TOTALS, Totals
from farelens.keys import FACT_KEY, METRO_PAIR_KEY
from farelens.operators.facts import aggregate_totals
from farelens.operators.lookup import LookupTable
from farelens.storage import materialize

ENDPOINT_ROLES = ("origin", "dest", "origin_metro", "dest_metro")
ENDPOINT_KEY = ("endpoint_role", "endpoint")


@dataclass(frozen=True)
class EndpointMetrics:
    """Builds the metric columns for one endpoint role. Every metric column name includes ``label``."""

    label: str

    @property
    def carrier(self) -> Totals:
        return Totals(f"carrier_{self.label}_")

    @property
    def everyone(self) -> Totals:
        return Totals(f"{self.label}_")

    @property
    def full_service(self) -> Totals:
        return Totals(f"{self.label}_exc_ulcc_")

    def totals(self, facts: DataFrame, *endpoint_cols: str) -> DataFrame:
        """Aggregate totals per endpoint and carrier, alongside the endpoint's all-carrier and non-ULCC totals."""
        endpoint_window = Window.partitionBy(*endpoint_cols)
        return (
            aggregate_totals(facts, *endpoint_cols, "carrier", "ulcc")
            .withColumns(
                self.everyone.sums(endpoint_window)
                | self.full_service.sums(endpoint_window, where="NOT ulcc")
            )
            .withColumnsRenamed(dict(zip(ROW_TOTALS.names, self.carrier.names)))
        )

    def of_role(self, totals: DataFrame) -> DataFrame:
        """Filter the ``totals`` from ``GENERIC_ENDPOINT_METRICS`` to this role and rename the columns to match."""
        rename_map = {"endpoint": self.label} | dict(
            zip(GENERIC_ENDPOINT_METRICS._total_names(), self._total_names())
        )
        return (
            totals.filter(F.col("endpoint_role") == self.label)
            .drop("endpoint_role")
            .withColumnsRenamed(rename_map)
        )

    def _total_names(self) -> list[str]:
        return [*self.carrier.names, *self.everyone.names, *self.full_service.names]

    def carrier_columns(self) -> dict[str, Column]:
        """Build the carrier's traffic, fare and yield columns."""
        return _fill_nulls_with_zero(
            _level_columns(self.carrier, f"carrier_{self.label}")
        )

    def total_columns(self) -> dict[str, Column]:
        """Build the traffic, fare and yield columns for all carriers combined."""
        return _fill_nulls_with_zero(_level_columns(self.everyone, self.label))

    def premium_columns(self) -> dict[str, Column]:
        """Build the carrier's market share and yield premium columns, relative to all carriers."""
        return _fill_nulls_with_zero(
            _premium_columns(self.carrier, self.everyone, f"carrier_{self.label}")
        )

    def ex_ulcc_columns(self) -> dict[str, Column]:
        """Build the total and premium columns excluding ultra-low-cost carriers, whose own rows are set to 0."""
        label = f"{self.label}_exc_ulcc"
        columns = _level_columns(self.full_service, label)
        columns |= _premium_columns(self.carrier, self.full_service, f"carrier_{label}")
        is_full_service = ~F.col("ulcc")
        return _fill_nulls_with_zero(
            {name: F.when(is_full_service, column) for name, column in columns.items()}
        )

    def all_columns(self) -> dict[str, Column]:
        return (
            self.carrier_columns()
            | self.total_columns()
            | self.premium_columns()
            | self.ex_ulcc_columns()
        )


GENERIC_ENDPOINT_METRICS = EndpointMetrics("endpoint")


def endpoint_carrier_metrics(facts: DataFrame) -> DataFrame:
    """Compute traffic, fares and yields per role, endpoint and carrier."""
    return _compute_carrier_metrics(
        facts, GENERIC_ENDPOINT_METRICS.carrier_columns(), "days"
    )


def endpoint_totals(facts: DataFrame) -> DataFrame:
    """Compute traffic, fares and yields across all carriers per role and endpoint."""
    totals = aggregate_totals(
        _unpivot_roles(facts),
        *ENDPOINT_KEY,
        "days",
        into=GENERIC_ENDPOINT_METRICS.everyone,
    )
    return totals.select(
        *ENDPOINT_KEY, *alias_columns(GENERIC_ENDPOINT_METRICS.total_columns())
    )


def endpoint_premiums(facts: DataFrame) -> DataFrame:
    """Compute market share and yield premiums relative to all carriers, per role, endpoint and carrier."""
    return _compute_carrier_metrics(facts, GENERIC_ENDPOINT_METRICS.premium_columns())


def endpoint_ex_ulcc(facts: DataFrame) -> DataFrame:
    """Compute benchmarks, market share and premiums excluding ULCCs, per role, endpoint and carrier."""
    return _compute_carrier_metrics(
        facts, GENERIC_ENDPOINT_METRICS.ex_ulcc_columns(), "days"
    )


def endpoint_all_roles(facts: DataFrame) -> DataFrame:
    """Compute every endpoint metric for all four endpoints of each fact."""
    facts = materialize(
        facts.select(*FACT_KEY, *METRO_PAIR_KEY, "ulcc", "days", *ROW_TOTALS.names)
    )
    enriched_facts, columns = join_endpoint_totals(
        facts, LookupTable.of(aggregate_by_role(facts, ENDPOINT_ROLES)), ENDPOINT_ROLES
    )
    return enriched_facts.withColumns(columns).select(*FACT_KEY, *columns)


def aggregate_by_role(
    facts: DataFrame, roles: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute the totals per endpoint and carrier for all ``roles`` in a single aggregation."""
    return GENERIC_ENDPOINT_METRICS.totals(
        _unpivot_roles(facts, roles, group_cols), *ENDPOINT_KEY, *group_cols
    ).drop("ulcc")


def join_endpoint_totals(
    df: DataFrame, totals: LookupTable, roles: Sequence[str], *group_cols: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Left join the ``aggregate_by_role`` totals onto ``df`` for each role.

    Returns the joined DataFrame and the metric columns that can be computed from it.
    """
    columns = {}
    for role in roles:
        metrics = EndpointMetrics(role)
        df = totals.part(metrics.of_role).attach(
            df, [role, *group_cols, "carrier"], "left"
        )
        columns |= metrics.all_columns()
    return df, columns


def _unpivot_roles(
    facts: DataFrame,
    roles: Sequence[str] = ENDPOINT_ROLES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    return facts.unpivot(
        [*group_cols, "carrier", "ulcc", "days", *ROW_TOTALS.names],
        list(roles),
        *ENDPOINT_KEY,
    )


def _compute_carrier_metrics(
    facts: DataFrame, columns: dict[str, Column], *extra_cols: str
) -> DataFrame:
    totals = GENERIC_ENDPOINT_METRICS.totals(
        _unpivot_roles(facts), *ENDPOINT_KEY, *extra_cols
    )
    return totals.select(*ENDPOINT_KEY, "carrier", *alias_columns(columns))


def _level_columns(totals: Totals, prefix: str) -> dict[str, Column]:
    return (
        {f"{prefix}_pax_day": totals.pax_day()}
        | totals.fares().as_fares(prefix)
        | totals.yields_at_mean_distance().as_yields(prefix)
    )


def _premium_columns(
    carrier: Totals, benchmark: Totals, prefix: str
) -> dict[str, Column]:
    premiums = carrier.yields_at_mean_distance().against(
        benchmark.yields_at_mean_distance()
    )
    return {
        f"{prefix}_market_share": carrier.share_of(benchmark)
    } | premiums.as_yield_premiums(prefix)


def _fill_nulls_with_zero(columns: dict[str, Column]) -> dict[str, Column]:
    return {name: F.zeroifnull(column) for name, column in columns.items()}
