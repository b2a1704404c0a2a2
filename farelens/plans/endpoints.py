"""Jobs that compare carriers at each endpoint (origin or destination airport or metro) across all facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import endpoints
from farelens.plans.inputs import GROUP_METRICS, WITH_FACTS, read_facts

_FACTS_BY_ROLE = "(UNPIVOT facts ON origin, dest, origin_metro, dest_metro INTO NAME endpoint_role VALUE endpoint)"
_PER_CARRIER = f"""(
SELECT endpoint_role, endpoint, carrier, ulcc, {GROUP_METRICS} FROM {_FACTS_BY_ROLE} GROUP BY 1, 2, 3, 4) own"""
_PER_ENDPOINT = f"(SELECT endpoint_role, endpoint, {GROUP_METRICS} FROM {_FACTS_BY_ROLE} GROUP BY 1, 2) whole"
_PER_ENDPOINT_EX_ULCC = f"""(
SELECT endpoint_role, endpoint, ulcc, {GROUP_METRICS} FROM {_FACTS_BY_ROLE} WHERE NOT ulcc GROUP BY 1, 2, 3) whole"""
_METRICS_TEMPLATE = """
    coalesce({of}.pax_day, 0) AS {name}_pax_day, coalesce({of}.fare, 0) AS {name}_fare_pax,
    coalesce({of}.total_fare, 0) AS {name}_total_fare_pax, coalesce({of}.adj_fare, 0) AS {name}_adj_fare_pax,
    coalesce({of}.base_at_mean, 0) AS {name}_yield, coalesce({of}.total_at_mean, 0) AS {name}_total_yield,
    coalesce({of}.adj_at_mean, 0) AS {name}_adj_yield"""
_PREMIUMS_TEMPLATE = """
    coalesce(own.pax_day / nullif(whole.pax_day, 0), 0) AS {name}_market_share,
    coalesce(own.base_at_mean / nullif(whole.base_at_mean, 0), 0) AS {name}_yield_premium,
    coalesce(own.total_at_mean / nullif(whole.total_at_mean, 0), 0) AS {name}_total_yield_premium,
    coalesce(own.adj_at_mean / nullif(whole.adj_at_mean, 0), 0) AS {name}_total_flight_yield_premium"""


def endpoint_carrier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic, fares and yields per endpoint and carrier."""
    return endpoints.endpoint_carrier_metrics(read_facts(spark, folder))


_SELECT_CARRIER_METRICS = f"""
SELECT endpoint_role, endpoint, carrier, {_METRICS_TEMPLATE.format(of="own", name="carrier_endpoint")}
FROM {_PER_CARRIER}"""
ENDPOINT_CARRIER_METRICS_SQL = WITH_FACTS + _SELECT_CARRIER_METRICS


def endpoint_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic, fares and yields per endpoint, aggregated across all carriers."""
    return endpoints.endpoint_totals(read_facts(spark, folder))


_SELECT_TOTALS = f"""
SELECT endpoint_role, endpoint, {_METRICS_TEMPLATE.format(of="whole", name="endpoint")} FROM {_PER_ENDPOINT}"""
ENDPOINT_TOTALS_SQL = WITH_FACTS + _SELECT_TOTALS


def endpoint_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market share and yield premiums per endpoint and carrier."""
    return endpoints.endpoint_premiums(read_facts(spark, folder))


_SELECT_PREMIUMS = f"""
SELECT endpoint_role, endpoint, carrier, {_PREMIUMS_TEMPLATE.format(name="carrier_endpoint")}
FROM {_PER_CARRIER} JOIN {_PER_ENDPOINT} USING (endpoint_role, endpoint)"""
ENDPOINT_PREMIUMS_SQL = WITH_FACTS + _SELECT_PREMIUMS


def endpoint_ex_ulcc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute endpoint benchmarks, shares and premiums excluding ultra-low-cost carriers (ULCCs).

    Low ULCC fares inflate the premiums of all other carriers at the airport. ULCC rows are kept, with metrics set to 0.
    """
    return endpoints.endpoint_ex_ulcc(read_facts(spark, folder))


_SELECT_EX_ULCC = f"""
SELECT endpoint_role, endpoint, carrier, {_METRICS_TEMPLATE.format(of="whole", name="endpoint_exc_ulcc")},
       {_PREMIUMS_TEMPLATE.format(name="carrier_endpoint_exc_ulcc")}
FROM {_PER_CARRIER} LEFT JOIN {_PER_ENDPOINT_EX_ULCC} USING (endpoint_role, endpoint, ulcc)"""
ENDPOINT_EX_ULCC_SQL = WITH_FACTS + _SELECT_EX_ULCC


def endpoint_all_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each fact row with all endpoint metrics for its origin and destination airports and metros."""
    return endpoints.endpoint_all_roles(read_facts(spark, folder))


# Outer joins preserve the join order. With inner joins, DuckDB may join the role subqueries to each other on carrier alone.
_ROLE_JOIN_TEMPLATE = r"""
LEFT JOIN (
    SELECT endpoint AS {role}, carrier,
           COLUMNS('^(|carrier_)endpoint(_.*(?:day|pax|yield|share|premium))$') AS '\1{role}\2'
    FROM metrics WHERE endpoint_role = '{role}') at_{role} USING ({role}, carrier)"""
SELECT_ENDPOINT_ALL_ROLES = f"""
SELECT * EXCLUDE (origin_metro, dest_metro) FROM (
    WITH metrics AS (
        FROM ({_SELECT_CARRIER_METRICS}) NATURAL LEFT JOIN ({_SELECT_TOTALS})
        NATURAL LEFT JOIN ({_SELECT_PREMIUMS}) NATURAL LEFT JOIN ({_SELECT_EX_ULCC}))
    FROM (SELECT origin, dest, carrier, miles, origin_metro, dest_metro FROM facts)
    {"".join(_ROLE_JOIN_TEMPLATE.format(role=role) for role in endpoints.ENDPOINT_ROLES)})"""
ENDPOINT_ALL_ROLES_SQL = WITH_FACTS + SELECT_ENDPOINT_ALL_ROLES
