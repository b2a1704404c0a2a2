"""Parse and validate JSON settings documents, apply defaults and extract their lookup tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import fields
from importlib import resources
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelens.settings import FlowLimits, PruningLimits, ReportLimits, Settings
from farelens.sources.tables import SCHEMAS
from farelens.storage import create_literal_table, materialize

log = logging.getLogger(__name__)

LOCAL_SETTINGS_PATH = Path("settings.json")
EXAMPLE_SETTINGS_PATH = resources.files("farelens") / "example_settings.json"


class SettingsError(ValueError):
    """Raised when a settings document is missing, unreadable or invalid."""


class _FieldSpec(NamedTuple):
    """Spec for one settings key. ``is_valid`` and ``value`` are SQL templates, where ``{0}`` is the parsed field."""

    column: str
    json_type: str
    is_valid: str
    value: str


_IS_NUMBER = "schema_of_variant({0}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
_IS_CODE_LIST = (
    "coalesce(forall({0}, code -> schema_of_variant(code) = 'STRING'), false)"
)
_CAST_TO_DOUBLE = "try_cast({0} AS double)"
# A duplicate key keeps the position of its first occurrence and the value of its last.
_DEDUPLICATE_MAP_KEYS = (
    "map_from_entries(transform(array_distinct(map_keys({0})), "
    "name -> element_at(filter(map_entries({0}), entry -> entry.key = name), -1)))"
)


def _number_field(
    column: str, default: float | None = None, rule: str = "true"
) -> _FieldSpec:
    is_valid = f"{_IS_NUMBER} AND {rule}"
    if default is None:
        return _FieldSpec(column, "variant", is_valid, _CAST_TO_DOUBLE)
    return _FieldSpec(
        column,
        "variant",
        "{0} IS NULL OR " + is_valid,
        f"coalesce({_CAST_TO_DOUBLE}, {default}D)",
    )


def _code_list_field(column: str) -> _FieldSpec:
    return _FieldSpec(
        column, "array<variant>", _IS_CODE_LIST, "try_cast({0} AS array<string>)"
    )


def _carrier_number_map_field(column: str) -> _FieldSpec:
    all_numeric = f"forall(map_values({{0}}), amount -> {_IS_NUMBER.format('amount')})"
    return _FieldSpec(
        column,
        "map<string, variant>",
        f"map_contains_key({{0}}, 'Default') AND {all_numeric}",
        f"try_cast({_DEDUPLICATE_MAP_KEYS} AS map<string, double>)",
    )


def _code_list_map_field(column: str) -> _FieldSpec:
    return _FieldSpec(
        column,
        "map<string, array<variant>>",
        f"forall(map_values({{0}}), codes -> {_IS_CODE_LIST.format('codes')})",
        f"try_cast({_DEDUPLICATE_MAP_KEYS} AS map<string, array<string>>)",
    )


# Maps JSON keys to output columns. Only numeric fields with a default are optional.
_SETTINGS_SCHEMA = {
    "Ancillary revenue per passenger": _carrier_number_map_field(
        "ancillary_by_carrier"
    ),
    "Distance bucket size": _number_field("bucket_size", rule=f"{_CAST_TO_DOUBLE} > 0"),
    "Extra seats": _carrier_number_map_field("extra_seats_by_carrier"),
    "Filters at beginning": {
        "Do not filter if": {
            "Market carrier pax/day": _number_field("exempt_above", default=10000)
        },
        "Invalid carriers": _code_list_field("invalid_carriers"),
        "Market carrier pax/day": _number_field("carrier_floor", default=0),
        "Market pax/day": _number_field("market_floor", default=0),
        "Market share": _number_field("min_market_share", default=0),
        "Metro pax/day": _number_field("metro_floor", default=0),
        "Metro share": _number_field("min_metro_share", default=0),
    },
    "Filters at end": {
        "Market carrier pax/day": _number_field("report_carrier_floor", default=0),
        "Metro market share": _number_field("report_metro_share", default=0),
        "Metro pax/day": _number_field("report_metro_floor", default=0),
    },
    "Metro areas": _code_list_map_field("airports_by_metro"),
    "Passenger flow validation": {
        "Percent different": _number_field("flow_fraction"),
        "Quantity different": _number_field("flow_quantity"),
    },
    "ULCCs": _code_list_field("ulccs"),
}
PRUNING_COLUMNS = tuple(field.name for field in fields(PruningLimits))
REPORT_COLUMNS = ("report_carrier_floor", "report_metro_floor", "report_metro_share")
FLOW_COLUMNS = ("flow_quantity", "flow_fraction")
LIMIT_COLUMNS = ("bucket_size", *PRUNING_COLUMNS, *REPORT_COLUMNS, *FLOW_COLUMNS)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_profiles(settings_files: DataFrame) -> DataFrame:
    """Parse each ``profile`` into a ``status`` (ok, invalid or unreadable), its ``offending_keys`` and its values.

    The values are null unless the status is ok. Unknown keys are ignored. The report's metro share and the
    flow fraction may be given as percentages: values of 1 or more are divided by 100.
    """
    field_specs = list(_walk_schema(_SETTINGS_SCHEMA))
    error_exprs = [
        F.when(~_is_valid_field(path, spec), " > ".join(path))
        for path, spec in field_specs
    ]
    value_exprs = [
        f"if(status = 'ok', {spec.value.format(_build_field_path(path))}, NULL) AS {spec.column}"
        for path, spec in field_specs
        if spec
    ]
    status = (
        F.when(~_is_json_object(F.col("settings_json")), "unreadable")
        .when(F.size("offending_keys") > 0, "invalid")
        .otherwise("ok")
    )
    return (
        settings_files.withColumn(
            "document",
            F.from_json(
                "settings_json", _build_ddl_type(_SETTINGS_SCHEMA), _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("offending_keys", F.array_compact(F.array(*error_exprs)))
        .withColumn("status", status)
        .selectExpr(
            "profile",
            "status",
            "if(status = 'invalid', offending_keys, array()) AS offending_keys",
            *value_exprs,
        )
        .withColumns(
            {
                "report_metro_share": F.expr(
                    "report_metro_share / if(report_metro_share >= 1, 100, 1)"
                ),
                "flow_fraction": F.expr(
                    "flow_fraction / if(abs(flow_fraction) >= 1, 100, 1)"
                ),
            }
        )
    )


def parse_valid_profiles(settings_files: DataFrame) -> DataFrame:
    """Parse the profiles and keep only the valid ones."""
    return materialize(parse_profiles(settings_files)).filter("status = 'ok'")


def carrier_setting_columns() -> dict[str, Column]:
    """Return column expressions that look up each row's ``carrier`` in that row's parsed profile."""
    setting_names = ("ancillary", "extra_seats")
    lookups = {
        name: f"try_element_at({name}_by_carrier, carrier)" for name in setting_names
    }
    return {
        **{
            name: F.expr(f"coalesce({lookups[name]}, {name}_by_carrier['Default'])")
            for name in setting_names
        },
        **{
            f"{name}_defaulted": F.expr(f"{lookups[name]} IS NULL")
            for name in setting_names
        },
        "is_ulcc": F.expr("array_contains(ulccs, carrier)"),
        "is_invalid": F.expr("array_contains(invalid_carriers, carrier)"),
    }


def metro_areas(profiles: DataFrame) -> DataFrame:
    """Explode each profile's metros into the columns of the ``metro_areas`` table, numbered in document order."""
    return profiles.select(
        "profile",
        F.posexplode("airports_by_metro").alias("listing_no", "metro", "airports"),
    )


def require_valid_profile(
    settings_files: DataFrame, name: str
) -> tuple[DataFrame, Row]:
    """Return a parsed profile and its row. Raise ``SettingsError``, listing any offending keys, unless it is valid."""
    profile = materialize(
        parse_profiles(settings_files.filter(F.col("profile") == name))
    )
    row = profile.first()
    if row is None:
        raise SettingsError(f"There are no settings named {name!r}")
    if row.status == "unreadable":
        raise SettingsError(f"The settings {name!r} are not a JSON object")
    if row.status == "invalid":
        raise SettingsError(
            f"Missing or wrong in the settings {name!r}: {'; '.join(row.offending_keys)}"
        )
    return profile, row


def settings_from_profile(settings_files: DataFrame, name: str) -> Settings:
    """Build ``Settings`` from the named profile, which must pass ``require_valid_profile``."""
    profile, row = require_valid_profile(settings_files, name)
    codes_expr = "array_distinct(concat(map_keys(ancillary_by_carrier), map_keys(extra_seats_by_carrier), ulccs))"
    carriers = profile.withColumn("carrier", F.explode(F.expr(codes_expr))).withColumns(
        carrier_setting_columns()
    )
    return Settings(
        carrier_rules=carriers.selectExpr(
            "carrier", "ancillary", "extra_seats", "is_ulcc AS ulcc"
        ),
        metro_areas=metro_areas(profile),
        default_ancillary=row.ancillary_by_carrier["Default"],
        default_extra_seats=row.extra_seats_by_carrier["Default"],
        invalid_carriers=tuple(row.invalid_carriers),
        bucket_size=row.bucket_size,
        pruning=PruningLimits(*(row[column] for column in PRUNING_COLUMNS)),
        report=ReportLimits(*(row[column] for column in REPORT_COLUMNS)),
        flows=FlowLimits(*(row[column] for column in FLOW_COLUMNS)),
    )


def settings_from_json(
    spark: SparkSession, document: str, name: str = "settings"
) -> Settings:
    """Build ``Settings`` from a JSON string. ``name`` identifies the document in error messages."""
    return settings_from_profile(create_settings_table(spark, name, document), name)


def create_settings_table(spark: SparkSession, name: str, document: str) -> DataFrame:
    """Wrap a document in a single-row DataFrame with the ``settings_files`` schema."""
    return create_literal_table(
        spark, [{"profile": name, "settings_json": document}], SCHEMAS["settings_files"]
    )


def load_settings_document(path: str | Path | None = None) -> tuple[str, str]:
    """The name and text of the document at ``path``, or else of the local one, or else of the bundled example."""
    if path is None and not LOCAL_SETTINGS_PATH.is_file():
        log.warning(
            "No %s here: using the bundled example, a toy whose lists fit no real data",
            LOCAL_SETTINGS_PATH,
        )
        return "bundled example", EXAMPLE_SETTINGS_PATH.read_text(encoding="utf-8")
    path = Path(path or LOCAL_SETTINGS_PATH)
    log.info("Using the settings in %s", path.resolve())
    return path.name, path.read_text(encoding="utf-8-sig")


def _walk_schema(
    schema: dict, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], _FieldSpec | None]]:
    """Recursively yield each key path with its field spec, or with None for a nested object."""
    for key, spec in schema.items():
        if isinstance(spec, dict):
            yield (*path, key), None
            yield from _walk_schema(spec, (*path, key))
        else:
            yield (*path, key), spec


def _build_ddl_type(spec: dict | _FieldSpec) -> str:
    if isinstance(spec, _FieldSpec):
        return spec.json_type
    return (
        "struct<"
        + ", ".join(f"`{key}`: {_build_ddl_type(child)}" for key, child in spec.items())
        + ">"
    )


def _build_field_path(path: tuple[str, ...]) -> str:
    return "document." + ".".join(f"`{key}`" for key in path)


def _is_valid_field(path: tuple[str, ...], spec: _FieldSpec | None) -> Column:
    """Check a field against its spec. An object or array of the wrong type parses as null, so it counts as missing."""
    return F.expr(
        (spec.is_valid if spec else "{0} IS NOT NULL").format(_build_field_path(path))
    ).eqNullSafe(True)


def _is_json_object(text: Column) -> Column:
    """Check that the text is one JSON object. Parsing it as the first of two array items detects trailing content."""
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(", {}]")),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )
    return (text.rlike(r"\A\s*\{") & (F.size(items) == 2)).eqNullSafe(True)
