"""Jobs that inspect saved settings profiles and evaluate their effect on the analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import scenarios
from farelens.operators.facts import build_airport_metro_lookup
from farelens.sources import filesystem, settings_json
from farelens.sources.tables import read_table, read_tickets
from farelens.storage import materialize

log = logging.getLogger(__name__)


def load_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's validation status and thresholds, with defaults applied. Log missing or invalid keys."""
    profiles = materialize(
        settings_json.parse_profiles(read_table(spark, folder, "settings_files"))
    )
    for name, invalid_keys in (
        profiles.filter("status = 'invalid'")
        .select("profile", "offending_keys")
        .collect()
    ):
        log.warning(
            "Missing or wrong in the settings %r: %s", name, "; ".join(invalid_keys)
        )
    return profiles.select("profile", "status", *settings_json.LIMIT_COLUMNS)


def settings_carrier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's settings for every carrier in the tickets, and indicate where defaults apply."""
    return scenarios.build_carrier_lookup(
        read_tickets(spark, folder), _read_valid_profiles(spark, folder)
    )


def settings_airport_metros(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's airport-to-metro mapping, with the number of metros that list each airport."""
    return build_airport_metro_lookup(
        settings_json.metro_areas(_read_valid_profiles(spark, folder)), "profile"
    )


def settings_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's revenue and distance-adjusted yield under each profile's settings."""
    return scenarios.evaluate_settings_scenarios(
        read_tickets(spark, folder), _read_valid_profiles(spark, folder)
    )


def pruning_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Report the traffic retained after pruning under each profile, to help tune the thresholds."""
    return scenarios.evaluate_pruning_scenarios(
        read_tickets(spark, folder), _read_valid_profiles(spark, folder)
    )


def settings_coverage(
    spark: SparkSession, folder: str, settings: str | None = None
) -> DataFrame:
    """Report how much ticket traffic each profile's code lists cover, and what is unmatched.

    ``settings`` is the path of a document to check instead of the saved profiles. If neither is available, the
    report's default settings document is checked. A warning is logged for each section whose codes match no tickets.
    """
    if settings is None and filesystem.exists(
        spark, f"{folder}/settings_files.parquet"
    ):
        profiles = _read_valid_profiles(spark, folder)
    else:
        name, document = settings_json.load_settings_document(settings)
        profiles, _ = settings_json.require_valid_profile(
            settings_json.create_settings_table(spark, name, document), name
        )
    coverage = materialize(
        scenarios.compute_settings_coverage(read_tickets(spark, folder), profiles)
    )
    for row in coverage.filter(
        "listed_count > 0 AND unseen_count = listed_count"
    ).collect():
        log.warning(
            "No ticket matches any code under %r in the settings %r",
            row.section,
            row.profile,
        )
    return coverage


def _read_valid_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return settings_json.parse_valid_profiles(
        read_table(spark, folder, "settings_files")
    )
