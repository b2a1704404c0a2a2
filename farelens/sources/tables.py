"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.settings import Settings

RECORD_SCHEMA = (
    "ticket_year int, ticket_quarter int, origin string, dest string, carrier string, "
    "passengers double, market_fare double, miles double"
)
SCHEMAS = {
    "tickets": f"source_id bigint, line_no bigint, {RECORD_SCHEMA}",
    "ticket_sources": "source_id bigint, file_path string, received_at timestamp_ntz",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "carrier_rules": "carrier string, ancillary double, extra_seats double, ulcc boolean",
    "metro_areas": "listing_no bigint, metro string, airports array<string>",
    "settings_files": "profile string, settings_json string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that missing values have a single representation."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in double_columns}
    )


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticket records from all source files."""
    return nan_as_null(read_table(spark, folder, "tickets"))


def stream_tickets(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ticket records from Parquet files as they arrive in ``landing_path``."""
    reader = spark.readStream.schema(SCHEMAS["tickets"]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_as_null(reader.parquet(landing_path))


def read_default_settings(spark: SparkSession, folder: str) -> Settings:
    """Return ``Settings`` with the default limits and the folder's carrier rules and metro areas."""
    return Settings(
        carrier_rules=nan_as_null(read_table(spark, folder, "carrier_rules")),
        metro_areas=read_table(spark, folder, "metro_areas"),
    )
