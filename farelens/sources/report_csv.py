"""Read and write the market report as CSV."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from farelens.sources import filesystem

# Published CSV headers in file order. Downstream spreadsheets depend on the exact spelling.
HEADERS = (
    "Origin metro",
    "Destination metro",
    "Origin",
    "Destination",
    "Carrier",
    "Carrier pax/day",
    "Market pax/day",
    "Carrier market share",
    "Carrier metro pax/day",
    "Metro pax/day",
    "Carrier metro share",
    "Carrier fare/pax",
    "Carrier total fare/pax",
    "Market total fare/pax",
    "Carrier market total fare premium",
    "Carrier market total flight premium",
    "Metro total fare/pax",
    "Carrier metro total fare premium",
    "Carrier metro total flight premium",
    "Carrier total yield",
    "Market total yield",
    "Carrier metro total yield",
    "Metro total yield",
    "Origin pax/day",
    "Origin metro pax/day",
    "Carrier Origin pax/day",
    "Carrier origin market share",
    "Carrier origin metro share",
    "Carrier Origin total yield premium",
    "Carrier Origin total flight yield premium",
    "Carrier Origin exc. ULCC total yield premium",
    "Carrier Origin exc. ULCC total flight yield premium",
    "Carrier Origin metro total yield premium",
    "Carrier Origin metro total flight yield premium",
    "Carrier Origin metro exc. ULCC total yield premium",
    "Carrier Origin metro exc. ULCC total flight yield premium",
    "Origin metro total yield",
    "Dest metro total yield",
    "Nonstop miles",
    "Yield miles (1000)",
    "Distance bucket",
    "Distance bucket total yield",
    "Distance total yield premium",
    "Distance total flight yield premium",
    "Market's distance total yield premium",
    "Carrier origin distance total flight yield premium",
    "Carrier origin average yield premium",
    "Metro distance bucket",
    "Metro distance bucket total yield",
    "Metro distance total yield premium",
    "Metro distance total flight yield premium",
    "Metro's distance total yield premium",
)
# The headers as snake_case DataFrame column names: "Market's distance ..." becomes markets_distance_...
COLUMNS = tuple(
    "_".join(re.findall(r"[a-z0-9]+", header.lower().replace("'", "")))
    for header in HEADERS
)
SORT_ORDER = ("origin_metro", "destination_metro", "carrier", "origin", "destination")

# Escape quotes by doubling them, as in standard CSV, and preserve whitespace in padded codes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def validate_report_path(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the path does not end in ``.csv`` or contains anything other than a previous report."""
    if not path.endswith(".csv"):
        raise ValueError(f"The report path must end in .csv: {path}")
    if not _is_safe_to_overwrite(spark, path):
        raise ValueError(
            f"The report path holds something other than an earlier report: {path}"
        )


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report to the folder ``path``, overwriting any previous one. Nulls are written as empty cells.

    Every part file has a header, and reading the parts in name order gives the rows in ``SORT_ORDER``. Sorting
    scans the input twice, so pass a materialized DataFrame.
    """
    validate_report_path(report.sparkSession, path)
    report.select(*COLUMNS).orderBy(*SORT_ORDER).toDF(*HEADERS).write.csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report from CSV, restoring its DataFrame column names and types."""
    schema = ", ".join(
        f"`{header}` {'string' if column in SORT_ORDER else 'double'}"
        for header, column in zip(HEADERS, COLUMNS)
    )
    return spark.read.csv(
        filesystem.literal(path), schema, multiLine=True, **_CSV_OPTIONS
    ).toDF(*COLUMNS)


def _is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether the path is unused, or is a folder containing only Spark CSV output with the report's header."""
    file_names = [
        entry.rsplit("/", 1)[1]
        for entry in filesystem.glob(spark, f"{filesystem.literal(path)}/*")
    ]
    if filesystem.is_file(spark, path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, file_names)
    ):
        return False
    part_files = filesystem.list_data_files(spark, path)
    return not part_files or spark.read.text(filesystem.literal(part_files[0])).take(
        1
    ) == [(",".join(HEADERS),)]
