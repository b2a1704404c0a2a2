"""Jobs for raw CSV files stored as a table of lines. For files on disk, see ``sources.ticket_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import facts
from farelens.sources.tables import read_table, read_tickets
from farelens.sources.ticket_csv import ParsedFiles, parse_lines


def scan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw lines into typed ticket records, treating each file as one source."""
    return _parse_csv_lines(spark, folder).tickets()


def check_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each raw file's missing columns and its counts of tickets, malformed lines and off-period records.

    Use this to validate files before a run. A rejected or misdated file changes every daily rate, so it is cheaper
    to catch it here than in the report.
    """
    return _parse_csv_lines(spark, folder).file_checks()


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines with their raw text and rejection reason, to send back to the data provider."""
    return _parse_csv_lines(spark, folder).quarantine()


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union the loaded tickets with those parsed from the raw files, to analyse both together."""
    return facts.union_sources(read_tickets(spark, folder), scan_tickets(spark, folder))


def _parse_csv_lines(spark: SparkSession, folder: str) -> ParsedFiles:
    return parse_lines(read_table(spark, folder, "csv_lines"))
