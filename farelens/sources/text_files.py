"""Read text files as DataFrames of lines. Large files are split into blocks and read in parallel."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from farelens.sources import filesystem
from farelens.storage import create_literal_table

# Matches the names of part files written by Spark and Hadoop.
_PART_FILE_PATTERN = re.compile(r"/part-([mr]-)?[0-9]{5}[^/]*\Z")


def list_files(spark: SparkSession, paths: Sequence[str]) -> dict[int, str]:
    """Resolve paths or glob patterns to files, keyed by an ID starting at 1. Duplicates are kept.

    A folder is expanded recursively, unless all of its files are named like ``part-00000``. It is then treated as
    one logical file, made up of its part files in name order.
    """
    if not paths:
        raise ValueError("At least one input file is needed")
    files = []
    for path in paths:
        matches = filesystem.glob(spark, filesystem.literal(path)) or filesystem.glob(
            spark, path
        )
        matched_files = [
            file
            for match in matches
            if not filesystem.is_hidden(match)
            for file in _list_files_recursively(spark, match)
        ]
        if not matched_files:
            raise FileNotFoundError(
                f"No input file at {path} (names that start with _ or . cannot be read)"
            )
        files += matched_files
    return dict(enumerate(files, start=1))


def scan_files(
    spark: SparkSession, files: Mapping[int, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``scan_blocks`` output for the given files and a lookup table from ``file_path`` to ``file_id``."""
    parts = [
        (file_id, part)
        for file_id, path in files.items()
        for part in filesystem.list_data_files(spark, path)
    ]
    lookup_rows = [
        {"file_id": file_id, "file_path": filesystem.to_file_uri(spark, part)}
        for file_id, part in parts
    ]
    lines = scan_blocks(
        spark.read, sorted({filesystem.literal(part) for _, part in parts})
    )
    return lines, create_literal_table(
        spark, lookup_rows, "file_id bigint, file_path string"
    )


def scan_blocks(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines in batch or streaming mode, tagging each with its file path and block start offset."""
    return reader.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def with_block_positions(lines: DataFrame) -> DataFrame:
    """Add a ``place`` column of row positions that are consecutive within each block.

    Positions are comparable only within a single scan, because another scan may split the files differently.
    """
    return lines.withColumn("place", F.monotonically_increasing_id())


def _list_files_recursively(spark: SparkSession, path: str) -> list[str]:
    if filesystem.is_file(spark, path):
        return [path]
    children = filesystem.list_data_files(spark, path)
    if children and all(map(_PART_FILE_PATTERN.search, children)):
        return [path]
    if any(map(_PART_FILE_PATTERN.search, children)):
        raise ValueError(
            f"{path} mixes the parts of one file with other files; give each its own folder"
        )
    return [
        file for child in children for file in _list_files_recursively(spark, child)
    ]
