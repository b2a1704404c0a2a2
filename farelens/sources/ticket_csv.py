"""Parse quarterly ticket CSV files: map columns by header name, cast them, and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.csv_fields import (
    clean_line,
    has_unclosed_quote,
    split_fields,
    unquote,
)
from farelens.keys import PERIOD_KEY, RECORD_COLUMNS
from farelens.operators.lookup import LookupTable, join_lookup
from farelens.sources import filesystem
from farelens.sources.tables import RECORD_SCHEMA, nan_as_null
from farelens.sources.text_files import scan_files, with_block_positions

log = logging.getLogger(__name__)

# Required CSV columns, as (header name, output column, data type).
REQUIRED_COLUMNS = (
    ("YEAR", "ticket_year", "int"),
    ("QUARTER", "ticket_quarter", "int"),
    ("ORIGIN", "origin", "string"),
    ("DEST", "dest", "string"),
    ("TICKET_CARRIER", "carrier", "string"),
    ("PASSENGERS", "passengers", "double"),
    ("MARKET_FARE", "market_fare", "double"),
    ("NONSTOP_MILES", "miles", "double"),
)
# Null markers for numeric columns only. They don't apply to code columns because NA is a valid carrier code.
NUMERIC_NULL_VALUES = ("", "NA", "N/A", "NULL", "NaN")
NUMBER_PATTERNS = {"int": r"\A-?[0-9]++\z", "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z"}

# The first line of a later part file counts as a header if it contains at least this many required column names.
_MIN_HEADER_MATCHES = 3

# For line rows, "place" is the position within the block. For rows of kind "block", it is the offset that converts
# positions to line numbers, and "header_line" identifies the header. "skipped" rows only record ignored positions.
STORED_SCHEMA = (
    f"file_id bigint, file_path string, block_start bigint, place bigint, header_line bigint, {RECORD_SCHEMA}, "
    "fault string, line_text string, kind string"
)
_BLOCK_KEY = ["file_id", "file_path", "block_start"]


@dataclass(frozen=True)
class ParsedFiles:
    """The non-empty lines of a set of files, classified by ``kind`` as header, ticket or bad.

    A file with missing required columns is rejected. Only its header is kept, with those columns listed in ``fault``.
    """

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ParsedFiles:
        """Read the output of ``parse_and_write_blocks`` from ``path``."""
        return cls.from_stored(
            spark.read.schema(STORED_SCHEMA).parquet(filesystem.literal(path))
        )

    @classmethod
    def from_stored(cls, stored_df: DataFrame) -> ParsedFiles:
        """Assign each stored line its 1-based ``line_no`` within its file, without shuffling the lines."""
        offsets_df = stored_df.filter("kind = 'block'").selectExpr(
            *_BLOCK_KEY, "place AS shift", "header_line"
        )
        data_df = join_lookup(
            stored_df.filter("kind IN ('ticket', 'bad')").drop("header_line"),
            offsets_df,
            _BLOCK_KEY,
        )
        data_df = data_df.withColumn("line_no", F.expr("place + shift")).filter(
            "line_no IS DISTINCT FROM header_line"
        )
        headers_df = stored_df.filter("kind = 'header'").withColumnRenamed(
            "header_line", "line_no"
        )
        columns = [
            "file_id",
            "file_path",
            "line_no",
            *RECORD_COLUMNS,
            "fault",
            "line_text",
            "kind",
        ]
        return cls(data_df.select(columns).union(headers_df.select(columns)))

    def records(self) -> DataFrame:
        """Return the successfully parsed data lines as typed records."""
        return self.lines.filter("kind = 'ticket'").select(
            "file_id", "line_no", *RECORD_COLUMNS
        )

    def tickets(self) -> DataFrame:
        """Return the records as a ticket table, using ``file_id`` as the ``source_id``."""
        return self.records().withColumnRenamed("file_id", "source_id")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their file, raw text and parse error."""
        return self.lines.filter("kind = 'bad'").drop("kind", *RECORD_COLUMNS)

    def rejected_files(self) -> DataFrame:
        """Return the files that lack required columns, with their ``missing_columns``."""
        headers_df = self.lines.filter("kind = 'header' AND fault IS NOT NULL")
        return headers_df.drop("kind", *RECORD_COLUMNS).withColumnRenamed(
            "fault", "missing_columns"
        )

    def log_faults(self) -> None:
        """Log one warning for each stored file that was rejected or has malformed lines."""
        grouped_errors = self.lines.filter(
            "kind <> 'ticket' AND fault IS NOT NULL"
        ).groupBy("file_path", "kind")
        for path, kind, line_count, error in grouped_errors.agg(
            F.count("*"), F.min("fault")
        ).collect():
            if kind == "header":
                log.warning("Rejected %s: it lacks %s", path, error)
            else:
                log.warning("Quarantined %d lines of %s", line_count, path)

    def file_checks(self) -> DataFrame:
        """Return each file's line counts, period and status (missing_columns, empty, mixed_periods or ok)."""
        counts_df = self.lines.groupBy(
            "file_id",
            "kind",
            "ticket_year",
            "ticket_quarter",
            F.expr("if(kind = 'header', fault, NULL) AS missing"),
        ).agg(
            F.count("*").alias("lines"),
            F.expr("min(if(kind = 'ticket', line_no, NULL)) AS first_ticket"),
        )
        file_stats_df = counts_df.groupBy("file_id").agg(
            F.max("missing").alias("missing_columns"),
            F.expr("sum(if(kind = 'ticket', lines, 0)) AS ticket_count"),
            F.expr("sum(if(kind = 'bad', lines, 0)) AS bad_line_count"),
            F.min_by("ticket_year", "first_ticket").alias("period_year"),
            F.min_by("ticket_quarter", "first_ticket").alias("period_quarter"),
            F.expr("coalesce(min_by(lines, first_ticket), 0) AS in_period"),
        )
        status = (
            F.when(F.col("missing_columns").isNotNull(), "missing_columns")
            .when(F.col("ticket_count") == 0, "empty")
            .when(F.col("ticket_count") > F.col("in_period"), "mixed_periods")
            .otherwise("ok")
        )
        return file_stats_df.select(
            "file_id",
            status.alias("status"),
            "missing_columns",
            "ticket_count",
            "bad_line_count",
            *PERIOD_KEY,
            F.expr("ticket_count - in_period AS off_period_count"),
        )


def load_ticket_files(
    spark: SparkSession, paths_by_id: Mapping[int, str], output_path: str
) -> ParsedFiles:
    """Parse the given files and write them to the new directory ``output_path``. See ``text_files.list_files``."""
    blocks_df, file_ids_df = scan_files(spark, paths_by_id)
    checked_id = F.coalesce(
        "file_id",
        F.raise_error(F.concat(F.lit("Read a file that is not listed: "), "file_path")),
    )
    parse_and_write_blocks(
        blocks_df,
        lambda df: df.join(file_ids_df, "file_path", "left").withColumn(
            "file_id", checked_id
        ),
        output_path,
    )
    parsed_files = ParsedFiles.read(spark, output_path)
    parsed_files.log_faults()
    return parsed_files


def parse_and_write_blocks(
    blocks_df: DataFrame,
    add_file_id: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> None:
    """Parse the output of ``scan_blocks`` and write typed tickets, raw malformed lines and headers to a new directory.

    One scan finds the headers and a second parses. Data lines are never sorted or shuffled, and their raw text is
    kept only if they are malformed. ``add_file_id`` adds a ``file_id`` to a small DataFrame with a ``file_path``.
    Paths that share an ID are parts of one file. A part without its own header uses that of the previous part.
    """
    layout_lookup = LookupTable.of(_resolve_part_layouts(blocks_df, add_file_id))
    lines_df = layout_lookup.attach(
        _with_clean_text(with_block_positions(blocks_df)), ["file_path"]
    )
    kind_override = F.when(
        F.expr("text = '' OR missing_columns IS NOT NULL"), "skipped"
    )
    _parse_data_lines(
        lines_df, [*_BLOCK_KEY, "place"], kind_override
    ).write.partitionBy("kind").parquet(output_path)

    stored_df = blocks_df.sparkSession.read.schema(STORED_SCHEMA).parquet(
        filesystem.literal(output_path)
    )
    _build_block_and_header_rows(stored_df, layout_lookup.values).write.partitionBy(
        "kind"
    ).parquet(output_path, mode="append")


def parse_lines(lines_df: DataFrame) -> ParsedFiles:
    """Parse a DataFrame of ``file_id``, ``line_no`` and ``line_text``, using each file's own header."""
    layouts_df = _with_header_layout(
        _extract_headers(lines_df, "file_id", ["line_no"])
    ).withColumnRenamed("line_no", "header_line")
    is_header = F.expr("line_no = header_line")
    joined_df = join_lookup(
        _with_clean_text(lines_df), layouts_df.drop("header"), ["file_id"]
    )
    filtered_df = joined_df.filter(
        is_header | F.expr("missing_columns IS NULL AND text <> ''")
    )
    return ParsedFiles(
        _parse_data_lines(
            filtered_df, lines_df.drop("line_text").columns, F.when(is_header, "header")
        )
    )


def _with_clean_text(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("text", clean_line(F.col("line_text")))


def _parse_data_lines(
    lines_df: DataFrame, passthrough_cols: list[str], kind_override: Column
) -> DataFrame:
    """Parse lines joined with their layout and classify them as ticket or bad, unless ``kind_override`` is non-null."""
    is_ticket = F.expr("kind = 'ticket'")
    kind = F.coalesce(
        kind_override, F.when(F.col("fault").isNull(), "ticket").otherwise("bad")
    )
    return (
        lines_df.withColumn("fields", split_fields(F.col("text")))
        .withColumn(
            "cells",
            F.transform("places", lambda index: unquote(F.get("fields", index))),
        )
        .withColumn(
            "fault",
            F.when(kind_override.isNull(), _get_parse_error()).otherwise(
                F.col("missing_columns")
            ),
        )
        # The generator blocks predicate pushdown. A pushed-down filter on kind would parse each line again.
        .withColumn("kind", F.explode(F.array(kind)))
        .select(
            *passthrough_cols,
            *(
                F.when(
                    is_ticket,
                    F.expr(f"try_cast(nullif(cells[{index}], '') AS {data_type})"),
                ).alias(name)
                for index, (_, name, data_type) in enumerate(REQUIRED_COLUMNS)
            ),
            "fault",
            F.expr("if(kind IN ('header', 'bad'), line_text, NULL) AS line_text"),
            "kind",
        )
        .transform(nan_as_null)
    )


def _extract_headers(
    lines_df: DataFrame, file_col: str, order_cols: list[str]
) -> DataFrame:
    """Return each file's first non-empty line as ``header``, along with its value for the last of ``order_cols``.

    Aggregating a string column would make Spark sort all lines. Only required column names matter in a header, so
    lines that contain none are blanked and the few remaining strings are used as grouping keys. ``header`` is null
    if the file has only empty lines.
    """
    has_required_name = reduce(
        or_, (F.col("text").contains(header) for header, _, _ in REQUIRED_COLUMNS)
    )
    header = (
        F.when(has_required_name, F.col("text"))
        .when(F.col("text") != "", "")
        .alias("header")
    )
    *block_cols, position_col = order_cols
    candidates_df = (
        _with_clean_text(lines_df)
        .groupBy(file_col, *block_cols, header)
        .agg(F.min(position_col).alias(position_col))
    )
    first_line = F.min_by(
        F.struct("header", position_col),
        F.struct(F.col("header").isNull(), *order_cols),
    )
    return (
        candidates_df.groupBy(file_col)
        .agg(first_line.alias("first"))
        .select(file_col, "first.*")
    )


def _with_header_layout(headers_df: DataFrame) -> DataFrame:
    """Add each header's field count (``width``), required column indexes (``places``) and ``missing_columns``."""
    header_names = _parse_header_names()
    required_names = F.lit([header for header, _, _ in REQUIRED_COLUMNS])
    return headers_df.select(
        "*",
        F.size(header_names).alias("width"),
        F.nullif(
            F.array_join(F.array_except(required_names, header_names), ","), F.lit("")
        ).alias("missing_columns"),
        F.transform(
            required_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        ).alias("places"),
    )


def _parse_header_names() -> Column:
    return F.transform(split_fields(F.coalesce("header", F.lit(""))), unquote)


def _resolve_part_layouts(
    blocks_df: DataFrame, add_file_id: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the column layout of each part file, and whether it has its own header (``headed``)."""
    path_window = Window.partitionBy("file_id").orderBy("file_path")
    non_empty_first_window = Window.partitionBy("file_id").orderBy(
        F.col("header").isNull(), "file_path"
    )
    matched_names = F.array_intersect(
        _parse_header_names(), F.lit([header for header, _, _ in REQUIRED_COLUMNS])
    )
    return _with_header_layout(
        add_file_id(
            _extract_headers(
                with_block_positions(blocks_df), "file_path", ["block_start", "place"]
            ).drop("place")
        )
        .withColumn(
            "headed",
            (F.row_number().over(non_empty_first_window) == 1)
            | (F.size(matched_names) >= _MIN_HEADER_MATCHES),
        )
        .withColumn(
            "header",
            F.last(F.when(F.col("headed"), F.col("header")), ignorenulls=True).over(
                path_window
            ),
        )
    )


def _build_block_and_header_rows(
    stored_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Build the block and header rows. A line number is the position in a block plus earlier blocks' line counts."""
    block_stats_df = stored_df.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("lines"),
        F.max("place").alias("last_place"),
        F.expr("min(if(kind = 'skipped', NULL, place)) AS first_filled"),
    )
    block_window = Window.partitionBy("file_id").orderBy("file_path", "block_start")
    part_window = Window.partitionBy("file_id", "file_path")
    return (
        block_stats_df.join(layouts_df, ["file_id", "file_path"])
        .withColumn("place", F.sum("lines").over(block_window) - F.col("last_place"))
        .withColumn(
            "header_line",
            F.min(F.expr("if(headed, first_filled + place, NULL)")).over(part_window),
        )
        .withColumn(
            "kind",
            F.expr(
                "explode(if(headed AND block_start = 0, array('block', 'header'), array('block')))"
            ),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "place",
            "header_line",
            "missing_columns AS fault",
            "header AS line_text",
            "kind",
        )
    )


def _get_parse_error() -> Column:
    """Return a column with the parse error for a data line, or null if the line is valid."""
    error = F.when(has_unclosed_quote(F.col("text")), "unbalanced quotes")
    error = error.when(F.expr("size(fields) > width"), "more fields than the header")
    for index, (header, _, data_type) in enumerate(REQUIRED_COLUMNS):
        if data_type in NUMBER_PATTERNS:
            cell = F.expr(f"cells[{index}]")
            is_valid_number = cell.rlike(NUMBER_PATTERNS[data_type])
            if data_type == "int":
                is_valid_number &= cell.try_cast(data_type).isNotNull()
            error = error.when(
                ~(is_valid_number | cell.isin(*NUMERIC_NULL_VALUES)),
                f"{header} is not a valid number",
            )
    return error
