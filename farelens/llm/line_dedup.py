"""Line-level deduplication that removes later copies of repeated runs, using only built-in DataFrame operations.

Each document is encoded as a sequence of line ids. A suffix array over those ids finds, at every line, the longest
run that occurred earlier, either in a document with a lower ``doc_id`` or in the same document. Only runs that meet
the minimum length are removed, so a short line that repeats by chance is kept unless its neighbours repeat with it.

Lines are split on line feeds, trimmed of spaces, tabs and carriage returns, and compared by a 128-bit hash.
Blank lines neither count toward a run nor break it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import (
    broadcast_if_small,
    document_key,
    to_keyed_rows,
    checkpoint_to_parquet,
)
from farelens.llm.suffix_array import SuffixArray, add_prefix_sum

MIN_CHARS = 30
MIN_LINES = 1


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Find the maximal runs of at least ``min_lines`` lines and ``min_chars`` characters that occurred earlier.

    Returns the key ``doc``, ``first_line`` and ``last_line`` (zero-based, including blank lines), ``n_lines`` (run
    length), ``new_lines`` (lines not covered by the previous run) and ``doc_lines`` (non-blank lines in the document).
    """
    lines = _find_repeated_lines(docs)
    matches = SuffixArray.build(
        lines.withColumn("tied", F.lit(True))
    ).longest_earlier_matches()
    # Keep only the longest match ending on each line, since it contains the others.
    maximal_matches = matches.groupBy(
        (F.col("pos") + F.col("depth") - 1).alias("last")
    ).agg(F.min("pos").alias("pos"))
    run_ends = lines.selectExpr(
        "pos AS last", "line AS last_line", "chars_before + chars AS chars_through"
    )
    n_lines = F.col("last") - F.col("pos") + 1
    prev_run_end = F.lag("last").over(Window.partitionBy("doc").orderBy("pos"))
    return (
        maximal_matches.join(run_ends, "last")
        .join(lines, "pos")
        .filter(
            (n_lines >= min_lines)
            & (F.col("chars_through") - F.col("chars_before") >= min_chars)
        )
        .select(
            "doc",
            F.col("line").alias("first_line"),
            "last_line",
            n_lines.alias("n_lines"),
            F.least(n_lines, F.col("last") - prev_run_end).alias("new_lines"),
            "doc_lines",
        )
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = MIN_LINES,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by ``find_repeated_runs`` from ``text``, preserving all other columns.

    ``drop_emptied`` drops documents that had lines and lost all of them. ``count_as`` names a column to add or
    replace with the number of non-blank lines deleted.

    The first occurrence of every line is kept. Texts without repeated runs, including null and empty ones, are
    unchanged. Rows with the same id and text are treated as one document and get the same result. Null ids sort
    first, and different texts with the same id are ordered by hash. Empty input gives empty output.
    """
    deletions = (
        find_repeated_runs(docs, min_chars, min_lines)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("first_line")).alias("firsts"),
            F.sort_array(F.collect_list("last_line")).alias("lasts"),
            F.sum("new_lines").alias("deleted"),
            (F.sum("new_lines") == F.max("doc_lines")).alias("emptied"),
        )
    )
    joined_df = to_keyed_rows(docs).join(
        broadcast_if_small(
            checkpoint_to_parquet(deletions, "cuts"), 2 + F.size("firsts") / 4
        ),
        "doc",
        "left",
    )
    if drop_emptied:
        joined_df = joined_df.filter("emptied IS NOT TRUE")

    retained_ranges = F.zip_with(
        F.array_prepend("lasts", -1),
        F.array_append("firsts", F.size("lines")),
        lambda prev_end, next_start: F.when(
            next_start - prev_end > 1, F.sequence(prev_end + 1, next_start - 1)
        ).otherwise(F.array()),
    )
    deduped_text = F.array_join(
        F.transform(
            F.flatten(retained_ranges), lambda line_number: F.get("lines", line_number)
        ),
        "\n",
    )
    row = F.col("row").withField("text", F.coalesce(deduped_text, "row.text"))
    if count_as:
        row = row.withField(count_as, F.coalesce("deleted", F.lit(0)))
    split_df = joined_df.withColumn(
        "lines", F.when(F.col("firsts").isNotNull(), F.split("row.text", "\n"))
    )
    return split_df.select(row.alias("row")).select("row.*")


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, ranked by line id and numbered in corpus order.

    A unique line cannot be part of a repeated run, so it acts as a sequence boundary and is dropped.
    """
    lines = checkpoint_to_parquet(_explode_line_ids(docs), "lines")
    repeated_ids = (
        lines.groupBy("line_id").agg(F.count("*").alias("size")).filter("size > 1")
    )
    ranks = add_prefix_sum(
        repeated_ids, [], "line_id", F.shiftright("line_id.high", 52)
    )
    sequence_window = Window.partitionBy("doc", F.col("pos") - F.col("ordinal"))
    cumulative_window = sequence_window.orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    indexed_lines = (
        lines.join(ranks.select("line_id", F.col("smaller").alias("rank")), "line_id")
        .drop("line_id")
        .repartitionByRange("doc")
        .distinct()
        .sortWithinPartitions("doc", "ordinal")
        .withColumn("pos", F.monotonically_increasing_id())
        .withColumns(
            {
                "start": F.min("pos").over(sequence_window),
                "end": F.max("pos").over(sequence_window) + 1,
                "chars_before": F.sum("chars").over(cumulative_window) - F.col("chars"),
            }
        )
    )
    return checkpoint_to_parquet(indexed_lines, "repeated-lines")


def _explode_line_ids(docs: DataFrame) -> DataFrame:
    """Explode documents into one narrow row per non-blank line; ``ordinal`` skips blank lines."""
    line_structs = F.transform(
        F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))),
        lambda line, line_number: F.struct(
            line_number.alias("line"),
            F.struct(
                F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
            ).alias("line_id"),
            F.length(line).alias("chars"),
        ),
    )
    line_arrays_df = docs.select(
        document_key().alias("doc"),
        F.filter(line_structs, lambda line: line["chars"] > 0).alias("all"),
    )
    # posexplode_outer stops Spark from evaluating the array a second time for an emptiness filter.
    lines = line_arrays_df.select(
        "doc",
        F.size("all").alias("doc_lines"),
        F.posexplode_outer("all").alias("ordinal", "one"),
    )
    return lines.filter("ordinal IS NOT NULL").select(
        "doc", "doc_lines", "ordinal", "one.*"
    )
