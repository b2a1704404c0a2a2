"""Detect and remove training documents that contain benchmark text, using the positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.frames import exclude_documents
from farelens.llm.positional_index import PositionalIndex, words

WINDOW_WORDS = 13
HIT_THRESHOLD_PERCENT = 5


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one phrase per sliding window of ``window_words`` words. A shorter item yields a single phrase."""
    items = benchmark.select(
        F.col("item_id").alias("phrase_id"), words("text").alias("words")
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(start_positions))
    return windows.select(
        "phrase_id", F.slice("words", "start", window_words).alias("terms")
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Count the words in each indexed document that are covered by matching benchmark windows.

    Returns ``doc``, ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` of the matching items, and
    ``contaminated``, which is true if ``n_hit`` is positive and at least ``threshold_percent`` of ``n_words``.
    ``slop`` is the maximum number of inserted words allowed in a match.

    Null or empty text has no words, in both documents and items. Each indexed row yields one output row, including
    duplicates and rows with null ids. Items with null ids count towards ``n_hit`` but are omitted from ``item_ids``;
    duplicate item ids are listed once. An empty benchmark produces no matches. Other columns are ignored.
    """
    doc_key_cols = ["shard", "doc_no"]
    preceding_rows = (
        Window.partitionBy(*doc_key_cols)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.greatest(F.max("last").over(preceding_rows), F.col("first") - 1)
    hits = (
        index.find(build_benchmark_windows(benchmark, window_words), slop)
        .withColumn("newly_hit", F.greatest(F.col("last") - covered_until, F.lit(0)))
        .groupBy(*doc_key_cols)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(hits, doc_key_cols, "left").select(
        "doc",
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = HIT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination``, preserving all columns."""
    contamination = measure_contamination(
        PositionalIndex.build(docs), benchmark, window_words, threshold_percent
    )
    return exclude_documents(docs, contamination.filter("contaminated"))
