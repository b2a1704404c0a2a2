"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes the previous stage's output and the directory containing the other input tables. Every stage except
the last preserves its input columns, regardless of their names.

No stage fails on an individual row. Texts are never truncated, null text is treated as empty, and other nulls pass
through. Duplicate rows are kept or dropped together until the near-duplicate stage retains one of them. Ties are
broken by the lowest ``doc_id``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import byte_bpe
from farelens.llm.decontamination import drop_contaminated
from farelens.llm.frames import checkpoint_to_parquet
from farelens.llm.jaccard import drop_near_duplicates
from farelens.llm.labels import select_training_labels
from farelens.llm.line_dedup import dedup_lines
from farelens.llm.quality import drop_low_quality_documents
from farelens.llm.queries import BPE_RANKS_FILE
from farelens.llm.tables import read_table
from farelens.llm.tasks import to_utf8_bytes
from farelens.llm.vocabulary import resolve_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Nothing is dropped unless both classes have training examples."""
    return drop_low_quality_documents(
        docs, select_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences (keeping the first), drop documents with no lines left, and update ``n_chars``."""
    return dedup_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster (5-word shingles, Jaccard similarity >= 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark 13-grams. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and a round-trip flag. Null text is treated as empty."""
    tokenizer = byte_bpe.ByteBpeTokenizer.load(
        spark, resolve_tokenizer_path(BPE_RANKS_FILE)
    )
    texts = docs.select(
        "doc_id", "text", F.sha2(to_utf8_bytes("text"), 256).alias("text_sha256")
    )
    encoded = byte_bpe.encode_and_decode(
        texts, tokenizer, keep=["doc_id", "text_sha256"]
    )
    round_trips = F.sha2("decoded", 256) == F.col("text_sha256")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
