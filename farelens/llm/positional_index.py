"""A positional inverted index over documents, with exact phrase and proximity search.

The index is partitioned by document: a shard covers a few megabytes of text and has its own posting list for each
term. Building it therefore needs no shuffle, and posting list length is bounded by shard size even for common terms.
A phrase is routed only to shards containing its rarest term, where its posting lists are intersected shortest first.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.frames import (
    broadcast_if_small,
    document_key,
    coalesce_small_partitions,
    checkpoint_to_parquet,
)
from farelens.llm.tasks import (
    split_batches,
    map_batches,
    offsets,
    pack_binary_array,
    coalesce_batches,
    to_utf8_bytes,
)
from farelens.storage import new_scratch_path

SHARD_BYTES = 8 * 2**20
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_WORD_BYTE = np.array(
    [re.fullmatch(WORD_PATTERN, chr(byte)) is not None for byte in range(256)]
)
# Each row is either a posting list (``positions`` are delta-encoded 32-bit integers) or document metadata.
_INDEX_SCHEMA = (
    "shard bigint, term binary, occurrences bigint, positions binary, "
    "doc_no bigint, doc struct<doc_id: bigint, text_hash: bigint>, n_words bigint"
)
# Sentinel term that never matches a word. Its posting list holds the start position of each document in the shard.
_DOCUMENT_STARTS_TERM = b""
_DELTA_DTYPE = np.dtype("<u4")


def words(text: str) -> Column:
    """Tokenize a text column using the same rules as the index. Null text yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index. Each input row is one document, identified by (``shard``, ``doc_no``)."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> PositionalIndex:
        """Index all words in ``text`` into a new Parquet table, by default in the shared scratch directory."""
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "postings")
        texts = coalesce_small_partitions(docs, 2 * shard_bytes).select(
            document_key().alias("doc"), to_utf8_bytes("text")
        )
        shards = map_batches(
            texts, partial(_build_index_shards, shard_bytes=shard_bytes), _INDEX_SCHEMA
        )
        shards.write.parquet(path, compression="zstd")
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Return ``shard``, ``doc_no``, the ``doc`` key and ``n_words`` for each document."""
        return self.table.filter("doc_no IS NOT NULL").select(
            "shard", "doc_no", "doc", "n_words"
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases`` (``phrase_id``, ``terms``) that lie within a single document.

        Terms must appear in order with at most ``slop`` intervening words in total, so 0 requires an exact match.
        For each start position, the shortest match is returned as ``phrase_id``, ``shard``, ``doc_no`` and the 0-based
        word positions ``first`` and ``last``. Several phrases may share an id. Duplicate rows count once, and a
        phrase with no terms has no matches.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        valid_phrases = phrases.filter(F.forall("terms", lambda term: term != ""))
        distinct_phrases = checkpoint_to_parquet(
            valid_phrases.select(
                "phrase_id", F.col("terms").cast("array<binary>")
            ).distinct(),
            "phrases",
        )
        phrase_terms = distinct_phrases.withColumn("term", F.explode("terms"))
        term_weight = 1 + F.length("term") / 32

        query_terms = distinct_phrases.select(
            F.explode(F.array_append("terms", F.lit(_DOCUMENT_STARTS_TERM))).alias(
                "term"
            )
        ).distinct()
        postings = self.table.join(
            broadcast_if_small(
                checkpoint_to_parquet(query_terms, "terms"), term_weight
            ),
            "term",
            "left_semi",
        )
        term_counts = checkpoint_to_parquet(
            postings.groupBy("term").agg(F.sum("occurrences").alias("total")),
            "term-totals",
        )
        rarest_terms = (
            phrase_terms.join(
                broadcast_if_small(term_counts, term_weight), "term", "left"
            )
            .groupBy("phrase_id", "terms")
            .agg(F.min_by("term", F.coalesce("total", F.lit(0))).alias("term"))
        )
        routed_phrases = rarest_terms.join(
            postings.select("term", "shard"), "term"
        ).drop("term")

        # Sort so that a task loads each shard's posting lists before streaming the phrases routed to that shard.
        combined_df = postings.select("shard", "term", "positions").unionByName(
            routed_phrases, allowMissingColumns=True
        )
        sorted_df = combined_df.repartition("shard").sortWithinPartitions(
            "shard", F.col("term").isNull()
        )
        schema = (
            "phrase_id bigint, shard bigint, doc_no bigint, first bigint, last bigint"
        )
        return map_batches(
            sorted_df,
            lambda batches: coalesce_batches(_search_shards(batches, slop)),
            schema,
        )


def _build_index_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk_idx, chunk in enumerate(split_batches(batches, shard_bytes)):
        tokens, doc_offsets = _tokenize(chunk.column(1).to_pylist())
        terms = tokens.dictionary_encode()
        term_ids = terms.indices.to_numpy().astype(np.int64)
        positions_by_term = (
            np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
        )
        positions = np.concatenate([positions_by_term, doc_offsets[:-1]])
        lengths = np.append(np.bincount(term_ids), chunk.num_rows)
        posting_offsets = offsets(lengths)
        deltas = np.diff(positions, prepend=0)
        deltas[posting_offsets[:-1]] = positions[posting_offsets[:-1]]

        postings = {
            "term": pa.concat_arrays(
                [terms.dictionary, pa.array([_DOCUMENT_STARTS_TERM])]
            ),
            "occurrences": lengths,
            "positions": pack_binary_array(
                deltas.astype(_DELTA_DTYPE), posting_offsets
            ),
        }
        documents = {
            "doc_no": np.arange(chunk.num_rows),
            "doc": chunk["doc"],
            "n_words": np.diff(doc_offsets),
        }
        rows = pa.concat_tables(
            [pa.table(postings), pa.table(documents)], promote_options="default"
        )
        shard_ids = np.full(
            rows.num_rows, TaskContext.get().partitionId() << 32 | chunk_idx
        )
        yield from rows.add_column(0, "shard", pa.array(shard_ids)).to_batches()


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens of all texts as one flat array, and each text's offset into that array."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    text_starts = offsets([len(text) + 1 for text in texts])
    return pack_binary_array(data[in_word], offsets(ends - starts)), np.searchsorted(
        starts, text_starts
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], slop: int
) -> Iterator[pa.RecordBatch]:
    current_shard, postings = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != current_shard:
                current_shard, postings = row["shard"], {}
            if row["term"] is not None:
                postings[row["term"]] = np.cumsum(
                    np.frombuffer(row["positions"], _DELTA_DTYPE), dtype=np.int64
                )
            elif all(term in postings for term in row["terms"]):
                first, last = _intersect_postings(
                    [postings[term] for term in row["terms"]], slop
                )
                if len(first):
                    yield _map_matches_to_documents(
                        row, first, last, postings[_DOCUMENT_STARTS_TERM]
                    )


def _intersect_postings(
    postings: Sequence[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last positions of each phrase match, given the sorted positions of each term."""
    rarest_offset, *other_offsets = sorted(
        range(len(postings)), key=lambda offset: len(postings[offset])
    )
    first = np.unique(
        np.subtract.outer(
            postings[rarest_offset] - rarest_offset,
            np.arange(slop + 1 if rarest_offset else 1),
        )
    )
    for offset in other_offsets:
        allowed_slop = slop if offset else 0
        first = first[
            _next_position(postings[offset], first + offset)
            <= first + offset + allowed_slop
        ]
        if not len(first):
            return first, first
    last = first
    for positions in postings[1:]:
        last = _next_position(positions, last + 1)
    within_slop = last - first < len(postings) + slop
    return first[within_slop], last[within_slop]


def _next_position(positions: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(positions, min_positions)
    return np.where(
        indices < len(positions), positions.take(indices, mode="clip"), 2**62
    )


def _map_matches_to_documents(
    phrase: dict, first: np.ndarray, last: np.ndarray, doc_starts: np.ndarray
) -> pa.RecordBatch:
    doc_no = np.searchsorted(doc_starts, last, side="right") - 1
    within_doc = first >= doc_starts[doc_no]
    doc_no = doc_no[within_doc]
    return pa.record_batch(
        {
            "phrase_id": pa.repeat(
                pa.scalar(phrase["phrase_id"], pa.int64()), len(doc_no)
            ),
            "shard": np.full(len(doc_no), phrase["shard"]),
            "doc_no": doc_no,
            "first": first[within_doc] - doc_starts[doc_no],
            "last": last[within_doc] - doc_starts[doc_no],
        }
    )
