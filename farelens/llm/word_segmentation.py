"""Segment concatenated names such as ``cheapflights`` into words, using Viterbi decoding with a unigram model.

The word counts stay in a DataFrame: each name is joined with the counts of its own substrings, so the vocabulary
does not have to fit in memory or be truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import checkpoint_to_parquet
from farelens.llm.tasks import split_batches, map_batches

MAX_WORD_LENGTH = 24
# Each letter of an unknown word is modeled as a uniform draw from 26 letters.
_UNKNOWN_LETTER_LOG_PROB = -math.log(26)
_NAME_CHUNK_BYTES = 2**15


def extract_letter_runs(text: Column) -> Column:
    """Extract the lowercased runs of letters from a text. Null gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``word`` and ``count`` over the ``text`` column, for words of up to ``MAX_WORD_LENGTH`` letters."""
    words = texts.select(F.explode(extract_letter_runs(F.col("text"))).alias("word"))
    return words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def find_best_split(name: str, word_counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``. Ties go to the one with the longest last word."""
    word_penalty = -math.log(total + 2)
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, length = max(
            (best_scores[start] + _log_count(name[start:end], word_counts), end - start)
            for start in range(max(end - MAX_WORD_LENGTH, 0), end)
        )
        best_scores.append(score + word_penalty)
        backpointers.append(end - length)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into ``words`` using ``word_counts`` (``word``, ``count``)."""
    valid_counts = word_counts.filter("word IS NOT NULL AND count > 0")
    vocabulary = checkpoint_to_parquet(
        valid_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    total = vocabulary.agg(F.sum("count")).first()[0] or 0
    # Hash collisions on the join key are harmless: colliding names just get each other's known words as well.
    keyed_names = checkpoint_to_parquet(
        names.filter("name != ''")
        .select(F.xxhash64("name").alias("key"), "name")
        .distinct(),
        "names",
    )
    known_words = (
        map_batches(keyed_names, _emit_substrings, "key bigint, word string")
        .join(vocabulary, "word")
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "count")).alias("known"))
    )
    lattices = keyed_names.join(known_words, "key", "left").select("name", "known")
    return map_batches(
        lattices, partial(_split_names, total), "name string, words array<string>"
    )


def _log_count(word: str, word_counts: Mapping[str, int]) -> float:
    return (
        math.log(word_counts[word])
        if word in word_counts
        else _UNKNOWN_LETTER_LOG_PROB * len(word)
    )


def _emit_substrings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _NAME_CHUNK_BYTES):
        substrings = {
            (key, name[start:end])
            for key, name in zip(chunk["key"].to_pylist(), chunk["name"].to_pylist())
            for end in range(1, len(name) + 1)
            for start in range(max(end - MAX_WORD_LENGTH, 0), end)
        }
        yield pa.record_batch(
            list(map(pa.array, zip(*substrings))), names=["key", "word"]
        )


def _split_names(
    total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = [
            find_best_split(
                row["name"],
                {entry["word"]: entry["count"] for entry in row["known"] or ()},
                total,
            )
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            {"name": batch["name"], "words": pa.array(splits, pa.list_(pa.string()))}
        )
