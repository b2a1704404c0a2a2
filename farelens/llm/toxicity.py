"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

A text's features are the set of its hashed words, word n-grams and skip-grams. Each feature has its own learning
rate, and L1 regularization keeps all but a few weights at exactly zero, so the broadcast model is small.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farelens.llm.frames import broadcast_if_small, checkpoint_to_parquet
from farelens.llm.hashing import combine_hashes
from farelens.llm.labels import deduplicate_labels, probability
from farelens.llm.tasks import (
    split_batches,
    map_batches,
    map_values,
    decode_strings,
    to_utf8_bytes,
)

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
# Large enough to amortize NumPy call overhead, small enough to keep the intermediate arrays small.
SCORING_CHUNK_BYTES = 2**17
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATORS_TO_SPACES = re.sub(rb"[^\x80-\xff\w]", b" ", bytes(range(256)))


def hash_words(text: str) -> np.ndarray:
    """Hash each case-folded run of letters, digits and underscores, preserving text order."""
    # Replacing separators with spaces and splitting is much faster than matching and encoding each word.
    casefolded = text.casefold()
    if not casefolded.isascii():
        casefolded = _NON_ASCII_SEPARATOR.sub(" ", casefolded)
    words = casefolded.encode().translate(_ASCII_SEPARATORS_TO_SPACES).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher for words, n-grams of up to ``longest`` words, and skip-grams that skip up to ``skips`` words.

    Words use the lower half of the ``2**bits`` feature indices, so they never collide with the far more numerous
    n-grams and skip-grams. One extra index at the end is reserved for the intercept.
    """

    longest: int = 2
    skips: int = 2
    bits: int = 24
    combination_value: float = 0.25

    def __post_init__(self) -> None:
        if not 2 <= self.bits <= 26:
            raise ValueError("bits must lie between 2 and 26")

    @property
    def size(self) -> int:
        return 2**self.bits + 1

    def coordinates(self, text: str) -> np.ndarray:
        """Return the sorted, distinct feature indices of a text."""
        indices_by_kind = [indices for _, indices in self.by_kind(hash_words(text))]
        return _sorted_unique(
            np.concatenate([*indices_by_kind, [self.size - 1]], dtype=np.int32)
        )

    def by_kind(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram type's first-to-last word offset and its feature index at each start position."""
        shift = np.uint64(65 - self.bits)
        upper_half = 2 ** (self.bits - 1)
        yield 0, (word_hashes >> shift).astype(np.intp)
        ngram_hashes = word_hashes
        for offset in range(1, self.longest):
            ngram_hashes = combine_hashes(ngram_hashes[:-1], word_hashes[offset:])
            yield offset, (ngram_hashes >> shift).astype(np.intp) + upper_half
        for offset in range(2, self.skips + 2):
            skipgram_hashes = combine_hashes(
                ~word_hashes[:-offset], word_hashes[offset:]
            )
            yield offset, (skipgram_hashes >> shift).astype(np.intp) + upper_half

    def values(self, indices: np.ndarray) -> np.ndarray:
        """Return feature values. Multi-word features are scaled down so they need more evidence to get a weight."""
        return np.where(indices >> (self.bits - 1) == 1, self.combination_value, 1.0)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 3

    def learn(
        self, examples: Iterable[tuple[np.ndarray, int]], hasher: NgramHasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one update per example and return the indices and values of the non-zero weights."""
        # The accumulators z (adjusted gradients) and n (squared gradients) are interleaved in memory, but accessed
        # separately because NumPy indexes single columns much faster than rows.
        all_z, all_n = np.zeros((hasher.size, 2), np.float32).T
        for feature_indices, label in examples:
            indices = feature_indices.astype(np.intp)
            z, n = all_z[indices], all_n[indices]
            weights = self._weights(z, n)
            values = hasher.values(feature_indices)
            gradient = (probability(weights @ values) - label) * values
            updated_n = n + gradient**2
            all_z[indices] = (
                z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[indices] = updated_n
        active = np.flatnonzero((all_z > self.l1) | (all_z < -self.l1))
        return active, self._weights(all_z[active], all_n[active])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model that stores only the non-zero weights: at most ``grams.size``, and usually a few hundred."""

    grams: NgramHasher
    coordinates: np.ndarray
    weights: np.ndarray

    @cached_property
    def _contributions(self) -> np.ndarray:
        table = np.zeros(self.grams.size, np.float32)
        table[self.coordinates] = self.weights * self.grams.values(self.coordinates)
        return table

    def score(self, text: str | Iterable[str]) -> float | np.ndarray:
        """Return the toxicity probability of a text, or of each text in a batch. Batching is faster."""
        if isinstance(text, str):
            return float(self.score([text])[0])
        word_hashes = [hash_words(doc) for doc in text]
        num_features = self.grams.size
        if not word_hashes:
            return np.empty(0)
        text_ids = np.arange(len(word_hashes))
        word_text_ids = np.repeat(text_ids, [len(hashes) for hashes in word_hashes])
        # Flat indices into a text-by-feature matrix: the intercept, plus the features with a non-zero weight that do
        # not cross a text boundary.
        flat_indices = [text_ids * num_features + num_features - 1]
        for offset, indices in self.grams.by_kind(np.concatenate(word_hashes)):
            starts = np.flatnonzero(self._contributions[indices] != 0)
            starts = starts[word_text_ids[starts] == word_text_ids[starts + offset]]
            flat_indices.append(word_text_ids[starts] * num_features + indices[starts])
        feature_text_ids, indices = np.divmod(
            _sorted_unique(np.concatenate(flat_indices)), num_features
        )
        return probability(np.bincount(feature_text_ids, self._contributions[indices]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` ids from ``labels`` (``doc_id``, ``label``).

    The ids with the lowest hashes are sampled and processed in hash order, so the model does not depend on
    partitioning. Feature hashing runs in parallel; the updates are inherently sequential and run in a single task.
    An id with several texts yields one example. With no examples, every text scores 0.5.
    """
    matched_labels = deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        matched_labels.withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(checkpoint_to_parquet(sample, "sample")), "doc_id"
    )
    deduplicated = texts.groupBy("turn", "label").agg(F.min("text").alias("text"))

    def hash_features(values: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [hasher.coordinates(text).tobytes() for text in decode_strings(values)],
                pa.binary(),
            )
        ]

    def train(batches):
        examples = (
            (np.frombuffer(indices.as_py(), np.int32), label.as_py())
            for batch in batches
            for indices, label in zip(batch["coordinates"], batch["label"])
        )
        indices, weights = optimizer.learn(examples, hasher)
        yield pa.record_batch(
            {"coordinate": indices, "weight": weights.astype(np.float64)}
        )

    examples = checkpoint_to_parquet(
        map_values(
            deduplicated,
            ["turn", "label"],
            to_utf8_bytes("text"),
            hash_features,
            "coordinates binary",
        ),
        "examples",
    )
    one_epoch = examples.coalesce(1).sortWithinPartitions("turn")
    all_epochs = reduce(DataFrame.union, [one_epoch] * optimizer.epochs).coalesce(1)
    weight_table = map_batches(
        all_epochs, train, "coordinate long, weight double"
    ).toArrow()
    return ToxicityModel(
        hasher, weight_table["coordinate"].to_numpy(), weight_table["weight"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text and without a shuffle.

    Text that is null or has no words gets the intercept-only score. Duplicates and null ids are preserved, empty
    input gives empty output, and other columns are ignored.
    """
    # Broadcast a copy, which holds only the sparse weights; each worker builds its own lookup table from them.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        chunks = split_batches([pa.record_batch({"text": texts})], SCORING_CHUNK_BYTES)
        return [
            pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.score(decode_strings(chunk["text"]))
                        for chunk in chunks
                    ]
                )
            )
        ]

    return map_values(
        docs, ["doc_id"], to_utf8_bytes("text"), score_batch, "score double"
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array of non-negative numbers."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]
