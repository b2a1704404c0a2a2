"""Document quality classification using regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few language-agnostic features, transformed to be closer to normally distributed. Each
class is modelled as a Gaussian over these features, and a document's score is derived from the difference of the two
log densities. Texts are read once; the model is fitted from moments aggregated over all labelled documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import document_key, checkpoint_to_parquet, exclude_documents
from farelens.llm.labels import deduplicate_labels, probability
from farelens.llm.tasks import map_batches, map_values, pack_binary_array, to_utf8_bytes

THRESHOLD = 0.7
SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "pauses",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)
_NUM_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)
_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = b".,;:?"
_SYMBOLS = string.punctuation.encode().translate(None, _PUNCTUATION)
# Keeps the covariance matrix invertible when a feature is constant across all labelled documents.
_VARIANCE_FLOOR = 1e-4


def compute_text_statistics(text: bytes) -> list[float]:
    """Return log1p of ``SIZE_FEATURES``, then arcsine square roots of ``RATIO_FEATURES``. All are 0 for empty text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)

    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    sizes = (len(words), len(text) / n_words, len(words) / n_lines)
    ratios = (
        count_chars(_UPPERCASE) / n_bytes,
        count_chars(_DIGITS) / n_bytes,
        count_chars(_SYMBOLS) / n_bytes,
        count_chars(_PUNCTUATION) / n_bytes,
        sum([count for word, count in word_counts.items() if len(word) <= 3]) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    )
    return [*map(math.log1p, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A QDA model holding the log prior odds of label 1 and, if both labels were seen, Gaussians for labels 0 and 1."""

    prior: float
    classes: tuple[_Gaussian, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from ``moments[label]``, the sum of outer products of (1, features) for each label."""
        counts = moments[:, 0, 0]
        prior = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            return cls(prior)
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        between_class_var = np.average(
            np.square(means - np.average(means, axis=0, weights=counts)),
            axis=0,
            weights=counts,
        )
        shrinkage_target = np.diag(
            np.diag(pooled_cov) + between_class_var + _VARIANCE_FLOOR
        )
        regularised_covs = (1 - shrinkage) * (
            (1 - pooling) * covariances + pooling * pooled_cov
        ) + shrinkage * shrinkage_target
        return cls(
            prior,
            tuple(
                map(
                    _Gaussian,
                    means,
                    np.linalg.inv(np.linalg.cholesky(regularised_covs)),
                )
            ),
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return probability(log_odds)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` key and the ``statistics`` of its full text, packed as doubles."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features = np.array(
            [compute_text_statistics(text) for text in texts.to_pylist()]
        )
        return [
            pack_binary_array(
                features.ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
            )
        ]

    return map_values(
        docs,
        [document_key().alias("doc")],
        to_utf8_bytes("text"),
        extract_features,
        "statistics binary",
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.75,
    shrinkage: float = 0.25,
) -> QualityModel:
    """Fit a model on the rows from ``compute_document_statistics`` that have a ``label``.

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the diagonal of overall
    variances by ``shrinkage``. If either label has no examples, the model always predicts the smoothed rate of label 1.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    shape = (2, _NUM_FEATURES + 1, _NUM_FEATURES + 1)

    def accumulate_moments(batches):
        moments = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [np.ones(batch.num_rows), _unpack_statistics(batch["statistics"])]
            )
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    training_df = features_df.select("doc.doc_id", "statistics").join(
        deduplicate_labels(labels), "doc_id"
    )
    partial_sums = map_batches(
        training_df, accumulate_moments, "cell long, moment double"
    )
    totals = np.zeros(shape)
    for flat_idx, total in partial_sums.groupBy("cell").sum("moment").collect():
        totals.flat[flat_idx] = total
    return QualityModel.from_moments(totals, pooling, shrinkage)


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc``, ``doc_id`` and ``score`` for each row from ``compute_document_statistics``."""
    return map_values(
        features_df,
        ["doc", "doc.doc_id"],
        F.col("statistics"),
        lambda statistics: [pa.array(model.scores(_unpack_statistics(statistics)))],
        "score double",
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and assign each row of ``docs`` a ``score`` from 0 to 1.

    The score depends only on the full text; null text is scored as empty. Duplicate rows are preserved, and rows with
    a null id are scored but excluded from training. Empty input returns no rows, and other columns are ignored.
    """
    features_df = checkpoint_to_parquet(compute_document_statistics(docs), "statistics")
    return score_quality(features_df, fit_quality_model(features_df, labels)).drop(
        "doc"
    )


def drop_low_quality_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns.

    If either label has no examples, the model cannot separate the classes and all rows are kept.
    """
    features_df = checkpoint_to_parquet(compute_document_statistics(docs), "statistics")
    model = fit_quality_model(features_df, labels)
    if not model.classes:
        return docs
    return exclude_documents(
        docs, score_quality(features_df, model).filter(F.col("score") < threshold)
    )


def _unpack_statistics(statistics: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(statistics.to_pylist())).reshape(-1, _NUM_FEATURES)
