"""Tests for the quality and toxicity classifiers: numerical correctness, edge cases and held-out accuracy."""

import math
import random
import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from farelens.llm import quality, toxicity
from farelens.llm.labels import deduplicate_labels, probability, select_training_labels
from farelens.llm.queries import quality_scores, toxicity_scores
from farelens.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    labels,
    generate_text,
)

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ("blargh", "grumpf", "snorkle")


def make_mixed_quality_texts(num_docs):
    """Return synthetic document and label rows. Every fourth text is low quality: all caps or one repeated word."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(num_docs)]
    texts[::8] = [text.upper().replace(" ", "!! ") for text in texts[::8]]
    texts[4::8] = [f"{text.split()[0]} " * 80 for text in texts[4::8]]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(num_docs)
    ]


def toxicity_of(docs, known, **options):
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, known, **options)
    )


def test_training_excludes_invalid_conflicting_and_held_out_labels(spark):
    rows = [(doc_id, 1) for doc_id in range(40)] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (50, None),
        (51, 2),
    ]
    training_labels_df = deduplicate_labels(
        select_training_labels(labels(spark, rows), "label")
    )
    assert to_multiset(training_labels_df) == {
        (key, 1): 1
        for key in range(40)
        if key != 1 and zlib.crc32(b"%d" % key) % 4 != 2
    }


def test_discriminant_matches_reference_formula(spark):
    rows, label_rows = make_mixed_quality_texts(120)
    model = quality.fit_quality_model(
        quality.compute_document_statistics(documents(spark, rows)),
        labels(spark, label_rows),
        0.3,
        0.2,
    )
    x = np.array([quality.compute_text_statistics(text.encode()) for _, text in rows])
    y = np.array([label for _, label in label_rows])
    covariances = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_covariance = 0.25 * covariances[0] + 0.75 * covariances[1]
    for label in (0, 1):
        covariance = 0.8 * (
            0.7 * covariances[label] + 0.3 * pooled_covariance
        ) + 0.2 * np.diag(x.var(axis=0) + 1e-4)
        centred = x - x[y == label].mean(axis=0)
        expected = (
            -(
                np.linalg.slogdet(covariance)[1]
                + np.sum(centred @ np.linalg.inv(covariance) * centred, 1)
            )
            / 2
        )
        assert model.classes[label].log_density(x) == pytest.approx(expected, abs=1e-6)


def test_drops_low_quality_documents_and_preserves_columns(spark):
    rows, label_rows = make_mixed_quality_texts(200)
    docs = documents(spark, rows)
    assert to_multiset(
        quality.drop_low_quality_documents(docs, labels(spark, label_rows[:100]))
    ) == to_multiset(docs.filter("doc_id % 4 > 0"))
    assert quality.drop_low_quality_documents(docs, labels(spark, [])).count() == 200


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    hasher = toxicity.NgramHasher(bits=6)
    optimizer = toxicity.FtrlOptimizer(0.5, 1.0, 0.8, 0.1)
    examples = [
        (hasher.coordinates(generate_text(rng, 5)), rng.randint(0, 1))
        for _ in range(60)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for indices, label in examples:
        features = dict(zip(indices, hasher.values(indices)))
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in features.items())
                )
            )
            - label
        )
        for i, value in features.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    expected = {i: compute_weight(i) for i in z if compute_weight(i)}
    assert 0 < len(expected) < len(z)
    assert dict(zip(*optimizer.learn(examples, hasher))) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("repeats", [0, 5])
def test_ftrl_is_bitwise_identical_to_row_wise_update(repeats):
    rng = random.Random(0)
    hasher = toxicity.NgramHasher(bits=10)
    optimizer = toxicity.FtrlOptimizer(l1=0.3)
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + [
        generate_text(rng, 30) for _ in range(20)
    ]
    examples = [
        (hasher.coordinates(text), rng.randint(0, 1)) for text in texts
    ] * repeats
    state = np.zeros((hasher.size, 2), np.float32)
    for indices, label in examples:
        z, n = state[indices].T
        weights = optimizer._weights(z, n)
        values = hasher.values(indices)
        gradient = (probability(weights @ values) - label) * values
        updated_n = n + gradient**2
        z = z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / optimizer.alpha * weights
        state[indices] = np.column_stack([z, updated_n])
    expected = {
        i: weight for i, weight in enumerate(optimizer._weights(*state.T)) if weight
    }
    assert bool(expected) == bool(repeats)
    assert dict(zip(*optimizer.learn(examples, hasher))) == expected


def test_hash_words_matches_casefolded_regex_tokenization_for_all_unicode():
    all_character_texts = [
        "".join(f"a{chr(code_point)}" for code_point in range(end))
        for end in (128, sys.maxunicode + 1)
    ]
    for text in [
        *all_character_texts,
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
    ]:
        expected = [
            xxh3_64_intdigest(word.encode())
            for word in re.findall(r"\w+", text.casefold())
        ]
        assert toxicity.hash_words(text).tolist() == expected


def test_unigrams_bigrams_and_skip_grams_are_distinct_features():
    hasher = toxicity.NgramHasher()
    assert len(hasher.coordinates("One two, three four")) == 4 + 3 + 2 + 1 + 1
    assert (
        len(
            np.intersect1d(
                hasher.coordinates("you utter fool"),
                hasher.coordinates("YOU total fool!"),
            )
        )
        == 2 + 1 + 1
    )


def make_random_model(hasher):
    """Build a model with random weights for half of the feature indices, including the intercept."""
    indices = np.arange(0, hasher.size, 2)
    return toxicity.ToxicityModel(
        hasher, indices, np.random.default_rng(0).normal(0, 0.2, len(indices))
    )


def reference_score(model, text):
    contributions = np.float32(model.weights * model.grams.values(model.coordinates))
    is_present = np.isin(model.coordinates, model.grams.coordinates(text or ""))
    return float(probability(math.fsum(contributions[is_present])))


@pytest.mark.parametrize(("longest", "skips"), [(1, 0), (2, 2), (4, 5)])
def test_batch_scoring_isolates_and_deduplicates_ngrams_per_text(longest, skips):
    rng = random.Random(0)
    model = make_random_model(toxicity.NgramHasher(longest, skips, bits=8))
    texts = (
        [text or "" for _, text in EDGE_CASE_DOCUMENTS]
        + [generate_text(rng, n) for n in range(12)]
        + ["so so " * 9, ""]
    )
    expected = [reference_score(model, text) for text in texts]
    assert [model.score(text) for text in texts] == expected
    for batch_size in (0, 3, len(texts)):
        assert model.score(texts[:batch_size]).tolist() == expected[:batch_size]


def test_scores_stay_aligned_in_partition_with_edge_case_and_long_documents(spark):
    rng = random.Random(0)
    model = make_random_model(toxicity.NgramHasher(bits=8))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((key, generate_text(rng, 15_000 if key % 2 else 5)) for key in range(8)),
        *EDGE_CASE_DOCUMENTS,
    ]
    scored_df = toxicity.score_toxicity(documents(spark, rows).coalesce(1), model)
    assert to_multiset(scored_df) == Counter(
        (doc_id, reference_score(model, text)) for doc_id, text in rows
    )


def test_toxicity_model_fits_on_bounded_sample_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            key,
            f"{generate_text(rng, 20)} {rng.choice(TOXIC_WORDS) * (key % 4 == 0)} {generate_text(rng, 20)}",
        )
        for key in range(1200)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(key, int(key % 4 == 0)) for key in range(1000)])
    model, repartitioned_model = (
        toxicity.fit_toxicity_model(df, labels_df, max_examples=400)
        for df in (docs, docs.repartition(5))
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and len(model.weights) < 50
    )
    scores = toxicity.score_toxicity(docs.filter("doc_id >= 1000"), model).collect()
    assert all(
        (score >= toxicity.THRESHOLD) == (doc_id % 4 == 0) for doc_id, score in scores
    )


@pytest.mark.parametrize("classify", [quality.classify_quality, toxicity_of])
@pytest.mark.parametrize(
    "known", [[], [(903, 1)], [(900, 0), (903, 1), (904, 1), (None, 0), (905, None)]]
)
def test_scores_edge_case_and_long_documents_with_any_labels(spark, classify, known):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(random.Random(0), 100_000))]
    scored_rows = classify(documents(spark, rows), labels(spark, known)).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert dict(scored_rows)[900] == dict(scored_rows)[901]


@pytest.mark.parametrize("classify", [quality.classify_quality, toxicity_of])
def test_empty_input_returns_no_rows(spark, classify):
    assert classify(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(quality_scores, "quality", 0), (toxicity_scores, "toxic", 1)],
)
def test_jobs_reach_high_minority_class_f1_on_held_out_fold(
    spark, large, job, label, rare
):
    held_out_df = (
        job(spark, large)
        .filter("held_out")
        .join(read_table(spark, large, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df, label, "predicted")
    true_positives = confusion_matrix[rare, rare]
    assert (
        2
        * true_positives
        / (2 * true_positives + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )
