"""Tests for the Jaccard similarity join and connected components, checked against brute-force references."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from farelens.llm.components import merge_components
from farelens.llm.jaccard import JaccardJoin, drop_near_duplicates
from farelens.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from farelens.llm.segments import JaccardSimilarity, parity_sketch
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    run_duckdb_query,
    table,
)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(3, 0.9), JaccardSimilarity()],
    ids=["three words", "five words"],
)
def test_edges_and_components_match_brute_force(spark, similarity):
    rng = random.Random(similarity.shingle_words)
    frequent_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    prefix_words = generate_text(rng, 150).split()
    texts = [
        apply_random_edits(rng, frequent_text, rng.randint(0, 6)) for _ in range(350)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    texts += [" ".join(prefix_words[:length]) for length in range(1, 150, 3)]
    for original in (generate_text(rng, rng.randint(1, 200)) for _ in range(40)):
        texts += [
            original,
            apply_random_edits(rng, original, rng.randint(0, 4)).upper(),
        ]
    rng.shuffle(texts)
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    canonical_ids = [
        doc_id
        for doc_id, shingle_set in enumerate(sets)
        if sets.index(shingle_set) == doc_id
    ]
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(canonical_ids, 2)
    )
    edges = [
        (a, b, intersection, union)
        for a, b, intersection, union in overlaps
        if intersection >= similarity.threshold * union
    ]
    duplicate_edges = [
        (doc_id, sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(sets)
        if shingle_set
    ]
    component_ids = reference_connected_components(
        range(len(texts)), [edge[:2] for edge in edges] + duplicate_edges
    )

    join = JaccardJoin.build(documents(spark, enumerate(texts)), similarity)

    assert to_multiset(join.links()) == Counter(edges)
    expected = Counter(
        (key, len(shingle_set), component_ids[key], dict(duplicate_edges).get(key, key))
        for key, shingle_set in enumerate(sets)
    )
    assert (
        to_multiset(join.components(), "doc_id", "n_shingles", "component_id", "set_id")
        == expected
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_candidate_filters_have_no_false_negatives_at_threshold(threshold):
    similarity = JaccardSimilarity(1, threshold)
    rng = np.random.default_rng(0)
    for union_size in range(1, 400):
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = int(union_size * (1 - threshold))
        num_dropped = int(rng.integers(num_differences + 1))
        smaller, larger = sorted(
            [
                tokens[num_dropped:],
                tokens[: union_size - num_differences + num_dropped],
            ],
            key=len,
        )
        band = similarity.bands(len(larger))[0]
        num_matching = np.sum(
            similarity.signatures(smaller, band)[0]
            == similarity.signatures(larger, band)[0]
        )
        assert band in similarity.bands(len(smaller))
        assert all(
            num_matching >= similarity.segments_in_common(len(token_set), band) > 0
            for token_set in (smaller, larger)
        )
        assert num_differences <= similarity.most_differences(
            len(smaller) + len(larger)
        )
        assert (
            np.unpackbits(
                (parity_sketch(smaller) ^ parity_sketch(larger)).view(np.uint8)
            ).sum()
            <= num_differences
        )


def test_keeps_one_row_per_group_with_edge_case_and_long_documents(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 60_000)
    words = [f"w{i}" for i in range(15)]
    # Sharing 8 of 10 shingles is exactly at the threshold; 8 of 11 is below it.
    at_threshold = [(3, " ".join(words[:12])), (4, " ".join(words[:14]))]
    below_threshold = [(5, " ".join(words[::-1][:12])), (6, " ".join(words[::-1]))]
    rows = [
        (2, long_text),
        (1, apply_random_edits(rng, long_text, 50)),
        (None, long_text),
        (7, ""),
        *at_threshold,
        *below_threshold,
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS)

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        documents(
            spark,
            {rows[1], (7, ""), at_threshold[0], *below_threshold, *EDGE_CASE_DOCUMENTS},
        )
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin.build(documents(spark, [])).components().isEmpty()


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, node) for node in range(100, 400)]
        + [(70, 70)]
    )
    nodes = sorted({node for edge in edges for node in edge})
    components_df = table(
        spark, [(node, node) for node in nodes], "node long, component long"
    ).select("node", "component")
    actual = dict(
        merge_components(
            components_df, table(spark, edges, "one long, other long")
        ).collect()
    )
    expected = reference_connected_components(nodes, edges)
    assert (
        len({(actual[node], expected[node]) for node in nodes})
        == len(set(actual.values()))
        == 3
    )


def test_job_matches_reference_sql(spark, medium):
    groups = to_multiset(near_duplicate_groups(spark, medium))
    assert groups == run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, medium)
    assert any(doc_id != component for doc_id, _, component in groups)
