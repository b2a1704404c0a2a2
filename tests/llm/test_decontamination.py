"""Tests for the positional index and benchmark decontamination, checked against brute-force references."""

import random
from collections import Counter

import pytest

from farelens.llm.decontamination import measure_contamination, drop_contaminated
from farelens.llm.positional_index import PositionalIndex
from farelens.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    run_duckdb_query,
    table,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
BENCHMARK_NGRAM = " ".join(BENCHMARK_ITEM.split()[1:14])


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def occurrences(words, terms, slop):
    for start in (pos for pos, word in enumerate(words) if word == terms[0]):
        window = iter(enumerate(words[start : start + len(terms) + slop], start))
        positions = [
            next((pos for pos, word in window if word == term), None) for term in terms
        ]
        if None not in positions:
            yield start, positions[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_on_saved_index_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)

    def sample_words(min_words, max_words):
        return rng.choices(
            ["a", "b", "c", "d7", "é"],
            (8, 4, 2, 1, 1),
            k=rng.randint(min_words, max_words),
        )

    texts = [sample_words(0, 40) for _ in range(60)]
    phrases = [sample_words(1, 6) for _ in range(40)] + [["a", "absent"]]
    docs = documents(
        spark,
        [
            (doc_id, ", ".join(words).replace("a", "A"))
            for doc_id, words in enumerate(texts)
        ],
    )
    PositionalIndex.build(docs, str(tmp_path / "index"), shard_bytes=400)
    index = PositionalIndex.read(spark, str(tmp_path / "index"))
    query_rows = [
        *enumerate(phrases),
        (0, phrases[0]),
        (97, None),
        (98, []),
        (99, [""]),
        (99, ["a", None]),
    ]

    matches_df = index.find(
        table(spark, query_rows, "phrase_id bigint, terms array<string>"), slop
    )

    assert index.documents.select("shard").distinct().count() > 5
    assert to_multiset(
        matches_df.join(index.documents, ["shard", "doc_no"]),
        "phrase_id",
        "doc.doc_id",
        "first",
        "last",
    ) == Counter(
        (phrase_id, doc_id, *span)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for span in occurrences(words, terms, slop)
    )


def test_contamination_matches_hand_computed_values(spark):
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_NGRAM.upper()),
        (9, BENCHMARK_NGRAM),
        (2, "Short item!"),
        (None, "nameless"),
        (3, None),
        (4, "?"),
    ]
    rows = [
        (1, f"({BENCHMARK_ITEM.replace(' ', '_')})"),
        (2, " ".join(BENCHMARK_NGRAM.split()[:12])),
        (3, "fourteen short"),
        (4, "item short-item " + "x " * 37),
        (5, "short item " + "x " * 39),
        (6, "nameless"),
        (7, None),
    ]
    contamination_df = measure_contamination(
        PositionalIndex.build(documents(spark, rows)), benchmark(spark, items)
    ).drop("doc")
    assert sorted(map(tuple, contamination_df.collect())) == [
        (1, 15, 15, [9, 10], True),
        (2, 12, 0, [], False),
        (3, 2, 0, [], False),
        (4, 40, 2, [2], True),
        (5, 41, 2, [2], False),
        (6, 1, 1, [], True),
        (7, 0, 0, [], False),
    ]


def test_drops_only_contaminated_rows_with_edge_case_and_long_documents(spark):
    clean_rows = [
        (1, f"{generate_text(random.Random(0), 100_000)} {BENCHMARK_ITEM}"),
        (2, "shares its id"),
        *EDGE_CASE_DOCUMENTS,
    ]
    contaminated_rows = [
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_NGRAM),
        (3, f"{BENCHMARK_ITEM} " * 5000),
        (4, BENCHMARK_NGRAM),
        (4, BENCHMARK_NGRAM),
    ]
    result_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, BENCHMARK_ITEM)]),
    )
    assert to_multiset(result_df) == to_multiset(documents(spark, clean_rows))


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, BENCHMARK_ITEM)]),
        ([(1, BENCHMARK_ITEM)], []),
        ([(1, None)], [(1, BENCHMARK_ITEM)]),
    ],
)
def test_keeps_all_rows_when_either_table_has_no_words(spark, rows, items):
    assert to_multiset(
        drop_contaminated(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "text",
    ) == Counter(rows)


def test_job_matches_reference_sql(spark, medium):
    overlap = to_multiset(benchmark_overlap(spark, medium))
    assert overlap == run_duckdb_query(BENCHMARK_OVERLAP_SQL, medium)
    assert any(row[-1] for row in overlap)
