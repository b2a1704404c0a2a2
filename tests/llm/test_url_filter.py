"""Tests for URL rules, word segmentation and naive Bayes classification. All hosts are fictitious."""

import math
import random
from itertools import product

import pytest

from farelens.llm.queries import URL_RULES, url_verdicts
from farelens.llm.tables import read_table
from farelens.llm.url_filter import Rule, apply_rules, classify_urls
from farelens.llm.word_segmentation import find_best_split, count_words
from tests.llm.corpus import to_multiset, documents, table


def urls(spark, rows):
    return table(spark, rows, "page_id bigint, url string")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return count_words(
        documents(
            spark,
            [(1, "Best casino bonus, free garden news and tips; test"), (2, None)],
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=http://a.net/es/": ("example.com", "", None, None),
        "://net/fr/a\nb#c": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(urls(spark, enumerate(cases)), URL_RULES, ["url"])
    assert {row[0]: row[1:] for row in result_df.collect()} == cases


def test_viterbi_finds_maximum_likelihood_split():
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 50)
        for _ in range(12)
    }
    total = sum(counts.values())

    def log_likelihood(words):
        return sum(
            math.log(counts.get(word, 26.0 ** -len(word)) / (total + 2))
            for word in words
        )

    for text in (
        "".join(rng.choices("aabbc", k=rng.randint(1, 9))) for _ in range(100)
    ):
        splits = (
            "".join(map(str.__add__, text, separators)).split()
            for separators in product(["", " "], repeat=len(text))
        )
        actual = find_best_split(text, counts, total)
        assert "".join(actual) == text and log_likelihood(actual) == pytest.approx(
            max(map(log_likelihood, splits))
        )


def test_unmatched_urls_are_classified_by_naive_bayes(spark, vocabulary):
    training_rows = [
        ("http://freecasino.test/bonus", True),
        ("http://gardentips.test/", False),
        ("http://x.test/", None),
    ]
    rows = [
        (1, "http://bestcasino.test/bonus"),
        (2, "http://gardennews.test/"),
        (3, "http://news.test/bonus"),
    ]
    training_df = table(spark, training_rows, "url string, blocked boolean")
    results = sorted(
        classify_urls(
            urls(spark, rows), [Rule("allow", "news.test")], vocabulary, training_df
        ).collect()
    )

    assert [(row.rule, row.verdict) for row in results] == [
        (None, "block"),
        (None, "allow"),
        ("news.test", "allow"),
    ]
    # The training data has 7 distinct words, with 4 occurrences in one blocked URL and 6 in two allowed URLs.
    # "best" does not appear in the training data.
    casino_ratio = (2 / 11) / (1 / 13)
    test_ratio = (2 / 11) / (3 / 13)
    bonus_ratio = (2 / 11) / (2 / 13)
    assert results[0].block_log_odds == pytest.approx(
        math.log(1 / 2 * casino_ratio * test_ratio * bonus_ratio)
    )


def test_handles_edge_case_and_long_urls_with_single_class_training_data(
    spark, vocabulary
):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.test/"),
        (2, "http://a.test/"),
        (3, f"http://{'freetips' * 3000}/"),
    ]
    result_df = classify_urls(
        urls(spark, rows),
        [Rule("allow", "a.test"), Rule("block", "a.test")],
        vocabulary,
    )
    assert to_multiset(result_df, "page_id", "verdict") == {
        (None, "allow"): 1,
        (1, "allow"): 1,
        (2, "block"): 2,
        (3, "allow"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        urls(spark, []), [], count_words(documents(spark, []))
    ).isEmpty()


def test_url_verdicts_job_classifies_every_page(spark, small):
    results = url_verdicts(spark, small).collect()
    valid_verdicts = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES} | {
        None: {"allow", "block"}
    }
    assert len(results) == read_table(spark, small, "pages").count()
    assert all(row.verdict in valid_verdicts[row.rule] for row in results)
