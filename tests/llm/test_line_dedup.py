"""Tests for line deduplication and the suffix array, checked against brute-force references."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelens.llm.line_dedup import dedup_lines, find_repeated_runs
from farelens.llm.suffix_array import SuffixArray, add_prefix_sum
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, table


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def longest_match_length(suffix, candidates):
    return max(
        (common_prefix_length(suffix, candidate) for candidate in candidates), default=0
    )


def brute_force_dedup(rows, min_chars, min_lines):
    seen_suffixes, result = [], Counter()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if line.strip(" \t\r")
        ]
        non_blank_lines = [lines[line_no].strip(" \t\r") for line_no in line_numbers]
        deleted = set()
        for start in range(len(non_blank_lines)):
            length = longest_match_length(non_blank_lines[start:], seen_suffixes)
            if (
                length >= min_lines
                and sum(map(len, non_blank_lines[start : start + length])) >= min_chars
            ):
                deleted.update(
                    range(line_numbers[start], line_numbers[start + length - 1] + 1)
                )
            seen_suffixes.append(non_blank_lines[start:])
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        result[doc_id, deduplicated_text, len(deleted.intersection(line_numbers))] += 1
    return result


def test_suffix_ranks_and_match_lengths_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [
        "".join(rng.choices("abc", (5, 2, 1), k=rng.randint(1, 9))) for _ in range(25)
    ] + ["a" * 8, "z"]
    suffixes = [
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    ]
    first_symbols = sorted(suffix[0] for suffix in suffixes)
    rows = []
    for sequence in sequences:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            rows.append(
                (
                    start + offset,
                    start,
                    start + len(sequence),
                    first_symbols.index(symbol),
                    first_symbols.count(symbol) > 1,
                )
            )

    suffix_array = SuffixArray.build(
        table(spark, rows, "pos long, start long, end long, rank long, tied boolean")
    )

    assert dict(suffix_array.ranks().collect()) == {
        pos: sorted(suffixes).index(suffix) for pos, suffix in enumerate(suffixes)
    }
    match_lengths = [
        longest_match_length(suffix, suffixes[:pos])
        for pos, suffix in enumerate(suffixes)
    ]
    assert dict(suffix_array.longest_earlier_matches().collect()) == {
        pos: length for pos, length in enumerate(match_lengths) if length
    }


def test_prefix_sum_accumulates_across_buckets(spark):
    groups_df = table(
        spark,
        [(group, key, key + 1) for group in (0, 1) for key in range(7)],
        "g int, k int, size long",
    )
    result_df = add_prefix_sum(
        groups_df.select("g", "k", "size"), ["g"], "k", F.shiftright("k", 1)
    )
    assert to_multiset(result_df, "k", "smaller") == {
        (key, key * (key + 1) // 2): 2 for key in range(7)
    }


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (0, 3)])
def test_dedup_lines_matches_brute_force(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    line_pool = ["ok", "no", " ok\r", "", " ", "a line long enough", "medium", "naïve"]

    def generate_document():
        line_numbers = range(rng.randint(1, 12))
        return "\n".join(
            rng.choice(line_pool) if rng.random() < 0.85 else str(rng.random())
            for _ in line_numbers
        )

    rows = [(doc_id, generate_document()) for doc_id in rng.sample(range(-20, 200), 60)]
    rows += [(300, rows[0][1]), (301, rows[1][1] + "\nwith an ending of its own")]
    result_df = dedup_lines(
        documents(spark, rows), min_chars, min_lines, count_as="deleted"
    )
    assert to_multiset(result_df, "doc_id", "text", "deleted") == brute_force_dedup(
        rows, min_chars, min_lines
    )


def test_repeated_run_includes_short_lines(spark):
    passage = "Dear reader,\nthis paragraph has been printed once before.\n\nBye"
    rows = [
        (1, f"first\n{passage}"),
        (2, f"second\n\n{passage}\nown"),
        (3, "third\nBye"),
    ]
    runs_df = find_repeated_runs(documents(spark, rows))
    assert to_multiset(runs_df, "doc.doc_id", "first_line", "last_line", "n_lines") == {
        (2, 2, 5, 3): 1
    }


def test_handles_edge_cases_skew_and_long_documents_without_python_udfs(spark):
    frequent_line = "This notice stands at the foot of every page."
    unique_lines = [f"line {line_no}" for line_no in range(20_000)]
    rows = [(doc_id, f"page {doc_id}\n{frequent_line}") for doc_id in range(300)]
    rows += [
        (400, frequent_line),
        (401, f"\n{frequent_line}\n".join(unique_lines)),
        (402, f"twice\n{frequent_line}"),
        (402, f"twice\n{frequent_line}"),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS)

    result_df = dedup_lines(docs, drop_emptied=True)

    expected = [rows[0], *((doc_id, f"page {doc_id}") for doc_id in range(1, 300))]
    expected += [
        (401, "\n".join(unique_lines)),
        (402, "twice"),
        (402, "twice"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert result_df.columns == docs.columns
    assert to_multiset(result_df) == to_multiset(documents(spark, expected))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
