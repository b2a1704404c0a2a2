"""Allow or block URLs by the longest matching rule, falling back to naive Bayes over the words in the URL.

The host and path are split into runs of letters ("names"), which are segmented into words (see
``word_segmentation``), so an unseen host such as ``bestcasinobonus`` is scored from the weights learned for ``casino``
and ``bonus``. Each distinct name is segmented and scored once, however many URLs share it. The model is a table
applied with a join, so it can be any size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import broadcast_if_small, checkpoint_to_parquet
from farelens.llm.word_segmentation import extract_letter_runs, segment_names

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == "block"


def apply_rules(
    urls: DataFrame, rules: Sequence[Rule], keep_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Return ``keep_cols``, the ``host`` and ``path`` of ``url``, and the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues to
    the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule's name is its host plus its
    path, and the longest name takes precedence; ties go to the longer host, then to the block rule. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=Rule.precedence, reverse=True):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(is_match, rule_struct)
    parsed_urls = urls.select(*keep_cols, host.alias("host"), path.alias("path"))
    return parsed_urls.select(
        "*", best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def classify_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    word_counts: DataFrame,
    examples: DataFrame | None = None,
    keep_cols: Sequence[str] = ("page_id",),
    smoothing: float = 1.0,
) -> DataFrame:
    """Return the ``apply_rules`` columns with a ``verdict`` for every row, plus the classifier's ``block_log_odds``.

    The classifier is trained on all URLs that match a rule, and on ``examples`` (``url``, boolean ``blocked``) if
    given. Host words and path words are separate features, and unseen words are ignored. A URL that matches no rule
    is blocked if its log odds are positive; ties are allowed. A URL with no known words, including a null URL, falls
    back to the prior. Unless the training data contains both classes, all unmatched URLs are allowed.

    Duplicate rows are preserved and each counts as a training example. Empty input gives empty output, and other
    columns are ignored.
    """
    rule_results = checkpoint_to_parquet(
        apply_rules(urls, rules, [F.struct(*keep_cols).alias("kept")]), "urls"
    )
    labeled = rule_results.select(
        "host", "path", (F.col("verdict") == "block").alias("blocked")
    )
    if examples is not None:
        labeled = labeled.unionByName(
            apply_rules(examples, (), ["blocked"]).select(*labeled.columns)
        )
    count_aggs = F.count_if("blocked").alias("blocks"), F.count_if(
        ~F.col("blocked")
    ).alias("allows")
    block_count, allow_count = labeled.agg(*count_aggs).first()

    name_counts = checkpoint_to_parquet(
        labeled.select("blocked", F.inline(_extract_url_names()))
        .groupBy("field", "name")
        .agg(*count_aggs),
        "url-names",
    )
    name_odds = checkpoint_to_parquet(
        _compute_name_log_odds(name_counts, word_counts, smoothing), "name-odds"
    )
    url_key = F.struct(F.xxhash64("host"), F.xxhash64("path")).alias("url_key")
    url_odds = (
        rule_results.select("host", "path")
        .distinct()
        .select(url_key, _extract_url_names().alias("names"))
        .select("url_key", F.inline_outer("names"))
        .join(
            broadcast_if_small(name_odds, 1 + F.length("name") / 32), ["field", "name"]
        )
        .groupBy("url_key")
        .agg(F.sum("odds").alias("odds"))
    )
    log_likelihood_ratio = F.coalesce(F.col("odds").cast("double"), F.lit(0.0))
    log_odds = (
        log_likelihood_ratio + math.log(block_count / allow_count)
        if block_count and allow_count
        else F.lit(0.0)
    )
    verdict = F.coalesce("verdict", F.when(log_odds > 0, "block").otherwise("allow"))
    scored = rule_results.select("*", url_key).join(url_odds, "url_key", "left")
    return scored.select(
        "kept.*",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        log_odds.alias("block_log_odds"),
    )


def _extract_url_names() -> Column:
    def extract_names(field: str) -> Column:
        letter_runs = extract_letter_runs(F.col(field))
        return F.transform(
            letter_runs,
            lambda name: F.struct(F.lit(field).alias("field"), name.alias("name")),
        )

    return F.concat(extract_names("host"), extract_names("path"))


def _compute_name_log_odds(
    name_counts: DataFrame, word_counts: DataFrame, smoothing: float
) -> DataFrame:
    """Sum the log-likelihood ratios of each name's words, using decimals so the sum is order-independent."""
    count_aggs = F.sum("blocks").alias("blocks"), F.sum("allows").alias("allows")
    segmented = checkpoint_to_parquet(
        name_counts.join(segment_names(name_counts, word_counts), "name"), "name-words"
    )
    name_words = segmented.select("*", F.md5("name").alias("name_key")).withColumn(
        "word", F.explode("words")
    )
    word_stats = checkpoint_to_parquet(
        name_words.groupBy("field", "word")
        .agg(*count_aggs)
        .filter("blocks + allows > 0"),
        "word-tallies",
    )
    totals = word_stats.agg(F.count("*").alias("words"), *count_aggs).first()

    def log_likelihood(label: str) -> Column:
        return F.log(
            (F.col(label) + smoothing)
            / ((totals[label] or 0) + smoothing * max(totals["words"], 1))
        )

    log_ratio = (log_likelihood("blocks") - log_likelihood("allows")).cast(
        "decimal(12, 9)"
    )
    weights = broadcast_if_small(
        word_stats.select("field", "word", log_ratio.alias("odds")), F.lit(2)
    )
    odds = (
        name_words.join(weights, ["field", "word"])
        .groupBy("field", "name_key")
        .agg(F.sum("odds").alias("odds"))
    )
    return (
        name_counts.withColumn("name_key", F.md5("name"))
        .join(odds, ["field", "name_key"])
        .select("field", "name", "odds")
    )
