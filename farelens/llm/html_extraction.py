"""Main-text extraction from web pages by minimum-cut labelling of their text blocks.

Each block's log odds of being content become its capacity from the source, or to the sink if negative. They are the
sum of a markup score and a logistic regression score on text features. Adjacent and sibling blocks are connected by
edges whose capacity is higher the closer they are in the DOM tree. The minimum cut then separates content from
boilerplate, so a short line inside the article is kept and a long notice among menus is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.frames import sample_by_hash
from farelens.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    NAMED_CONTENT,
    NO_LANDMARK,
    Block,
    read_blocks,
    count_chars_by_parent,
)
from farelens.llm.labels import probability
from farelens.llm.min_cut import min_cut_source_side
from farelens.llm.tasks import map_batches, map_values, decode_strings, to_utf8_bytes

SAMPLE_PAGES = 500
SAMPLE_BLOCKS = 50_000
# Block features and their default weights, which also serve as the prior during training.
PRIOR_WEIGHTS = {
    "intercept": -3.5,
    "log_words": 0.5,
    "link_share": -2.0,
    "ends_sentence": 0.5,
    "paragraph": 1.0,
    "heading": 1.5,
    "share_of_page_beside_it": 3.0,
    "title_beside_it": 0.5,
}
# Scores in log odds. The classifier's score is clipped so that strong markup signals outweigh it.
_MAX_TEXT_LOG_ODDS = 3.0
_ASIDE_LOG_ODDS = -12.0
_ALL_LINKS_LOG_ODDS = -7.0
_OUTLYING_LOG_ODDS = -2.5
_LANDMARK_LOG_ODDS = {NO_LANDMARK: 0.0, NAMED_CONTENT: 2.0, MAIN: 3.5, ARTICLE: 6.0}
_ADJACENT_WEIGHT = 1.5
_SAME_PARENT_WEIGHT = 0.75
# Log odds are multiplied by this factor and rounded to get integer capacities.
_CAPACITY_SCALE = 16


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression model that classifies a block as content using only text and structural features."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = SAMPLE_PAGES,
        sample_blocks: int = SAMPLE_BLOCKS,
    ) -> BlockClassifier:
        """Train on weak labels from semantic markup, so the classifier can handle pages that lack it.

        Blocks in an article are positive examples; blocks in menus, footers and similar elements are negative. Uses
        up to ``sample_blocks`` blocks from ``sample_pages`` pages. Keeps the prior weights if either class is missing.
        """
        sample_df = sample_by_hash(
            pages.select("page_id", "url", "html"),
            F.xxhash64("page_id", "url"),
            sample_pages,
        )
        examples_df = map_batches(
            sample_df.select(to_utf8_bytes("html")),
            _extract_training_examples,
            "features array<double>, content boolean",
        )
        examples = examples_df.limit(sample_blocks).toArrow()
        labels = np.asarray(examples["content"], bool)
        if labels.all() or not labels.any():
            return cls()
        return cls(
            tuple(
                _fit_logistic_regression(
                    np.array(examples["features"].to_pylist()),
                    labels,
                    np.array(cls().weights),
                )
            )
        )

    def main_text(self, html: str) -> str:
        """Return the page's content blocks in document order, joined by single spaces."""
        blocks = read_blocks(html)
        if not blocks:
            return ""
        # Exclude known asides from the page size so that a long comment thread cannot outweigh a short article.
        chars_by_parent = count_chars_by_parent(
            [block for block in blocks if not block.element.aside]
        )
        text_log_odds = np.clip(
            _extract_features(blocks, chars_by_parent) @ self.weights,
            -_MAX_TEXT_LOG_ODDS,
            _MAX_TEXT_LOG_ODDS,
        )
        terminal_capacities = (
            np.rint((text_log_odds + _markup_log_odds(blocks)) * _CAPACITY_SCALE)
            .astype(int)
            .tolist()
        )
        content_mask = min_cut_source_side(
            terminal_capacities, _smoothness_edges(blocks)
        )
        return " ".join(
            block.text for block, is_content in zip(blocks, content_mask) if is_content
        )


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_cols`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by one space.
    Null or empty HTML and pages without content yield an empty string. Rows are processed independently, so duplicate
    rows and null ids pass through, and empty input gives empty output. Other columns are ignored.
    """

    def extract_batch(values: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [classifier.main_text(html) for html in decode_strings(values)],
                pa.string(),
            )
        ]

    return map_values(
        pages, keep_cols, to_utf8_bytes("html"), extract_batch, "text string"
    )


def _extract_features(blocks: list[Block], chars_by_parent: Counter) -> np.ndarray:
    total_chars = max(chars_by_parent.total(), 1)
    return np.array(
        [
            (
                1.0,
                math.log(block.text.count(" ") + 1),
                block.link_share,
                block.text[-1] in ".!?。",
                block.element.tag in ("p", "pre", "blockquote"),
                block.element.tag in HEADING_TAGS,
                chars_by_parent[block.element.parent] / total_chars,
                block.element.depth > 0 and block.element.parent.holds_title,
            )
            for block in blocks
        ]
    )


def _markup_log_odds(blocks: list[Block]) -> list[float]:
    """Score blocks by markup, boosting those in the strongest central landmark type and penalising the rest equally.

    A title directly above boosted blocks is not penalised, so it can be kept with them.
    """
    elements = (block.element for block in blocks)
    strongest_landmark = max(
        (elem.landmark for elem in elements if elem.central and not elem.aside),
        default=NO_LANDMARK,
    )

    def score_block(block: Block) -> float:
        element = block.element
        if element.aside:
            return _ASIDE_LOG_ODDS
        link_log_odds = (
            0.0 if element.tag == "h1" else _ALL_LINKS_LOG_ODDS * block.link_share**4
        )
        if not element.central:
            return (
                min(-_LANDMARK_LOG_ODDS[strongest_landmark], _OUTLYING_LOG_ODDS)
                + link_log_odds
            )
        return (
            1 if element.landmark == strongest_landmark else -1
        ) * _LANDMARK_LOG_ODDS[strongest_landmark] + link_log_odds

    log_odds = list(map(score_block, blocks))
    for i, pair in enumerate(pairwise(blocks)):
        if _is_title_of(*pair):
            log_odds[i] = max(log_odds[i], min(log_odds[i + 1], 0.0))
    return log_odds


def _is_title_of(block: Block, next_block: Block) -> bool:
    title, body = block.element, next_block.element
    return (
        title.tag == "h1"
        and body.tag not in HEADING_TAGS
        and not (title.aside or body.aside)
    )


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_index_by_parent: dict = {}
    for i, block in enumerate(blocks):
        element = block.element
        if i:
            previous = blocks[i - 1].element
            tree_distance = (
                0
                if previous.parent is element.parent
                else 1 + abs(previous.depth - element.depth)
            )
            # Connect a title to its body text with sibling weight, regardless of its position in the tree.
            follows_title = tree_distance and _is_title_of(blocks[i - 1], block)
            weight = (
                _ADJACENT_WEIGHT + _SAME_PARENT_WEIGHT
                if follows_title
                else _ADJACENT_WEIGHT / (1 + tree_distance)
            )
            yield i - 1, i, round(_CAPACITY_SCALE * weight)
        if element.parent in last_index_by_parent and not element.aside:
            yield last_index_by_parent[element.parent], i, round(
                _CAPACITY_SCALE * _SAME_PARENT_WEIGHT
            )
        if not element.aside:
            last_index_by_parent[element.parent] = i


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in filter(None, map(read_blocks, decode_strings(batch.column(0)))):
            has_label = [
                block.element.aside or block.element.landmark == ARTICLE
                for block in blocks
            ]
            features = _extract_features(blocks, count_chars_by_parent(blocks))
            columns = {
                "features": list(features),
                "content": [not block.element.aside for block in blocks],
            }
            yield pa.record_batch(columns).filter(pa.array(has_label))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, n_iter: int = 200
) -> np.ndarray:
    """Fit logistic regression with an L2 penalty toward ``prior``. A fixed Hessian bound guarantees convergence."""
    l2_penalty = 1 + len(labels) / 100
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    )
    weights = prior
    for _ in range(n_iter):
        weights = weights - inv_hessian_bound @ (
            features.T @ (probability(features @ weights) - labels)
            + l2_penalty * (weights - prior)
        )
    return weights
