"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character. A Viterbi pass stores only the
best score for each prefix and the number of pieces on that path, so no backtracking is needed.

The rules match those of unigram tokenizers: ties go to the path whose last piece starts first, and a character that
is not a piece may be consumed as unknown, scoring 10 below the lowest-scoring piece. Scores are accumulated in
double precision within a word.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from farelens.llm.tasks import map_values, decode_strings, to_utf8_bytes
from farelens.llm.vocabulary import read_vocabulary_file

UNKNOWN_PENALTY = 10.0
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
# Token counts of frequent words are cached for speed; the cache does not affect results.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts the pieces in the best-scoring segmentation of a text.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise a run of unknown
    characters counts as one token. ``normalizer`` is the SentencePiece model used to normalize the text first, which
    marks spaces as ``▁``.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: sentencepiece.SentencePieceProcessor | None = None,
    ) -> None:
        if not scores or "" in scores:
            raise ValueError("A vocabulary needs at least one piece, and no empty one")
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        # Words can be counted independently if no piece or run of unknowns can cross a word boundary.
        self._by_word = "▁" in scores and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )
        self._remembered: dict[str, int] = {}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UnigramCounter:
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        BPE models can also be loaded. The counts then reflect the best-scoring segmentation, which may differ
        from the one produced by the model's merges.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary_file(spark, path)
        )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model)

    def count(self, text: str) -> int:
        """Return the number of tokens in a text of any length."""
        if self._normalizer is not None:
            text = self._normalizer.normalize(text)
        if not self._by_word:
            return self._viterbi(text)
        get_cached = self._remembered.get
        return sum(
            [
                get_cached(word) or self._count_word(word)
                for word in _WORD_PATTERN.findall(text)
            ]
        )

    def _count_word(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._remembered) >= _MAX_CACHED_WORDS:
                self._remembered.clear()
            self._remembered[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best-scoring path.

        Entry i of each list describes the prefix ending at character i; the extra last entry is the empty prefix.
        """
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score) in self._steps(text):
            if length:
                if (path_score := best_scores[end - length] + score) > best_scores[end]:
                    best_scores[end], counts[end] = path_score, counts[end - length] + 1
            elif (path_score := best_scores[end - 1] + score) > best_scores[end]:
                added_tokens = (
                    len(text[end].encode())
                    if self._byte_fallback
                    else last_unknown != end - 1
                )
                best_scores[end], counts[end], last_unknown = (
                    path_score,
                    counts[end - 1] + added_tokens,
                    end,
                )
        return counts[len(text) - 1]

    def _steps(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return matches in automaton order: by end position, longest first. Unknown characters have length 0."""
        matches = self._pieces.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_matches = (
            (i, (0, self._unknown_score))
            for i, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the ``n_tokens`` of each row's full ``text``, in one pass without a shuffle.

    Null or empty text has 0 tokens. Rows are processed independently, so duplicates and null ids are preserved and
    empty input gives empty output. Other columns are ignored.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [broadcast_counter.value.count(text) for text in decode_strings(texts)],
                pa.int64(),
            )
        ]

    return map_values(
        docs, keep_cols, to_utf8_bytes("text"), count_batch, "n_tokens bigint"
    )
