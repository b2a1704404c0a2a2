"""Partition-based candidate filtering for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most H shingles. By the pigeonhole principle, if shingles are hashed into more than H
segments, two similar sets must have at least one identical segment. The number of segments depends on the set's size
band, and a pair is always matched in the band of its larger set.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from farelens.llm.hashing import combine_hashes, mix64

# Maximum set size in each band.
BAND_UPPER_BOUNDS = tuple(8 * 3**band // 2**band for band in range(96))
SKETCH_WORDS = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity criterion: two texts match if the Jaccard index of their word shingles is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words yields
    a single shingle of all its words. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: Fraction | float = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def overlap(self, left: bytes, right: bytes) -> tuple[int, int]:
        """Return the exact intersection and union sizes of two texts' shingle sets, comparing words, not hashes."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        intersection_size = len(left_shingles & right_shingles)
        return (
            intersection_size,
            len(left_shingles) + len(right_shingles) - intersection_size,
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = word_hashes
        for start in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = combine_hashes(shingles[:-1], word_hashes[start:])
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def most_differences(self, total_size: int) -> int:
        """Return H, the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator - numerator) * total_size // (denominator + numerator)

    def largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def bands(self, size: int) -> range:
        """Return a set's own size band, followed by the bands of larger sets it could match."""
        if not size:
            return range(0)
        return range(
            bisect_left(BAND_UPPER_BOUNDS, size),
            bisect_left(BAND_UPPER_BOUNDS, self.largest_partner(size)) + 1,
        )

    def segments(self, band: int) -> int:
        """Return a band's segment count, with 1/8 headroom so that high-frequency segments can be skipped."""
        max_differences = self.most_differences(2 * BAND_UPPER_BOUNDS[band])
        return max_differences + max_differences // 8 + 2

    def segments_in_common(self, size: int, band: int) -> int:
        """Return the minimum number of segments a set shares with any similar set matched in ``band``."""
        return self.segments(band) - self.most_differences(
            size + min(self.largest_partner(size), BAND_UPPER_BOUNDS[band])
        )

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature of each segment and the segment id of each shingle.

        A signature is a sum of hashes, so a shingle can be removed from it by subtracting its hash.
        """
        n_segments = self.segments(band)
        segment_ids = (shingles % np.uint64(n_segments)).astype(np.int32)
        hash_sums = mix64(
            np.arange(band << 32, (band << 32) + n_segments, dtype=np.uint64)
        )
        np.add.at(hash_sums, segment_ids, shingles)
        return hash_sums, segment_ids

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    bucket_counts = np.bincount(
        (shingles >> np.uint64(32)).astype(np.int64) % n_bits, minlength=n_bits
    )
    return np.packbits(bucket_counts & 1).view(np.int64)
