"""Byte-pair encoding (BPE) merges implemented with segment trees.

Leaf i of a piece's tree stores the rank of the pair starting at byte i in its high bits and i in its low bits. The
root therefore holds the leftmost pair with the lowest rank. A merge updates three leaves, those of the two merged
tokens and of the preceding live token, and each update propagates to the root.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from farelens.llm.tasks import offsets

# Pieces up to these lengths are merged in vectorised NumPy batches. Longer ones are too rare to fill a batch.
BATCH_WIDTHS = (2, 4, 8, 16, 32, 64)
_POSITION_BITS = 6
MAX_RANK = 2 ** (31 - _POSITION_BITS) - 2
_NO_PAIR = np.iinfo(np.int32).max
_TOMBSTONE = -1


class BpeMerger:
    """Encodes byte pieces as token ids, always merging the leftmost pair with the lowest rank first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.array(list(merges), np.int64))
        # An unknown pair has index -1, which selects the trailing _NO_PAIR sentinel.
        self._leaves = np.array(
            [*(rank << _POSITION_BITS for rank in merges.values()), _NO_PAIR], np.int32
        )

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets of each piece within them."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        byte_offsets = offsets(lengths)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        # A piece that is already in the vocabulary becomes one token, even if no sequence of merges produces it.
        piece_ids = np.array(
            [self._ranks.get(piece, _TOMBSTONE) for piece in pieces], np.int32
        )
        pending = piece_ids == _TOMBSTONE
        ids[np.repeat(~pending, lengths)] = _TOMBSTONE
        ids[byte_offsets[:-1][~pending]] = piece_ids[~pending]

        for width in BATCH_WIDTHS:
            batch_indices = np.flatnonzero(pending & (lengths <= width))
            pending[batch_indices] = False
            valid_mask = np.arange(width) < lengths[batch_indices, None]
            positions = (byte_offsets[batch_indices, None] + np.arange(width))[
                valid_mask
            ]
            padded_ids = np.full(valid_mask.shape, _TOMBSTONE, np.int32)
            padded_ids[valid_mask] = ids[positions]
            ids[positions] = self._merge_in_lockstep(padded_ids)[valid_mask]
        for i in np.flatnonzero(pending):
            ids[byte_offsets[i] : byte_offsets[i + 1]] = self._merge_alone(pieces[i])

        live_mask = ids != _TOMBSTONE
        return ids[live_mask], offsets(live_mask)[byte_offsets]

    def _leaf(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self._leaves[pair_indices].reshape(left.shape) | position

    def _merge_in_lockstep(self, ids: np.ndarray) -> np.ndarray:
        """Merge a batch of byte id rows, using one segment tree per row and one merge per row in each iteration."""
        n_rows, width = ids.shape
        # The padding column is a sentinel for the missing neighbour at both ends, at index ``width`` and index -1.
        tokens = np.pad(ids, ((0, 0), (0, 1)), constant_values=_TOMBSTONE)
        next_pos = np.tile(np.arange(1, width + 2, dtype=np.int16), (n_rows, 1))
        prev_pos = next_pos - 2
        trees = np.empty((n_rows, 2 * width), np.int32)
        trees[:, width:] = self._leaf(
            tokens[:, :-1], tokens[:, 1:], np.arange(width, dtype=np.int32)
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.reshape(-1)

        def update(
            rows: np.ndarray, position: np.ndarray, value: np.ndarray | int
        ) -> None:
            tree_offset = rows * 2 * width
            node = position + width
            nodes[tree_offset + node] = value
            for _ in range(width.bit_length() - 1):
                value = np.minimum(value, nodes[tree_offset + (node ^ 1)])
                node = node >> 1
                nodes[tree_offset + node] = value

        rows = np.arange(n_rows)
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            rank, left = np.divmod(trees[rows, 1], 1 << _POSITION_BITS)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            predecessor = prev_pos[rows, left]
            tokens[rows, left], tokens[rows, right] = rank, _TOMBSTONE
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            update(rows, right, _NO_PAIR)
            update(rows, left, self._leaf(rank, tokens[rows, successor], left))
            has_prev = predecessor >= 0
            rows_with_prev = rows[has_prev]
            predecessor = predecessor[has_prev]
            update(
                rows_with_prev,
                predecessor,
                self._leaf(
                    tokens[rows_with_prev, predecessor], rank[has_prev], predecessor
                ),
            )
        return tokens[:, :-1]

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge a single piece of any length in O(n log n)."""
        size = len(piece)
        width = 1 << size.bit_length()
        no_pair = (MAX_RANK + 1) * width
        tokens = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [no_pair] * (2 * width)

        def compute_leaf(start: int) -> int:
            rank = (
                self._ranks.get(piece[start : next_pos[next_pos[start]]])
                if next_pos[start] < size
                else None
            )
            return no_pair if rank is None else rank * width + start

        def update(position: int, value: int) -> None:
            node = position + width
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        for start in range(size):
            update(start, compute_leaf(start))
        while tree[1] != no_pair:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update(right, no_pair)
            update(left, compute_leaf(left))
            if prev_pos[left] >= 0:
                update(prev_pos[left], compute_leaf(prev_pos[left]))
        return tokens
