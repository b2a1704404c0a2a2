"""Byte-level BPE encoding and decoding of documents, producing the same token ids as tiktoken for the same ranks.

Both operations are map-only. Each task processes text in batches of a few megabytes: it pre-tokenizes each distinct
word once, applies BPE merges to each distinct piece once (see ``merge_trees``), then gathers the ids per document.

Letter and number classes are pinned to Unicode 16 to match tiktoken, although ``regex`` supports later versions.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.merge_trees import MAX_RANK, BpeMerger
from farelens.llm.tasks import (
    map_values,
    offsets,
    pack_binary_array,
    decode_strings,
    to_utf8_bytes,
)
from farelens.llm.vocabulary import read_vocabulary_file

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U00016FF4-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_ASCII_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_UNICODE_SPLIT_REGEX = regex.compile(
    regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_NEWER_UNICODE_RANGES}]]",
        SPLIT_PATTERN,
    ),
    regex.V1,
)
TOKEN_ID_DTYPE = np.dtype("<u4")


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that encodes each ``SPLIT_PATTERN`` match independently using a ranked vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) <= MAX_RANK
        ):
            raise ValueError(f"Ranks must be distinct and lie between 0 and {MAX_RANK}")
        self._merger = BpeMerger(dict(ranks))
        token_by_rank = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for all out-of-range ids.
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)],
            pa.binary(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpeTokenizer:
        """Load a tokenizer from a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in read_vocabulary_file(spark, path).splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_batch(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token count and packed token ids for each text."""
        words, text_word_offsets = _split_into_words(texts.to_pylist())
        words = words.dictionary_encode()
        word_pieces = pa.array(
            map(_pretokenize, decode_strings(words.dictionary)), pa.list_(pa.binary())
        )
        pieces = word_pieces.flatten().dictionary_encode()
        ids, id_offsets = self._merger.merge(pieces.dictionary.to_pylist())
        ids, id_offsets = _gather_token_ids(
            ids, id_offsets, pieces.indices, word_pieces.offsets.to_numpy()
        )
        ids, id_offsets = _gather_token_ids(
            ids, id_offsets, words.indices, text_word_offsets
        )
        return pa.array(np.diff(id_offsets)), pack_binary_array(
            ids.astype(TOKEN_ID_DTYPE), id_offsets
        )

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it contains an unknown or truncated id."""
        unknown_id = len(self._tokens) - 1
        packed_unknown = np.array([unknown_id], TOKEN_ID_DTYPE).tobytes()
        values = [
            packed_unknown if len(value) % TOKEN_ID_DTYPE.itemsize else value
            for value in token_ids.to_pylist()
        ]
        tokens = self._tokens.take(
            np.minimum(np.frombuffer(b"".join(values), TOKEN_ID_DTYPE), unknown_id)
        )
        token_offsets = offsets(
            [len(value) // TOKEN_ID_DTYPE.itemsize for value in values]
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(token_offsets, tokens), pa.scalar(b"")
        )


def encode(
    docs: DataFrame, tokenizer: ByteBpeTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text`` without truncation, returning the ``keep`` columns plus ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values, the format training data loaders expect. Special
    tokens are neither added nor recognised. Null or empty text yields no tokens. Rows are encoded independently, so
    duplicates and null ids pass through and empty input produces empty output. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_values(
        docs,
        keep,
        to_utf8_bytes("text"),
        lambda texts: tokenizer_bc.value.encode_batch(texts),
        "n_tokens bigint, token_ids binary",
    )


def decode(
    encoded: DataFrame, tokenizer: ByteBpeTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning the ``keep`` columns plus ``decoded``.

    Null ``token_ids`` decode to empty bytes. A sequence with an unknown or truncated id decodes to null.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    token_ids = F.coalesce("token_ids", F.lit(b""))
    return map_values(
        encoded,
        keep,
        token_ids,
        lambda ids: [tokenizer_bc.value.decode_batch(ids)],
        "decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: ByteBpeTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``encode`` columns plus ``decoded``. Uses one Python worker per task, whereas chaining uses two."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        n_tokens, token_ids = tokenizer_bc.value.encode_batch(texts)
        return [n_tokens, token_ids, tokenizer_bc.value.decode_batch(token_ids)]

    return map_values(
        docs,
        keep,
        to_utf8_bytes("text"),
        round_trip_batch,
        "n_tokens bigint, token_ids binary, decoded binary",
    )


def _pretokenize(word: str) -> list[str]:
    """Split a word with ``SPLIT_PATTERN``. Both regexes are equivalent on ASCII input, where the ASCII one is faster."""
    return (_ASCII_SPLIT_REGEX if word.isascii() else _UNICODE_SPLIT_REGEX).findall(
        word
    )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to visible ASCII, returning the words and each text's word offsets.

    ``SPLIT_PATTERN`` always ends a match at these positions, so each distinct word only needs pre-tokenizing once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = offsets([len(text) for text in texts])
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    next_visible_in_same_text = is_visible[2:] & ~is_boundary[2:-1]
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | next_visible_in_same_text
    )
    word_offsets = np.flatnonzero(is_boundary)
    return pack_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _gather_token_ids(
    ids: np.ndarray,
    id_offsets: np.ndarray,
    indices: pa.Array,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate dictionary entries' ids by group. Group i is ``indices[group_offsets[i]:group_offsets[i + 1]]``."""
    gathered = pa.LargeListArray.from_arrays(id_offsets, ids).take(indices)
    return gathered.flatten().to_numpy(), gathered.offsets.to_numpy()[group_offsets]
