"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.byte_bpe import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    decode,
    encode,
)
from farelens.llm.queries import BPE_RANKS_FILE, bpe_round_trip
from farelens.llm.tables import read_table
from farelens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    table,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT = st.text(" \n\t\r\x1c\x85  's'lld aA1é.!日\U0001f600", max_size=30)


def build_tokenizers(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        ByteBpeTokenizer(ranks),
        lambda text: np.array(
            encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
        ).tobytes(),
    )


def read_ranks(filename):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(filename)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def tokenizers():
    return build_tokenizers(read_ranks(BPE_RANKS_FILE))


def assert_same_ids_and_round_trip(tokenizers, texts):
    tokenizer, reference_encode = tokenizers
    _, token_ids = tokenizer.encode_batch(pa.array(texts, pa.binary()))
    assert token_ids.to_pylist() == list(map(reference_encode, texts))
    assert tokenizer.decode_batch(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cs"])),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(tokenizers, texts):
    assert_same_ids_and_round_trip(tokenizers, texts)


def test_pretokenization_matches_tiktoken_across_code_points():
    # A letter or digit merges with the next byte if and only if pre-tokenization keeps both in the same piece.
    pairs = (prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(256))
    probe_tokenizers = build_tokenizers(
        SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids_and_round_trip(
        probe_tokenizers, [f"a{character} 1{character}" for character in characters]
    )


def test_handles_long_pieces_and_merge_rank_ties(tokenizers):
    texts = [
        unit * length
        for unit in ("a", " ", "ab", "0", "=", "語")
        for length in (*range(1, 70), 5000)
    ]
    assert_same_ids_and_round_trip(tokenizers, [*texts, "x  ", "y", "<|endoftext|>"])


def test_supports_multilingual_vocabulary():
    texts = [
        "Größere Änderungen, naïveté",
        "Привет, мир! こんにちは世界",
        "it's 12345 o'clock",
    ]
    assert_same_ids_and_round_trip(
        build_tokenizers(read_ranks("byte_bpe_multi_50k.tiktoken")), texts
    )


def test_supports_arbitrary_merge_rank_order():
    rng = random.Random(0)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(50)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 100))) for _ in range(400)]
    assert_same_ids_and_round_trip(build_tokenizers(ranks), texts)


def test_round_trips_edge_case_and_long_documents(spark, tokenizers):
    tokenizer, reference_encode = tokenizers
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(random.Random(0), 200_000))]
    encoded_df = encode(documents(spark, rows), tokenizer)
    assert to_multiset(
        decode(encoded_df, tokenizer, keep=encoded_df.columns)
    ) == Counter(
        (
            doc_id,
            len(reference_encode(text)) // 4,
            reference_encode(text),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )
    assert encode(documents(spark, []), tokenizer).isEmpty()


def test_unknown_and_truncated_ids_decode_to_null(spark):
    rows = [(1, b"a\0\0\0"), (2, b"a\0\0\0\0\0\0\xff"), (3, b"a\0"), (4, None)]
    decoded_df = decode(
        table(spark, rows, "doc_id bigint, token_ids binary"),
        ByteBpeTokenizer(SINGLE_BYTE_RANKS),
    )
    assert dict(decoded_df.collect()) == {1: b"a", 2: None, 3: None, 4: b""}


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpeTokenizer({b"a": 0})


def test_job_digests_match_tiktoken(spark, small, tokenizers):
    expected = Counter()
    for doc_id, text in (
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    ):
        token_ids = tokenizers[1](text)
        expected[
            doc_id,
            len(token_ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())),
        ] += 1
    assert to_multiset(bpe_round_trip(spark, small)) == expected
