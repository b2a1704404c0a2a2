"""Tests that compare token counts with the unigram encoders of the SentencePiece and tokenizers libraries."""

import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers.models import Unigram

from farelens.llm.queries import SENTENCEPIECE_MODEL_FILE, token_counts
from farelens.llm.tables import read_table
from farelens.llm.token_counts import UnigramCounter, count_tokens
from farelens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

# Appending this protobuf field to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def counter(spark):
    return UnigramCounter.load(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    model_bytes = Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    return sentencepiece.SentencePieceProcessor(
        model_proto=model_bytes + UNIGRAM_MODEL_TYPE_PROTO
    )


@pytest.fixture(scope="module")
def expected_count(model):
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    encoder = Unigram(pieces, model.unk_id(), byte_fallback=True)
    return lambda text: len(encoder.tokenize(model.normalize(text or "")))


@pytest.mark.parametrize("within_words", [True, False])
def test_counts_match_reference_for_ties_and_unknown_characters(within_words):
    rng = random.Random(0)
    for _ in range(150):
        pieces = ["".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(25)]
        if within_words:
            pieces = ["▁", *(piece for piece in pieces if "▁" not in piece.lstrip("▁"))]
        scores = {piece: -float(rng.randint(1, 4)) for piece in pieces}
        unigram_counter = UnigramCounter(scores)
        reference = Unigram([("<unk>", 0.0), *scores.items()], 0)
        for text in (
            "".join(rng.choices("aabbc▁x", k=rng.randint(0, 25))) for _ in range(30)
        ):
            assert unigram_counter.count(text) == len(reference.tokenize(text)), (
                scores,
                text,
            )


def test_counts_match_sentencepiece(counter, model):
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Größere\nÄnderungen",
        "x\U0001f9ff\U0001f9ffy",
        "<s>",
    ]
    assert list(map(counter.count, texts)) == list(map(len, model.encode(texts)))


def test_count_tokens_handles_edge_cases_and_long_documents(
    spark, counter, expected_count
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(random.Random(0), 50_000)),
        (2, "ab" * 50_000),
    ]
    expected = Counter((doc_id, expected_count(text)) for doc_id, text in rows)
    assert to_multiset(count_tokens(documents(spark, rows), counter)) == expected
    assert count_tokens(documents(spark, []), counter).isEmpty()


def test_token_counts_job_covers_every_document(spark, small, expected_count):
    docs = read_table(spark, small, "documents").collect()
    assert dict(token_counts(spark, small).collect()) == {
        doc.doc_id: expected_count(doc.text) for doc in docs
    }
