"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import random
from collections import Counter

import corpus_pipeline
from farelens.llm.byte_bpe import ByteBpeTokenizer, decode
from farelens.llm.queries import BPE_RANKS_FILE
from farelens.llm.tables import SCHEMAS
from farelens.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, generate_text, table


def write_tables(spark, data_dir, docs, labels=(), benchmark=()):
    document_rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in docs
    ]
    for name, rows in {
        "documents": document_rows,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_removes_low_quality_duplicate_and_contaminated_text_and_keeps_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_docs = {
        doc_id: f"{generate_text(rng, rng.randint(60, 90))}\n{generate_text(rng, 70)}"
        for doc_id in range(60)
    }
    low_quality_docs = {
        doc_id: generate_text(rng, 100).upper().replace(" ", "!! ")
        for doc_id in range(60, 80)
    }
    unique_line = generate_text(rng, 80)
    benchmark_item = generate_text(rng, 30)
    injected_docs = {
        100: clean_docs[0],
        101: f"{unique_line}\n{clean_docs[1].splitlines()[0]}",
        102: "new " + clean_docs[2] + " words",
        103: f"{generate_text(rng, 70)}\n{generate_text(rng, 40)} {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in clean_docs), None) for doc_id in range(10, 75)]
    data_dir = write_tables(
        spark,
        tmp_path,
        (clean_docs | low_quality_docs | injected_docs).items(),
        labels,
        [(1, benchmark_item)],
    )

    encoded_df = corpus_pipeline.run(spark, data_dir)

    decoded_df = decode(
        encoded_df.filter("round_trips"),
        ByteBpeTokenizer.load(spark, resolve_tokenizer_path(BPE_RANKS_FILE)),
    )
    assert to_multiset(decoded_df) == Counter(
        (doc_id, text.encode())
        for doc_id, text in (clean_docs | {101: unique_line}).items()
    )


def test_edge_case_rows_and_extra_columns_pass_through_every_stage(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
    assert to_multiset(docs, "doc_id", "round_trips") == Counter(
        (doc_id, True) for doc_id, _ in set(EDGE_CASE_DOCUMENTS)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
