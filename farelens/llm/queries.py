"""Jobs that run the corpus operators on a folder of tables, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import byte_bpe, quality, toxicity
from farelens.llm.decontamination import measure_contamination
from farelens.llm.html_extraction import BlockClassifier, extract_main_text
from farelens.llm.jaccard import JaccardJoin
from farelens.llm.labels import held_out, select_training_labels
from farelens.llm.line_dedup import dedup_lines
from farelens.llm.pivot_search import PivotIndex
from farelens.llm.positional_index import PositionalIndex
from farelens.llm.segments import JaccardSimilarity
from farelens.llm.tables import read_table
from farelens.llm.token_counts import UnigramCounter, count_tokens
from farelens.llm.url_filter import Rule, classify_urls
from farelens.llm.vocabulary import resolve_tokenizer_path
from farelens.llm.word_segmentation import count_words

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(via) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
          FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of each id divisible by 100, quantising embeddings to 1/1024."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantised = F.transform("embedding", lambda x: F.floor(1024 * x))
    vectors = (
        read_table(spark, folder, "embeddings")
        .filter(is_finite)
        .select("vec_id", quantised.alias("vector"))
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, BlockClassifier.fit(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus, and count the lines removed from each document."""
    return dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        count_as="n_deleted_lines",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    jaccard_join = JaccardJoin.build(
        read_table(spark, folder, "documents"),
        JaccardSimilarity(shingle_words=3, threshold=0.9),
    )
    return jaccard_join.components().select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. The word segmentation vocabulary is built from the page text."""
    pages = read_table(spark, folder, "pages")
    vocabulary = count_words(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    return classify_urls(pages, URL_RULES, vocabulary)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and hash the ids of the matching items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the held-out fold."""
    labels = select_training_labels(read_table(spark, folder, "labels"), "quality")
    return _select_predictions(
        quality.classify_quality(read_table(spark, folder, "documents"), labels),
        quality.THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(
        docs, select_training_labels(read_table(spark, folder, "labels"), "toxic")
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.ByteBpeTokenizer.load(
        spark, resolve_tokenizer_path(BPE_RANKS_FILE, tokenizers)
    )
    return byte_bpe.encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation, for budgeting a training run."""
    counter = UnigramCounter.load(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers)
    )
    return count_tokens(read_table(spark, folder, "documents"), counter)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
