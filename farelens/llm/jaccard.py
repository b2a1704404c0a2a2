"""Exact Jaccard similarity self-join on the word shingles of documents, based on the pigeonhole principle.

1. Emit the segment signatures of every document (see ``segments``). A document that shares too few signatures with
   the rest of the corpus cannot have a match, which prunes most documents.
2. Deduplicate the remaining shingle sets. Index each set by its segment subsets and their one-deletion
   neighbourhoods.
3. Allocate H + 1 probe units per set, where H is the maximum symmetric difference. Probing a segment counts as one
   unit, and also probing its neighbourhood as two. Units go to the shortest inverted lists, which avoids boilerplate.
4. Verify the candidate pairs from those lists against their actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelens.llm.components import merge_components
from farelens.llm.frames import (
    broadcast_if_small,
    document_key,
    to_keyed_rows,
    checkpoint_to_parquet,
)
from farelens.llm.segments import SKETCH_WORDS, JaccardSimilarity, parity_sketch
from farelens.llm.tasks import split_batches, map_batches, map_values, to_utf8_bytes

# An inverted list holds the sets with a given signature, either for a full segment or with one shingle deleted.
_INVERTED_LIST_KEY = ["signature", "deleted"]
_INITIAL_ROUND_SIZE = 4
_ROUND_GROWTH_FACTOR = 32
_ATTEMPTS_PER_ROUND = 2
_MEMBERS_PER_TASK = 512
_SIGNATURE_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity index over a corpus, queried through ``components`` and ``links``.

    Null, empty and blank texts have no shingles and no links. Every input row is included: repeated rows are treated
    as duplicates, and rows that share an id are each compared by their own text. Other columns are ignored, and
    empty input gives empty results.
    """

    similarity: JaccardSimilarity
    profiles: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ) -> JaccardJoin:
        """Index the full ``text`` of every row."""
        texts = docs.select(
            document_key().alias("doc"), to_utf8_bytes("text").alias("text")
        )
        profile_schema = "n_shingles bigint, fingerprint binary, bands array<struct<band: int, segments: int, needed: int>>"
        profiles = checkpoint_to_parquet(
            map_values(
                texts,
                ["doc"],
                F.col("text"),
                partial(_compute_profiles, similarity),
                profile_schema,
            ),
            "profiles",
        )
        sets = _deduplicate_shingle_sets(
            texts, _filter_candidate_profiles(texts, profiles, similarity), similarity
        )
        return cls(similarity, profiles, sets, _build_inverted_lists(sets, similarity))

    def components(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``n_shingles`` and the connected component of every row.

        ``component_id`` is the lowest id in the component, and ``leader`` is the key of the document with that id.
        ``set_id`` is the lowest id among documents with the same shingle set and identifies them in ``links``. Both
        minimums ignore null ids.
        """
        members = self.sets.select("node", "fingerprint", "doc").join(
            self._connect(), "node"
        )
        leaders = checkpoint_to_parquet(
            members.groupBy("component").agg(_min_document_key().alias("leader")),
            "leaders",
        )
        set_leaders = members.join(broadcast_if_small(leaders), "component").selectExpr(
            "fingerprint", "doc AS first", "leader"
        )
        joined_df = self.profiles.join(set_leaders, "fingerprint", "left")
        return joined_df.withColumns(
            {name: F.coalesce(name, "doc") for name in ("first", "leader")}
        ).selectExpr(
            "doc",
            "doc.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "first.doc_id AS set_id",
            "leader",
        )

    def links(self) -> DataFrame:
        """Return all pairs of distinct, similar sets: ``doc_id``, ``other_id``, and ``shared`` and ``union`` sizes.

        Sets are identified by ``set_id``. The output is quadratic in the size of each near-duplicate cluster.
        """
        pairs = self._verified(
            self._candidates(self._unlinked_entries(), F.col("length"))
        )
        ids = self.sets.select("node", "doc.doc_id")
        pairs_with_ids = pairs.join(ids.toDF("one", "first"), "one").join(
            ids.toDF("other", "second"), "other"
        )
        sorted_ids = F.array_sort(F.array("first", "second"))
        return pairs_with_ids.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_id"),
            "shared",
            "union",
        )

    def _unlinked_entries(self) -> DataFrame:
        """Assign each set its own component. Probes are marked ``in_main`` so that they join with all members."""
        return self.entries.withColumns(
            {"component": F.col("node"), "in_main": F.col("probe")}
        )

    def _connect(self) -> DataFrame:
        """Return the ``component`` of every ``node``, skipping verification of pairs that are already connected.

        Early rounds sample a few members of each list and verify only each set's nearest candidates, which connects
        most of a large cluster. The final round checks all pairs that are still unconnected, so no link is missed.
        """
        labels = self.sets.select("node", F.col("node").alias("component"))
        if self.entries.isEmpty():
            return labels
        labels = self._wave(
            self._unlinked_entries(), labels, _INITIAL_ROUND_SIZE, is_last=False
        )
        entries, max_list_length = _filter_unresolved_lists(self.entries, labels)
        round_size = _INITIAL_ROUND_SIZE
        is_last = not max_list_length
        while not is_last:
            round_size *= _ROUND_GROWTH_FACTOR
            is_last = round_size >= max_list_length
            labels = self._wave(
                _attach_component_labels(entries, labels), labels, round_size, is_last
            )
        return labels

    def _wave(
        self, entries: DataFrame, labels: DataFrame, round_size: int, is_last: bool
    ) -> DataFrame:
        candidates = self._candidates(entries, F.least("length", F.lit(round_size)))
        if not is_last:
            distance_rank = F.dense_rank().over(
                Window.partitionBy("one").orderBy("distance", "other")
            )
            candidates = candidates.withColumn("try", distance_rank).filter(
                F.col("try") <= _ATTEMPTS_PER_ROUND
            )
        edges = self._verified(candidates).selectExpr(
            "components[0] AS one", "components[1] AS other"
        )
        return checkpoint_to_parquet(merge_components(labels, edges), "labels")

    def _candidates(self, entries: DataFrame, sample_size: Column) -> DataFrame:
        """Pair each probe with potential matches from other components, sampling about ``sample_size`` list members.

        Long lists are split into slices. The join key includes whether a member is in the list's main component,
        so probes from that component never scan those members.
        """
        sketches = broadcast_if_small(
            self.sets.select("node", "size", "sketch"), F.lit(3)
        )
        enriched_df = entries.join(sketches, "node").withColumn(
            "set", F.struct("node", "component", "size", "sketch")
        )
        bucket = F.pmod("node", "length")
        members = enriched_df.filter(~F.col("probe") & (bucket < sample_size)).select(
            *_INVERTED_LIST_KEY,
            F.floor(bucket / _MEMBERS_PER_TASK).alias("slice"),
            "in_main",
            F.col("set").alias("b"),
        )
        probes = (
            enriched_df.filter("probe")
            .withColumn(
                "slice",
                F.explode(
                    F.sequence(F.lit(0), F.floor((sample_size - 1) / _MEMBERS_PER_TASK))
                ),
            )
            .withColumn(
                "in_main",
                F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_main")))),
            )
            .select(*_INVERTED_LIST_KEY, "slice", "in_main", F.col("set").alias("a"))
        )
        hamming_sql = " + ".join(
            f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
        distance = F.expr(f"greatest(abs(a.size - b.size), {hamming_sql})")
        return (
            probes.join(members, [*_INVERTED_LIST_KEY, "slice", "in_main"])
            .filter("a.component != b.component")
            .filter(
                distance
                <= _max_symmetric_difference(
                    F.col("a.size") + F.col("b.size"), self.similarity
                )
            )
            .select(
                F.col("a.node").alias("one"),
                F.col("b.node").alias("other"),
                F.sort_array(F.array("a.component", "b.component")).alias("components"),
                distance.alias("distance"),
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other", "components"
        )
        pairs = checkpoint_to_parquet(pairs.distinct(), "pairs")
        # Shuffle only the texts referenced by a candidate pair; later rounds need very few.
        candidate_nodes = broadcast_if_small(
            pairs.select(F.explode(F.array("one", "other")).alias("node"))
        )
        texts = self.sets.select("node", "text").join(
            candidate_nodes, "node", "left_semi"
        )
        text_pairs = pairs.join(texts.toDF("one", "first"), "one").join(
            texts.toDF("other", "second"), "other"
        )
        schema = "one bigint, other bigint, components array<bigint>, shared bigint, union bigint"
        overlaps = map_batches(
            text_pairs, partial(_compute_overlaps, self.similarity), schema
        )
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        return overlaps.filter(
            denominator * F.col("shared") >= numerator * F.col("union")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    If that row is repeated, one copy is kept. Documents without words belong to no cluster and are all kept.
    """
    components = (
        JaccardJoin.build(docs, similarity).components().filter("n_shingles > 0")
    )
    counts_by_key = components.groupBy(
        "doc", (F.col("doc") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = checkpoint_to_parquet(
        counts_by_key.filter("NOT leads OR count > 1").drop("count"), "duplicates"
    )
    keyed_df = to_keyed_rows(docs)
    deduped_df = keyed_df.join(broadcast_if_small(duplicate_keys), "doc", "left_anti")
    repeated_leaders = duplicate_keys.filter("leads")
    if not repeated_leaders.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(repeated_leaders), "doc", "left_semi"
            ).dropDuplicates(["doc"])
        )
    return deduped_df.select("row.*")


def _min_document_key() -> Column:
    return F.min_by("doc", F.struct(F.col("doc.doc_id").isNull(), "doc"))


def _max_symmetric_difference(
    total_size: Column, similarity: JaccardSimilarity
) -> Column:
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return F.call_function(
        "div", (denominator - numerator) * total_size, F.lit(denominator + numerator)
    )


def _filter_candidate_profiles(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the profiles of documents that share enough segments with the rest of the corpus in at least one band.

    Empty segments count as shared. Rows with the same id are aggregated together, which can only add false positives.
    """
    owner = F.coalesce("doc.doc_id", F.lit(0)).alias("owner")
    signatures = map_batches(
        texts.select(owner, "text"),
        partial(_emit_nonempty_segments, similarity),
        "owner bigint, band int, signature bigint",
    )
    unshared_segments = (
        signatures.groupBy("band", "signature")
        .agg(F.count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter("holders = 1")
        .select("owner", "band", F.lit(-1).alias("segments"))
    )
    band_eligibility = (
        profiles.select(owner, F.inline("bands"))
        .unionByName(unshared_segments, allowMissingColumns=True)
        .groupBy("owner", "band")
        .agg((F.sum("segments") >= F.min("needed")).alias("enough"))
    )
    return profiles.select("*", owner).join(
        band_eligibility.filter("enough"), "owner", "left_semi"
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, profiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per distinct shingle set, with its first document's text and a pseudorandom ``node`` id."""
    representatives = profiles.groupBy(
        "fingerprint", F.col("n_shingles").alias("size")
    ).agg(_min_document_key().alias("doc"))
    # Hashing a single 64-bit value is bijective, so node ids cannot collide.
    nodes = checkpoint_to_parquet(
        representatives.withColumn("node", F.xxhash64(F.monotonically_increasing_id())),
        "firsts",
    )
    sets = texts.join(broadcast_if_small(nodes, F.lit(2)), "doc").dropDuplicates(
        ["node"]
    )

    def compute_sketches(values: pa.Array) -> list[pa.Array]:
        sketches = [
            parity_sketch(similarity.hashed_shingles(text))
            for text in values.to_pylist()
        ]
        return [values, pa.array(sketches, pa.list_(pa.int64()))]

    return checkpoint_to_parquet(
        map_values(
            sets,
            nodes.columns,
            F.col("text"),
            compute_sketches,
            "text binary, sketch array<bigint>",
        ),
        "sets",
    )


def _build_inverted_lists(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the inverted list members and the lowest-cost probes for each set, along with the list lengths."""

    def compute_signatures(neighbourhoods: bool) -> DataFrame:
        batch_fn = partial(_emit_index_signatures, similarity, neighbourhoods)
        schema = "node bigint, segment int, deleted boolean, signature bigint"
        return map_batches(sets.select("node", "text"), batch_fn, schema)

    def count_by_signature(entries: DataFrame, count_col: str) -> DataFrame:
        return checkpoint_to_parquet(
            entries.groupBy("signature").agg(F.count("*").alias(count_col)), count_col
        )

    # A one-deletion signature matters only if it matches a full segment of another set. The list-length tables
    # grow with the corpus, so they need a shuffle join; checkpointing them lets Spark split skewed keys.
    index = checkpoint_to_parquet(
        compute_signatures(True).join(
            count_by_signature(compute_signatures(False), "whole"), "signature"
        ),
        "index",
    )
    index = index.join(
        count_by_signature(index.filter("deleted"), "shortened"), "signature", "left"
    ).fillna({"shortened": 0})

    lookups_sql = """inline(CASE WHEN deleted THEN array(struct(2 AS unit, false AS deleted, whole AS cost))
        ELSE array(struct(1 AS unit, false AS deleted, whole - 1 AS cost),
                   struct(2 AS unit, true AS deleted, shortened AS cost)) END)"""
    probe_budgets = sets.select(
        "node",
        (_max_symmetric_difference(2 * F.col("size"), similarity) + 1).alias("units"),
    )
    # Costs are cumulative within a segment, so its second unit is never selected without its first.
    cost_window = Window.partitionBy("node").orderBy("total_cost", "unit", "segment")
    probes = (
        index.filter("segment >= 0")
        .selectExpr("node", "segment", "signature", lookups_sql)
        .join(probe_budgets, "node")
        .repartition("node")
        .withColumn(
            "total_cost",
            F.sum("cost").over(Window.partitionBy("node", "segment").orderBy("unit")),
        )
        .withColumn("choice", F.dense_rank().over(cost_window))
        .filter("choice <= units AND cost > 0")
        .selectExpr(
            *_INVERTED_LIST_KEY,
            "cost + int(unit = 1) AS length",
            "node",
            "true AS probe",
        )
    )
    members = index.filter("whole + shortened > 1").selectExpr(
        *_INVERTED_LIST_KEY, "if(deleted, shortened, whole)", "node", "false"
    )
    return checkpoint_to_parquet(probes.union(members), "entries")


def _filter_unresolved_lists(
    entries: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the entries of probed lists that still span multiple components, and the maximum list length.

    ``main`` is the list's largest component, and ``in_main`` indicates whether the entry's set belongs to it.
    """
    labelled_entries = entries.join(broadcast_if_small(labels), "node")
    component_stats = labelled_entries.groupBy(*_INVERTED_LIST_KEY, "component").agg(
        F.count("*").alias("entries"), F.bool_or("probe").alias("probed")
    )
    list_stats = component_stats.groupBy(*_INVERTED_LIST_KEY).agg(
        F.max_by("component", "entries").alias("main"),
        ((F.count("*") > 1) & F.bool_or("probed")).alias("open"),
    )
    unresolved_lists = broadcast_if_small(
        checkpoint_to_parquet(list_stats.filter("open").drop("open"), "lists")
    )
    remaining = (
        labelled_entries.join(unresolved_lists, _INVERTED_LIST_KEY)
        .withColumn("in_main", F.expr("component = main"))
        .drop("component")
    )
    remaining = checkpoint_to_parquet(remaining, "entries")
    return remaining, remaining.agg(F.max("length")).first()[0] or 0


def _attach_component_labels(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each entry's current ``component`` and update ``in_main``.

    A large component usually keeps its label, so sets newly merged into it are marked ``in_main`` too.
    """
    return entries.join(broadcast_if_small(labels), "node").withColumn(
        "in_main", F.expr("in_main OR component = main")
    )


def _compute_profiles(similarity: JaccardSimilarity, texts: pa.Array) -> list[pa.Array]:
    sizes, fingerprints, bands = [], [], []
    for shingles in map(similarity.hashed_shingles, texts.to_pylist()):
        sizes.append(size := len(shingles))
        fingerprints.append(xxh3_128_digest(shingles))
        min_shared_segments = partial(similarity.segments_in_common, size)
        bands.append(
            [
                (band, similarity.segments(band), min_shared_segments(band))
                for band in similarity.bands(size)
            ]
        )
    band_type = pa.struct(
        [(name, pa.int32()) for name in ("band", "segments", "needed")]
    )
    return [
        pa.array(sizes, pa.int64()),
        pa.array(fingerprints, pa.binary()),
        pa.array(bands, pa.list_(band_type)),
    ]


def _emit_nonempty_segments(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _SIGNATURE_CHUNK_BYTES):
        parts = []
        for owner, text in zip(*(column.to_pylist() for column in chunk.columns)):
            shingles = similarity.hashed_shingles(text)
            for band in similarity.bands(len(shingles)):
                signatures, segment_ids = similarity.signatures(shingles, band)
                parts.append(
                    (
                        owner,
                        np.int32(band),
                        signatures[np.flatnonzero(np.bincount(segment_ids))],
                    )
                )
        yield from _build_signature_batches(parts, ["owner", "band", "signature"])


def _emit_index_signatures(
    similarity: JaccardSimilarity,
    neighbourhoods: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield index signatures. ``segment`` is -1 outside the set's own band, where it is indexed but does not probe."""
    for chunk in split_batches(batches, _SIGNATURE_CHUNK_BYTES):
        parts = []
        for node, text in zip(*(column.to_pylist() for column in chunk.columns)):
            shingles = similarity.hashed_shingles(text)
            for band_offset, band in enumerate(similarity.bands(len(shingles))):
                signatures, segment_ids = similarity.signatures(shingles, band)
                parts.append(
                    (
                        node,
                        (
                            np.int32(-1)
                            if band_offset
                            else np.arange(len(signatures), dtype=np.int32)
                        ),
                        False,
                        signatures,
                    )
                )
                if neighbourhoods:
                    parts.append(
                        (
                            node,
                            np.int32(-1) if band_offset else segment_ids,
                            True,
                            signatures[segment_ids] - shingles,
                        )
                    )
        yield from _build_signature_batches(
            parts, ["node", "segment", "deleted", "signature"]
        )


def _build_signature_batches(
    parts: list[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Concatenate parts into a batch. Each ends with a signature array; other values are broadcast to its length."""
    if parts:
        *columns, signatures = map(
            np.concatenate, zip(*(np.broadcast_arrays(*part) for part in parts))
        )
        yield pa.record_batch([*columns, signatures.view(np.int64)], names=column_names)


def _compute_overlaps(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        intersection_sizes, union_sizes = zip(
            *map(
                similarity.overlap,
                chunk["first"].to_pylist(),
                chunk["second"].to_pylist(),
            )
        )
        pairs = chunk.select(["one", "other", "components"])
        yield pairs.append_column("shared", pa.array(intersection_sizes)).append_column(
            "union", pa.array(union_sizes)
        )
