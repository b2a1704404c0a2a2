"""Pairwise carrier aggregates over shared locations, computed without a self-join."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks with more carriers than this are split in half, keeping matrices small even with many spurious carrier codes.
CARRIERS_PER_BLOCK = 1000
PLACES_PER_BLOCK = 2000


def aggregate_carrier_pairs(
    df: DataFrame, place: Sequence[str], products: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count shared locations (``meetings``) per ``carrier`` and ``rival``, and sum each of ``products`` over them.

    ``df`` has one row per location (keyed by ``place``) and carrier. Each product names a carrier column and a rival
    column. Representing each column as a location-by-carrier matrix turns the totals into matrix products. Each task
    multiplies its own blocks of locations, and only the carrier-by-carrier results are shuffled.
    """
    value_columns = sorted(
        {column for factors in products.values() for column in factors}
    )

    def split_block(block: pa.ListArray) -> Iterator[pa.ListArray]:
        too_large = (
            len(block) > PLACES_PER_BLOCK
            or len(block.flatten().field("carrier").unique()) > CARRIERS_PER_BLOCK
        )
        if too_large and len(block) > 1:
            yield from split_block(block[: len(block) // 2])
            yield from split_block(block[len(block) // 2 :])
        else:
            yield block

    def aggregate_block(block: pa.ListArray) -> pa.RecordBatch:
        cells = block.flatten()
        carriers = cells.field("carrier").dictionary_encode()
        cell_indices = (
            np.repeat(np.arange(len(block)), block.value_lengths()),
            carriers.indices.to_numpy(),
        )

        def to_dense_matrix(values: pa.Array | float) -> np.ndarray:
            matrix = np.zeros((len(block), len(carriers.dictionary)))
            matrix[cell_indices] = values
            return matrix

        incidence = to_dense_matrix(1.0)
        totals = {"meetings": incidence.T @ incidence}
        for name, (carrier_col, rival_col) in products.items():
            totals[name] = to_dense_matrix(
                cells.field(carrier_col)
            ).T @ to_dense_matrix(cells.field(rival_col))
        np.fill_diagonal(totals["meetings"], 0)
        pair_indices = np.nonzero(totals["meetings"])
        pair_codes = {
            "carrier": carriers.dictionary.take(pair_indices[0]),
            "rival": carriers.dictionary.take(pair_indices[1]),
        }
        return pa.record_batch(
            pair_codes | {name: total[pair_indices] for name, total in totals.items()}
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(aggregate_block, split_block(batch["cells"]))

    schema = ", ".join(
        [
            "carrier string, rival string",
            *(f"{name} double" for name in ("meetings", *products)),
        ]
    )
    return (
        df.groupBy(*place)
        .agg(F.collect_list(F.struct("carrier", *value_columns)).alias("cells"))
        .filter(F.size("cells") > 1)
        .select("cells")
        .mapInArrow(aggregate_batches, schema)
        .groupBy("carrier", "rival")
        .agg(
            F.sum("meetings").cast("bigint").alias("meetings"),
            *(F.sum(name).alias(name) for name in products),
        )
    )
