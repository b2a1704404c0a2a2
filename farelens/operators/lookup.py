"""Join lookup tables to large tables, using a broadcast join or a salted shuffle join depending on size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from farelens.storage import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table (``values``) and whether it is small enough to broadcast.

    By default, Spark would start shuffling the large side before it knows the size of the lookup table. Estimating
    the size up front lets us broadcast a small table and avoid that shuffle. Otherwise both sides are shuffled, and
    skewed keys are salted to spread them across tasks.
    """

    values: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(
        cls, values: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> LookupTable:
        """Materialize ``values`` and check whether it fits within ``broadcast_bytes``."""
        values = materialize(values)
        return cls(values, _fits_in_memory(values, broadcast_bytes))

    @classmethod
    def of_each(cls, *tables: DataFrame) -> list[LookupTable]:
        """Materialize several tables in a single job and check their combined size against the broadcast limit."""
        tagged = (
            df.withColumn("table_no", F.lit(index)) for index, df in enumerate(tables)
        )
        combined = cls.of(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
        )
        subsets = (
            combined.values.filter(f"table_no = {index}").select(df.columns)
            for index, df in enumerate(tables)
        )
        return [replace(combined, values=values) for values in subsets]

    def part(self, selector: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Return a subset of the rows or columns, reusing the existing size check."""
        return replace(self, values=selector(self.values))

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Join ``df`` with the lookup table on ``keys``. ``how`` must be inner or left."""
        keys = list(keys)
        if self.fits_broadcast:
            return df.join(F.broadcast(self.values), keys, how)
        salt_counts = df.groupBy(*keys).agg(
            F.ceil(F.count("*") / rows_per_task).cast("int").alias("salts")
        )
        skew_lookup = LookupTable.of(salt_counts.filter("salts > 1"))
        skewed_keys = (
            F.broadcast(skew_lookup.values)
            if skew_lookup.fits_broadcast
            else skew_lookup.values
        )
        num_salts = F.coalesce("salts", F.lit(1))
        # Salt by input partition ID so that duplicate rows are also spread across tasks.
        salted = df.join(skewed_keys, keys, "left").withColumn(
            "salt", F.spark_partition_id() % num_salts
        )
        replicated = self.values.join(skewed_keys, keys, "left")
        replicated = replicated.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            salted.drop("salts")
            .join(replicated.drop("salts"), [*keys, "salt"], how)
            .drop("salt")
        )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which should have at most a few rows per key. See ``LookupTable``."""
    return LookupTable.of(lookup_df).attach(df, keys, how)


def _fits_in_memory(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size is within ``max_bytes``. Complex types count as 4x their string length."""
    min_row_bytes = 8 * (len(df.columns) + 1)
    size_exprs = [f"{min_row_bytes}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"4L * coalesce(octet_length(string({field.name})), 0)")
    # Stop scanning at the row count that would exceed the limit even at the minimum row size.
    row_sizes = (
        df.selectExpr(f"{' + '.join(size_exprs)} AS bytes")
        .coalesce(1)
        .limit(max_bytes // min_row_bytes + 1)
    )
    return (row_sizes.agg(F.sum("bytes")).first()[0] or 0) <= max_bytes
