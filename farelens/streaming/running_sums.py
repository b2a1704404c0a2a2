"""Shared base for streaming tables: aggregates are kept in Spark's state store and upserted into a stored table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.versioned import NUM_BUCKETS, UpsertTable


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is a trigger interval such as "5 minutes". If None, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


class StreamingAggregate(ABC):
    """A streaming aggregation of tickets whose changed rows are upserted after each micro-batch.

    Late data is always accepted, so there is no watermark. State grows with the number of keys, not of tickets.
    Tables that look up sums by ``BUCKET_BY`` store them in ``buckets`` directories, a count that must never change.
    """

    KEYS: tuple[str, ...]
    BUCKET_BY: tuple[str, ...] = ()
    SCHEMA: str

    def __init__(self, spark: SparkSession, root: str, buckets: int = NUM_BUCKETS):
        self.root = root
        self.sums = UpsertTable(
            spark, f"{root}/sums", self.SCHEMA, self.KEYS, self.BUCKET_BY, buckets
        )

    def start(self, tickets_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start aggregating a ticket stream, such as ``stream_tickets``. See ``start_foreach_batch`` for ``every``."""
        return start_foreach_batch(
            self.aggregate(tickets_df), self.root, self.store, every
        )

    @abstractmethod
    def aggregate(self, tickets_df: DataFrame) -> DataFrame:
        """Return a single streaming aggregation whose columns match ``SCHEMA``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's changed sums. Must be idempotent, as the batch may be replayed after a restart."""
        if not self.sums.upsert(changes_df, batch_id):
            # The state store advances only when its output is consumed.
            changes_df.write.format("noop").mode("append").save()
