"""Ingest CSV files from a landing directory and append them to the typed ticket table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.text_files import scan_blocks
from farelens.sources.ticket_csv import (
    STORED_SCHEMA,
    ParsedFiles,
    parse_and_write_blocks,
)
from farelens.sources.versioned import VersionStore
from farelens.streaming.running_sums import start_foreach_batch


class TicketIngest:
    """Ingests each new file exactly once, using its own header. Malformed files and lines never fail the stream.

    Files must appear atomically, for instance by being moved into the landing directory. ``file_id`` is an expression
    that derives a file's ID from the ``file_path`` column, and defaults to a hash of the path. Paths that share an ID
    are parts of one file, so move their directory in as a single operation.
    """

    def __init__(self, spark: SparkSession, root: str, file_id: Column | None = None):
        self._spark = spark
        self._root = root
        self._file_id = file_id
        self._batches = VersionStore(spark, f"{root}/lines")

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``landing_dir`` and its subdirectories. See ``start_foreach_batch`` for ``every``.

        ``files_per_batch`` cannot be used with a custom ``file_id``, as it could separate a part file from its header.
        """
        if files_per_batch and self._file_id is not None:
            raise ValueError(
                "files_per_batch could split the parts of a file over batches; it needs the default ids"
            )
        reader = self._spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return start_foreach_batch(
            scan_blocks(reader, landing_dir), self._root, self.store, every
        )

    def store(self, blocks_df: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's tickets, malformed lines and rejected files, unless it is already committed."""
        if batch_id in self._batches.committed():
            return
        file_id = F.xxhash64("file_path") if self._file_id is None else self._file_id
        with self._batches.commit(batch_id) as path:
            parse_and_write_blocks(
                blocks_df, lambda df: df.withColumn("file_id", file_id), path
            )
        ParsedFiles.read(self._spark, path).log_faults()

    def read(self) -> ParsedFiles:
        """Return all tickets, quarantined lines and rejected files ingested so far."""
        paths = list(map(self._batches.folder, self._batches.committed()))
        return ParsedFiles.from_stored(self._batches.read(paths, STORED_SCHEMA))
