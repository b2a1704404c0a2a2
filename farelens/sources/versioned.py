"""Versioned Parquet tables with atomic commits, so a job can update them across runs and be interrupted safely.

Each write goes to its own directory and becomes visible only once the version's commit marker points to it. Nothing
is modified in place or deleted, so readers always see a complete version. If two jobs write the same version, the
second commit fails.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources import filesystem
from farelens.storage import create_empty_table

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
NUM_BUCKETS = 16


@dataclass(frozen=True)
class VersionStore:
    """Manages numbered, immutable version directories under ``root``."""

    spark: SparkSession
    root: str

    def committed(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = filesystem.glob(
            self.spark, f"{filesystem.literal(self.root)}/version=*/{COMMIT_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def folder(self, version: int) -> str:
        """Return the data path of a committed version."""
        attempt = filesystem.read_file(
            self.spark, f"{self.root}/version={version}/{COMMIT_MARKER}", max_bytes=100
        )
        return f"{self.root}/version={version}/{attempt.decode()}"

    def latest(self) -> str | None:
        """Return the data path of the latest version, or None if nothing has been committed."""
        versions = self.committed()
        return self.folder(versions[-1]) if versions else None

    def next_number(self) -> int:
        """Return the next version number. Call this before reading the base version to detect concurrent writes."""
        return max(self.committed(), default=-1) + 1

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory to write to, and commit it as ``version`` (default: the next) if the block succeeds.

        Raises ``FileExistsError`` if another job has committed that version first.
        """
        version_path = (
            f"{self.root}/version={self.next_number() if version is None else version}"
        )
        attempt = f"attempt=a{uuid.uuid4().hex}"
        yield f"{version_path}/{attempt}"
        filesystem.publish_file(
            self.spark, f"{version_path}/{COMMIT_MARKER}", attempt.encode()
        )

    def save(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Commit ``tables`` as the next version, one subdirectory per name, and return them read back from storage."""
        with self.commit() as path:
            for name, df in tables.items():
                df.write.parquet(f"{path}/{name}")
        log.info("Stored %s under %s", ", ".join(tables), self.root)
        escaped_path = filesystem.literal(path)
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{escaped_path}/{name}")
            for name, df in tables.items()
        }

    def read_latest(self, **schemas: str) -> dict[str, DataFrame]:
        """Read the named tables from the same latest version, or return empty tables if there is none."""
        latest_path = self.latest()
        if latest_path is None:
            return {
                name: create_empty_table(self.spark, schema)
                for name, schema in schemas.items()
            }
        latest_path = filesystem.literal(latest_path)
        return {
            name: self.spark.read.schema(schema).parquet(f"{latest_path}/{name}")
            for name, schema in schemas.items()
        }

    def read(self, paths: Sequence[str], schema: str) -> DataFrame:
        """Read ``paths`` into one DataFrame, with a ``version`` column giving each row's source version."""
        if not paths:
            return create_empty_table(self.spark, f"{schema}, version bigint")
        reader = self.spark.read.schema(f"{schema}, version bigint, attempt string")
        return (
            reader.option("basePath", self.root)
            .parquet(*map(filesystem.literal, paths))
            .drop("attempt")
        )

    def partitions(
        self, version: int, partition_cols: Sequence[str]
    ) -> dict[tuple[str, ...], str]:
        """Return a version's partition paths, keyed by their ``column=value`` segments."""
        pattern = "/".join(
            [
                filesystem.literal(self.folder(version)),
                *(f"{name}=*" for name in partition_cols),
            ]
        )
        return {
            tuple(path.split("/")[-len(partition_cols) :]): path
            for path in filesystem.glob(self.spark, pattern)
        }


@dataclass(frozen=True)
class PartitionedTable:
    """A table in which each write atomically overwrites a set of partitions. Partition values are integers."""

    spark: SparkSession
    root: str
    schema: str
    partitions: Sequence[str]

    def replace(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite the partitions found in ``df`` or ``partitions_df``. Those with no rows in ``df`` become empty."""
        with VersionStore(self.spark, self.root).commit() as path:
            df.hint("rebalance", *self.partitions).write.partitionBy(
                *self.partitions
            ).parquet(path)
            for row in partitions_df.select(*self.partitions).distinct().collect():
                partition = "/".join(f"{name}={row[name]}" for name in self.partitions)
                filesystem.create_file(self.spark, f"{path}/{partition}/_REPLACED")

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Filters on the partition columns enable partition pruning."""
        store = VersionStore(self.spark, self.root)
        latest_paths: dict[tuple[str, ...], str] = {}
        for version in store.committed():
            latest_paths |= store.partitions(version, self.partitions)
        return store.read(list(latest_paths.values()), self.schema).drop("version")


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose write cost is proportional to the number of changed rows.

    Rows are hash-partitioned into ``buckets`` directories by the key columns ``bucket_by``, so a lookup reads only
    the matching buckets. Both settings must stay the same for the life of the table.

    Reads return the latest row for each key. Every ``compact_every`` versions, the table is compacted into a full
    snapshot, which bounds the number of versions to merge and makes all older directories obsolete.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = NUM_BUCKETS
    compact_every: int = 16

    def upsert(self, changes_df: DataFrame, version: int) -> bool:
        """Commit ``changes_df`` (one row per key) as ``version``. Return False without writing if it already exists."""
        store = VersionStore(self.spark, self.root)
        if version in store.committed():
            return False
        if version and version % self.compact_every == 0:
            changes_df = self._newest(
                self._history().unionByName(
                    changes_df.withColumn("version", F.lit(version))
                )
            )
        changes_df = changes_df.withColumn("bucket", self._bucket())
        if self.bucket_by:
            changes_df = changes_df.hint("rebalance", "bucket")
        with store.commit(version) as path:
            changes_df.write.partitionBy("bucket").parquet(path)
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the ``bucket_by`` columns."""
        if matching is None:
            return self._newest(self._history())
        bucket_filter = {
            f"bucket={bucket}"
            for (bucket,) in matching.select(self._bucket()).distinct().collect()
        }
        return self._newest(
            self._history(bucket_filter).join(
                matching, list(self.bucket_by), "left_semi"
            )
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in ``version``: its changed rows, or the full table if it was compacted."""
        return self._rows_of([version]).drop("version")

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets))
            if self.bucket_by
            else F.lit(0)
        )

    def _history(self, bucket_filter: set[str] | None = None) -> DataFrame:
        versions = VersionStore(self.spark, self.root).committed()
        last_snapshot = max(
            (version for version in versions if version % self.compact_every == 0),
            default=0,
        )
        return self._rows_of(
            [version for version in versions if version >= last_snapshot], bucket_filter
        )

    def _rows_of(
        self, versions: Sequence[int], bucket_filter: set[str] | None = None
    ) -> DataFrame:
        store = VersionStore(self.spark, self.root)
        paths = [
            path
            for version in versions
            for (bucket,), path in store.partitions(version, ["bucket"]).items()
            if bucket_filter is None or bucket in bucket_filter
        ]
        return store.read(paths, f"{self.schema}, bucket int").drop("bucket")

    def _newest(self, history_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return (
            history_df.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", "version")
        )
