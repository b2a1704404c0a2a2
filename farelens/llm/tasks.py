"""Helpers for running NumPy and Arrow code over a column inside Spark tasks, in size-bounded chunks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.sources.filesystem import create_file
from farelens.storage import new_scratch_path

CHUNK_BYTES = 4 * 2**20
_VARIABLE_WIDTH_TYPES = (pa.binary(), pa.string(), pa.large_binary(), pa.large_string())

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name), F.lit("")).cast("binary")


def decode_strings(values: pa.Array) -> Iterator[str]:
    """Decode a ``to_utf8_bytes`` column to strings, replacing invalid UTF-8 with U+FFFD."""
    return (value.decode(errors="replace") for value in values.to_pylist())


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their binary and string columns hold at most ``chunk_bytes`` plus one row."""
    for batch in batches:
        var_width_cols = (
            column for column in batch.columns if column.type in _VARIABLE_WIDTH_TYPES
        )
        end_offsets = np.cumsum(
            sum(
                pc.binary_length(column).fill_null(0).to_numpy()
                for column in var_width_cols
            ),
            dtype=np.int64,
        )
        _, starts, sizes = np.unique(
            end_offsets // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_rows`` rows."""
    buffered, count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (count := count + batch.num_rows + 1) > target_rows:
            yield pa.concat_batches(buffered)
            buffered, count = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    df: DataFrame,
    keep_cols: Sequence[str | Column],
    value_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    added_schema: str,
) -> DataFrame:
    """Apply ``func`` to the binary ``value_col`` and return ``keep_cols`` followed by the ``added_schema`` columns."""
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]
    )
    names = schema.names
    input_df = df.select(*keep_cols, value_col).toDF(
        *(f"column_{i}" for i in range(len(keep_cols) + 1))
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            *passthrough, values = chunk.columns
            yield pa.record_batch([*passthrough, *func(values)], names=names)

    return map_batches(input_df, process_batches, schema)


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the raw bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = resources.files("farelens")
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(package, package.name):
            archive.writestr(name, source)
    path = new_scratch_path(spark, "farelens.zip")
    create_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
