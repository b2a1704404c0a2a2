"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip the path, as they do for marker and checksum files."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the fully qualified path of a file, or the paths of a folder's entries, excluding hidden ones."""
    pattern = literal(path) if is_file(spark, path) else f"{literal(path)}/*"
    return [match for match in glob(spark, pattern) if not is_hidden(match)]


def to_file_uri(spark: SparkSession, full_path: str) -> str:
    """Convert a path returned by ``glob`` to the URI format that Spark uses in ``_metadata.file_path``."""
    return _resolve_hadoop_path(spark, full_path)[1].toUri().toString()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, content)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}")


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Return the contents of a small file. Raise ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
