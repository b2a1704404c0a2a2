"""Locate and read the vocabulary files of public tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from farelens.sources.filesystem import read_file

# Vocabularies are broadcast, so their size is capped. Common ones are a few megabytes.
MAX_VOCABULARY_BYTES = 64 * 2**20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory}/{name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from any filesystem Spark supports. A path without a scheme is treated as local."""
    return read_file(
        spark,
        path if ":/" in path else f"file:{os.path.abspath(path)}",
        MAX_VOCABULARY_BYTES,
    )
