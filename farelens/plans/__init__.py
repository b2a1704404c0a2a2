"""Predefined jobs. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Each constant ending in ``_SQL`` is a DuckDB reference query equivalent to the job above it.
The jobs never run these queries; the tests use them to verify job output.
"""
