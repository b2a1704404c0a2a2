"""Readers and writers for tables, raw CSV files, settings documents and the report."""
