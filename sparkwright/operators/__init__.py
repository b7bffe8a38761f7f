"""Reusable DataFrame operators: ranking, deduplication, incremental loads, quality checks."""
