"""Readers for the raw inputs: Parquet tables, landed text files and JSON payloads."""
