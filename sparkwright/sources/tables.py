"""Parquet tables of a source folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``source_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))
