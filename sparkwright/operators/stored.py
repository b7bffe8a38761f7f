"""Stored tables that a job reads, extends and publishes again without losing rows.

A table folder holds two version folders in turn and one small marker per publication. A
publication writes the version that is not current and creates its marker last, so a job
that dies on the way leaves the current version as it was, and readers never see half a
table. The new contents may be planned from the current version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"_published_(\d+)$")


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, on any file system that Spark reads."""
    folder, files = _files(spark, path)
    return files.exists(folder)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write one short line of ASCII text to the file at ``path``."""
    target, files = _files(spark, path)
    out = files.create(target, True)
    out.writeBytes(text + "\n")
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The line that ``write_note`` left at ``path``; None without such a file."""
    target, files = _files(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    text = stream.readLine()
    stream.close()
    return text


def _publication(spark: SparkSession, path: str) -> int:
    """Number of the last publication; 0 when there is none."""
    folder, files = _files(spark, path)
    if not files.exists(folder):
        return 0
    marks = [_MARKER.search(status.getPath().getName()) for status in files.listStatus(folder)]
    return max((int(mark[1]) for mark in marks if mark), default=0)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The current contents of the table at ``path``; None before its first publication."""
    number = _publication(spark, path)
    return spark.read.parquet(f"{path}/version={number % 2}") if number else None


def publish(table: DataFrame, path: str) -> DataFrame:
    """Make ``table`` the contents of the stored table at ``path`` and return what was written."""
    spark = table.sparkSession
    number = _publication(spark, path) + 1
    table.write.mode("overwrite").parquet(f"{path}/version={number % 2}")
    _, files = _files(spark, path)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_published_{number:09d}"), True).close()
    return spark.read.parquet(f"{path}/version={number % 2}")
