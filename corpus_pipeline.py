"""Training corpus pipeline: from crawled documents to a clean, mixed sample.

Each stage takes the documents its predecessor kept and returns the ones it keeps. Between
stages the documents are written to shared storage and read again, so a lost executor costs
part of one stage only. The last stage adds the sampling probability of each document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkwright.llm import contamination, languages, mixing, quality, simhash
from sparkwright.session import checkpoint_dir
from sparkwright.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, source_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language the evidence does not settle."""
    return languages.drop_undetermined(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def target_mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("decontamination", free_of_benchmarks),
    ("mixture", target_mixture),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; every run writes to a folder of its own."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
