"""Labelled training rows for the text classifiers.

Documents whose crc32 of the id leaves remainder 1 modulo 3 are held out: their labels are
never read for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1
# Labelled documents a classifier is fitted on at most (expected number of the hash sample).
TRAINING_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for documents that training may not use; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of the labelled documents outside the held-out fold.

    When more than ``max_rows`` labels qualify, a hash of the id keeps that many of them in
    expectation, spread over the whole table. Labels other than 0 and 1 are ignored.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    count = usable.count()
    if count > max_rows:
        share = F.lit(int(max_rows / count * 1_000_000))
        usable = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < share)
    # At most about max_rows ids and labels, so their size is bounded whatever the table's size.
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("text", "label")
