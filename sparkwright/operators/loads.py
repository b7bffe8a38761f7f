"""Incremental load operators: insert-if-absent, upsert, period replacement and
change-only satellites. Each returns the next table contents as a DataFrame; writing it
(to a new location, never over a path the plan reads) is the caller's step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_MARK = "\\N"
KEY_SEPARATOR = "\u001f"


def without_keys(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose key does not occur in ``other``; NULL keys equal each other."""
    taken = other.select(*[F.col(k).alias(f"_taken_{k}") for k in keys]).distinct()
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_taken_{k}")) for k in keys])
    return rows.join(taken, same, "left_anti")


def insert_new(existing: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """First write wins: batch rows whose key is absent from ``existing`` (one per key) are appended."""
    first = batch.dropDuplicates(keys)
    if existing is None:
        return first
    return existing.unionByName(without_keys(first, existing, keys))


def upsert(existing: DataFrame | None, batch: DataFrame, keys: list[str], order_by: list[str] | None = None
           ) -> DataFrame:
    """Last write wins: the latest batch row per key replaces the stored row; others stay."""
    latest = batch
    if order_by:
        packed = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_v_{c}") for c in batch.columns]))
        latest = batch.groupBy(*keys).agg(packed.alias("_p")).select(
            *[F.col(f"_p._v_{c}").alias(c) for c in batch.columns])
    if existing is None:
        return latest
    return without_keys(existing, latest, keys).unionByName(latest)


def replace_periods(existing: DataFrame | None, batch: DataFrame, period: list[str], periods: DataFrame) -> DataFrame:
    """Every period listed in ``periods`` is cleared and refilled from ``batch``, even when empty."""
    if existing is None:
        return batch
    return without_keys(existing, periods, period).unionByName(batch)


def business_key(*cols: Column | str) -> Column:
    """Composite key text with a separator and a NULL marker, so (1, 23) and (12, 3) differ."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_MARK))
             for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def hash_diff(*cols: str) -> Column:
    """Hash of all attribute values of a satellite row (separator and NULL marker included)."""
    return F.sha2(business_key(*cols), 256)


def load_satellite(existing: DataFrame | None, batch: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Stored versions plus the batch rows whose ``hashdiff`` differs from the row before them.

    Rows of a key are ordered by ``order_by``, which the satellite keeps, so a value that
    returns (A, B, A) gives three versions, late rows find their place and a replayed batch
    adds nothing. The window holds the versions of one key.
    """
    rows = batch if existing is None else existing.unionByName(without_keys(batch, existing, keys + order_by))
    before = F.lag("hashdiff").over(Window.partitionBy(*keys).orderBy(*order_by, "hashdiff"))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("hashdiff"))).drop("_before")


def replace_partition(batch: DataFrame, table_path: str, column: str, value) -> None:
    """Replace one ``column=value`` partition folder of a table with ``batch``, even when empty.

    The folder is overwritten by path, so an empty batch still clears the period, which
    dynamic partition overwrite would leave untouched. Other partitions are not read or
    written.
    """
    batch.drop(column).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{column}={value}")
