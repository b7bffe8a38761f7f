"""Newest row per key and whole-row deduplication as single aggregations.

Picking the latest row with ``max(struct(order..., values...))`` is one hash aggregate:
each partition keeps only its own best row per key before the shuffle, so a key that
holds a third of the data still sends one row per partition, and no group is sorted or
held whole in one task as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str | Column], values: list[str] | None = None,
                   earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the row greatest (or least) in ``order_by``, then ``values``.

    ``order_by`` columns are compared left to right, ascending; NULL sorts lowest. The
    returned frame has ``keys`` plus ``values`` (default: every other column).
    """
    if values is None:
        values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    pick = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])
