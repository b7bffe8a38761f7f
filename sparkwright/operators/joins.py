"""Join helpers: broadcast a side only when its measured size is within a bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may have and still be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count runs on the lookup table alone. Beyond the bound the join falls back to
    whatever Catalyst and AQE choose from runtime sizes (usually a sort-merge join), so
    a lookup that grows with the data never turns into an oversized broadcast.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def packed_blocks(table: DataFrame, item: Column, rows_per_block: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """One-row frames whose ``items`` array together holds ``item`` of every row of ``table``.

    Each array has about ``rows_per_block`` elements at most, so comparing every row of another
    table with all items costs one bounded broadcast per block, however large the table is.
    """
    blocks = max(1, -(-table.count() // rows_per_block))
    part = F.pmod(F.xxhash64(*table.columns), F.lit(blocks))
    return [F.broadcast(table.where(part == i).agg(F.collect_list(item).alias("items"))) for i in range(blocks)]
