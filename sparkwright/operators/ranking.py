"""Global ranks, equal-count tiles and dense surrogate ids without a single-task window.

A window with no PARTITION BY runs in one task, which does not survive 100 TB. Here the
rows are range-partitioned by the full sort key (Spark samples the composite key, so one
heavy metric value is still spread over many partitions), numbered inside each
partition, and shifted by the row counts of the partitions before it. The per-partition
count table has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order_by: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for a stable result.
    The sorted, numbered rows are checkpointed so the partition boundaries used for the
    counts and for the numbering are the same even if executors are lost.
    """
    numbered = cut_lineage(df.orderBy(*order_by).withColumn("_sw_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_sw_pos"), 33)
    counts = numbered.groupBy(part.alias("_sw_part")).agg(F.count(F.lit(1)).alias("_sw_n"))
    before = Window.orderBy("_sw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_sw_part",
        F.coalesce(F.sum("_sw_n").over(before), F.lit(0)).alias("_sw_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_sw_part"))
        .withColumn(name, F.col("_sw_offset") + F.col("_sw_pos").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_sw_pos", "_sw_part", "_sw_offset")
    )


def tile_of(rank: Column, total: Column, n: int) -> Column:
    """NTILE bucket (1..n) of a 1-based rank among ``total`` rows.

    With ``q, r = divmod(total, n)`` the first ``r`` buckets hold ``q + 1`` rows.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def ntile_scores(df: DataFrame, key: str, metrics: dict[str, str], n: int) -> DataFrame:
    """Score each metric into ``n`` equal-count tiles, ascending by metric then ``key``.

    ``metrics`` maps output score name to metric column. Each metric is ranked by its
    own distributed sort; the scores are joined back on ``key``.
    """
    total = df.agg(F.count(F.lit(1)).alias("_sw_total"))
    result = df.select(key)
    for score, metric in metrics.items():
        ranked = global_row_number(df.select(key, metric), [F.col(metric).asc(), F.col(key).asc()], "_sw_rank")
        scored = ranked.crossJoin(F.broadcast(total)).select(
            key, tile_of(F.col("_sw_rank"), F.col("_sw_total"), n).alias(score)
        )
        result = result.join(scored, key)
    return result


def dense_ids(values: DataFrame, order_by: list[Column | str], name: str = "id", start: int = 1) -> DataFrame:
    """Number distinct rows of ``values`` densely from ``start`` in ``order_by`` order."""
    ranked = global_row_number(values, order_by, "_sw_rank")
    return ranked.withColumn(name, F.col("_sw_rank") + (start - 1)).drop("_sw_rank")


def running_sum(df: DataFrame, order_by: list[Column | str], value: str, name: str = "running") -> DataFrame:
    """Add the inclusive running total of ``value`` in the total order ``order_by``.

    Rows are range-sorted and checkpointed, each partition's running total is taken in
    pandas over its own sorted rows, and the totals of earlier partitions (one row per
    partition, broadcast) are added.
    """
    import pandas as pd

    ordered = cut_lineage(df.orderBy(*order_by).withColumn("_sw_part", F.spark_partition_id()))
    schema = T.StructType(list(ordered.schema.fields) + [T.StructField("_sw_local", T.DoubleType())])

    def local_sums(batches):
        carry = {}
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pd.to_numeric(pdf[value], errors="coerce").fillna(0.0).astype("float64")
            part = int(pdf["_sw_part"].iloc[0])
            start = carry.get(part, 0.0)
            sums = vals.cumsum() + start
            carry[part] = float(sums.iloc[-1])
            yield pdf.assign(_sw_local=sums.to_numpy())

    local = ordered.mapInPandas(local_sums, schema)
    totals = ordered.groupBy("_sw_part").agg(F.sum(F.col(value).cast("double")).alias("_sw_total"))
    before = Window.orderBy("_sw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_sw_part", F.coalesce(F.sum("_sw_total").over(before), F.lit(0.0)).alias("_sw_off"))
    return (local.join(F.broadcast(offsets), "_sw_part")
            .withColumn(name, F.col("_sw_local") + F.col("_sw_off"))
            .drop("_sw_part", "_sw_local", "_sw_off"))
