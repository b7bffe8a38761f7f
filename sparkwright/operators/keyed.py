"""Stored tables with one row per key, kept in hash buckets that are rewritten one by one.

A small batch of changes reads and rewrites only the buckets its keys fall into, so its cost
follows the batch and not the table. Each bucket has two slots; a change writes the one not in
use, and a small list of the slots in use is written last. A load that dies on the way
leaves the table as it was, and a version is overwritten by the next but one, so no more than
two copies of a bucket exist.

Changes are numbered. Repeating the last one starts from the table before it, so a stream may
replay its last micro-batch without counting anything twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.stored import exists, read_note, write_note

# Buckets of a new table, and rows from which they are split: a table keeps about this many rows in each.
BUCKETS = 4
BUCKET_ROWS = 1_000_000
UNUSED = -1
WHOLE = " whole"


def _state(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, int, list[int]] | None:
    """(number of the last change, rows added so far, slot in use of every bucket), of the changes ``before`` a number.

    A note that a dying load left unfinished does not end in its mark and is passed over.
    """
    notes = [read_note(spark, f"{path}/state-{k}") for k in range(2)]
    found = [json.loads(note.removesuffix(WHOLE)) for note in notes if note and note.endswith(WHOLE)]
    return max((tuple(s) for s in found if before is None or s[0] < before), default=None)


def _read(spark: SparkSession, path: str, slots: list[int], buckets: list[int]) -> DataFrame | None:
    used = [f"{path}/of={len(slots)}/slot={slots[b]}/bucket={b}" for b in buckets if slots[b] != UNUSED]
    return spark.read.parquet(*used) if used else None


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """Current rows of the table at ``path``; None before its first rows."""
    state = _state(spark, path)
    return _read(spark, path, state[2], list(range(len(state[2])))) if state else None


def fold_into(path: str, changes: DataFrame, keys: list[str], combine: Callable[[DataFrame], DataFrame],
              number: int | None = None, buckets: int = BUCKETS, bucket_rows: int = BUCKET_ROWS) -> list[int]:
    """Fold ``changes`` into the table at ``path`` and return the buckets that were rewritten.

    ``combine`` turns stored and changed rows of some keys into one row per key, with the same
    columns. ``number`` orders the changes (a stream's batch id); without it, the next one is
    taken. A table that has outgrown its ``buckets`` is rewritten once with more of them.
    """
    spark = changes.sparkSession
    last = _state(spark, path, before=number)
    _, added, slots = last or (0, 0, [UNUSED] * buckets)
    if number is None:
        number = last[0] + 1 if last else 0

    def bucket(count: int) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")

    changes = changes.persist()
    count, touched = changes.agg(F.count("*"), F.collect_set(bucket(len(slots)))).first()
    added += count
    everything = list(range(len(slots)))
    if added > bucket_rows * len(slots):
        # Rows that replaced others were counted as well, so the table itself has the last word.
        whole = _read(spark, path, slots, everything)
        added = count + (0 if whole is None else whole.count())
    if added > bucket_rows * len(slots):
        stored, slots = _read(spark, path, slots, everything), [UNUSED] * (2 * -(-added // bucket_rows))
        touched = list(range(len(slots)))
    else:
        stored = _read(spark, path, slots, touched)
    if touched:
        rows = combine(changes if stored is None else stored.unionByName(changes))
        fresh = [slot if b not in touched else 0 if slot == UNUSED else 1 - slot for b, slot in enumerate(slots)]
        (rows.withColumn("bucket", bucket(len(slots))).withColumn("slot", F.get(F.lit(fresh), F.col("bucket")))
         .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "bucket").parquet(f"{path}/of={len(slots)}"))
        slots = [slot if exists(spark, f"{path}/of={len(slots)}/slot={slot}/bucket={b}") else UNUSED for b, slot in enumerate(fresh)]
    write_note(spark, f"{path}/state-{number % 2}", json.dumps([number, added, slots]) + WHOLE)
    changes.unpersist()
    return touched
