"""Erasing users from the event lake on request.

Only partitions that hold rows to remove are written. The rows they keep are first stored beside the
lake and then replace the partitions; a run that dies in between is finished by the next
one, so no kept row is lost.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small
from sparkwright.operators.stored import read_note, write_note
from sparkwright.plans.geo import empty_partition, lake_target, repartition_lake, write_partitions
from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

USER_FIELDS = ["message_from", "message_to", "user", "reaction_from"]
STORED, APPLIED = "stored", "applied"


def names_any(user_ids: list[int]) -> Column:
    """Whether an event names one of the users in any role."""
    return reduce(or_, [F.coalesce(F.col(f"event.{field}").isin(list(user_ids)), F.lit(False)) for field in USER_FIELDS])


def marked(events: DataFrame, user_ids: list[int]) -> DataFrame:
    """``events`` with ``erased``: rows that name a user, and reactions to messages among those."""
    message = F.col("event.message_id")
    gone = events.where((F.col("event_type") == "message") & names_any(user_ids)).select(message.alias("_gone")).distinct()
    # Only reactions are joined: rows without a message to look up would all meet in one task.
    reacts = F.col("event_type").eqNullSafe("reaction") & message.isNotNull()
    reactions = (events.where(reacts).join(broadcast_if_small(gone), message == F.col("_gone"), "left")
                 .withColumn("erased", names_any(user_ids) | F.col("_gone").isNotNull()).drop("_gone"))
    return events.where(~reacts).withColumn("erased", names_any(user_ids)).unionByName(reactions)


def _apply(spark: SparkSession, lake: str, beside: str, schema) -> None:
    """Replace the changed partitions of the lake by the rows stored beside it, then empty the store."""
    kept = spark.read.schema(schema).parquet(f"{beside}/kept")
    counts = spark.read.parquet(f"{beside}/counts").where("removed > 0")
    write_partitions(kept, counts.where("rows_after > 0").select("date", "event_type", F.col("rows_after").alias("rows")), lake)
    for row in counts.where("rows_after = 0").select("date", "event_type").collect():
        empty_partition(kept, lake, row.date, row.event_type)
    write_note(spark, f"{beside}/state", APPLIED)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{beside}/kept")


def erase_users(spark: SparkSession, lake: str, user_ids: list[int], schema) -> DataFrame:
    """Remove ``user_ids`` from the event lake at ``lake``, a folder of (date, event_type) partitions.

    Returns rows_before, removed and rows_after of every partition. ``schema`` is that of the events.
    """
    beside = f"{lake.rstrip('/')}-erasure"
    if read_note(spark, f"{beside}/state") == STORED:
        _apply(spark, lake, beside, schema)
    events = marked(spark.read.schema(schema).parquet(lake), user_ids)
    counts = cut_lineage(events.groupBy("date", "event_type").agg(
        F.count("*").alias("rows_before"), F.count_if("erased").alias("removed"), F.count_if(~F.col("erased")).alias("rows_after")))
    changed = broadcast_if_small(counts.where("removed > 0").select(F.col("date").alias("_date"), F.col("event_type").alias("_type")))
    kept = events.where("not erased").join(
        changed, F.col("date").eqNullSafe(F.col("_date")) & F.col("event_type").eqNullSafe(F.col("_type")), "left_semi")
    kept.select(*schema.names).write.mode("overwrite").parquet(f"{beside}/kept")
    counts.write.mode("overwrite").parquet(f"{beside}/counts")
    write_note(spark, f"{beside}/state", STORED)
    _apply(spark, lake, beside, schema)
    return counts


def lake_user_erasure_job(spark: SparkSession, source_dir: str, user_ids: tuple[int, ...] = (777,)) -> DataFrame:
    """Lay the landed events out as a lake and erase ``user_ids`` from it."""
    events = read_table(spark, source_dir, "geo_events")
    lake = lake_target(spark, source_dir, "geo_events_erased")
    repartition_lake(events, lake)
    return erase_users(spark, lake, list(user_ids), events.schema)


LAKE_USER_ERASURE_SQL = """
WITH n AS (SELECT *, coalesce(777 IN (event.message_from), false) OR coalesce(777 IN (event.message_to), false)
                     OR coalesce(777 IN (event.user), false) OR coalesce(777 IN (event.reaction_from), false) AS named FROM geo_events),
g AS (SELECT DISTINCT event.message_id AS id FROM n WHERE named AND event_type = 'message'),
m AS (SELECT date, event_type, named OR (event_type = 'reaction' AND g.id IS NOT NULL) AS gone FROM n LEFT JOIN g ON n.event.message_id = g.id)
SELECT date, event_type, count(*), count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM m GROUP BY ALL
"""
