"""Influence of users in the message network.

A user's score is what others who write to them pass on, in proportion to the number of their
messages, plus an equal base. Links are summed per pair of users once and kept partitioned by
sender; each step then moves one small row per user between tasks. Scores are never broadcast:
that would pass every user through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import cut_lineage
from sparkwright.sources.tables import read_table

DAMPING = 0.85
# Bound on the summed error of all scores, which add up to 1.
TOLERANCE = 1e-9


def message_links(events: DataFrame) -> DataFrame:
    """sender, recipient and the number of different messages between them; notes to oneself do not count."""
    messages = events.where("event_type = 'message'").select(
        F.col("event.message_from").alias("sender"), F.col("event.message_to").alias("recipient"), F.col("event.message_id").alias("message_id"))
    return messages.where("sender <> recipient").groupBy("sender", "recipient").agg(F.count_distinct("message_id").alias("messages"))


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """user_id, senders and score of every user that ``links`` names.

    Users who write to nobody pass their score on to everyone alike. No links give no rows.
    """
    links = cut_lineage(links)
    written = links.groupBy("sender").agg(F.sum("messages").alias("written"))
    shares = (links.join(written.hint("merge"), "sender").select("sender", "recipient", F.try_divide("messages", "written").alias("share"))
              .repartition("sender").sortWithinPartitions("sender").persist())
    named = F.explode(F.array(F.struct(F.col("sender").alias("user_id"), F.lit(0).alias("received")),
                              F.struct(F.col("recipient").alias("user_id"), F.lit(1).alias("received"))))
    users = cut_lineage(links.select(named.alias("u")).groupBy("u.user_id").agg(F.sum("u.received").alias("senders")))
    count = users.count()
    base = 1 / max(count, 1)
    state, error = users.withColumn("passed", F.lit(0.0)), float(count)
    while error > tolerance:
        sent = state.select(F.col("user_id").alias("sender"), (F.col("passed") + base).alias("score"))
        passed = (shares.join(sent.hint("merge"), "sender").groupBy(F.col("recipient").alias("user_id"))
                  .agg((F.sum(F.col("share") * F.col("score")) * damping).alias("now")))
        state = cut_lineage(state.join(passed.hint("merge"), "user_id", "left").select(
            "user_id", "senders", F.coalesce("now", F.lit(0.0)).alias("passed"), F.col("passed").alias("before")))
        total, change = state.agg(F.sum("passed"), F.sum(F.abs(F.col("passed") - F.col("before")))).first()
        base = (1 - total) / count
        # The base moves by no more than the passed scores do, and each later step shrinks by the damping.
        error = 2 * change * damping / (1 - damping)
    shares.unpersist()
    return state.select("user_id", "senders", (F.col("passed") + base).alias("score"))


def message_influence_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return influence(message_links(read_table(spark, source_dir, "geo_events")))
