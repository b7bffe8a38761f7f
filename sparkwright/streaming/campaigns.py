"""Restaurant campaign notifications: active campaigns from a topic, first record per
campaign, fanned out to the restaurant's subscribers, written to a table and a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators.dedup import latest_per_key
from sparkwright.sources.streams import topic_stream
from sparkwright.sources.tables import read_table
from sparkwright.streaming.runner import run_available, stream_paths, write_batch, written_before

CAMPAIGN_TOPIC = "adv_campaigns"
CAMPAIGN = T.StructType([T.StructField(f, T.StringType()) for f in [
    "restaurant_id", "adv_campaign_id", "adv_campaign_content", "adv_campaign_owner", "adv_campaign_owner_contact"]]
    + [T.StructField(f, T.LongType()) for f in ["adv_campaign_datetime_start", "adv_campaign_datetime_end",
                                                 "datetime_created"]])
CAMPAIGN_FIELDS = [f.name for f in CAMPAIGN.fields]
OUTPUT_FIELDS = CAMPAIGN_FIELDS + ["client_id", "trigger_datetime_created"]


def campaigns(records: DataFrame) -> DataFrame:
    """Decoded campaign records with a key; malformed values are skipped."""
    parsed = records.where(F.col("topic") == CAMPAIGN_TOPIC).select(
        "timestamp", "partition", "offset", F.from_json("value", CAMPAIGN).alias("c"))
    return parsed.where(F.col("c.restaurant_id").isNotNull() & F.col("c.adv_campaign_id").isNotNull()).select(
        "timestamp", "partition", "offset", "c.*")


KEYS = ["restaurant_id", "adv_campaign_id"]


def active_campaigns(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Campaign records with start <= now <= end; ``now`` defaults to the micro-batch's time in epoch seconds."""
    now = now if now is not None else F.unix_timestamp(F.current_timestamp())
    return campaigns(records).withColumn("trigger_datetime_created", now.cast("bigint")).where(
        F.col("trigger_datetime_created").between(F.col("adv_campaign_datetime_start"), F.col("adv_campaign_datetime_end")))


def notifications(active: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per campaign (its first record) and distinct subscriber of its restaurant."""
    values = [c for c in active.columns if c not in [*KEYS, "timestamp", "partition", "offset"]]
    first = latest_per_key(active, KEYS, ["timestamp", "partition", "offset"], values, earliest=True)
    return first.join(subscribers.select("restaurant_id", "client_id").distinct(), "restaurant_id").select(*OUTPUT_FIELDS)


def fan_out(active: DataFrame, batch_id: int, subscribers: DataFrame, sink: str, kafka: dict | None = None) -> None:
    """Notify subscribers of a micro-batch's new campaigns: a table (NULL feedback) and an output topic.

    Campaigns that earlier batches announced are left out. Their keys are written last, so a
    batch that dies on the way is done again as a whole.
    """
    spark = active.sparkSession
    announced = written_before(spark, f"{sink}/announced", batch_id, "restaurant_id string, adv_campaign_id string")
    fresh = active.join(announced, KEYS, "left_anti").persist()
    rows = notifications(fresh, subscribers).persist()
    write_batch(rows.withColumn("feedback", F.lit(None).cast("string")), f"{sink}/table", batch_id)
    payload = rows.select(F.col("client_id").alias("key"), F.to_json(F.struct(*OUTPUT_FIELDS)).alias("value"))
    if kafka:
        payload.write.format("kafka").options(**kafka).save()
    else:
        write_batch(payload, f"{sink}/topic", batch_id, fmt="json")
    write_batch(fresh.select(*KEYS).distinct(), f"{sink}/announced", batch_id)
    rows.unpersist()
    fresh.unpersist()


def run_notifications(spark: SparkSession, source_dir: str, now: int | None = None,
                      kafka_in: dict | None = None, kafka_out: dict | None = None) -> DataFrame:
    """Run the notification stream over everything available and return the table it wrote.

    Later runs go on where this one stopped, whatever their ``now``, so a campaign is announced once.
    """
    checkpoint, sink = stream_paths(spark, "campaign_notifications", source_dir)
    subscribers = read_table(spark, source_dir, "subscribers")
    stream = active_campaigns(topic_stream(spark, source_dir, kafka=kafka_in), F.lit(now).cast("bigint") if now is not None else None)
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: fan_out(df, bid, subscribers, sink, kafka_out))
             .trigger(availableNow=True).start())
    run_available(query)
    schema = notifications(active_campaigns(read_table(spark, source_dir, "topic_records")), subscribers).schema
    try:
        return spark.read.schema(schema).parquet(f"{sink}/table").select(*OUTPUT_FIELDS)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema).select(*OUTPUT_FIELDS)
        raise


def latest_record_epoch(spark: SparkSession, source_dir: str) -> int | None:
    """Epoch second of the newest campaign record, the default evaluation time of a replay."""
    row = read_table(spark, source_dir, "topic_records").where(F.col("topic") == CAMPAIGN_TOPIC).agg(
        F.max(F.unix_timestamp("timestamp"))).first()
    return row[0]


def campaign_notifications_job(spark: SparkSession, source_dir: str, now: int | None = None) -> DataFrame:
    """Notifications of a replay of the landed topic, evaluated at ``now`` (default: newest record)."""
    if now is None:
        now = latest_record_epoch(spark, source_dir)
    return run_notifications(spark, source_dir, now)


# DuckDB statement of the notifications of a replay evaluated at the newest campaign record.
CAMPAIGN_NOTIFICATIONS_SQL = """
WITH n AS (SELECT CAST(floor(max(epoch("timestamp"))) AS BIGINT) AS now FROM topic_records WHERE topic = 'adv_campaigns'),
c AS (SELECT "timestamp", "partition", "offset", value FROM topic_records
      WHERE topic = 'adv_campaigns' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
p AS (SELECT "timestamp", "partition", "offset", value->>'restaurant_id' AS restaurant_id,
             value->>'adv_campaign_id' AS adv_campaign_id, value->>'adv_campaign_content' AS adv_campaign_content,
             value->>'adv_campaign_owner' AS adv_campaign_owner,
             value->>'adv_campaign_owner_contact' AS adv_campaign_owner_contact,
             TRY_CAST(value->>'adv_campaign_datetime_start' AS BIGINT) AS adv_campaign_datetime_start,
             TRY_CAST(value->>'adv_campaign_datetime_end' AS BIGINT) AS adv_campaign_datetime_end,
             TRY_CAST(value->>'datetime_created' AS BIGINT) AS datetime_created FROM c),
a AS (SELECT p.*, n.now FROM p, n WHERE restaurant_id IS NOT NULL AND adv_campaign_id IS NOT NULL
      AND adv_campaign_datetime_start <= n.now AND n.now <= adv_campaign_datetime_end),
f AS (SELECT restaurant_id, adv_campaign_id,
             arg_min((adv_campaign_content, adv_campaign_owner, adv_campaign_owner_contact, adv_campaign_datetime_start,
                      adv_campaign_datetime_end, datetime_created, now), ("timestamp", "partition", "offset")) AS v
      FROM a GROUP BY 1, 2)
SELECT f.restaurant_id, f.adv_campaign_id, v[1] AS adv_campaign_content, v[2] AS adv_campaign_owner,
       v[3] AS adv_campaign_owner_contact, v[4] AS adv_campaign_datetime_start, v[5] AS adv_campaign_datetime_end,
       v[6] AS datetime_created, s.client_id, v[7] AS trigger_datetime_created
FROM f JOIN (SELECT DISTINCT restaurant_id, client_id FROM subscribers) s USING (restaurant_id)
"""
