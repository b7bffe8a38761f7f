import os
import subprocess
import sys

from pyspark.sql import functions as F

from sparkwright.operators.loads import insert_new
from sparkwright.sources.tables import read_table
from sparkwright.streaming import campaigns


def _same(a, b):
    cols = sorted(a.columns)
    return sorted(str(r) for r in a.select(*cols).collect()) == sorted(str(r) for r in b.select(*cols).collect())


def test_campaign_stream_equals_batch(spark, sf001):
    now = campaigns.latest_record_epoch(spark, sf001)
    streamed = campaigns.run_notifications(spark, sf001, now)
    batch = campaigns.notifications(campaigns.active_campaigns(read_table(spark, sf001, "topic_records"), F.lit(now)),
                                    read_table(spark, sf001, "subscribers"))
    assert streamed.count() > 0 and _same(streamed, batch)
    again = campaigns.run_notifications(spark, sf001, now)
    assert again.count() == streamed.count()


def test_link_keys_keep_parts_apart(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "key_1 string, key_2 string")
    from sparkwright.functions.hashing import uuid5
    from sparkwright.operators.loads import business_key
    keys = [r[0] for r in df.select(uuid5(business_key("key_1", "key_2"))).collect()]
    assert keys[0] != keys[1]


def test_insert_new_first_write_wins(spark):
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    assert sorted(tuple(r) for r in insert_new(a, b, ["k"]).collect()) == [(1, "a"), (2, "c")]


def test_campaign_notifications_sql(spark, sf001):
    from tests.oracle import assert_matches
    assert assert_matches(campaigns.campaign_notifications_job(spark, sf001), sf001,
                          campaigns.CAMPAIGN_NOTIFICATIONS_SQL)


RESUME = """
import sys
from sparkwright.session import build_session
from sparkwright.streaming import campaigns, orders
source, shared = sys.argv[1:]
spark = build_session(master="local[2]", shuffle_partitions=2, extra={
    "spark.checkpoint.dir": shared + "/checkpoints", "spark.sql.warehouse.dir": shared + "/warehouse"})
rows = campaigns.run_notifications(spark, source, 1683200000)
sink = orders.run_enrich(spark, source)
table = spark.read.parquet(sink + "/enriched")
print("RESULT", rows.count(), rows.distinct().count(), table.count(), table.select("object_id").distinct().count())
"""
