import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import erasure, geo, verification
from tests.oracle import assert_matches


def test_forecast_verification(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_matches(verification.forecast_verification_job(spark, folder), folder, verification.FORECAST_VERIFICATION_SQL)


def test_erasure_counts(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert assert_matches(erasure.lake_user_erasure_job(spark, folder), folder, erasure.LAKE_USER_ERASURE_SQL)


@pytest.fixture
def lake(spark, tmp_path):
    # Made-up events: user 1 writes message 10, which 3 reacts to; nothing of the second day concerns user 1.
    rows = [("2024-01-01", "message", (10, 1, 2, None, None)), ("2024-01-01", "message", (11, 2, 3, None, None)),
            ("2024-01-01", "message", (11, 2, 3, None, None)), ("2024-01-01", "reaction", (10, None, None, None, 3)),
            ("2024-01-01", "a+b, é", (None, None, None, 1, None)), ("2024-01-01", "message", (None,) * 5),
            ("2024-01-02", "message", (12, 2, 3, None, None))]
    event = "struct<message_id: bigint, message_from: bigint, message_to: bigint, user: bigint, reaction_from: bigint>"
    events = spark.createDataFrame(rows, f"day string, event_type string, event {event}").selectExpr(
        "event", "event_type", "1D as lat", "1D as lon", "cast(day as date) as date")
    path = str(tmp_path / "lake")
    geo.repartition_lake(events, path)
    return path, events.schema


def left(spark, lake):
    path, schema = lake
    return sorted((r[0] or 0) for r in spark.read.schema(schema).parquet(path).select("event.message_id").collect())


def test_only_changed_partitions_are_written(spark, lake):
    files = lambda day: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake[0]}/date={day}/*/*.parquet")}
    before = files("2024-01-02")
    counts = {(str(r.date), r.event_type): (r.rows_before, r.removed, r.rows_after) for r in erasure.erase_users(spark, lake[0], [1], lake[1]).collect()}
    assert counts == {("2024-01-01", "message"): (4, 1, 3), ("2024-01-01", "reaction"): (1, 1, 0), ("2024-01-01", "a+b, é"): (1, 1, 0),
                      ("2024-01-02", "message"): (1, 0, 1)}
    assert left(spark, lake) == [0, 11, 11, 12] and files("2024-01-02") == before
    assert all(r.removed == 0 for r in erasure.erase_users(spark, lake[0], [1], lake[1]).collect())


def test_next_run_finishes_one_that_died(spark, lake, monkeypatch):
    def die(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "write_partitions", die)
        with pytest.raises(RuntimeError):
            erasure.erase_users(spark, lake[0], [1], lake[1])
    erasure.erase_users(spark, lake[0], [3], lake[1])
    assert left(spark, lake) == [0]


def test_rows_without_a_message_stay_spread(spark, monkeypatch):
    # As with too many erased messages to send to every task.
    monkeypatch.setattr(erasure, "broadcast_if_small", lambda table: table.hint("merge"))
    # Made-up events: subscriptions, which have no message, and a few messages and reactions.
    events = spark.range(0, 800, 1, 8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'message' WHEN id % 100 = 1 THEN 'reaction' ELSE 'subscription' END AS event_type",
        """named_struct('message_id', CASE WHEN id % 100 < 2 THEN id div 100 END, 'message_from', CASE WHEN id % 200 = 0 THEN 1L END,
                        'message_to', CAST(NULL AS BIGINT), 'user', CASE WHEN id % 100 > 1 THEN 2L END, 'reaction_from', CAST(NULL AS BIGINT)) AS event""")
    rows = erasure.marked(events, [1]).select("event_type", "erased", F.spark_partition_id().alias("task")).collect()
    assert Counter(r.event_type for r in rows if r.erased) == {"message": 4, "reaction": 4} and len(rows) == 800
    assert max(Counter(r.task for r in rows).values()) <= 200
