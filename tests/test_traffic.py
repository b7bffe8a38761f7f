import datetime as dt

from pyspark.sql import functions as F
from sparkwright.sources.tables import read_table
from sparkwright.streaming import traffic


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _at(minute, second):
    return dt.datetime(2024, 3, 1, 10, minute, second)


def made_up_flow(minute, second, address, size):
    return "netflow", f"{_at(minute, second)},{address},443,{size}", _at(minute, second)


def made_up_session(minute, customer, address, port="1"):
    return "cdr", f"{customer},{address},{port},65535,{_at(minute, 0)},{_at(minute + 5, 0)}", _at(minute, 0)


def test_stream_equals_batch(spark, sf001):
    streamed = traffic.traffic_per_customer_minute_job(spark, sf001)
    records = read_table(spark, sf001, "topic_records")
    assert streamed.count() > 0 and _rows(streamed) == _rows(traffic.traffic_per_minute(records))
    plain = traffic.flows(records).join(traffic.sessions(records), F.col("PRIVATE_IP") == F.col("SOURCE_ADDRESS")).groupBy(
        "CUSTOMER_ID", F.date_trunc("minute", "NETFLOW_DATETIME").alias("m")).agg(F.sum("IN_BYTES").alias("b"))
    assert _rows(plain) == _rows(streamed.select("customer_id", "window_start", "in_bytes"))
    assert _rows(traffic.traffic_latest_per_customer_job(spark, sf001)) == _rows(traffic.latest_per_customer(streamed))
