"""Traffic per customer: network flows summed per customer and event-time minute.

Two streams keep two small tables. One sums flows per address and minute under a 20-second
watermark, so its state holds open minutes only, and each minute is written once, when it
closes. The other counts the sessions of each customer and address; a session may arrive
long after a flow and still explains it, so sessions are a stored table rather than state.

Minutes that are open when the input ends are read from the stream's saved state. They
appear in the result, yet the watermark stays where it is, so records that arrive before the
next run still count. Joining address sums to sessions gives the customers' minutes; their
size does not depend on the number of flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.keyed import fold_into, read_keyed
from sparkwright.sources.streams import topic_stream
from sparkwright.streaming.runner import open_state, read_batches, run_available, stream_paths, write_batch

SESSION_FIELDS = "CUSTOMER_ID string, PRIVATE_IP string, START_REAL_PORT int, END_REAL_PORT int, " \
                 "START_DATETIME timestamp, END_DATETIME timestamp, malformed string"
FLOW_FIELDS = "NETFLOW_DATETIME timestamp, SOURCE_ADDRESS string, SOURCE_PORT int, IN_BYTES bigint"
CSV_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "malformed"}
WATERMARK = "20 seconds"
WINDOW = "1 minute"
ADDRESS_MINUTES = "address string, window_start timestamp, window_end timestamp, in_bytes bigint"
ADDRESS_SESSIONS = "address string, customer_id string, sessions bigint"


def sessions(records: DataFrame) -> DataFrame:
    """Customer sessions of topic cdr; lines that do not parse or lack customer, address or start are dropped."""
    rows = records.where(F.col("topic") == "cdr").select(F.from_csv("value", SESSION_FIELDS, CSV_OPTIONS).alias("s"))
    return rows.select("s.*").where(F.col("PRIVATE_IP").isNotNull() & F.col("START_DATETIME").isNotNull()
                                    & F.col("CUSTOMER_ID").isNotNull() & F.col("malformed").isNull()).drop("malformed")


def flows(records: DataFrame) -> DataFrame:
    """Network flows of topic netflow; lines that lack a field or do not parse are dropped."""
    rows = records.where(F.col("topic") == "netflow").select(F.from_csv("value", FLOW_FIELDS, CSV_OPTIONS).alias("f"))
    return rows.select("f.*").where(F.forall(F.array(*[F.col(c).isNotNull() for c in ("SOURCE_ADDRESS", "NETFLOW_DATETIME", "SOURCE_PORT", "IN_BYTES")]),
                                             lambda present: present))


def address_minutes(flow_rows: DataFrame) -> DataFrame:
    """Inbound bytes per address and one-minute window of flow time."""
    return flow_rows.groupBy(F.col("SOURCE_ADDRESS").alias("address"), F.window("NETFLOW_DATETIME", WINDOW).alias("window")).agg(
        F.sum("IN_BYTES").alias("in_bytes")).select("address", F.col("window.start").alias("window_start"),
                                                    F.col("window.end").alias("window_end"), "in_bytes")


def address_sessions(session_rows: DataFrame) -> DataFrame:
    """Number of sessions per address and customer."""
    return session_rows.groupBy(F.col("PRIVATE_IP").alias("address"), F.col("CUSTOMER_ID").alias("customer_id")).agg(
        F.count("*").alias("sessions"))


def customer_minutes(minutes: DataFrame, held: DataFrame) -> DataFrame:
    """Inbound bytes per customer and minute; a flow counts for every session of its address."""
    whole = minutes.groupBy("address", "window_start", "window_end").agg(F.sum("in_bytes").alias("in_bytes"))
    sums = held.groupBy("address", "customer_id").agg(F.sum("sessions").alias("sessions"))
    return whole.join(sums, "address").groupBy("customer_id", "window_start", "window_end").agg(
        F.sum(F.col("in_bytes") * F.col("sessions")).cast("bigint").alias("in_bytes"))


def traffic_per_minute(records: DataFrame) -> DataFrame:
    """The customers' minutes of a finished set of records."""
    return customer_minutes(address_minutes(flows(records)), address_sessions(sessions(records)))


def latest_per_customer(minutes: DataFrame) -> DataFrame:
    """One row per customer: the window with the latest start and its bytes."""
    best = minutes.groupBy("customer_id").agg(F.max(F.struct("window_start", "in_bytes")).alias("_l"))
    return best.select("customer_id", F.col("_l.window_start").alias("window_start"), F.col("_l.in_bytes").alias("in_bytes"))


def run_traffic(spark: SparkSession, source_dir: str, kafka: dict | None = None) -> tuple[str, DataFrame]:
    """Read both topics to their end; return the sink root and the customers' minutes so far.

    Each run goes on where the last one stopped.
    """
    checkpoint, sink = stream_paths(spark, "traffic_per_customer_minute", source_dir)
    records = topic_stream(spark, source_dir, kafka=kafka)
    summed = {
        "minutes": address_minutes(flows(records).withWatermark("NETFLOW_DATETIME", WATERMARK)),
        "sessions": sessions(records).withWatermark("START_DATETIME", WATERMARK).select("PRIVATE_IP", "CUSTOMER_ID"),
    }
    folds = {"minutes": lambda batch: batch, "sessions": address_sessions}
    for name, stream in summed.items():
        run_available(stream.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
                      .foreachBatch(lambda batch, number, name=name: write_batch(folds[name](batch), f"{sink}/{name}", number))
                      .trigger(availableNow=True).start())
    closed = read_batches(spark, f"{sink}/minutes", ADDRESS_MINUTES)
    still_open = open_state(spark, f"{checkpoint}/minutes")
    if still_open is not None:
        closed = closed.unionByName(still_open.select(
            F.col("key.SOURCE_ADDRESS").alias("address"), F.col("key.window.start").alias("window_start"),
            F.col("key.window.end").alias("window_end"), F.col("value.sum").alias("in_bytes")))
    return sink, customer_minutes(closed, read_batches(spark, f"{sink}/sessions", ADDRESS_SESSIONS))


def traffic_per_customer_minute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inbound bytes per customer and minute of all flows read so far."""
    return run_traffic(spark, source_dir)[1]


def traffic_latest_per_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sink of latest minutes, keyed by customer: customers with newer traffic are replaced in it."""
    sink, minutes = run_traffic(spark, source_dir)
    latest = latest_per_customer(minutes)
    stored = read_keyed(spark, f"{sink}/latest")
    fold_into(f"{sink}/latest", latest if stored is None else latest.exceptAll(stored), ["customer_id"], latest_per_customer)
    kept = read_keyed(spark, f"{sink}/latest")
    return latest if kept is None else kept
