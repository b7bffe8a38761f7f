"""Running a stream to the end of its input with a checkpoint, and idempotent batch sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.operators.stored import exists
from sparkwright.session import stream_root, warehouse_dir


def job_tag(*parts: str) -> str:
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]


def stream_paths(spark: SparkSession, name: str, *tag_parts: str) -> tuple[str, str]:
    """(checkpoint location, sink root) of one streaming job; stable across restarts.

    The sink is named after the checkpoint folder too, so a stream that starts from a
    fresh checkpoint never mixes its batch folders with those of an earlier stream.
    """
    root = stream_root(spark)
    tag = job_tag(name, root, *tag_parts)
    return f"{root}/streams/{name}/{tag}", f"{warehouse_dir(spark)}/sparkwright/{tag}/{name}"


def write_batch(df: DataFrame, sink: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under its own batch folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").format(fmt).save(f"{sink}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(sink).drop("batch_id")


def written_before(spark: SparkSession, sink: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that earlier micro-batches wrote to ``sink``; empty at the start.

    A replayed batch therefore sees what it saw the first time.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink).where(F.col("batch_id") < batch_id).drop("batch_id")


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Everything micro-batches have written to ``sink``; empty before the first one."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).drop("batch_id")


def open_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """What an aggregating stream has not emitted yet: (key, value) rows of its last finished micro-batch."""
    if not exists(spark, f"{checkpoint}/commits/0"):
        return None
    return spark.read.format("statestore").load(checkpoint)


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
