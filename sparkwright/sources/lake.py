"""The event lake laid out by date and event type, read with partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_event_lake(spark: SparkSession, path: str, dates: list | None = None,
                    event_types: list[str] | None = None) -> DataFrame:
    """Events of a date/event_type partitioned lake; date and type filters prune whole folders.

    Columns come back in the raw table's order (event, event_type, lat, lon, date).
    """
    lake = spark.read.parquet(path)
    if dates is not None:
        lake = lake.where(F.col("date").isin([F.lit(str(d)).cast("date") for d in dates]))
    if event_types is not None:
        lake = lake.where(F.col("event_type").isin(list(event_types)))
    return lake.select("event", "event_type", "lat", "lon", "date")
