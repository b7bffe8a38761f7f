"""Calendar keys and conversions used by dimensions and marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyymmdd integer key of a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column) -> Column:
    """hhmmss integer key of a timestamp."""
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def timestamp_from_keys(date_id: Column, time_id: Column) -> Column:
    """Timestamp (no zone) rebuilt from yyyymmdd and hhmmss keys."""
    return F.make_timestamp_ntz(
        (date_id / 10000).cast("int"), (date_id / 100 % 100).cast("int"), (date_id % 100).cast("int"),
        (time_id / 10000).cast("int"), (time_id / 100 % 100).cast("int"), (time_id % 100).cast("int"),
    )


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
