"""As-of join: every row with the version in force at its time, without forming pairs.

Rows and versions are sorted together per key and period, so each row meets the last version
before it and no other. A key's periods are separate pieces of work: a small table carries the
last version of each period into the next one that has rows, so a key that holds a third of all
rows is spread over its periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, period: str = "day") -> DataFrame:
    """``rows`` with a struct ``version``: the row of ``versions`` with the greatest ``since`` up to ``at``.

    ``keys`` are columns of both. Of versions with the same ``since`` the greatest wins. Rows
    without an earlier version, a key or a time have a null ``version``; repeated rows are kept.
    ``period`` is any unit of ``date_trunc``.
    """
    others = [c for c in versions.columns if c not in keys and c != since]
    version = F.struct(since, *others)
    empty_row = F.lit(None).cast(rows.schema)
    known = versions.where(F.col(since).isNotNull() & ~_any_null(keys)).select(
        *keys, F.date_trunc(period, since).alias("_period"), F.col(since).alias("_at"), empty_row.alias("_row"),
        version.alias("_version"))
    asked = rows.select(*keys, F.date_trunc(period, at).alias("_period"), F.col(at).alias("_at"),
                        F.struct(*rows.columns).alias("_row"), F.lit(None).cast(known.schema["_version"].dataType).alias("_version"))

    piece = [*keys, "_period"]
    before = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.select(*piece, "_version").unionByName(asked.select(*piece, "_version"))
               .groupBy(*piece).agg(F.max("_version").alias("_version"))
               .withColumn("_version", F.last("_version", ignorenulls=True).over(before)).where("_version is not null")
               .select(*piece, F.lit(None).cast(known.schema["_at"].dataType).alias("_at"), empty_row.alias("_row"), "_version"))

    so_far = (Window.partitionBy(*piece).orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull(), "_version")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = asked.unionByName(known).unionByName(carried).withColumn("version", F.last("_version", ignorenulls=True).over(so_far))
    return matched.where("_row is not null").select("_row.*", "version")


def _any_null(columns: list[str]) -> Column:
    found = F.lit(False)
    for column in columns:
        found = found | F.col(column).isNull()
    return found
