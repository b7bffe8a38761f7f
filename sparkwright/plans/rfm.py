"""Customer RFM segments: recency, frequency and monetary quintiles over closed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.ranking import ntile_scores
from sparkwright.operators.stored import publish
from sparkwright.session import cut_lineage, job_folder
from sparkwright.sources.tables import read_table

DEFAULT_YEAR = 1998


def rfm_segments(orders: DataFrame, year: int = DEFAULT_YEAR, closed_status: str = "F", n: int = 5) -> DataFrame:
    """Per customer with a closed order in ``year``: recency, frequency, money as 1..n, n best.

    The year filter is a half-open range on the raw order date so Parquet row groups
    outside the year are skipped. Money is summed as decimal, so ties are exact.
    """
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    closed = orders.where(
        (F.col("o_orderstatus") == closed_status)
        & (F.col("o_orderdate") >= start)
        & (F.col("o_orderdate") < end)
    )
    # Three sorts read these totals, so they are stored once.
    per_customer = cut_lineage(closed.groupBy(F.col("o_custkey").alias("user_id")).agg(
        F.max("o_orderdate").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("order_sum"),
    ))
    scored = ntile_scores(
        per_customer,
        "user_id",
        {"recency": "last_order", "frequency": "order_count", "monetary_value": "order_sum"},
        n,
    )
    return scored.select(F.col("user_id").cast("bigint"), "recency", "frequency", "monetary_value")


def rfm_segments_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                     closed_status: str = "F") -> DataFrame:
    """RFM segments from the ``orders`` table of ``source_dir``, published as the segment mart."""
    orders = read_table(spark, source_dir, "orders").select(
        "o_custkey", "o_orderstatus", "o_orderdate", "o_totalprice"
    )
    return publish(rfm_segments(orders, year, closed_status), f"{job_folder(spark, source_dir, 'rfm_segments')}/{year}-{closed_status}")


# DuckDB statement of the same mart with its default parameters, used by the tests.
RFM_SEGMENTS_SQL = """
WITH per AS (
  SELECT o_custkey AS user_id, max(o_orderdate) AS last_order, count(*) AS order_count,
         sum(CAST(o_totalprice AS DECIMAL(18,2))) AS order_sum
  FROM orders
  WHERE o_orderstatus = 'F' AND o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1999-01-01'
  GROUP BY o_custkey)
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(ntile(5) OVER (ORDER BY last_order, user_id) AS INTEGER) AS recency,
       CAST(ntile(5) OVER (ORDER BY order_count, user_id) AS INTEGER) AS frequency,
       CAST(ntile(5) OVER (ORDER BY order_sum, user_id) AS INTEGER) AS monetary_value
FROM per
"""
