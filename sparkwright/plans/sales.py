"""Sales star: staged order-log increments to city, item and customer dimensions, a
daily sales fact with refunds negated, and weekly customer retention per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.time import date_key
from sparkwright.operators.dedup import latest_per_key
from sparkwright.sources.tables import read_table

LOG_COLUMNS = ["uniq_id", "date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
               "item_id", "item_name", "quantity", "payment_amount", "status"]


def conform_log(log: DataFrame) -> DataFrame:
    """The log with one row per uniq_id and a status column, 'shipped' where missing.

    Older extracts lack ``status``; it is added with its default. Rows sharing a uniq_id
    are deliveries of the same row, so any one of them is kept.
    """
    if "status" not in log.columns:
        log = log.withColumn("status", F.lit(None).cast("string"))
    log = log.withColumn("status", F.coalesce(F.col("status"), F.lit("shipped")))
    return log.select(*LOG_COLUMNS).dropDuplicates(["uniq_id"])


def _keep_existing(existing: DataFrame | None, added: DataFrame, key: str) -> DataFrame:
    if existing is None:
        return added
    return existing.unionByName(added.join(existing.select(key), key, "left_anti"))


def city_dimension(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Cities with the name of their latest row; existing ids keep their row."""
    latest = latest_per_key(log, ["city_id"], ["date_time", "uniq_id"], ["city_name"])
    return _keep_existing(existing, latest, "city_id")


def item_dimension(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Items with the name of their latest row; existing ids keep their row."""
    latest = latest_per_key(log, ["item_id"], ["date_time", "uniq_id"], ["item_name"])
    return _keep_existing(existing, latest, "item_id")


def customer_dimension(log: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers with the names of their latest row and their greatest city id."""
    per = log.groupBy("customer_id").agg(
        F.max(F.struct("date_time", "uniq_id", "first_name", "last_name")).alias("_l"),
        F.max("city_id").alias("city_id"))
    added = per.select("customer_id", F.col("_l.first_name").alias("first_name"),
                       F.col("_l.last_name").alias("last_name"), "city_id")
    return _keep_existing(existing, added, "customer_id")


def sales_rows(log: DataFrame, day=None) -> DataFrame:
    """Fact rows of ``day`` (all days when None): payment negated unless shipped."""
    if day is not None:
        start = F.lit(str(day)).cast("date")
        log = log.where((F.col("date_time") >= start.cast("timestamp_ntz"))
                        & (F.col("date_time") < F.date_add(start, 1).cast("timestamp_ntz")))
    return log.select(
        "uniq_id", date_key(F.col("date_time")).alias("date_id"), "item_id", "customer_id", "city_id", "quantity",
        F.when(F.col("status") == "shipped", F.col("payment_amount")).otherwise(-F.col("payment_amount"))
        .cast("decimal(14,2)").alias("payment_amount"),
        "status")


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per ISO week and item: new, returning and refunded customers and revenues.

    A customer is new in a week with exactly one fact row that week (all items), and
    returning with more. Rows are first reduced to (week, item, customer) so the
    per-customer week total joins back onto a table far smaller than the fact.
    """
    d = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    rows = fact.select(
        F.year(F.date_add(d, 3 - F.weekday(d))).alias("iso_year"), F.weekofyear(d).alias("iso_week"),
        "item_id", "customer_id", "payment_amount", "status")
    per_item = rows.groupBy("iso_year", "iso_week", "item_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("payment_amount").alias("revenue"),
        F.count_if(F.col("status") == "refunded").alias("refund_rows"))
    per_week = per_item.groupBy("iso_year", "iso_week", "customer_id").agg(F.sum("rows").alias("week_rows"))
    tagged = per_item.join(per_week, ["iso_year", "iso_week", "customer_id"])
    is_new = F.col("week_rows") == 1
    zero = F.lit(0).cast("decimal(24,2)")
    out = tagged.groupBy("iso_year", "iso_week", "item_id").agg(
        F.count_if(is_new).alias("new_customers_count"),
        F.count_if(~is_new).alias("returning_customers_count"),
        F.count_if(F.col("refund_rows") > 0).alias("refunded_customer_count"),
        F.sum("refund_rows").alias("customers_refunded"),
        F.sum(F.when(is_new, F.col("revenue"))).alias("new_rev"),
        F.sum(F.when(~is_new, F.col("revenue"))).alias("ret_rev"))
    return out.select(
        F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "item_id",
        "new_customers_count", "returning_customers_count", "refunded_customer_count",
        F.col("customers_refunded").cast("bigint"),
        F.coalesce(F.col("new_rev").cast("decimal(24,2)"), zero).alias("new_customers_revenue"),
        F.coalesce(F.col("ret_rev").cast("decimal(24,2)"), zero).alias("returning_customers_revenue"))


def _log(spark, source_dir):
    return conform_log(read_table(spark, source_dir, "order_log"))


def sales_city_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_dimension(_log(spark, source_dir))


def sales_item_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_dimension(_log(spark, source_dir))


def sales_customer_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_dimension(_log(spark, source_dir))


def sales_fact_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    return sales_rows(_log(spark, source_dir), day)


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_retention(sales_rows(_log(spark, source_dir)))


# DuckDB statements of the same tables, used by the tests.
_DEDUPED_LOG = """
  SELECT * EXCLUDE (status), coalesce(status, 'shipped') AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY date_time) AS rn FROM order_log) WHERE rn = 1
"""

SALES_FACT_SQL = f"""
SELECT uniq_id, CAST(strftime(date_time, '%Y%m%d') AS INTEGER) AS date_id, item_id, customer_id, city_id, quantity,
       CAST(CASE WHEN status = 'shipped' THEN payment_amount ELSE -payment_amount END AS DECIMAL(14,2)) AS payment_amount,
       status
FROM ({_DEDUPED_LOG})
"""

SALES_CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, arg_max(first_name, (date_time, uniq_id)) AS first_name,
       arg_max(last_name, (date_time, uniq_id)) AS last_name, max(city_id) AS city_id
FROM ({_DEDUPED_LOG}) GROUP BY customer_id
"""

CUSTOMER_RETENTION_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
r AS (SELECT CAST(isoyear(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS INTEGER) AS iso_year,
             CAST(weekofyear(strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS INTEGER) AS iso_week, * FROM f),
w AS (SELECT iso_year, iso_week, customer_id, count(*) AS n FROM r GROUP BY ALL)
SELECT iso_year, iso_week, item_id,
  count(DISTINCT CASE WHEN n = 1 THEN r.customer_id END) AS new_customers_count,
  count(DISTINCT CASE WHEN n > 1 THEN r.customer_id END) AS returning_customers_count,
  count(DISTINCT CASE WHEN status = 'refunded' THEN r.customer_id END) AS refunded_customer_count,
  count(*) FILTER (WHERE status = 'refunded') AS customers_refunded,
  CAST(coalesce(sum(payment_amount) FILTER (WHERE n = 1), 0) AS DECIMAL(24,2)) AS new_customers_revenue,
  CAST(coalesce(sum(payment_amount) FILTER (WHERE n > 1), 0) AS DECIMAL(24,2)) AS returning_customers_revenue
FROM r JOIN w USING (iso_year, iso_week, customer_id) GROUP BY ALL
"""


def city_share(fact: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """Each city's share of net sales, its revenue rank and the combined share of the top ``k``."""
    per_city = fact.groupBy("city_id").agg(F.sum("payment_amount").alias("revenue"))
    total = per_city.agg(F.sum("revenue").alias("_total"))
    ranked = per_city.crossJoin(F.broadcast(total)).withColumn(
        "share", F.try_divide(F.col("revenue").cast("double"), F.col("_total").cast("double")))
    top = ranked.orderBy(F.col("revenue").desc(), "city_id").limit(k).agg(F.sum("share").alias("top_share"))
    rank_all = ranked.select("city_id", "revenue", "share").join(
        ranked.orderBy(F.col("revenue").desc(), "city_id").limit(k).select("city_id", F.lit(True).alias("in_top")),
        "city_id", "left")
    return rank_all.crossJoin(F.broadcast(top)).join(cities, "city_id", "left").select(
        "city_id", "city_name", F.col("revenue").cast("decimal(24,2)"), "share",
        F.coalesce(F.col("in_top"), F.lit(False)).alias("in_top"), F.col("top_share").alias(f"top_{k}_share"))


def top_items_per_city(fact: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest net sales in each city (ties by item id).

    Sales are first reduced to (city, item), so the per-city ranking window holds one row
    per item sold in the city, never the city's raw sales.
    """
    from pyspark.sql import Window
    per = fact.groupBy("city_id", "item_id").agg(F.sum("payment_amount").alias("revenue"),
                                                 F.sum("quantity").alias("quantity"))
    w = Window.partitionBy("city_id").orderBy(F.col("revenue").desc(), "item_id")
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(items, "item_id", "left").select(
        "city_id", F.col("rank").cast("int"), "item_id", "item_name", F.col("revenue").cast("decimal(24,2)"),
        "quantity")


def sales_city_share_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    log = _log(spark, source_dir)
    return city_share(sales_rows(log), city_dimension(log), k)


def top_items_per_city_job(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    log = _log(spark, source_dir)
    return top_items_per_city(sales_rows(log), item_dimension(log), k)


TOP_ITEMS_PER_CITY_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
items AS (SELECT item_id, arg_max(item_name, (date_time, uniq_id)) AS item_name FROM ({_DEDUPED_LOG}) GROUP BY 1),
per AS (SELECT city_id, item_id, sum(payment_amount) AS revenue, sum(quantity) AS quantity FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY revenue DESC, item_id) AS rank FROM per)
SELECT city_id, CAST(rank AS INTEGER) AS rank, item_id, item_name, CAST(revenue AS DECIMAL(24,2)) AS revenue, quantity
FROM r LEFT JOIN items USING (item_id) WHERE rank <= 5
"""

SALES_CITY_DIMENSION_SQL = f"""
SELECT city_id, arg_max(city_name, (date_time, uniq_id)) AS city_name FROM ({_DEDUPED_LOG}) GROUP BY city_id
"""

SALES_ITEM_DIMENSION_SQL = f"""
SELECT item_id, arg_max(item_name, (date_time, uniq_id)) AS item_name FROM ({_DEDUPED_LOG}) GROUP BY item_id
"""
