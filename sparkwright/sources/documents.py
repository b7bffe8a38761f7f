"""Document-store exports and landed API pages, parsed with explicit schemas.

Each document row holds one saved version of an object as JSON text. Parsing happens
once per row with ``from_json`` into a struct; later steps read struct fields, so the
JSON is never re-parsed per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

ORDER_DOC = T.StructType([
    T.StructField("_id", S), T.StructField("date", S), T.StructField("final_status", S),
    T.StructField("cost", S), T.StructField("payment", S), T.StructField("bonus_payment", S),
    T.StructField("bonus_grant", S),
    T.StructField("order_items", T.ArrayType(T.StructType([
        T.StructField("id", S), T.StructField("name", S), T.StructField("price", S),
        T.StructField("quantity", S)]))),
    T.StructField("restaurant", T.StructType([T.StructField("id", S)])),
    T.StructField("user", T.StructType([T.StructField("id", S)])),
    T.StructField("statuses", T.ArrayType(T.StructType([T.StructField("status", S), T.StructField("dttm", S)]))),
    T.StructField("update_ts", S),
])

RESTAURANT_DOC = T.StructType([
    T.StructField("_id", S), T.StructField("name", S), T.StructField("update_ts", S),
    T.StructField("menu", T.ArrayType(T.StructType([
        T.StructField("_id", S), T.StructField("name", S), T.StructField("price", S),
        T.StructField("category", S)]))),
])

USER_DOC = T.StructType([T.StructField("_id", S), T.StructField("name", S), T.StructField("login", S),
                         T.StructField("update_ts", S)])

DELIVERY = T.StructType([T.StructField(f, S) for f in [
    "order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]])

COURIER = T.StructType([T.StructField("_id", S), T.StructField("name", S)])

BONUS_TRANSACTION = T.StructType([
    T.StructField("order_id", S), T.StructField("order_date", S), T.StructField("user_id", S),
    T.StructField("product_payments", T.ArrayType(T.StructType([T.StructField(f, S) for f in [
        "product_id", "product_name", "price", "quantity", "product_cost", "bonus_payment", "bonus_grant"]]))),
])


def collection_rows(order_docs: DataFrame, collection: str) -> DataFrame:
    """Distinct saved versions of one collection (exact repeats count once)."""
    return (order_docs.where(F.col("collection") == collection)
            .select("object_id", "object_value", "update_ts").distinct())


def current_versions(order_docs: DataFrame, collection: str) -> DataFrame:
    """Latest version per object: greatest update_ts, ties to the greatest JSON text."""
    rows = order_docs.where(F.col("collection") == collection)
    latest = F.max(F.struct("update_ts", "object_value")).alias("_v")
    return rows.groupBy("object_id").agg(latest).select(
        "object_id", F.col("_v.object_value").alias("object_value"), F.col("_v.update_ts").alias("update_ts"))


def parse(docs: DataFrame, schema: T.StructType) -> DataFrame:
    return docs.withColumn("doc", F.from_json(F.col("object_value"), schema))


def text_ts(col) -> F.Column:
    """Timestamp from 'yyyy-MM-dd HH:mm:ss[.f]' text, NULL when it does not parse."""
    return col.try_cast("timestamp")


def page_objects(api_pages: DataFrame, endpoint: str, schema: T.StructType) -> DataFrame:
    """One row per object of the JSON arrays of ``endpoint`` pages, with its page position.

    ``raw`` keeps the object's own JSON text, which identifies repeated payloads.
    """
    pages = api_pages.where(F.col("endpoint") == endpoint)
    objects = pages.select("page_offset", "fetched_at",
                           F.posexplode(F.from_json(F.col("body"), T.ArrayType(S))).alias("pos", "raw"))
    return objects.withColumn("obj", F.from_json(F.col("raw"), schema))
