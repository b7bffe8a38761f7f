"""What restaurants sell: items ordered together, and order prices against the menu of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.asof import join_as_of
from sparkwright.plans.delivery import DDS_PRODUCT_VERSIONS_SQL, current_orders, product_versions
from sparkwright.sources.tables import read_table


def closed_orders(order_docs: DataFrame) -> DataFrame:
    """restaurant_id, ordered_at and items of every order whose latest document is closed."""
    return current_orders(order_docs).where("order_status = 'CLOSED'").select(
        "restaurant_id", "ordered_at", F.col("doc.order_items").alias("items"))


def bought_together(orders: DataFrame) -> DataFrame:
    """How often two products of a restaurant stand in one order, in both directions.

    ``confidence`` is the share of the orders with product_id that also hold with_product_id;
    ``lift`` compares it with the share among all orders of the restaurant. Pairs are formed
    inside each order and summed before the shuffle.
    """
    baskets = orders.select("restaurant_id", F.array_distinct(F.array_compact("items.id")).alias("products"))
    # One pass counts single products (with_product_id null) and pairs, each pair once.
    sold = baskets.select("restaurant_id", "products", F.explode("products").alias("product_id"))
    partners = F.filter("products", lambda p: p > F.col("product_id"))
    counts = (sold.select("restaurant_id", "product_id", F.explode_outer(F.concat(F.array(F.lit(None)), partners)).alias("with_product_id"))
              .groupBy("restaurant_id", "product_id", "with_product_id").agg(F.count("*").alias("orders")))
    single = counts.where("with_product_id is null").select(
        F.col("restaurant_id").alias("_r"), F.col("product_id").alias("_p"), F.col("orders").alias("_n"))
    totals = baskets.groupBy(F.col("restaurant_id").alias("_tr")).agg(F.count("*").alias("_all"))

    both = counts.where("with_product_id is not null").select("restaurant_id", F.col("orders").alias("orders_together"), F.inline(F.array(
        F.struct(F.col("product_id").alias("product_id"), F.col("with_product_id").alias("with_product_id")),
        F.struct(F.col("with_product_id").alias("product_id"), F.col("product_id").alias("with_product_id")))))
    for side in ("product_id", "with_product_id"):
        both = both.join(single, F.col("restaurant_id").eqNullSafe(F.col("_r")) & (F.col(side) == F.col("_p"))).drop(
            "_r", "_p").withColumnRenamed("_n", f"{side}_orders")
    return both.join(totals, F.col("restaurant_id").eqNullSafe(F.col("_tr"))).select(
        "restaurant_id", "product_id", "with_product_id", "orders_together",
        (F.col("orders_together") / F.col("product_id_orders")).alias("confidence"),
        (F.col("orders_together") * F.col("_all") / (F.col("product_id_orders") * F.col("with_product_id_orders"))).alias("lift"))


def price_audit(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Ordered items per restaurant and month against the menu price in force when they were ordered.

    An item is off the menu when its product has no priced version of that restaurant at the
    time of the order. ``difference`` sums (price - menu price) * quantity over the others.
    """
    items = orders.select("restaurant_id", "ordered_at", F.explode("items").alias("item")).select(
        "restaurant_id", "ordered_at", F.col("item.id").alias("product_id"), F.col("item.price").try_cast("decimal(14,2)").alias("price"),
        F.col("item.quantity").try_cast("int").alias("quantity"))
    menu = versions.where("active_from < active_to").select(
        "product_id", "active_from", "active_to", F.col("restaurant_id").alias("of"), "product_price")
    in_force = (F.col("ordered_at") < F.col("version.active_to")) & (F.col("version.of") == F.col("restaurant_id"))
    priced = join_as_of(items, menu, ["product_id"], "ordered_at", "active_from").withColumn(
        "menu_price", F.when(in_force, F.col("version.product_price")))
    return priced.groupBy("restaurant_id", F.trunc("ordered_at", "month").alias("month")).agg(
        F.count("*").alias("items"), F.count_if(F.col("menu_price").isNull()).alias("off_menu"),
        F.count_if(F.col("price") > F.col("menu_price")).alias("overcharged"),
        F.count_if(F.col("price") < F.col("menu_price")).alias("undercharged"),
        F.coalesce(F.sum((F.col("price") - F.col("menu_price")) * F.col("quantity")), F.lit(0)).cast("decimal(24,2)").alias("difference"))


def items_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(closed_orders(read_table(spark, source_dir, "order_docs")))


def menu_price_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "order_docs")
    return price_audit(closed_orders(docs), product_versions(docs))


_CLOSED_SQL = """
c AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS v FROM order_docs WHERE collection = 'orders' GROUP BY 1),
o AS (SELECT object_id, v->'restaurant'->>'id' AS restaurant_id, TRY_CAST(v->>'date' AS TIMESTAMP) AS placed,
             from_json(v->'order_items', '[{"id": "VARCHAR", "price": "VARCHAR", "quantity": "VARCHAR"}]') AS items
      FROM c WHERE v->>'final_status' = 'CLOSED')
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_CLOSED_SQL},
i AS (SELECT DISTINCT object_id, restaurant_id, unnest(items).id AS p FROM o),
n AS (SELECT restaurant_id, p, count(*) AS n FROM i GROUP BY ALL),
t AS (SELECT restaurant_id, count(*) AS total FROM o GROUP BY ALL),
b AS (SELECT a.restaurant_id, a.p AS p, b.p AS q, count(*) AS k FROM i a JOIN i b ON a.object_id = b.object_id AND a.p <> b.p GROUP BY ALL)
SELECT b.restaurant_id, b.p, b.q, k, k / x.n, (k / x.n) / (y.n / total)
FROM b JOIN n x ON x.restaurant_id IS NOT DISTINCT FROM b.restaurant_id AND x.p = b.p
       JOIN n y ON y.restaurant_id IS NOT DISTINCT FROM b.restaurant_id AND y.p = b.q
       JOIN t ON t.restaurant_id IS NOT DISTINCT FROM b.restaurant_id
"""

MENU_PRICE_AUDIT_SQL = f"""
WITH {_CLOSED_SQL},
i AS (SELECT restaurant_id, placed, unnest(items) AS i FROM o),
v AS ({DDS_PRODUCT_VERSIONS_SQL}),
m AS (SELECT i.restaurant_id, placed, TRY_CAST(i.i.price AS DECIMAL(14,2)) AS price, TRY_CAST(i.i.quantity AS INTEGER) AS quantity, v.product_price AS menu
      FROM i LEFT JOIN v ON v.product_id = i.i.id AND v.restaurant_id = i.restaurant_id AND v.active_from <= placed AND placed < v.active_to)
SELECT restaurant_id, CAST(date_trunc('month', placed) AS DATE), count(*), count(*) FILTER (menu IS NULL), count(*) FILTER (price > menu),
       count(*) FILTER (price < menu), coalesce(sum((price - menu) * quantity), 0)
FROM m GROUP BY ALL
"""
