"""Delivery warehouse: staged documents, outbox events and API pages modelled into a
snowflake of dimensions and facts, then settlement and courier ledger marts.

Every step reads only the raw tables it needs and is a pure function of them, so a
rerun on the same input gives the same tables. Incremental steps take a cursor and
return both the batch and the next cursor; the cursor is saved after the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.dedup import latest_per_key
from sparkwright.sources.documents import (BONUS_TRANSACTION, COURIER, DELIVERY, ORDER_DOC, RESTAURANT_DOC, USER_DOC,
                                           current_versions, page_objects, parse, text_ts)
from sparkwright.sources.tables import read_table

OPEN_END = "2099-12-31 00:00:00"

# Courier pay tiers by mean monthly rating: (rating ceiling, share of the order sum, floor).
COURIER_TIERS = [(4.0, 0.05, 100), (4.5, 0.07, 150), (4.9, 0.08, 175), (None, 0.10, 200)]

PROCESSING_FEE = 0.25
TIP_SHARE = 0.95


# --- staging ------------------------------------------------------------------------------

def incremental_documents(order_docs: DataFrame, collection: str, since: tuple | None = None):
    """Batch of one collection after the ``(update_ts, object_id)`` cursor, and the next cursor.

    Returns ``(staged, cursor)``: one row per object_id holding its latest row in the
    batch, and a one-row frame with the batch's greatest (update_ts, object_id); an empty
    batch keeps ``since``.
    """
    rows = order_docs.where(F.col("collection") == collection)
    if since is not None:
        ts, oid = F.lit(str(since[0])).cast("timestamp_ntz"), F.lit(str(since[1]))
        rows = rows.where((F.col("update_ts") > ts) | ((F.col("update_ts") == ts) & (F.col("object_id") > oid)))
    staged = latest_per_key(rows, ["object_id"], ["update_ts", "object_value"], ["object_value", "update_ts"])
    cursor = rows.agg(F.max(F.struct("update_ts", "object_id")).alias("c")).select(
        F.coalesce(F.col("c.update_ts"), F.lit(None if since is None else str(since[0])).cast("timestamp_ntz"))
        .alias("update_ts"),
        F.coalesce(F.col("c.object_id"), F.lit(None if since is None else str(since[1]))).alias("object_id"))
    return staged.select("object_id", "object_value", F.col("update_ts").cast("timestamp")), cursor


def outbox_batch(outbox: DataFrame, last_id: int | None = None, limit: int | None = None):
    """Outbox rows with id above ``last_id`` in id order (the ``limit`` smallest), and the next cursor."""
    rows = outbox if last_id is None else outbox.where(F.col("id") > F.lit(last_id))
    if limit is not None:
        rows = rows.orderBy("id").limit(limit)
    cursor = rows.agg(F.max("id").alias("last_id")).select(
        F.coalesce(F.col("last_id"), F.lit(last_id).cast("bigint")).alias("last_id"))
    return rows.select("id", F.col("event_ts").cast("timestamp"), "event_type", "event_value"), cursor


def _deliveries(api_pages: DataFrame) -> DataFrame:
    return page_objects(api_pages, "deliveries", DELIVERY)


def _typed_delivery(obj: Column) -> list[Column]:
    return [
        obj["delivery_id"].alias("delivery_id"), obj["order_id"].alias("order_id"),
        obj["courier_id"].alias("courier_id"), obj["address"].alias("address"),
        text_ts(obj["order_ts"]).alias("order_ts"), text_ts(obj["delivery_ts"]).alias("delivery_ts"),
        obj["rate"].try_cast("smallint").alias("rate"), obj["sum"].try_cast("decimal(14,2)").alias("sum"),
        obj["tip_sum"].try_cast("decimal(14,2)").alias("tip_sum"),
    ]


def stage_delivery_pages(api_pages: DataFrame) -> DataFrame:
    """One row per distinct delivery payload, stamped with the first fetch that held it."""
    objects = _deliveries(api_pages)
    distinct = objects.groupBy("raw").agg(F.min("fetched_at").alias("first_fetched_at"))
    typed = distinct.withColumn("obj", F.from_json(F.col("raw"), DELIVERY))
    return typed.select(*_typed_delivery(F.col("obj")), F.col("first_fetched_at").cast("timestamp"))


# --- dimensions ---------------------------------------------------------------------------

def users_dimension(order_docs: DataFrame) -> DataFrame:
    users = parse(current_versions(order_docs, "users"), USER_DOC)
    return users.select(F.col("object_id").alias("user_id"), F.col("doc.name").alias("user_name"),
                        F.col("doc.login").alias("user_login"))


def couriers_dimension(api_pages: DataFrame) -> DataFrame:
    couriers = page_objects(api_pages, "couriers", COURIER).select(
        F.col("obj._id").alias("courier_id"), F.col("obj.name").alias("courier_name"), "fetched_at", "page_offset",
        "pos")
    return latest_per_key(couriers.where(F.col("courier_id").isNotNull()), ["courier_id"],
                          ["fetched_at", "page_offset", "pos"], ["courier_name"])


def deliveries_dimension(api_pages: DataFrame, with_order_ts: bool = False) -> DataFrame:
    """One row per delivery_id: the version from the latest fetch, then greatest page offset."""
    objects = _deliveries(api_pages).select(*_typed_delivery(F.col("obj")), "fetched_at", "page_offset", "pos")
    values = ["order_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
    if with_order_ts:
        values.append("order_ts")
    kept = latest_per_key(objects.where(F.col("delivery_id").isNotNull()), ["delivery_id"],
                          ["fetched_at", "page_offset", "pos"], values)
    return kept


def _versions(observations: DataFrame, key: str, order_by: list[str], attrs: list[str]) -> DataFrame:
    """Drop observations equal in ``attrs`` to the one before them; close each kept range.

    The window is per object; an object's versions are few, so no key dominates a task.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    same = F.lit(True)
    for a in attrs:
        same = same & F.lag(F.col(a)).over(w).eqNullSafe(F.col(a))
    flagged = observations.withColumn("_keep", (F.row_number().over(w) == 1) | ~same)
    kept = flagged.where("_keep").drop("_keep")
    return kept.withColumn("active_to", F.coalesce(F.lead("active_from").over(w),
                                                   F.lit(OPEN_END).cast("timestamp_ntz")))


def restaurant_versions(order_docs: DataFrame) -> DataFrame:
    docs = parse(order_docs.where(F.col("collection") == "restaurants").select(
        "object_id", "object_value", "update_ts").distinct(), RESTAURANT_DOC)
    obs = docs.select(F.col("object_id").alias("restaurant_id"), F.col("doc.name").alias("restaurant_name"),
                      F.col("update_ts").alias("active_from"), "object_value")
    kept = _versions(obs, "restaurant_id", ["active_from", "object_value"], ["restaurant_name"])
    return kept.select("restaurant_id", "restaurant_name", F.col("active_from").cast("timestamp"),
                       F.col("active_to").cast("timestamp"))


def menu_observations(order_docs: DataFrame) -> DataFrame:
    docs = parse(order_docs.where(F.col("collection") == "restaurants").select(
        "object_id", "object_value", "update_ts").distinct(), RESTAURANT_DOC)
    return docs.select(F.col("object_id").alias("restaurant_id"), "update_ts",
                       F.posexplode("doc.menu").alias("pos", "item")).select(
        F.col("item._id").alias("product_id"), "restaurant_id", F.col("item.name").alias("product_name"),
        F.col("item.price").try_cast("decimal(14,2)").alias("product_price"),
        F.col("item.category").alias("category"), F.col("update_ts").alias("active_from"), "pos")


def product_versions(order_docs: DataFrame) -> DataFrame:
    obs = menu_observations(order_docs)
    kept = _versions(obs, "product_id", ["active_from", "restaurant_id", "pos"],
                     ["product_name", "product_price", "category", "restaurant_id"])
    return kept.select("product_id", "restaurant_id", "product_name", "product_price", "category",
                       F.col("active_from").cast("timestamp"), F.col("active_to").cast("timestamp"))


def current_orders(order_docs: DataFrame) -> DataFrame:
    orders = parse(current_versions(order_docs, "orders"), ORDER_DOC)
    return orders.select(
        F.col("object_id").alias("order_key"), F.col("doc.user.id").alias("user_id"),
        F.col("doc.restaurant.id").alias("restaurant_id"),
        text_ts(F.col("doc.date")).alias("ordered_at"), F.date_trunc("second", text_ts(F.col("doc.date"))).alias("order_ts"),
        F.col("doc.final_status").alias("order_status"), "doc")


def timestamps_dimension(order_docs: DataFrame, api_pages: DataFrame) -> DataFrame:
    orders = current_orders(order_docs).where(F.col("order_status").isin("CLOSED", "CANCELLED")).select(
        F.col("order_ts").alias("ts"))
    deliveries = deliveries_dimension(api_pages).select(F.date_trunc("second", "delivery_ts").alias("ts"))
    ts = orders.unionByName(deliveries).where(F.col("ts").isNotNull()).distinct()
    return ts.select(F.col("ts").cast("timestamp"), F.year("ts").alias("year"), F.month("ts").alias("month"),
                     F.dayofmonth("ts").alias("day"), F.to_date("ts").alias("date"),
                     F.date_format("ts", "HH:mm:ss").alias("time"))


def orders_fact(order_docs: DataFrame) -> DataFrame:
    """Current orders whose user exists and whose restaurant has a version active at order time."""
    orders = current_orders(order_docs).drop("doc")
    users = order_docs.where(F.col("collection") == "users").select(F.col("object_id").alias("user_id")).distinct()
    versions = restaurant_versions(order_docs).select("restaurant_id", "active_from", "active_to")
    with_user = orders.join(users, "user_id", "left_semi")
    active = with_user.join(
        versions,
        (with_user["restaurant_id"] == versions["restaurant_id"])
        & (versions["active_from"] <= with_user["ordered_at"]) & (with_user["ordered_at"] < versions["active_to"]),
        "left_semi")
    return active.select("order_key", "user_id", "restaurant_id", F.col("order_ts").cast("timestamp"),
                         "order_status")


def bonus_sales(outbox: DataFrame) -> DataFrame:
    events = outbox.where(F.col("event_type") == "bonus_transaction").select(
        "id", F.from_json("event_value", BONUS_TRANSACTION).alias("e"))
    return events.select("id", F.col("e.order_id").alias("order_key"),
                         F.posexplode("e.product_payments").alias("pos", "p"))


def resolved_sales(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Sale rows per (order, product), the event with the greatest id winning, products on a menu."""
    dec = "decimal(19,5)"
    sales = bonus_sales(outbox).select(
        "id", "pos", "order_key", F.col("p.product_id").alias("product_id"),
        F.col("p.quantity").try_cast("int").alias("count"), F.col("p.price").try_cast(dec).alias("price"),
        F.col("p.product_cost").try_cast(dec).alias("total_sum"),
        F.col("p.bonus_payment").try_cast(dec).alias("bonus_payment"),
        F.col("p.bonus_grant").try_cast(dec).alias("bonus_grant"))
    latest = latest_per_key(sales.where(F.col("order_key").isNotNull() & F.col("product_id").isNotNull()),
                            ["order_key", "product_id"], ["id", "pos"],
                            ["count", "price", "total_sum", "bonus_payment", "bonus_grant"])
    products = menu_observations(order_docs).select("product_id").distinct()
    return latest.join(products, "product_id", "left_semi").select(
        "order_key", "product_id", "count", "price", "total_sum", "bonus_payment", "bonus_grant")


def product_sales_fact(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Sale rows per (order, product): the event with the greatest id wins; unresolved pairs drop."""
    return resolved_sales(outbox, order_docs).join(orders_fact(order_docs).select("order_key"), "order_key",
                                                   "left_semi")


def delivery_backfill(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with courier, delivery time, sum, tip and rating of their greatest delivery_id."""
    best = latest_per_key(deliveries.where(F.col("order_id").isNotNull()), ["order_id"], ["delivery_id"],
                          ["courier_id", "delivery_ts", "sum", "tip_sum", "rate"])
    return orders.join(best, orders["order_key"] == best["order_id"], "left").select(
        "order_key", "user_id", "restaurant_id", "order_ts", "order_status", "courier_id",
        F.col("delivery_ts").cast("timestamp"), "sum", "tip_sum", "rate")


# --- checks and marts ---------------------------------------------------------------------

CONSTRAINT_RULES = ["order_user_missing", "order_restaurant_missing", "delivery_order_missing",
                    "delivery_rate_range", "delivery_sum_invalid", "sale_amount_mismatch", "outbox_unparsed"]


def constraint_check(order_docs: DataFrame, api_pages: DataFrame, outbox: DataFrame) -> DataFrame:
    """Violation count per warehouse rule; every rule appears, 0 included."""
    spark = order_docs.sparkSession
    ids = lambda c: order_docs.where(F.col("collection") == c).select(F.col("object_id").alias("_id")).distinct()
    orders = current_orders(order_docs).drop("doc")
    user_missing = orders.join(ids("users"), orders["user_id"] == F.col("_id"), "left_anti").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("order_user_missing").alias("rule"), "n")
    rest_missing = orders.join(ids("restaurants"), orders["restaurant_id"] == F.col("_id"), "left_anti").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("order_restaurant_missing").alias("rule"), "n")
    deliveries = deliveries_dimension(api_pages)
    order_missing = deliveries.join(ids("orders"), deliveries["order_id"] == F.col("_id"), "left_anti").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("delivery_order_missing").alias("rule"), "n")
    delivery_checks = deliveries.agg(
        F.count_if(F.col("rate").isNull() | ~F.col("rate").between(1, 5)).alias("rate_bad"),
        F.count_if(F.col("sum").isNull() | (F.col("sum") < 0)).alias("sum_bad")).select(
        F.inline(F.array(F.struct(F.lit("delivery_rate_range").alias("rule"), F.col("rate_bad").alias("n")),
                         F.struct(F.lit("delivery_sum_invalid").alias("rule"), F.col("sum_bad").alias("n")))))
    sales = bonus_sales(outbox).select(
        F.col("p.product_cost").try_cast("decimal(19,5)").alias("cost"),
        F.col("p.price").try_cast("decimal(19,5)").alias("price"),
        F.col("p.quantity").try_cast("int").alias("qty"))
    mismatch = sales.agg(F.count_if(~F.col("cost").eqNullSafe(F.col("price") * F.col("qty"))).alias("n")).select(
        F.lit("sale_amount_mismatch").alias("rule"), "n")
    unparsed = outbox.agg(F.count_if(F.get_json_object("event_value", "$").isNull()).alias("n")).select(
        F.lit("outbox_unparsed").alias("rule"), "n")
    counts = (user_missing.unionByName(rest_missing).unionByName(order_missing).unionByName(delivery_checks)
              .unionByName(mismatch).unionByName(unparsed))
    rules = spark.createDataFrame([(r,) for r in CONSTRAINT_RULES], "rule string")
    return rules.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations"))


def source_reconciliation(order_docs: DataFrame, outbox: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Closed orders per day as the order system, the loyalty outbox and the delivery API know them.

    Every order id counts once per source. Its day is that of the closed order, else of the
    bonus event, else of the delivery; a day is ``ok`` when all its ids are in all three
    sources with equal amounts. Ids without any day are left out.
    """
    money = "decimal(24,2)"
    no_money = F.lit(None).cast(money)

    def entry(source: str, key: Column, day: Column, cost: Column = no_money, payment: Column = no_money) -> list[Column]:
        return [key.alias("order_id"), F.lit(source).alias("source"), F.to_date(day).alias("day"), cost.cast(money).alias("cost"),
                payment.cast(money).alias("payment")]

    doc = F.col("doc")
    staged, _ = incremental_documents(order_docs, "orders")
    orders = parse(staged, ORDER_DOC).where(doc["final_status"] == "CLOSED").select(*entry(
        "orders", F.col("object_id"), text_ts(doc["date"]), doc["cost"].try_cast(money), doc["payment"].try_cast(money)))
    events = outbox.where(F.col("event_type") == "bonus_transaction").select("id", F.from_json("event_value", BONUS_TRANSACTION).alias("e"))
    events = latest_per_key(events.select("id", "e.*").where(F.col("order_id").isNotNull()), ["order_id"], ["id"], ["order_date", "product_payments"])
    spent = F.aggregate(F.coalesce("product_payments", F.array()), F.lit(0).cast(money),
                        lambda total, p: (total + F.coalesce(p["product_cost"].try_cast(money), F.lit(0))).cast(money))
    bonus = events.select(*entry("bonus", F.col("order_id"), text_ts(F.col("order_date")), spent))
    delivered = latest_per_key(deliveries_dimension(api_pages, with_order_ts=True).where(F.col("order_id").isNotNull()), ["order_id"], ["delivery_id"],
                               ["order_ts", "sum"])
    delivery = delivered.select(*entry("delivery", F.col("order_id"), F.col("order_ts"), payment=F.col("sum")))

    def of(source: str, column: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col(column)))

    def amount(source: str, column: str) -> Column:
        return F.coalesce(of(source, column), F.lit(0).cast(money))

    ids = orders.unionByName(bonus).unionByName(delivery).groupBy("order_id").agg(
        F.coalesce(of("orders", "day"), of("bonus", "day"), of("delivery", "day")).alias("day"),
        *[F.count_if(F.col("source") == s).alias(f"in_{s}") for s in ("orders", "bonus", "delivery")],
        amount("orders", "cost").alias("order_cost"), amount("bonus", "cost").alias("bonus_cost"),
        amount("orders", "payment").alias("order_payment"), amount("delivery", "payment").alias("delivery_sum"))
    missing = F.col("in_orders") + F.col("in_bonus") + F.col("in_delivery") < 3
    equal = (F.col("order_cost") == F.col("bonus_cost")) & (F.col("order_payment") == F.col("delivery_sum"))
    return ids.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("in_orders").alias("orders"), F.sum("in_bonus").alias("bonus_orders"), F.sum("in_delivery").alias("deliveries"),
        F.count_if(missing).alias("unmatched"), *[F.sum(c).cast(money).alias(c) for c in ("order_cost", "bonus_cost", "order_payment", "delivery_sum")],
        (F.count_if(missing | ~equal) == 0).alias("ok"))


def settlement_report(order_docs: DataFrame, outbox: DataFrame, day=None) -> DataFrame:
    """Per restaurant and day over CLOSED orders: counts, sums, 25% fee and reward, exact decimals."""
    return settlement_from_tables(orders_fact(order_docs), resolved_sales(outbox, order_docs),
                                  restaurant_versions(order_docs), day)


def settlement_from_tables(orders: DataFrame, sales: DataFrame, versions: DataFrame, day=None) -> DataFrame:
    """Settlement rows from the detail layer: order fact, product sales and restaurant versions.

    Sales join the CLOSED orders (which also keeps only resolved orders); the restaurant
    name is the version active at the order time.
    """
    dec = "decimal(19,5)"
    closed = orders.where(F.col("order_status") == "CLOSED")
    if day is not None:
        closed = closed.where(F.to_date("order_ts") == F.lit(str(day)).cast("date"))
    rows = sales.join(closed.select("order_key", "restaurant_id", "order_ts"), "order_key")
    named = rows.join(versions, (rows["restaurant_id"] == versions["restaurant_id"])
                      & (versions["active_from"] <= rows["order_ts"]) & (rows["order_ts"] < versions["active_to"]),
                      "left").drop(versions["restaurant_id"])
    per_day = named.groupBy("restaurant_id", F.to_date("order_ts").alias("settlement_date")).agg(
        F.max_by("restaurant_name", F.struct("order_ts", "order_key")).alias("restaurant_name"),
        F.count_distinct("order_key").alias("orders_count"),
        F.sum("total_sum").alias("t"), F.sum("bonus_payment").alias("bp"), F.sum("bonus_grant").alias("bg"))
    fee = (F.col("t") * F.lit(PROCESSING_FEE).cast("decimal(3,2)")).cast(dec)
    return per_day.select(
        "restaurant_id", "restaurant_name", "settlement_date", "orders_count",
        F.col("t").cast(dec).alias("orders_total_sum"), F.col("bp").cast(dec).alias("orders_bonus_payment_sum"),
        F.col("bg").cast(dec).alias("orders_bonus_granted_sum"), fee.alias("order_processing_fee"),
        (F.col("t") - fee - F.col("bp")).cast(dec).alias("restaurant_reward_sum"))


def courier_pay(order_sum: Column, share: float, floor: int) -> Column:
    """Pay for one delivery in a tier: a share of the order sum, at least ``floor``; a NULL sum pays 0."""
    pay = F.greatest(order_sum * F.lit(share).cast("decimal(4,2)"), F.lit(floor).cast("decimal(19,4)"))
    return F.when(order_sum.isNull(), F.lit(0)).otherwise(pay).cast("decimal(19,4)")


def courier_ledger(api_pages: DataFrame, month: str | None = None, tiers=COURIER_TIERS) -> DataFrame:
    """Per courier and order month: counts, sums, mean rating, fee, tiered pay, tips and reward.

    The tier depends on the month's mean rating, so pay is summed for every tier in one pass
    and the right sum picked afterwards; without a rating it is the first tier's.
    """
    deliveries = deliveries_dimension(api_pages, with_order_ts=True).select(
        "courier_id", F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month"),
        "rate", "sum", "tip_sum")
    if month is not None:
        y, m = (int(x) for x in str(month).split("-")[:2])
        deliveries = deliveries.where((F.col("settlement_year") == y) & (F.col("settlement_month") == m))
    per = deliveries.groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("sum").alias("total"), F.avg("rate").alias("rate_avg"),
        *[F.sum(courier_pay(F.col("sum"), share, floor)).alias(f"pay{i}") for i, (_, share, floor) in enumerate(tiers)],
        F.sum(F.coalesce("tip_sum", F.lit(0))).alias("tips"))
    earned = F.when(F.col("rate_avg").isNull(), F.col("pay0"))
    for i, (ceiling, _, _) in enumerate(tiers):
        earned = earned.otherwise(F.col(f"pay{i}")) if ceiling is None else earned.when(F.col("rate_avg") < ceiling, F.col(f"pay{i}"))
    per = per.withColumn("courier_order_sum", earned)
    names = couriers_dimension(api_pages)
    return per.join(names, "courier_id", "left").select(
        "courier_id", "courier_name", F.col("settlement_year").cast("int"), F.col("settlement_month").cast("int"),
        "orders_count", F.col("total").cast("decimal(19,2)").alias("orders_total_sum"),
        F.col("rate_avg").cast("double"),
        (F.col("total") * F.lit(PROCESSING_FEE).cast("decimal(3,2)")).cast("decimal(19,4)").alias("order_processing_fee"),
        F.col("courier_order_sum").cast("decimal(19,4)"),
        F.col("tips").cast("decimal(19,2)").alias("courier_tips_sum"),
        (F.col("courier_order_sum") + F.col("tips") * F.lit(TIP_SHARE).cast("decimal(3,2)"))
        .cast("decimal(19,4)").alias("courier_reward_sum"))


def order_status_log(order_docs: DataFrame, year: int | None = None) -> DataFrame:
    """Current status of each order: its latest status-log entry over all saved versions.

    Ties in time go to the entry later in the latest version's status array.
    """
    versions = parse(order_docs.where(F.col("collection") == "orders").select(
        "object_id", "object_value", "update_ts").distinct(), ORDER_DOC)
    latest = current_versions(order_docs, "orders").select("object_id", F.col("object_value").alias("_latest"))
    tagged = versions.join(latest, "object_id").withColumn(
        "is_latest", F.col("object_value") == F.col("_latest"))
    entries = tagged.select("object_id", "is_latest", F.col("doc.date").alias("date"),
                            F.posexplode("doc.statuses").alias("pos", "s"))
    per_entry = entries.groupBy("object_id", F.col("s.status").alias("status"), F.col("s.dttm").alias("dttm")).agg(
        F.coalesce(F.max(F.when(F.col("is_latest"), F.col("pos"))), F.lit(-1)).alias("pos"))
    log = per_entry.withColumn("status_ts", text_ts(F.col("dttm")))
    picked = latest_per_key(log, ["object_id"], ["status_ts", "pos"], ["status", "status_ts"])
    if year is not None:
        dates = parse(current_versions(order_docs, "orders"), ORDER_DOC).select(
            "object_id", F.year(text_ts(F.col("doc.date"))).alias("y"))
        picked = picked.join(dates.where(F.col("y") == year), "object_id", "left_semi")
    return picked.select(F.col("object_id").alias("order_id"), "status", F.col("status_ts").cast("timestamp"))


# --- jobs over a source folder -------------------------------------------------------------

def _t(spark, source_dir, name):
    return read_table(spark, source_dir, name)


def order_docs_incremental_load_job(spark: SparkSession, source_dir: str, collection: str = "orders",
                                    since: tuple | None = None) -> DataFrame:
    return incremental_documents(_t(spark, source_dir, "order_docs"), collection, since)[0]


def bonus_outbox_extract_job(spark: SparkSession, source_dir: str, last_id: int | None = None,
                             limit: int | None = None) -> DataFrame:
    return outbox_batch(_t(spark, source_dir, "bonus_outbox"), last_id, limit)[0]


def delivery_source_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_reconciliation(*[_t(spark, source_dir, name) for name in ("order_docs", "bonus_outbox", "api_pages")])


def api_pages_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_delivery_pages(_t(spark, source_dir, "api_pages"))


def dds_users_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dimension(_t(spark, source_dir, "order_docs"))


def dds_couriers_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return couriers_dimension(_t(spark, source_dir, "api_pages"))


def dds_deliveries_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    d = deliveries_dimension(_t(spark, source_dir, "api_pages"))
    return d.select("delivery_id", "order_id", "courier_id", "address", F.col("delivery_ts").cast("timestamp"),
                    "rate", "sum", "tip_sum")


def dds_restaurant_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restaurant_versions(_t(spark, source_dir, "order_docs"))


def dds_product_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_versions(_t(spark, source_dir, "order_docs"))


def dds_timestamps_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return timestamps_dimension(_t(spark, source_dir, "order_docs"), _t(spark, source_dir, "api_pages"))


def dds_orders_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_fact(_t(spark, source_dir, "order_docs"))


def dds_product_sales_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales_fact(_t(spark, source_dir, "bonus_outbox"), _t(spark, source_dir, "order_docs"))


def orders_delivery_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_backfill(orders_fact(_t(spark, source_dir, "order_docs")),
                             deliveries_dimension(_t(spark, source_dir, "api_pages")))


def delivery_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraint_check(_t(spark, source_dir, "order_docs"), _t(spark, source_dir, "api_pages"),
                            _t(spark, source_dir, "bonus_outbox"))


def settlement_report_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    return settlement_report(_t(spark, source_dir, "order_docs"), _t(spark, source_dir, "bonus_outbox"), day)


def courier_ledger_job(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    return courier_ledger(_t(spark, source_dir, "api_pages"), month)


def current_order_status_job(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return order_status_log(_t(spark, source_dir, "order_docs"), year)


# DuckDB statements of the same results, used by the tests.
DDS_USERS_DIMENSION_SQL = """
SELECT object_id AS user_id, v->>'name' AS user_name, v->>'login' AS user_login
FROM (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS v FROM order_docs
      WHERE collection = 'users' GROUP BY object_id)
"""

_KEPT_DELIVERIES_SQL = """
  WITH p AS (SELECT fetched_at, page_offset, from_json(body, '["JSON"]') AS arr FROM api_pages
             WHERE endpoint = 'deliveries'),
  o AS (SELECT fetched_at, page_offset, unnest(arr) AS j, generate_subscripts(arr, 1) AS pos FROM p)
  SELECT j->>'delivery_id' AS delivery_id, arg_max(j, (fetched_at, page_offset, pos)) AS j FROM o
  WHERE j->>'delivery_id' IS NOT NULL GROUP BY 1
"""

DDS_DELIVERIES_DIMENSION_SQL = f"""
SELECT delivery_id, j->>'order_id' AS order_id, j->>'courier_id' AS courier_id, j->>'address' AS address,
       TRY_CAST(j->>'delivery_ts' AS TIMESTAMP) AS delivery_ts, TRY_CAST(j->>'rate' AS SMALLINT) AS rate,
       TRY_CAST(j->>'sum' AS DECIMAL(14,2)) AS "sum", TRY_CAST(j->>'tip_sum' AS DECIMAL(14,2)) AS tip_sum
FROM ({_KEPT_DELIVERIES_SQL})
"""

COURIER_LEDGER_SQL = f"""
WITH d AS (SELECT j->>'courier_id' AS courier_id, TRY_CAST(j->>'order_ts' AS TIMESTAMP) AS order_ts,
                  TRY_CAST(j->>'rate' AS SMALLINT) AS rate, TRY_CAST(j->>'sum' AS DECIMAL(14,2)) AS s,
                  TRY_CAST(j->>'tip_sum' AS DECIMAL(14,2)) AS tip FROM ({_KEPT_DELIVERIES_SQL})),
g AS (SELECT courier_id, year(order_ts) AS y, month(order_ts) AS m, avg(rate) AS ra FROM d GROUP BY ALL),
x AS (SELECT d.*, g.y, g.m, g.ra,
        CASE WHEN s IS NULL THEN 0
             WHEN ra IS NULL OR ra < 4 THEN greatest(s * 0.05, 100)
             WHEN ra < 4.5 THEN greatest(s * 0.07, 150)
             WHEN ra < 4.9 THEN greatest(s * 0.08, 175)
             ELSE greatest(s * 0.10, 200) END AS pay
      FROM d JOIN g ON d.courier_id IS NOT DISTINCT FROM g.courier_id
        AND year(d.order_ts) IS NOT DISTINCT FROM g.y AND month(d.order_ts) IS NOT DISTINCT FROM g.m),
c AS (SELECT j->>'_id' AS courier_id, arg_max(j->>'name', (fetched_at, page_offset, pos)) AS courier_name
      FROM (SELECT fetched_at, page_offset, unnest(arr) AS j, generate_subscripts(arr, 1) AS pos
            FROM (SELECT fetched_at, page_offset, from_json(body, '["JSON"]') AS arr FROM api_pages
                  WHERE endpoint = 'couriers')) WHERE j->>'_id' IS NOT NULL GROUP BY 1)
SELECT x.courier_id, c.courier_name, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       count(*) AS orders_count, CAST(sum(s) AS DECIMAL(19,2)) AS orders_total_sum, any_value(ra) AS rate_avg,
       CAST(sum(s) * 0.25 AS DECIMAL(19,4)) AS order_processing_fee, CAST(sum(pay) AS DECIMAL(19,4)) AS courier_order_sum,
       CAST(sum(coalesce(tip, 0)) AS DECIMAL(19,2)) AS courier_tips_sum,
       CAST(sum(pay) + 0.95 * sum(coalesce(tip, 0)) AS DECIMAL(19,4)) AS courier_reward_sum
FROM x LEFT JOIN c ON x.courier_id = c.courier_id
GROUP BY x.courier_id, c.courier_name, y, m
"""

_RESTAURANT_VERSIONS_SQL = """
  WITH r AS (SELECT DISTINCT object_id, object_value, update_ts FROM order_docs WHERE collection = 'restaurants'),
  l AS (SELECT object_id, object_value->>'name' AS name, update_ts,
               lag(object_value->>'name') OVER (PARTITION BY object_id ORDER BY update_ts, object_value) AS prev,
               row_number() OVER (PARTITION BY object_id ORDER BY update_ts, object_value) AS rn FROM r),
  k AS (SELECT * FROM l WHERE rn = 1 OR prev IS DISTINCT FROM name)
  SELECT object_id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts, rn),
                  TIMESTAMP '2099-12-31 00:00:00') AS active_to FROM k
"""

SETTLEMENT_REPORT_SQL = f"""
WITH v AS ({_RESTAURANT_VERSIONS_SQL}),
cur AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS o FROM order_docs
        WHERE collection = 'orders' GROUP BY object_id),
o AS (SELECT object_id AS order_key, o->'user'->>'id' AS user_id, o->'restaurant'->>'id' AS restaurant_id,
             date_trunc('second', TRY_CAST(o->>'date' AS TIMESTAMP)) AS order_ts, o->>'final_status' AS status FROM cur),
f AS (SELECT * FROM o WHERE user_id IN (SELECT object_id FROM order_docs WHERE collection = 'users')
      AND EXISTS (SELECT 1 FROM v WHERE v.restaurant_id = o.restaurant_id AND v.active_from <= o.order_ts
                  AND o.order_ts < v.active_to) AND status = 'CLOSED'),
menu AS (SELECT DISTINCT unnest(from_json(object_value, '{{"menu": [{{"_id": "VARCHAR"}}]}}').menu)._id AS product_id
         FROM order_docs WHERE collection = 'restaurants'),
ev AS (SELECT id, event_value->>'order_id' AS order_key, from_json(event_value->'product_payments', '["JSON"]') AS arr
       FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
el AS (SELECT id, order_key, unnest(arr) AS p, generate_subscripts(arr, 1) AS pos FROM ev),
s AS (SELECT order_key, p->>'product_id' AS product_id, arg_max(p, (id, pos)) AS p FROM el
      WHERE order_key IS NOT NULL AND p->>'product_id' IS NOT NULL GROUP BY 1, 2),
sales AS (SELECT s.order_key, TRY_CAST(p->>'product_cost' AS DECIMAL(19,5)) AS total_sum,
                 TRY_CAST(p->>'bonus_payment' AS DECIMAL(19,5)) AS bp, TRY_CAST(p->>'bonus_grant' AS DECIMAL(19,5)) AS bg,
                 f.restaurant_id, f.order_ts
          FROM s JOIN f ON s.order_key = f.order_key WHERE s.product_id IN (SELECT product_id FROM menu)),
named AS (SELECT sales.*, v.restaurant_name FROM sales LEFT JOIN v ON v.restaurant_id = sales.restaurant_id
          AND v.active_from <= sales.order_ts AND sales.order_ts < v.active_to)
SELECT restaurant_id, arg_max(restaurant_name, (order_ts, order_key)) AS restaurant_name,
       CAST(order_ts AS DATE) AS settlement_date, count(DISTINCT order_key) AS orders_count,
       CAST(sum(total_sum) AS DECIMAL(19,5)) AS orders_total_sum, CAST(sum(bp) AS DECIMAL(19,5)) AS orders_bonus_payment_sum,
       CAST(sum(bg) AS DECIMAL(19,5)) AS orders_bonus_granted_sum,
       CAST(sum(total_sum) * 0.25 AS DECIMAL(19,5)) AS order_processing_fee,
       CAST(sum(total_sum) - sum(total_sum) * 0.25 - sum(bp) AS DECIMAL(19,5)) AS restaurant_reward_sum
FROM named GROUP BY restaurant_id, CAST(order_ts AS DATE)
"""

DDS_RESTAURANT_VERSIONS_SQL = f"""
SELECT restaurant_id, restaurant_name, active_from, active_to FROM ({_RESTAURANT_VERSIONS_SQL})
"""

CURRENT_ORDER_STATUS_SQL = """
WITH vers AS (SELECT DISTINCT object_id, object_value FROM order_docs WHERE collection = 'orders'),
latest AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS lv FROM order_docs
           WHERE collection = 'orders' GROUP BY object_id),
e AS (SELECT v.object_id, v.object_value = l.lv AS is_latest,
             unnest(from_json(v.object_value->'statuses', '[{"status": "VARCHAR", "dttm": "VARCHAR"}]')) AS s,
             generate_subscripts(from_json(v.object_value->'statuses', '["JSON"]'), 1) - 1 AS pos
      FROM vers v JOIN latest l USING (object_id)),
g AS (SELECT object_id, s.status AS status, s.dttm AS dttm,
             coalesce(max(CASE WHEN is_latest THEN pos END), -1) AS pos FROM e GROUP BY ALL)
SELECT object_id AS order_id, arg_max(status, (TRY_CAST(dttm AS TIMESTAMP), pos)) AS status,
       max(TRY_CAST(dttm AS TIMESTAMP)) AS status_ts
FROM g GROUP BY object_id
"""

_ORDERS_FACT_SQL = f"""
  WITH v AS ({_RESTAURANT_VERSIONS_SQL}),
  cur AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS o FROM order_docs
          WHERE collection = 'orders' GROUP BY object_id),
  o AS (SELECT object_id AS order_key, o->'user'->>'id' AS user_id, o->'restaurant'->>'id' AS restaurant_id,
               TRY_CAST(o->>'date' AS TIMESTAMP) AS ordered_at, o->>'final_status' AS order_status
        FROM cur)
  SELECT order_key, user_id, restaurant_id, date_trunc('second', ordered_at) AS order_ts, order_status FROM o WHERE user_id IN (SELECT object_id FROM order_docs WHERE collection = 'users')
    AND EXISTS (SELECT 1 FROM v WHERE v.restaurant_id = o.restaurant_id AND v.active_from <= o.ordered_at
                AND o.ordered_at < v.active_to)
"""

DDS_ORDERS_FACT_SQL = f"SELECT * FROM ({_ORDERS_FACT_SQL})"

DDS_PRODUCT_SALES_FACT_SQL = f"""
WITH f AS ({_ORDERS_FACT_SQL}),
menu AS (SELECT DISTINCT unnest(from_json(object_value, '{{"menu": [{{"_id": "VARCHAR"}}]}}').menu)._id AS product_id
         FROM order_docs WHERE collection = 'restaurants'),
ev AS (SELECT id, event_value->>'order_id' AS order_key, from_json(event_value->'product_payments', '["JSON"]') AS arr
       FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
el AS (SELECT id, order_key, unnest(arr) AS p, generate_subscripts(arr, 1) AS pos FROM ev),
s AS (SELECT order_key, p->>'product_id' AS product_id, arg_max(p, (id, pos)) AS p FROM el
      WHERE order_key IS NOT NULL AND p->>'product_id' IS NOT NULL GROUP BY 1, 2)
SELECT order_key, product_id, TRY_CAST(p->>'quantity' AS INTEGER) AS count, TRY_CAST(p->>'price' AS DECIMAL(19,5)) AS price,
       TRY_CAST(p->>'product_cost' AS DECIMAL(19,5)) AS total_sum, TRY_CAST(p->>'bonus_payment' AS DECIMAL(19,5)) AS bonus_payment,
       TRY_CAST(p->>'bonus_grant' AS DECIMAL(19,5)) AS bonus_grant
FROM s WHERE order_key IN (SELECT order_key FROM f) AND product_id IN (SELECT product_id FROM menu)
"""

DDS_PRODUCT_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT object_id, object_value, update_ts FROM order_docs WHERE collection = 'restaurants'),
m AS (SELECT object_id AS restaurant_id, update_ts,
             unnest(from_json(object_value->'menu', '[{"_id": "VARCHAR", "name": "VARCHAR", "price": "VARCHAR", "category": "VARCHAR"}]')) AS i,
             generate_subscripts(from_json(object_value->'menu', '["JSON"]'), 1) AS pos FROM r),
o AS (SELECT i._id AS product_id, restaurant_id, i.name AS product_name, TRY_CAST(i.price AS DECIMAL(14,2)) AS product_price,
             i.category AS category, update_ts AS active_from, pos FROM m),
l AS (SELECT *, row_number() OVER w AS rn, lag(product_name) OVER w AS p_name, lag(product_price) OVER w AS p_price,
             lag(category) OVER w AS p_cat, lag(restaurant_id) OVER w AS p_rest FROM o
      WINDOW w AS (PARTITION BY product_id ORDER BY active_from, restaurant_id, pos)),
k AS (SELECT * FROM l WHERE rn = 1 OR p_name IS DISTINCT FROM product_name OR p_price IS DISTINCT FROM product_price
      OR p_cat IS DISTINCT FROM category OR p_rest IS DISTINCT FROM restaurant_id)
SELECT product_id, restaurant_id, product_name, product_price, category, active_from,
       coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from, restaurant_id, pos),
                TIMESTAMP '2099-12-31 00:00:00') AS active_to FROM k
"""

DDS_COURIERS_DIMENSION_SQL = """
SELECT j->>'_id' AS courier_id, arg_max(j->>'name', (fetched_at, page_offset, pos)) AS courier_name
FROM (SELECT fetched_at, page_offset, unnest(arr) AS j, generate_subscripts(arr, 1) AS pos
      FROM (SELECT fetched_at, page_offset, from_json(body, '["JSON"]') AS arr FROM api_pages WHERE endpoint = 'couriers'))
WHERE j->>'_id' IS NOT NULL GROUP BY 1
"""

ORDERS_DELIVERY_BACKFILL_SQL = f"""
WITH f AS ({_ORDERS_FACT_SQL}),
d AS ({DDS_DELIVERIES_DIMENSION_SQL}),
b AS (SELECT order_id, arg_max(courier_id, delivery_id) AS courier_id, arg_max(delivery_ts, delivery_id) AS delivery_ts,
             arg_max("sum", delivery_id) AS "sum", arg_max(tip_sum, delivery_id) AS tip_sum, arg_max(rate, delivery_id) AS rate
      FROM d WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT f.order_key, f.user_id, f.restaurant_id, f.order_ts, f.order_status, b.courier_id, b.delivery_ts, b."sum",
       b.tip_sum, b.rate
FROM f LEFT JOIN b ON f.order_key = b.order_id
"""

ORDER_DOCS_INCREMENTAL_LOAD_SQL = """
SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS object_value, max(update_ts) AS update_ts
FROM order_docs WHERE collection = 'orders' GROUP BY object_id
"""

API_PAGES_STAGING_SQL = """
WITH o AS (SELECT fetched_at, unnest(from_json(body, '["JSON"]')) AS j FROM api_pages WHERE endpoint = 'deliveries'),
d AS (SELECT j, min(fetched_at) AS first_fetched_at FROM o GROUP BY j)
SELECT j->>'delivery_id' AS delivery_id, j->>'order_id' AS order_id, j->>'courier_id' AS courier_id,
       j->>'address' AS address, TRY_CAST(j->>'order_ts' AS TIMESTAMP) AS order_ts,
       TRY_CAST(j->>'delivery_ts' AS TIMESTAMP) AS delivery_ts, TRY_CAST(j->>'rate' AS SMALLINT) AS rate,
       TRY_CAST(j->>'sum' AS DECIMAL(14,2)) AS "sum", TRY_CAST(j->>'tip_sum' AS DECIMAL(14,2)) AS tip_sum, first_fetched_at
FROM d
"""

DDS_TIMESTAMPS_DIMENSION_SQL = f"""
WITH cur AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS o FROM order_docs
             WHERE collection = 'orders' GROUP BY object_id),
t AS (SELECT date_trunc('second', TRY_CAST(o->>'date' AS TIMESTAMP)) AS ts FROM cur
      WHERE o->>'final_status' IN ('CLOSED', 'CANCELLED')
      UNION SELECT date_trunc('second', delivery_ts) FROM ({DDS_DELIVERIES_DIMENSION_SQL}))
SELECT DISTINCT ts, year(ts) AS year, month(ts) AS month, day(ts) AS day, CAST(ts AS DATE) AS date,
       strftime(ts, '%H:%M:%S') AS time FROM t WHERE ts IS NOT NULL
"""

DELIVERY_CONSTRAINT_CHECK_SQL = f"""
WITH cur AS (SELECT object_id, arg_max(object_value, (update_ts, object_value)) AS o FROM order_docs
             WHERE collection = 'orders' GROUP BY object_id),
ids AS (SELECT DISTINCT collection, object_id FROM order_docs),
d AS ({DDS_DELIVERIES_DIMENSION_SQL}),
p AS (SELECT unnest(from_json(event_value->'product_payments', '["JSON"]')) AS e FROM bonus_outbox
      WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
counts AS (
  SELECT 'order_user_missing' AS rule, count(*) AS n FROM cur
   WHERE json_extract_string(o, '$.user.id') IS NULL
      OR json_extract_string(o, '$.user.id') NOT IN (SELECT object_id FROM ids WHERE collection = 'users')
  UNION ALL SELECT 'order_restaurant_missing', count(*) FROM cur
   WHERE json_extract_string(o, '$.restaurant.id') IS NULL
      OR json_extract_string(o, '$.restaurant.id') NOT IN (SELECT object_id FROM ids WHERE collection = 'restaurants')
  UNION ALL SELECT 'delivery_order_missing', count(*) FROM d
   WHERE order_id IS NULL OR order_id NOT IN (SELECT object_id FROM ids WHERE collection = 'orders')
  UNION ALL SELECT 'delivery_rate_range', count(*) FROM d WHERE rate IS NULL OR rate < 1 OR rate > 5
  UNION ALL SELECT 'delivery_sum_invalid', count(*) FROM d WHERE "sum" IS NULL OR "sum" < 0
  UNION ALL SELECT 'sale_amount_mismatch', count(*) FROM p
   WHERE TRY_CAST(json_extract_string(e, '$.product_cost') AS DECIMAL(19,5)) IS DISTINCT FROM
         TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(19,5))
         * TRY_CAST(json_extract_string(e, '$.quantity') AS INTEGER)
  UNION ALL SELECT 'outbox_unparsed', count(*) FROM bonus_outbox WHERE NOT json_valid(event_value))
SELECT rule, n AS violations FROM counts
"""
