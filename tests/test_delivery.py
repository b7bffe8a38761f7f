import json
from datetime import datetime

from pyspark.sql import functions as F

from sparkwright.operators.loads import upsert
from sparkwright.plans import delivery
from tests.oracle import assert_matches


def test_users_dimension(spark, sf001):
    assert assert_matches(delivery.dds_users_dimension_job(spark, sf001), sf001, delivery.DDS_USERS_DIMENSION_SQL)


def test_deliveries_dimension(spark, sf001):
    assert assert_matches(delivery.dds_deliveries_dimension_job(spark, sf001), sf001,
                          delivery.DDS_DELIVERIES_DIMENSION_SQL)


def test_deliveries_dimension_on_odd_rows(spark, odd_dir):
    assert_matches(delivery.dds_deliveries_dimension_job(spark, odd_dir), odd_dir,
                   delivery.DDS_DELIVERIES_DIMENSION_SQL)


def test_courier_ledger(spark, sf001):
    assert assert_matches(delivery.courier_ledger_job(spark, sf001), sf001, delivery.COURIER_LEDGER_SQL)


def test_courier_pay_tiers(spark):
    # Made-up deliveries (courier, rate, sum) and the pay of each courier's month.
    rows = [("a", 3, 1000), ("b", 4, 1000), ("c", 4, 3000), ("c", 5, 100), ("d", 5, 1000), ("e", None, 1000), ("f", 5, None)]
    body = json.dumps([{"delivery_id": str(i), "order_id": str(i), "courier_id": c, "order_ts": "2023-01-05 10:00:00", "rate": r, "sum": s}
                       for i, (c, r, s) in enumerate(rows)])
    pages = spark.createDataFrame([("deliveries", 0, datetime(2023, 1, 6), body)], "endpoint string, page_offset int, fetched_at timestamp_ntz, body string")
    got = {r.courier_id: float(r.courier_order_sum) for r in delivery.courier_ledger(pages).collect()}
    assert got == {"a": 100, "b": 150, "c": 240 + 175, "d": 200, "e": 100, "f": 0}


def test_incremental_loads_equal_one_load(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/order_docs.parquet")
    full, _ = delivery.incremental_documents(docs, "orders")
    first, cursor = delivery.incremental_documents(docs.where(F.col("update_ts") < "2023-03-01"), "orders")
    c = cursor.collect()[0]
    second, _ = delivery.incremental_documents(docs, "orders", (c.update_ts, c.object_id))
    combined = upsert(first, second, ["object_id"])
    assert combined.exceptAll(full).count() == 0 and full.exceptAll(combined).count() == 0
    replay = upsert(combined, second, ["object_id"])
    assert replay.exceptAll(full).count() == 0 and replay.count() == full.count()


def test_outbox_cursor(spark, sf001):
    outbox = spark.read.parquet(f"{sf001}/bonus_outbox.parquet")
    batch, cursor = delivery.outbox_batch(outbox, last_id=10, limit=5)
    assert [r.id for r in batch.orderBy("id").collect()] == [11, 12, 13, 14, 15]
    assert cursor.collect()[0].last_id == 15
    empty, same = delivery.outbox_batch(outbox, last_id=10 ** 12)
    assert empty.count() == 0 and same.collect()[0].last_id == 10 ** 12


def test_constraint_check_lists_every_rule(spark, odd_dir):
    rules = delivery.delivery_constraint_check_job(spark, odd_dir).collect()
    assert sorted(r.rule for r in rules) == sorted(delivery.CONSTRAINT_RULES)


def test_settlement_report(spark, sf001):
    assert assert_matches(delivery.settlement_report_job(spark, sf001), sf001, delivery.SETTLEMENT_REPORT_SQL)


def test_settlement_report_on_odd_rows(spark, odd_dir):
    assert_matches(delivery.settlement_report_job(spark, odd_dir), odd_dir, delivery.SETTLEMENT_REPORT_SQL)


def test_orders_fact(spark, sf001):
    assert assert_matches(delivery.dds_orders_fact_job(spark, sf001), sf001, delivery.DDS_ORDERS_FACT_SQL)


def test_product_sales_fact(spark, sf001):
    assert assert_matches(delivery.dds_product_sales_fact_job(spark, sf001), sf001, delivery.DDS_PRODUCT_SALES_FACT_SQL)


def test_product_versions(spark, sf001):
    assert assert_matches(delivery.dds_product_versions_job(spark, sf001), sf001, delivery.DDS_PRODUCT_VERSIONS_SQL)


def test_couriers_dimension(spark, sf001):
    assert assert_matches(delivery.dds_couriers_dimension_job(spark, sf001), sf001,
                          delivery.DDS_COURIERS_DIMENSION_SQL)


def test_orders_delivery_backfill(spark, sf001):
    assert assert_matches(delivery.orders_delivery_backfill_job(spark, sf001), sf001,
                          delivery.ORDERS_DELIVERY_BACKFILL_SQL)


def test_timestamps_dimension(spark, sf001):
    assert assert_matches(delivery.dds_timestamps_dimension_job(spark, sf001), sf001,
                          delivery.DDS_TIMESTAMPS_DIMENSION_SQL)


def test_constraint_check_sql(spark, sf001, odd_dir):
    assert assert_matches(delivery.delivery_constraint_check_job(spark, sf001), sf001,
                          delivery.DELIVERY_CONSTRAINT_CHECK_SQL)
    assert_matches(delivery.delivery_constraint_check_job(spark, odd_dir), odd_dir,
                   delivery.DELIVERY_CONSTRAINT_CHECK_SQL)
