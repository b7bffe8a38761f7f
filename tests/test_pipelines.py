from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sparkwright.operators.stored import publish, read_stored
from sparkwright.plans import delivery, pipelines, weather
from sparkwright.sources.tables import read_table
from tests.oracle import rows_of


def _counts(df):
    return {r.step: r.rows for r in df.collect()}


def _tables(spark, job, source):
    return pipelines.Warehouse(spark, job, source)


def _copy(spark, source, target, name, keep=None):
    rows = read_table(spark, source, name)
    (rows if keep is None else rows.where(keep)).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_publication_keeps_the_last_complete_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_stored(spark, path) is None
    publish(spark.range(3), path)
    publish(read_stored(spark, path).unionByName(spark.range(3, 5)), path)
    assert read_stored(spark, path).count() == 5
    with pytest.raises(Exception):
        publish(read_stored(spark, path).select(F.raise_error(F.lit("made up for the test")).alias("id")), path)
    assert read_stored(spark, path).count() == 5


def test_call_days_loaded_one_by_one_equal_one_load(spark, sf0001, tmp_path):
    days = [r[0] for r in read_table(spark, sf0001, "raw_calls").select(F.to_date("load_timestamp")).distinct().orderBy(F.col("to_date(load_timestamp)")).collect()]
    early, late = days[len(days) // 2], days[-1]
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    for target in (one, two):
        _copy(spark, sf0001, target, "raw_calls", F.to_date("load_timestamp").isin(early, late))
    pipelines.call_center_daily_refresh_job(spark, one)
    pipelines.call_center_daily_refresh_job(spark, two, day=early)
    ids = rows_of(_tables(spark, "call_center_daily_refresh", two).table("call_dictionaries"))
    counts = _counts(pipelines.call_center_daily_refresh_job(spark, two, day=late))
    whole, parts = (_tables(spark, "call_center_daily_refresh", source) for source in (one, two))
    assert set(ids) <= set(rows_of(parts.table("call_dictionaries")))
    for name in ("calls_parse", "calls_monthly_counts", "calls_period_comparison", "missed_calls_and_callbacks"):
        assert rows_of(whole.table(name)) == rows_of(parts.table(name))
    keyless = lambda store: store.table("call_fact").drop("operator_id", "caller_name_id", "ad_channel_id")
    assert rows_of(keyless(whole)) == rows_of(keyless(parts))
    assert counts["calls_period_comparison"] == 5
    assert _counts(pipelines.call_center_daily_refresh_job(spark, two, day=late)) == counts


def test_delivery_refresh_counts_equal_the_steps(spark, sf001):
    got = _counts(pipelines.delivery_warehouse_refresh_job(spark, sf001))
    assert len(got) == 15
    assert got["settlement_report"] == delivery.settlement_report_job(spark, sf001).count()
    assert got["dds_product_sales_fact"] == delivery.dds_product_sales_fact_job(spark, sf001).count()
    assert got["delivery_constraint_check"] == 7
    assert _counts(pipelines.delivery_warehouse_refresh_job(spark, sf001)) == got


def test_delivery_reads_after_its_cursors_and_keeps_other_periods(spark, sf0001, tmp_path):
    source = str(tmp_path)
    for name in ("bonus_outbox", "api_pages"):
        _copy(spark, sf0001, source, name)
    _copy(spark, sf0001, source, "order_docs", F.col("update_ts") < datetime(2023, 4, 1))
    pipelines.delivery_warehouse_refresh_job(spark, source)
    store = _tables(spark, "delivery_warehouse_refresh", source)
    report = rows_of(store.table("settlement_report"))
    _copy(spark, sf0001, source, "order_docs")
    day = max(r[2] for r in report)
    counts = _counts(pipelines.delivery_warehouse_refresh_job(spark, source, day=day, month="2023-03"))
    again = rows_of(store.table("settlement_report"))
    assert [r for r in again if r[2] != day] == [r for r in report if r[2] != day] and counts["settlement_report"] < len(again)
    whole, _ = delivery.incremental_documents(read_table(spark, source, "order_docs"), "orders")
    assert rows_of(store.table("order_docs_incremental_load__orders")) == rows_of(whole)


def test_sales_days_replace_only_themselves(spark, sf0001, tmp_path):
    source = str(tmp_path)
    _copy(spark, sf0001, source, "order_log")
    pipelines.sales_star_refresh_job(spark, source)
    store = _tables(spark, "sales_star_refresh", source)
    names = ("sales_fact", "sales_history", "customer_retention", "sales_city_dimension")
    before = {name: rows_of(store.table(name)) for name in names}
    day = read_table(spark, source, "order_log").agg(F.max(F.to_date("date_time"))).first()[0]
    pipelines.sales_star_refresh_job(spark, source, day=day)
    assert {name: rows_of(store.table(name)) for name in names} == before
    _copy(spark, sf0001, source, "order_log", F.to_date("date_time") != day)
    pipelines.sales_star_refresh_job(spark, source, day=day)
    assert store.table("sales_fact").count() == sum(r[1] != int(day.strftime("%Y%m%d")) for r in before["sales_fact"])


def test_weather_measures_in_increments_equal_one_load(spark, sf0001, tmp_path):
    payloads, cities = (read_table(spark, sf0001, name) for name in ("weather_payloads", "geo_cities"))
    middle = datetime(2023, 8, 1)
    load = lambda rows, folder: weather.split_measures(weather.observations(rows, cities), weather.point_rows(rows, cities), str(tmp_path / folder))
    whole = rows_of(load(payloads, "one"))
    load(payloads.where(F.col("fetched_at") < middle), "two")
    assert rows_of(load(payloads.where(F.col("fetched_at") >= middle), "two")) == whole and len({r[0] for r in whole}) == 14
    assert rows_of(load(payloads, "one")) == whole
    assert read_stored(spark, str(tmp_path / "one" / "staged_forecasts")).count() == 0


def test_reconciliation_by_hand(spark):
    # Made-up orders: a matches, b differs in amount, c is unknown to the order system.
    order = '{"date": "2023-01-05 10:00:00", "final_status": "CLOSED", "cost": "10", "payment": "%s"}'
    docs = spark.createDataFrame([("orders", k, order % p, datetime(2023, 1, 6)) for k, p in (("a", 9), ("b", 8))],
                                 "collection string, object_id string, object_value string, update_ts timestamp_ntz")
    event = '{"order_id": "%s", "order_date": "2023-01-06 00:00:00", "product_payments": [{"product_cost": "4"}, {"product_cost": "6"}]}'
    outbox = spark.createDataFrame([(i, datetime(2023, 1, 6), "bonus_transaction", event % k) for i, k in enumerate("abc")],
                                   "id bigint, event_ts timestamp_ntz, event_type string, event_value string")
    body = '[{"delivery_id": "1", "order_id": "a", "sum": "9"}, {"delivery_id": "2", "order_id": "b", "sum": "9"}]'
    pages = spark.createDataFrame([("deliveries", 0, datetime(2023, 1, 6), body)], "endpoint string, page_offset int, fetched_at timestamp_ntz, body string")
    got = {r.day: r for r in delivery.source_reconciliation(docs, outbox, pages).collect()}
    first, second = got[date(2023, 1, 5)], got[date(2023, 1, 6)]
    assert tuple(first)[1:] == (2, 2, 2, 0, 20, 20, 17, 18, False)
    assert tuple(second)[1:] == (0, 1, 0, 1, 0, 10, 0, 0, False)
