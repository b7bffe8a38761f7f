from pyspark.sql import functions as F

from sparkwright.plans import calls
from tests.oracle import assert_matches


def test_calls_parse(spark, sf001):
    assert assert_matches(calls.calls_parse_job(spark, sf001), sf001, calls.CALLS_PARSE_SQL)


def test_calls_parse_on_odd_rows(spark, odd_dir):
    assert_matches(calls.calls_parse_job(spark, odd_dir), odd_dir, calls.CALLS_PARSE_SQL)


def test_call_dictionaries(spark, sf001):
    assert assert_matches(calls.call_dictionaries_job(spark, sf001), sf001, calls.CALL_DICTIONARIES_SQL)


def test_missed_calls(spark, sf001):
    assert assert_matches(calls.missed_calls_and_callbacks_job(spark, sf001), sf001,
                          calls.MISSED_CALLS_AND_CALLBACKS_SQL)


def test_dictionary_extension_keeps_existing_ids(spark, sf001):
    parsed = calls.calls_parse_job(spark, sf001)
    first = calls.call_dictionaries(parsed.where(F.col("raw_id") % 2 == 0))
    grown = calls.call_dictionaries(parsed, existing=first)
    old = first.select("dictionary", "name", F.col("id").alias("old_id"))
    kept = old.join(grown, ["dictionary", "name"]).where(F.col("old_id") != F.col("id"))
    assert kept.count() == 0
    assert grown.select("dictionary", "id").distinct().count() == grown.count()
    assert grown.count() == calls.call_dictionaries(parsed).count()


def test_every_fact_day_and_time_has_a_dimension_row(spark, sf001):
    fact = calls.call_fact_job(spark, sf001)
    dates = calls.date_dimension_job(spark, sf001)
    times = calls.time_dimension(spark)
    assert times.count() == 86400
    assert fact.where(F.col("date_id").isNotNull()).join(dates, "date_id", "left_anti").count() == 0
    assert fact.where(F.col("time_id").isNotNull()).join(times, "time_id", "left_anti").count() == 0


def test_period_comparison_counts(spark):
    # made-up fact rows for the test: two calls this hour, one the same hour a day earlier
    rows = [(1, 20230105, 101500), (2, 20230105, 105959), (3, 20230104, 100000), (4, 20230104, 110000)]
    fact = spark.createDataFrame(rows, "raw_id long, date_id int, time_id int")
    got = {(r.grain, r["shift"]): r for r in calls.period_comparison(fact, "2023-01-05 10:30:00").collect()}
    assert len(got) == 5
    hour = got["hour", "1 day"]
    assert (hour.current_count, hour.previous_count, hour.change_pct) == (2, 1, 100.0)
    assert str(got["week", "7 days"].period_start) == "2023-01-01 00:00:00" and got["month", "1 month"].current_count == 4
    empty = calls.period_comparison(fact.limit(0)).collect()
    assert len(empty) == 5 and all(r.current_count == r.previous_count == 0 for r in empty)


def test_mark_processed(spark):
    # made-up raw batches for the test, one of them truncated JSON
    raw = spark.createDataFrame([
        (1, '[{"datetime": "2023-01-05 10:00:00"}]', "new", None),
        (2, '[{"datetime": "2023-01-04 10:00:00"}]', "new", None),
        (3, '[{"datetime": "2023-01-05 10:0', "new", None)],
        "id long, raw_data string, processing_status string, error_message string").withColumn(
        "load_timestamp", F.lit("2023-01-05 12:00:00").cast("timestamp_ntz"))
    got = {r.id: (r.processing_status, r.error_message is not None) for r in
           calls.mark_processed(raw, "2023-01-05").collect()}
    assert got == {1: ("processed", False), 2: ("new", False), 3: ("error", True)}


def test_call_fact_sql(spark, sf001):
    assert assert_matches(calls.call_fact_job(spark, sf001), sf001, calls.CALL_FACT_SQL)


def test_date_dimension_sql(spark, sf001):
    assert assert_matches(calls.date_dimension_job(spark, sf001), sf001, calls.DATE_DIMENSION_SQL)


def test_period_marts_sql(spark, sf001):
    assert assert_matches(calls.calls_monthly_counts_job(spark, sf001), sf001, calls.CALLS_MONTHLY_COUNTS_SQL)
    assert assert_matches(calls.calls_year_over_year_job(spark, sf001), sf001, calls.CALLS_YEAR_OVER_YEAR_SQL)
    assert assert_matches(calls.daily_bookings_comparison_job(spark, sf001), sf001,
                          calls.DAILY_BOOKINGS_COMPARISON_SQL)
    assert assert_matches(calls.calls_period_comparison_job(spark, sf001), sf001, calls.CALLS_PERIOD_COMPARISON_SQL)


def test_mark_processed_sql(spark, sf001):
    assert assert_matches(calls.calls_mark_processed_job(spark, sf001), sf001, calls.CALLS_MARK_PROCESSED_SQL)
