from pyspark.sql import functions as F

from sparkwright.plans import geo
from sparkwright.sources.lake import read_event_lake


def test_relay_one_day_keeps_other_days(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/geo_events.parquet")
    target = str(tmp_path / "lake")
    counts = geo.repartition_lake(events, target).collect()
    assert sum(r.rows for r in counts) == events.count()
    day = sorted({r.date for r in counts})[3]
    one = geo.repartition_lake(events, target, days=[day]).collect()
    assert {r.date for r in one} == {day}
    lake = read_event_lake(spark, target)
    assert lake.count() == events.count()
    assert lake.exceptAll(events).count() == 0 and events.exceptAll(lake).count() == 0
    pruned = read_event_lake(spark, target, dates=[day], event_types=["message"])
    assert pruned.count() == events.where((F.col("date") == F.lit(day)) & (F.col("event_type") == "message")).count()


def test_marts_from_lake_equal_marts_from_table(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/geo_events.parquet")
    cities = spark.read.parquet(f"{sf001}/geo_cities.parquet")
    target = str(tmp_path / "lake")
    geo.repartition_lake(events, target).collect()
    a = geo.user_geo_mart(read_event_lake(spark, target), cities)
    b = geo.user_geo_mart(events, cities)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_a_replaced_day_holds_only_its_new_rows(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/geo_events.parquet")
    target = str(tmp_path / "lake")
    geo.repartition_lake(events, target)
    day, other = [r[0] for r in events.groupBy("date").agg(F.count_distinct("event_type").alias("n")).where("n > 1").orderBy("date").limit(2).collect()]
    kept = events.where((F.col("date") == day) & (F.col("event_type") == "message"))
    geo.repartition_lake(kept, target, days=[day, other])
    lake = read_event_lake(spark, target)
    assert lake.where(F.col("date") == day).exceptAll(kept).count() == 0 and lake.where(F.col("date") == other).count() == 0
    assert lake.where(~F.col("date").isin(day, other)).count() == events.where(~F.col("date").isin(day, other)).count()
