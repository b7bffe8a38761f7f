from pyspark.sql import functions as F

from sparkwright.operators.dedup import latest_per_key
from sparkwright.operators.loads import load_satellite, hash_diff, upsert
from sparkwright.operators.ranking import running_sum
from sparkwright.operators.sampling import sample_rows
from sparkwright.operators.text import categorize_text


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_rows(df, 0.1, 7, ["k"]).collect()}
    b = {r.k for r in sample_rows(df.repartition(13), 0.1, 7, ["k"]).collect()}
    assert a == b
    assert abs(len(a) - 2000) < 4 * (20000 * 0.1 * 0.9) ** 0.5 + 1


def test_categorize_text(spark):
    # made-up loan purposes, lexicon and rules for the test
    texts = spark.createDataFrame([(1, "buying a car"), (2, "Cars and a wedding"), (3, "nothing here"),
                                   (4, None)], "id int, purpose string")
    lexicon = spark.createDataFrame([("cars", "car"), ("buying", "buy")], "form string, lemma string")
    rules = spark.createDataFrame([(1, "wedding", 10, "wedding"), (2, "car", 20, "car")],
                                  "priority int, keyword string, category_id int, category string")
    got = {r.id: r.category for r in categorize_text(texts, "id", "purpose", lexicon, rules).collect()}
    assert got == {1: "car", 2: "wedding", 3: None, 4: None}


def test_latest_per_key_on_heavy_key(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").alias("ts"),
                                     (F.col("id") * 2).alias("v"))
    got = {r.k: r.v for r in latest_per_key(df.repartition(7), ["k"], ["ts"]).collect()}
    assert got == {1: 4998 * 2, 0: 4999 * 2}


def test_running_sum_matches_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("o"), (F.col("id") % 5).cast("double").alias("x"))
    mine = {r.o: r.run for r in running_sum(df.repartition(5), ["o"], "x", "run").collect()}
    ref = {r.o: r.run for r in df.withColumn("run", F.sum("x").over(Window.orderBy("o"))).collect()}
    assert mine == ref


def test_satellite_keeps_changes_only(spark):
    rows = [(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, "a"), (2, 1, "x")]
    batch = spark.createDataFrame(rows, "k int, n int, v string").withColumn("hashdiff", hash_diff("v"))
    first = load_satellite(None, batch, ["k"], ["n"])
    assert sorted((r.k, r.n) for r in first.collect()) == [(1, 1), (1, 3), (1, 4), (2, 1)]
    again = load_satellite(first, batch.where("n = 4"), ["k"], ["n"])
    assert again.count() == first.count()


def test_upsert_last_write_wins(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, ts int")
    new = spark.createDataFrame([(2, "c", 2), (2, "d", 3), (3, "e", 1)], "k int, v string, ts int")
    got = sorted(tuple(r) for r in upsert(old, new, ["k"], ["ts"]).collect())
    assert got == [(1, "a", 1), (2, "d", 3), (3, "e", 1)]
