from pyspark.sql import functions as F

from sparkwright.operators.ranking import global_row_number, ntile_scores
from sparkwright.plans import rfm
from tests.oracle import assert_matches


def test_rfm_matches_sql(spark, sf001):
    got = assert_matches(rfm.rfm_segments_job(spark, sf001), sf001, rfm.RFM_SEGMENTS_SQL)
    assert len(got) > 0


def test_ntile_matches_builtin_on_skewed_metric(spark):
    # one metric value holds most rows, as a heavy key would
    df = spark.range(0, 1003).select(
        F.col("id").alias("k"), F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id")).alias("m")
    ).repartition(5)
    mine = {r.k: r.s for r in ntile_scores(df, "k", {"s": "m"}, 5).collect()}
    from pyspark.sql import Window
    ref = df.withColumn("s", F.ntile(5).over(Window.orderBy("m", "k")))
    assert mine == {r.k: r.s for r in ref.collect()}


def test_global_row_number_is_dense(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(7)
    ranked = global_row_number(df, ["v"], "rn").collect()
    assert sorted(r.rn for r in ranked) == list(range(1, 501))
    assert all(r.rn == r.v + 1 for r in ranked)
