from pyspark.sql import functions as F

from sparkwright.plans.regression import compare_regressors


def test_models_beat_the_median_on_planted_signal(spark):
    # made-up listings for the test: price grows with power and falls with age, plus noise
    df = spark.range(0, 3000).select(
        (F.col("id") % 200 + 50).alias("power"), (F.col("id") % 17).alias("age"),
        F.when(F.col("id") % 3 == 0, "petrol").when(F.col("id") % 3 == 1, "diesel").otherwise(None).alias("fuel"),
        F.when(F.col("id") % 10 < 6, "train").when(F.col("id") % 10 < 8, "valid").otherwise("test").alias("split"),
        (F.rand(3) * 100).alias("noise"))
    df = df.withColumn("price", F.col("power") * 40 - F.col("age") * 150
                       + F.when(F.col("fuel") == "diesel", 500).otherwise(0) + F.col("noise"))
    out = {(r.model, r.split): r.rmse for r in
           compare_regressors(df, "price", ["power", "age"], ["fuel"]).collect()}
    for split in ("valid", "test"):
        assert out[("linear", split)] < 0.2 * out[("median", split)]
        assert out[("boosted_trees", split)] < 0.5 * out[("median", split)]
