"""Price regressors compared on held-out splits: a constant median, a linear model and
boosted trees, each with its RMSE per split and its fit and predict times.

Features are assembled from numeric columns (median-filled from the training rows)
and one-hot categories seen in training; every model is an MLlib estimator, so fitting
and scoring run as Spark jobs over partitioned data.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.quantiles import exact_quantile_values
from sparkwright.sources.tables import read_table

DEFAULT_MODELS = {
    "median": None,
    "linear": lambda: LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    "boosted_trees": lambda: GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=7),
}


def _prepare(numeric: list[str], categorical: list[str]) -> Pipeline:
    filled = [f"{c}_filled" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=filled, strategy="median")]
    indexed = [f"{c}_idx" for c in categorical]
    onehot = [f"{c}_vec" for c in categorical]
    if categorical:
        stages += [StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
                   OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=filled + onehot, outputCol="features"))
    return Pipeline(stages=stages)


def rmse(scored: DataFrame, by: str = "split") -> DataFrame:
    return scored.groupBy(by).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"))


def compare_regressors(df: DataFrame, label: str, numeric: list[str], categorical: list[str],
                       split_col: str = "split", train_split: str = "train", models: dict | None = None) -> DataFrame:
    """One row per (model, split): RMSE, and the model's fit and predict seconds."""
    models = models or DEFAULT_MODELS
    data = df.withColumn("label", F.col(label).cast("double")).where(F.col("label").isNotNull())
    for c in numeric:
        data = data.withColumn(c, F.col(c).cast("double"))
    train = data.where(F.col(split_col) == train_split)
    prep = _prepare(numeric, categorical).fit(train)
    ready = prep.transform(data).select(split_col, "label", "features").persist()
    spark = df.sparkSession
    results = []
    try:
        train_ready = ready.where(F.col(split_col) == train_split)
        for name, make in models.items():
            start = time.perf_counter()
            if make is None:
                med = exact_quantile_values(train_ready, "label", [0.5], "_m").first()[0][0]
                fit_s = time.perf_counter() - start
                start = time.perf_counter()
                scored = ready.withColumn("prediction", F.lit(med).cast("double"))
            else:
                model = make().fit(train_ready)
                fit_s = time.perf_counter() - start
                start = time.perf_counter()
                scored = model.transform(ready)
            errors = rmse(scored, split_col).collect()
            predict_s = time.perf_counter() - start
            results += [(name, r[split_col], float(r.rmse), fit_s, predict_s) for r in errors]
    finally:
        ready.unpersist()
    return spark.createDataFrame(results, "model string, split string, rmse double, fit_seconds double, "
                                          "predict_seconds double")


CAR_NUMERIC = ["registration_year", "power", "kilometer"]
CAR_CATEGORIES = ["vehicle_type", "gearbox", "fuel_type", "brand", "not_repaired"]
REGISTRATION_YEARS = (1920, 2019)


def car_sales(listings: DataFrame) -> DataFrame:
    """Listings fit for price models, with a 60/20/20 ``split``.

    Listings without a price or with an impossible registration year leave, a power of 0 is
    missing, and listings that repeat another under a new id stay once. The split hashes the
    content, so it is the same in every run.
    """
    columns = [c for c in listings.columns if c != "listing_id"]
    usable = listings.where((F.col("price") > 0) & F.col("registration_year").between(*REGISTRATION_YEARS)).select(columns).distinct()
    part = F.pmod(F.xxhash64(*columns), F.lit(10))
    return (usable.withColumn("split", F.when(part < 6, "train").when(part < 8, "valid").otherwise("test"))
            .withColumn("power", F.nullif("power", F.lit(0))))


def car_price_regressors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of the price models per split over the used-car listings, with fit and predict times."""
    return compare_regressors(car_sales(read_table(spark, source_dir, "car_listings")), "price", CAR_NUMERIC, CAR_CATEGORIES)
