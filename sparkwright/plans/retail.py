"""Retail profitability: sales, profit and quantity by product category, sub-category,
customer segment, region and city in one grouping-sets pass, with the ten best and ten
worst cities by profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.extracts import RETAIL_SALES, read_extract

DIMENSIONS = {"category": "category", "sub_category": "sub_category", "segment": "segment", "region": "region", "city": "city"}


def profitability(lines: DataFrame, k: int = 10) -> DataFrame:
    """Totals per member of each dimension in one grouping-sets aggregation.

    ``city_rank`` marks the ``k`` most and least profitable cities ('best 1'.., 'worst 1'..).
    """
    cols = list(DIMENSIONS.values())
    sets = lines.groupingSets([[c] for c in cols], *cols).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    dimension = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.lit(name)) for name, c in DIMENSIONS.items()])
    member = F.coalesce(*[F.when(F.col(f"_g_{c}") == 0, F.col(c).cast("string")) for c in cols])
    totals = sets.select(dimension.alias("dimension"), member.alias("member"), "sales", "profit", "quantity")
    cities = totals.where(F.col("dimension") == "city")
    best = cities.orderBy(F.col("profit").desc(), "member").limit(k).select(
        "member", F.lit("best").alias("_side"))
    worst = cities.orderBy(F.col("profit").asc(), "member").limit(k).select(
        "member", F.lit("worst").alias("_side"))
    flags = best.unionByName(worst).groupBy("member").agg(F.concat_ws(",", F.array_sort(F.collect_list("_side")))
                                                            .alias("city_rank"))
    flagged = totals.join(F.broadcast(flags.withColumn("dimension", F.lit("city"))), ["dimension", "member"], "left")
    return flagged.select("dimension", "member", "sales", "profit", "quantity",
                          F.try_divide(F.col("profit"), F.col("sales")).cast("double").alias("margin"), "city_rank")


def retail_profitability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profitability of the landed order lines; lines landed twice with equal content count once."""
    return profitability(read_extract(spark, source_dir, "retail/", RETAIL_SALES).distinct())
