"""Market studies: game sales by region, property prices by factor and distance, loan defaults by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small
from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.operators.text import categorize_text
from sparkwright.sources.extracts import (BORROWERS, GAME_SALES, PROPERTY_LISTINGS, PURPOSE_LEMMAS, read_extract)

SALES_REGIONS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales", "other": "other_sales"}
ACTUAL_SINCE = 2012
TOP = 5
BUSIEST_LOCALITIES = 10
CENTRE_KM = 3

# (priority, keyword lemma, category id, category) of loan purposes.
PURPOSE_RULES = [
    (1, "commercial", 1, "commercial property"),
    (2, "repair", 2, "home repair"),
    (3, "construction", 3, "home construction"),
    (4, "wedding", 4, "wedding"),
    (5, "housing", 5, "home purchase"),
    (6, "car", 6, "car purchase"),
    (7, "education", 7, "education"),
    (8, "residential", 5, "home purchase"),
    (9, "estate", 8, "property purchase"),
]

# Upper bounds of the income bands.
INCOME_BANDS = [95_000, 130_000, 165_000, 225_000]


def regional_market_share(sales: DataFrame, by: list[str], since: int = ACTUAL_SINCE, top: int = TOP) -> DataFrame:
    """Top values of each dimension in ``by`` per region beside the global top, by copies sold since a year.

    One row per dimension, region and value that is among the region's or the world's ``top``:
    both ranks (NULL outside the top), sales, and share of the world total of the global top.
    Games without a value or year do not count.
    """
    recent = sales.where(F.col("year_of_release") >= since)
    world = sum((F.col(c) for c in SALES_REGIONS.values()), F.lit(0))
    regions = F.create_map(*[c for name, column in {**SALES_REGIONS, "world": world}.items()
                             for c in (F.lit(name), (F.col(column) if isinstance(column, str) else column).cast("decimal(20,2)"))])
    dims = F.create_map(*[c for name in by for c in (F.lit(name), F.col(name))])
    sums = (recent.select(F.explode(dims).alias("dimension", "value"), regions.alias("sold")).where("value is not null")
            .select("dimension", "value", F.explode("sold").alias("region", "copies"))
            .groupBy("dimension", "value", "region").agg(F.sum("copies").alias("sales")))
    order = Window.partitionBy("dimension", "region").orderBy(F.desc("sales"), "value")
    ranked = sums.withColumn("place", F.row_number().over(order)).withColumn("place", F.when(F.col("place") <= top, F.col("place")))
    best = ranked.where((F.col("region") == "world") & F.col("place").isNotNull()).select("dimension", "value", F.col("place").alias("global_rank"), F.col("sales").alias("world_sales"))
    total = best.groupBy("dimension").agg(F.sum("world_sales").alias("top_sales"))
    return (ranked.where("region <> 'world'").join(broadcast_if_small(best), ["dimension", "value"], "left").join(broadcast_if_small(total), "dimension")
            .where("place is not null or global_rank is not null")
            .select("dimension", "region", "value", F.col("place").alias("region_rank"), "global_rank", "sales",
                    F.round(F.col("sales").cast("double") / F.col("top_sales").cast("double"), 4).alias("share")))


def _season(day: Column) -> Column:
    return F.element_at(F.lit(["winter", "spring", "summer", "autumn"]), (F.floor(F.month(day) % 12 / 3) + 1).cast("int"))


def _price_stats(levels: DataFrame, value: str) -> DataFrame:
    """Count, mean and exact median of ``value`` per factor and level."""
    stats = levels.groupBy("factor", "level").agg(F.count(value).alias("listings"), F.avg(value).alias("mean_price"))
    medians = exact_quantiles(levels, ["factor", "level"], value, [0.5], "median")
    return stats.join(medians, ["factor", "level"]).select("factor", "level", "listings", F.round("mean_price", 2).alias("mean_price"),
                                                           F.round(F.col("median")[0], 2).alias("median_price"))


def _factor_levels(listings: DataFrame) -> DataFrame:
    """One row per listing and factor: floor class, weekday, month, season and year of the first day."""
    day = F.to_date("first_day_exposition")
    floor = F.when(F.col("floor") == 1, "first").when(F.col("floor") == F.col("floors_total"), "last").otherwise("other")
    factors = {"floor": floor, "weekday": F.weekday(day) + 1, "month": F.month(day), "season": _season(day), "year": F.year(day)}
    levels = F.create_map(*[c for name, level in factors.items() for c in (F.lit(name), level.cast("string"))])
    return listings.select("last_price", F.explode(levels).alias("factor", "level")).where("level is not null and last_price is not null")


def _busiest(listings: DataFrame, count: int) -> DataFrame:
    sizes = listings.where("locality_name is not null").groupBy("locality_name").agg(F.count("*").alias("listings"))
    return sizes.orderBy(F.desc("listings"), "locality_name").limit(count).select("locality_name")


def listing_price_factors(listings: DataFrame, localities: int = BUSIEST_LOCALITIES) -> DataFrame:
    """Listings, mean and median price per level of five factors; for the busiest localities, price per square metre.

    Weekdays run from 1 (Monday) to 7. Locality rows have factor ``price_per_m2``.
    """
    square = (listings.join(F.broadcast(_busiest(listings, localities)), "locality_name").where("total_area > 0 and last_price is not null")
              .select((F.col("last_price") / F.col("total_area")).alias("last_price"), F.lit("price_per_m2").alias("factor"), F.col("locality_name").alias("level")))
    return _price_stats(_factor_levels(listings).withColumn("last_price", F.col("last_price").cast("double")).unionByName(square), "last_price")


def price_by_distance(listings: DataFrame, locality: str | None = None, centre_km: int = CENTRE_KM) -> DataFrame:
    """Prices per kilometre ring around a locality's centre, then the price factors within the centre.

    Metres are rounded to whole kilometres, halves to the even one. ``locality`` defaults to the one
    with the most listings. Ring rows have factor ``ring_km``; the others cover rings up to ``centre_km``.
    """
    chosen = (listings.where(F.col("locality_name") == locality) if locality is not None
              else listings.join(F.broadcast(_busiest(listings, 1)), "locality_name"))
    ringed = chosen.where("city_centers_nearest is not null and last_price is not null").withColumn("ring", F.bround(F.col("city_centers_nearest") / 1000).cast("int"))
    rings = ringed.select("last_price", F.lit("ring_km").alias("factor"), F.col("ring").cast("string").alias("level"))
    return _price_stats(rings.unionByName(_factor_levels(ringed.where(F.col("ring") <= centre_km))), "last_price")


def loan_purpose_categories(borrowers: DataFrame, lemmas: DataFrame, rules: list[tuple] = PURPOSE_RULES) -> DataFrame:
    """borrower_id, purpose, category_id and category of every borrower; NULL where no rule fits."""
    table = borrowers.sparkSession.createDataFrame(rules, "priority int, keyword string, category_id int, category string")
    return categorize_text(borrowers.select("borrower_id", "purpose"), "borrower_id", "purpose", lemmas, table)


def default_rate_by_segment(borrowers: DataFrame, purposes: DataFrame) -> DataFrame:
    """Borrowers and mean debt flag per children group, family status, income band and loan purpose, and over all.

    A child count of -1 reads as 1 and 20 as 2. Incomes without a value and purposes without a
    category are segments named ``unknown``.
    """
    children = F.abs(F.when(F.col("children") == 20, 2).otherwise(F.col("children")))
    group = F.when(children == 0, "none").when(children <= 2, "1-2").when(children > 2, "3 or more").otherwise("unknown")
    band = F.when(F.col("total_income").isNull(), "unknown")
    for low, high in zip([0, *INCOME_BANDS], INCOME_BANDS):
        band = band.when(F.col("total_income") <= high, f"{low}-{high}")
    band = band.otherwise(f"over {INCOME_BANDS[-1]}")
    segments = F.create_map(F.lit("all"), F.lit("all"), F.lit("children"), group, F.lit("family_status"), F.coalesce(F.lower(F.trim("family_status")), F.lit("unknown")),
                            F.lit("income"), band, F.lit("purpose"), F.coalesce("category", F.lit("unknown")))
    rows = borrowers.join(purposes.select("borrower_id", "category"), "borrower_id", "left")
    return (rows.select("debt", F.explode(segments).alias("dimension", "segment")).groupBy("dimension", "segment")
            .agg(F.count("*").alias("borrowers"), F.round(F.avg("debt"), 4).alias("default_rate")))


def regional_market_share_job(spark: SparkSession, source_dir: str, since: int = ACTUAL_SINCE) -> DataFrame:
    return regional_market_share(read_extract(spark, source_dir, "games/", GAME_SALES), ["platform", "genre"], since)


def listing_price_factors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_price_factors(read_extract(spark, source_dir, "property/", PROPERTY_LISTINGS))


def price_by_distance_job(spark: SparkSession, source_dir: str, locality: str | None = None) -> DataFrame:
    return price_by_distance(read_extract(spark, source_dir, "property/", PROPERTY_LISTINGS), locality)


def loan_purpose_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_purpose_categories(read_extract(spark, source_dir, "loans/borrowers_", BORROWERS), read_extract(spark, source_dir, "loans/purpose_lemmas", PURPOSE_LEMMAS))


def default_rate_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_rate_by_segment(read_extract(spark, source_dir, "loans/borrowers_", BORROWERS), loan_purpose_categories_job(spark, source_dir))
