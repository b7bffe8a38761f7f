"""Landed data extracts: comma-separated lines stored one per row in ``landed_extracts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.landed import data_lines, split_fields
from sparkwright.sources.tables import read_table

AIRCRAFT = {"aircraft_code": "string", "model": "string", "range_km": "int"}
AIRPORTS = {"airport_code": "string", "airport_name": "string", "city": "string"}
FESTIVALS = {"festival_name": "string", "festival_city": "string", "festival_date": "timestamp"}
GAME_SALES = {"id": "bigint", "name": "string", "platform": "string", "year_of_release": "int", "genre": "string",
              "na_sales": "decimal(10,2)", "eu_sales": "decimal(10,2)", "jp_sales": "decimal(10,2)",
              "other_sales": "decimal(10,2)", "critic_score": "double", "user_score": "double", "rating": "string"}
PROPERTY_LISTINGS = {"id": "bigint", "last_price": "bigint", "total_area": "double", "first_day_exposition": "timestamp",
                     "rooms": "int", "floor": "int", "floors_total": "int", "locality_name": "string",
                     "city_centers_nearest": "double"}
BORROWERS = {"borrower_id": "bigint", "children": "int", "days_employed": "double", "dob_years": "int",
             "education": "string", "family_status": "string", "gender": "string", "income_type": "string",
             "debt": "int", "total_income": "decimal(16,2)", "purpose": "string"}
PURPOSE_LEMMAS = {"form": "string", "lemma": "string"}
RETAIL_SALES = {"ship_mode": "string", "segment": "string", "city": "string", "region": "string", "category": "string",
                "sub_category": "string", "sales": "decimal(16,2)", "quantity": "bigint", "discount": "decimal(6,2)",
                "profit": "decimal(16,2)"}


def read_extract(spark: SparkSession, source_dir: str, prefix: str, fields: dict[str, str]) -> DataFrame:
    """Typed rows of the files whose path starts with ``prefix``; a value that does not parse is NULL."""
    lines = data_lines(read_table(spark, source_dir, "landed_extracts"), prefix)
    parsed = lines.select(split_fields(F.col("line"), list(fields)).alias("f"))
    return parsed.select(*[F.col("f")[name].try_cast(kind).alias(name) for name, kind in fields.items()])
