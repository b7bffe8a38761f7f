"""Central-bank FX feeds: two landed file shapes loaded into one rate table, keeping only
listed currencies, correcting numeric codes from a lookup and inserting new rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.geo import comma_decimal
from sparkwright.operators.loads import insert_new
from sparkwright.operators.stored import publish, read_stored
from sparkwright.session import job_folder
from sparkwright.sources.landed import parse_lines
from sparkwright.sources.tables import read_table

# ISO 4217 numeric codes of the default currencies.
NUMERIC_CODES = {"USD": 840, "EUR": 978, "CNY": 156, "JPY": 392, "GBP": 826, "KZT": 398}

SINGLE_FILE = "fx/rates_single.csv"
BUY_SELL_FILE = "fx/rates_buy_sell.csv"


def feed_rows(landed: DataFrame) -> DataFrame:
    """Both feeds as (source, line_no, date, code, num, rate, buy, sell, parity) before checks."""
    single = parse_lines(landed.where((F.col("file") == SINGLE_FILE) & (F.col("line_no") > 1)),
                         ["date", "name", "code", "num", "rate"], sep=";")
    single = single.select(F.lit("single").alias("source"), "line_no", F.col("date").try_cast("date").alias("date"),
                           F.trim("code").alias("code"), F.trim("num").try_cast("int").alias("num"),
                           comma_decimal(F.col("rate")).alias("rate"), F.lit(None).cast("double").alias("buy"),
                           F.lit(None).cast("double").alias("sell"), F.lit(1).alias("parity"))
    both = parse_lines(landed.where((F.col("file") == BUY_SELL_FILE) & (F.col("line_no") > 1)),
                       ["date", "code", "number", "parity", "exchange_buy", "exchange_middle", "exchange_sell"])
    both = both.select(F.lit("buy_sell").alias("source"), "line_no", F.col("date").try_cast("date").alias("date"),
                       F.trim("code").alias("code"), F.trim("number").try_cast("int").alias("num"),
                       F.col("exchange_middle").try_cast("double").alias("rate"),
                       F.col("exchange_buy").try_cast("double").alias("buy"),
                       F.col("exchange_sell").try_cast("double").alias("sell"),
                       F.col("parity").try_cast("int").alias("parity"))
    return single.unionByName(both)


def load_rates(landed: DataFrame, currencies: list[str] | None = None, codes: dict[str, int] = NUMERIC_CODES,
               existing: DataFrame | None = None) -> DataFrame:
    """Rates of listed currencies with corrected numbers; the first line of a (source, date, code) wins."""
    rows = feed_rows(landed)
    if currencies is not None:
        rows = rows.where(F.col("code").isin(list(currencies)))
    lookup = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.withColumn("num", F.coalesce(lookup[F.col("code")], F.col("num")))
    rows = rows.where(F.col("date").isNotNull() & F.col("code").isNotNull() & F.col("num").isNotNull()
                      & F.col("rate").isNotNull())
    first = rows.groupBy("source", "date", "code").agg(F.min(F.struct("line_no", "num", "rate", "buy", "sell",
                                                                     "parity")).alias("_f"))
    batch = first.select("source", "date", "code", F.col("_f.num").cast("int").alias("num"),
                         F.col("_f.rate").alias("rate"), F.col("_f.buy").alias("buy"), F.col("_f.sell").alias("sell"),
                         F.col("_f.parity").cast("int").alias("parity"))
    return insert_new(existing, batch, ["source", "date", "code"])


def fx_rates_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the landed rates to the stored ones; a rate that is stored already stays as it is."""
    path = job_folder(spark, source_dir, "fx_rates")
    return publish(load_rates(read_table(spark, source_dir, "landed_csv"), existing=read_stored(spark, path)), path)


# DuckDB statement of the load with its default parameters, used by the tests.
FX_RATES_LOAD_SQL = """
WITH s AS (SELECT 'single' AS source, line_no, string_split(line, ';') AS f FROM landed_csv
           WHERE file = 'fx/rates_single.csv' AND line_no > 1),
b AS (SELECT 'buy_sell' AS source, line_no, string_split(line, ',') AS f FROM landed_csv
      WHERE file = 'fx/rates_buy_sell.csv' AND line_no > 1),
r AS (SELECT source, line_no, TRY_CAST(f[1] AS DATE) AS date, trim(f[3]) AS code, TRY_CAST(trim(f[4]) AS INTEGER) AS num,
             TRY_CAST(replace(trim(f[5]), ',', '.') AS DOUBLE) AS rate, CAST(NULL AS DOUBLE) AS buy,
             CAST(NULL AS DOUBLE) AS sell, 1 AS parity FROM s
      UNION ALL
      SELECT source, line_no, TRY_CAST(f[1] AS DATE), trim(f[2]), TRY_CAST(trim(f[3]) AS INTEGER), TRY_CAST(f[6] AS DOUBLE),
             TRY_CAST(f[5] AS DOUBLE), TRY_CAST(f[7] AS DOUBLE), TRY_CAST(f[4] AS INTEGER) FROM b),
c AS (SELECT source, line_no, date, code,
             coalesce(CASE code WHEN 'USD' THEN 840 WHEN 'EUR' THEN 978 WHEN 'CNY' THEN 156 WHEN 'JPY' THEN 392
                                WHEN 'GBP' THEN 826 WHEN 'KZT' THEN 398 END, num) AS num, rate, buy, sell, parity FROM r)
SELECT source, date, code, arg_min(num, line_no) AS num, arg_min(rate, line_no) AS rate, arg_min(buy, line_no) AS buy,
       arg_min(sell, line_no) AS sell, arg_min(parity, line_no) AS parity
FROM c WHERE date IS NOT NULL AND code IS NOT NULL AND num IS NOT NULL AND rate IS NOT NULL
GROUP BY source, date, code
"""
