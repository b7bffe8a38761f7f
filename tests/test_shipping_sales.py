from sparkwright.plans import sales
from tests.oracle import assert_matches


def test_sales_fact(spark, sf001):
    assert assert_matches(sales.sales_fact_job(spark, sf001), sf001, sales.SALES_FACT_SQL)


def test_sales_customer_dimension(spark, sf001):
    assert assert_matches(sales.sales_customer_dimension_job(spark, sf001), sf001,
                          sales.SALES_CUSTOMER_DIMENSION_SQL)


def test_customer_retention(spark, sf001):
    assert assert_matches(sales.customer_retention_job(spark, sf001), sf001, sales.CUSTOMER_RETENTION_SQL)


def test_sales_fact_on_odd_rows(spark, odd_dir):
    assert assert_matches(sales.sales_fact_job(spark, odd_dir), odd_dir, sales.SALES_FACT_SQL)


def test_sales_refresh_replaces_one_day(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from sparkwright.operators.loads import replace_partition
    log = sales.conform_log(spark.read.parquet(f"{sf001}/order_log.parquet"))
    path = str(tmp_path / "fact")
    sales.sales_rows(log).write.partitionBy("date_id").parquet(path)
    before = spark.read.parquet(path).count()
    day = spark.read.parquet(path).agg(F.max("date_id")).first()[0]
    n_day = spark.read.parquet(path).where(F.col("date_id") == day).count()
    replace_partition(sales.sales_rows(log, "2999-01-01"), path, "date_id", day)
    assert spark.read.parquet(path).count() == before - n_day
    iso = f"{str(day)[:4]}-{str(day)[4:6]}-{str(day)[6:]}"
    replace_partition(sales.sales_rows(log, iso), path, "date_id", day)
    replace_partition(sales.sales_rows(log, iso), path, "date_id", day)
    assert spark.read.parquet(path).count() == before
