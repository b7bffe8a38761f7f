from sparkwright.plans import geo, sales
from tests.oracle import assert_matches


def test_top_items_per_city(spark, sf001):
    assert assert_matches(sales.top_items_per_city_job(spark, sf001), sf001, sales.TOP_ITEMS_PER_CITY_SQL)


def test_lake_duplicate_report(spark, sf001):
    assert assert_matches(geo.lake_duplicate_report_job(spark, sf001), sf001, geo.LAKE_DUPLICATE_REPORT_SQL)


def test_city_share_sums_to_one(spark, sf001):
    rows = sales.sales_city_share_job(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert sum(r.in_top for r in rows) == min(10, len(rows))
    assert abs(sum(r.share for r in rows if r.in_top) - rows[0].top_10_share) < 1e-9
