from datetime import datetime

from sparkwright.operators.asof import join_as_of
from sparkwright.plans import menus
from tests.oracle import assert_matches


def test_items_bought_together(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert assert_matches(menus.items_bought_together_job(spark, folder), folder, menus.ITEMS_BOUGHT_TOGETHER_SQL)


def test_menu_price_audit(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert assert_matches(menus.menu_price_audit_job(spark, folder), folder, menus.MENU_PRICE_AUDIT_SQL)


def test_as_of_join_carries_versions_over_days_without_rows(spark):
    day = lambda d, hour=0: datetime(2024, 1, d, hour)
    versions = spark.createDataFrame(
        [("a", day(1, 8), 1), ("a", day(1, 9), 2), ("a", day(5, 9), 3), ("a", day(5, 9), 4), ("b", day(9), 9), (None, day(1), 0), ("a", None, 0)],
        "key string, since timestamp, price int")
    asked = [("a", day(1, 7), None), ("a", day(1, 8), 1), ("a", day(1, 23), 2), ("a", day(4), 2), ("a", day(5, 8), 2), ("a", day(5, 9), 4),
             ("a", day(20), 4), ("a", day(20), 4), ("b", day(8), None), ("c", day(8), None), (None, day(8), None), ("a", None, None)]
    rows = spark.createDataFrame(asked, "key string, at timestamp, expected int")
    for period in ("hour", "day", "year"):
        got = join_as_of(rows, versions, ["key"], "at", "since", period).collect()
        assert len(got) == len(asked)
        assert all((r.version and r.version.price) == r.expected for r in got)
