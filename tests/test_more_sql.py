from sparkwright.plans import delivery, geo
from tests.oracle import assert_matches


def test_restaurant_versions(spark, sf001):
    assert assert_matches(delivery.dds_restaurant_versions_job(spark, sf001), sf001,
                          delivery.DDS_RESTAURANT_VERSIONS_SQL)


def test_current_order_status(spark, sf001):
    assert assert_matches(delivery.current_order_status_job(spark, sf001), sf001, delivery.CURRENT_ORDER_STATUS_SQL)


def test_user_home_city(spark, sf001):
    assert assert_matches(geo.user_home_city_job(spark, sf001), sf001, geo.USER_HOME_CITY_SQL)


def test_user_home_city_shorter_runs(spark, sf001):
    got = geo.user_home_city_job(spark, sf001, min_days=3)
    assert assert_matches(got, sf001, geo.USER_HOME_CITY_SQL.replace(">= 27", ">= 3"))


def test_zone_activity_mart(spark, sf001):
    assert assert_matches(geo.zone_activity_mart_job(spark, sf001), sf001, geo.ZONE_ACTIVITY_MART_SQL)


def test_weather_observations(spark, sf001):
    from sparkwright.plans import weather
    assert assert_matches(weather.weather_observations_job(spark, sf001), sf001, weather.WEATHER_OBSERVATIONS_SQL)


def test_hourly_forecast_rows(spark, sf001):
    from sparkwright.plans import weather
    assert assert_matches(weather.hourly_forecast_rows_job(spark, sf001), sf001, weather.HOURLY_FORECAST_ROWS_SQL)


def test_sales_dimensions(spark, sf001):
    from sparkwright.plans import sales
    assert assert_matches(sales.sales_city_dimension_job(spark, sf001), sf001, sales.SALES_CITY_DIMENSION_SQL)
    assert assert_matches(sales.sales_item_dimension_job(spark, sf001), sf001, sales.SALES_ITEM_DIMENSION_SQL)


def test_staging(spark, sf001):
    assert assert_matches(delivery.order_docs_incremental_load_job(spark, sf001), sf001,
                          delivery.ORDER_DOCS_INCREMENTAL_LOAD_SQL)
    assert assert_matches(delivery.api_pages_staging_job(spark, sf001), sf001, delivery.API_PAGES_STAGING_SQL)


def test_fx_rates_load(spark, sf001):
    from sparkwright.plans import fx
    assert assert_matches(fx.fx_rates_load_job(spark, sf001), sf001, fx.FX_RATES_LOAD_SQL)
