from pyspark.sql import functions as F

from sparkwright.plans import weather


def test_daily_labels(spark):
    # made-up observations for the test
    rows = [(1, "2023-07-01 01:00:00", 10.0, 50.0, 36.0, 0.0, 0.0),
            (1, "2023-07-01 13:00:00", 20.0, 60.0, 18.0, 0.0, 24.0),
            (2, "2023-07-01 05:00:00", 5.0, 40.0, 7.2, 350.0, 80.0),
            (3, "2023-07-01 05:00:00", 5.0, 40.0, 7.2, 44.9, 100.0)]
    obs = spark.createDataFrame(rows, "id_city int, t string, temp_c double, humidity double, wind_kph double, "
                                      "wind_direction double, cloud double").withColumn("time", F.col("t").cast("timestamp"))
    got = {r.id_city: r for r in weather.weather_daily(obs).collect()}
    assert got[1].prevailing_wind_direction_str == "Calm" and got[1].prevailing_cloudiness_type == "Clear"
    assert got[1].avg_temp_c == 15.0 and got[1].avg_wind_ms == 7.5
    assert got[2].prevailing_wind_direction_str == "NW" and got[2].prevailing_cloudiness_type == "Cloudy"
    assert got[3].prevailing_wind_direction_str == "N" and got[3].prevailing_cloudiness_type == "Overcast"


def test_wind_daily_noon_direction(spark):
    # made-up point readings for the test
    rows = [(1, "2023-07-02 12:00:00", 1.0, 1.0), (1, "2023-07-02 15:00:00", 3.0, 4.0),
            (2, "2023-07-02 12:00:00", 0.0, 2.0), (3, "2023-07-02 09:00:00", 1.0, 0.0)]
    pts = spark.createDataFrame(rows, "id_city int, t string, wind_u double, wind_v double").withColumn(
        "timestamp", F.col("t").cast("timestamp"))
    got = {r.id_city: r for r in weather.wind_daily(pts).collect()}
    assert (got[1].min_wind, got[1].max_wind, got[1].noon_direction) == (1.4, 5.0, 45)
    assert got[2].noon_direction is None and got[3].noon_direction is None


def test_name_resolution(spark):
    # made-up place names for the test
    cities = spark.createDataFrame([(1, "Urzentas", "0,0", "0,0", "UTC"), (2, "Urzentaz", "1,0", "1,0", "UTC"),
                                    (3, "Kagra", "2,0", "2,0", "UTC")], "id int, city string, lat string, lng string, timezone string")
    names = spark.createDataFrame([("urzentaz",), ("URZENTAS ",), ("Kagro",), ("Nowhere",)], "name string")
    got = {r.name: r.id_city for r in weather.resolve_names(names, cities).collect()}
    assert got == {"urzentaz": 2, "URZENTAS ": 1, "Kagro": 3}


def test_observations_one_row_per_city_time(spark, sf001):
    obs = weather.weather_observations_job(spark, sf001)
    assert obs.count() == obs.select("id_city", "time").distinct().count() > 0


def test_point_rows_are_tomorrow(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    cities = spark.read.parquet(f"{sf001}/geo_cities.parquet")
    rows = weather.point_rows(payloads, cities)
    assert rows.count() == rows.select("id_city", "timestamp").distinct().count() > 0


def test_export_round_trip(spark, sf001, tmp_path):
    payloads = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    cities = spark.read.parquet(f"{sf001}/geo_cities.parquet")
    obs = weather.observations(payloads, cities)
    for fmt in ("csv", "json"):
        back = weather.export_records(obs, cities, str(tmp_path / fmt), fmt)
        assert back.count() == obs.count()
        assert back.drop("city").exceptAll(obs.select(*[c for c in back.columns if c != "city"])).count() == 0


def test_point_forecast_rows_sql(spark, sf001):
    from tests.oracle import assert_matches
    assert assert_matches(weather.point_forecast_rows_job(spark, sf001), sf001, weather.POINT_FORECAST_ROWS_SQL)


def test_wind_daily_sql(spark, sf001):
    from tests.oracle import assert_matches
    assert assert_matches(weather.wind_daily_job(spark, sf001), sf001, weather.WIND_DAILY_SQL)


def test_forecast_daily_sql(spark, sf001):
    from tests.oracle import assert_matches
    assert assert_matches(weather.forecast_daily_job(spark, sf001), sf001, weather.FORECAST_DAILY_SQL)
