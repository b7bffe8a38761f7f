import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.functions import geo as geo_functions
from sparkwright.plans import geo
from tests.oracle import assert_matches


def test_event_nearest_city(spark, sf001):
    assert assert_matches(geo.event_nearest_city_job(spark, sf001), sf001, geo.EVENT_NEAREST_CITY_SQL)


def test_friend_recommendations_equal_brute_force(spark, sf001):
    got = geo.friend_recommendations_job(spark, sf001)
    assert assert_matches(got.drop("local_time"), sf001, geo.FRIEND_RECOMMENDATIONS_SQL)


def test_friend_recommendations_on_odd_rows(spark, odd_dir):
    got = geo.friend_recommendations_job(spark, odd_dir)
    assert_matches(got.drop("local_time"), odd_dir, geo.FRIEND_RECOMMENDATIONS_SQL)


def test_friend_recommendations_wider_radius(spark, sf001):
    got = geo.friend_recommendations_job(spark, sf001, radius_km=25.0).drop("local_time")
    sql = geo.FRIEND_RECOMMENDATIONS_SQL.replace("<= 1.0", "<= 25.0")
    assert assert_matches(got, sf001, sql)


def test_user_travel_history(spark, sf001):
    assert assert_matches(geo.user_travel_history_job(spark, sf001), sf001, geo.USER_TRAVEL_HISTORY_SQL)


def test_user_geo_mart(spark, sf001):
    assert assert_matches(geo.user_geo_mart_job(spark, sf001), sf001, geo.USER_GEO_MART_SQL)


def test_event_lake_repartition_counts(spark, sf001):
    assert assert_matches(geo.event_lake_repartition_job(spark, sf001), sf001, geo.EVENT_LAKE_REPARTITION_SQL)


def test_any_number_of_centres_gives_the_same_nearest_city(spark, sf0001, monkeypatch):
    events = spark.read.parquet(f"{sf0001}/geo_events.parquet")
    cities = spark.read.parquet(f"{sf0001}/geo_cities.parquet")
    few = sorted(map(str, geo.nearest_city_events(events, cities).collect()))
    monkeypatch.setattr(geo_functions, "UNROLL_CENTRES", 3)
    assert sorted(map(str, geo.nearest_city_events(events, cities).collect())) == few


def test_grid_index_finds_the_nearest_of_many_centres(spark):
    rng = np.random.default_rng(5)
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, 700))), rng.uniform(-180, 180, 700)
    lat[:300], lon[:300] = rng.normal(48, 2, 300), rng.normal(9, 3, 300)
    centres = spark.createDataFrame([(i, f"c{i}", "UTC", float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))],
                                    "id int, city string, timezone string, lat double, lon double")
    points = [(90.0, 10.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (12.0, 359.0), (None, 5.0)]
    points += [(float(a), float(b)) for a, b in zip(np.degrees(np.arcsin(rng.uniform(-1, 1, 1500))), rng.uniform(-180, 180, 1500))]
    points += [(float(a), float(b)) for a, b in zip(rng.normal(48, 3, 500), rng.normal(9, 4, 500))]
    rows = geo_functions.with_nearest(spark.createDataFrame(points, "lat double, lon double"), centres).collect()
    assert len(rows) == len(points)
    p1, l1 = np.radians(lat), np.radians(lon)
    for row in rows:
        if row.lat is None:
            assert row.zone_id is None
            continue
        p, l = np.radians(row.lat), np.radians(row.lon)
        away = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(np.sin((p1 - p) / 2) ** 2 + np.cos(p) * np.cos(p1) * np.sin((l1 - l) / 2) ** 2)))
        assert row.distance_km == pytest.approx(away.min(), abs=1e-6)
    index = geo_functions.nearest_candidates(centres.select("id", "city", "timezone", F.radians("lat").alias("phi"), F.radians("lon").alias("lmb"),
                                                            F.cos(F.radians("lat")).alias("cos")))
    assert index.selectExpr("avg(size(candidates))").first()[0] < 700 / 20


def test_travels_of_a_busy_user(spark):
    rng = np.random.default_rng(8)
    rows = [(int(u), dt.datetime(2024, 3, 1) + dt.timedelta(minutes=int(m)), i, "ABC"[int(c)])
            for i, (u, m, c) in enumerate(zip(rng.integers(0, 2, 900), rng.integers(0, 3 * 1440, 900), np.repeat(rng.integers(0, 3, 300), 3)))]
    got = geo.travel_history(spark.createDataFrame(rows, "user_id bigint, ts timestamp, message_id bigint, city string")).collect()
    for row in got:
        cities = [city for user, _, _, city in sorted(rows, key=lambda r: r[1:3]) if user == row.user_id]
        want = [c for i, c in enumerate(cities) if i == 0 or cities[i - 1] != c]
        assert row.travel_array == want and row.travel_count == len(want)
