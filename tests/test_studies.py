from datetime import datetime
from decimal import Decimal

import pytest

from sparkwright.plans import flights, markets, regression, retail

# Made-up rows with hand-worked results.
FLIGHTS = [(1, "A", "X1", datetime(2018, 8, 1, 23), "Y1", datetime(2018, 8, 2, 1)), (2, "A", "X1", datetime(2018, 8, 3), "Y2", datetime(2018, 8, 3, 2)),
           (3, "B", "Y1", datetime(2018, 8, 3), "X1", datetime(2018, 8, 3, 2)), (4, "B", "X1", datetime(2018, 8, 3), "Y1", datetime(2018, 8, 3, 9)),
           (5, "C", "X1", datetime(2018, 8, 9), "Y1", None)]


@pytest.fixture(scope="module")
def air(spark):
    return {"flights": spark.createDataFrame(FLIGHTS, "flight_id bigint, aircraft_code string, departure_airport string, departure_time timestamp, "
                                                      "arrival_airport string, arrival_time timestamp"),
            "aircraft": spark.createDataFrame([("A", "Boeing 7"), ("B", "Boeing 8"), ("C", "Kite 1")], "aircraft_code string, model string"),
            "airports": spark.createDataFrame([("X1", "Xa"), ("Y1", "Yb"), ("Y2", "Yb")], "airport_code string, city string")}


def test_departures_by_model_and_maker(air):
    got = {(r.grouping, r.name): r.flights for r in flights.flights_by_model(air["flights"], air["aircraft"], "2018-08-01", "2018-08-08").collect()}
    assert got == {("model", "Boeing 7"): 2, ("model", "Boeing 8"): 2, ("maker", "Boeing"): 4}


def test_mean_arrivals_over_days_with_flights(air):
    got = {r.city: r for r in flights.city_daily_arrivals(air["flights"], air["airports"], busiest=1).collect()}
    assert (got["Yb"].days, got["Yb"].mean_arrivals, got["Yb"].place) == (2, 1.5, 1)
    assert (got["Xa"].mean_arrivals, got["Xa"].place, got["Xa"].share) == (1.0, None, 0.4)
    assert got["Yb"].busiest_share == pytest.approx(0.6)


def test_weekly_tickets_with_festivals(spark, air):
    tickets = spark.createDataFrame([("t1", 1), ("t2", 1), ("t3", 4), ("t4", 3), ("t5", 5)], "ticket_no string, flight_id bigint")
    festivals = spark.createDataFrame([("B", "Yb", datetime(2018, 8, 5)), ("A", "Yb", datetime(2018, 7, 30)), ("C", "Yb", datetime(2018, 8, 6))],
                                      "festival_name string, festival_city string, festival_date timestamp")
    got = flights.weekly_demand_vs_events(tickets, air["flights"], air["airports"], festivals).collect()
    assert [(r.city, str(r.week_start), r.iso_week, r.tickets, r.festivals) for r in got] == [("Yb", "2018-07-30", 31, 3, "A, B")]


def test_regional_top_beside_the_global_top(spark):
    games = spark.createDataFrame([("P", 2015, 5.0, 1.0, 0.0, 0.0), ("Q", 2015, 1.0, 4.0, 0.0, 0.0), ("R", 2015, 0.5, 0.0, 3.0, 0.0), ("P", 2001, 90.0, 0.0, 0.0, 0.0)],
                                  "platform string, year_of_release int, na_sales double, eu_sales double, jp_sales double, other_sales double")
    got = {(r.region, r.value): (r.region_rank, r.global_rank, r.share) for r in markets.regional_market_share(games, ["platform"], top=1).collect()}
    assert got["na", "P"] == (1, 1, round(5 / 6, 4)) and got["eu", "Q"] == (1, None, round(4 / 6, 4))
    assert got["jp", "R"] == (1, None, 0.5) and got["jp", "P"] == (None, 1, 0.0) and ("na", "Q") not in got


LISTINGS = [(100, 10.0, datetime(2018, 1, 1), 1, 5, "Big", 500.0), (200, 10.0, datetime(2018, 1, 2), 5, 5, "Big", 1500.0), (600, 20.0, datetime(2018, 7, 2), 3, None, "Big", 2500.0),
            (50, 5.0, datetime(2017, 12, 4), 2, 2, "Small", None), (900, 9.0, datetime(2018, 1, 1), 2, 9, "Big", 9400.0)]
LISTING_SCHEMA = ("last_price bigint, total_area double, first_day_exposition timestamp, floor int, floors_total int, locality_name string, "
                  "city_centers_nearest double")


def stats(frame):
    return {(r.factor, r.level): (r.listings, r.mean_price, r.median_price) for r in frame.collect()}


def test_price_factors(spark):
    got = stats(markets.listing_price_factors(spark.createDataFrame(LISTINGS, LISTING_SCHEMA), localities=1))
    assert got["floor", "first"] == (1, 100, 100) and got["floor", "last"] == (2, 125, 125) and got["floor", "other"] == (2, 750, 750)
    assert got["weekday", "1"] == (4, 412.5, 350) and got["season", "winter"] == (4, 312.5, 150) and got["season", "summer"] == (1, 600, 600)
    assert got["price_per_m2", "Big"] == (4, 40, 25) and ("price_per_m2", "Small") not in got


def test_price_rings_round_halves_to_even(spark):
    got = stats(markets.price_by_distance(spark.createDataFrame(LISTINGS, LISTING_SCHEMA)))
    assert {k: v for k, v in got.items() if k[0] == "ring_km"} == {("ring_km", "0"): (1, 100, 100), ("ring_km", "2"): (2, 400, 400), ("ring_km", "9"): (1, 900, 900)}
    assert got["year", "2018"] == (3, 300, 200)


def test_loans_by_purpose_and_segment(spark):
    schema = "borrower_id bigint, children int, family_status string, debt int, total_income decimal(16,2), purpose string"
    rows = [(1, 0, "married", 0, 95000, "Buying commercial real estate"), (2, -1, "Married ", 1, 95001, "home repairs"), (3, 20, "single", 0, None, "journey"),
            (4, 3, "single", 1, 999999, "carpet for the hall"), (5, 1, "single", 0, 10, "residential estate")]
    borrowers = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows], schema)
    purposes = markets.loan_purpose_categories(borrowers, spark.createDataFrame([("repairs", "repair")], "form string, lemma string"))
    assert {r.borrower_id: r.category for r in purposes.collect()} == {1: "commercial property", 2: "home repair", 3: None, 4: None, 5: "home purchase"}
    got = {(r.dimension, r.segment): (r.borrowers, r.default_rate) for r in markets.default_rate_by_segment(borrowers, purposes).collect()}
    assert got["all", "all"] == (5, 0.4) and got["children", "1-2"] == (3, round(1 / 3, 4)) and got["family_status", "married"] == (2, 0.5)
    assert got["income", "0-95000"] == (2, 0) and got["income", "unknown"] == (1, 0) and got["purpose", "unknown"] == (2, 0.5)


def test_retail_totals(spark, sf001):
    got = retail.retail_profitability_job(spark, sf001).toPandas()
    sums = got.groupby("dimension")["sales"].sum()
    assert set(sums.index) == set(retail.DIMENSIONS) and sums.nunique() == 1
    cities = got[got.dimension == "city"].sort_values("profit")
    assert set(cities.tail(10).city_rank) <= {"best", "best,worst"} and cities.tail(1).city_rank.item().startswith("best")


def test_car_models_beat_the_median(spark, sf001):
    got = {(r.model, r.split): r.rmse for r in regression.car_price_regressors_job(spark, sf001).collect()}
    assert len(got) == 9 and got["boosted_trees", "test"] < 0.9 * got["median", "test"]
