"""Flight studies: departures by aircraft, arrivals by city and ticket demand around festivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small
from sparkwright.sources.extracts import AIRCRAFT, AIRPORTS, FESTIVALS, read_extract
from sparkwright.sources.tables import read_table

# Maker families reported by name; models of other makers count as 'other'.
LARGE_MAKERS = ("Norvane", "Boeing", "Airbus")
BUSIEST = 10


def _within(time: Column, start, end) -> Column:
    """Days from ``start`` to ``end``, both included; an open side has no bound."""
    inside = time.isNotNull()
    if start is not None:
        inside &= time >= F.lit(str(start)).cast("date")
    if end is not None:
        inside &= time < F.date_add(F.lit(str(end)).cast("date"), 1)
    return inside


def flights_by_model(flights: DataFrame, aircraft: DataFrame, start=None, end=None,
                     makers: tuple[str, ...] = LARGE_MAKERS) -> DataFrame:
    """Departures in a period per aircraft model and per maker family: (grouping, name, flights)."""
    counts = (flights.where(_within(F.col("departure_time"), start, end)).groupBy("aircraft_code").agg(F.count("*").alias("flights"))
              .join(broadcast_if_small(aircraft), "aircraft_code"))
    maker = F.split("model", " ")[0]
    family = F.when(maker.isin(*makers), maker).otherwise("other")
    named = counts.select("flights", F.explode(F.create_map(F.lit("model"), "model", F.lit("maker"), family)).alias("grouping", "name"))
    return named.groupBy("grouping", "name").agg(F.sum("flights").alias("flights"))


def city_daily_arrivals(flights: DataFrame, airports: DataFrame, start=None, end=None, busiest: int = BUSIEST) -> DataFrame:
    """Mean arrivals per city over the days on which any flight arrived there.

    ``place`` numbers the ``busiest`` cities (ties by name) and is NULL for others; ``share`` is
    the city's part of the sum of all means, ``busiest_share`` that of the numbered cities.
    """
    daily = (flights.where(_within(F.col("arrival_time"), start, end))
             .groupBy(F.col("arrival_airport").alias("airport_code"), F.to_date("arrival_time").alias("day")).agg(F.count("*").alias("arrivals"))
             .join(broadcast_if_small(airports.select("airport_code", "city")), "airport_code")
             .groupBy("city", "day").agg(F.sum("arrivals").alias("arrivals")))
    cities = daily.groupBy("city").agg(F.count("*").alias("days"), F.avg("arrivals").alias("mean_arrivals"))
    top = cities.orderBy(F.desc("mean_arrivals"), "city").limit(busiest)
    places = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("mean_arrivals")).alias("order"), "city"))).alias("top"),
                     F.sum("mean_arrivals").alias("top_sum"))
    total = cities.agg(F.sum("mean_arrivals").alias("all_sum"))
    ranked = cities.crossJoin(F.broadcast(places)).crossJoin(F.broadcast(total))
    place = F.nullif(F.array_position(F.col("top.city"), F.col("city")), F.lit(0)).cast("int")
    return ranked.select("city", "days", "mean_arrivals", place.alias("place"), (F.col("mean_arrivals") / F.col("all_sum")).alias("share"),
                         F.when(place.isNotNull(), F.col("top_sum") / F.col("all_sum")).alias("busiest_share"))


def weekly_demand_vs_events(tickets: DataFrame, flights: DataFrame, airports: DataFrame, festivals: DataFrame,
                            city: str | None = None, start=None, end=None) -> DataFrame:
    """Tickets of flights that arrived per ISO week, with the names of that week's festivals in the city.

    Without ``city``, every city that holds a festival is reported. Weeks are identified by
    their Monday; a week with several festivals is one row.
    """
    held = festivals.where(_within(F.col("festival_date"), start, end))
    wanted = (festivals.select(F.col("festival_city").alias("city")).distinct() if city is None
              else festivals.sparkSession.range(1).select(F.lit(city).alias("city")))
    places = airports.join(F.broadcast(wanted), "city").select("airport_code", "city")
    arrived = (flights.where(_within(F.col("arrival_time"), start, end))
               .join(broadcast_if_small(places), F.col("arrival_airport") == F.col("airport_code"))
               .select("flight_id", "city", F.to_date(F.date_trunc("week", "arrival_time")).alias("week_start")))
    sold = tickets.groupBy("flight_id").agg(F.count("*").alias("tickets"))
    weeks = arrived.join(sold, "flight_id").groupBy("city", "week_start").agg(F.sum("tickets").alias("tickets"))
    named = (held.groupBy(F.col("festival_city").alias("city"), F.to_date(F.date_trunc("week", "festival_date")).alias("week_start"))
             .agg(F.array_join(F.array_sort(F.collect_set("festival_name")), ", ").alias("festivals")))
    return weeks.join(broadcast_if_small(named), ["city", "week_start"], "left").select(
        "city", "week_start", F.weekofyear("week_start").alias("iso_week"), "tickets", "festivals")


def flights_by_model_job(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return flights_by_model(read_table(spark, source_dir, "flights"), read_extract(spark, source_dir, "air/aircrafts", AIRCRAFT), start, end)


def city_daily_arrivals_job(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    return city_daily_arrivals(read_table(spark, source_dir, "flights"), read_extract(spark, source_dir, "air/airports", AIRPORTS), start, end)


def weekly_demand_vs_events_job(spark: SparkSession, source_dir: str, city: str | None = None, start=None, end=None) -> DataFrame:
    return weekly_demand_vs_events(
        read_table(spark, source_dir, "ticket_flights"), read_table(spark, source_dir, "flights"),
        read_extract(spark, source_dir, "air/airports", AIRPORTS), read_extract(spark, source_dir, "air/festivals", FESTIVALS), city, start, end)
