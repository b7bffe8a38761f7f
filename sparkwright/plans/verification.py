"""How good the weather forecasts were: every forecast reading against what was observed later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.weather import KELVIN, WEATHER_OBSERVATIONS_SQL, hourly_readings, observations, point_readings
from sparkwright.sources.tables import read_table

MEASURES = ["temp_c", "humidity", "wind_kph"]
# Hours for which a reading of each provider holds.
HOURLY_HOLDS, POINT_HOLDS = 1, 3


def forecast_readings(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """provider, id_city, fetched_at, start, hours and the measures of every reading, in the units of observations."""
    hourly = hourly_readings(payloads).select(
        F.lit("hourly").alias("provider"), F.col("city_id").alias("id_city"), "fetched_at", F.col("time").alias("start"),
        F.lit(HOURLY_HOLDS).alias("hours"), *MEASURES)
    speed = F.sqrt(F.col("wind_u") ** 2 + F.col("wind_v") ** 2) * 3.6
    point = point_readings(payloads, cities).select(
        F.lit("point").alias("provider"), "id_city", "fetched_at", F.col("timestamp").alias("start"), F.lit(POINT_HOLDS).alias("hours"),
        (F.col("temp") - KELVIN).alias("temp_c"), F.col("rh").alias("humidity"), speed.alias("wind_kph"))
    return hourly.unionByName(point)


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time.cast("timestamp")) / 3600)


def verify(readings: DataFrame, observed: DataFrame) -> DataFrame:
    """Number of comparisons, bias, mean absolute and root mean squared error by provider, measure and days ahead.

    An observation is listed under each hour in which a reading that still holds may have
    started, so both sides meet by city and hour and no reading is copied.
    """
    longest = max(HOURLY_HOLDS, POINT_HOLDS)
    seen = observed.select("id_city", F.col("time").alias("seen_at"), *[F.col(m).alias(f"seen_{m}") for m in MEASURES],
                           F.explode(F.sequence(_hour(F.col("time")) - longest, _hour(F.col("time")))).alias("hour"))
    ends = F.timestamp_micros(F.unix_micros(F.col("start").cast("timestamp")) + F.col("hours") * F.lit(3_600_000_000))
    held = readings.withColumn("ends", ends).where("fetched_at < ends").withColumn("hour", _hour(F.col("start")))
    met = held.join(seen, ["id_city", "hour"]).where("start <= seen_at and seen_at < ends and fetched_at <= seen_at")
    errors = met.select("provider", F.date_diff(F.to_date("seen_at"), F.to_date("fetched_at")).alias("lead_days"), F.inline(F.array(
        *[F.struct(F.lit(m).alias("measure"), (F.col(m) - F.col(f"seen_{m}")).alias("error")) for m in MEASURES])))
    return errors.where("error is not null").groupBy("provider", "measure", "lead_days").agg(
        F.count("*").alias("pairs"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def forecast_verification_job(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, cities = read_table(spark, source_dir, "weather_payloads"), read_table(spark, source_dir, "geo_cities")
    return verify(forecast_readings(payloads, cities), observations(payloads, cities))


FORECAST_VERIFICATION_SQL = f"""
WITH o(id_city, seen, temp_c, humidity, wind_kph, direction, cloud) AS ({WEATHER_OBSERVATIONS_SQL}),
d AS (SELECT fetched_at, city_id, unnest(from_json(body->'forecast'->'forecastday', '["JSON"]')) AS day FROM weather_payloads WHERE provider = 'hourly'),
h AS (SELECT fetched_at, city_id, unnest(from_json(day->'hour', '["JSON"]')) AS h FROM d),
c AS (SELECT id, CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS lat, CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS lon FROM geo_cities),
p AS (SELECT w.fetched_at, c.id, from_json(w.body, '{{"ts": "BIGINT[]", "temp-surface": "DOUBLE[]", "rh-surface": "DOUBLE[]",
             "wind_u-surface": "DOUBLE[]", "wind_v-surface": "DOUBLE[]"}}') AS b
      FROM weather_payloads w JOIN c ON w.lat = c.lat AND w.lon = c.lon WHERE w.provider = 'point'),
z AS (SELECT fetched_at, id, unnest(b.ts) AS ts, unnest(b."temp-surface") AS t, unnest(b."rh-surface") AS rh,
             unnest(b."wind_u-surface") AS u, unnest(b."wind_v-surface") AS v FROM p),
r AS (SELECT 'hourly' AS provider, city_id AS id_city, fetched_at, TRY_STRPTIME(h->>'time', '%Y-%m-%d %H:%M') AS start, INTERVAL 1 HOUR AS holds,
             TRY_CAST(h->>'temp_c' AS DOUBLE) AS temp_c, TRY_CAST(h->>'humidity' AS DOUBLE) AS humidity, TRY_CAST(h->>'wind_kph' AS DOUBLE) AS wind_kph FROM h
      UNION ALL SELECT 'point', id, fetched_at, timezone('UTC', to_timestamp(ts / 1000.0)), INTERVAL 3 HOUR, t - 273.15, rh, 3.6 * sqrt(u * u + v * v) FROM z),
m AS (SELECT provider, CAST(seen AS DATE) - CAST(fetched_at AS DATE) AS lead_days, unnest(['temp_c', 'humidity', 'wind_kph']) AS measure,
             unnest([r.temp_c - o.temp_c, r.humidity - o.humidity, r.wind_kph - o.wind_kph]) AS e
      FROM r JOIN o ON r.id_city = o.id_city AND start <= seen AND seen < start + holds AND fetched_at <= seen)
SELECT provider, measure, lead_days, count(*), avg(e), avg(abs(e)), sqrt(avg(e * e)) FROM m WHERE e IS NOT NULL GROUP BY ALL
"""
