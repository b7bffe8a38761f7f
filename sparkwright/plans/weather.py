"""Weather loads and marts: API payloads flattened to observations and forecasts, free-text
place names resolved to cities, and daily weather, wind and forecast marts.

Payloads are parsed once with explicit schemas. Place names are matched on their
distinct values against the small city list (shipped to tasks as one checked array),
so the edit-distance work grows with distinct names, not with payloads.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.geo import comma_decimal
from sparkwright.operators.dedup import latest_per_key
from sparkwright.operators.joins import broadcast_if_small, packed_blocks
from sparkwright.operators.loads import upsert
from sparkwright.operators.stored import publish, read_stored
from sparkwright.session import job_folder
from sparkwright.sources.tables import read_table

D = T.DoubleType()

CURRENT = T.StructType([
    T.StructField("location", T.StructType([T.StructField("name", T.StringType()), T.StructField("lat", D),
                                            T.StructField("lon", D), T.StructField("localtime_epoch", T.LongType())])),
    T.StructField("current", T.StructType([T.StructField("last_updated_epoch", T.LongType())] + [
        T.StructField(f, D) for f in ["temp_c", "humidity", "wind_kph", "wind_degree", "cloud"]])),
])

HOURLY = T.StructType([T.StructField("forecast", T.StructType([T.StructField("forecastday", T.ArrayType(
    T.StructType([T.StructField("date", T.StringType()), T.StructField("hour", T.ArrayType(T.StructType(
        [T.StructField("time", T.StringType())] + [T.StructField(f, D) for f in
                                                   ["temp_c", "wind_kph", "cloud", "humidity", "wind_degree"]])))])))]))])

# Point-forecast measures, in output order; each arrives as an array named '<measure>-surface'.
POINT_MEASURES = ["temp", "dewpoint", "past3hprecip", "past3hsnowprecip", "past3hconvprecip", "wind_u", "wind_v",
                  "gust", "ptype", "lclouds", "mclouds", "hclouds", "rh", "pressure"]

POINT = T.StructType([T.StructField("ts", T.ArrayType(T.LongType()))] + [
    T.StructField(f"{m}-surface", T.ArrayType(D)) for m in POINT_MEASURES])

# Compass labels of the 45-degree steps 0, 45, ..., 360.
COMPASS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW", "N"]
# Cloud cover floors and their labels.
CLOUD_BANDS = [(0, "Clear"), (25, "Partly Cloudy"), (75, "Cloudy"), (100, "Overcast")]

KELVIN = 273.15

OBSERVATION_KEYS = ["id_city", "time"]
DAILY_KEYS = ["id_city", "date"]

# Measure tables and their columns, from current observations and from point forecasts.
OBSERVATION_TABLES = {"weather_temp": ["temp_c"], "weather_hum": ["humidity"], "weather_wind": ["wind_kph"],
                      "weather_winddir": ["wind_direction"], "weather_cloud": ["cloud"]}
FORECAST_TABLES = {
    "forecast_temp": ["temp"], "forecast_dewpoint": ["dewpoint"],
    "forecast_precip": ["past3hprecip", "past3hsnowprecip", "past3hconvprecip"], "forecast_wind": ["wind_u", "wind_v"],
    "forecast_gust": ["gust"], "forecast_ptype": ["ptype"], "forecast_clouds": ["lclouds", "mclouds", "hclouds"],
    "forecast_rh": ["rh"], "forecast_pressure": ["pressure"],
}


def _cities(cities: DataFrame) -> DataFrame:
    return cities.select(F.col("id").cast("int").alias("id_city"), "city", comma_decimal(F.col("lat")).alias("clat"),
                         comma_decimal(F.col("lng")).alias("clon"))


def resolve_names(names: DataFrame, cities: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Best city per distinct ``name``: highest 1 - edit distance / longer length, ties to smaller id.

    Names below ``cutoff`` get no row. Only distinct names are compared, with the cities in
    broadcast arrays of bounded size.
    """
    key = F.lower(F.trim(F.col("name")))

    def score(c):
        longest = F.greatest(F.length(key), F.length(c["key"]))
        sim = F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.levenshtein(key, c["key"]) / longest)
        return F.struct(sim.alias("sim"), (-c["id_city"]).alias("neg_id"))

    keyed = _cities(cities).select("id_city", F.lower(F.trim(F.col("city"))).alias("key"))
    found = names.select("name").distinct().withColumn("_b", F.lit(None).cast("struct<sim: double, neg_id: int>"))
    for block in packed_blocks(keyed, F.struct("id_city", "key")):
        best = F.array_max(F.transform("items", score))
        found = found.crossJoin(block).withColumn("_b", F.array_max(F.array_compact(F.array("_b", best)))).drop("items")
    return found.where(F.col("_b.sim") >= cutoff).select("name", (-F.col("_b.neg_id")).alias("id_city"))


def observations(payloads: DataFrame, cities: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Current-weather payloads as one row per (city, time), the latest fetch winning."""
    cur = payloads.where(F.col("provider") == "current").select(
        "id", "fetched_at", F.from_json("body", CURRENT).alias("b")).select(
        "id", "fetched_at", F.col("b.location.name").alias("name"),
        F.timestamp_seconds(F.col("b.current.last_updated_epoch")).alias("time"),
        F.col("b.current.temp_c").alias("temp_c"), F.col("b.current.humidity").alias("humidity"),
        F.col("b.current.wind_kph").alias("wind_kph"), F.col("b.current.wind_degree").alias("wind_direction"),
        F.col("b.current.cloud").alias("cloud"))
    matched = cur.join(resolve_names(cur, cities, cutoff), "name").where(F.col("time").isNotNull())
    return latest_per_key(matched, ["id_city", "time"], ["fetched_at", "id"],
                          ["temp_c", "humidity", "wind_kph", "wind_direction", "cloud"])


def hourly_readings(payloads: DataFrame) -> DataFrame:
    """Every hour of every hourly forecast, those of replaced payloads too."""
    hours = payloads.where(F.col("provider") == "hourly").select(
        "id", "fetched_at", "city_id", F.explode(F.from_json("body", HOURLY)["forecast"]["forecastday"]).alias("d")
    ).select("id", "fetched_at", "city_id", F.explode("d.hour").alias("h"))
    rows = hours.select("id", "fetched_at", F.col("city_id").cast("int").alias("city_id"),
                        F.try_to_timestamp(F.col("h.time"), F.lit("yyyy-MM-dd HH:mm")).alias("time"),
                        *[F.col(f"h.{c}").alias(c) for c in ["temp_c", "wind_kph", "cloud", "humidity", "wind_degree"]])
    return rows.where(F.col("time").isNotNull())


def hourly_rows(payloads: DataFrame, step_hours: int = 1) -> DataFrame:
    """Hourly forecasts, days by hours, to one row per (city, hour); every ``step_hours`` hours."""
    rows = hourly_readings(payloads)
    if step_hours != 1:
        rows = rows.where(F.hour("time") % step_hours == 0)
    return latest_per_key(rows, ["city_id", "time"], ["fetched_at", "id"],
                          ["temp_c", "wind_kph", "cloud", "humidity", "wind_degree"])


def point_readings(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Every timestamp of every point forecast whose coordinates are those of a city."""
    pts = payloads.where(F.col("provider") == "point").select(
        "id", "fetched_at", "lat", "lon", F.from_json("body", POINT).alias("b"))
    located = pts.join(broadcast_if_small(_cities(cities)), (F.col("lat") == F.col("clat")) & (F.col("lon") == F.col("clon")))
    arrays = [F.col("b.ts").alias("ts")] + [F.col("b").getField(f"{m}-surface").alias(m) for m in POINT_MEASURES]
    zipped = located.select("id", "fetched_at", "id_city", F.inline(F.arrays_zip(*arrays)))
    return zipped.select("id", "fetched_at", "id_city", F.timestamp_millis(F.col("ts")).alias("timestamp"),
                         *POINT_MEASURES)


def point_rows(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Point forecasts zipped to one row per (city, timestamp) for the UTC day after the fetch."""
    rows = point_readings(payloads, cities)
    tomorrow = F.date_add(F.to_date("fetched_at"), 1)
    rows = rows.where(F.to_date("timestamp") == tomorrow)
    return latest_per_key(rows, ["id_city", "timestamp"], ["fetched_at", "id"], POINT_MEASURES)


def _floor_label(value: Column, bands: list[tuple[float, str]]) -> Column:
    expr = None
    for floor, label in reversed(bands):
        expr = F.when(value >= floor, F.lit(label)) if expr is None else expr.when(value >= floor, F.lit(label))
    return expr


def _half_away(x: Column, scale: int = 0) -> Column:
    """Round half away from zero on the decimal value of ``x``."""
    return F.round(x.cast("decimal(38,10)"), scale).cast("double")


def weather_daily(obs: DataFrame, day=None) -> DataFrame:
    """Per city and UTC day: temperature range and mean, humidity, wind m/s, direction and cloud labels."""
    rows = obs.withColumn("date", F.to_date("time"))
    if day is not None:
        rows = rows.where(F.col("date") == F.lit(str(day)).cast("date"))
    agg = rows.groupBy("id_city", "date").agg(
        F.min("temp_c").alias("min_temp_c"), F.avg("temp_c").alias("avg_t"), F.max("temp_c").alias("max_temp_c"),
        F.avg("humidity").alias("avg_h"), F.avg(F.col("wind_kph") / 3.6).alias("avg_w"),
        F.max("wind_direction").alias("d"), F.max("cloud").alias("c"))
    compass = [(45 * i, label) for i, label in enumerate(COMPASS)]
    return agg.select(
        F.col("id_city").cast("int"), "date", "min_temp_c", _half_away(F.col("avg_t"), 1).alias("avg_temp_c"),
        "max_temp_c", _half_away(F.col("avg_h"), 2).alias("avg_humidity"),
        _half_away(F.col("avg_w"), 2).alias("avg_wind_ms"),
        F.col("d").alias("prevailing_wind_direction"),
        F.when(F.col("d") == 0, F.lit("Calm")).otherwise(_floor_label(F.col("d"), compass))
        .alias("prevailing_wind_direction_str"),
        F.col("c").alias("prevailing_cloudiness_percent"),
        _floor_label(F.col("c"), CLOUD_BANDS).alias("prevailing_cloudiness_type"))


def _wind_columns() -> list[Column]:
    """Aggregates of point forecasts: min and max wind speed and the noon direction (quadrant ignored)."""
    speed = _half_away(F.sqrt(F.col("wind_u") ** 2 + F.col("wind_v") ** 2), 1)
    direction = (F.lit(90) - _half_away(F.degrees(F.atan(F.try_divide(F.col("wind_v"), F.col("wind_u")))))).cast("int")
    at_noon = (F.date_format("timestamp", "HH:mm:ss") == "12:00:00") & (F.col("wind_u") != 0)
    return [F.min(speed).alias("min_wind"), F.max(speed).alias("max_wind"), F.max(F.when(at_noon, direction)).cast("int").alias("noon_direction")]


def _by_day(points: DataFrame):
    return points.groupBy(F.col("id_city").cast("int").alias("id_city"), F.to_date("timestamp").alias("date"))


def wind_daily(points: DataFrame) -> DataFrame:
    """Per city and UTC day: min and max wind speed and the noon direction (quadrant ignored)."""
    return _by_day(points).agg(*_wind_columns())


def forecast_daily(points: DataFrame) -> DataFrame:
    """Per city and UTC day: Celsius temperatures rounded per reading, gusts, humidity,
    pressure, precipitation, type, cloud and the wind columns, in one aggregation."""
    temp_c = _half_away(F.col("temp") - KELVIN).cast("int")
    dew_c = _half_away(F.col("dewpoint") - KELVIN).cast("int")
    return _by_day(points).agg(
        F.min(temp_c).alias("min_temp_c"), F.max(temp_c).alias("max_temp_c"), F.min(dew_c).alias("min_dew_c"),
        F.max(dew_c).alias("max_dew_c"), F.max("gust").alias("max_gust"), _half_away(F.avg("rh"), 2).alias("avg_rh"),
        _half_away(F.avg("pressure"), 2).alias("avg_pressure"),
        F.sum(F.col("past3hprecip") + F.col("past3hsnowprecip") + F.col("past3hconvprecip")).alias("precip"),
        F.max("ptype").alias("max_ptype"), _half_away(F.avg(F.col("lclouds") + F.col("mclouds") + F.col("hclouds")), 2).alias("avg_clouds"),
        *_wind_columns())


def split_measures(observed: DataFrame, points: DataFrame, folder: str) -> DataFrame:
    """Upsert readings into one stored table per kind of measure under ``folder``; returns all their contents.

    ``observed`` has id_city, time and the observed measures, ``points`` id_city, timestamp and
    the forecast ones. Readings are staged first and the staging tables emptied only after every
    measure table is published, so a load that dies is completed by the next one.
    """
    spark = observed.sparkSession
    contents = []
    stages = [("staged_observations", observed, OBSERVATION_TABLES), ("staged_forecasts", points.withColumnRenamed("timestamp", "time"), FORECAST_TABLES)]
    for staging, readings, tables in stages:
        staged = publish(upsert(read_stored(spark, f"{folder}/{staging}"), readings, OBSERVATION_KEYS), f"{folder}/{staging}")
        for name, measures in tables.items():
            rows = staged.select(F.col("id_city").cast("int").alias("id_city"), F.col("time").cast("timestamp").alias("time"),
                                 *[F.col(m).cast("double").alias(m) for m in measures])
            stored = publish(upsert(read_stored(spark, f"{folder}/{name}"), rows, OBSERVATION_KEYS), f"{folder}/{name}")
            values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
            contents.append(stored.select(F.lit(name).alias("table_name"), "id_city", "time", values))
    for staging, readings, _ in stages:
        publish(readings.limit(0), f"{folder}/{staging}")
    return reduce(DataFrame.unionByName, contents)


def widen_points(payloads: DataFrame, cities: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Point rows with one column per measure array the payloads carry, appended to ``existing``.

    New measures become new columns; rows of earlier loads get NULL there, and columns
    missing from this load stay NULL for its rows.
    """
    pts = payloads.where(F.col("provider") == "point").select(
        "id", "fetched_at", "lat", "lon", F.from_json("body", T.MapType(T.StringType(), T.StringType())).alias("m"))
    located = pts.join(broadcast_if_small(_cities(cities)), (F.col("lat") == F.col("clat")) & (F.col("lon") == F.col("clon")))
    ts = F.from_json(F.col("m")["ts"], T.ArrayType(T.LongType()))
    measures = F.map_filter(F.col("m"), lambda k, v: k.endswith("-surface") & F.ltrim(v).startswith("["))
    long = located.select("id", "fetched_at", "id_city", ts.alias("ts"), F.explode(measures).alias("k", "v")).select(
        "id", "fetched_at", "id_city", "ts", F.regexp_replace("k", "-surface$", "").alias("measure"),
        F.from_json("v", T.ArrayType(D)).alias("vals"))
    cells = long.select("id", "fetched_at", "id_city", "measure",
                        F.posexplode(F.arrays_zip(F.col("ts").alias("t"), F.col("vals").alias("x"))).alias("i", "z"))
    cells = cells.select("id", "fetched_at", "id_city", "measure", F.timestamp_millis(F.col("z.t")).alias("timestamp"),
                         F.col("z.x").alias("x"))
    cells = cells.where(F.to_date("timestamp") == F.date_add(F.to_date("fetched_at"), 1))
    latest = latest_per_key(cells, ["id_city", "timestamp", "measure"], ["fetched_at", "id"], ["x"])
    wide = latest.groupBy("id_city", "timestamp").pivot("measure").agg(F.first("x"))
    if existing is None:
        return wide
    return existing.unionByName(wide, allowMissingColumns=True)


def export_records(obs: DataFrame, cities: DataFrame, target: str, fmt: str = "csv") -> DataFrame:
    """Write observations with city names as CSV (header) or JSON lines; return the files re-read.

    Each export goes to a new ``export=<id>`` folder under ``target``; existing files are
    never replaced, and the returned rows are exactly the files of this export.
    """
    if fmt not in ("csv", "json"):
        raise ValueError(f"unknown export format {fmt!r}")
    rows = obs.join(broadcast_if_small(_cities(cities).select("id_city", "city")), "id_city", "left").select(
        F.col("id_city").cast("int"), "city", "time", "temp_c", "humidity", "wind_kph", "wind_direction", "cloud")
    schema = rows.schema
    folder = f"{target.rstrip('/')}/export={uuid.uuid4().hex}"
    reader = rows.sparkSession.read.schema(schema)
    if fmt == "csv":
        rows.write.mode("errorifexists").option("header", True).csv(folder)
        return reader.option("header", True).csv(folder)
    rows.write.mode("errorifexists").json(folder)
    return reader.json(folder)


# --- jobs over a source folder -------------------------------------------------------------

def _inputs(spark, source_dir):
    return read_table(spark, source_dir, "weather_payloads"), read_table(spark, source_dir, "geo_cities")


def weather_observations_job(spark: SparkSession, source_dir: str, cutoff: float = 0.6) -> DataFrame:
    obs = observations(*_inputs(spark, source_dir), cutoff)
    return obs.select(F.col("id_city").cast("int"), "time", "temp_c", "humidity", "wind_kph", "wind_direction",
                      "cloud")


def hourly_forecast_rows_job(spark: SparkSession, source_dir: str, step_hours: int = 1) -> DataFrame:
    return hourly_rows(_inputs(spark, source_dir)[0], step_hours)


def point_forecast_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return point_rows(*_inputs(spark, source_dir)).select("id_city", "timestamp", *POINT_MEASURES)


def weather_measure_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, cities = _inputs(spark, source_dir)
    return split_measures(observations(payloads, cities), point_rows(payloads, cities), job_folder(spark, source_dir, "weather_measures"))


def weather_daily_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    return weather_daily(observations(*_inputs(spark, source_dir)), day)


def wind_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return wind_daily(point_rows(*_inputs(spark, source_dir)))


def forecast_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_daily(point_rows(*_inputs(spark, source_dir)))


def point_forecast_widen_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return widen_points(*_inputs(spark, source_dir))


def weather_records_export_job(spark: SparkSession, source_dir: str, fmt: str = "csv",
                               target: str | None = None) -> DataFrame:
    payloads, cities = _inputs(spark, source_dir)
    if target is None:
        target = job_folder(spark, source_dir, f"weather_records_{fmt}")
    return export_records(observations(payloads, cities), cities, target, fmt)


# DuckDB statements of the same results, used by the tests.
WEATHER_OBSERVATIONS_SQL = """
WITH c AS (SELECT id AS id_city, lower(trim(city)) AS k FROM geo_cities),
p AS (SELECT id, fetched_at, body->'location'->>'name' AS name,
             to_timestamp(CAST(body->'current'->>'last_updated_epoch' AS BIGINT))::TIMESTAMPTZ AS t,
             TRY_CAST(body->'current'->>'temp_c' AS DOUBLE) AS temp_c,
             TRY_CAST(body->'current'->>'humidity' AS DOUBLE) AS humidity,
             TRY_CAST(body->'current'->>'wind_kph' AS DOUBLE) AS wind_kph,
             TRY_CAST(body->'current'->>'wind_degree' AS DOUBLE) AS wind_direction,
             TRY_CAST(body->'current'->>'cloud' AS DOUBLE) AS cloud
      FROM weather_payloads WHERE provider = 'current'),
n AS (SELECT DISTINCT name FROM p),
s AS (SELECT name, id_city,
             CASE WHEN greatest(length(lower(trim(name))), length(k)) = 0 THEN 1.0
                  ELSE 1.0 - levenshtein(lower(trim(name)), k) / greatest(length(lower(trim(name))), length(k)) END AS sim
      FROM n CROSS JOIN c),
b AS (SELECT name, arg_max(id_city, (sim, -id_city)) AS id_city, max(sim) AS sim FROM s GROUP BY name)
SELECT b.id_city, timezone('UTC', t) AS time, arg_max(temp_c, (fetched_at, id)), arg_max(humidity, (fetched_at, id)),
       arg_max(wind_kph, (fetched_at, id)), arg_max(wind_direction, (fetched_at, id)), arg_max(cloud, (fetched_at, id))
FROM p JOIN b USING (name) WHERE b.sim >= 0.6 AND t IS NOT NULL GROUP BY b.id_city, timezone('UTC', t)
"""

HOURLY_FORECAST_ROWS_SQL = """
WITH d AS (SELECT id, fetched_at, city_id, unnest(from_json(body->'forecast'->'forecastday', '["JSON"]')) AS day
           FROM weather_payloads WHERE provider = 'hourly'),
h AS (SELECT id, fetched_at, city_id, unnest(from_json(day->'hour', '["JSON"]')) AS h FROM d),
r AS (SELECT id, fetched_at, city_id, TRY_STRPTIME(h->>'time', '%Y-%m-%d %H:%M') AS time,
             TRY_CAST(h->>'temp_c' AS DOUBLE) AS temp_c, TRY_CAST(h->>'wind_kph' AS DOUBLE) AS wind_kph,
             TRY_CAST(h->>'cloud' AS DOUBLE) AS cloud, TRY_CAST(h->>'humidity' AS DOUBLE) AS humidity,
             TRY_CAST(h->>'wind_degree' AS DOUBLE) AS wind_degree FROM h)
SELECT city_id, time, arg_max(temp_c, (fetched_at, id)), arg_max(wind_kph, (fetched_at, id)),
       arg_max(cloud, (fetched_at, id)), arg_max(humidity, (fetched_at, id)), arg_max(wind_degree, (fetched_at, id))
FROM r WHERE time IS NOT NULL GROUP BY city_id, time
"""

_POINT_JSON = ", ".join([f'"{m}-surface": "DOUBLE[]"' for m in POINT_MEASURES])

POINT_FORECAST_ROWS_SQL = f"""
WITH c AS (SELECT id AS id_city, CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS clat,
                  CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS clon FROM geo_cities),
p AS (SELECT w.id, w.fetched_at, c.id_city, from_json(w.body, '{{"ts": "BIGINT[]", {_POINT_JSON}}}') AS b
      FROM weather_payloads w JOIN c ON w.lat = c.clat AND w.lon = c.clon WHERE w.provider = 'point'),
z AS (SELECT id, fetched_at, id_city, unnest(b.ts) AS ts,
             {", ".join(f'unnest(b."{m}-surface") AS "{m}"' for m in POINT_MEASURES)} FROM p),
r AS (SELECT *, timezone('UTC', to_timestamp(ts / 1000.0)) AS t FROM z)
SELECT id_city, t AS "timestamp", {", ".join(f'arg_max("{m}", (fetched_at, id)) AS "{m}"' for m in POINT_MEASURES)}
FROM r WHERE CAST(t AS DATE) = CAST(fetched_at AS DATE) + 1 GROUP BY id_city, t
"""

WIND_DAILY_SQL = f"""
WITH p AS ({POINT_FORECAST_ROWS_SQL})
SELECT id_city, CAST("timestamp" AS DATE) AS date,
       min(round(sqrt(wind_u * wind_u + wind_v * wind_v), 1)) AS min_wind,
       max(round(sqrt(wind_u * wind_u + wind_v * wind_v), 1)) AS max_wind,
       max(CASE WHEN strftime("timestamp", '%H:%M:%S') = '12:00:00' AND wind_u <> 0
                THEN CAST(90 - round(degrees(atan(wind_v / wind_u))) AS INTEGER) END) AS noon_direction
FROM p GROUP BY 1, 2
"""

FORECAST_DAILY_SQL = f"""
WITH p AS ({POINT_FORECAST_ROWS_SQL}),
d AS (SELECT id_city, CAST("timestamp" AS DATE) AS date, CAST(round(temp - 273.15) AS INTEGER) AS t,
             CAST(round(dewpoint - 273.15) AS INTEGER) AS dw, gust, rh, pressure, ptype,
             past3hprecip + past3hsnowprecip + past3hconvprecip AS pr, lclouds + mclouds + hclouds AS cl FROM p),
a AS (SELECT id_city, date, min(t) AS min_temp_c, max(t) AS max_temp_c, min(dw) AS min_dew_c, max(dw) AS max_dew_c,
             max(gust) AS max_gust, round(avg(rh), 2) AS avg_rh, round(avg(pressure), 2) AS avg_pressure,
             sum(pr) AS precip, max(ptype) AS max_ptype, round(avg(cl), 2) AS avg_clouds FROM d GROUP BY 1, 2)
SELECT a.*, w.min_wind, w.max_wind, w.noon_direction FROM a LEFT JOIN ({WIND_DAILY_SQL}) w USING (id_city, date)
"""
