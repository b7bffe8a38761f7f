"""Geo lake marts: nearest city per event, user home city and travels, zone activity,
friend recommendations and approximate daily zone users, all over the whole lake.

Cities are a small broadcast table, so locating events never shuffles them. Per-user
sequences are shortened per hour and day before they are joined per user, so a very active
account is split over its hours instead of one task sorting all of its messages.
Friend candidates are found by an equi-join on 3-D grid cells one radius wide.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.geo import EARTH_RADIUS_KM, city_centres, haversine_km, with_nearest
from sparkwright.operators.joins import broadcast_if_small
from sparkwright.operators.loads import without_keys
from sparkwright.session import cut_lineage, job_folder
from sparkwright.sources.tables import read_table


def event_user() -> Column:
    """The acting user of an event: sender, reactor or subscriber by event type."""
    event_type = F.col("event_type")
    return (F.when(event_type == "message", F.col("event.message_from"))
            .when(event_type == "reaction", F.col("event.reaction_from"))
            .when(event_type == "subscription", F.col("event.user")))


def located(events: DataFrame) -> DataFrame:
    return events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def nearest_city_events(events: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per located event (repeats kept) with its nearest city and time zone."""
    rows = located(events).select("event_type", F.col("event.message_id").alias("message_id"),
                                  event_user().alias("user_id"), "date", "lat", "lon")
    return with_nearest(rows, city_centres(cities)).select(
        "event_type", "message_id", "user_id", "date", "zone_id", "city", "timezone", "distance_km")


def located_messages(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Located messages with sender, UTC time, id and nearest city.

    Repeated rows stay: no mart built on these rows counts them, and finding them would
    shuffle the message texts.
    """
    msgs = events.where((F.col("event_type") == "message") & F.col("event.message_from").isNotNull()
                        & F.col("event.message_ts").isNotNull() & F.col("lat").isNotNull()
                        & F.col("lon").isNotNull())
    rows = msgs.select(F.col("event.message_from").alias("user_id"), F.col("event.message_id").alias("message_id"),
                       F.col("event.message_ts").try_cast("timestamp").alias("ts"), "lat", "lon")
    rows = rows.where(F.col("ts").isNotNull())
    return with_nearest(rows, city_centres(cities))


def home_city(messages: DataFrame, min_days: int = 27) -> DataFrame:
    """City with the most distinct days inside one unbroken run of active days, if >= min_days.

    Active days are first reduced to distinct (user, day), so the run window holds at most
    one row per day of each user.
    """
    days = messages.select("user_id", F.to_date("ts").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
    city_days = messages.select("user_id", F.to_date("ts").alias("day"), "zone_id", "city").distinct()
    per = city_days.join(runs, ["user_id", "day"]).groupBy("user_id", "run", "zone_id", "city").agg(
        F.count(F.lit(1)).alias("home_days"))
    candidates = per.where(F.col("home_days") >= min_days)
    top = candidates.groupBy("user_id").agg(F.max(F.struct("home_days", "run")).alias("_t")).select(
        "user_id", F.col("_t.home_days").alias("home_days"), F.col("_t.run").alias("run"))
    best = candidates.join(top, ["user_id", "home_days", "run"]).groupBy("user_id", "home_days").agg(
        F.min(F.struct("city", "zone_id")).alias("_b"))
    return best.select("user_id", F.col("_b.zone_id").alias("home_zone_id"), F.col("_b.city").alias("home_city"),
                       F.col("home_days").cast("bigint").alias("home_days"))


VISIT = ["ts", "message_id", "city"]


def _city_changes(visits: DataFrame, period: str) -> DataFrame:
    """``visits`` without those in the same city as the user's visit before, seen within each ``period``."""
    before = F.lag("city").over(Window.partitionBy("user_id", F.date_trunc(period, "ts")).orderBy(*VISIT))
    return visits.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("city"))).drop("_before")


def travel_history(messages: DataFrame) -> DataFrame:
    """Cities in time order (time, then message id) with consecutive repeats collapsed.

    Repeats go within each hour first, so that one busy user's day spreads over many tasks, and
    then within each day over the few visits left. What remains of a user is about as long as
    the result; there only the edges of days are compared.
    """
    changes = _city_changes(_city_changes(messages.select("user_id", *VISIT), "hour"), "day")
    visits = F.col("visits")
    per_user = changes.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(*VISIT))).alias("visits"))
    moved = F.filter(visits, lambda visit, i: (i == 0) | (F.get(visits, i - 1)["city"] != visit["city"]))
    return per_user.select("user_id", F.transform(moved, lambda visit: visit["city"]).alias("travel_array")).select(
        "user_id", F.size("travel_array").cast("int").alias("travel_count"), "travel_array")


def last_message(messages: DataFrame) -> DataFrame:
    last = messages.groupBy("user_id").agg(F.max(F.struct("ts", "message_id", "city", "timezone", "lat", "lon",
                                                          "zone_id")).alias("_l"))
    return last.select("user_id", F.col("_l.ts").alias("ts"), F.col("_l.city").alias("city"),
                       F.col("_l.timezone").alias("timezone"), F.col("_l.lat").alias("lat"),
                       F.col("_l.lon").alias("lon"), F.col("_l.zone_id").alias("zone_id"))


def user_geo_mart(events: DataFrame, cities: DataFrame, min_days: int = 27) -> DataFrame:
    messages = located_messages(events, cities)
    last = last_message(messages)
    homes = home_city(messages, min_days)
    travels = travel_history(messages)
    return (last.join(homes, "user_id", "left").join(travels, "user_id", "left").select(
        F.col("user_id").cast("bigint"), F.col("city").alias("act_city"),
        F.from_utc_timestamp(F.col("ts"), F.col("timezone")).alias("local_time"), "home_city", "travel_count",
        "travel_array"))


def zone_activity(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Per (month, week, zone): weekly and monthly counts by event type and registrations."""
    # Repeated rows count once; a hash stands for the event, so texts are not shuffled to find them.
    rows = located(events).select(
        "event_type", F.col("event.message_from").alias("sender"), F.col("event.message_id").alias("message_id"),
        F.col("event.message_ts").try_cast("timestamp").alias("ts"), "date", "lat", "lon", F.xxhash64("event").alias("content")).distinct()
    placed = with_nearest(rows, city_centres(cities))
    placed = placed.select("*", F.date_trunc("week", "date").cast("date").alias("week"),
                           F.trunc("date", "month").alias("month"))
    firsts = placed.where((F.col("event_type") == "message") & F.col("sender").isNotNull() & F.col("ts").isNotNull())
    reg = firsts.groupBy("sender").agg(F.min(F.struct("ts", "message_id", "zone_id", "week", "month")).alias("_f"))
    reg = reg.select(F.col("_f.zone_id").alias("zone_id"), F.col("_f.week").alias("week"),
                     F.col("_f.month").alias("month"), F.lit("user").alias("event_type"))
    typed = placed.select("zone_id", "week", "month", "event_type").unionByName(reg)
    kinds = {"message": "message", "reaction": "reaction", "subscription": "subscription", "user": "user"}

    def counts(level):
        return typed.groupBy(level, "zone_id").agg(*[
            F.count_if(F.col("event_type") == k).alias(f"{level}_{v}") for k, v in kinds.items()])

    grid = placed.select("month", "week", "zone_id").distinct()
    out = grid.join(counts("week"), ["week", "zone_id"], "left").join(counts("month"), ["month", "zone_id"], "left")
    cols = [f"{lvl}_{v}" for lvl in ("week", "month") for v in kinds.values()]
    return out.select("month", "week", "zone_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                     for c in cols])


def approx_zone_daily_users(events: DataFrame, cities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++) and exact event count per day and zone."""
    rows = located(events).select(event_user().alias("user_id"), "date", "lat", "lon")
    placed = with_nearest(rows.where(F.col("user_id").isNotNull()), city_centres(cities))
    return placed.groupBy("date", "zone_id").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"),
                                                 F.count(F.lit(1)).alias("events"))


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def friend_recommendations(events: DataFrame, cities: DataFrame, as_of=None, radius_km: float = 1.0) -> DataFrame:
    """Pairs sharing a channel, never in contact, whose last positions lie within ``radius_km``.

    Last positions are mapped to 3-D points on the sphere and bucketed into cubes one
    radius wide; a chord is never longer than its arc, so every pair within the radius
    lies in the same or a neighbouring cube. Users meet on cube and channel together, each
    probing its own cube and one of every two opposite neighbours, so a pair is formed once
    per shared channel; then the exact distance and the absence of contact are checked.
    """
    msgs = events.where((F.col("event_type") == "message") & F.col("event.message_from").isNotNull())
    pos = located(msgs).select(
        F.col("event.message_from").alias("user_id"), F.col("event.message_id").alias("message_id"),
        F.col("event.message_ts").try_cast("timestamp").alias("ts"), "lat", "lon").where(F.col("ts").isNotNull())
    last = pos.groupBy("user_id").agg(F.max(F.struct("ts", "message_id", "lat", "lon")).alias("_l")).select(
        "user_id", F.col("_l.lat").alias("lat"), F.col("_l.lon").alias("lon"))
    phi, lmb = F.radians("lat"), F.radians("lon")
    r = F.lit(EARTH_RADIUS_KM)
    pts = last.select("user_id", "lat", "lon",
                      _cell(r * F.cos(phi) * F.cos(lmb), radius_km).alias("cx"),
                      _cell(r * F.cos(phi) * F.sin(lmb), radius_km).alias("cy"),
                      _cell(r * F.sin(phi), radius_km).alias("cz"))
    subs = events.where((F.col("event_type") == "subscription") & F.col("event.user").isNotNull()
                        & F.col("event.subscription_channel").isNotNull()).select(
        F.col("event.user").alias("user_id"), F.col("event.subscription_channel").alias("channel")).distinct()
    placed = pts.join(subs, "user_id")
    # The user's own cube and the 13 neighbours that come after it in (x, y, z) order.
    steps = [s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, ("dx", "dy", "dz"))]) for s in steps])
    probes = placed.select("user_id", "lat", "lon", "channel", F.explode(offsets).alias("o"), "cx", "cy", "cz").select(
        F.col("user_id").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "channel", (F.col("o") == F.struct(F.lit(0), F.lit(0), F.lit(0))).alias("same"),
        *[(F.col(f"c{x}") + F.col(f"o.d{x}")).alias(f"c{x}") for x in "xyz"])
    others = placed.select(F.col("user_id").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "channel", "cx", "cy", "cz")
    first = F.col("a") < F.col("b")
    near = probes.join(others, ["channel", "cx", "cy", "cz"]).where((~F.col("same") & (F.col("a") != F.col("b"))) | (F.col("same") & first)).where(
        haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= F.lit(radius_km))
    sharing = near.select(F.least("a", "b").alias("user_left"), F.greatest("a", "b").alias("user_right"),
                          F.when(first, F.col("lat_a")).otherwise(F.col("lat_b")).alias("lat_l"),
                          F.when(first, F.col("lon_a")).otherwise(F.col("lon_b")).alias("lon_l")).distinct()
    contact = msgs.where(F.col("event.message_to").isNotNull()).select(
        F.least("event.message_from", "event.message_to").alias("user_left"),
        F.greatest("event.message_from", "event.message_to").alias("user_right")).distinct()
    pairs = sharing.join(contact, ["user_left", "user_right"], "left_anti")
    if as_of is None:
        stamp = events.where(F.col("event_type") == "message").agg(
            F.max(F.col("event.message_ts").try_cast("timestamp")).alias("as_of"))
    else:
        stamp = events.sparkSession.range(1).select(F.lit(str(as_of)).cast("timestamp").alias("as_of"))
    zoned = with_nearest(pairs.select("user_left", "user_right", "lat_l", "lon_l"), city_centres(cities),
                         "lat_l", "lon_l")
    return zoned.crossJoin(F.broadcast(stamp)).select(
        F.col("user_left").cast("bigint"), F.col("user_right").cast("bigint"),
        F.col("as_of").alias("processed_dttm"), "zone_id",
        F.from_utc_timestamp(F.col("as_of"), F.col("timezone")).alias("local_time"))


def write_partitions(events: DataFrame, counts: DataFrame, target: str, rows_per_file: int = 1_000_000) -> None:
    """Replace the (date, event_type) partitions that ``events`` has rows for; ``counts`` holds their ``rows``."""
    files = counts.select("date", "event_type",
                          F.greatest(F.ceil(F.col("rows") / F.lit(rows_per_file)), F.lit(1)).alias("_files"))
    salted = events.join(broadcast_if_small(files), events["date"].eqNullSafe(files["date"])
                           & events["event_type"].eqNullSafe(files["event_type"])).drop(
        files["date"], files["event_type"])
    salt = F.pmod(F.xxhash64(*events.columns), F.col("_files"))
    (salted.repartition("date", "event_type", salt).drop("_files").sortWithinPartitions("date", "event_type")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "event_type").parquet(target))


def empty_partition(events: DataFrame, target: str, date, event_type: str | None) -> None:
    """Leave a partition of the lake without rows."""
    escape = events.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    name = escape(event_type) if event_type is not None else "__HIVE_DEFAULT_PARTITION__"
    events.drop("date", "event_type").limit(0).write.mode("overwrite").parquet(f"{target.rstrip('/')}/date={date}/event_type={name}")


def repartition_lake(events: DataFrame, target: str, days: list | None = None, rows_per_file: int = 1_000_000
                     ) -> DataFrame:
    """Write the selected dates under date/event_type partitions, replacing only those dates.

    Each (date, event_type) gets as many writer tasks as its row count needs at
    ``rows_per_file`` rows per file, from a small per-partition count table, so a heavy
    day is split over many tasks while a light one stays a single file. Dynamic
    overwrite leaves dates outside the selection untouched, so reruns are idempotent.
    Returns row and located counts per (date, event_type) of the selected input.
    """
    selected = events
    if days is not None:
        selected = events.where(F.col("date").isin([F.lit(str(d)).cast("date") for d in days]))
    # A small table that the writer, the clean-up and the caller read.
    counts = cut_lineage(selected.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located")))
    write_partitions(selected, counts, target, rows_per_file)
    _clear_stale_types(events, target, counts, days or [])
    return counts


def _clear_stale_types(events: DataFrame, target: str, written: DataFrame, days: list) -> None:
    """Empty the partitions of written dates, and of ``days``, whose event type the new input no longer has."""
    spark = events.sparkSession
    lake = spark.read.schema(events.schema).parquet(target).select("date", "event_type").distinct()
    dates = written.select("date").unionByName(spark.createDataFrame([(str(d),) for d in days], "day string").select(F.col("day").cast("date").alias("date")))
    stale = without_keys(lake.join(dates.distinct(), "date", "left_semi"), written, ["date", "event_type"])
    for row in stale.collect():
        empty_partition(events, target, row.date, row.event_type)


# --- jobs over a source folder -------------------------------------------------------------

def _inputs(spark, source_dir):
    return read_table(spark, source_dir, "geo_events"), read_table(spark, source_dir, "geo_cities")


def event_nearest_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_city_events(*_inputs(spark, source_dir))


def user_home_city_job(spark: SparkSession, source_dir: str, min_days: int = 27) -> DataFrame:
    h = home_city(located_messages(*_inputs(spark, source_dir)), min_days)
    return h.select(F.col("user_id").cast("bigint"), "home_zone_id", "home_city", "home_days")


def user_travel_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = travel_history(located_messages(*_inputs(spark, source_dir)))
    return t.select(F.col("user_id").cast("bigint"), "travel_count", "travel_array")


def user_geo_mart_job(spark: SparkSession, source_dir: str, min_days: int = 27) -> DataFrame:
    return user_geo_mart(*_inputs(spark, source_dir), min_days)


def zone_activity_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_activity(*_inputs(spark, source_dir))


def approx_zone_daily_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_zone_daily_users(*_inputs(spark, source_dir))


def friend_recommendations_job(spark: SparkSession, source_dir: str, as_of=None, radius_km: float = 1.0
                               ) -> DataFrame:
    return friend_recommendations(*_inputs(spark, source_dir), as_of, radius_km)


def lake_target(spark: SparkSession, source_dir: str, name: str) -> str:
    return job_folder(spark, source_dir, name)


def event_lake_repartition_job(spark: SparkSession, source_dir: str, days: list | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "geo_events")
    return repartition_lake(events, lake_target(spark, source_dir, "geo_events_by_date"), days)


# DuckDB statements of the same results, used by the tests. The friend pairs are found
# by brute force over all user pairs, independent of the grid join.
_CITIES_SQL = """
  SELECT id AS zone_id, city, timezone, CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS clat,
         CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS clon FROM geo_cities
"""


def _hav_sql(a_lat, a_lon, b_lat, b_lon):
    return (f"2 * 6371.0 * asin(least(sqrt(pow(sin((radians({b_lat}) - radians({a_lat})) / 2), 2) + "
            f"cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin((radians({b_lon}) - radians({a_lon})) / 2), 2)),"
            f" 1.0))")


EVENT_NEAREST_CITY_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM geo_events WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS ({_CITIES_SQL}),
d AS (SELECT rid, zone_id, city, timezone, {_hav_sql('lat', 'lon', 'clat', 'clon')} AS dist FROM e CROSS JOIN c),
best AS (SELECT rid, arg_min(zone_id, (dist, zone_id)) AS zone_id, min(dist) AS distance_km FROM d GROUP BY rid)
SELECT e.event_type, e.event.message_id AS message_id,
       CASE e.event_type WHEN 'message' THEN e.event.message_from WHEN 'reaction' THEN e.event.reaction_from
            WHEN 'subscription' THEN e.event."user" END AS user_id,
       e.date, best.zone_id, c.city, c.timezone, best.distance_km
FROM e JOIN best USING (rid) JOIN c USING (zone_id)
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH msgs AS (SELECT * FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL),
pos AS (SELECT event.message_from AS u, arg_max(lat, (TRY_CAST(event.message_ts AS TIMESTAMP), event.message_id)) AS lat,
               arg_max(lon, (TRY_CAST(event.message_ts AS TIMESTAMP), event.message_id)) AS lon
        FROM msgs WHERE lat IS NOT NULL AND lon IS NOT NULL AND TRY_CAST(event.message_ts AS TIMESTAMP) IS NOT NULL
        GROUP BY 1),
subs AS (SELECT DISTINCT event."user" AS u, event.subscription_channel AS ch FROM geo_events
         WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL),
shared AS (SELECT DISTINCT a.u AS l, b.u AS r FROM subs a JOIN subs b ON a.ch = b.ch AND a.u < b.u),
contact AS (SELECT DISTINCT least(event.message_from, event.message_to) AS l, greatest(event.message_from, event.message_to) AS r
            FROM msgs WHERE event.message_to IS NOT NULL),
pairs AS (SELECT s.l, s.r, pl.lat, pl.lon FROM shared s JOIN pos pl ON pl.u = s.l JOIN pos pr ON pr.u = s.r
          WHERE {_hav_sql('pl.lat', 'pl.lon', 'pr.lat', 'pr.lon')} <= 1.0
            AND NOT EXISTS (SELECT 1 FROM contact c WHERE c.l = s.l AND c.r = s.r)),
c AS ({_CITIES_SQL}),
z AS (SELECT l, r, arg_min(zone_id, ({_hav_sql('lat', 'lon', 'clat', 'clon')}, zone_id)) AS zone_id
      FROM pairs CROSS JOIN c GROUP BY l, r),
stamp AS (SELECT max(TRY_CAST(event.message_ts AS TIMESTAMP)) AS t FROM msgs)
SELECT z.l AS user_left, z.r AS user_right, stamp.t AS processed_dttm, z.zone_id
FROM z, stamp
"""

USER_TRAVEL_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
           AND event.message_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
e AS (SELECT row_number() OVER () AS rid, event.message_from AS user_id, event.message_id AS message_id,
             TRY_CAST(event.message_ts AS TIMESTAMP) AS ts, lat, lon FROM m),
c AS ({_CITIES_SQL}),
best AS (SELECT rid, arg_min(city, ({_hav_sql('lat', 'lon', 'clat', 'clon')}, zone_id)) AS city
         FROM e CROSS JOIN c GROUP BY rid),
seq AS (SELECT user_id, ts, message_id, city,
               lag(city) OVER (PARTITION BY user_id ORDER BY ts, message_id) AS prev
        FROM e JOIN best USING (rid) WHERE ts IS NOT NULL)
SELECT user_id, CAST(count(*) AS INTEGER) AS travel_count, list(city ORDER BY ts, message_id) AS travel_array
FROM seq WHERE prev IS DISTINCT FROM city GROUP BY user_id
"""


def duplicate_report(events: DataFrame) -> DataFrame:
    """Lake rows stored more than once: one row per repeated row with its copy count and surplus.

    The whole row is the grouping key; partial aggregation counts copies map-side, so a
    heavily repeated row costs one counter per partition before the shuffle.
    """
    cols = events.columns
    counted = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counted.select(F.col("date"), "event_type", F.col("event.message_id").alias("message_id"),
                          event_user().alias("user_id"), "copies", (F.col("copies") - 1).alias("surplus"))


def lake_duplicate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_report(read_table(spark, source_dir, "geo_events"))


LAKE_DUPLICATE_REPORT_SQL = """
SELECT "date", event_type, event.message_id AS message_id,
       CASE event_type WHEN 'message' THEN event.message_from WHEN 'reaction' THEN event.reaction_from
            WHEN 'subscription' THEN event."user" END AS user_id,
       copies, copies - 1 AS surplus
FROM (SELECT event, event_type, lat, lon, "date", count(*) AS copies FROM geo_events
      GROUP BY event, event_type, lat, lon, "date" HAVING count(*) > 1)
"""

_LOCATED_MESSAGES_SQL = f"""
  WITH m AS (SELECT DISTINCT * FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
             AND event.message_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
  e AS (SELECT row_number() OVER () AS rid, event.message_from AS user_id, event.message_id AS message_id,
               TRY_CAST(event.message_ts AS TIMESTAMP) AS ts, lat, lon FROM m),
  c AS ({_CITIES_SQL}),
  best AS (SELECT rid, arg_min(zone_id, ({_hav_sql('lat', 'lon', 'clat', 'clon')}, zone_id)) AS zone_id
           FROM e CROSS JOIN c GROUP BY rid)
  SELECT e.*, best.zone_id, c.city FROM e JOIN best USING (rid) JOIN c USING (zone_id) WHERE ts IS NOT NULL
"""

USER_HOME_CITY_SQL = f"""
WITH msg AS ({_LOCATED_MESSAGES_SQL}),
days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM msg),
runs AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
         FROM days),
cd AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, zone_id, city FROM msg),
per AS (SELECT user_id, run, zone_id, city, count(*) AS home_days FROM cd JOIN runs USING (user_id, day)
        GROUP BY ALL HAVING count(*) >= 27),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY home_days DESC, run DESC, city, zone_id) AS rn
           FROM per)
SELECT user_id, zone_id AS home_zone_id, city AS home_city, home_days FROM ranked WHERE rn = 1
"""

ZONE_ACTIVITY_MART_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM geo_events
           WHERE lat IS NOT NULL AND lon IS NOT NULL)),
c AS ({_CITIES_SQL}),
best AS (SELECT rid, arg_min(zone_id, ({_hav_sql('lat', 'lon', 'clat', 'clon')}, zone_id)) AS zone_id
         FROM e CROSS JOIN c GROUP BY rid),
p AS (SELECT e.event_type, e.event.message_from AS sender, e.event.message_id AS message_id,
             TRY_CAST(e.event.message_ts AS TIMESTAMP) AS ts, best.zone_id,
             CAST(date_trunc('week', e."date") AS DATE) AS week, CAST(date_trunc('month', e."date") AS DATE) AS month
      FROM e JOIN best USING (rid)),
reg AS (SELECT arg_min(zone_id, (ts, message_id)) AS zone_id, arg_min(week, (ts, message_id)) AS week,
               arg_min(month, (ts, message_id)) AS month, 'user' AS event_type
        FROM p WHERE event_type = 'message' AND sender IS NOT NULL AND ts IS NOT NULL GROUP BY sender),
t AS (SELECT zone_id, week, month, event_type FROM p UNION ALL SELECT zone_id, week, month, event_type FROM reg),
w AS (SELECT week, zone_id, count(*) FILTER (WHERE event_type = 'message') AS week_message,
             count(*) FILTER (WHERE event_type = 'reaction') AS week_reaction,
             count(*) FILTER (WHERE event_type = 'subscription') AS week_subscription,
             count(*) FILTER (WHERE event_type = 'user') AS week_user FROM t GROUP BY ALL),
mo AS (SELECT month, zone_id, count(*) FILTER (WHERE event_type = 'message') AS month_message,
              count(*) FILTER (WHERE event_type = 'reaction') AS month_reaction,
              count(*) FILTER (WHERE event_type = 'subscription') AS month_subscription,
              count(*) FILTER (WHERE event_type = 'user') AS month_user FROM t GROUP BY ALL),
g AS (SELECT DISTINCT month, week, zone_id FROM p)
SELECT g.month, g.week, g.zone_id, coalesce(week_message, 0), coalesce(week_reaction, 0),
       coalesce(week_subscription, 0), coalesce(week_user, 0), coalesce(month_message, 0),
       coalesce(month_reaction, 0), coalesce(month_subscription, 0), coalesce(month_user, 0)
FROM g LEFT JOIN w USING (week, zone_id) LEFT JOIN mo USING (month, zone_id)
"""

EVENT_LAKE_REPARTITION_SQL = """
SELECT "date", event_type, count(*) AS "rows", count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located
FROM geo_events GROUP BY ALL
"""

USER_GEO_MART_SQL = f"""
WITH msg AS ({_LOCATED_MESSAGES_SQL}),
c AS ({_CITIES_SQL}),
last AS (SELECT user_id, arg_max(ts, (ts, message_id)) AS ts, arg_max(zone_id, (ts, message_id)) AS zone_id
         FROM msg GROUP BY user_id),
home AS ({USER_HOME_CITY_SQL}),
travel AS ({USER_TRAVEL_HISTORY_SQL})
SELECT last.user_id, c.city AS act_city, timezone(c.timezone, timezone('UTC', last.ts)) AS local_time,
       home.home_city, travel.travel_count, travel.travel_array
FROM last JOIN c USING (zone_id) LEFT JOIN home USING (user_id) LEFT JOIN travel USING (user_id)
"""
