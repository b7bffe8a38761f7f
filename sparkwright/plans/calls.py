"""Call-centre warehouse: raw JSON batches to a call star schema and period marts.

Raw batches hold a JSON array of calls each. They are parsed once with an explicit
schema, flags are read from their many spellings, three dictionaries get dense ids, and
the fact carries date and time keys. The marts each take one pruned pass over the fact
with conditional counts; "now" is a parameter (default: the latest call), never the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.text import flag_as_int, parse_flag
from sparkwright.functions.time import date_key, day_name, month_name, timestamp_from_keys, week_start_sunday
from sparkwright.operators.joins import broadcast_if_small
from sparkwright.operators.ranking import dense_ids
from sparkwright.operators.stored import publish
from sparkwright.session import job_folder
from sparkwright.sources.tables import read_table

CALL_FIELDS = ["datetime", "caller_number", "operator", "receiver_number", "caller_name", "call_duration",
               "call_answered", "call_result", "ad_channel", "outgoing_call", "outgoing_call_duration"]
CALL_ARRAY = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in CALL_FIELDS]))

# First id of each call dictionary.
DICTIONARY_STARTS = {"operator": 0, "caller_name": 9, "ad_channel": 19}


def loaded_on(ts: Column, day) -> Column:
    """Whether ``ts`` lies on ``day``; always true without one."""
    if day is None:
        return F.lit(True)
    start = F.lit(str(day)).cast("date")
    return (ts >= start.cast("timestamp_ntz")) & (ts < F.date_add(start, 1).cast("timestamp_ntz"))


def _with_parsed(raw: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("raw_data"), CALL_ARRAY)
    is_array = F.ltrim(F.col("raw_data")).startswith("[")
    good = is_array & parsed.isNotNull() & ~F.exists(parsed, lambda c: c.isNull())
    return raw.withColumn("_calls", parsed).withColumn("_good", F.coalesce(good, F.lit(False)))


def parse_calls(raw: DataFrame, day=None) -> DataFrame:
    """Typed call rows of raw batches loaded on ``day`` (all days when None)."""
    batches = _with_parsed(raw.where(loaded_on(F.col("load_timestamp"), day)))
    calls = batches.where("_good").select(F.col("id").alias("raw_id"), F.inline("_calls"))
    ts = F.try_to_timestamp(F.col("datetime"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return calls.select(
        "raw_id",
        F.to_date(ts).alias("call_date"),
        F.date_format(ts, "HH:mm:ss").alias("call_time"),
        "caller_number", "operator", "receiver_number", "caller_name",
        F.col("call_duration").try_cast("int").alias("call_duration"),
        parse_flag(F.col("call_answered")).alias("call_answered"),
        parse_flag(F.col("call_result")).alias("call_result"),
        "ad_channel",
        parse_flag(F.col("outgoing_call")).alias("outgoing_call"),
        F.col("outgoing_call_duration").try_cast("int").alias("outgoing_call_duration"),
    )


def quarantine_batches(raw: DataFrame, day=None) -> DataFrame:
    """Raw batches of ``day`` whose payload is not a JSON array of objects."""
    batches = _with_parsed(raw.where(loaded_on(F.col("load_timestamp"), day)))
    return batches.where(~F.col("_good")).drop("_calls", "_good")


def mark_processed(raw: DataFrame, day=None) -> DataFrame:
    """New status of every raw batch after parsing ``day`` (default: the latest load day).

    Unparseable batches become 'error' with a message; batches holding a call of ``day``
    become 'processed'; the rest keep their status and message.
    """
    batches = _with_parsed(raw)
    if day is None:
        chosen = raw.agg(F.max(F.to_date("load_timestamp")).alias("_day"))
    else:
        chosen = raw.sparkSession.range(1).select(F.lit(str(day)).cast("date").alias("_day"))
    batches = batches.crossJoin(F.broadcast(chosen))
    has_day = F.coalesce(F.exists(F.col("_calls"), lambda c: F.to_date(
        F.try_to_timestamp(c["datetime"], F.lit("yyyy-MM-dd HH:mm:ss"))) == F.col("_day")), F.lit(False))
    return batches.select(
        "id",
        F.when(~F.col("_good"), F.lit("error"))
        .when(has_day, F.lit("processed"))
        .otherwise(F.col("processing_status")).alias("processing_status"),
        F.when(~F.col("_good"), F.lit("raw_data is not a JSON array of call objects"))
        .otherwise(F.col("error_message")).alias("error_message"),
    )


def call_dictionaries(calls: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Operator, caller-name and ad-channel dictionaries with dense ids from fixed offsets.

    Existing values keep their ids; new values continue after the dictionary's maximum
    id, in byte order of the value.
    """
    values = None
    for dictionary in DICTIONARY_STARTS:
        part = calls.select(F.lit(dictionary).alias("dictionary"), F.col(dictionary).alias("name"))
        values = part if values is None else values.unionByName(part)
    values = values.where(F.col("name").isNotNull()).distinct()
    starts = F.create_map(*[x for k, v in DICTIONARY_STARTS.items() for x in (F.lit(k), F.lit(v))])
    if existing is None:
        existing = values.sparkSession.createDataFrame([], "dictionary string, id bigint, name string")
    new = values.join(existing.select("dictionary", "name"), ["dictionary", "name"], "left_anti")
    base = existing.groupBy("dictionary").agg((F.max("id") + 1).alias("_next"))
    numbered = dense_ids(new, [F.col("dictionary"), F.col("name")], "_pos", start=1)
    first_pos = numbered.groupBy("dictionary").agg(F.min("_pos").alias("_first"))
    added = (
        numbered.join(F.broadcast(first_pos), "dictionary")
        .join(F.broadcast(base), "dictionary", "left")
        .select(
            "dictionary",
            (F.coalesce(F.col("_next"), starts[F.col("dictionary")]) + F.col("_pos") - F.col("_first"))
            .cast("bigint").alias("id"),
            "name",
        )
    )
    return existing.select("dictionary", "id", "name").unionByName(added)


def date_dimension(bounds: DataFrame, key_style: str = "yyyymmdd") -> DataFrame:
    """One row per day between ``bounds.start`` and ``bounds.end`` (one-row frame)."""
    days = bounds.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date"), "start")
    if key_style == "sequence":
        key = (F.datediff(F.col("date"), F.col("start")) + 1).cast("int")
    else:
        key = date_key(F.col("date"))
    return days.select(
        key.alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name(F.col("date")).alias("month_name"),
        F.dayofmonth("date").alias("day"),
        (F.weekday("date") + 1).alias("day_of_week"),
        day_name(F.col("date")).alias("day_name"),
        F.weekofyear("date").alias("week_of_year"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def time_dimension(spark: SparkSession, key_style: str = "hhmmss") -> DataFrame:
    """All 86,400 seconds of a day with 24- and 12-hour forms."""
    sec = spark.range(0, 86400).select(F.col("id").cast("int").alias("s"))
    h, m, s = (F.col("s") / 3600).cast("int"), (F.col("s") / 60 % 60).cast("int"), (F.col("s") % 60).cast("int")
    key = F.col("s") if key_style == "second" else h * 10000 + m * 100 + s
    return sec.select(
        key.cast("int").alias("time_id"),
        F.format_string("%02d:%02d:%02d", h, m, s).alias("time_text"),
        h.alias("hour_24"),
        F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12).alias("hour_12"),
        m.alias("minute"),
        s.alias("second"),
        F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")).alias("am_pm"),
    )


def call_measures(calls: DataFrame) -> DataFrame:
    """Calls with date and time keys, 0 for missing durations and 1/0 flags: the fact without dictionary ids."""
    return calls.select(
        "raw_id",
        date_key(F.col("call_date")).alias("date_id"),
        F.regexp_replace(F.col("call_time"), ":", "").cast("int").alias("time_id"),
        "caller_number", "receiver_number", "operator", "caller_name",
        F.col("ad_channel").alias("ad_channel_name"),
        F.coalesce(F.col("call_duration"), F.lit(0)).alias("call_duration"),
        flag_as_int(F.col("call_answered")).alias("call_answered"),
        flag_as_int(F.col("call_result")).alias("call_result"),
        flag_as_int(F.col("outgoing_call")).alias("outgoing_call"),
        F.coalesce(F.col("outgoing_call_duration"), F.lit(0)).alias("outgoing_call_duration"),
    )


def call_fact(calls: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Fact rows: the call measures with the ids of operator, caller name and ad channel."""

    def ids(dictionary: str, column: str) -> DataFrame:
        return broadcast_if_small(dictionaries.where(F.col("dictionary") == dictionary).select(
            F.col("name").alias(column), F.col("id").alias(f"{dictionary}_id")))

    return (call_measures(calls)
            .join(ids("operator", "operator"), "operator", "left")
            .join(ids("caller_name", "caller_name"), "caller_name", "left")
            .join(ids("ad_channel", "ad_channel_name"), "ad_channel_name", "left")
            .select("raw_id", "date_id", "time_id", "caller_number", "receiver_number", "operator_id", "caller_name_id", "ad_channel_id",
                    "ad_channel_name", "call_duration", "call_answered", "call_result", "outgoing_call", "outgoing_call_duration"))


def _fact_with_time(fact: DataFrame) -> DataFrame:
    return fact.withColumn("call_ts", timestamp_from_keys(F.col("date_id"), F.col("time_id")))


def _as_of_frame(fact: DataFrame, as_of) -> DataFrame:
    """One-row frame with column ``as_of``: the given time, or the latest call time."""
    if as_of is not None:
        return fact.sparkSession.range(1).select(F.lit(str(as_of)).cast("timestamp_ntz").alias("as_of"))
    return _fact_with_time(fact).agg(F.max("call_ts").alias("as_of"))


def _pct_change(current: Column, previous: Column) -> Column:
    return F.round(F.try_divide((current - previous) * 100.0, previous.cast("double")), 2)


# Grain of each period mart and the shift back to the period it is compared with.
PERIOD_MARTS = [("hour", "1 day"), ("hour", "7 days"), ("day", "7 days"), ("week", "7 days"), ("month", "1 month")]


def _period_start(grain: str, time: Column) -> Column:
    """Start of the interval holding ``time``; weeks start on Sunday."""
    start = week_start_sunday(F.to_date(time)) if grain == "week" else F.date_trunc(grain, time)
    return start.cast("timestamp_ntz")


def period_comparison(fact: DataFrame, as_of=None, marts: list[tuple[str, str]] = PERIOD_MARTS) -> DataFrame:
    """Calls in the period holding ``as_of`` against the period ``shift`` earlier: one row per mart.

    All marts are counted in one pass over the fact and always have a row.
    """
    periods = []
    for grain, shift in marts:
        start = _period_start(grain, F.col("as_of"))
        back, length = F.expr(f"INTERVAL {shift}"), F.expr(f"INTERVAL 1 {grain}")
        periods.append(F.struct(F.lit(grain).alias("grain"), F.lit(shift).alias("shift"), start.alias("start"), (start + length).alias("end"),
                                (start - back).alias("previous_start"), (start - back + length).alias("previous_end")))
    bounds = _as_of_frame(fact, as_of).select(*[p.alias(f"p{i}") for i, p in enumerate(periods)])
    time = F.col("call_ts")
    counts = []
    for i in range(len(marts)):
        counts += [F.count_if((time >= F.col(f"p{i}.start")) & (time < F.col(f"p{i}.end"))).alias(f"current{i}"),
                   F.count_if((time >= F.col(f"p{i}.previous_start")) & (time < F.col(f"p{i}.previous_end"))).alias(f"previous{i}")]
    counted = _fact_with_time(fact).select("call_ts").crossJoin(F.broadcast(bounds)).agg(*counts)
    rows = F.array(*[F.struct(f"p{i}.grain", f"p{i}.shift", F.col(f"p{i}.start").cast("timestamp").alias("period_start"),
                              F.col(f"current{i}").alias("current_count"), F.col(f"previous{i}").alias("previous_count"),
                              _pct_change(F.col(f"current{i}"), F.col(f"previous{i}")).alias("change_pct")) for i in range(len(marts))])
    return bounds.crossJoin(F.broadcast(counted)).select(F.inline(rows))


def monthly_counts(fact: DataFrame, as_of=None) -> DataFrame:
    """Calls per month of the year holding ``as_of``, months in calendar order."""
    year = _as_of_frame(fact, as_of).select(F.year("as_of").alias("_year"))
    calls = _fact_with_time(fact).select(F.year("call_ts").alias("year"), F.month("call_ts").alias("month"))
    counted = calls.join(F.broadcast(year), F.col("year") == F.col("_year")).groupBy("year", "month").count()
    return counted.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        month_name(F.make_date(F.col("year"), F.col("month"), F.lit(1))).alias("month_name"),
        F.col("count").alias("calls"),
    ).orderBy("year", "month")


def year_over_year(fact: DataFrame, as_of=None) -> DataFrame:
    """Each month of ``as_of``'s year against the same month a year earlier."""
    year = _as_of_frame(fact, as_of).select(F.year("as_of").alias("_year"))
    calls = _fact_with_time(fact).select(F.year("call_ts").alias("y"), F.month("call_ts").alias("month"))
    scoped = calls.join(F.broadcast(year), (F.col("y") == F.col("_year")) | (F.col("y") == F.col("_year") - 1))
    counts = scoped.groupBy("month").agg(
        F.count_if(F.col("y") == F.col("_year")).alias("current_count"),
        F.count_if(F.col("y") == F.col("_year") - 1).alias("previous_count"),
    )
    cur, prv = F.col("current_count"), F.col("previous_count")
    return counts.select(
        F.col("month").cast("int"), cur, prv,
        F.when(prv == 0, F.lit(100.0)).otherwise(_pct_change(cur, prv)).alias("change_pct"),
    )


def _month_days(as_of_frame: DataFrame) -> DataFrame:
    first = F.trunc(F.col("as_of"), "month")
    return as_of_frame.select(F.explode(F.sequence(first, F.last_day(F.col("as_of")))).alias("day"))


def missed_and_callbacks(fact: DataFrame, as_of=None) -> DataFrame:
    """Every day of ``as_of``'s month: missed non-spam calls and those called back."""
    days = _month_days(_as_of_frame(fact, as_of))
    calls = fact.select(
        F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("day"),
        "call_answered", "outgoing_call", "ad_channel_name")
    missed = (F.col("call_answered") == 0) & ~F.coalesce(F.col("ad_channel_name") == "spam", F.lit(False))
    counts = calls.join(F.broadcast(days), "day", "left_semi").groupBy("day").agg(
        F.count_if(missed).alias("missed"),
        F.count_if(missed & (F.col("outgoing_call") == 1)).alias("callbacks"))
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("missed", F.lit(0)).cast("bigint").alias("missed"),
        F.coalesce("callbacks", F.lit(0)).cast("bigint").alias("callbacks"))


def daily_bookings_comparison(fact: DataFrame, as_of=None) -> DataFrame:
    """Bookings per day of ``as_of``'s month against the same day of the previous month."""
    as_of_frame = _as_of_frame(fact, as_of).select(
        F.trunc(F.col("as_of"), "month").alias("_cur"), F.add_months(F.trunc(F.col("as_of"), "month"), -1).alias("_prev"))
    bookings = fact.where((F.col("call_answered") == 1) & (F.col("call_result") == 1)).select(
        F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("d"))
    scoped = bookings.crossJoin(F.broadcast(as_of_frame)).where(
        (F.trunc(F.col("d"), "month") == F.col("_cur")) | (F.trunc(F.col("d"), "month") == F.col("_prev")))
    per_day = scoped.groupBy(
        F.when(F.trunc(F.col("d"), "month") == F.col("_cur"), F.lit("cur")).otherwise(F.lit("prev")).alias("which"),
        F.dayofmonth("d").alias("dom"), "_cur").count()
    cur = per_day.where(F.col("which") == "cur").select("dom", "_cur", F.col("count").alias("current_count"))
    prev = per_day.where(F.col("which") == "prev").select("dom", F.col("count").alias("previous_count"))
    return cur.join(prev, "dom", "left").select(
        F.make_date(F.year("_cur"), F.month("_cur"), F.col("dom")).alias("day"),
        F.col("current_count").cast("bigint"),
        F.coalesce(F.col("previous_count"), F.lit(0)).cast("bigint").alias("previous_count"),
    )


def duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per operator: exact call count and approximate p50, p90, p99 of call duration.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a heavy operator never holds its durations in one task; the rank error is
    1/accuracy and every reported value is an observed duration.
    """
    valid = calls.where(F.col("operator").isNotNull() & F.col("call_duration").isNotNull())
    q = F.percentile_approx("call_duration", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("operator").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q")).select(
        "operator", "calls",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"))


# --- jobs over a source folder -------------------------------------------------------------

def _raw(spark, source_dir):
    return read_table(spark, source_dir, "raw_calls")


def calls_parse_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    return parse_calls(_raw(spark, source_dir), day)


def calls_mark_processed_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Status after parsing ``day``; by default the latest load day."""
    return mark_processed(_raw(spark, source_dir), day)


def call_dictionaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_dictionaries(parse_calls(_raw(spark, source_dir)))


def date_dimension_job(spark: SparkSession, source_dir: str, start=None, end=None,
                       key_style: str = "yyyymmdd") -> DataFrame:
    calls = parse_calls(_raw(spark, source_dir))
    bounds = calls.agg(F.min("call_date").alias("start"), F.max("call_date").alias("end"))
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(str(start)).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(str(end)).cast("date"))
    return date_dimension(bounds, key_style)


def call_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    calls = parse_calls(_raw(spark, source_dir))
    return call_fact(calls, call_dictionaries(calls))


def _measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_measures(parse_calls(_raw(spark, source_dir)))


def calls_period_comparison_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The five period marts, published as one stored table."""
    return publish(period_comparison(_measures(spark, source_dir), as_of), job_folder(spark, source_dir, "calls_period_comparison"))


def calls_monthly_counts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return monthly_counts(_measures(spark, source_dir), as_of)


def calls_year_over_year_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return year_over_year(_measures(spark, source_dir), as_of)


def missed_calls_and_callbacks_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return missed_and_callbacks(_measures(spark, source_dir), as_of)


def daily_bookings_comparison_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return daily_bookings_comparison(_measures(spark, source_dir), as_of)


def approx_call_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duration_quantiles(parse_calls(_raw(spark, source_dir)))


COPY_COLUMNS = ["raw_id", "date_id", "time_id", "operator_id", "ad_channel_id", "call_duration", "call_answered"]


def copy_fact_day(fact: DataFrame, target: str, day=None, batch_rows: int = 1000) -> DataFrame:
    """Copy one day of the fact into ``target`` (partitioned by date_id), replacing that day.

    The day's partition folder is overwritten by path, so the day is cleared even when
    the copy is empty and other days are never touched; files hold at most
    ``batch_rows`` rows each. Returns the day read back from the target, with the day
    filter pushed to the partition listing.
    """
    if day is None:
        day_id = fact.agg(F.max("date_id")).first()[0]
    else:
        day_id = int(str(day).replace("-", ""))
    rows = fact.where(F.col("date_id") == F.lit(day_id)).select(*COPY_COLUMNS)
    (rows.drop("date_id").write.mode("overwrite").option("maxRecordsPerFile", batch_rows)
     .parquet(f"{target.rstrip('/')}/date_id={day_id}"))
    copied = fact.sparkSession.read.parquet(target).where(F.col("date_id") == F.lit(day_id))
    return copied.select(*COPY_COLUMNS)


def call_fact_daily_copy_job(spark: SparkSession, source_dir: str, day=None, target: str | None = None
                             ) -> DataFrame:
    if target is None:
        target = job_folder(spark, source_dir, "call_fact_copy")
    return copy_fact_day(call_fact_job(spark, source_dir), target, day)


# DuckDB statements of the same results, used by the tests.
CALLS_PARSE_SQL = """
WITH b AS (
  SELECT id, from_json(raw_data, '["JSON"]') AS arr FROM raw_calls
  WHERE json_valid(raw_data) AND json_type(raw_data) = 'ARRAY'),
good AS (SELECT id, arr FROM b WHERE len(list_filter(arr, lambda x: json_type(x) <> 'OBJECT')) = 0),
e AS (SELECT id, unnest(arr) AS j FROM good),
t AS (SELECT id, j, TRY_STRPTIME(j->>'datetime', '%Y-%m-%d %H:%M:%S') AS ts FROM e)
SELECT id AS raw_id, CAST(ts AS DATE) AS call_date, strftime(ts, '%H:%M:%S') AS call_time,
  j->>'caller_number' AS caller_number, j->>'operator' AS operator, j->>'receiver_number' AS receiver_number,
  j->>'caller_name' AS caller_name, TRY_CAST(j->>'call_duration' AS INTEGER) AS call_duration,
  CASE WHEN j->>'call_answered' IN ('true','t','1','yes','on') THEN true
       WHEN j->>'call_answered' IN ('false','f','0','no','off') THEN false END AS call_answered,
  CASE WHEN j->>'call_result' IN ('true','t','1','yes','on') THEN true
       WHEN j->>'call_result' IN ('false','f','0','no','off') THEN false END AS call_result,
  j->>'ad_channel' AS ad_channel,
  CASE WHEN j->>'outgoing_call' IN ('true','t','1','yes','on') THEN true
       WHEN j->>'outgoing_call' IN ('false','f','0','no','off') THEN false END AS outgoing_call,
  TRY_CAST(j->>'outgoing_call_duration' AS INTEGER) AS outgoing_call_duration
FROM t
"""

CALL_DICTIONARIES_SQL = f"""
WITH c AS ({CALLS_PARSE_SQL}),
v AS (SELECT DISTINCT 'operator' AS dictionary, operator AS name FROM c WHERE operator IS NOT NULL
      UNION SELECT DISTINCT 'caller_name', caller_name FROM c WHERE caller_name IS NOT NULL
      UNION SELECT DISTINCT 'ad_channel', ad_channel FROM c WHERE ad_channel IS NOT NULL)
SELECT dictionary,
       CAST(CASE dictionary WHEN 'operator' THEN 0 WHEN 'caller_name' THEN 9 ELSE 19 END
            + row_number() OVER (PARTITION BY dictionary ORDER BY name) - 1 AS BIGINT) AS id, name
FROM v
"""

MISSED_CALLS_AND_CALLBACKS_SQL = f"""
WITH c AS ({CALLS_PARSE_SQL}),
latest AS (SELECT max(call_date + CAST(call_time AS TIME)) AS t FROM c WHERE call_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(date_trunc('month', t), last_day(t), INTERVAL 1 DAY)) AS DATE) AS day
         FROM latest),
m AS (SELECT call_date AS day,
             count(*) FILTER (WHERE coalesce(call_answered, false) = false AND coalesce(ad_channel, '') <> 'spam') AS missed,
             count(*) FILTER (WHERE coalesce(call_answered, false) = false AND coalesce(ad_channel, '') <> 'spam'
                              AND coalesce(outgoing_call, false)) AS callbacks
      FROM c GROUP BY 1)
SELECT days.day, coalesce(m.missed, 0) AS missed, coalesce(m.callbacks, 0) AS callbacks
FROM days LEFT JOIN m USING (day)
"""

CALL_FACT_SQL = f"""
WITH c AS ({CALLS_PARSE_SQL}), d AS ({CALL_DICTIONARIES_SQL})
SELECT raw_id, CAST(strftime(call_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(replace(call_time, ':', '') AS INTEGER) AS time_id, caller_number, receiver_number,
       o.id AS operator_id, n.id AS caller_name_id, a.id AS ad_channel_id, ad_channel AS ad_channel_name,
       coalesce(call_duration, 0) AS call_duration, CASE WHEN call_answered THEN 1 ELSE 0 END AS call_answered,
       CASE WHEN call_result THEN 1 ELSE 0 END AS call_result, CASE WHEN outgoing_call THEN 1 ELSE 0 END AS outgoing_call,
       coalesce(outgoing_call_duration, 0) AS outgoing_call_duration
FROM c LEFT JOIN d o ON o.dictionary = 'operator' AND o.name = c.operator
LEFT JOIN d n ON n.dictionary = 'caller_name' AND n.name = c.caller_name
LEFT JOIN d a ON a.dictionary = 'ad_channel' AND a.name = c.ad_channel
"""

DATE_DIMENSION_SQL = f"""
WITH c AS ({CALLS_PARSE_SQL}),
d AS (SELECT CAST(unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY)) AS DATE) AS date FROM c)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, date, year(date) AS year, quarter(date) AS quarter,
       month(date) AS month, monthname(date) AS month_name, day(date) AS day, isodow(date) AS day_of_week,
       dayname(date) AS day_name, weekofyear(date) AS week_of_year, isodow(date) >= 6 AS is_weekend
FROM d
"""

_FACT_TIMES_SQL = f"""
  SELECT *, strptime(CAST(date_id AS VARCHAR) || lpad(CAST(time_id AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS ts
  FROM ({CALL_FACT_SQL})
"""

CALLS_MONTHLY_COUNTS_SQL = f"""
WITH f AS ({_FACT_TIMES_SQL}), a AS (SELECT year(max(ts)) AS y FROM f)
SELECT year(ts) AS year, month(ts) AS month, monthname(ts) AS month_name, count(*) AS calls
FROM f, a WHERE year(ts) = a.y GROUP BY ALL
"""

CALLS_YEAR_OVER_YEAR_SQL = f"""
WITH f AS ({_FACT_TIMES_SQL}), a AS (SELECT year(max(ts)) AS y FROM f),
m AS (SELECT month(ts) AS month, count(*) FILTER (WHERE year(ts) = a.y) AS cur,
             count(*) FILTER (WHERE year(ts) = a.y - 1) AS prev
      FROM f, a WHERE year(ts) IN (a.y, a.y - 1) GROUP BY 1)
SELECT month, cur AS current_count, prev AS previous_count,
       CASE WHEN prev = 0 THEN 100.0 ELSE round(100.0 * (cur - prev) / prev, 2) END AS change_pct FROM m
"""

DAILY_BOOKINGS_COMPARISON_SQL = f"""
WITH f AS ({_FACT_TIMES_SQL}), a AS (SELECT date_trunc('month', max(ts)) AS cur FROM f),
b AS (SELECT CAST(ts AS DATE) AS d FROM f WHERE call_answered = 1 AND call_result = 1),
cur AS (SELECT d AS day, count(*) AS n FROM b, a WHERE date_trunc('month', d) = a.cur GROUP BY 1),
prev AS (SELECT day(d) AS dom, count(*) AS n FROM b, a WHERE date_trunc('month', d) = a.cur - INTERVAL 1 MONTH GROUP BY 1)
SELECT cur.day, cur.n AS current_count, coalesce(prev.n, 0) AS previous_count
FROM cur LEFT JOIN prev ON day(cur.day) = prev.dom
"""

CALLS_PERIOD_COMPARISON_SQL = f"""
WITH f AS ({_FACT_TIMES_SQL}), a AS (SELECT max(ts) AS t FROM f),
m(grain, shift, s, len, back) AS (
  SELECT 'hour', '1 day', date_trunc('hour', t), INTERVAL 1 HOUR, INTERVAL 1 DAY FROM a
  UNION ALL SELECT 'hour', '7 days', date_trunc('hour', t), INTERVAL 1 HOUR, INTERVAL 7 DAY FROM a
  UNION ALL SELECT 'day', '7 days', date_trunc('day', t), INTERVAL 1 DAY, INTERVAL 7 DAY FROM a
  UNION ALL SELECT 'week', '7 days', date_trunc('week', t + INTERVAL 1 DAY) - INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 7 DAY FROM a
  UNION ALL SELECT 'month', '1 month', date_trunc('month', t), INTERVAL 1 MONTH, INTERVAL 1 MONTH FROM a),
c AS (SELECT grain, shift, s, count(*) FILTER (WHERE ts >= s AND ts < s + len) AS cur,
             count(*) FILTER (WHERE ts >= s - back AND ts < s - back + len) AS prev
      FROM f, m GROUP BY ALL)
SELECT grain, shift, CAST(s AS TIMESTAMP) AS period_start, cur AS current_count, prev AS previous_count,
       CASE WHEN prev = 0 THEN NULL ELSE round(100.0 * (cur - prev) / prev, 2) END AS change_pct FROM c
"""

CALLS_MARK_PROCESSED_SQL = """
WITH d AS (SELECT max(CAST(load_timestamp AS DATE)) AS day FROM raw_calls),
b AS (SELECT id, raw_data, processing_status, error_message,
             CASE WHEN json_valid(raw_data) AND json_type(raw_data) = 'ARRAY'
                  THEN len(list_filter(from_json(raw_data, '["JSON"]'), lambda x: json_type(x) <> 'OBJECT')) = 0
                  ELSE false END AS good FROM raw_calls),
h AS (SELECT id, bool_or(CAST(TRY_STRPTIME(j->>'datetime', '%Y-%m-%d %H:%M:%S') AS DATE) = d.day) AS has_day
      FROM (SELECT id, unnest(from_json(raw_data, '["JSON"]')) AS j FROM b WHERE good), d GROUP BY id)
SELECT b.id, CASE WHEN NOT b.good THEN 'error' WHEN coalesce(h.has_day, false) THEN 'processed'
                  ELSE b.processing_status END AS processing_status,
       CASE WHEN NOT b.good THEN 'raw_data is not a JSON array of call objects' ELSE b.error_message END AS error_message
FROM b LEFT JOIN h USING (id)
"""
