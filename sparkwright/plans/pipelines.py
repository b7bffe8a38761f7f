"""Scheduled refresh jobs: each runs its steps in dependency order, publishes every step's
table under one warehouse folder and reports row counts.

A refresh extends what is stored: batches are upserted by key, dimensions keep their rows
and ids, and a day or month replaces only itself. Several increments therefore end with
the tables of one full load, and a rerun changes nothing. A cursor is saved only after the
data it covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators.loads import replace_periods, upsert, without_keys
from sparkwright.operators.stored import publish, read_stored
from sparkwright.plans import calls, delivery, geo, sales, shipping, social, weather
from sparkwright.session import cut_lineage, warehouse_dir
from sparkwright.sources.lake import read_event_lake
from sparkwright.sources.tables import read_table
from sparkwright.streaming import orders
from sparkwright.streaming.runner import job_tag

# A step builds the next contents of its table, or (contents, part to count).
Built = DataFrame | tuple[DataFrame, Column]
Step = tuple[str, Callable[[], Built]]


class Warehouse:
    """The stored tables of one refresh job over one source folder."""

    def __init__(self, spark: SparkSession, name: str, source_dir: str):
        self.spark = spark
        self.root = f"{warehouse_dir(spark)}/sparkwright/{job_tag(name, source_dir)}/{name}"

    def stored(self, name: str) -> DataFrame | None:
        """Contents before this refresh; None on the first run."""
        return read_stored(self.spark, f"{self.root}/{name}")

    def table(self, name: str) -> DataFrame:
        """Contents of a table that an earlier step has published."""
        table = self.stored(name)
        if table is None:
            raise RuntimeError(f"{name} has not been published under {self.root}")
        return table

    def run(self, steps: list[Step], checks: dict[str, Callable[[DataFrame], None]] | None = None) -> DataFrame:
        """Publish each step's table in order and return (step, rows).

        ``checks`` run on a published table before any later step starts, so a failed gate
        stops the refresh before the tables that depend on it are published.
        """
        counts: dict[str, int] = {}
        for name, build in steps:
            built = build()
            table, part = built if isinstance(built, tuple) else (built, F.lit(True))
            written = publish(table, f"{self.root}/{name}")
            step = name.split("__")[0]
            counts[step] = counts.get(step, 0) + written.where(part).count()
            if checks and name in checks:
                checks[name](written)
        return self.spark.createDataFrame(list(counts.items()), "step string, rows bigint")


def _replaced(stored: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """``batch`` in place of all stored rows that share one of its keys; a key may have several rows."""
    return batch if stored is None else without_keys(stored, batch, [key]).unionByName(batch)


def _require_rows(table: DataFrame) -> None:
    if table.isEmpty():
        raise RuntimeError("the call fact is empty; marts are not refreshed")


def _require_rules(table: DataFrame) -> None:
    if table.isEmpty():
        raise RuntimeError("no constraint was checked; marts are not refreshed")


def call_center_daily_refresh_job(spark: SparkSession, source_dir: str, day=None, as_of=None) -> DataFrame:
    """Load the batches landed on ``day`` (default: all) into the call star and refresh its marts."""
    raw = read_table(spark, source_dir, "raw_calls")
    store = Warehouse(spark, "call_center_daily_refresh", source_dir)
    parsed = calls.parse_calls(raw, day)
    fact = lambda: store.table("call_fact")

    def daily_copy() -> Built:
        """The fact's latest day, or that of ``day``, in place of the stored copy of that day."""
        date_id = int(str(day).replace("-", "")) if day is not None else fact().agg(F.max("date_id")).first()[0]
        copied = fact().where(F.col("date_id") == date_id).select(*calls.COPY_COLUMNS)
        chosen = spark.range(1).select(F.lit(date_id).cast("int").alias("date_id"))
        return replace_periods(store.stored("call_fact_daily_copy"), copied, ["date_id"], chosen), F.col("date_id") == date_id

    loaded = raw.where(calls.loaded_on(F.col("load_timestamp"), day)).select("id")
    steps: list[Step] = [
        ("calls_parse", lambda: _replaced(store.stored("calls_parse"), parsed, "raw_id")),
        ("calls_quarantine", lambda: upsert(store.stored("calls_quarantine"), calls.quarantine_batches(raw, day), ["id"])),
        ("calls_mark_processed", lambda: calls.mark_processed(raw, day)),
        ("call_dictionaries", lambda: calls.call_dictionaries(store.table("calls_parse"), store.stored("call_dictionaries"))),
        ("dimension_date", lambda: calls.date_dimension(store.table("calls_parse").agg(
            F.min("call_date").alias("start"), F.max("call_date").alias("end")))),
        ("dimension_time", lambda: calls.time_dimension(spark)),
        ("call_fact", lambda: _replaced(store.stored("call_fact"), calls.call_fact(
            store.table("calls_parse").join(loaded, F.col("raw_id") == F.col("id"), "left_semi"), store.table("call_dictionaries")), "raw_id")),
        ("call_fact_daily_copy", daily_copy),
        ("calls_period_comparison", lambda: calls.period_comparison(fact(), as_of)),
        ("calls_monthly_counts", lambda: calls.monthly_counts(fact(), as_of)),
        ("calls_year_over_year", lambda: calls.year_over_year(fact(), as_of)),
        ("missed_calls_and_callbacks", lambda: calls.missed_and_callbacks(fact(), as_of)),
        ("daily_bookings_comparison", lambda: calls.daily_bookings_comparison(fact(), as_of)),
    ]
    out = store.run(steps, {"call_fact": _require_rows})
    return out.where(~F.col("step").startswith("dimension_") & (F.col("step") != "calls_quarantine"))


def _cursor(stored: DataFrame | None) -> tuple | None:
    row = stored.first() if stored is not None else None
    return tuple(row) if row is not None and row[0] is not None else None


def delivery_warehouse_refresh_job(spark: SparkSession, source_dir: str, day=None, month=None) -> DataFrame:
    """Stage what came after the saved cursors, model the warehouse and publish the marts.

    ``day`` and ``month`` limit the settlement report and the courier ledger to one period,
    which then replaces only itself.
    """
    docs = read_table(spark, source_dir, "order_docs")
    outbox = read_table(spark, source_dir, "bonus_outbox")
    pages = read_table(spark, source_dir, "api_pages")
    store = Warehouse(spark, "delivery_warehouse_refresh", source_dir)
    t = store.table
    steps: list[Step] = []
    for i, collection in enumerate(("restaurants", "users", "orders")):
        name = f"order_docs_incremental_load__{collection}"
        batch, cursor = delivery.incremental_documents(docs, collection, _cursor(store.stored(f"cursor_{collection}")))
        # Fixed before the batch is read: what lands in between is staged now and again next time.
        cursor = cut_lineage(cursor)
        steps += [(name, lambda n=name, b=batch: upsert(store.stored(n), b, ["object_id"])), (f"cursor_{collection}", lambda c=cursor: c)]
    events, outbox_cursor = delivery.outbox_batch(outbox, (_cursor(store.stored("cursor_bonus_outbox")) or (None,))[0])
    outbox_cursor = cut_lineage(outbox_cursor)

    def settlement() -> Built:
        rows = delivery.settlement_from_tables(t("dds_orders_fact"), t("dds_product_sales_fact"), t("dds_restaurant_versions"), day)
        if day is None:
            return rows
        date = F.lit(str(day)).cast("date")
        return (replace_periods(store.stored("settlement_report"), rows, ["settlement_date"], spark.range(1).select(date.alias("settlement_date"))),
                F.col("settlement_date") == date)

    def ledger() -> Built:
        rows = delivery.courier_ledger(pages, month)
        if month is None:
            return rows
        year, number = (int(part) for part in str(month).split("-")[:2])
        period = spark.range(1).select(F.lit(year).alias("settlement_year"), F.lit(number).alias("settlement_month"))
        return (replace_periods(store.stored("courier_ledger"), rows, ["settlement_year", "settlement_month"], period),
                (F.col("settlement_year") == year) & (F.col("settlement_month") == number))

    steps += [
        ("bonus_outbox_extract", lambda: upsert(store.stored("bonus_outbox_extract"), events, ["id"])),
        ("cursor_bonus_outbox", lambda: outbox_cursor),
        ("api_pages_staging", lambda: delivery.stage_delivery_pages(pages)),
        ("dds_users_dimension", lambda: delivery.users_dimension(docs)),
        ("dds_couriers_dimension", lambda: delivery.couriers_dimension(pages)),
        ("dds_deliveries_dimension", lambda: delivery.deliveries_dimension(pages)),
        ("dds_restaurant_versions", lambda: delivery.restaurant_versions(docs)),
        ("dds_product_versions", lambda: delivery.product_versions(docs)),
        ("dds_timestamps_dimension", lambda: delivery.timestamps_dimension(docs, pages)),
        ("dds_orders_fact", lambda: delivery.orders_fact(docs)),
        ("dds_product_sales_fact", lambda: delivery.resolved_sales(outbox, docs).join(
            t("dds_orders_fact").select("order_key"), "order_key", "left_semi")),
        ("orders_delivery_backfill", lambda: delivery.delivery_backfill(t("dds_orders_fact"), t("dds_deliveries_dimension"))),
        ("delivery_constraint_check", lambda: delivery.constraint_check(docs, pages, outbox)),
        ("settlement_report", settlement),
        ("courier_ledger", ledger),
    ]
    return store.run(steps, {"delivery_constraint_check": _require_rules}).where(~F.col("step").startswith("cursor_"))


def sales_star_refresh_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Extend the sales dimensions, replace ``day`` (default: all days) in fact and history, rebuild its week."""
    log = sales.conform_log(read_table(spark, source_dir, "order_log"))
    if day is not None:
        log = log.where(F.to_date("date_time") == F.lit(str(day)).cast("date"))
    store = Warehouse(spark, "sales_star_refresh", source_dir)
    date = F.lit(str(day)).cast("date")

    def dated(name: str, rows: DataFrame) -> Built:
        """``rows`` in place of the day in a table with date_id."""
        if day is None:
            return rows
        date_id = int(str(day).replace("-", ""))
        return (replace_periods(store.stored(name), rows, ["date_id"], spark.range(1).select(F.lit(date_id).alias("date_id"))),
                F.col("date_id") == date_id)

    def retention() -> DataFrame:
        fact = store.table("sales_fact")
        if day is None:
            return sales.customer_retention(fact)
        week = F.date_trunc("week", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")) == F.date_trunc("week", date)
        thursday = F.date_add(date, 3 - F.weekday(date))
        touched = spark.range(1).select(F.year(thursday).alias("iso_year"), F.weekofyear(date).alias("iso_week"))
        return replace_periods(store.stored("customer_retention"), sales.customer_retention(fact.where(week)), ["iso_year", "iso_week"], touched)

    steps: list[Step] = [
        ("sales_city_dimension", lambda: sales.city_dimension(log, store.stored("sales_city_dimension"))),
        ("sales_item_dimension", lambda: sales.item_dimension(log, store.stored("sales_item_dimension"))),
        ("sales_customer_dimension", lambda: sales.customer_dimension(log, store.stored("sales_customer_dimension"))),
        ("sales_fact", lambda: dated("sales_fact", sales.sales_rows(log))),
        ("sales_history", lambda: dated("sales_history", log.withColumn("date_id", F.date_format("date_time", "yyyyMMdd").cast("int")))),
        ("customer_retention", retention),
    ]
    return store.run(steps).where(F.col("step") != "sales_history")


def shipping_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_table(spark, source_dir, "shipping_log")
    store = Warehouse(spark, "shipping_migration", source_dir)
    t = store.table
    steps: list[Step] = [
        ("shipping_country_rates", lambda: shipping.country_rates(log)),
        ("shipping_agreements", lambda: shipping.agreements(log)),
        ("shipping_transfers", lambda: shipping.transfers(log)),
        ("shipping_info", lambda: shipping.info(log, t("shipping_transfers"), t("shipping_country_rates"))),
        ("shipping_status", lambda: shipping.status(log)),
        ("shipping_datamart", lambda: shipping.datamart(log, t("shipping_info"), t("shipping_status"),
                                                        t("shipping_transfers"), t("shipping_country_rates"))),
    ]
    return store.run(steps)


def geo_lake_marts_job(spark: SparkSession, source_dir: str, day=None, as_of=None, min_days: int = 27,
                       radius_km: float = 1.0) -> DataFrame:
    """Re-lay the selected day (default: every day) into the lake, then build the marts from the whole lake."""
    events = read_table(spark, source_dir, "geo_events")
    cities = read_table(spark, source_dir, "geo_cities")
    store = Warehouse(spark, "geo_lake_marts", source_dir)
    days = [day] if day is not None else None
    lake = geo.lake_target(spark, source_dir, "geo_events_by_date")
    listed: list[DataFrame] = []

    def whole_lake() -> DataFrame:
        """The lake after the re-lay step, listed once for all three marts."""
        if not listed:
            listed.append(read_event_lake(spark, lake))
        return listed[0]

    steps: list[Step] = [
        ("event_lake_repartition", lambda: geo.repartition_lake(events, lake, days)),
        ("user_geo_mart", lambda: geo.user_geo_mart(whole_lake(), cities, min_days)),
        ("zone_activity_mart", lambda: geo.zone_activity(whole_lake(), cities)),
        ("friend_recommendations", lambda: geo.friend_recommendations(whole_lake(), cities, as_of, radius_km)),
    ]
    return store.run(steps)


def social_vault_refresh_job(spark: SparkSession, source_dir: str, load_dt=None) -> DataFrame:
    """Stage the landed files with their rejects and load what is new into the stored vault."""
    landed = read_table(spark, source_dir, "landed_csv")
    store = Warehouse(spark, "social_vault_refresh", source_dir)
    steps: list[Step] = [("social_csv_load", lambda: social.rejects(landed))]
    for name in social.SOCIAL_FILES:
        steps.append((f"staging_{name}", lambda n=name: social.staged(landed, n)))
    staged = lambda: {name: store.table(f"staging_{name}") for name in social.SOCIAL_FILES}
    steps += [
        ("social_vault_hubs", lambda: social.hubs(landed, load_dt, store.stored("social_vault_hubs"), staged())),
        ("social_vault_links", lambda: social.links(landed, store.table("social_vault_hubs"), store.stored("social_vault_links"), staged())),
        ("satellites", lambda: social.satellites(landed, load_dt, store.stored("satellites"))),
        ("group_conversion", lambda: social.group_conversion(landed, tables=staged())),
    ]
    return store.run(steps).where(~F.col("step").startswith("staging_") & (F.col("step") != "satellites"))


def weather_refresh_job(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Upsert observations and forecasts by city and time, then refresh the daily marts and their history."""
    payloads = read_table(spark, source_dir, "weather_payloads")
    cities = read_table(spark, source_dir, "geo_cities")
    store = Warehouse(spark, "weather_refresh", source_dir)
    t = store.table

    def upserted(name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        return upsert(store.stored(name), rows, keys)

    steps: list[Step] = [
        ("weather_observations", lambda: upserted("weather_observations", weather.observations(payloads, cities), weather.OBSERVATION_KEYS)),
        ("hourly_forecast_rows", lambda: weather.hourly_rows(payloads)),
        ("point_forecast_rows", lambda: weather.point_rows(payloads, cities)),
        ("weather_daily", lambda: weather.weather_daily(t("weather_observations"), day)),
        ("weather_daily_history", lambda: upserted("weather_daily_history", t("weather_daily"), weather.DAILY_KEYS)),
        ("wind_daily", lambda: weather.wind_daily(t("point_forecast_rows"))),
        ("forecast_daily", lambda: upserted("forecast_daily", weather.forecast_daily(t("point_forecast_rows")), weather.DAILY_KEYS)),
    ]
    return store.run(steps).where(F.col("step") != "weather_daily_history")


def order_stream_chain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order stream to its end and count the rows of the tables it keeps.

    The order vault and the counters are extended by each micro-batch of new orders.
    """
    tables = {
        "order_stream_enrich": orders.order_stream_enrich_job,
        "order_vault_hubs": orders.order_vault_hubs_job,
        "order_vault_links": orders.order_vault_links_job,
        "user_product_counters": orders.user_product_counters_job,
        "user_category_counters": orders.user_category_counters_job,
    }
    counts = [(step, job(spark, source_dir).count()) for step, job in tables.items()]
    return spark.createDataFrame(counts, "step string, rows bigint")
