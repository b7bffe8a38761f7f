"""Jobs that run again after new input: what is stored stays, and nothing is done twice."""

import json

from pyspark.sql import functions as F

from sparkwright.plans import delivery, fx
from sparkwright.session import job_folder


def test_rates_are_added_to_the_stored_ones(spark, tmp_path):
    def land(name, lines):
        folder = str(tmp_path / name)
        rows = [(fx.SINGLE_FILE, i + 1, line) for i, line in enumerate(["date;name;code;num;rate", *lines])]
        spark.createDataFrame(rows, "file string, line_no bigint, line string").write.mode("overwrite").parquet(f"{folder}/landed_csv.parquet")
        return folder

    source = land("feed", ["2024-03-01;Euro;EUR;978;98,5"])
    assert fx.fx_rates_load_job(spark, source).count() == 1
    land("feed", ["2024-03-01;Euro;EUR;978;11,1", "2024-03-02;Euro;EUR;978;99,5"])
    rates = {str(r.date): r.rate for r in fx.fx_rates_load_job(spark, source).collect()}
    assert rates == {"2024-03-01": 98.5, "2024-03-02": 99.5}
    assert job_folder(spark, source, "fx_rates") in next(iter(fx.fx_rates_load_job(spark, source).inputFiles()))


def test_orders_meet_the_version_of_their_exact_time(spark):
    rows = [("users", "u", json.dumps({"_id": "u"}), "2024-03-01 00:00:00"),
            ("restaurants", "r", json.dumps({"_id": "r", "name": "Inn", "menu": []}), "2024-03-01 10:00:00.500")]
    for key, second in (("early", "00.400"), ("late", "00.600")):
        doc = {"_id": key, "date": f"2024-03-01 10:00:{second}", "final_status": "CLOSED", "user": {"id": "u"}, "restaurant": {"id": "r"}}
        rows.append(("orders", key, json.dumps(doc), "2024-03-01 11:00:00"))
    docs = spark.createDataFrame(rows, "collection string, object_id string, object_value string, t string").select(
        "collection", "object_id", "object_value", F.col("t").cast("timestamp_ntz").alias("update_ts"))
    assert [r.order_key for r in delivery.orders_fact(docs).collect()] == ["late"]
