"""Inputs off the usual path: retries out of order, clean reruns, empty periods, text behind a value."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.durations import duration_seconds
from tessera.operators.responses import response_counts
from tessera.plans import incremental, jobs, recipes
from tessera.sources import card_feed

TX = "user_id string, card_num string, category string, amount decimal(18,2), ts bigint"
FEED = "file_name string, line_no bigint, line string"
# Made-up feed lines.
GOOD = {"user_id": "U1", "card_num": "X", "merchant": "m", "category": "c", "amount": 1.5, "ts": 1580515200}


def test_loads_committed_out_of_order_all_count(spark, tmp_path):
    table = incremental.daily_spend_table(spark, str(tmp_path))
    for load, amount in ((0, "1.00"), (2, "100.00"), (1, "10.00")):
        rows = spark.createDataFrame([("U1", "X", "c", amount, 1580515200), ("U1", "X", "c", "1.00", None)], TX.replace("decimal(18,2)", "string"))
        incremental.merge_daily_spend(table, rows.withColumn("amount", F.col("amount").cast("decimal(18,2)")), load)
    assert [(str(r["total_amount"]), r["transactions"]) for r in table.current().collect()] == [("111.00", 3)]


def test_clean_rerun_and_empty_period_replace_old_output(spark, tmp_path):
    out = str(tmp_path)
    dirty = spark.createDataFrame([("f", 1, json.dumps(GOOD)), ("f", 2, "{")], FEED)
    jobs.card_monthly(spark, dirty, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    profile = jobs.card_monthly(spark, dirty.where("line_no = 1"), out)
    assert dict(profile.dtypes)["total_amount"] == "decimal(28,2)"
    assert spark.read.schema("line string").parquet(f"{out}/quarantine").count() == 0
    assert jobs.card_monthly(spark, dirty.limit(0), out).count() == 0


def test_days_without_usable_recipes(spark, tmp_path):
    assert recipes.read_day(spark, str(tmp_path), "2020-05-01").count() == 0
    day = dt.date(2020, 5, 1)
    row = lambda time: spark.createDataFrame([(time, time, "beef", "x", "u", day)], "cookTime string, prepTime string, ingredients string, name string, url string, batch_date date")
    for time, left in (("PT1H", 1), ("soon", 0)):
        incremental.write_daily_summaries(row(time), f"{tmp_path}/days")
        assert incremental.read_daily_summaries(spark, f"{tmp_path}/days").count() == left


@pytest.mark.parametrize(("line", "reason"), [
    (json.dumps(GOOD), None), (f" {json.dumps(GOOD)}\r", None), (json.dumps(GOOD) + " garbage", "not_json"), (json.dumps(GOOD) * 2, "not_json"),
    (json.dumps(GOOD) + ',"w":{}', "not_json"), (json.dumps(GOOD | {"amount": 10**25}), "wrong_type"), ("", "blank"), ("[1]", "not_object"),
])
def test_feed_lines_are_one_object(spark, line, reason):
    assert card_feed.decode(spark.createDataFrame([("f", 1, line)], FEED)).first()["_reason"] == reason


def test_amounts_round_once(spark):
    line = json.dumps(GOOD).replace("1.5", "0.00499999999999")
    assert str(card_feed.decode(spark.createDataFrame([("f", 1, line)], FEED)).first()["amount"]) == "0.00"


def test_durations_to_the_end_of_the_text(spark):
    texts = ["PT5M", "PT5M\n", "P1DT\n", "PT0.9999999999S", "PT99999999999999999999S"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_seconds(F.col("t")).alias("s")).collect()
    assert [r["s"] for r in rows] == [300, None, None, 0, None]


def test_replies_on_a_clock_change_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        events = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP_NTZ'2017-03-12 02:30:00', 'P'), (1, TIMESTAMP_NTZ'2017-03-12 03:10:00', 'R') AS t(k, t, a)""")
        assert response_counts(events, "k", "t", F.col("a") == "P", F.col("a") == "R").first()["within_1"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
