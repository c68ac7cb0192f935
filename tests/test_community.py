"""Seller credits and weekly retention: reference SQL and edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.config import run_folder
from tessera.plans import community as c
from tests.compare import check_against_sql, rows_of

SCHEMA = "user_id bigint, action_type string, action_ts timestamp_ntz, item_id bigint, device string, b2c string"


@pytest.mark.parametrize("run,sql", [
    (c.run_weekly_cohort_retention, c.COHORT_RETENTION_SQL), (c.marketplace_seller_job, c.SELLERS_SQL), (c.run_post_answer_curve, c.ANSWER_CURVE_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql):
    check_against_sql(run(spark, tables_dir), duck, sql)


def test_replies_go_to_the_latest_poster(spark):
    # Made-up posts and replies for the test.
    at = lambda user, kind, time, item=1: (user, kind, dt.datetime.fromisoformat(f"2017-10-{time}"), item, "ios", "false")
    rows = [
        at(9, "R", "01 07:59:59"), at(1, "P", "01 08:00:00"), at(2, "P", "01 08:00:00"), at(9, "R", "01 08:00:00"), at(9, "R", "01 08:00:00"),
        at(3, "P", "01 08:30:00"), at(8, "R", "02 10:00:00"), at(2, "R", "02 10:00:00"), at(4, "P", "01 08:00:00", 2), at(4, "R", "01 08:00:00", None),
    ]
    out = run_folder(spark, "test_sellers")
    got = sorted(rows_of(c.write_seller_tables(spark.createDataFrame(rows, SCHEMA), out)))
    assert got == [(1, 1, 0, 0.0, 0, 0), (2, 1, 1, 100.0, 2, 1), (3, 1, 1, 100.0, 2, 2), (4, 1, 0, 0.0, 0, 0)]
    assert spark.read.parquet(f"{out}/uncredited_replies").count() == 1
    assert c.write_seller_tables(spark.createDataFrame([], SCHEMA), out).count() == 0


def test_posts_cut_off_by_the_end_of_the_log(spark):
    # Made-up posts and replies for the test. Items 1 to 4 wait 0, 2, 3 (unanswered) and 1 (unanswered) days.
    at = lambda kind, day, item: (item, kind, dt.datetime(2017, 10, day, 12), item, "ios", "false")
    rows = [at("P", 1, 1), at("R", 1, 1), at("P", 1, 2), at("R", 3, 2), at("P", 2, 3), at("P", 4, 4), at("R", 5, 1), at("P", 2, 3)]
    got = sorted(rows_of(c.post_answer_curve(spark.createDataFrame(rows, SCHEMA))))
    assert [r[:3] for r in got] == [(0, 4, 1), (2, 2, 1)]
    assert [round(r[3], 9) for r in got] == [25.0, 62.5]
    assert rows_of(c.post_answer_curve(spark.createDataFrame([], SCHEMA))) == []
