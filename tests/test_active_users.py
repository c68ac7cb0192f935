"""Active users from stored summaries: exact counts, late and repeated batches, restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.plans.active_users import active_users, daily_users_table, merge_daily_users
from tests.compare import rows_of

EXACT_SQL = """
WITH a AS (SELECT DISTINCT CAST(action_ts AS DATE) AS day, user_id FROM marketplace_actions WHERE action_ts IS NOT NULL)
SELECT d.day, count(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END), count(DISTINCT user_id)
FROM (SELECT DISTINCT day FROM a) d JOIN a ON a.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
"""


def test_within_two_percent_whatever_the_batches(spark, duck, tables_dir):
    actions = spark.read.parquet(f"{tables_dir}/marketplace_actions.parquet")
    root = run_folder(spark, "test_active_users")
    for batch in (2, 0, 0, 1):
        # A new table object each time, as after a restart.
        assert merge_daily_users(daily_users_table(spark, root), actions.where(F.pmod(F.xxhash64("item_id"), F.lit(3)) == batch), batch) or batch == 0
    got = {day: counts for day, *counts in rows_of(active_users(daily_users_table(spark, root).current()))}
    exact = {day: counts for day, *counts in duck.execute(EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert max(abs(g / e - 1) for day in got for g, e in zip(got[day], exact[day], strict=True)) < 0.02


def test_no_actions(spark):
    table = daily_users_table(spark, run_folder(spark, "test_active_users"))
    merge_daily_users(table, spark.createDataFrame([], "user_id bigint, action_ts timestamp_ntz"), 1)
    assert rows_of(active_users(table.current())) == []
