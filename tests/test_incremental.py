"""Batch-at-a-time tables and streams: replays, restarts and out-of-order batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.config import run_folder
from tessera.plans import cards, incremental
from tessera.streaming import reports
from tessera.streaming.sources import landing_stream
from tests.compare import assert_same, rows_of

CARD_SCHEMA = "user_id string, card_num string, merchant string, category string, amount decimal(18,2), ts bigint"
# Made-up transactions for the test.
CARD_ROWS = [
    ("u1", "c1", "m", "food", Decimal("10.00"), 1580515200),
    ("u1", "c1", "m", "food", Decimal("10.00"), 1580515200),
    ("u1", "c1", "m", None, Decimal("5.00"), 1580601600),
    ("u2", "c2", "m", "Travel ", None, 1580601601),
    ("u2", "c2", "m", "travel", Decimal("-2.50"), 1580688000),
    ("u3", "c3", "m", "food", Decimal("1.00"), None),
    ("u3", "c3", "m", "food", Decimal("7.00"), 1582000000),
]


def _loads(spark, rows, schema, cuts):
    out, start = [], 0
    for i, end in enumerate(cuts + [len(rows)]):
        out.append((i, spark.createDataFrame(rows[start:end], schema)))
        start = end
    return out


def test_daily_spend_replay_counts_once(spark):
    table = incremental.daily_spend_table(spark, run_folder(spark, "t_daily"))
    loads = _loads(spark, CARD_ROWS, CARD_SCHEMA, [2, 4])
    applied = incremental.apply_batches(lambda rows, i: incremental.merge_daily_spend(table, rows, i),
                                        loads + [loads[1]])
    assert applied == [0, 1, 2]
    expected = incremental.daily_spend(spark.createDataFrame(CARD_ROWS, CARD_SCHEMA))
    assert_same(rows_of(table.current()), rows_of(expected))
    got = {(r.day, r.user_id, r.category): (r.total_amount, r.transactions) for r in table.current().collect()}
    assert got[(dt.date(2020, 2, 1), "u1", "food")] == (Decimal("20.00"), 2)
    assert got[(dt.date(2020, 2, 2), "u2", "Travel ")] == (None, 1)


def _t(s):
    return dt.datetime.fromisoformat("2017-" + s)


# Made-up marketplace actions; the last two batches arrive days late.
ACTIONS = [
    (1, "P", _t("10-01 08:00:00"), 5, "ios", "false"),
    (2, "R", _t("10-01 10:00:00"), 5, "ios", "false"),
    (1, "P", _t("10-01 12:00:00"), 6, "ios", "true"),
    (3, "X", _t("10-05 12:00:00"), None, "ios", None),
    (2, "R", _t("10-03 10:00:00"), 5, "ios", "false"),
    (1, "P", _t("10-01 09:00:00"), 5, "ios", "false"),
    (2, "R", _t("10-07 23:00:00"), 6, "ios", "false"),
    (2, "R", _t("10-09 00:00:00"), 6, "ios", "false"),
    (4, "R", _t("09-30 10:00:00"), 5, "ios", "false"),
]
SCHEMA = "user_id bigint, action_type string, action_ts timestamp_ntz, item_id bigint, device string, b2c string"


def test_stream_resumes_after_restart(spark):
    landing = run_folder(spark, "t_landing")
    root = run_folder(spark, "t_stream")
    df = spark.createDataFrame(CARD_ROWS, CARD_SCHEMA)
    df.limit(3).coalesce(1).write.parquet(f"{landing}/a")
    first = reports.card_spend_totals(spark, landing_stream(spark, landing, CARD_SCHEMA), root)
    assert dict(rows_of(first)) == {"u1": Decimal("25.00")}
    spark.createDataFrame(CARD_ROWS[3:], CARD_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    again = reports.card_spend_totals(spark, landing_stream(spark, landing, CARD_SCHEMA), root)
    assert_same(rows_of(again), rows_of(cards.spend_by_user(df)))


def test_daily_spend_rewrites_only_touched_days(spark):
    table = incremental.daily_spend_table(spark, run_folder(spark, "t_daily_days"))
    incremental.merge_daily_spend(table, spark.createDataFrame(CARD_ROWS, CARD_SCHEMA), 0)
    late = [("u1", "c1", "m", "food", Decimal("1.00"), 1580515200)]
    incremental.merge_daily_spend(table, spark.createDataFrame(late, CARD_SCHEMA), 1)
    entries = table.log.entries()
    assert entries[1] == ["2020-02-01"]
    assert len(entries[0]) == 4
    got = {(r.day, r.user_id, r.category): (r.total_amount, r.transactions) for r in table.current().collect()}
    assert got[(dt.date(2020, 2, 1), "u1", "food")] == (Decimal("21.00"), 3)
    assert got[(dt.date(2020, 2, 3), "u2", "travel")] == (Decimal("-2.50"), 1)


def test_changelog_compaction(spark):
    from tessera.streaming.changelog import changelog_sink, compact, latest

    path = run_folder(spark, "t_changelog") + "/changes"
    schema = "user_id string, total bigint"
    sink = changelog_sink(path)
    sink(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sink(spark.createDataFrame([("a", 5)], schema), 1)
    assert compact(spark, path, ["user_id"], ["total"], schema) == 1
    # A replayed micro-batch repeats its output and replaces its own partition.
    sink(spark.createDataFrame([("b", 7), ("c", 1)], schema), 2)
    sink(spark.createDataFrame([("b", 7), ("c", 1)], schema), 2)
    sink(spark.createDataFrame([("b", 9)], schema), 3)
    got = dict(rows_of(latest(spark, path, ["user_id"], ["total"], schema)))
    assert got == {"a": 5, "b": 9, "c": 1}
    assert compact(spark, path, ["user_id"], ["total"], schema) == 3
    assert dict(rows_of(latest(spark, path, ["user_id"], ["total"], schema))) == got


def test_liquidity_stream_waits_and_then_forgets(spark):
    # Made-up actions for the test; each load lands as one file.
    at = lambda kind, day, item=5: (1, kind, dt.datetime(2017, 10, 1) + dt.timedelta(days=day), item, "ios", "false")
    loads = [
        [at("R", 3), at("P", 0), at("P", 0, 6)],
        [at("P", 12, 7)],
        [at("R", 6), at("P", 4)],  # late by 6 and 8 days
        [at("R", 60, 8)],
        [at("P", 61, 9)],
        [at("R", 1, 6)],  # late by 60 days: the post is forgotten
    ]
    landing, root = run_folder(spark, "t_landing_liquidity"), run_folder(spark, "t_liquidity")
    for number, rows in enumerate(loads):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")
        if number % 2:  # two loads a run, so that runs resume
            got = reports.item_liquidity(spark, landing_stream(spark, landing, SCHEMA), root)
    assert sorted((day.isoformat()[5:], item, one, seven) for day, item, one, seven in rows_of(got)) == [
        ("10-01", 5, 0, 2), ("10-01", 6, 0, 0), ("10-05", 5, 0, 1), ("10-13", 7, 0, 0), ("12-01", 9, 0, 0),
    ]
