"""The reply counter against brute-force pairing on random rows with a hot item and many ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.responses import first_response, response_counts
from tests.compare import assert_same, rows_of

SCHEMA = "user_id bigint, action_type string, action_ts timestamp_ntz, item_id bigint"


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    start = dt.datetime(2017, 10, 1)
    # Few distinct instants so that many rows tie; item 1 holds most rows.
    instants = [start + dt.timedelta(days=rnd.randint(0, 20), minutes=rnd.choice([0, 1, 59, 60, 1439]),
                                     seconds=rnd.choice([0, 0, 1, 30])) for _ in range(120)]
    rows = []
    for _ in range(n):
        item = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        kind = rnd.choice(["P", "R", "R", "X", "p"])
        ts = rnd.choice(instants + [None])
        rows.append((rnd.randint(1, 4), kind, ts, item if rnd.random() > 0.02 else None))
    return rows


def _brute(rows, horizons):
    posts = [(r[3], r[2], r[0]) for r in rows if r[1] == "P" and r[2] and r[3] is not None]
    replies = [(r[3], r[2]) for r in rows if r[1] == "R" and r[2] and r[3] is not None]
    counts, firsts = {}, {}
    for item, pts, user in posts:
        key = (pts.date(), item)
        c = counts.setdefault(key, {h: 0 for h in horizons} | {"pairs": 0})
        later = [rts for i, rts in replies if i == item and rts >= pts]
        for rts in later:
            c["pairs"] += 1
            for h in horizons:
                if (rts.date() - pts.date()).days <= h:
                    c[h] += 1
        firsts[(item, pts, user)] = min(later) if later else None
    return counts, firsts


def test_counts_match_brute_force(spark):
    rows = _rows()
    horizons = [0, 1, 3, 7]
    counts, _ = _brute(rows, horizons)
    df = spark.createDataFrame(rows, SCHEMA)
    got = response_counts(df, "item_id", "action_ts", F.col("action_type") == "P", F.col("action_type") == "R",
                          horizons=horizons)
    cols = ["day", "item_id", "pairs"] + [f"within_{h}" for h in horizons]
    expected = [(d, i, c["pairs"], *[c[h] for h in horizons]) for (d, i), c in counts.items()]
    assert_same(rows_of(got.select(*cols)), expected)


def test_first_response_matches_brute_force(spark):
    rows = _rows(seed=11)
    _, firsts = _brute(rows, [])
    df = spark.createDataFrame(rows, SCHEMA)
    got = first_response(df, "item_id", "action_ts", F.col("action_type") == "P", F.col("action_type") == "R",
                         trigger_by="user_id")
    expected = [(i, t, u, f) for (i, t, u), f in firsts.items()]
    assert_same(rows_of(got), expected)


def test_counting_shuffles_before_it_aggregates(spark, tmp_path):
    spark.createDataFrame(_rows(n=50), SCHEMA).write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    got = response_counts(events, "item_id", "action_ts", F.col("action_type") == "P", F.col("action_type") == "R")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
