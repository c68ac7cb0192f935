"""Items that share repliers, and the standing of users: reference SQL, brute force and edge rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tessera.plans import recommendations as r
from tests.compare import check_against_sql, rows_of

SCHEMA = "user_id bigint, action_type string, action_ts timestamp_ntz, item_id bigint, device string, b2c string"


def _log(spark, rows):
    # Made-up posts and replies for the test, a minute apart.
    start = dt.datetime(2017, 10, 1)
    return spark.createDataFrame([(u, kind, start + dt.timedelta(minutes=i), item, "ios", "false") for i, (u, kind, item) in enumerate(rows)], SCHEMA)


def test_items_match_reference_sql(spark, duck, tables_dir):
    check_against_sql(r.run_items_also_replied(spark, tables_dir), duck, r.ITEMS_ALSO_REPLIED_SQL)


def test_small_blocks_give_the_same_items(spark):
    rng = random.Random(2)
    log = _log(spark, [(min(rng.randint(1, 9), 6), rng.choice("RRRP"), rng.choice([None, *range(12)])) for _ in range(150)])
    whole, dealt = (sorted(rows_of(r.items_also_replied(log, k=3, block_items=n))) for n in (500, 2))
    assert whole == dealt and whole


def test_standing_solves_the_equations(spark):
    rng = random.Random(3)
    posts = [(user, "P", user) for user in range(12)]
    replies = [(rng.randint(0, 19), "R", rng.choice([0, 0, 1, rng.randint(0, 11)])) for _ in range(60)]
    log = _log(spark, posts + replies + [(3, "R", 3)])
    got = {user: (standing, backers) for user, standing, backers in rows_of(r.seller_standing(log))}
    backs = {(u, item) for u, _, item in replies if u != item}
    users = sorted({x for pair in backs for x in pair})
    n, place = len(users), {user: i for i, user in enumerate(users)}
    passing = np.full((n, n), 1 / n)
    for user in users:
        backed = [place[v] for u, v in backs if u == user]
        if backed:
            passing[:, place[user]] = 0
            passing[backed, place[user]] = 1 / len(backed)
    want = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15 / n))
    assert sorted(got) == users and abs(sum(s for s, _ in got.values()) - 1) < 1e-9
    for user in users:
        assert abs(got[user][0] / want[place[user]] - 1) < 1e-3
        assert got[user][1] == sum(v == user for _, v in backs)


def test_standing_takes_few_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(r, "run_folder", lambda spark, name: f"{tmp_path}/{name}")
    rng = random.Random(4)
    posts = [(user, "P", user) for user in range(40)]
    r.seller_standing(_log(spark, posts + [(rng.randint(0, 59), "R", rng.randint(0, 39)) for _ in range(400)]))
    assert len(list(tmp_path.glob("seller_standing/received/step=*"))) <= 25


def test_standing_of_users_who_back_in_turns(spark):
    # User 0 backs all others, who back user 0: what is passed on goes back and forth.
    posts = [(user, "P", user) for user in range(6)]
    got = {user: standing for user, standing, _ in rows_of(r.seller_standing(_log(spark, posts + [x for i in range(1, 6) for x in ((0, "R", i), (i, "R", 0))])))}
    hub = (0.15 / 6 + 0.85 * 5 * 0.15 / 6) / (1 - 0.85 ** 2)
    assert abs(got[0] / hub - 1) < 1e-3 and abs(got[3] / ((1 - hub) / 5) - 1) < 1e-3


def test_nobody_backs_anybody(spark):
    assert rows_of(r.seller_standing(_log(spark, [(1, "P", 1), (1, "R", 1)]))) == []
    assert rows_of(r.items_also_replied(_log(spark, []))) == []
