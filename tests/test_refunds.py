"""Refunds find the purchases they return; spend is corrected in the purchase's month."""

from __future__ import annotations

import random
from decimal import Decimal

from tessera.config import run_folder
from tessera.plans import refunds as r
from tests.compare import check_against_sql

SCHEMA = "user_id string, card_num string, merchant string, category string, amount decimal(18,2), ts bigint"
DAY = 86400


def test_matches_reference_sql(spark, duck, tables_dir):
    check_against_sql(r.card_refund_job(spark, tables_dir), duck, r.REFUNDS_SQL)


def test_equals_comparing_all_pairs(spark):
    # Made-up purchases and refunds for the test, many at the same second or amount.
    rng = random.Random(3)
    amounts = [*range(-9, 10), -(2**40), 2**40, None]
    rows = [
        (rng.choice("uv"), "c", rng.choice(["Shop", " shop ", "my  shop", "My Shop", "", None]), rng.choice(["x", None]), None if cents is None else Decimal(cents) / 100,
         rng.choice([None, *(day * DAY + second for day in (-1, 0, 1, 5) for second in (0, 1, 2))]))
        for cents in rng.choices(amounts, k=500)
    ]
    name = lambda merchant: " ".join((merchant or "").lower().split())
    expected = set()
    for row in set(rows):
        if row[4] is not None and row[4] < 0:
            fits = [
                (p[5], -p[4]) for p in rows
                if None not in (p[4], p[5], row[5]) and p[4] >= -row[4] and p[5] <= row[5] and p[:2] == row[:2] and name(p[2]) == name(row[2]) != ""
            ]
            ts, less = max(fits, default=(None, None))
            expected.add((*row, ts, less and -less))
    got = [tuple(x) for x in r.match_refunds(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_spend_is_corrected_in_the_month_of_the_purchase_and_reruns_replace_it(spark):
    # Made-up transactions for the test: a January purchase returned in part in February, and a refund without one.
    rows = [("u", "c", "m", "x", Decimal("9"), 0), ("u", "c", "m", "x", Decimal("5"), 40 * DAY), ("u", "c", "m", "x", Decimal("-6"), 41 * DAY), ("u", "c", "n", "x", Decimal("-1"), 0)]
    out = run_folder(spark, "refund_test")
    for _ in range(2):
        assert r.write_refunds(spark.createDataFrame(rows, SCHEMA), out).count() == 2
    spend = {str(x["month"]): x["spend"] for x in spark.read.parquet(f"{out}/spend").collect()}
    assert spend == {"1970-01-01": Decimal("3.00"), "1970-02-01": Decimal("5.00")}
    assert [x["merchant"] for x in spark.read.parquet(f"{out}/unmatched").collect()] == ["n"]


def test_no_transactions(spark):
    assert r.match_refunds(spark.createDataFrame([], SCHEMA)).count() == 0
