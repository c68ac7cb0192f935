"""Monthly trends, rapid use and category repair: reference SQL and edge rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tessera.config import run_folder
from tessera.plans import card_usage as c
from tests.compare import check_against_sql, rows_of

CASES = [
    (c.card_monthly_trend, c.MONTHLY_TREND_SQL),
    (c.card_rapid_use_alerts, c.RAPID_USE_SQL),
    (c.card_category_repair_job, c.CATEGORY_REPAIR_SQL),
    (c.card_unusual_purchases, c.UNUSUAL_PURCHASES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql):
    check_against_sql(run(spark, tables_dir), duck, sql)


SCHEMA = "user_id string, card_num string, merchant string, category string, amount decimal(18,2), ts bigint"
JANUARY, MARCH = 1577836800, 1583020800


def test_months_without_spend_count_zero(spark):
    # Made-up purchases for the test, none in February.
    rows = [("u", "c", "m", None, Decimal("5"), JANUARY), ("u", "c", "m", "food", None, MARCH), ("u", "c", "m", "food", Decimal("9"), None)]
    got = {(r["category"], r["month"].month): tuple(r)[3:] for r in c.monthly_trend(spark.createDataFrame(rows, SCHEMA)).collect()}
    zero, five = Decimal("0.00"), Decimal("5.00")
    assert got == {
        (None, 1): (1, five, None, None), (None, 3): (0, zero, five, -five), ("food", 1): (0, zero, None, None), ("food", 3): (1, zero, zero, zero),
    }


def test_rapid_use_joins_across_hours_and_ignores_second_deliveries(spark):
    # Made-up purchases for the test: a run over a full hour, a pair with a second delivery, a run just too slow.
    at = lambda card, seconds, merchant="m": ("u", card, merchant, "food", Decimal("1"), JANUARY + seconds)
    rows = [at("a", s, f"m{s % 2}") for s in (3000, 3600, 4200)] + [at("b", 0), at("b", 0), at("b", 600)] + [at("d", s) for s in (0, 601, 1201)]
    got = rows_of(c.rapid_use_alerts(spark.createDataFrame(rows, SCHEMA)))
    assert got == [("u", "a", JANUARY + 3000, JANUARY + 4200, 3, 1, Decimal("3.00"))]


def test_repair_takes_the_merchants_usual_category(spark):
    # Made-up purchases for the test.
    rows = [
        ("u", "1", "Shop  One ", " Food", Decimal("1"), 1), ("u", "2", "shop one", "toys", Decimal("1"), 2), ("u", "3", "SHOP ONE", "  ", None, 3),
        ("u", "4", " ", None, Decimal("1"), None), ("u", "5", None, "Food", Decimal("1"), 5),
    ]
    folder = run_folder(spark, "test_repair")
    tx = spark.createDataFrame(rows, SCHEMA)
    c.write_repaired(tx, folder)
    got = {r["card_num"]: (r["category"], r["category_source"]) for r in c.write_repaired(tx, folder).collect()}
    assert got == {"1": ("food", "given"), "2": ("toys", "given"), "3": ("toys", "merchant"), "4": (None, "none"), "5": ("food", "given")}
    assert c.write_repaired(tx.limit(0), folder).count() == 0 and c.monthly_trend(tx.limit(0)).count() == 0


def test_month_names_are_utc(spark):
    row = ("u", "c", "m", "food", Decimal("1"), JANUARY - 1)
    assert c.monthly_trend(spark.createDataFrame([row], SCHEMA)).first()["month"] == dt.date(2019, 12, 1)


def test_quantiles_of_few_and_large_amounts(spark):
    # Made-up purchases for the test.
    amounts = ["0.01", "5.00", "5.00", "9999999999999999.99", "7.00", "-3.00"]
    rows = [("U1", "C1", None, " Food" if i % 2 else "food ", Decimal(a), i) for i, a in enumerate(amounts)] + [("U1", "C1", "M", " ", Decimal(1), 1)]
    got = rows_of(c.unusual_purchases(spark.createDataFrame(rows + rows[:2], SCHEMA), q="0.8"))
    assert [r[4:] for r in got] == [(Decimal("9999999999999999.99"), 3, Decimal("5.00"), Decimal("7.00"))]
    assert rows_of(c.unusual_purchases(spark.createDataFrame([], SCHEMA))) == []


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lookalikes_equal_all_pairs(spark):
    # Made-up merchant names for the test.
    rng = random.Random(6)
    names = ["abcd", "abcde", "Caf\u00e9  Rose", "cafe rose", " CAF\u00c9 ROSE ", "aaaaaaaaaaaa", "aaaaaaaaaa", None, " "]
    for _ in range(60):
        word = "".join(rng.choices("abc d", k=rng.randint(4, 22)))
        names += [word, "".join(x if rng.random() > 0.12 else rng.choice(["", "a", "xy"]) for x in word)]
    names += names[:20]
    tx = spark.createDataFrame([("U1", "C1", name, "food", Decimal(1), 1) for name in names], SCHEMA)
    counts = {}
    for name in names:
        if name and name.split():
            key = " ".join(x for x in name.lower().split(" ") if x)
            counts[key] = counts.get(key, 0) + 1
    want = set()
    for a in counts:
        for b in counts:
            if (-counts[a], a) < (-counts[b], b) and (d := _distance(a, b)) <= max(len(a), len(b)) // 5:
                want.add((a, b, d, counts[a], counts[b]))
    got = rows_of(c.merchant_lookalikes(tx))
    assert len(got) == len(set(got)) and set(got) == want and want
