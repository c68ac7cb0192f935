"""Card spend reports: reference SQL at sf0.01, edge rows and roll-up laws."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.plans import cards
from tests.compare import check_against_sql, rows_of

SQL_CASES = [
    (cards.card_spend_by_user, cards.SPEND_BY_USER_SQL, False),
    (cards.card_spend_by_card, cards.SPEND_BY_CARD_SQL, True),
    (cards.card_spend_by_card_category, cards.SPEND_BY_CARD_CATEGORY_SQL, True),
    (cards.card_distinct_categories, cards.DISTINCT_CATEGORIES_SQL, False),
    (cards.card_top_category, cards.TOP_CATEGORY_SQL, False),
    (cards.card_largest_transaction, cards.LARGEST_TRANSACTION_SQL, False),
    (cards.card_report_lines, cards.REPORT_LINES_SQL, False),
    (cards.card_category_report_lines, cards.CATEGORY_REPORT_LINES_SQL, True),
    (cards.card_user_profile, cards.USER_PROFILE_SQL, False),
    (cards.card_transactions_quality, cards.TRANSACTIONS_QUALITY_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql, ordered):
    check_against_sql(run(spark, tables_dir), duck, sql, ordered=ordered)


SCHEMA = "user_id string, card_num string, merchant string, category string, amount decimal(18,2), ts bigint"
# Made-up transactions for the test around the period bounds.
EDGE = [
    ("u1", "c1", "m", "food", Decimal("999"), 1580515199),
    ("u1", "c1", "m", "food", Decimal("30"), 1580515200),
    ("u1", "c2", "m", "food", Decimal("30"), 1581000000),
    ("u1", "c1", "m", "travel", Decimal("50"), 1583020799),
    ("u1", "c1", "m", "travel", Decimal("999"), 1583020800),
    ("u2", "c3", "m", "books", Decimal("20"), 1581000000),
    ("u2", "c3", "m", "games", Decimal("20"), 1581000001),
    ("u2", "c3", "m", None, None, 1581000002),
    ("u3", "c4", "m", "Travel ", None, None),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_period_is_half_open(edge):
    got = dict(rows_of(cards.spend_by_user(edge)))
    assert got == {"u1": Decimal("110.00"), "u2": Decimal("40.00")}


def test_top_category_sums_across_cards_and_ties_to_greatest(edge):
    got = {r[0]: (r[1], r[2]) for r in rows_of(cards.top_category(edge))}
    assert got == {"u1": ("food", Decimal("60.00")), "u2": ("games", Decimal("20.00"))}


def test_largest_transaction(edge):
    got = {r[0]: (r[1], r[2]) for r in rows_of(cards.largest_transaction(edge))}
    assert got == {"u1": ("travel", Decimal("50.00")), "u2": ("games", Decimal("20.00"))}


def test_distinct_categories_skip_null(edge):
    got = dict(rows_of(cards.distinct_categories(edge)))
    assert got == {"u1": ["food", "travel"], "u2": ["books", "games"]}


def test_report_line_format(spark):
    df = spark.createDataFrame(
        [("U1", "XXXX-0042", "m", "x", Decimal("110"), 1581000000),
         ("U2", "XXXX-0001", "m", "x", Decimal("-0.5"), 1581000000)], SCHEMA)
    assert sorted(r[0] for r in rows_of(cards.report_lines(df))) == [
        "U1 on XXXX-0042-->$110.00", "U2 on XXXX-0001-->$-0.50"]


def test_card_totals_roll_up(spark, tables_dir):
    by_user = dict(rows_of(cards.card_spend_by_user(spark, tables_dir)))
    rolled = {}
    for u, _, _, t in rows_of(cards.card_spend_by_card_category(spark, tables_dir)):
        if t is not None:
            rolled[u] = rolled.get(u, 0) + t
    assert {u: t for u, t in by_user.items() if t is not None} == rolled


def test_percentiles_within_tolerance(spark, duck, tables_dir):
    got = {r[0]: (r[1], r[2]) for r in rows_of(cards.card_amount_percentiles_by_category(spark, tables_dir))}
    exact = duck.execute("""
        WITH r AS (SELECT category, amount, cume_dist() OVER (PARTITION BY category ORDER BY amount) AS cd
                   FROM card_transactions WHERE ts >= 1580515200 AND ts < 1583020800
                   AND amount IS NOT NULL AND category IS NOT NULL)
        SELECT category, min(amount) FILTER (WHERE cd >= 0.5), min(amount) FILTER (WHERE cd >= 0.95)
        FROM r GROUP BY category""").fetchall()
    assert set(got) == {r[0] for r in exact}
    for cat, p50, p95 in exact:
        assert abs(got[cat][0] - float(p50)) <= 0.05 * abs(float(p50))
        assert abs(got[cat][1] - float(p95)) <= 0.05 * abs(float(p95))
