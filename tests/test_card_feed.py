"""The raw card JSON feed: decoding, quarantine and key profile."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.plans import cards
from tessera.sources import card_feed
from tests.compare import check_against_sql, rows_of

SQL_CASES = [
    (cards.card_json_ingest, cards.JSON_INGEST_SQL),
    (cards.card_json_rejects, cards.JSON_REJECTS_SQL),
    (cards.card_json_schema_profile, cards.JSON_SCHEMA_PROFILE_SQL),
]


@pytest.mark.parametrize("run,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql):
    check_against_sql(run(spark, tables_dir), duck, sql)


# Made-up feed lines for the test, covering each way a line can fail.
LINES = [
    '{"user_id": "U1", "card_num": "C1", "merchant": "M", "category": "food", "amount": 12.345, "ts": 1581000000}',
    '  {"ts": 1581000001, "amount": -0.005, "card_num": "C1", "user_id": "U\\u00e9"}\t',
    '{"user_id": "U2", "card_num": "C2", "merchant": null, "category": null, "amount": null, "ts": 1, "channel": "web"}',
    '{"user_id": "U3", "card_num": "C3", "amount": "1.50", "ts": 1581000000}',
    '{"user_id": "U3", "card_num": "C3", "amount": 1.5, "ts": "1581000000"}',
    '{"user_id": "U3", "card_num": "C3", "amount": 1.5, "ts": 1581000000.5}',
    '{"user_id": "U3", "card_num": "C3", "amount": 1.5, "ts": 1581000000.0}',
    '{"user_id": "U3", "card_num": "C3", "amount": 1.5}',
    '{"user_id": null, "card_num": "C3", "ts": 1}',
    '{"user_id": 7, "card_num": "C3", "ts": 1}',
    '{"user_id": "U3", "card_num": "C3", "category": 5, "ts": 1}',
    '{"user_id": "U3", "card_num": "C3", "ts": 1',
    '   ',
    '',
    '[1, 2]',
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame([("f.json", i + 1, x) for i, x in enumerate(LINES)],
                                 "file_name string, line_no bigint, line string")


def test_decode_edge_lines(feed):
    got = {r["line_no"]: r for r in card_feed.transactions(feed).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["amount"] == Decimal("12.35")
    assert got[2]["amount"] == Decimal("-0.01") and got[2]["user_id"] == "Ué"
    assert got[3]["merchant"] is None and got[3]["amount"] is None and got[3]["ts"] == 1
    bad = sorted(r[1] for r in rows_of(card_feed.rejects(feed)))
    assert bad == list(range(4, len(LINES) + 1))


def test_key_profile_kinds(feed):
    got = {r[0]: (r[1], r[2]) for r in rows_of(card_feed.key_profile(feed))}
    assert got["ts"][0] == ["fraction", "integer", "string"]
    assert got["amount"][0] == ["fraction", "null", "string"]
    assert got["channel"] == (["string"], 1)
    assert got["user_id"][0] == ["integer", "null", "string"]
    assert all(set(kinds) <= set(card_feed.KINDS) for kinds, _ in got.values())


def test_key_profile_goes_by_the_written_number(spark):
    lines = ['{"a": 1234567890123456789012345678901234567890123}', '{"b": 12345678901234567890.0}', '{"c": 1e2}', '{"d": -7}']
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    kinds = {r[0]: r[1] for r in rows_of(card_feed.key_profile(feed))}
    assert kinds == {"a": ["integer"], "b": ["fraction"], "c": ["fraction"], "d": ["integer"]}


def test_rejects_by_reason(spark, duck, tables_dir, feed):
    check_against_sql(cards.card_json_rejects_by_reason(spark, tables_dir), duck, cards.JSON_REJECTS_BY_REASON_SQL)
    got = dict(rows_of(card_feed.reject_reasons(feed)))
    assert got == {"blank": 2, "not_json": 1, "not_object": 1, "missing_field": 2, "wrong_type": 6}
    assert sum(got.values()) == card_feed.rejects(feed).count()
