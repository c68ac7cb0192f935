"""Credential patterns and guess costs. All credentials here are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import random

from tessera.llm.secrets import NEIGHBOURS, REPEAT_COST, WALK_COST, find_secrets, find_spans, guess_cost, secret_report


def kinds(text):
    return [(kind, text[start:end]) for start, kind, end in find_spans(text)]


def test_fixed_patterns():
    assert kinds("é PassWord = 'abcd1234' x") == [(0, "PassWord = 'abcd1234")]
    assert kinds("token=token:abcdefgh") == []
    assert kinds("to\u212aen: abcdefgh") == []  # a Kelvin sign is not the letter k
    assert kinds("AKIA" + "Z9" * 6 + " AKIA123") == [(1, "AKIA" + "Z9" * 6)]
    assert kinds("g" + "0a" * 16 + "f " + "0a" * 15) == [(2, "0a" * 16 + "f")]


def test_costly_values_in_context():
    assert kinds("the pwd is x9Kq!27vTz# now") == [(3, "x9Kq!27vTz#")]
    assert kinds("Authorization: Bearer q8Zt-77LmPwx_1") == [(3, "q8Zt-77LmPwx_1")]
    assert kinds("pwd: Password1 and password is required") == []


def test_names_with_a_prefix_and_values_of_one_case():
    key = "wJq7rXUtnFEMIk7MDENGbPxRfiCYz9Kq3LmTv5Ha"
    assert kinds(f"AWS_SECRET_ACCESS_KEY={key}") == [(3, key)]
    assert kinds("DB_PASSWORD='x9Kq!27vTz#'") == [(3, "x9Kq!27vTz#")]
    assert kinds("dbPass=x9Kq!27vTz# compass: x9Kq!27vTz#") == [(3, "x9Kq!27vTz#")]
    assert kinds("pwd: zkqjxvwpfhgmtrbn") == [(3, "zkqjxvwpfhgmtrbn")]


def test_frequent_words_are_no_credentials(spark):
    texts = ["people need understanding"] * 3 + ["the pwd is understanding"] + ["the pwd is zkqjxvwpfhgmtrbn"] * 3
    found = find_secrets(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {r["text"] for r in found if r["secrets"]} == {texts[-1]}


def test_guess_costs_follow_the_cheapest_build():
    assert guess_cost("") == 0
    assert guess_cost("aaaaaaaaaaaa") < guess_cost("aebdcf") < guess_cost("aebdcfzkwvox")
    assert guess_cost("qwertyuiop") < 3 and guess_cost("P@ssw0rd") < 2 and guess_cost("1999-12-31") <= 4.5
    assert guess_cost("dragon1987") <= guess_cost("dragon") + 2.0
    assert guess_cost("k7" * 5000) < 5 and guess_cost("1qaz2wsx3edc") < 8
    assert guess_cost("".join(random.Random(1).choices("abcdefghijkmnop23456789", k=5000))) > 1000


def _least(value, ranks):
    """The cheapest of all ways to cut ``value`` into pieces, each one tried."""

    @functools.cache
    def piece(text):
        costs = [math.log10(10 if text.isdigit() else 26 if text.isalpha() else 33)] if len(text) == 1 else []
        if len(text) >= 3 and all(pair in NEIGHBOURS for pair in zip(text, text[1:])):
            costs.append(WALK_COST)
        costs += [whole(text[:n]) + REPEAT_COST for n in range(1, len(text) // 2 + 1) if len(text) % n == 0 and text == text[:n] * (len(text) // n)]
        if text in ranks:
            costs.append(ranks[text])
        return min(costs, default=math.inf)

    @functools.cache
    def whole(text):
        return min((piece(text[:n]) + whole(text[n:]) for n in range(1, len(text) + 1)), default=0.0)

    return whole(value)


def test_guess_costs_equal_all_segmentations():
    rng = random.Random(4)
    ranks = {"abc": 0.5, "qaq": 1.0, "wswsa": 1.5}
    for _ in range(400):
        value = "".join(rng.choices(["a", "b", "q", "w", "s", "abc", "qaq", "#", "aw", "wswsa"], k=rng.randint(1, 7)))
        assert math.isclose(guess_cost(value, ranks), _least(value, ranks)), value


def test_values_that_a_pattern_has_in_part():
    assert kinds("DB_PASSWORD='x9Kq27vT!zz#Lm8Pq'") == [(0, "PASSWORD='x9Kq27vT"), (3, "x9Kq27vT!zz#Lm8Pq")]
    assert kinds("(token=x9Kq27vTzzLm8Pq)") == [(0, "token=x9Kq27vTzzLm8Pq")]


def test_report_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "secret: abcdefgh AKIA" + "A" * 12, "x"), (None, None, "x"), (1, "", None), (2, "a" * 100_000, "x")], "doc_id long, text string, secrets string")
    rows = secret_report(docs).collect()
    first = next(r for r in rows if r["n_assign"])
    assert first["spans"] == "assign:0:16,access:17:33" and first["base_sha256"] == hashlib.sha256(first["spans"].encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((r["n_hex"], r["spans"]) for r in rows if r["base_sha256"] == empty) == [(0, ""), (0, "")]
    assert sum(r["n_hex"] for r in rows) == 1
    assert secret_report(docs.limit(0)).count() == 0
