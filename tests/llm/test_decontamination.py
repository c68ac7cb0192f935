"""Automaton matches against a search for every window in every document."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import decontamination
from tessera.llm.decontamination import BenchmarkAutomaton, contamination_report, drop_contaminated, words_of

REPORT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def brute(text, items, window):
    words, hit, keys = words_of(text), set(), set()
    for key, item in items:
        of_item = words_of(item)
        size = min(window, len(of_item))
        for i in range(len(of_item) - size + 1) if size else []:
            for j in range(len(words) - size + 1):
                if words[j:j + size] == of_item[i:i + size]:
                    hit |= set(range(j, j + size))
                    keys.add(key)
    return hit, keys


@pytest.mark.parametrize("window", [2, 4, 13])
def test_spans_equal_brute_force(window):
    rng = random.Random(window)
    text = lambda n, of="ab": " ".join(rng.choices(of, k=n))
    for _ in range(150):
        items = [(str(i), text(rng.randrange(0, 25), "abc"[:rng.randint(1, 3)])) for i in range(rng.randrange(5))]
        doc = text(rng.randrange(60), "abcd"[:rng.randint(2, 4)])
        spans, keys = BenchmarkAutomaton(items, window).spans_in(words_of(doc))
        hit, expected = brute(doc, items, window)
        assert {i for a, b in spans for i in range(a, b)} == hit and keys == expected
        assert spans == sorted(spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


@pytest.mark.parametrize("chars", [decontamination.AUTOMATON_CHARS, 40])
def test_report_is_the_same_for_any_number_of_automatons(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    rng = random.Random(1)
    items = [(i, " ".join(rng.choices("uvwxyz", k=rng.randrange(1, 30)))) for i in range(12)] + [(12, None), (12, ""), (3, "u v")]
    texts = [None, "", "É, é!", "word " * 20000, items[3][1], items[5][1] + " zz" * 900] + [" ".join(rng.choices("uvwxyz", k=40)) for _ in range(20)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, contamination string")
    got = {}
    for row in contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        got.setdefault(row["doc_id"], []).append(tuple(row)[1:])
    for i, text in enumerate(texts):
        hit, keys = brute(text, items, 13)
        n = len(words_of(text))
        names = ",".join(sorted(map(str, keys)))
        assert (n, len(hit), len(keys), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= n) in got[i // 2]


def test_dropping_keeps_clean_rows_as_they_are(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, "a"), (2, passage + " other" * 1000, "a"), (None, None, None)], "doc_id long, text string, contamination string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in drop_contaminated(docs, items).collect()) == [0, 2]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).columns == docs.columns
