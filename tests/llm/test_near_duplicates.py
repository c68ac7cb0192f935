"""Dart signatures estimate similarity; classes equal those from comparing all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tessera.llm.dart_minhash import shingles, signatures, similarity
from tessera.llm.near_duplicates import connected, drop_near_duplicates, near_duplicate_classes


def weighted(text):
    return np.unique(shingles([text])[0], return_counts=True)


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"e{rng.random()}"
    return " ".join(words)


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(300)] + ["z"] * 100
    a, b = " ".join(words), edited(rng, words, 12)
    got, _ = signatures([a, b, a, "", None, "one two", "ONE  two\n"], coordinates=4096)
    assert np.mean(got[0] == got[1]) == pytest.approx(similarity(weighted(a), weighted(b)), abs=0.04)
    assert (got[0] == got[2]).all() and (got[5] == got[6]).all() and not got[3:5].any()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (100, 95)], "centre long, node long")
    assert {(r["node"], r["component"]) for r in connected(links).collect()} == {(i, 0) for i in range(41)} | {(i, 90) for i in (90, 95, 100)}


def test_classes_equal_all_pairs_and_one_row_of_each_stays(spark):
    rng = random.Random(7)
    texts = [None, "", "", "short one", "short one", "short two"]
    for size, copies in ((60, 30), (200, 12), (3000, 3), (30, 1)):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(words)] * 2 + [edited(rng, words, rng.randrange(1, 2 + size // 60)) for _ in range(copies)]
    rows = [(i, text, i % 3) for i, text in enumerate(texts)] + [(None, texts[-1], 0), (3, texts[3], 1)]
    rng.shuffle(rows)
    group = list(range(len(rows)))
    counted = [weighted(text) for _, text, _ in rows]
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (rows[i][1] or "") == (rows[j][1] or "") or similarity(counted[i], counted[j]) >= 0.8:
            group = [group[i] if g == group[j] else g for g in group]
    expected = {}
    for (key, _, _), g in zip(rows, group, strict=True):
        expected.setdefault(g, []).append(key)
    docs = spark.createDataFrame(rows, "doc_id long, text string, rows long")
    got = {}
    for row in near_duplicate_classes(docs).collect():
        got.setdefault(row["class_id"], []).append(row["doc_id"])
    order = lambda keys: sorted(keys, key=str)
    assert {k: order(v) for k, v in got.items()} == {min(x for x in v if x is not None): order(v) for v in expected.values()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(got)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_unlike_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one two three"), (None, "four five six"), (None, "seven eight"), (5, "nine ten"), (5, "eleven twelve"), (5, "nine ten"), (None, "eleven twelve"), (None, "seven eight")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {(None, "eleven twelve")}, key=str)


def test_pairs_on_a_shared_template_are_linked(spark):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(400)]
    texts = []
    for i in range(250):
        words = template + [f"p{i}.{j}" for j in range(90)]
        texts += [" ".join(words), edited(rng, words, 9)]
    assert similarity(weighted(texts[0]), weighted(texts[2])) < 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    of = {r["doc_id"]: r["component"] for r in near_duplicate_classes(docs).collect()}
    similar = [i for i in range(0, len(texts), 2) if similarity(weighted(texts[i]), weighted(texts[i + 1])) >= 0.8]
    assert len(similar) > 200 and [i for i in similar if of[i] != of[i + 1]] == []
