"""Token counts and unigram scores equal a plain computation; the model is proper and beats unigrams."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.llm import language_model
from tessera.llm.language_model import sample_tables, score_texts


def test_seats_follow_the_weights():
    rng = np.random.default_rng(1)
    counts = np.array([1, 50, 50, 5000])
    tables = np.mean([sample_tables(counts, np.array([1.0, 0.01, 20.0, 3.0]), 0.5, rng, 60) for _ in range(60)], axis=0)
    assert tables[0] == 1 and tables[1] < 8 and 15 < tables[2] < 35 and tables[3] > 5


@pytest.mark.parametrize(("customers", "new", "exact"), [(50, 20.0, 26.8), (5000, 3.0, 6.0), (5000, 12.0, 21.0), (20_000, 300.0, 500.3)])
def test_table_counts_of_frequent_words_meet_their_exact_means(customers, new, exact):
    tables = sample_tables(np.full(400, customers), np.full(400, new), 0.6, np.random.default_rng(2))
    assert tables.mean() == pytest.approx(exact, rel=0.06)


@pytest.mark.parametrize("common", [language_model.COMMON_WORDS, 5])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    rng = random.Random(8)
    speech = [[f"{c}{i}{c}" for i in range(40)] for c in "abcdé"]
    texts = [" ".join(rng.choice(rng.choice([words, words[:5]])) for _ in range(60)) for words in speech for _ in range(60)]
    texts += [None, "", "A0A\x0b unknown\xa0word  a0a", "a0a " * 50_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "b1b", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 1).toPandas()
    tokens = lambda text: ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").replace("\xa0", "_").split()] + [""]
    counts = Counter(w for key, text, _ in rows if (key or 0) % 4 != 1 for w in tokens(text))
    total = counts.total()
    expected = sorted(
        (len(tokens(t)), sum(w in counts for w in tokens(t)), sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)))
        for _, t, _ in rows
    )
    assert (got["train_tokens"] == total).all()
    assert np.allclose(sorted(got[["n_tokens", "n_known", "base_score"]].itertuples(index=False, name=None)), expected)
    held_out = got[got["doc_id"] % 4 == 1]
    assert held_out["score"].sum() > held_out["base_score"].sum() * 0.9 and (got["score"] < 0).all()


def _chances(spark, train: list[str], asked: list[str]) -> dict[str, float]:
    rows = [*enumerate(train), *((1000 + i, text) for i, text in enumerate(asked))]
    scores = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()
    by_id = {r["doc_id"]: 10 ** r["score"] for r in scores}
    return {text: by_id[1000 + i] for i, text in enumerate(asked)}


def test_the_chances_of_all_texts_sum_to_one(spark):
    words = [f"w{i}" for i in range(9)]
    known = [*words, "new"]
    train = [" ".join(random.Random(i).choices(words, weights=range(1, 10), k=30)) for i in range(20)]
    chance = _chances(spark, train, ["", *known, *(f"{v} {w}" for v in known for w in known)])
    single = np.array([chance[w] for w in known])
    # A longer text's chance follows from those of its pairs and words, and so does the sum over all lengths.
    steps = np.array([[chance[f"{v} {w}"] / chance[w] for w in known] for v in known])
    assert chance[""] + np.linalg.solve(np.eye(len(known)) - steps, single).sum() == pytest.approx(1, rel=1e-5)


def test_scores_equal_a_plain_computation_where_no_seat_is_left_to_chance(spark):
    # Every word follows one other word once, so every restaurant has one customer.
    pairs = {("", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "")}
    m = language_model
    unseen = (m.PARENT_STRENGTH + m.PARENT_DISCOUNT * 5) / 6

    def chance(text: str) -> float:
        words, result = ["", *text.split(), ""], 1.0
        for before, word in zip(words, words[1:], strict=False):
            parent = ((1 - m.PARENT_DISCOUNT) * (word in "abcd") + unseen) / (m.PARENT_STRENGTH + 5)
            own = (1 - m.DISCOUNT) * ((before, word) in pairs)
            result *= (own + (m.STRENGTH + m.DISCOUNT) * parent) / (m.STRENGTH + 1) if before in "abcd" else parent
        return result

    got = _chances(spark, ["a b c d"], ["", "a b", "b a", "x a", "a b c d", "d c b a"])
    assert got == pytest.approx({text: chance(text) for text in got}, rel=1e-5)


def test_a_known_phrase_scores_higher_than_its_words_in_another_order(spark):
    rng = random.Random(4)
    noise = [" ".join(rng.choices(["red", "fox", "runs", "home", "now"], k=8)) for _ in range(10)]
    phrase = "the quick red fox runs home"
    got = _chances(spark, [*noise, *[phrase] * 5], [phrase, "home red the runs quick fox"])
    assert got[phrase] > 100 * got["home red the runs quick fox"]


def test_no_table_of_pairs_is_kept(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{i}" for i in rng.zipf(1.3, 400) % 100_000) for _ in range(1000)]
    work = Path(run_folder(spark, "any")).parents[1]
    before = set(work.rglob("*.parquet"))
    scores = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 7 != 2)
    assert scores.count() == len(texts)
    assert sum(path.stat().st_size for path in set(work.rglob("*.parquet")) - before) < sum(map(len, texts)) / 10


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[1:4] for r in score_texts(docs, F.lit(False)).collect()] == [(3, 0, 0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
