"""Water-filled targets and the words that the mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix_sources, mixed_corpus


def expected_targets(sizes, weights):
    total, full = sum(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        target = [3 * s if i in full else left * w / free for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        over = {i for i, s in enumerate(sizes) if i not in full and target[i] > 3 * s}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 9)), rng.choice(["a", "b", "b", "b", "Z", "é", None])) for i in range(4000)] + [(9000, "x " * 10, "tiny"), (9001, None, "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    mix = mix_sources(docs).collect()
    order = sorted({r[2] for r in rows if r[2]}) + [None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == source) for source in order]
    for source, size, target in zip(order, sizes, expected_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(order))]), strict=True):
        own = [r for r in mix if r["source"] == source]
        assert {r["source_size"] for r in own} == {size} and own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["repeats"] * r["size"] for r in own) - target) <= 10
        assert max(r["repeats"] for r in own) <= 3
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert mixed_corpus(docs).count() == sum(r["repeats"] for r in mix)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", "a")], "doc_id long, text string, source string")
    assert mix_sources(docs.limit(0)).count() == 0
    assert {(r["size"], r["target"], r["repeats"]) for r in mix_sources(docs).collect()} == {(0, 0.0, 0)}
