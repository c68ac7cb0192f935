"""Top-k answers equal those from all inner products."""

from __future__ import annotations

import numpy as np

from tessera.llm import vector_search


def test_answers_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 70)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (600, 8))
    vectors[100:130] = vectors[50]  # ties
    ids = [*range(598), 50, 50]
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors, strict=True)] + [(None, [1] * 8, None), (700, None, "x"), (650, [10**6], "x"), (651, [], "x")]
    got = vector_search.top_by_inner_product(spark.createDataFrame(rows, "vec_id long, vector array<long>, rank string").repartition(3)).collect()
    valid = [(i, np.pad(np.array(v, int), (0, 8 - len(v)))) for i, v, _ in rows if i is not None and v is not None]
    expected = []
    for at, (key, query) in enumerate(valid):
        if key % 50 == 0:
            scores = sorted((-int(query @ v), other) for j, (other, v) in enumerate(valid) if j != at)[:5]
            expected += [(key, rank, other, -score) for rank, (score, other) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_by_inner_product(rows).collect()] == [(0, 1, 1, 11)]
    assert vector_search.top_by_inner_product(rows.limit(0)).count() == 0


def test_non_finite_components_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, 0.25]), (50, [float("nan"), 1.0]), (1, [float("inf"), 1.0]), (2, [None, 1.0]), (3, None), (4, [-0.001, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in vector_search.nearest_embeddings(spark, str(tmp_path)).collect()] == [(0, 1, 4, 128 * -1 + 64 * 256)]


def test_queries_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(120)], "vec_id long, vector array<long>")
    plan = vector_search.top_by_inner_product(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
