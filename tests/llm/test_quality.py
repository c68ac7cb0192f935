"""The additive model learns single features and pairs, and scores held-out documents well."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.quality import document_quality, fit_additive_model, keep_good, score_quality, train_quality_model


def test_pairs_catch_what_single_features_miss():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit_additive_model(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_held_out_documents_are_ranked_well(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = document_quality(spark, tables_dir).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows["score"][rows["quality"] == 1], rows["score"][rows["quality"] == 0]
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, "a " * 50_000, None), (2, "a", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(2, 1), (None, 0), (1, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = [r["score"] for r in score_quality(docs, train_quality_model(docs, some)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert keep_good(docs, labels).columns == docs.columns
    assert keep_good(docs.where(F.lit(False)), labels).count() == 0
