"""Steps that filter or repeat documents leave all other columns as they came."""

from __future__ import annotations

import random

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import mixed_corpus
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.quality import keep_good

EXTRA = [
    "contamination", "quality_of_text", "size", "source_size", "target", "repeats", "whole", "mix_slice", "mix_source",
    "kept_id", "kept_key", "kept_rows", "component", "text_key", "features", "score", "Text ", "a.b",
]


def test_columns_with_names_that_the_steps_use(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    # The second row copies the first; the fourth is a benchmark item.
    texts[1] = texts[0]
    rows = [(i, text, "ab"[i % 2], *(f"{name} {i}" for name in EXTRA)) for i, text in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"`{name}` string" for name in EXTRA)]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    items = spark.createDataFrame([("q", texts[3])], "item_id string, text string")
    got = {
        "near": drop_near_duplicates(docs), "clean": drop_contaminated(docs, items), "mixed": mixed_corpus(docs), "good": keep_good(docs, labels),
    }
    kept = {}
    for name, result in got.items():
        assert result.schema.names == docs.schema.names
        found = [tuple(r) for r in result.collect()]
        assert set(found) <= set(rows)
        kept[name] = {r[0] for r in found}
    assert kept["near"] == {*range(13)} - {1}
    assert kept["clean"] == {*range(14)} - {3}
    assert kept["mixed"] and kept["good"]
