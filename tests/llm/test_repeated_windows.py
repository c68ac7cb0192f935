import random
from collections import Counter

from tessera.llm.repeated_windows import delete_repeated_windows


def _brute_force(texts, window):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for own in words:
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(own), len(gone), b" ".join(word for i, word in enumerate(own) if i not in gone).decode()


def _check(spark, texts, window=12, **settings):
    docs = spark.createDataFrame([(i, text, i % 3, "x") for i, text in enumerate(texts)], "doc_id long, text string, key int, n_words string")
    got = delete_repeated_windows(docs.repartition(5), window, **settings)
    assert got.columns == ["doc_id", "key", "n_words", "n_removed", "text"]
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(i, i % 3, *want) for i, want in enumerate(_brute_force(texts, window))]


def _texts():
    rng = random.Random(4)
    common = ["w" + str(i) for i in range(400)]
    passages = [rng.choices(common, k=rng.choice([11, 12, 13, 40])) for _ in range(6)]
    texts = []
    for _ in range(80):
        words = rng.choices(common, k=rng.randint(0, 30))
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            words += passage + rng.choices(common, k=rng.randint(0, 20))
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts + ["a " * 50, "b " * 12, "é é " * 20, None, "", " \n", texts[3], texts[3], texts[5] + " end"]


def test_equals_brute_force(spark):
    _check(spark, _texts())


def test_crowded_minimisers_and_short_ones(spark):
    _check(spark, _texts(), minimiser=2, crowd=2)


def test_no_documents(spark):
    assert delete_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
