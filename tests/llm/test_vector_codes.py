import hashlib
import random

import numpy as np

from tessera.llm.vector_codes import embedding_codes, nearest_entries


def _brute_force(vectors, parts=16, entries=64, rounds=2):
    width = len(next(iter(vectors.values()))) // parts
    first = sorted(vectors)[:entries]
    result = {}
    books = []
    for part in range(parts):
        own = {key: tuple(v[part * width:(part + 1) * width]) for key, v in vectors.items()}
        book = [own[key] for key in first]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            members = {}
            for x in own.values():
                members.setdefault(nearest(x)[1], []).append(x)
            book = [tuple(sum(c) // len(c) for c in zip(*members[i])) if i in members else e for i, e in enumerate(book)]
        books.append(book)
        for key, x in own.items():
            distance, i = nearest(x)
            code, error = result.get(key, ("", 0))
            result[key] = code + f"{i:02x}", error + distance
    return result, hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()


def _table(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")


def test_codes_equal_brute_force(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-3, 3) / 64 for _ in range(32)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(40)]  # copies
    odd = [(2000, None, 1), (2001, [None] * 32, 1), (2002, [float("nan")] * 32, 1), (2003, [float("-inf")] * 32, None)]
    _table(spark, tmp_path, rows + odd)
    want, checksum = _brute_force({key: [int(np.floor(x * 256)) for x in v] for key, v, _ in rows})
    errors = {}
    for key, _, label in rows:
        errors[label] = errors.get(label, 0) + want[key][1]
    got = embedding_codes(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert {r["codebooks_sha256"] for r in got} == {checksum}
    assert {r["vec_id"]: r["label_error"] for r in got} == {key: errors[label] for key, _, label in rows}


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    _table(spark, tmp_path / "two", [(1, [0.5] * 16, None), (2, [1.0] * 16, None)])
    assert [r["error"] for r in embedding_codes(spark, str(tmp_path / "two")).collect()] == [0, 0]
    _table(spark, tmp_path / "none", [])
    assert embedding_codes(spark, str(tmp_path / "none")).collect() == []


def test_trie_in_small_blocks_equals_plain_distances():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(-4, 4, (500, 3)), axis=0)
    book = rng.integers(-4, 4, (10, 3))
    plain = ((rows[:, None] - book[None]) ** 2).sum(axis=2)
    entry, distance = nearest_entries(rows, book, nodes=7)
    assert (entry == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
