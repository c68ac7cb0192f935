"""Merged suffixes are in order; removed bytes equal those found by comparing all strings."""

from __future__ import annotations

import random

import pytest

from tessera.llm.repeated_text import remove_repeats
from tessera.llm.suffix_merge import common_prefix, decoded, front_coded, merged


@pytest.mark.parametrize("n_runs", [0, 1, 3, 8])
def test_merge_gives_order_and_common_prefixes(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randrange(12))) for _ in range(rng.randrange(60))) for _ in range(n_runs)]
    got = list(merged([decoded(*front_coded(run)) for run in runs]))
    assert [s for _, _, s in got] == sorted(s for run in runs for s in run)
    assert [n for n, _, _ in got] == [common_prefix(a, b) for a, b in zip([b"", *(s for _, _, s in got)], (s for _, _, s in got), strict=False)]


def brute(rows, length=100):
    seen, out = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            string = raw[start:start + length]
            if string in seen:
                gone[start:start + length] = b"\1" * length
            seen.add(string)
        out[key] = len(raw), sum(gone), len([1 for run in bytes(gone).split(b"\0") if run]), bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(11)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))
    shared = [words(n) for n in (14, 18, 25, 60, 300)]
    rows = [(None, shared[3]), (1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "xy" * 3000), (6, "x" * 150), (7, shared[4]), (8, shared[4])]
    for key in range(20, 90):
        parts = [words(rng.randrange(40)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts.insert(rng.randrange(4), passage[cut:] if rng.random() < 0.5 else passage)
        if rng.random() < 0.3:
            parts = [shared[4][:700] + rng.choice("xyz") + shared[4][701:]]
        rows.append((key, rng.choice([" ", "\n", ""]).join(parts)))
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[7]]], "doc_id long, text string, bucket string")
    got = remove_repeats(docs).collect()
    expected = brute(rows)
    assert len(got) == len(rows) + 1
    for row in got:
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected[row["doc_id"]], row["doc_id"]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
