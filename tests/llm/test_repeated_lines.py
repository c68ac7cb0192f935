"""Deleted lines equal those that a search over all earlier passages finds."""

from __future__ import annotations

import random

from tessera.llm.repeated_lines import delete_repeated_passages


def brute(rows, least):
    lines = {key: text.split("\n") for key, text in rows if text is not None}
    seen, gone = set(), {key: set() for key, _ in rows}
    for key in sorted(lines, key=lambda k: (k is not None, k)):
        for start in range(len(lines[key])):
            words = 0
            for end, line in enumerate(lines[key][start:], start + 1):
                words += len(line.split())
                if words >= least:
                    passage = tuple(lines[key][start:end])
                    if passage in seen:
                        gone[key] |= set(range(start, end))
                    seen.add(passage)
    return {key: (None if key not in lines else "\n".join(x for i, x in enumerate(lines[key]) if i not in gone[key]), len(gone[key])) for key, _ in rows}


def test_equals_brute_force(spark):
    rng = random.Random(2)
    pool = ["", "", "a b", "c", "d e f g", "x y z", "one two three four five"]
    rows = [(i, "\n".join(rng.choice(pool[:rng.randint(2, 7)]) for _ in range(rng.randrange(1, 25)))) for i in range(40)]
    rows += [(None, rows[3][1]), (100, None), (101, ""), (102, "long " * 60_000), (103, "long " * 60_000)]
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, rows[0]]], "doc_id long, text string, n_lines string")
    got = delete_repeated_passages(docs, least_words=7).collect()
    expected = brute(rows, 7)
    assert len(got) == len(rows) + 1
    assert all((r["text"], r["n_removed"]) == expected[r["doc_id"]] for r in got)


def test_whole_run_goes(spark):
    run = "\n".join(" ".join(f"{name}{i}" for i in range(words)) for name, words in (("a", 30), ("b", 25), ("c", 3)))
    docs = spark.createDataFrame([(1, f"x\n{run}\ny", 5), (2, f"{run}\nz", 6)], "doc_id long, text string, removed_lines int")
    got = delete_repeated_passages(docs).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["removed_lines"]) for r in got) == [(1, 0, 5), (2, 3, 6)]
    assert {r["text"] for r in got} == {f"x\n{run}\ny", "z"}


def test_nothing_repeats(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "c")], "doc_id long, text string")
    assert sorted(tuple(r) for r in delete_repeated_passages(docs).collect()) == [(1, "a\nb", 2, 0), (2, "c", 1, 0)]
    assert delete_repeated_passages(docs.limit(0)).count() == 0
