import random
import re
from collections import Counter

from tessera.llm.source_audit import audited_sources


def _brute_force(docs, least=3, top=200):
    docs = [tuple(x or "" for x in row) for row in docs]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) for *_, text in docs]
    rows = set()
    for lang in {d[0] for d in docs}:
        holders, counts = Counter(), {}
        for (own, source, _), words in zip(docs, terms):
            if own == lang:
                holders.update(set(words))
                counts.setdefault(source, Counter()).update(words)
        kept = [t for t, n in holders.items() if n >= least]
        counts = {s: Counter({t: c[t] for t in kept}) for s, c in counts.items()}
        whole = sum(counts.values(), Counter())

        def share(count, term):
            return 1 + 1_000_000_000 * (count[term] + 1) // (sum(count.values()) + len(kept))

        for source, own in counts.items():
            pairs = [(-sum((share(own, t) - share(c, t)) ** 2 // share(c, t) for t in kept), other.encode()) for other, c in counts.items() if other != source]
            above = [t for t in kept if own[t] and share(own, t) > share(whole, t)]
            over = [(-((share(own, t) - share(whole, t)) ** 2 // share(whole, t)), t.encode()) for t in above]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def _check(spark, docs, **limits):
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, source string, text string, level int").repartition(3)
    got = audited_sources(table, *limits.values())
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _brute_force(docs, **limits)


def test_equals_brute_force_on_all_prefix_lengths(spark):
    rng = random.Random(3)
    stems = ["a", "ab", "abc", "abcd", "abcde", "Ab", "é", "éa", "éè", "x" * 40, "x" * 40 + "y", "x" * 41, "zz"]
    words = stems + [s + rng.choice("abcé") * rng.randint(1, 3) for s in stems for _ in range(4)]
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), rng.choice([" ", "-7_"]).join(rng.choices(words, k=rng.randint(0, 25)))) for _ in range(90)]
    docs += [("en", "a", None), ("de", "only", "rare terms"), ("de", "other", ""), ("de", "third", "!"), ("en", "a", docs[0][2])]
    _check(spark, docs)
    _check(spark, docs, least=5, top=2)


def test_no_documents(spark):
    assert audited_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
