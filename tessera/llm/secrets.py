"""Finding credentials in text: fixed patterns, and values that would be costly to guess."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Where a credential's value follows: a name, then a sign or "is"; or a scheme of an authorization header.
# Names may have a prefix, as in DB_PASSWORD; "pass" alone must start a word or a part of one, unlike in "compass".
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)|(?:(?<![a-z0-9])|(?-i:(?<=[a-z0-9])(?=P)))pass|pwd|secret|token|credentials?"""
    r"""|(?:api|access|private|client|auth|secret)[_\x20-]?(?:key|secret|token))"""
    r"""["']?\x20*(?:[:=]|=>|\x20is\x20)|\bauthorization:\x20*(?:basic|bearer)\x20)\x20*["']?([^\s"'<>,;]{6,})""", re.I | re.A,
)
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "authorization")
KINDS = ("assign", "access", "hex", "value")

# Frequent passwords and parts of them, most frequent first.
COMMON = """password qwerty admin welcome letmein dragon monkey login master hello freedom whatever shadow sunshine princess
football baseball superman batman secret summer winter spring autumn love money test guest root user pass changeme default
example sample token value none null true false string your here enter insert required optional abc iloveyou trustno
michael jordan jennifer hunter ranger buster soccer hockey killer george charlie andrew michelle thomas jessica pepper
daniel access flower cookie computer internet service server system manager office company public private key""".split()
RANK = {word: math.log10(rank) for rank, word in enumerate(COMMON, 2)}
LONGEST_WORD = 24
CORPUS_WORDS = 50_000
WORD = re.compile(r"[^\W\d_]{3,%d}" % LONGEST_WORD)
# Rows and columns of keys, and the alphabet.
KEY_LINES = (
    "1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm", "8ik", "9ol", "0p",
    "abcdefghijklmnopqrstuvwxyz",
)
LONGEST_BLOCK = 12
WALK_COST, REPEAT_COST = 2.0, 0.7
NEIGHBOURS = {pair for row in KEY_LINES for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}
LEET = str.maketrans("@4310$57", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def guess_cost(value: str, ranks: dict[str, float] = RANK) -> float:
    """Decimal logarithm of the guesses that the cheapest way to build ``value`` takes.

    Dynamic programming over prefixes. A prefix ends in a common word (also
    with digits for letters), a date, a walk along keyboard rows, columns or
    the alphabet, a block that repeats, or one more character of brute force.
    Walks and repeats cost the same at any length. ``ranks`` has the decimal
    logarithm of each common word's rank.
    """
    low = value.lower()
    plain = low.translate(LEET)
    dates: dict[int, list[tuple[int, float]]] = {}
    for at in range(len(value)):
        if m := DATE.match(value, at):
            dates.setdefault(m.end(), []).append((at, 4.5 if len(m[0]) > 4 else 2.0))
    brute = [math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33) for char in value]
    best, walk, before_walk = [0.0], 1, math.inf
    # For each length of a block: how far it has repeated, and the cheapest start of what repeats, by end.
    same, starts = [0] * (LONGEST_BLOCK + 1), [[math.inf] * (len(value) + 1) for _ in range(LONGEST_BLOCK + 1)]
    blocks: dict[str, float] = {value: math.inf}
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + brute[end - 1]
        walk, before_walk = (walk + 1, before_walk) if end > 1 and (low[end - 2], low[end - 1]) in NEIGHBOURS else (1, math.inf)
        if walk >= 3:
            before_walk = min(before_walk, best[end - 3])
            cost = min(cost, before_walk + WALK_COST)
        for size in range(1, min(LONGEST_BLOCK, end - 1) + 1):
            same[size] = same[size] + 1 if value[end - 1] == value[end - 1 - size] else 0
            if same[size] >= size:
                starts[size][end] = min(best[end - 2 * size], starts[size][end - size])
                block = value[end - size:end]
                if block not in blocks:
                    blocks[block] = guess_cost(block, ranks)
                cost = min(cost, starts[size][end] + blocks[block] + REPEAT_COST)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            for word, extra in ((low[start:end], 0.0), (plain[start:end], 0.6)):
                if word in ranks:
                    cost = min(cost, best[start] + ranks[word] + extra + 0.3 * (value[start:end] != low[start:end]))
        for start, of_date in dates.get(end, ()):
            cost = min(cost, best[start] + of_date)
        best.append(cost)
    return best[-1]


def word_ranks(docs: DataFrame) -> dict[str, float]:
    """``RANK`` with the words that most texts in ``docs`` have, at most ``CORPUS_WORDS``.

    Values of credentials don't count, else a leaked one would seem common
    where its text has many copies; nor do words that only one text has.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = Counter()
            for text in batch["text"].dropna():
                low = text.lower()
                if any(hint in low for hint in CONTEXT_HINTS):
                    low = CONTEXT.sub(" ", text).lower()
                texts.update(set(WORD.findall(low)))
            yield pd.DataFrame({"word": pd.Series([*texts], dtype=object), "texts": pd.Series([*texts.values()], dtype="int64")})

    words = docs.select("text").mapInPandas(count, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    common = words.where("texts > 1").orderBy(F.desc("texts"), "word").limit(CORPUS_WORDS).collect()
    ranks = {row["word"]: math.log10(rank) for rank, row in enumerate(common, 2)}
    return ranks | {word: min(cost, ranks.get(word, cost)) for word, cost in RANK.items()}


def find_spans(text: str, least_cost: float = 8.0, ranks: dict[str, float] = RANK) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each credential in ``text``, in order; ``kind`` counts through KINDS."""
    low, spans = text.lower(), []
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(hint in low for hint in CONTEXT_HINTS):
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            # A fixed pattern may stop at a character inside the value; then the whole value is a span of its own.
            covered = max((b for a, _, b in spans if a < end and start < b), default=start)
            if any(map(str.isalnum, text[covered:end])) and guess_cost(m[1], ranks) >= least_cost:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, least_cost: float = 8.0) -> DataFrame:
    """Add column ``secrets`` to ``docs``: an array of (kind, start, end), by start.

    Positions count code points, the end is exclusive. Kinds ``assign``,
    ``access`` and ``hex`` follow fixed patterns; ``value`` is what follows
    the name of a credential and takes 10 to the ``least_cost`` guesses or
    more, by someone who knows the words that are frequent in ``docs``. It may
    overlap a pattern that has only a part of it. NULL and empty texts have
    none. A column ``secrets`` in ``docs`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text or "", least_cost, ranks.value)]
                for text in texts
            ], dtype=object)

    return docs.withColumn("secrets", search("text"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each pattern, a checksum of their spans and all spans, for each document."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "value")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_report(documents(spark, tables_dir))
