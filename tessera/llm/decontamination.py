"""Finding benchmark passages in a corpus with a suffix automaton of the benchmark."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import documents, keeps_other_columns, stored

WINDOW = 13
AUTOMATON_CHARS = 4_000_000
# Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class BenchmarkAutomaton:
    """Generalised suffix automaton over the words of many items.

    ``spans_in`` streams a document through it and finds every place where
    ``window`` consecutive words of an item occur, or a whole item if it is
    shorter than that.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items_at: dict[int, set[str | None]] = {}
        self.whole_at: dict[int, set[str | None]] = {}
        self.endings: dict[tuple[int, int], tuple[int, frozenset[str | None]]] = {}
        worded = [(key, words) for key, text in items if (words := words_of(text))]
        self.shortest = min([window, *(len(words) for _, words in worded)])
        for _, words in worded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for key, words in worded:
            self._name_states(key, words)

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the strings of ``target`` no longer than those of ``state`` and ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _name_states(self, key: str | None, words: list[bytes]) -> None:
        """Note at each state which items its strings of ``window`` words or more occur in."""
        state = 0
        for word in words:
            state = above = self.next[state][word]
            while self.length[above] >= self.window and key not in self.items_at.setdefault(above, set()):
                self.items_at[above].add(key)
                above = self.link[above]
        if len(words) < self.window:
            self.whole_at.setdefault(state, set()).add(key)

    def _ending(self, state: int, matched: int) -> tuple[int, frozenset[str | None]]:
        """The longest window that ends here, and the items of all that do."""
        longest, keys = 0, set()
        if matched >= self.window:
            longest, at = self.window, state
            while self.length[self.link[at]] >= self.window:
                at = self.link[at]
            keys |= self.items_at[at]
        while state > 0:
            if self.length[state] <= matched and state in self.whole_at:
                longest = max(longest, self.length[state])
                keys |= self.whole_at[state]
            state = self.link[state]
        return longest, frozenset(keys)

    def spans_in(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Disjoint [start, end) word spans that windows cover, in order, and the items they come from."""
        following, link, length, endings, shortest = self.next, self.link, self.length, self.endings, self.shortest
        spans, keys, state, matched = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            step = following[state].get(word)
            if step is None:
                while state and step is None:
                    state = link[state]
                    step = following[state].get(word)
                matched = length[state]
                if step is None:
                    continue
            state = step
            matched += 1
            if matched < shortest:
                continue
            if (state, matched) not in endings:
                endings[state, matched] = self._ending(state, matched)
            longest, found = endings[state, matched]
            if longest:
                start = at - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
                keys |= found
        return spans, keys


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int) -> BenchmarkAutomaton:
    return BenchmarkAutomaton(list(items), window)


def _search(items: Broadcast, window: int):
    """A function of a text and what earlier automatons found in it, which adds what this one finds."""

    @F.pandas_udf("n_words long, spans array<int>, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items.value, window)
        for texts, earlier in batches:
            rows = []
            for text, spans, keys in zip(texts, earlier["spans"], earlier["items"], strict=True):
                words = words_of(text)
                found, names = automaton.spans_in(words)
                if spans is not None and len(spans):
                    found = _united(found + [list(pair) for pair in zip(spans[::2], spans[1::2], strict=True)])
                    names |= set(keys)
                rows.append((len(words), [x for span in found for x in span], sorted(names - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add column ``contamination`` to ``docs``: the words that occur in windows of ``items``.

    Its fields are ``n_words``, ``spans`` (start and end word of each
    covered run, one after the other) and ``items`` (ids as text, sorted,
    each once). Texts without words, NULL included, have none. Items with a
    NULL id count for the spans but are not listed. A column of that name
    in ``docs`` is replaced; all others stay.

    Items go into automatons of about ``AUTOMATON_CHARS`` characters each,
    one pass over the documents for each, so a task's memory is bounded
    however large the benchmark is.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // AUTOMATON_CHARS) or 1
    docs = docs.withColumn(
        "contamination",
        F.lit(None).cast("struct<n_words: long, spans: array<int>, items: array<string>>"),
    )
    for part in range(parts):
        of_part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((tuple(r) for r in of_part.collect()), key=str)))

        docs = docs.withColumn("contamination", _search(shared, window)("text", "contamination"))
        if part + 1 < parts:
            docs = stored(docs, "contamination")
    return docs


def _united(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _n_hit() -> F.Column:
    spans = F.col("contamination.spans")
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how many words the benchmark covers; a twentieth of them marks it as contaminated."""

    found = find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), _n_hit().alias("n_hit"),
        F.col("contamination.items").alias("items"),
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


@keeps_other_columns("text")
def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those of which benchmark windows cover a twentieth or more; the others unchanged.

    Texts without words, NULL included, stay. Repeated rows stay or go together.
    """
    dirty = (_n_hit() > 0) & (20 * _n_hit() >= F.col("contamination.n_words"))
    return find_contamination(docs, items).where(~dirty).select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    return contamination_report(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
