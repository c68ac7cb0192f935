"""Deleting passages that occur elsewhere, judged by windows of consecutive words.

Every window has a minimiser, the run of a few words in it with the smallest
hash. Windows that follow each other mostly share it, so they travel to the
minimiser's bucket together, as one piece of text. Equal windows have equal
minimisers and meet there, where sorting finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.dart_minhash import mixed
from tessera.llm.staging import documents, stored

WINDOW = 35
MINIMISER = 5
#: A minimiser with more occurrences than this sends its windows on their own, each to a bucket of its own.
CROWD = 5_000
SLICE_CHARS = 8_000_000
KNOWN_WORDS = 500_000
SPAN = "key binary, start int, end int"
#: In place of a span, for a text that is known to repeat.
NOWHERE = (None, 0, 0)


class _WordHashes(dict):
    """Hashes of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shared_runs(hashes: np.ndarray, document: np.ndarray, window: int = WINDOW, minimiser: int = MINIMISER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: its hash, and the first and last start of the windows.

    ``hashes`` are those of the words of several documents on end, and
    ``document`` tells them apart. No window crosses documents.
    """
    starts = np.flatnonzero(document[:max(len(hashes) - window + 1, 0)] == document[window - 1:])
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    pieces = hashes[:len(hashes) - minimiser + 1]
    for next_word in range(1, minimiser):
        pieces = pieces * np.uint64(0x9E3779B97F4A7C15) + hashes[next_word:next_word + len(pieces)]
    pieces = mixed(pieces)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = pieces >> np.uint64(32) << np.uint64(32) | np.arange(len(pieces), dtype=np.uint64)
    width, reach = window - minimiser + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    places = (np.minimum(least[starts], least[starts + width - reach]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return pieces[places[first]], starts[first], starts[np.concatenate([first[1:], [len(starts)]]) - 1]


def _slices(batches: Iterator[pd.DataFrame], window: int, minimiser: int):
    """Parts of the batches with their words on end, each document's first word, and their runs."""
    known = _WordHashes()
    for batch in batches:
        sizes = batch["text"].map(len).cumsum() // SLICE_CHARS
        for _, part in batch.groupby(sizes.to_numpy()):
            own = [text.encode().split() for text in part["text"]]
            counts = [len(x) for x in own]
            words = [word for x in own for word in x]
            hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            document = np.repeat(np.arange(len(own)), counts)
            pieces, first, last = shared_runs(hashes, document, window, minimiser)
            begins = np.concatenate([[0], np.cumsum(counts)])
            yield part, words, begins, pieces.view(np.int64), first, last, document[first]


def _repeated_windows(group: list[tuple[bytes, tuple]], window: int) -> list[tuple[bytes, int, int]]:
    """Spans of the windows that several texts of a bucket hold, joined where they follow each other. No two texts are equal."""
    if len(group) < 2:
        return []
    windows, spans = [], []
    for number, (text, _) in enumerate(group):
        words = text.split(b" ")
        windows += [(b" ".join(words[at:at + window]), number, at) for at in range(len(words) - window + 1)]
    windows.sort()
    again = {x[1:] for a, b in zip(windows, windows[1:], strict=False) if a[0] == b[0] for x in (a, b)}
    for number, at in sorted(again):
        key, start, _ = group[number][1]
        if key is None:
            continue
        if spans and spans[-1][0] == key and spans[-1][1] < start + at == spans[-1][2] - window + 1:
            spans[-1] = key, spans[-1][1], spans[-1][2] + 1
        else:
            spans.append((key, start + at, start + at + window))
    return spans


def repeated_spans(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER, crowd: int = CROWD) -> DataFrame:
    """(key, start, end): spans of words that windows cover which start elsewhere too.

    ``docs`` has ``text`` without NULL and ``key``, equal for equal texts only.
    """
    def minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, _, _, pieces, _, _, document in _slices(batches, window, minimiser):
            marks = pd.DataFrame({"document": pd.factorize(part["key"])[0][document], "piece": pieces})
            marks = marks.groupby(["document", "piece"], sort=False).size().reset_index(name="n")
            yield marks.assign(key=pd.unique(part["key"])[marks["document"]])[["key", "piece", "n"]]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, words, begins, pieces, first, last, document in _slices(batches, window, minimiser):
            repeated, crowded = (np.unique(np.concatenate([*part[name].dropna(), np.zeros(0, np.int64)])) for name in ("repeated", "crowded"))
            live = np.flatnonzero(np.isin(pieces, repeated))
            alone = np.isin(pieces[live], crowded)
            keys, met, settled = part["key"].tolist(), {}, set()
            for piece, a, b, own, single in zip(*(x[live].tolist() for x in (pieces, first, last, document)), alone.tolist(), strict=True):
                for start, end in ((at, at + window) for at in range(a, b + 1)) if single else ((a, b + window),):
                    text, place = b" ".join(words[start:end]), (keys[own], start - int(begins[own]), end - int(begins[own]))
                    if text in met:
                        # Equal texts of this slice are settled here; one goes on without a place, for other slices.
                        settled |= {place, met[text][1]}
                        met[text] = None if single else piece, NOWHERE
                    else:
                        met[text] = None if single else piece, place
            rows = [(piece, text, *place) for text, (piece, place) in met.items()] + [(None, None, *place) for place in settled - {NOWHERE}]
            yield pd.DataFrame(rows, columns=["piece", "words", "key", "start", "end"]).astype({"piece": "Int64"})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, group = None, []
        for batch in batches:
            out = []
            for number, words, *place in zip(*(batch[c].tolist() for c in ("bucket", "words", "key", "start", "end")), strict=True):
                place = tuple(place)
                if words is None:
                    out.append(place)
                    continue
                if number != bucket:
                    out += _repeated_windows(group, window)
                    bucket, group = number, []
                if group and words == group[-1][0]:
                    out += [group[-1][1], place]
                    group[-1] = words, NOWHERE
                else:
                    group.append((words, place))
            yield pd.DataFrame([x for x in out if x != NOWHERE], columns=["key", "start", "end"])
        yield pd.DataFrame(_repeated_windows(group, window), columns=["key", "start", "end"])

    marks = stored(docs.select("key", "text").mapInPandas(minimisers, "key binary, piece long, n long"), "minimisers")
    counts = stored(marks.groupBy("piece").agg(F.sum("n").alias("total")).where("total > 1"), "repeated_minimisers")
    wanted = marks.join(counts, "piece").groupBy("key").agg(
        F.collect_set("piece").alias("repeated"), F.collect_set(F.when(F.col("total") > crowd, F.col("piece"))).alias("crowded")
    )
    pieces = docs.join(wanted, "key", "left").mapInPandas(packed, f"piece long, words binary, {SPAN}")
    bucket = F.when(F.col("words").isNull(), F.xxhash64("key", "start")).otherwise(F.coalesce("piece", F.xxhash64("words")))
    return pieces.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "words").mapInPandas(counted, SPAN)


def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for own, removed in zip(text, spans, strict=True):
        words, kept, at = own.encode().split(), [], 0
        for start, end in sorted((span["start"], span["end"]) for span in ([] if removed is None else removed)):
            kept += words[at:start]
            at = max(at, end)
        kept += words[at:]
        out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])


def delete_repeated_windows(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER, crowd: int = CROWD) -> DataFrame:
    """``docs`` with every word cut out of ``text`` that lies in a repeated window, and ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words of one document, told apart by
    white space only; it's repeated if the same words start anywhere else, in
    another row or the same one, so no copy stays. The words left are joined
    by one space. Windows are judged on the input: overlapping ones all go.
    Every row is a document, equal rows too. NULL texts count as empty.
    Further columns pass; ones named ``n_words`` or ``n_removed`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    whole = F.coalesce("text", F.lit("")).alias("text")
    keyed = docs.select(F.struct(*others).alias("row"), whole, F.unhex(F.md5(whole)).alias("key"))
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, text string")
    spans = repeated_spans(keyed, window, minimiser, crowd).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return keyed.join(spans, "key", "left").select("row", cut("text", "spans").alias("cut")).select("row.*", "cut.*")


def document_unique_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because 35 words on end occur elsewhere, and a checksum of the rest."""
    return delete_repeated_windows(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
