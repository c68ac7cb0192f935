"""Scoring texts with a hierarchical Pitman-Yor language model.

The model predicts each token from the one before it. Every word that
something follows is a restaurant whose customers are the tokens seen after
it. All these restaurants share one parent, which has a customer for each
different word that a token follows, and whose own parent is uniform over the
vocabulary.

Pairs of words travel once, dealt by their first word, which brings each
restaurant together. They carry which texts they stand in, so the texts are
scored where the restaurants are fitted, and no table of all pairs is kept.
In between, the second words are dealt with their numbers of customers, seated
in the parent restaurant, and returned.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import documents, stored

DISCOUNT, STRENGTH = 0.8, 2.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 5.0
SAMPLES = 4
BURN_IN = 3
DUST = 0.03
CROWD = 100
COMMON_WORDS = 100_000
LISTED_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
TEXTS_AT_ONCE = 2_000
END = b""

TEXTS = {"ids": np.int64, "nameless": np.bool_, "lengths": np.int64}
PAIRS = {"contexts": np.uint64, "runs": np.uint32, "low": np.uint16, "high": np.uint8, "words": np.uint64, "counts": np.uint32}
PLACES = {"uses": np.uint32, "owners": np.uint16}
GUESTS = {"words": np.uint64, "customers": np.uint32, "seen": np.uint64}
SEATED = {"roots": np.float64, "seen": np.uint64}
SUMS = {"owners": np.uint16, "known": np.uint32, "base": np.float64, "score": np.float32}


def _schema(first: str, kinds: dict[str, type]) -> str:
    return ", ".join([first, *(f"{name} binary" for name in kinds)])


def _packed(kinds: dict[str, type], **arrays: np.ndarray) -> dict[str, bytes]:
    return {name: arrays[name].astype(kind).tobytes() if name in arrays else b"" for name, kind in kinds.items()}


def _unpacked(rows: pd.DataFrame, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items()]


def _hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens; for each token, which it is and which is before it; the texts' lengths.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    and every text closes with an end token, which is also what its first
    token follows.
    """
    number = defaultdict()
    number.default_factory = number.__len__
    end = number[END]
    tokens, ends = array("i"), [0]
    for text in texts:
        tokens.extend(map(number.__getitem__, (text or "").encode().lower().split()))
        tokens.append(end)
        ends.append(len(tokens))
    at = np.frombuffer(tokens, np.int32)
    before = np.concatenate([np.array([end], np.int32), at[:-1]])
    return np.fromiter(map(_hash, number), np.uint64, len(number)), at, before, np.diff(ends)


def _cuts(shard: np.ndarray, shards: int) -> list[slice]:
    ends = np.searchsorted(shard, np.arange(shards + 1))
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def _common_words(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of frequent words, the most frequent first.

    They travel as short numbers and all others as hashes, so it only matters
    for the size of what travels which words are listed. Hence they are
    counted in about ``LISTED_BYTES`` of the texts.
    """
    some = docs.select("text").sample(min(1.0, LISTED_BYTES / max(size, 1)), seed=0)
    words = some.select(F.explode(F.split(F.lower("text"), r"[\x09-\x0D\x20]+")).alias("word")).groupBy("word").count()
    listed = words.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toPandas()["word"]
    return np.array([_hash(word.encode()) for word in listed], np.uint64)


def _numbers(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The place of each word in ``common``, from 1; 0 for the others."""
    if not len(common):
        return np.zeros(len(words), np.int64)
    order = np.argsort(common)
    at = order[np.minimum(np.searchsorted(common, words, sorter=order), len(common) - 1)]
    return np.where(common[at] == words, at + 1, 0)


def _packed_pairs(texts: pd.DataFrame, shards: int, common: np.ndarray) -> pd.DataFrame:
    """Which word follows which, how often in training, and in which texts: a packed row for each shard of first words.

    Each row also takes a share of the texts' ids and lengths along.
    """
    hashes, at, before, lengths = _tokens(texts["text"])
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs = place[before] * len(order) + at
    by_pair = np.argsort(pairs, kind="stable")
    pairs, owners = pairs[by_pair], np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)[by_pair]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.add.reduceat(texts["learns"].to_numpy(np.uint32)[owners], first)
    pairs, tokens = pairs[first], np.append(first, len(pairs))
    uses, runs = np.diff(tokens), np.bincount(pairs // len(order), minlength=len(order))
    words, numbers = hashes[pairs % len(order)], _numbers(hashes, common)[pairs % len(order)]
    ends = np.concatenate([[0], np.cumsum(runs)])
    about = {"ids": texts["doc_id"].to_numpy(), "nameless": texts["nameless"].to_numpy(), "lengths": lengths}
    rows = []
    for i, of in enumerate(_cuts(shard[order], shards)):
        pair = slice(ends[of.start], ends[of.stop])
        share = slice(i * len(texts) // shards, (i + 1) * len(texts) // shards)
        rows.append(
            {"shard": i} | _packed(TEXTS, **{name: values[share] for name, values in about.items()})
            | _packed(PAIRS, contexts=hashes[order[of]], runs=runs[of], low=numbers[pair] & 0xFFFF, high=numbers[pair] >> 16, words=words[pair][numbers[pair] == 0], counts=counts[pair])
            | _packed(PLACES, uses=uses[pair], owners=owners[tokens[pair.start]:tokens[pair.stop]])
        )
    return pd.DataFrame(rows)


def _deal(batches: Iterator[pd.DataFrame], shards: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """The packed pairs of a task's texts, some thousand texts at a time."""
    pa.default_memory_pool().release_unused()
    parts = (batch.iloc[i:i + TEXTS_AT_ONCE] for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE))
    for number, texts in enumerate(parts):
        yield _packed_pairs(texts, shards, common).assign(batch=f"{TaskContext.get().partitionId()}-{number}")


def _pairs(dealt: pd.DataFrame, common: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's number of first words, its second words, and its different pairs.

    The pairs come as the places of both words and their counts, then which
    of them each dealt one is. All are in the order of the hashes, however
    the rows arrive.
    """
    contexts, runs, low, high, others, counts = _unpacked(dealt, PAIRS)
    numbers = low + (high.astype(np.int64) << 16)
    words = np.empty(len(numbers), np.uint64)
    words[numbers > 0], words[numbers == 0] = common[numbers[numbers > 0] - 1], others
    contexts, of = np.unique(contexts, return_inverse=True)
    words, at = np.unique(words, return_inverse=True)
    pairs, which = np.unique(np.repeat(of, runs) * len(words) + at, return_inverse=True)
    of, at = np.divmod(pairs, max(len(words), 1))
    return len(contexts), words, of, at, np.bincount(which, counts, len(pairs)).astype(np.int64), which


def _send_guests(dealt: pd.DataFrame, shards: int, common: np.ndarray) -> pd.DataFrame:
    """How many of a shard's restaurants serve each word, and how often, for the shards of the words."""
    _, words, _, at, counts, _ = _pairs(dealt, common)
    customers, seen = np.bincount(at[counts > 0], minlength=len(words)), np.bincount(at, counts, len(words))
    shard = (words % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return pd.DataFrame([
        {"word_shard": i, "shard": dealt["shard"].iloc[0]} | _packed(GUESTS, words=words[order[part]], customers=customers[order[part]], seen=seen[order[part]])
        for i, part in enumerate(_cuts(shard[order], shards))
    ])


def _seated(dish: np.ndarray, shares: np.ndarray | None, tilt: np.ndarray, counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat all customers anew at the tables of ``dish``, which draw them by their ``shares``, and at new tables.

    The shares of new tables are a Poisson process; those below ``DUST`` are
    so small that each gets one customer at most. Without ``shares``, the one
    table of each dish takes what the new tables leave of its customers.
    """
    several = np.flatnonzero(counts > 1)
    rate = new[several] / math.gamma(1 - discount)
    fresh = np.repeat(several, rng.poisson(rate * DUST ** -discount / discount))
    drawn = DUST * (1 - rng.random(len(fresh))) ** (-1 / discount)
    held = rng.random(len(fresh)) < np.exp(-drawn * tilt[fresh])
    if shares is None:
        shares = np.maximum(counts - np.bincount(fresh[held], drawn[held], len(counts)), 0)[dish]
    places = np.concatenate([dish, fresh[held], several])
    shares = np.concatenate([shares, drawn[held], rate * DUST ** (1 - discount) / (1 - discount)])
    order = np.argsort(places, kind="stable")
    dust = order >= len(places) - len(several)
    places, shares = places[order], shares[order]
    first, last = np.searchsorted(places, several), np.searchsorted(places, several, side="right")
    ends = np.cumsum(shares)
    few = counts[several] <= CROWD
    who = np.repeat(np.flatnonzero(few), counts[several[few]])
    below = ends[first] - shares[first]
    at = np.searchsorted(ends, below[who] + rng.random(len(who)) * (ends[last - 1] - below)[who], side="right")
    sizes = np.bincount(np.clip(at, first[who], last[who] - 1), minlength=len(places))
    for i in np.flatnonzero(~few):
        part = shares[first[i]:last[i]]
        sizes[first[i]:last[i]] = rng.multinomial(counts[several[i]], part / part.sum())
    alone = np.repeat(places[dust], sizes[dust])
    kept = ~dust & (sizes > 0)
    return np.concatenate([places[kept], alone]), np.concatenate([sizes[kept], np.ones(len(alone), np.int64)])


def first_seats(counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Tables (dish, customers) near what ``reseat`` leads to, for dishes of more than one customer."""
    several = np.flatnonzero(counts > 1)
    tilt = np.minimum((new / np.maximum(counts, 1)) ** (1 / (1 - discount)), 1)
    return _seated(several, None, tilt, counts, new, discount, rng)


def reseat(seats: tuple[np.ndarray, np.ndarray], counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """One sweep of Gibbs sampling, in which every customer gets up and chooses a table again.

    ``new`` is a dish's weight for opening a table; an occupied table weighs
    its customers less ``discount``. Given the tables' shares, which are
    gamma variables, customers choose independently of each other, so a
    sweep takes time by the tables and not by the customers.
    """
    dish, sizes = seats
    kept = counts[dish] > 1
    return _seated(dish[kept], rng.standard_gamma(sizes[kept] - discount), np.ones(len(counts)), counts, new, discount, rng)


def tables_of(seats: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 1, np.bincount(seats[0], minlength=len(counts)), counts)


def sample_tables(counts: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator, sweeps: int = BURN_IN) -> np.ndarray:
    """How many tables the customers of each dish take after ``sweeps`` sweeps."""
    seats = first_seats(counts, new, discount, rng)
    for _ in range(sweeps):
        seats = reseat(seats, counts, new, discount, rng)
    return tables_of(seats, counts)


def _seat_guests(guests: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Seat a shard's words in the parent restaurant, and tell the shards that sent them.

    Words are dealt by their hashes, so a shard's share of the vocabulary
    tells how large the parent restaurant is while its customers choose.
    """
    words, customers, seen = _unpacked(guests, GUESTS)
    distinct, of = np.unique(words, return_inverse=True)
    customers, seen = (np.bincount(of, x, len(distinct)).astype(np.int64) for x in (customers, seen))
    vocabulary = int((customers > 0).sum())
    rng = np.random.default_rng(int(guests["word_shard"].iloc[0]))
    tables, seats, taken = np.zeros(len(distinct)), None, vocabulary
    for sweep in range(-BURN_IN, SAMPLES):
        new = np.full(len(distinct), (PARENT_STRENGTH + PARENT_DISCOUNT * shards * taken) / (shards * vocabulary + 1))
        seats = reseat(seats or first_seats(customers, new, PARENT_DISCOUNT, rng), customers, new, PARENT_DISCOUNT, rng)
        now = tables_of(seats, customers)
        taken = now.sum()
        tables += now / SAMPLES if sweep >= 0 else 0
    roots = customers - PARENT_DISCOUNT * tables
    totals = [float(seen.sum()), float(vocabulary), float(customers.sum()), float(tables.sum())]
    ends = np.cumsum([0, *guests["words"].str.len() // 8])
    return pd.DataFrame([
        {"shard": shard, "word_shard": guests["word_shard"].iloc[0], "totals": totals} | _packed(SEATED, roots=roots[of[a:b]], seen=seen[of[a:b]])
        for shard, a, b in zip(guests["shard"], ends, ends[1:], strict=False)
    ])


def _score(dealt: pd.DataFrame, seated: pd.DataFrame, shards: int, common: np.ndarray) -> pd.DataFrame:
    """Sample the seats of a shard's restaurants, and add up what they predict for the tokens of each text.

    The parent's predictions stay the same meanwhile, so averaging the
    tables after the burn-in averages the predictions. A token's probability
    is the product of what its word gets from the parent, what the word
    before it leaves to the parent, and a gain if the pair was seen.
    """
    restaurants, words, of, at, counts, which = _pairs(dealt, common)
    order = np.argsort(words % np.uint64(shards), kind="stable")
    roots, seen = np.empty(len(words)), np.empty(len(words))
    roots[order], seen[order] = _unpacked(seated.sort_values("word_shard"), SEATED)
    _, vocabulary, guests, parent_tables = totals = np.sum(seated["totals"].tolist(), axis=0)
    unseen = (PARENT_STRENGTH + PARENT_DISCOUNT * parent_tables) / (vocabulary + 1)
    parent = (roots + unseen) / (PARENT_STRENGTH + guests)
    several = np.flatnonzero(counts > 1)
    alone = np.bincount(of[counts == 1], minlength=restaurants)
    rng = np.random.default_rng(int(dealt["shard"].iloc[0]))
    seats, tables, taken = None, np.minimum(counts, 1.0), np.bincount(of[counts > 0], minlength=restaurants)
    average = np.zeros(len(several))
    crowd, home, wanted = counts[several], of[several], parent[at[several]]
    for sweep in range(-BURN_IN, SAMPLES):
        new = (STRENGTH + DISCOUNT * taken[home]) * wanted
        seats = reseat(seats or first_seats(crowd, new, DISCOUNT, rng), crowd, new, DISCOUNT, rng)
        now = tables_of(seats, crowd)
        taken = alone + np.bincount(home, now, restaurants)
        average += now / SAMPLES if sweep >= 0 else 0
    tables[several] = average
    opening = STRENGTH + DISCOUNT * np.bincount(of, tables, restaurants)
    left = np.log10(opening / (STRENGTH + np.bincount(of, counts, restaurants)))
    score = np.log10(parent)[at] + left[of] + np.log10(1 + (counts - DISCOUNT * tables) / (opening[of] * parent[at]))
    known, base = (seen > 0)[at], np.log10(seen + 1)[at]

    out, end = [], 0
    for i in range(len(dealt)):
        row = dealt.iloc[i:i + 1]
        uses, owners = _unpacked(row, PLACES)
        start, end = end, end + len(uses)
        pairs = np.repeat(which[start:end], uses)
        texts = np.flatnonzero(np.bincount(owners))
        sums = {name: np.bincount(owners, values[pairs])[texts] for name, values in (("known", known), ("base", base), ("score", score))}
        out.append(row[["batch", "shard", *TEXTS]].iloc[0].to_dict() | {"totals": totals} | _packed(SUMS, owners=texts, **sums))
    return pd.DataFrame(out, columns=["batch", "shard", "totals", *TEXTS, *SUMS])


def _together(rows: pd.DataFrame) -> pd.DataFrame:
    """The scores of a batch of texts from what each shard adds to them."""
    ids, nameless, lengths = _unpacked(rows.sort_values("shard"), TEXTS)
    owners, *sums = _unpacked(rows, SUMS)
    known, base, score = (np.bincount(owners, x, len(ids)) for x in sums)
    tokens, vocabulary = rows["totals"].iloc[0][:2]
    return pd.DataFrame({
        "doc_id": pd.arrays.IntegerArray(ids.copy(), nameless.copy()), "n_tokens": lengths, "n_known": known.astype(np.int64), "train_tokens": int(tokens),
        "base_score": base - math.log10(tokens + vocabulary + 1) * lengths, "score": score,
    })


def score_texts(docs: DataFrame, training: F.Column) -> DataFrame:
    """Score every text with a model of the texts for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 probability under add-one
    unigram counts) and ``score`` (under the model). NULL counts as the
    empty text, which still has its end token. Rows may repeat; without
    training texts every token is unknown, of probability one.

    Texts are known by their place among the rows of a task, so ``docs``
    should be a stored table, which a repeated task reads in the same order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    common = docs.sparkSession.sparkContext.broadcast(_common_words(docs, size))
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNull().alias("nameless"), F.coalesce(training, F.lit(False)).alias("learns"), "text")
    # Both uses of the dealt pairs read one shuffle, as long as they take the same columns.
    dealt = texts.mapInPandas(lambda batches: _deal(batches, shards, common.value), _schema("shard int, batch string", TEXTS | PAIRS | PLACES)).groupBy("shard")
    guests = dealt.applyInPandas(lambda rows: _send_guests(rows, shards, common.value), _schema("word_shard int, shard int", GUESTS))
    seated = guests.groupBy("word_shard").applyInPandas(
        lambda rows: _seat_guests(rows, shards), _schema("shard int, word_shard int, totals array<double>", SEATED))
    sums = dealt.cogroup(seated.groupBy("shard")).applyInPandas(
        lambda rows, seated: _score(rows, seated, shards, common.value), _schema("batch string, shard int, totals array<double>", TEXTS | SUMS))
    return stored(sums.groupBy("batch").applyInPandas(
        _together, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "text_scores")


def _held_out() -> F.Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a model of those that aren't held out."""
    scores = score_texts(documents(spark, tables_dir).select("doc_id", "text"), ~_held_out())
    return scores.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
