"""Auditing how far the sources of a language differ, from the terms that enough of its documents use.

Rare terms are found and left out by their prefixes: prefixes grow level by
level, and one that too few documents hold takes all its terms with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import documents, stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
SLICE_CHARS = 4_000_000
HELD_ROWS = 1_000_000
# Lower-cases A to Z and turns every other ASCII character but letters into a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
USE = "lang int, source int, term binary, level int, documents int, occurrences long"


def prefix_length(level: int) -> int:
    """Bytes of the prefixes of a level: 2, 4, 8, ..."""
    return 2 << level


def _shared_levels(terms: list[bytes]) -> np.ndarray:
    """For each of the sorted ``terms``, at how many levels its prefix is that of the term before it."""
    shared = np.zeros(len(terms), np.int64)
    for at in range(1, len(terms)):
        before, term, level = terms[at - 1], terms[at], 0
        while before[:prefix_length(level)] == term[:prefix_length(level)]:
            level += 1
        shared[at] = level
    return shared


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = batch["text"].map(len).cumsum() // SLICE_CHARS
        yield from (part for _, part in batch.groupby(size.to_numpy()))


def _used_terms(numbers: dict[tuple[str, str], int], langs: np.ndarray):
    """How often each source uses each term, and in how many documents.

    ``numbers`` tells a source of a language by its number, and ``langs`` has
    the language of each number.

    ``level`` is the first level at which no smaller term of the same
    document has the same prefix. So the documents that hold a prefix are
    those of its terms up to the prefix's level, each counted once.
    """
    def added(held: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        rows = rows[:, np.argsort(rows[0])]
        first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return np.concatenate([rows[:1, first], np.add.reduceat(rows[1:], first, axis=1)])

    def sent(rows: np.ndarray, ids: dict[bytes, int]) -> pd.DataFrame:
        source, level, term = rows[0] >> 38, rows[0] >> 32 & 63, rows[0] & 0xFFFFFFFF
        return pd.DataFrame({
            "lang": langs[source], "source": source, "term": np.array([*ids, b""], object)[term], "level": level, "documents": rows[1], "occurrences": rows[2],
        })

    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: dict[bytes, int] = {}
        held: list[np.ndarray] = []
        for part in _slices(batches):
            words = [text.encode().translate(TERM_BYTES).split() for text in part["text"]]
            sorted_terms = sorted(set(chain.from_iterable(words)))
            if not sorted_terms:
                continue
            place = {term: at for at, term in enumerate(sorted_terms)}
            document = np.repeat(np.arange(len(words)), [len(own) for own in words])
            uses, occurrences = np.unique(
                document * len(place) + np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64, len(document)), return_counts=True
            )
            document, term = np.divmod(uses, len(place))
            # Between two terms of a document, the terms that others use share the least prefix with their neighbours.
            shared, level, same = _shared_levels(sorted_terms), np.zeros(len(term), np.int64), np.concatenate([[False], document[1:] == document[:-1]])
            for at in range(int(shared.max(initial=0))):
                prefix = np.cumsum(shared <= at)[term]
                level += np.concatenate([[False], prefix[1:] == prefix[:-1]]) & same
            source = np.array([numbers[pair] for pair in zip(part["lang"], part["source"], strict=True)])[document]
            known = np.array([ids.setdefault(t, len(ids)) for t in sorted_terms])[term]
            # Source, level and term in one number: rows that agree in them add up.
            held.append(np.stack([source << 38 | level << 32 | known, np.ones_like(term), occurrences]))
            if sum(rows.shape[1] for rows in held) > 2 * HELD_ROWS:
                held = [added(held)]
                if held[0].shape[1] > HELD_ROWS:
                    yield sent(held[0], ids)
                    ids, held = {}, []
        if held:
            yield sent(added(held), ids)

    return used


def frequent_terms(uses: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, occurrences) of the terms that at least ``least_documents`` documents of their language hold."""
    left = stored(uses.groupBy("lang", "term", "level").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")), "terms")
    level, longest = 0, left.agg(F.max(F.length("term"))).first()[0] or 0
    while prefix_length(level) < longest:
        prefixed = left.withColumn("prefix", F.substring("term", 1, prefix_length(level)))
        held = F.sum(F.when(F.col("level") <= level, F.col("documents")).otherwise(0))
        kept = stored(prefixed.groupBy("lang", "prefix").agg(held.alias("holders")).where(F.col("holders") >= least_documents), "prefixes")
        left = stored(prefixed.join(kept, ["lang", "prefix"], "left_semi").drop("prefix"), "terms")
        level, longest = level + 1, left.agg(F.max(F.length("term"))).first()[0] or 0
    whole = left.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    return whole.where(F.col("documents") >= least_documents).drop("documents")


def _share(count: str, total: str, terms: str) -> Column:
    """A term's share of all occurrences in billionths, rounded down, plus one. The count is taken one higher, so unused terms have a share too."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({count} + 1 as decimal(20,0)) div cast({total} + {terms} as decimal(20,0))")


def _pair_sums(unused: pd.DataFrame):
    """For every two sources of a language, the differences of their shares summed up over blocks of terms.

    ``unused`` has ``lang``, ``source`` and ``share``, that of terms which the source doesn't use.
    """
    by_lang = {lang: (own["source"].tolist(), own["share"].to_numpy(np.int64)) for lang, own in unused.groupby("lang")}

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                sources, least = by_lang[lang]
                place = {source: at for at, source in enumerate(sources)}
                shares = np.repeat(least[:, None], len(rows), axis=1)
                used = rows["sources"].map(len).to_numpy()
                shares[[place[s] for own in rows["sources"] for s in own], np.repeat(np.arange(len(rows)), used)] = np.concatenate(rows["shares"].to_numpy())
                for source, own in zip(sources, shares, strict=True):
                    yield pd.DataFrame({"source": source, "other": sources, "value": ((own - shares) ** 2 // shares).sum(axis=1)})

    return summed


def audited_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    ``docs`` has ``lang``, ``source`` and ``text``; NULL counts as empty, and
    further columns and repeated rows don't disturb: every row is a document.
    The difference of a share p from a share q is (p - q)^2 / q, rounded down.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` compare the source with another one over all
    frequent terms; those of part ``term`` are the ``top`` terms that it uses
    more than its language does. Ties go to the smaller item by UTF-8 bytes.

    One row for each source and language reaches the driver, fewer than
    the pairs in the result.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    named = docs.select("lang", "source").distinct().toPandas().sort_values(["lang", "source"], ignore_index=True)
    langs, _ = pd.factorize(named["lang"])
    numbers = {pair: number for number, pair in enumerate(zip(named["lang"], named["source"], strict=True))}
    names = spark.createDataFrame([(n, *pair) for pair, n in numbers.items()], "number int, lang string, source string")

    uses = stored(docs.mapInPandas(_used_terms(numbers, langs), USE), "term_uses")
    frequent = stored(frequent_terms(uses, least_documents), "frequent_terms")
    # The terms of a partition fit in memory; the uses needn't be sorted to meet them.
    counts = stored(uses.join(frequent.select("lang", "term").hint("shuffle_hash"), ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n")), "term_counts")

    by_lang = frequent.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("occurrences").alias("lang_total"))
    every = spark.createDataFrame([(int(lang), number) for number, lang in enumerate(langs)], "lang int, source int")
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    sources = stored(every.join(totals, "source", "left").join(by_lang, "lang").fillna(0, ["total"]), "source_totals")
    shares = stored(counts.join(sources, ["lang", "source"]).select("lang", "source", "term", _share("n", "total", "terms").alias("p")), "term_shares")

    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("own")).selectExpr("lang", "own.source as sources", "own.p as shares")
    unused = sources.select("lang", "source", _share("0", "total", "terms").alias("share")).toPandas()
    sums = by_term.mapInPandas(_pair_sums(unused), "source int, other int, value long").groupBy("source", "other").agg(F.sum("value").alias("value"))
    others = names.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = names.join(others, "lang").where("number != other").withColumnRenamed("number", "number_of")
    pairs = pairs.join(sums, (F.col("number_of") == sums["source"]) & (pairs["other"] == sums["other"]), "left").select(
        pairs["lang"], pairs["source"], "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    usual = frequent.join(by_lang, "lang").select("lang", "term", _share("occurrences", "lang_total", "terms").alias("q"))
    over = shares.join(usual, ["lang", "term"]).where("p > q").selectExpr("source as number", "cast(term as string) as item", "(p - q) * (p - q) div q as value")
    over = over.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumns({"part": F.lit("pair"), "rank": ranked}).select(columns).unionByName(
        over.join(names, "number").withColumn("part", F.lit("term")).select(columns)
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return audited_sources(documents(spark, tables_dir))
