"""Compressing vectors to short codes: each part of a vector becomes the number of the nearest entry in that part's codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
NODES = 4096


def nearest_entries(distinct: np.ndarray, book: np.ndarray, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``distinct``, sorted and without repeats, its nearest entry of ``book`` and their squared distance.

    The rows form a trie with one level for each dimension. Its traversal,
    depth first in blocks of ``nodes`` siblings, adds up the distances to all
    entries along the way, so rows with a common prefix share that work. Ties
    go to the lower entry.
    """
    n, width = distinct.shape
    starts_node = np.ones((n, width), bool)
    starts_node[1:] = np.logical_or.accumulate(distinct[1:] != distinct[:-1], axis=1)
    entry, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    waiting = [(0, np.zeros(min(n, 1), np.int64), n, np.zeros((min(n, 1), len(book)), np.int64))]
    while waiting:
        depth, rows, end, sums = waiting.pop()
        if not len(rows):
            continue
        if depth == width:
            entry[rows] = sums.argmin(axis=1)
            distance[rows] = sums.min(axis=1)
            continue
        children = rows[0] + np.flatnonzero(starts_node[rows[0]:end, depth])
        parents = np.searchsorted(rows, children, side="right") - 1
        for at in reversed(range(0, len(children), nodes)):
            block = children[at:at + nodes]
            own = sums[parents[at:at + nodes]] + (distinct[block, depth, None] - book[None, :, depth]) ** 2
            waiting.append((depth + 1, block, children[at + nodes] if at + nodes < len(children) else end, own))
    return entry, distance


def _split(vectors: pd.Series, parts: int, width: int) -> np.ndarray:
    """Vectors as an array of (row, part, place in part); short ones are padded with zeros."""
    out = np.zeros((len(vectors), parts * width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out.reshape(len(vectors), parts, width)


def _assigned(split: np.ndarray, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its distinct values, how often each occurs, which one every row has, and their entries and distances."""
    for part, book in enumerate(books):
        distinct, of, counts = np.unique(split[:, part], axis=0, return_inverse=True, return_counts=True)
        yield distinct, counts, of.reshape(-1), *nearest_entries(distinct, book)


def trained_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, an array of (part, entry, place in part), fitted to all ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers, neither
    of them NULL inside. The vectors with the smallest ids are the first
    entries. Each round moves an entry to the mean of the parts that are
    nearest to it, rounded down; one without any stays. Only sums for each
    entry leave the tasks.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toPandas()["vector"]
    books = _split(first, parts, width).transpose(1, 0, 2).copy()

    for _ in range(rounds if width else 0):
        current = books

        def summed(batches: Iterator[pd.DataFrame], books: np.ndarray = current) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part, (distinct, counts, _, entry, _) in enumerate(_assigned(_split(batch["vector"], parts, width), books)):
                    totals, n = np.zeros(books.shape[1:], np.int64), np.zeros(books.shape[1], np.int64)
                    np.add.at(totals, entry, distinct * counts[:, None])
                    np.add.at(n, entry, counts)
                    used = np.repeat(np.flatnonzero(n), width)
                    place = np.tile(np.arange(width), len(used) // width)
                    yield pd.DataFrame({"part": part, "entry": used, "place": place, "n": n[used], "total": totals[used, place]})

        sums = vectors.select("vector").mapInPandas(summed, "part int, entry int, place int, n long, total long")
        moved = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
        books = books.copy()
        books[moved["part"], moved["entry"], moved["place"]] = moved["total"] // moved["n"]
    return books


def compressed(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``vector`` replaced by ``code`` and ``error``.

    ``code`` has two hexadecimal digits for each part, the number of its
    entry; ``error`` is the squared distance between the vector and what the
    code stands for. Other columns pass; ones named ``code`` or ``error`` are
    replaced.
    """
    parts, _, width = books.shape
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    @F.pandas_udf("code string, error long")
    def encoded(vector: pd.Series) -> pd.DataFrame:
        split = _split(vector, parts, width)
        codes, error = np.zeros((len(vector), parts), np.uint8), np.zeros(len(vector), np.int64)
        for part, (_, _, of, entry, distance) in enumerate(_assigned(split, books)):
            codes[:, part] = entry[of]
            error += distance[of]
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": error})

    return vectors.select(*others, encoded("vector").alias("encoded")).select(*others, "encoded.*")


def whole_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the embedding in steps of 1/256, rounded down.

    Embeddings that are NULL or hold a NULL or a non-finite component take no
    part. Equal rows count one by one. Components up to 2**27 keep every sum exact.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return table.where(finite).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a checksum of the codebooks."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")), "whole_vectors")
    books = trained_codebooks(vectors)
    codes = stored(compressed(vectors, books), "vector_codes")
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors").withColumnRenamed("label", "of_label")
    checksum = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
