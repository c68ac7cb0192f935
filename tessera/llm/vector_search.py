"""Exact top-k search by inner product with vector-approximation files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stored

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
CELL_BITS = 6
LANES = 64
LANE_BLOCKS = 16
BLOCK = "block string, n int, ids binary, vectors binary, cells binary, low binary, step binary"
QUERY = "place long, query_id long, vector binary"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors with their approximation: for every component, the number of its cell."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_VECTORS):
            part = batch.iloc[start:start + BLOCK_VECTORS]
            lengths = part["vector"].map(len)
            vectors = np.zeros((len(part), max(lengths.max(), 1)), np.int64)
            for row, vector in zip(vectors, part["vector"], strict=True):
                row[:len(vector)] = vector
            low = vectors.min(axis=0)
            step = (vectors.max(axis=0) - low >> CELL_BITS) + 1
            yield pd.DataFrame({
                "block": f"{part['place'].iloc[0]}", "n": len(part), "ids": [np.array([part["place"], part["vec_id"]], np.int64).tobytes()],
                "vectors": [vectors.tobytes()], "cells": [((vectors - low) // step).astype(np.uint8).tobytes()],
                "low": [low.tobytes()], "step": [step.tobytes()],
            })


def _padded(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for to, row in zip(out, rows, strict=True):
        to[:min(len(row), width)] = row[:width]
    return out


def search_block(queries: np.ndarray, places: np.ndarray, block: dict, k: int) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """For each query, the ``k`` best vectors of a block: query number, positions, scores.

    The cells bound every inner product from both sides. Exact vectors are
    read in the order of their upper bounds, until no bound left reaches the
    ``k``-th best score.
    """
    cells, low, step, vectors, ids = block["cells"], block["low"], block["step"], block["vectors"], block["ids"]
    spread = (step - 1) / 2
    middle = cells * step.astype(float) + low + spread
    estimates = queries.astype(float) @ middle.T
    slack = np.abs(queries) @ spread + 1e-9 * (np.abs(estimates).max(axis=1, initial=0) + 1)
    for number, (query, own, estimate, room) in enumerate(zip(queries, places, estimates, slack, strict=True)):
        estimate[ids[0] == own] = -np.inf
        n = min(k, int(np.isfinite(estimate).sum()))
        if not n:
            continue
        least = np.partition(estimate, -n)[-n] - 2 * room  # n vectors surely score this less one slack
        near = np.flatnonzero(estimate >= least)
        near = near[np.argsort(-estimate[near], kind="stable")]
        best, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while read < len(near) and (len(best) < n or estimate[near[read]] + room >= scores[n - 1]):
            chunk = near[read:read + 32]
            read += len(chunk)
            best, scores = np.concatenate([best, chunk]), np.concatenate([scores, vectors[chunk] @ query])
            order = np.lexsort((ids[1][best], -scores))[:n]
            best, scores = best[order], scores[order]
        yield number, best.tolist(), scores


def top_by_inner_product(vectors: DataFrame, k: int = 5, query_every: int = 50) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every vector whose ``vec_id`` divides by ``query_every``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. A query
    never meets its own row, though other rows with the same id; a repeated
    query row is answered once for each row. Ties go to the smaller
    ``vec_id``. Shorter vectors count as padded with zeros. Rows with a NULL
    in either column take no part. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Blocks of vectors meet blocks of queries, so each task holds one of
    either, and passes on ``k`` rows for each query. Both are shuffled to
    lanes of about ``LANE_BLOCKS`` blocks; the queries go to every lane and
    are never gathered in one place.
    """
    clean = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector")
    placed = clean.withColumn("place", F.monotonically_increasing_id())
    blocks = stored(placed.mapInPandas(_pack, BLOCK), "vector_blocks")

    def own_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, ids, content in zip(batch["n"], batch["ids"], batch["vectors"], strict=True):
                places, keys = np.frombuffer(ids, np.int64).reshape(2, n)
                chosen = np.flatnonzero(keys % query_every == 0)
                rows = np.frombuffer(content, np.int64).reshape(n, -1)[chosen]
                yield pd.DataFrame({"place": places[chosen], "query_id": keys[chosen], "vector": [row.tobytes() for row in rows]})

    queries = stored(blocks.select("n", "ids", "vectors").mapInPandas(own_queries, QUERY), "queries")
    groups = -(-queries.count() // BLOCK_QUERIES) or 1

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        wide = max(map(len, rows["vector"])) // 8
        content = _padded([np.frombuffer(v, np.int64) for v in rows["vector"]], wide)
        return pd.DataFrame({"asked": [np.array([rows["place"], rows["query_id"]], np.int64).tobytes()], "wanted": [content.tobytes()]})

    lane_count = max(LANES, -(-blocks.count() // LANE_BLOCKS))
    asked = queries.groupBy(F.pmod(F.xxhash64("place"), F.lit(groups))).applyInPandas(packed, "asked binary, wanted binary")
    lanes = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lane_count - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                arrays = {name: np.frombuffer(getattr(row, name), np.int64) for name in ("low", "step")}
                arrays |= {"ids": np.frombuffer(row.ids, np.int64).reshape(2, -1), "vectors": np.frombuffer(row.vectors, np.int64).reshape(row.n, -1)}
                arrays["cells"] = np.frombuffer(row.cells, np.uint8).reshape(row.n, -1)
                places, keys = np.frombuffer(row.asked, np.int64).reshape(2, -1)
                wanted = np.frombuffer(row.wanted, np.int64).reshape(len(keys), -1)
                found = list(search_block(_padded(list(wanted), len(arrays["low"])), places, arrays, k))
                yield pd.DataFrame(
                    [(places[i], keys[i], arrays["ids"][1][at], score) for i, best, scores in found for at, score in zip(best, scores, strict=True)],
                    columns=["place", "query_id", "vec_id", "score"],
                )

    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lane_count)).cast("int"))
    # Spark takes the packed queries for a small table and would broadcast them. A merge join keeps one lane's blocks at hand.
    met = lanes.hint("merge").join(dealt, "lane").drop("lane", "block")
    found = met.mapInPandas(search, "place long, query_id long, vec_id long, score long")
    best = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, components scaled to integers by 256.

    Embeddings with a missing or non-finite component take no part.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return top_by_inner_product(table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    ))
