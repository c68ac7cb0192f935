"""Classes of near-duplicate documents from banded weighted signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.dart_minhash import COORDINATES, mixed, shingles, signatures, similarity, unit_cells
from tessera.llm.staging import documents, keeps_other_columns, stored

LEAST_SIMILARITY = 0.8
BANDS = 16
BLOCK = 500


def _text_key():
    return F.md5(F.coalesce("text", F.lit("")))


def _banded(texts: pd.Series) -> pd.DataFrame:
    """Each text's number of shingles, and one value for each band of its signature."""
    parts = [signatures(texts[i:i + 1000].tolist()) for i in range(0, len(texts), 1000)]
    coordinates = np.concatenate([p[0] for p in parts]).reshape(-1, BANDS, COORDINATES // BANDS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2])
    for i in range(coordinates.shape[2]):
        bands = mixed(coordinates[:, :, i] + np.uint64(0x9E3779B97F4A7C15) * bands)
    return pd.DataFrame({"weight": np.concatenate([p[1] for p in parts]), "bands": list(bands.view(np.int64))})


def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    counted = lambda text: np.unique(shingles([text])[0], return_counts=True)
    for left, right in batches:
        # Most pairs share their centre, which comes in runs.
        yield pd.Series([similarity(a, counted(y)) for x, ys in _runs(left, right) for a in [counted(x)] for y in ys], dtype=float)


def _runs(left: pd.Series, right: pd.Series) -> Iterator[tuple[str, list[str]]]:
    key, values = None, []
    for x, y in zip(left, right, strict=True):
        if values and x != key:
            yield key, values
            values = []
        key = x
        values.append(y)
    if values:
        yield key, values


def _crowded(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold more than one, with the bucket's ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _spokes(shared: DataFrame, least: float) -> DataFrame:
    """Pairs (centre, node) to compare first: every member of a bucket with the one that shares most buckets.

    Where copies stem from one text, the text nearest to it has the most
    company, and most that are similar to any other copy are so to this one.
    Pairs whose weights alone rule out the similarity are left out.
    """
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    known = shared.join(company, "node")
    centres = known.groupBy("bucket").agg(F.max(F.struct("company", "node", "weight")).alias("centre"))
    return (
        shared.join(centres, "bucket").where("node != centre.node")
        .where(F.least("weight", "centre.weight") >= least * F.greatest("weight", "centre.weight"))
        .select(F.col("centre.node").alias("centre"), "node").distinct()
    )


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    centre = texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    return (
        pairs.join(texts, "node").join(centre, "centre")
        .where(F.pandas_udf(_similarity, "double")("centre_text", "text") >= least).select("centre", "node")
    )


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (centre, node); a component is named by its smallest node.

    Every pass takes the smallest name among the neighbours and then the
    name of that name, so long chains shrink by more than a step a pass.
    """
    both = stored(links.union(links.select("node", "centre")).toDF("node", "other").distinct(), "links")
    names = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        near = both.join(names.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("near"))
        up = names.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = stored(
            names.join(near, "node").join(up, "component")
            .select("node", F.least("near", "above").alias("component"), (F.least("near", "above") < F.col("component")).alias("changed")),
            "components",
        )
        names = new.select("node", "component")
        if new.where("changed").isEmpty():
            return names


def _compare_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links (centre, node) between a bucket's asking members and its others, where no link connects them yet.

    A pair is left to the first bucket that both texts share. What a link
    joins counts as connected for the rest of the block.
    """
    asking, asked = rows[rows["asks"]], rows[~rows["asks"]]
    names, component = np.unique(np.concatenate([asking["component"], asked["component"]]), return_inverse=True)
    if len(names) < 2 or not len(asking) or not len(asked):
        return pd.DataFrame({"centre": [], "node": []}, dtype=np.int64)
    nodes, weights, outside = (asked[k].to_numpy() for k in ("node", "weight", "outside"))
    bands = np.stack(asked["bands"].to_list())
    cells, sizes = unit_cells(asked["text"].tolist())
    distinct, at = np.unique(cells, return_inverse=True)
    ends = np.cumsum(sizes)
    held = np.zeros(len(distinct), bool)
    links = []
    for i, row in enumerate(asking.itertuples()):
        others = component[len(asking):]
        # Two outside members ask each other, so one of them leaves it.
        open_pairs = (others != component[i]) & (~outside | (nodes > row.node))
        near = np.flatnonzero(open_pairs & (np.minimum(weights, row.weight) >= least * np.maximum(weights, row.weight)))
        near = near[(bands[near] == row.bands).argmax(axis=1) == row.band] if len(near) else near
        if not len(near):
            continue
        own = unit_cells([row.text])[0]
        place = np.minimum(np.searchsorted(distinct, own), len(distinct) - 1)
        place = place[distinct[place] == own]
        held[place] = True
        found = np.concatenate([at[ends[k] - sizes[k]:ends[k]] for k in near])
        common = np.add.reduceat(held[found], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        held[place] = False
        hits = near[common / (weights[near] + row.weight - common) >= least]
        links += [(row.node, node) for node in nodes[hits]]
        component[np.isin(component, others[hits])] = component[i]
    return pd.DataFrame(links, columns=["centre", "node"], dtype=np.int64)


def _missing_links(shared: DataFrame, components: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between members of a bucket that are in different components so far.

    In each bucket, all members outside its largest component are compared
    with all members of other components. Both sides are dealt in blocks, so
    that no task has more than a few hundred texts of either.
    """
    placed = stored(shared.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed_members")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all")).where("main.n < all")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    members = placed.join(split, "bucket").select(
        "bucket", "band", "node", "component", (F.col("component") != F.col("main.component")).alias("outside"),
        blocks(F.col("all") - F.col("main.n")).alias("asking_blocks"), blocks(F.col("all")).alias("asked_blocks"),
    )
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = ["bucket", "band", "node", "component", "outside"]
    asking = members.where("outside").select(*kept, F.lit(True).alias("asks"), own(F.col("asking_blocks")).alias("asking_block"), every("asked_blocks").alias("asked_block"))
    asked = members.select(*kept, F.lit(False).alias("asks"), own(F.col("asked_blocks")).alias("asked_block"), every("asking_blocks").alias("asking_block"))
    return asking.unionByName(asked).join(texts, "node").groupBy("bucket", "asking_block", "asked_block").applyInPandas(
        lambda rows: _compare_block(rows, least), "centre long, node long")


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row for each document: ``doc_id``, ``text_key``, ``component``, ``class_id``, ``class_size`` and ``links``.

    Documents belong together if their texts are the same, or if a chain of
    texts links them in which the neighbours' weighted Jaccard similarity of
    five-word shingles is ``least`` or more. Signatures propose the pairs, the
    texts decide. ``component`` tells the classes apart; ``class_id`` is the
    smallest ``doc_id`` of the class, which other classes may share, and
    ``links`` the number of other texts that the document's text was found
    similar to. Texts without words, NULL included, are alike only if equal,
    and NULL equals the empty text. Rows may repeat. ``text_key`` is the
    MD5 of the text.

    Copies count as one text from the start. The members of a bucket are
    first compared with one of them; then all that no link connects yet are
    compared with each other, so every pair that shares a bucket is either
    compared or already in one class.
    """
    keyed = docs.select("doc_id", "text").withColumn("text_key", _text_key())
    rows = stored(keyed.select("doc_id", "text_key", F.pandas_udf(_banded, "weight long, bands array<long>")("text").alias("s")).select("doc_id", "text_key", "s.*"), "signatures")
    nodes = stored(
        rows.groupBy("text_key").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("weight").alias("weight"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_texts",
    )
    members = nodes.where("weight > 0").select("node", "weight", F.posexplode("bands").alias("band", "bucket"))
    shared = stored(_crowded(members), "shared_buckets")
    pairs = stored(_spokes(shared, least), "pairs")
    asked = shared.select("node").distinct().join(nodes, "node").select("node", "text_key", "first_doc", "weight", "bands")
    texts = stored(
        keyed.alias("d").join(asked.alias("a"), (F.col("d.text_key") == F.col("a.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("a.first_doc")))
        .select("node", "text", "weight", "bands").dropDuplicates(["node"]), "asked_texts",
    )
    links = stored(_verified(pairs, texts.select("node", "text"), least), "verified_links")
    components = connected(links)
    missing = stored(_missing_links(shared.drop("size", "weight"), components, texts, least).distinct(), "missing_links")
    if not missing.isEmpty():
        links = links.union(missing)
        components = connected(links)
    degree = links.union(links.select("node", "centre")).groupBy("centre").agg(F.count("*").alias("links")).withColumnRenamed("centre", "node")
    placed = nodes.join(components, "node", "left").join(degree, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = placed.groupBy("component").agg(F.min("first_doc").alias("class_id"), F.sum("copies").alias("class_size"))
    named = placed.join(classes, "component").select("text_key", "component", "class_id", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    return rows.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "text_key", "component", "class_id", "class_size", "links")


@keeps_other_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id`` (NULL only where there is no other).

    Of rows that agree in ``doc_id`` and class one stays. Different texts
    may share a ``doc_id`` or have none; each class still keeps its own.
    """
    rows = near_duplicate_classes(docs, least).groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")).alias("first")
    kept = stored(
        rows.groupBy("component").agg(first)
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"), F.col("first.rows").alias("kept_rows")), "kept_documents",
    )
    chosen = docs.join(kept, (_text_key() == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id")))
    once = chosen.where("kept_rows = 1").select(docs.columns)
    return once.union(chosen.where("kept_rows > 1").dropDuplicates(["kept_id", "kept_key"]).select(docs.columns))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "class_size", "links")
