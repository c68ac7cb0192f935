"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import documents, keeps_other_columns, stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SLICES = 4096


def size_in_words(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the total ``source_size`` among ``sources`` by ``weight``, none above its cap.

    Adds ``target``. A source stops at ``most_epochs`` times its size; what
    it can't take goes to the others by weight, until none is above its
    cap. The level, target per unit of weight, only rises, so each pass
    clamps more sources or ends.
    """
    cap = F.col("source_size") * most_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        used, n_full, weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0)), F.count_if(full), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if n_full == clamped or not weight:
            return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")) if weight else cap.cast("double"))
        level, clamped = (total - used) / weight, n_full


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """Add to ``docs`` how often the mix takes each document.

    New columns: ``size`` (words), ``source_size``, ``target`` (words the
    mix wants from the source) and ``repeats``. Sources in code-point order,
    NULL last, weigh ``weights`` in turn. Every document repeats the whole
    part of target / source size times; for the rest, documents fall into
    ``SLICES`` slices by a seeded hash, and the first slices that come
    nearest to the missing words repeat once more. Rows that agree in
    ``doc_id`` and ``text`` share a slice. Documents without words have size
    0. Columns of ``docs`` with one of the new names are replaced.
    """
    docs = docs.withColumn("size", size_in_words()).withColumn(
        "mix_slice", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(SLICES)).cast("int")
    )
    slices = stored(docs.groupBy("source", "mix_slice").agg(F.sum("size").alias("words")), "mix_slices")
    # One row a source from here on.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    )
    sources = source_targets(stored(sources, "mix_sources"), most_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = sources.withColumn("whole", F.floor(ratio)).withColumn("missing", (ratio - F.col("whole")) * F.col("source_size"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("mix_slice"))
    cut = (
        slices.withColumn("running", running).alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .where((F.col("missing") > 0) & (F.col("running") - F.col("words") / 2 <= F.col("missing")))
        .groupBy("s.source").agg(F.max("mix_slice").alias("last_slice"))
    )
    plan = stored(
        plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select(F.col("p.source").alias("mix_source"), "source_size", "target", "whole", F.coalesce("last_slice", F.lit(-1)).alias("last_slice")),
        "mix_plan",
    )
    own = [c for c in docs.columns if c not in ("source_size", "target", "repeats", "mix_slice")]
    return docs.select(*own, "mix_slice").join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        *own, "source_size", "target", (F.col("whole") + (F.col("mix_slice") <= F.col("last_slice")).cast("long")).alias("repeats")
    )


@keeps_other_columns("doc_id", "text", "source")
def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with the columns of ``docs``.

    A NULL source is a source of its own. Texts without words, NULL included,
    have no size and follow their source's share. Repeated rows are taken
    equally often.
    """
    taken = mix_sources(docs).where("repeats > 0")
    return taken.withColumn("repeats", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken")
    )
