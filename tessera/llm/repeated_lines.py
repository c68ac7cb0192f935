"""Deleting passages that repeat line by line, by prefix doubling over sequences of line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import size_in_words
from tessera.llm.staging import documents, stored

LEAST_WORDS = 50


def _ordered_ids(keys: DataFrame, name: str) -> DataFrame:
    """Number distinct rows so that the numbers sort as the rows do."""
    return stored(keys.repartitionByRange(*keys.columns).sortWithinPartitions(*keys.columns).withColumn("id", F.monotonically_increasing_id()), name)


def _shifted(ranks: DataFrame, by, name: str) -> DataFrame:
    """The ranks, each at the line ``by`` lines earlier."""
    return ranks.select("doc", (F.col("line") - by).alias("line"), F.col("rank").alias(name))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, line, words, rank) of lines that occur more than once; ``rank`` is the line's id."""
    lines = stored(
        docs.select(F.named_struct(F.lit("doc_id"), "doc_id", F.lit("text_key"), F.md5("text")).alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("doc", "line", F.md5("content").alias("line_key"), size_in_words("content").alias("words")), "lines",
    )
    repeated = lines.groupBy("line_key").agg(F.count("*").alias("n")).where("n > 1").select("line_key")
    ids = _ordered_ids(repeated, "line_ids").withColumnRenamed("id", "rank")
    return stored(lines.join(ids, "line_key").select("doc", "line", "words", "rank").dropDuplicates(["doc", "line"]), "repeated_lines")


def _passages(lines: DataFrame, least_words: int) -> DataFrame:
    """(doc, line, length): from each line, the fewest repeated lines on end that hold ``least_words`` words.

    Sorting the word counts at which lines start together with the counts
    that are wanted puts each wanted count behind the line that ends it.
    """
    by_line = Window.partitionBy("doc").orderBy("line")
    run = lines.withColumn("run", F.col("line") - F.row_number().over(by_line))
    whole = Window.partitionBy("doc", "run").orderBy("line")
    run = run.withColumn("before", F.sum("words").over(whole) - F.col("words"))
    starts = run.select("doc", "run", F.col("before").alias("at"), F.col("line").alias("start"), F.lit(None).cast("int").alias("line"))
    ends = run.groupBy("doc", "run").agg(F.max(F.struct("line", (F.col("before") + F.col("words")).alias("at"))).alias("last")).select(
        "doc", "run", "last.at", (F.col("last.line") + 1).alias("start"), F.lit(None).cast("int").alias("line")
    )
    wanted = run.select("doc", "run", (F.col("before") + least_words).alias("at"), F.lit(None).cast("int").alias("start"), "line")
    back = Window.partitionBy("doc", "run").orderBy(F.desc("at"), F.desc_nulls_last("start")).rowsBetween(Window.unboundedPreceding, 0)
    found = starts.union(ends).union(wanted).withColumn("end", F.last("start", ignorenulls=True).over(back))
    return found.where(F.col("line").isNotNull() & F.col("end").isNotNull()).select("doc", "line", (F.col("end") - F.col("line")).alias("length"))


def _both_ways(lines: DataFrame, least_words: int) -> DataFrame:
    """Passages from each line onwards, and back from each line.

    Every line of a repeated run that holds enough words is in one of them:
    if too few words follow it, the one back from the run's end has it.
    """
    back = _passages(lines.withColumn("line", -F.col("line")), least_words)
    return _passages(lines, least_words).union(back.select("doc", (1 - F.col("line") - F.col("length")).alias("line"), "length"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc, line) of every line in a later copy of a passage of ``least_words`` words or more.

    Ranks of 1, 2, 4, ... lines sort the suffixes ever further. Two ranks
    that overlap tell a passage of any length apart from others, so equal
    pairs are the intervals of the suffix array in which the common prefix
    reaches the passage's length.
    """
    ranks = _repeated_lines(docs)
    passages = stored(_both_ways(ranks, least_words), "passages")
    longest = passages.agg(F.max("length")).first()[0] or 0
    ranks, span, named = ranks.select("doc", "line", "rank"), 1, []
    while span <= longest:
        now = passages.where(F.col("length").between(span, 2 * span - 1))
        overlapping = now.join(ranks, ["doc", "line"]).withColumn("far", F.col("line") + F.col("length") - span)
        far = ranks.select("doc", F.col("line").alias("far"), F.col("rank").alias("far_rank"))
        named.append(overlapping.join(far, ["doc", "far"]).select("doc", "line", "length", "rank", "far_rank"))
        if 2 * span <= longest:
            pairs = ranks.join(_shifted(ranks, span, "next"), ["doc", "line"])
            ids = _ordered_ids(pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next"), "passage_ids")
            ranks = stored(pairs.join(ids, ["rank", "next"]).select("doc", "line", F.col("id").alias("rank")), "ranks")
        span *= 2
    if not named:
        return ranks.select("doc", "line").limit(0)
    every = named[0]
    for more in named[1:]:
        every = every.union(more)
    key = ["length", "rank", "far_rank"]
    every = stored(every, "named_passages")
    first = every.groupBy(key).agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = every.join(first, key).where(F.struct("doc", "line") != F.col("first"))
    return later.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line")).distinct()


def delete_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``, and ``n_lines`` and ``n_removed``.

    A passage is a run of whole lines that holds ``least_words`` words or
    more; its first copy, by ``doc_id`` and line, stays. Passages are judged
    on the input, so overlapping copies go together. Rows that agree in
    ``doc_id`` and ``text`` count as one document and get the same result.
    NULL texts stay NULL and have no lines; a NULL ``doc_id`` comes first.
    Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    removed = repeated_passages(docs.select("doc_id", "text"), least_words).groupBy("doc").agg(F.collect_set("line").alias("removed_lines"))
    removed = removed.select(F.col("doc.doc_id").alias("removed_id"), F.col("doc.text_key").alias("removed_key"), "removed_lines")
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    packed = docs.select(F.struct(*own).alias("row"))
    joined = packed.join(removed, F.col("row.doc_id").eqNullSafe(F.col("removed_id")) & (F.md5("row.text") == F.col("removed_key")), "left")
    gone = F.map_from_arrays("removed_lines", "removed_lines")
    lines = F.split("row.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.map_contains_key(gone, i)), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(kept).alias("text")
    return joined.select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in own],
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines deleted from every document, and a checksum of what stays."""
    return delete_repeated_passages(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
