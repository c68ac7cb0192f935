"""Pairs of similar texts, by shared letter groups and then edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = 3


def similar_pairs(texts: DataFrame, column: str, part: int = 5) -> DataFrame:
    """(left, right, distance) of different texts whose edit distance is at most one ``part``-th of the longer one's length.

    ``texts`` has each text once; left is the smaller one. Each edit changes
    at most three groups of three letters, so two such texts share one of
    their rarest groups: those that the edits allowed could change, and one
    more. Only texts of about the same length that share such a group are
    compared. ``part`` is 5 or more.
    """
    edges = "\u0001" * (LETTERS - 1)
    own = texts.select(F.col(column).alias("text"), F.length(column).alias("size")).where(F.col("size") >= part - 1)
    padded = F.concat(F.lit(edges), "text", F.lit(edges))
    groups = own.select("text", "size", F.explode(F.sequence(F.lit(1), F.col("size") + LETTERS - 1)).alias("at"), padded.alias("padded"))
    groups = groups.select("text", "size", "at", F.substring("padded", F.col("at"), F.lit(LETTERS)).alias("letters"))
    # The same letters further on in a text are a group of their own.
    again = F.row_number().over(Window.partitionBy("text", "letters").orderBy("at"))
    groups = groups.withColumn("letters", F.concat("letters", again.cast("string")))
    texts_with = groups.groupBy("letters").agg(F.count(F.lit(1)).alias("texts"))
    rarest = F.row_number().over(Window.partitionBy("text").orderBy("texts", "letters"))
    # A longer text may allow more edits than this one's length does.
    edits = F.floor(F.col("size") / (part - 1))
    keys = groups.join(texts_with, "letters").withColumn("place", rarest).where(F.col("place") <= LETTERS * edits + 1).select("letters", "text", "size")
    left, right = keys.select("letters", F.col("text").alias("left"), F.col("size").alias("left_size")), keys.withColumnsRenamed({"text": "right", "size": "right_size"})
    allowed = F.floor(F.greatest("left_size", "right_size") / part).cast("int")
    met = left.join(right, "letters").where((F.col("left") < F.col("right")) & (F.abs(F.col("left_size") - F.col("right_size")) <= allowed))
    distance = F.levenshtein("left", "right")
    return met.select("left", "right", allowed.alias("allowed")).distinct().withColumn("distance", distance).where("distance <= allowed").drop("allowed")
