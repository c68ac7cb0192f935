"""Raw text files as ``(file_name, line_no, line)`` rows and as whole documents.

Spark reads a large text file as several splits, in parallel, and keeps no
line numbers. Lines are numbered without moving them: each split's lines
are counted (one small row per split), the counts are turned into running
offsets per file in split order, and every line adds its position within
its split. No file is ever read by a single task because of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based line number.

    Lines end at LF, CR LF or CR. With ``line_end`` they end there only:
    given a line feed, a carriage return before it stays in its line.
    """
    raw = spark.read.text(path, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(offsets.select("file_name", "_block", "_first", "_offset"), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` as one ``(file_name, document)`` row."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("document")
    )
