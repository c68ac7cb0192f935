"""Exact quantiles of groups of any size, by narrowing down where they lie."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import work_root

#: Bits that a step settles; a group has at most 2**15 ranges in each.
STEP_BITS = 15


def exact_quantiles(df: DataFrame, by: str, value: str, fractions: Sequence[str]) -> DataFrame:
    """(``by``, fraction, value): the smallest ``value`` that at least the fraction of its group doesn't exceed.

    ``value`` holds integers from 0 to 2**60 - 1, and ``fractions`` are
    decimal texts between 0 and 1. Equal values are counted first. Then each
    step counts a group's values in ranges, finds the range with the wanted
    rank and goes on inside it, so no group is sorted or meets in one task.
    """
    work_root(df.sparkSession)
    counts = df.groupBy(F.col(by), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranks = F.array(*[F.struct(F.lit(f).alias("fraction"), F.ceil(F.col("n") * F.lit(Decimal(f))).cast("bigint").alias("rank")) for f in fractions])
    wanted = counts.groupBy(by).agg(F.sum("n").alias("n")).select(by, F.inline(ranks)).withColumn("range", F.lit(0).cast("bigint"))
    up_to = Window.partitionBy(by, "fraction").orderBy("range")
    for shift in range(60 - STEP_BITS, -1, -STEP_BITS):
        inside = counts.withColumn("range", F.shiftright("value", shift + STEP_BITS)).join(wanted, [by, "range"])
        ranges = inside.groupBy(by, "fraction", "rank", F.shiftright("value", shift).alias("range")).agg(F.sum("n").alias("n"))
        ranges = ranges.withColumn("before", F.sum("n").over(up_to) - F.col("n")).where("before < rank and rank <= before + n")
        wanted = ranges.select(by, "fraction", (F.col("rank") - F.col("before")).alias("rank"), "range")
    return wanted.select(by, "fraction", F.col("range").alias("value"))
