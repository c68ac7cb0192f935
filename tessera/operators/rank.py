"""Ranking: global top-k, top-n within groups, and the peak of a count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final merge, so no
    full sort happens. The numbering window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (no ties share a rank).

    Filtering ``row_number() <= n`` lets Spark insert a ``WindowGroupLimit``
    before the shuffle, so each task forwards at most n rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def peak(df: DataFrame, key: str, count: str = "n") -> DataFrame:
    """The key with the largest count; ties go to the largest key. Empty input, no row."""
    return df.orderBy(F.col(count).desc(), F.col(key).desc()).limit(1)
