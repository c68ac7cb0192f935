"""Keyed aggregations built on Spark's partial (map-side) aggregation.

Each function is one ``groupBy().agg()``: Spark combines rows inside every
map task before the shuffle, so a key that holds a large share of the rows
still sends only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals(df: DataFrame, keys: Sequence[str], value: str, name: str = "total_amount") -> DataFrame:
    """Exact sum of ``value`` per key; NULL when every value of the key is NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def distinct_sorted(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key, the ascending array of distinct non-NULL values (empty when all NULL)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(name))


def arg_max(df: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """Per key, the largest ``value`` and its ``label``.

    Rows with a NULL value take no part. On a tie the greatest label wins,
    and a NULL label only when every tied row has one, because structs
    order NULL fields first.
    """
    best = F.max(F.struct(F.col(value).alias("v"), F.col(label).alias("l")))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, F.col("_best.l").alias(label), F.col("_best.v").alias(value))
    )


def mean_half_even(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half to even at ``places`` decimals, computed exactly.

    Integer arithmetic on the scaled quotient and remainder avoids the
    binary rounding a double mean would bring in.
    """
    scale = 10**places
    scaled = total.cast("bigint") * F.lit(scale)
    r = scaled % count
    q = ((scaled - r).cast("decimal(38,0)") / count.cast("decimal(38,0)")).cast("bigint")
    up = (F.lit(2) * r > count) | ((F.lit(2) * r == count) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(count > 0, rounded.cast("double") / F.lit(float(scale)))


def group_size_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: largest, smallest and mean (half-even, 2 places) number of rows per key.

    Only keys present count, so the minimum is at least 1; empty input
    gives one row of NULLs.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.max("n").alias("max_apps"),
        F.min("n").alias("min_apps"),
        mean_half_even(F.sum("n"), F.count(F.lit(1))).alias("avg_apps"),
    )


def checks_to_rows(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of named counts into ``(check_name, rows)`` rows."""
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("rows")) for n in names])
        ).alias("c")
    ).select("c.check_name", "c.rows")
