"""Row selection that keeps expensive per-row parsing in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows whose boolean ``flag`` column is true.

    A plain ``where`` on a computed flag lets Catalyst push the predicate
    below the projection that computes it, substituting the flag's whole
    expression; a costly parse (JSON, splitting) then runs once inside the
    filter for every sub-condition and again for the output columns.
    Emitting zero or one row per input through ``inline`` keeps the
    parsing in a single projection, where common subexpressions are
    computed once.
    """
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(F.col(flag), one)))


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Hint adaptive execution to rebalance on ``columns`` before a partitioned write.

    Rows with equal values meet in few tasks, so each output folder gets
    few files, while oversized partitions (a hot date) are split and tiny
    ones merged at run time.
    """
    return df.hint("rebalance", *columns)
