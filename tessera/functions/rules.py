"""Labelling rows by ordered rules and banding numbers by thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[str, Column]], default: str | None = None) -> Column:
    """Label of the first rule whose condition holds, else ``default``.

    A condition that evaluates to NULL does not match, exactly as in
    ``CASE WHEN``.
    """
    if not rules:
        return F.lit(default)
    label, cond = rules[0]
    expr = F.when(cond, F.lit(label))
    for label, cond in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def band(value: Column, bounds: Sequence[tuple[float, str]], above: str, inclusive: bool = True) -> Column:
    """Band ``value`` by ascending upper bounds.

    ``bounds`` is ``[(30, "easy"), (60, "Medium")]``-style: the first bound
    the value is at most (or below, with ``inclusive=False``) gives the
    label; larger values get ``above``. NULL stays NULL rather than falling
    through to ``above``.
    """
    rules = [((value <= F.lit(b)) if inclusive else (value < F.lit(b)), label) for b, label in bounds]
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for cond, label in rules:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(above))
