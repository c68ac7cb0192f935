"""ISO-8601 durations to whole seconds, as native Spark expressions.

Accepted form: optional sign, ``P``, optional ``nW``, optional ``nD``, then
optionally ``T`` followed by one or more of ``nH``, ``nM``, ``nS`` in that
order, with at least one number. Each number may carry a ``.`` or ``,``
fraction. Years and months are rejected because their length in seconds
is not fixed. The value is truncated toward zero to whole seconds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"([0-9]+(?:[.,][0-9]+)?)"
# Anchored pattern with capture groups 1 sign, 2 weeks, 3 days, 4 hours, 5 minutes, 6 seconds.
DURATION_PATTERN = (
    r"^([+-])?P(?:" + _NUM + r"W)?(?:" + _NUM + r"D)?(?:T(?:" + _NUM + r"H)?(?:" + _NUM + r"M)?(?:" + _NUM + r"S)?)?\z"
)

# Seconds per unit letter: week, day, hour, minute, second.
UNIT_SECONDS = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}
# Digits of a fraction that count; further ones are cut off.
FRACTION_DIGITS = 30


def is_duration(text: Column) -> Column:
    """True when ``text`` is a duration this module can convert."""
    return (
        text.rlike(DURATION_PATTERN)
        & text.rlike("[0-9]")
        & ~text.endswith("T")
    )


def duration_seconds(text: Column) -> Column:
    """Whole seconds of an ISO-8601 duration; NULL when the text is not one.

    Once the whole text has matched :data:`DURATION_PATTERN`, every unit
    letter occurs at most once and only as a unit, so each number is found
    with a short pattern ending in its letter instead of the full one.
    Whole numbers and fractions are summed apart, as integers, and cut to
    whole seconds once at the end. Sums beyond 64 bits are NULL.
    """
    total, parts = F.lit(0).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")
    for letter, factor in UNIT_SECONDS.items():
        number = F.translate(F.regexp_extract(text, _NUM + letter, 1), ",", ".")
        digits = F.substring_index(number, ".", 1)
        fraction = F.when(F.contains(number, F.lit(".")), F.substring_index(number, ".", -1)).otherwise("")
        total = total + F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(28,0)")) * F.lit(factor)
        parts = parts + F.rpad(fraction, FRACTION_DIGITS, "0").cast(f"decimal({FRACTION_DIGITS},0)") * F.lit(factor)
    whole = (total + F.call_function("div", parts, F.lit(str(10**FRACTION_DIGITS)).cast("decimal(38,0)"))).try_cast("bigint")
    signed = F.when(text.startswith("-"), -whole).otherwise(whole)
    return F.when(is_duration(text), signed)


def normalize_durations(df, columns, suffix: str = "_seconds", strict: bool = False, parse=None):
    """Add ``<column><suffix>`` whole seconds for each duration column of ``df``.

    Unparseable text gives NULL, or with ``strict=True`` fails the job
    naming the value; NULL input stays NULL. ``parse`` swaps in the
    caller's own ``str -> int | None`` function, run as an Arrow-batched
    pandas UDF (vectorised transfer, no per-row serialisation) instead of
    the native expression.
    """
    if parse is not None:

        @F.pandas_udf("bigint")
        def custom(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: None if t is None else parse(t)).astype("Int64")

    out = {}
    for c in columns:
        text = F.col(c)
        seconds = custom(text) if parse is not None else duration_seconds(text)
        if strict:
            seconds = F.when(
                text.isNotNull() & seconds.isNull(),
                F.raise_error(F.concat(F.lit(f"not an ISO-8601 duration in {c}: "), text)),
            ).otherwise(seconds)
        out[f"{c}{suffix}"] = seconds.cast("bigint")
    return df.withColumns(out)
