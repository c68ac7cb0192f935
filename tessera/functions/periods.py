"""Period predicates.

Epoch periods are half-open ``[lo, hi)``; date ranges are closed
``[lo, hi]``. Both compare the stored column directly, so the predicate
reaches the Parquet scan as a pushed filter. NULL never falls in a period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-mm-dd`` text or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_half_open(c: str | Column, lo, hi) -> Column:
    """``lo <= c < hi``."""
    col = _col(c)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def in_closed_dates(c: str | Column, lo: str | dt.date | None, hi: str | dt.date | None) -> Column:
    """``lo <= c <= hi`` on dates; an absent bound is open."""
    col = _col(c)
    cond = col.isNotNull()
    if lo is not None:
        cond = cond & (col >= F.lit(as_date(lo)))
    if hi is not None:
        cond = cond & (col <= F.lit(as_date(hi)))
    return cond


def utc_date_of_epoch(c: str | Column) -> Column:
    """Calendar date in UTC of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, the same whatever the session or process time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(day: str | dt.date, offset_days: int = 0) -> Column:
    """Midnight starting ``day + offset_days`` as a ``timestamp_ntz`` literal."""
    d = as_date(day) + dt.timedelta(days=offset_days)
    return ntz(dt.datetime(d.year, d.month, d.day))
