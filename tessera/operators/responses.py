"""Counting and finding responses that follow triggers on the same key.

The marketplace asks, for every post of an item, how many replies on that
item came at or after the post within h calendar days, and when the first
such reply came. Written as a self-join, that pairs every post with every
later reply of its item, so one busy item multiplies its posts by its
replies inside one task.

Here the same answers come from keyed aggregations and windows over a time
hierarchy, and no window partition grows with the size of a key:

1. within each (key, minute), a running window over the events settles the
   pairs whose two ends fall in the same minute;
2. within each (key, day), a running window over at most 1440 minute rows
   settles pairs split across minutes of the same day;
3. within each key, range windows over its active days add responses on
   later days, for every horizon at once.

Counting does not collapse events before they are shuffled: nearly all have
an instant of their own, and a hash table of them would grow with the file
that a task reads.

Each window is partitioned by a finer key than the one before, and the
aggregations between them reuse the window's partitioning, so the plan has
one shuffle per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding


def _marked(events: DataFrame, key: str, ts: str, is_trigger, is_response, carry_max: Sequence[str]) -> DataFrame:
    """Triggers and responses with their minute and day; p and q are 1 for a trigger and a response."""
    flag = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    return (
        events.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & (is_trigger | is_response))
        .select(
            F.col(key).alias("k"), F.col(ts).alias("t"), flag(is_trigger).alias("p"), flag(is_response).alias("q"),
            *[F.when(is_trigger, F.col(c)).alias(c) for c in carry_max],
        )
        .withColumn("minute", F.hour("t") * 60 + F.minute("t"))
        .withColumn("day", F.to_date(F.col("t")))
    )


def response_counts(
    events: DataFrame,
    key: str,
    ts: str,
    is_trigger,
    is_response,
    horizons: Sequence[int] = (1, 7),
    carry_max: Sequence[str] = (),
) -> DataFrame:
    """Per (key, trigger day): triggers and responses at or after each trigger.

    Returns one row per (key, day) with at least one trigger, columns
    ``key, day, triggers, pairs`` and ``within_<h>`` for each horizon h:
    the number of (trigger, response) pairs on the key with response time
    >= trigger time and response date - trigger date <= h days. ``pairs``
    counts every such pair with no upper bound. Repeated triggers or
    responses each pair separately. Columns in ``carry_max`` keep their
    greatest non-NULL value over the day's triggers.
    """
    horizons = sorted({int(h) for h in horizons})
    if horizons and horizons[0] < 0:
        raise ValueError("horizons must be whole days >= 0")
    marked = _marked(events, key, ts, is_trigger, is_response, carry_max)

    # Level 1: pairs inside one minute. Responses at or after each instant,
    # running from the latest instant backwards (a range frame, so ties count).
    w_min = Window.partitionBy("k", "day", "minute").orderBy(F.col("t").desc()).rangeBetween(_UNB, Window.currentRow)
    lvl1 = marked.withColumn("local", F.col("p") * F.sum("q").over(w_min))
    minutes = lvl1.groupBy("k", "minute", "day").agg(
        F.sum("p").alias("p"),
        F.sum("q").alias("q"),
        F.sum("local").alias("local"),
        *[F.max(c).alias(c) for c in carry_max],
    )

    # Level 2: pairs across minutes of one day.
    w_day = Window.partitionBy("k", "day").orderBy(F.col("minute").desc()).rowsBetween(_UNB, -1)
    lvl2 = minutes.withColumn(
        "same_day", F.col("local") + F.col("p") * F.coalesce(F.sum("q").over(w_day), F.lit(0))
    )
    days = lvl2.groupBy("k", "day").agg(
        F.sum("p").alias("triggers"),
        F.sum("q").alias("responses"),
        F.sum("same_day").alias("same_day"),
        *[F.max(c).alias(c) for c in carry_max],
    )

    # Level 3: responses on later days, per horizon, over the key's active days.
    dn = F.unix_date(F.col("day"))
    by_key = Window.partitionBy("k")
    ordered = by_key.orderBy(dn)
    later_all = F.sum("responses").over(by_key) - F.sum("responses").over(ordered.rangeBetween(_UNB, 0))
    cols = [
        F.col("k").alias(key),
        F.col("day"),
        F.col("triggers"),
        (F.col("same_day") + F.col("triggers") * later_all).alias("pairs"),
    ]
    for h in horizons:
        later = F.lit(0) if h == 0 else F.coalesce(F.sum("responses").over(ordered.rangeBetween(1, h)), F.lit(0))
        cols.append((F.col("same_day") + F.col("triggers") * later).alias(f"within_{h}"))
    cols += [F.col(c) for c in carry_max]
    return days.select(*cols).where(F.col("triggers") > 0)


def first_response(
    events: DataFrame,
    key: str,
    ts: str,
    is_trigger,
    is_response,
    trigger_by: str,
) -> DataFrame:
    """Per distinct (key, trigger instant, ``trigger_by``): the earliest response at or after it.

    Returns ``key, ts, trigger_by, first_response``; ``first_response`` is
    NULL when no response follows. Built on the same minute / day / key
    hierarchy as :func:`response_counts`. Rows first collapse to one per
    (key, instant, trigger_by), responses under a NULL ``trigger_by``, so
    the distinct triggers come out of the same aggregation; windows use a
    range frame so every row of an instant sees that instant's responses.
    The collapsed table feeds three levels, so it is checkpointed once to
    the session's checkpoint folder: the source is scanned once and the
    lineage is cut. Finer levels meet coarser ones on the keys they are
    already partitioned by, so only the smaller side moves.
    """
    from tessera.config import work_root

    work_root(events.sparkSession)
    base = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & (is_trigger | is_response))
    inst = (
        base.groupBy(
            F.col(key).alias("k"), F.col(ts).alias("t"), F.when(is_trigger, F.col(trigger_by)).alias("who")
        )
        .agg(F.count_if(is_trigger).alias("p"), F.count_if(is_response).alias("q"))
        .withColumn("minute", F.hour("t") * 60 + F.minute("t"))
        .withColumn("day", F.to_date(F.col("t")))
        .withColumn("r_here", F.when(F.col("q") > 0, F.col("t")))
        .checkpoint()
    )
    w_min = Window.partitionBy("k", "day", "minute").orderBy(F.col("t").desc()).rangeBetween(_UNB, Window.currentRow)
    lvl1 = inst.withColumn("in_minute", F.min("r_here").over(w_min))

    minutes = lvl1.groupBy("k", "minute", "day").agg(F.min("r_here").alias("r_min"), F.max("p").alias("p"))
    w_day = Window.partitionBy("k", "day").orderBy(F.col("minute").desc()).rowsBetween(_UNB, -1)
    minutes = minutes.withColumn("after_minute", F.min("r_min").over(w_day))
    days = minutes.groupBy("k", "day").agg(F.min("r_min").alias("r_day"))
    w_key = Window.partitionBy("k").orderBy(F.col("day").desc()).rowsBetween(_UNB, -1)
    days = days.withColumn("after_day", F.min("r_day").over(w_key)).select("k", "day", "after_day")

    later = minutes.where(F.col("p") > 0).join(days, ["k", "day"], "left").select(
        "k", "day", "minute", F.coalesce("after_minute", "after_day").alias("later")
    )
    trig = lvl1.where(F.col("p") > 0).select("k", "t", "day", "minute", "who", "in_minute")
    return trig.join(later, ["k", "day", "minute"], "left").select(
        F.col("k").alias(key),
        F.col("t").alias(ts),
        F.col("who").alias(trigger_by),
        F.coalesce("in_minute", "later").alias("first_response"),
    )
