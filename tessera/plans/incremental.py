"""Tables kept up to date one batch at a time, safe to rerun and to restart.

Every batch carries an id. A batch's effects are written under paths or
partitions named by that id with overwrite, and a commit marker is written
last; a batch whose marker exists is skipped. Rerunning a half-finished
batch therefore rewrites exactly what it wrote before, and no batch is
ever counted twice.

* :class:`VersionedTable` keeps a keyed table as immutable versions: a
  batch merges its rows with the current ones by key (a union and one
  keyed aggregation, so NULL keys merge as keys and there is no join) and
  rewrites only the partitions, such as days, that its rows fall in.
* :class:`LiquidityTables` keeps the item and daily liquidity fact tables.
  A batch's events land in its own partition of an event table, sorted by
  date so that Parquet row-group statistics skip dates a refresh does not
  need; only the post dates the batch can change (those of its events and
  the seven days before each) are recomputed, and only their partitions of
  the fact tables are replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.plans import marketplace, recipes
from tessera.operators.rows import rebalance_by

HORIZON_DAYS = 7
EVENT_SCHEMA = "item_id bigint, action_ts timestamp_ntz, action_type string, event_date date, batch_id bigint"
DATES_SCHEMA = "action_date date, batch_id bigint"
ITEMS_SCHEMA = "item_id bigint, replies_1d bigint, replies_7d bigint, post_date date"
DAILY_SCHEMA = (
    "items bigint, liquid_1in1 bigint, liquid_3in7 bigint, liquid_5in7 bigint, "
    "pct_1in1 double, pct_3in7 double, pct_5in7 double, action_date date"
)


class CommitLog:
    """Commit markers of finished batches under ``root/_commits``.

    A marker holds the batch id, its place in the order of commits and, for
    partitioned tables, the partition values the batch rewrote (one small
    row per batch).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_commits"

    def entries(self) -> dict[int, list[str]]:
        """Partition values by batch id, in the order in which the batches were committed."""
        try:
            rows = self.spark.read.schema("batch_id bigint, sequence bigint, parts array<string>").json(self.path).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return {r.batch_id: list(r.parts or []) for r in sorted(rows, key=lambda r: (r.sequence or 0, r.batch_id))}

    def committed(self) -> list[int]:
        """Ids of committed batches."""
        return sorted(self.entries())

    def commit(self, batch_id: int, parts: list[str] | None = None) -> None:
        marker = self.spark.createDataFrame([(int(batch_id), len(self.entries()) + 1, parts or [])], "batch_id bigint, sequence bigint, parts array<string>")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.path}/batch={int(batch_id)}")


class VersionedTable:
    """A keyed table kept as immutable versions written by committed batches.

    Without ``partition_by``, every batch writes a whole new version. With
    it, a batch rewrites only the partitions (for example the days) its
    rows fall in: it writes new versions of those partitions under its own
    folder, and readers take, per partition, the version of the latest
    committed batch that touched it. A batch's output is written with
    overwrite under its own id before its marker, so a replay rewrites
    the same files and a committed batch is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.log = CommitLog(spark, self.root)

    def _paths(self, entries: dict[int, list[str]], parts: set[str] | None = None) -> list[str]:
        if self.partition_by is None:
            return [f"{self.root}/v={list(entries)[-1]}"] if entries else []
        latest: dict[str, int] = {}
        for bid in entries:
            for part in entries[bid]:
                latest[part] = bid
        return [f"{self.root}/v={bid}/_part={part}" for part, bid in sorted(latest.items())
                if parts is None or part in parts]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        return self._read(self._paths(self.log.entries()))

    def merge(self, batch_id: int, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Commit ``merge(current, updates)`` as batch ``batch_id``; False when already committed.

        With ``partition_by``, only the partitions present in ``updates``
        are read and rewritten (their values are collected: one per day or
        bucket the batch touches).
        """
        entries = self.log.entries()
        if batch_id in entries:
            return False
        out = f"{self.root}/v={int(batch_id)}"
        if self.partition_by is None:
            merge(self._read(self._paths(entries)), updates).write.mode("overwrite").parquet(out)
            self.log.commit(batch_id)
            return True
        key = F.coalesce(F.col(self.partition_by).cast("string"), F.lit("none"))
        parts = sorted(r[0] for r in updates.select(key).distinct().collect())
        current = self._read(self._paths(entries, set(parts)))
        merged = merge(current, updates).withColumn("_part", key)
        rebalance_by(merged, "_part").write.mode("overwrite").partitionBy("_part").parquet(out)
        self.log.commit(batch_id, parts)
        return True


# Daily card spend -----------------------------------------------------------

DAILY_SPEND_KEYS = ["day", "user_id", "card_num", "category"]
DAILY_SPEND_SCHEMA = (
    "day date, user_id string, card_num string, category string, total_amount decimal(28,2), transactions bigint"
)


def daily_spend(tx: DataFrame) -> DataFrame:
    """Spend and transactions per (UTC day, user, card, category); rows without ts skipped."""
    from tessera.functions.periods import utc_date_of_epoch

    return tx.where(F.col("ts").isNotNull()).groupBy(
        utc_date_of_epoch("ts").alias("day"), "user_id", "card_num", "category"
    ).agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"), F.count(F.lit(1)).alias("transactions"))


def daily_spend_table(spark: SparkSession, root: str) -> VersionedTable:
    """The daily spend table, versioned per day: a load rewrites only the days it holds."""
    return VersionedTable(spark, root, DAILY_SPEND_SCHEMA, partition_by="day")


def merge_daily_spend(table: VersionedTable, load: DataFrame, load_id: int) -> bool:
    """Merge one load of transactions into the daily spend table by key."""
    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        both = current.unionByName(updates)
        return both.groupBy(*DAILY_SPEND_KEYS).agg(
            F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
            F.sum("transactions").alias("transactions"),
        )

    return table.merge(load_id, daily_spend(load), merge)


# User lifecycle segments ----------------------------------------------------

SEGMENT_SCHEMA = "user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, user_segment string"


def merge_user_segments(table: VersionedTable, batch: DataFrame, batch_id: int, as_of=marketplace.AS_OF) -> bool:
    """Upsert each user's first and last action time and segment with one batch of actions."""
    def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
        both = current.select("user_id", "first_ts", "last_ts").unionByName(updates)
        merged = both.groupBy("user_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        return merged.withColumn("user_segment", marketplace.segment_column(as_of))

    return table.merge(batch_id, marketplace.user_spans(batch), merge)


# Recipe summaries per delivery day --------------------------------------------

def write_daily_summaries(recipe_rows: DataFrame, out: str) -> None:
    """Write the difficulty summary of each delivery day present into its own partition.

    Only the days present in ``recipe_rows`` are replaced, so processing a
    day again, or days in any order, leaves the other days untouched. A day
    without a usable recipe is left with no rows.
    """
    summary = recipes.summarize_bands(recipes.difficulty(recipe_rows), keys=["batch_date"])
    delivered = recipe_rows.where(F.col("batch_date").isNotNull()).select("batch_date").distinct()
    for row in delivered.join(summary, "batch_date", "left_anti").collect():
        summary.drop("batch_date").limit(0).write.mode("overwrite").parquet(f"{out}/batch_date={row.batch_date}")
    (rebalance_by(summary, "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date").parquet(out))


def read_daily_summaries(spark: SparkSession, out: str) -> DataFrame:
    schema = "difficulty string, avg_minutes double, recipes bigint, batch_date date"
    return spark.read.schema(schema).parquet(out).select("batch_date", "difficulty", "avg_minutes", "recipes")


# Liquidity fact tables ------------------------------------------------------

class LiquidityTables:
    """Item and daily liquidity fact tables maintained from batches of actions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        self.events = f"{self.root}/events"
        self.dates = f"{self.root}/action_dates"
        self.items = f"{self.root}/fact_item_liquidity"
        self.daily = f"{self.root}/fact_liquidity"

    def _write(self, df: DataFrame, path: str, *partitions: str) -> None:
        (rebalance_by(df, *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Fold one batch of actions in; False when it was already committed."""
        if batch_id in self.log.committed():
            return False
        stored = batch.where(F.col("action_ts").isNotNull()).select(
            "item_id", "action_ts", "action_type", F.to_date("action_ts").alias("event_date"), F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
        # The batch is read once; its dates are gathered while it is written.
        seen = Observation()
        (stored.observe(seen, F.collect_set("event_date").alias("days"))
         .sortWithinPartitions("event_date", "item_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.events))
        days = seen.get["days"]
        self._write(self.spark.createDataFrame([(day, int(batch_id)) for day in days], DATES_SCHEMA), self.dates, "batch_id")

        # An action counts for its own date and for posts up to a horizon before it.
        self._refresh({day - dt.timedelta(days=n) for day in days for n in range(HORIZON_DAYS + 1)})
        self.log.commit(batch_id)
        return True

    def _refresh(self, changed: set[dt.date]) -> None:
        """Recompute the post dates ``changed`` from the stored events and replace their partitions.

        The recomputed item rows are kept in memory (spilling to disk) while
        both fact tables are written from them.
        """
        from pyspark import StorageLevel

        needed = {day + dt.timedelta(days=n) for day in changed for n in range(HORIZON_DAYS + 1)}
        events = self._read(self.events, EVENT_SCHEMA).where(F.col("event_date").isin(sorted(needed)))
        items = marketplace.item_liquidity_all_items(events).where(F.col("post_date").isin(sorted(changed))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(items, self.items, "post_date")
            dates = self._read(self.dates, DATES_SCHEMA).where(F.col("action_date").isin(sorted(changed))).select("action_date").distinct()
            daily = marketplace.daily_liquidity_over_dates(dates, items)
            self._write(daily, self.daily, "action_date")
        finally:
            items.unpersist()

    def settled_through(self, lateness_days: int = 10) -> dt.date | None:
        """Last post date no batch can change any more, given the lateness bound (one-row query)."""
        last = self._read(self.dates, DATES_SCHEMA).agg(F.max("action_date")).collect()[0][0]
        return None if last is None else last - dt.timedelta(days=HORIZON_DAYS + lateness_days)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def item_table(self) -> DataFrame:
        return self._read(self.items, ITEMS_SCHEMA).select("post_date", "item_id", "replies_1d", "replies_7d")

    def daily_table(self) -> DataFrame:
        cols = ["action_date", "items", "liquid_1in1", "liquid_3in7", "liquid_5in7", "pct_1in1", "pct_3in7", "pct_5in7"]
        return self._read(self.daily, DAILY_SCHEMA).select(*cols)


def apply_batches(apply: Callable[[DataFrame, int], bool], batches: Sequence[tuple[int, DataFrame]]) -> list[int]:
    """Apply ``(batch_id, rows)`` pairs in order; returns the ids that were newly applied."""
    return [bid for bid, rows in batches if apply(rows, bid)]


# Reference SQL (DuckDB dialect) for the final state of the kept tables.

DAILY_SPEND_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, user_id, card_num, category,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS transactions
FROM card_transactions WHERE ts IS NOT NULL GROUP BY ALL
"""
