"""Weekly and monthly active users for every day, from stored summaries of each day's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.incremental import VersionedTable

SCHEMA = "action_date date, users binary"
#: A summary has 2**16 counters: its estimates are mostly within 0.4% of the exact count, and it takes 64 KB at most.
COUNTER_BITS = 16


def daily_users_table(spark: SparkSession, root: str) -> VersionedTable:
    """One summary of users for each day; a batch rewrites only the days of its actions."""
    return VersionedTable(spark, root, SCHEMA, partition_by="action_date")


def merge_daily_users(table: VersionedTable, batch: DataFrame, batch_id: int) -> bool:
    """Add a batch of actions to the summaries of their days; one that was added before is skipped.

    Actions may come late and more than once. Those without a time don't count.
    """
    daily = batch.where(F.col("action_ts").isNotNull()).groupBy(F.to_date("action_ts").alias("action_date")).agg(
        F.hll_sketch_agg("user_id", COUNTER_BITS).alias("users")
    )
    merged = lambda current, new: current.unionByName(new).groupBy("action_date").agg(F.hll_union_agg("users").alias("users"))
    return table.merge(batch_id, daily, merged)


def active_users(daily: DataFrame) -> DataFrame:
    """Estimated distinct users of the 7 and the 28 days up to each day with actions. Reads only the summaries."""
    reached = daily.select("action_date", "users", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("later"))
    reached = reached.groupBy(F.date_add("action_date", F.col("later")).alias("action_date")).agg(
        F.hll_union_agg(F.when(F.col("later") < 7, F.col("users"))).alias("week"), F.hll_union_agg("users").alias("month"), F.min("later").alias("nearest")
    )
    count = lambda name: F.hll_sketch_estimate(name).cast("double")
    return reached.where("nearest = 0").select("action_date", count("week").alias("users_7d"), count("month").alias("users_28d"))
