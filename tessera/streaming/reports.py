"""Streaming versions of the running reports.

Each function takes a streaming DataFrame of the source rows (for example
``spark.readStream.schema(s).parquet(landing_folder)``) and a folder for
its checkpoint and output, runs until the input available now is
processed, and returns the current result. The aggregations drop nothing as
late: they keep one state row per output key (user, day and type, batch day
and band), which is the size of the result itself. The liquidity stream
forgets posts and replies once nothing that counts can still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import cards, marketplace, recipes
from tessera.streaming.changelog import changelog_sink, latest, run_batches, run_update_query


def card_spend_totals(spark: SparkSession, stream: DataFrame, root: str,
                      lo: int = cards.PERIOD_LO, hi: int = cards.PERIOD_HI) -> DataFrame:
    """Running spend per user within ``[lo, hi)``."""
    log = run_update_query(cards.spend_by_user(stream, lo, hi), root)
    return latest(spark, log, ["user_id"], ["total_amount"], "user_id string, total_amount decimal(28,2)")


def action_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Actions and distinct users per (date, exact action type).

    One running aggregation keyed by (date, type, user) counts rows; its
    state is the set of distinct users per (date, type), which the users
    count needs anyway. The final roll-up sums the counts for actions and
    counts the keys for users.
    """
    dated = stream.where(F.col("action_ts").isNotNull()).select(
        F.to_date("action_ts").alias("action_date"), "action_type", "user_id"
    )
    per_user = dated.groupBy("action_date", "action_type", "user_id").agg(F.count(F.lit(1)).alias("actions"))
    keys = ["action_date", "action_type", "user_id"]
    current = latest(spark, run_update_query(per_user, root), keys, ["actions"],
                     "action_date date, action_type string, user_id bigint, actions bigint")
    return current.groupBy("action_date", "action_type").agg(
        F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("users")
    )


def user_segments(spark: SparkSession, stream: DataFrame, root: str, as_of=marketplace.AS_OF) -> DataFrame:
    """Each user's segment from running first and last action times."""
    spans = marketplace.user_spans(stream)
    log = run_update_query(spans, root)
    current = latest(spark, log, ["user_id"], ["first_ts", "last_ts"],
                     "user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz")
    return current.select("user_id", marketplace.segment_column(as_of).alias("user_segment"))


def recipe_daily_summary(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Average total minutes and count per (delivery day, band) as recipe files arrive."""
    summary = recipes.summarize_bands(recipes.difficulty(stream), keys=["batch_date"])
    log = run_update_query(summary, root)
    return latest(spark, log, ["batch_date", "difficulty"], ["avg_minutes", "recipes"],
                  "batch_date date, difficulty string, avg_minutes double, recipes bigint")


def item_liquidity(spark: SparkSession, stream: DataFrame, root: str, lateness: str = "10 days") -> DataFrame:
    """Item liquidity within 1 and 7 days for every posted item, for posts and replies up to ``lateness`` late.

    The stream is joined with itself: a post waits for replies, and a reply
    for posts that come after it. Both leave the join's state once the
    stream is past the post's seven days and the lateness allowed. Each
    micro-batch adds what it found to a log under its own id, so one that is
    repeated after a restart replaces its rows. Replies later than allowed may not count.
    """
    timed = stream.where(F.col("item_id").isNotNull() & F.col("action_ts").isNotNull()).select("item_id", "action_type", F.col("action_ts").cast("timestamp").alias("at"))
    timed = timed.withWatermark("at", lateness)
    posts = timed.where(marketplace.is_post()).select("item_id", F.col("at").alias("post_ts"))
    replies = timed.where(marketplace.is_reply()).select(F.col("item_id").alias("answered"), F.col("at").alias("reply_ts"))
    in_time = F.expr("item_id = answered AND reply_ts >= post_ts AND reply_ts <= post_ts + INTERVAL 8 DAYS")
    days = F.date_diff("reply_ts", "post_ts")
    post_date = F.to_date("post_ts").alias("post_date")
    answers = posts.join(replies, in_time).select(post_date, "item_id", days.alias("days"))
    found = answers.union(posts.select(post_date, "item_id", F.lit(None).cast("int")))

    def add(batch: DataFrame, batch_id: int) -> None:
        within = lambda n: F.count_if(F.col("days") <= n).alias(f"replies_{n}d")
        changelog_sink(f"{root}/found")(batch.groupBy("post_date", "item_id").agg(within(1), within(7)), batch_id)

    run_batches(found, f"{root}/stream", add)
    log = spark.read.schema("post_date date, item_id bigint, replies_1d bigint, replies_7d bigint").parquet(f"{root}/found")
    return log.groupBy("post_date", "item_id").agg(F.sum("replies_1d").alias("replies_1d"), F.sum("replies_7d").alias("replies_7d"))
