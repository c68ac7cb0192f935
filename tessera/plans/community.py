"""Marketplace users over time: sellers and the answers they get, and how many users return.

Input columns are those of :mod:`tessera.plans.marketplace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.plans.marketplace import is_post, is_reply, post_first_reply_delay
from tessera.sources.tables import read_table


def weekly_cohort_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Weeks start on Monday. A user has one row per active week before any
    window, so the windows stay small.
    """
    week = F.trunc(F.to_date("action_ts"), "week")
    active = actions.where(F.col("action_ts").isNotNull()).select("user_id", week.alias("week")).distinct()
    first = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    users = first.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.withColumn("cohort_users", size).withColumn("pct_users", F.col("users") * 100.0 / F.col("cohort_users"))


def post_answer_curve(actions: DataFrame) -> DataFrame:
    """Share of posts answered within n calendar days, for every n after which a post got its first reply.

    An unanswered post counts as followed until the log's last day, and only
    up to then. So each day's share is that of the posts still waiting, and
    the shares still unanswered multiply. The windows run over one row for each number of days.
    """
    last_day = actions.agg(F.to_date(F.max("action_ts"))).scalar()
    waits = post_first_reply_delay(actions).select(
        F.date_diff(F.coalesce(F.to_date("first_reply_ts"), last_day), F.to_date("post_ts")).alias("days_after"),
        F.col("first_reply_ts").isNotNull().alias("replied"),
    )
    days = waits.groupBy("days_after").agg(F.count(F.lit(1)).alias("posts"), F.count_if("replied").alias("answered"))
    by_day = Window.orderBy("days_after")
    days = days.withColumn("followed", F.sum("posts").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    waiting = F.product(1 - F.col("answered") / F.col("followed")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("pct_answered", 100 * (1 - waiting)).where("answered > 0").select("days_after", "followed", "answered", "pct_answered")


def credited_replies(actions: DataFrame) -> DataFrame:
    """Every reply with ``seller_id``, the user who made the item's latest post at or before it; NULL if none did.

    Of several users who posted at that time, the greatest id counts. The
    latest post is looked up within the reply's hour first, then among the
    item's earlier hours, so a busy item is spread over many tasks.
    """
    timed = actions.where(F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
    hour = F.struct(F.to_date("action_ts").alias("day"), F.hour("action_ts").alias("hour"))
    posts = timed.where(is_post()).groupBy("item_id", "action_ts").agg(F.max("user_id").alias("poster"))
    replies = timed.where(is_reply())
    events = replies.withColumn("poster", F.lit(None).cast("bigint")).unionByName(posts, allowMissingColumns=True).withColumn("hour", hour)
    so_far = Window.partitionBy("item_id", "hour").orderBy("action_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("poster").isNotNull(), F.struct("action_ts", "poster"))).over(so_far)
    earlier = Window.partitionBy("item_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("item_id", "hour").agg(F.max_by("poster", F.when(F.col("poster").isNotNull(), F.col("action_ts"))).alias("last_poster"))
    hours = hours.select("item_id", "hour", F.last("last_poster", ignorenulls=True).over(earlier).alias("before"))
    found = events.withColumn("latest", latest["poster"]).where(F.col("poster").isNull()).join(hours, ["item_id", "hour"])
    return found.select(*actions.columns, F.coalesce("latest", "before").alias("seller_id"))


def seller_report(actions: DataFrame, replies: DataFrame) -> DataFrame:
    """Per user with a post: items posted, those of them answered, replies and distinct repliers; ``replies`` are credited."""
    posts = actions.where(is_post() & F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
    sellers = posts.groupBy("user_id").agg(F.count_distinct("item_id").alias("items"))
    answers = replies.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count_distinct("item_id").alias("answered_items"), F.count(F.lit(1)).alias("replies"), F.count_distinct("user_id").alias("repliers")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return sellers.join(answers, "user_id", "left").select("user_id", "items", count("answered_items"), count("replies"), count("repliers")).select(
        "user_id", "items", "answered_items", (F.col("answered_items") * 100.0 / F.col("items")).alias("pct_answered"), "replies", "repliers"
    )


def write_seller_tables(actions: DataFrame, out: str) -> DataFrame:
    """Replace the tables ``replies``, ``credited_replies``, ``uncredited_replies`` and ``sellers`` under ``out``; returns the last."""
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")

    replies = written(credited_replies(actions), "replies")
    credited = written(replies.where(F.col("seller_id").isNotNull()), "credited_replies")
    written(replies.where(F.col("seller_id").isNull()), "uncredited_replies")
    return written(seller_report(actions, credited), "sellers")


# Table-level runners over the stored marketplace_actions table.

def run_weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_cohort_retention(read_table(spark, tables_dir, "marketplace_actions"))


def run_post_answer_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_answer_curve(read_table(spark, tables_dir, "marketplace_actions"))


def marketplace_seller_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_seller_tables(read_table(spark, tables_dir, "marketplace_actions"), run_folder(spark, "marketplace_sellers"))


# Reference SQL (DuckDB dialect) over a view named marketplace_actions.

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', action_ts) AS DATE) AS week FROM marketplace_actions WHERE action_ts IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users, cohort_users,
       count(*) * 100.0 / cohort_users AS pct_users
FROM a JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

ANSWER_CURVE_SQL = """
WITH t AS (SELECT * FROM marketplace_actions WHERE item_id IS NOT NULL AND action_ts IS NOT NULL),
p AS (SELECT DISTINCT item_id, action_ts, user_id FROM t WHERE action_type = 'P'),
w AS (SELECT p.*, min(r.action_ts) AS reply FROM p LEFT JOIN t r ON r.item_id = p.item_id AND r.action_type = 'R' AND r.action_ts >= p.action_ts GROUP BY ALL),
d AS (SELECT date_diff('day', CAST(action_ts AS DATE), CAST(coalesce(reply, (SELECT max(action_ts) FROM marketplace_actions)) AS DATE)) AS days_after,
             count(*) AS posts, count(reply) AS answered FROM w GROUP BY 1),
f AS (SELECT *, sum(posts) OVER (ORDER BY days_after DESC) AS followed FROM d)
SELECT days_after, followed, answered, 100 * (1 - (SELECT product(1 - e.answered / e.followed) FROM f e WHERE e.days_after <= f.days_after)) AS pct_answered
FROM f WHERE answered > 0
"""

SELLERS_SQL = """
WITH t AS (SELECT * FROM marketplace_actions WHERE item_id IS NOT NULL AND action_ts IS NOT NULL),
p AS (SELECT item_id, action_ts, max(user_id) AS seller_id FROM t WHERE action_type = 'P' GROUP BY ALL),
r AS (SELECT t.item_id, t.user_id, p.seller_id FROM t ASOF JOIN p ON t.item_id = p.item_id AND t.action_ts >= p.action_ts WHERE t.action_type = 'R'),
s AS (SELECT user_id, count(DISTINCT item_id) AS items FROM t WHERE action_type = 'P' GROUP BY user_id),
a AS (SELECT seller_id, count(DISTINCT item_id) AS answered, count(*) AS replies, count(DISTINCT user_id) AS repliers FROM r GROUP BY seller_id)
SELECT s.user_id, items, coalesce(answered, 0) AS answered_items, coalesce(answered, 0) * 100.0 / items AS pct_answered,
       coalesce(replies, 0) AS replies, coalesce(repliers, 0) AS repliers
FROM s LEFT JOIN a ON a.seller_id = s.user_id
"""
