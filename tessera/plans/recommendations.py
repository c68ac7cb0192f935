"""What marketplace users are drawn to: items that the same users reply to, and users in demand.

Input columns are those of :mod:`tessera.plans.marketplace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.plans.community import credited_replies
from tessera.plans.marketplace import is_reply
from tessera.sources.tables import read_table

BLOCK_ITEMS = 500
# Share of a user's standing that goes on to the users they back.
PASSED_ON = 0.85
ERROR = 9e-4
# Steps between looks at what is still to come. Sums over so many steps hide cycles of 2, 3 and 6 users.
STEPS = 6


def items_also_replied(actions: DataFrame, k: int = 10, min_users: int = 2, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item, the ``k`` other items that most of its repliers replied to as well; ties to the smaller id.

    Every user counts once for each pair of their items. A user's items are
    dealt into blocks of about ``block_items``, and every two blocks meet in
    a group of their own, so the busiest user's pairs are spread over many
    tasks. Pairs are counted before they are shuffled.
    """
    replied = actions.where(is_reply() & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    blocks = replied.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_items).alias("blocks"))
    dealt = replied.join(blocks, "user_id").withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    # A fixed number of tasks: these rows are few, their pairs many.
    tasks = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")}).repartition(tasks, "user_id", "low", "high")
    lists = dealt.groupBy("user_id", "low", "high").agg(
        F.collect_list(F.when(F.col("own") <= F.col("met"), F.col("item_id"))).alias("left"),
        F.collect_list(F.when(F.col("own") >= F.col("met"), F.col("item_id"))).alias("right"),
    )
    pairs = lists.select("low", "high", "right", F.explode("left").alias("a")).select("low", "high", "a", F.explode("right").alias("b"))
    pairs = pairs.where("low < high or a < b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("users"))
    sides = [F.struct(F.col(x).alias("item_id"), F.col(y).alias("other_item_id")) for x, y in ("ab", "ba")]
    both = pairs.where(F.col("users") >= min_users).select("users", F.explode(F.array(*sides)).alias("pair"))
    best = Window.partitionBy("item_id").orderBy(F.desc("users"), "other_item_id")
    return both.select("pair.*", "users").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "other_item_id", "users"
    )


def _amounts(received: DataFrame, step: int) -> DataFrame:
    """What each user got in all, in the last ``STEPS`` steps (late), in those before them (early) and in the last step."""
    within = lambda first, last: F.coalesce(F.sum(F.when(F.col("step").between(first, last), F.col("amount"))), F.lit(0.0))
    return received.groupBy("user_id").agg(
        F.sum("amount").alias("amount"), within(step - STEPS + 1, step).alias("late"),
        within(step - 2 * STEPS + 1, step - STEPS).alias("early"), within(step, step).alias("last"),
    )


def _still_to_come(amounts: DataFrame, passed_on: float, error: float) -> float | None:
    """How many times its late amount everybody still gets, or None if that isn't known within ``error`` yet."""
    ratio = F.when(F.col("early") > 0, F.col("late") / F.col("early"))
    low, high, weight, left = amounts.agg(F.min(ratio), F.max(ratio), F.max(F.col("late") / F.col("amount")), F.sum("last")).first()
    if not left or left * passed_on / (1 - passed_on) <= error:
        return 0.0
    if high < 1 and (high / (1 - high) - low / (1 - low)) * weight <= error:
        return (high / (1 - high) + low / (1 - low)) / 2
    return None


def seller_standing(actions: DataFrame, passed_on: float = PASSED_ON, error: float = ERROR) -> DataFrame:
    """Standing of every user who backs another one or is backed; it adds up to 1.

    A user backs the sellers that their replies are credited to, themselves
    left out, and shares ``passed_on`` of their standing among them; the rest,
    and that of users who back nobody, is shared by all alike.

    Everybody starts with 1 and passes it on, then what came in is passed on,
    and so on. Users who back nobody keep theirs: spreading it evenly only
    scales the sum. Each step moves one row for each user that something came
    in for; after the first, only what users with backers pass on.

    If everybody got between a and b times as much in the last ``STEPS``
    steps as in those before them, so it stays, and all that is still to come
    lies between a / (1 - a) and b / (1 - b) times the last steps' amount.
    The middle is added once it is within ``error`` of everybody's standing.
    """
    spark = actions.sparkSession
    root = run_folder(spark, "seller_standing")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    backs = credited_replies(actions).where("seller_id != user_id").select("user_id", "seller_id").distinct()
    backs = written(backs, "pairs")
    outgoing = backs.groupBy("user_id").agg((F.lit(passed_on) / F.count(F.lit(1))).alias("share"))
    backs = written(backs.join(outgoing, "user_id"), "backs")
    users = backs.select("user_id").union(backs.select("seller_id")).distinct()
    moving = written(users.select("user_id", F.lit(1.0).alias("amount")), "received/step=0")
    step, more = 0, None
    while more is None:
        step += 1
        received = backs.join(moving, "user_id").groupBy(F.col("seller_id").alias("user_id")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        moving = written(received, f"received/step={step}")
        if step == 1:
            everyone, backs = backs, written(backs.join(moving.select("user_id"), "user_id", "left_semi"), "passed_on")
        if step % STEPS == 0 and step > STEPS:
            amounts = _amounts(spark.read.schema("user_id bigint, amount double, step int").parquet(f"{root}/received"), step)
            more = _still_to_come(amounts, passed_on, error)
    total = written(amounts.select("user_id", (F.col("amount") + more * F.col("late")).alias("amount")), "total")
    everything = total.agg(F.sum("amount")).first()[0] or 1.0
    backers = everyone.groupBy(F.col("seller_id").alias("user_id")).agg(F.count(F.lit(1)).alias("backers"))
    return total.join(backers, "user_id", "left").select(
        "user_id", (F.col("amount") / everything).alias("standing"), F.coalesce("backers", F.lit(0)).alias("backers")
    )


# Table-level runners over the stored marketplace_actions table.

def run_items_also_replied(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_also_replied(read_table(spark, tables_dir, "marketplace_actions"))


def run_seller_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_standing(read_table(spark, tables_dir, "marketplace_actions"))


# Reference SQL (DuckDB dialect) over a view named marketplace_actions.

ITEMS_ALSO_REPLIED_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id FROM marketplace_actions WHERE action_type = 'R' AND item_id IS NOT NULL),
p AS (SELECT r.item_id, o.item_id AS other_item_id, count(*) AS users FROM r JOIN r o ON r.user_id = o.user_id AND r.item_id <> o.item_id GROUP BY ALL HAVING count(*) >= 2)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS INTEGER) AS rank, other_item_id, users
FROM p QUALIFY rank <= 10
"""
