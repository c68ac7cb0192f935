"""How cards are used over time, and repairing the categories of their transactions.

Input columns are those of :mod:`tessera.plans.cards`. No window grows with
a busy card: rows are first folded by hour or month, and the windows run
over what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.periods import utc_date_of_epoch
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.similar_text import similar_pairs
from tessera.sources.tables import read_table

CARD = ["user_id", "card_num"]
# A card is in rapid use if this many purchases follow each other within the gap.
GAP_SECONDS = 600
LEAST_PURCHASES = 3


def unusual_purchases(tx: DataFrame, q: str = "0.99") -> DataFrame:
    """Purchases above the ``q``-quantile of their category's amounts, with that limit and the median.

    Categories are told apart without regard to case and outer spaces.
    Refunds, and rows without a category, don't count; equal rows count once.
    """
    name = F.lower(F.trim("category"))
    purchases = tx.where((F.col("amount") > 0) & (name != "")).distinct().withColumn("name", name)
    cents = purchases.select("name", (F.col("amount") * 100).cast("bigint").alias("cents"))
    amount = (F.col("value").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    limits = exact_quantiles(cents, "name", "cents", ["0.5", q]).groupBy("name").agg(
        F.max(F.when(F.col("fraction") == "0.5", amount)).alias("median_amount"), F.max(F.when(F.col("fraction") == q, amount)).alias("limit_amount")
    )
    return purchases.join(limits, "name").where("amount > limit_amount").select(*tx.columns, "median_amount", "limit_amount")


def merchant_name(text: Column) -> Column:
    """A merchant's name in lower case, with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def merchant_lookalikes(tx: DataFrame) -> DataFrame:
    """Pairs of merchant names that differ in at most a fifth of their characters, the more frequent name first."""
    names = tx.select(merchant_name(F.col("merchant")).alias("name")).where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("transactions"))
    pairs = similar_pairs(names, "name")
    for side in ("left", "right"):
        pairs = pairs.join(names.select(F.col("name").alias(side), F.struct((-F.col("transactions")).alias("order"), "name", "transactions").alias(f"{side}_name")), side)
    first, second = F.least("left_name", "right_name"), F.greatest("left_name", "right_name")
    return pairs.select(
        first["name"].alias("merchant"), second["name"].alias("other_merchant"), "distance",
        first["transactions"].alias("transactions"), second["transactions"].alias("other_transactions"),
    )


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Spend per (user, category) in every calendar month of the feed, next to the month before.

    Months are UTC and named by their first day. Months without a row of the
    pair count zero; rows without a time don't count. The months of a feed
    are few, so each pair's sums fit in one small map.
    """
    dated = tx.where(F.col("ts").isNotNull()).withColumn("month", F.trunc(utc_date_of_epoch("ts"), "month"))
    sums = dated.groupBy("user_id", "category", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
    )
    months = dated.agg(F.array_sort(F.collect_set("month"))).scalar()
    pairs = sums.groupBy("user_id", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("transactions", "total_amount")))).alias("by_month")
    )
    amount = lambda month: F.coalesce(F.try_element_at("by_month", month)["total_amount"], F.lit(0).cast("decimal(28,2)"))
    rows = pairs.withColumn("months", months).select("*", F.posexplode("months").alias("at", "month"))
    rows = rows.select(
        "user_id", "category", "month",
        F.coalesce(F.try_element_at("by_month", F.col("month"))["transactions"], F.lit(0)).alias("transactions"),
        amount(F.col("month")).alias("total_amount"),
        F.when(F.col("at") > 0, amount(F.get("months", F.col("at") - 1))).alias("previous_amount"),
    )
    return rows.withColumn("change_amount", (F.col("total_amount") - F.col("previous_amount")).cast("decimal(28,2)"))


def rapid_use_alerts(tx: DataFrame, gap: int = GAP_SECONDS, least: int = LEAST_PURCHASES) -> DataFrame:
    """Runs of ``least`` or more purchases of one card, each at most ``gap`` seconds after the one before.

    A purchase has a time and an amount above zero; repeated rows are one
    purchase. Runs are found within each hour of a card, then joined across
    hours, so a busy card is spread over many tasks.
    """
    purchases = tx.where(F.col("ts").isNotNull() & (F.col("amount") > 0)).distinct().withColumn("hour", F.floor(F.col("ts") / 3600))
    in_hour = Window.partitionBy(*CARD, "hour").orderBy("ts")
    starts = F.coalesce(F.col("ts") - F.lag("ts").over(in_hour) > gap, F.lit(True))
    placed = purchases.withColumn("starts", starts).withColumn(
        "part", F.count_if("starts").over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    parts = placed.groupBy(*CARD, "hour", "part").agg(
        F.min("ts").alias("part_first"), F.max("ts").alias("part_last"), F.count(F.lit(1)).alias("part_purchases")
    )
    by_card = Window.partitionBy(*CARD).orderBy("part_first")
    opens = F.coalesce(F.col("part_first") - F.lag("part_last").over(by_card) > gap, F.lit(True))
    runs = parts.withColumn("opens", F.when(opens, F.col("part_first"))).withColumn(
        "first_ts", F.last("opens", ignorenulls=True).over(by_card)
    )
    size = F.sum("part_purchases").over(Window.partitionBy(*CARD, "first_ts"))
    alerts = runs.withColumn("size", size).where(F.col("size") >= least).select(
        F.col("user_id").alias("u"), F.col("card_num").alias("c"), F.col("hour").alias("h"), F.col("part").alias("p"), "first_ts"
    )
    same = (F.col("user_id") == F.col("u")) & (F.col("card_num") == F.col("c")) & (F.col("hour") == F.col("h")) & (F.col("part") == F.col("p"))
    return placed.join(alerts, same).groupBy(*CARD, "first_ts").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("purchases"), F.count_distinct("merchant").alias("merchants"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def _clean(text: str) -> Column:
    """Lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.lower(text)), F.lit(""))


def repair_categories(tx: DataFrame) -> DataFrame:
    """Every row with its category in one spelling, or with its merchant's usual one where it has none.

    ``category_source`` says where it comes from: 'given', 'merchant' or
    'none'. Only rows without a category meet the merchants' table.
    """
    own = tx.columns
    rows = tx.withColumn("category", _clean("category"))
    merchant = F.regexp_replace(_clean("merchant"), " +", " ")
    given = rows.where(F.col("category").isNotNull())
    counts = given.where(merchant.isNotNull()).groupBy(merchant.alias("name"), "category").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("name").agg(F.max(F.struct("n", "category")).alias("usual")).select("name", F.col("usual.category").alias("found"))
    filled = rows.where(F.col("category").isNull()).join(usual, merchant == F.col("name"), "left").withColumn("category", F.col("found"))
    source = F.when(F.col("category").isNotNull(), "merchant").otherwise("none")
    return given.select(*own, F.lit("given").alias("category_source")).union(filled.select(*own, source))


def write_repaired(tx: DataFrame, folder: str) -> DataFrame:
    """Replace the table in ``folder`` with the repaired transactions, for the spend reports, and read it back."""
    repaired = repair_categories(tx)
    repaired.write.mode("overwrite").parquet(folder)
    return tx.sparkSession.read.schema(repaired.schema).parquet(folder)


# Table-level runners over the stored card_transactions table.

def card_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trend(read_table(spark, tables_dir, "card_transactions"))


def card_rapid_use_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rapid_use_alerts(read_table(spark, tables_dir, "card_transactions"))


def card_category_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_repaired(read_table(spark, tables_dir, "card_transactions"), run_folder(spark, "repaired_transactions"))


def card_unusual_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_purchases(read_table(spark, tables_dir, "card_transactions"))


def card_merchant_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_lookalikes(read_table(spark, tables_dir, "card_transactions"))


# Reference SQL (DuckDB dialect) over a view named card_transactions.

MONTHLY_TREND_SQL = """
WITH t AS (
  SELECT user_id, category, amount, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM card_transactions WHERE ts IS NOT NULL
), g AS (
  SELECT p.user_id, p.category, m.month, count(t.month) AS transactions,
         CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM (SELECT DISTINCT user_id, category FROM t) p CROSS JOIN (SELECT DISTINCT month FROM t) m
  LEFT JOIN t ON t.user_id = p.user_id AND t.category IS NOT DISTINCT FROM p.category AND t.month = m.month
  GROUP BY ALL
)
SELECT *, lag(total_amount) OVER w AS previous_amount, total_amount - lag(total_amount) OVER w AS change_amount
FROM g WINDOW w AS (PARTITION BY user_id, category ORDER BY month)
"""

RAPID_USE_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_transactions WHERE ts IS NOT NULL AND amount > 0),
s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id, card_num ORDER BY ts) <= 600 THEN 0 ELSE 1 END AS starts FROM d
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id, card_num ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS run FROM s
)
SELECT user_id, card_num, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS purchases,
       count(DISTINCT merchant) AS merchants, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM r GROUP BY user_id, card_num, run HAVING count(*) >= 3
"""

CATEGORY_REPAIR_SQL = """
WITH t AS (
  SELECT *, nullif(trim(lower(category), ' '), '') AS own,
         nullif(regexp_replace(trim(lower(merchant), ' '), ' +', ' ', 'g'), '') AS name
  FROM card_transactions
), c AS (
  SELECT name, own, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, own DESC) AS place
  FROM t WHERE own IS NOT NULL AND name IS NOT NULL GROUP BY name, own
)
SELECT user_id, card_num, merchant, coalesce(t.own, c.own) AS category, amount, ts,
       CASE WHEN t.own IS NOT NULL THEN 'given' WHEN c.own IS NOT NULL THEN 'merchant' ELSE 'none' END AS category_source
FROM t LEFT JOIN c ON c.name = t.name AND c.place = 1
"""

UNUSUAL_PURCHASES_SQL = """
WITH p AS (SELECT DISTINCT *, lower(trim(category, ' ')) AS name FROM card_transactions WHERE amount > 0 AND trim(category, ' ') <> ''),
l AS (SELECT name, quantile_disc(amount, 0.5) AS median_amount, quantile_disc(amount, 0.99) AS limit_amount FROM p GROUP BY name)
SELECT user_id, card_num, merchant, category, amount, ts, median_amount, limit_amount FROM p JOIN l USING (name) WHERE amount > limit_amount
"""
