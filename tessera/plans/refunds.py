"""Matching card refunds to the purchases they return.

A refund returns the latest purchase of the same card at the same merchant
that is no later than the refund and no smaller. Comparing every refund with
every purchase of its card would grow with the square of a busy card, so the
condition on the amount becomes an equality: of two different numbers, the
larger has a 1 at the highest bit where they differ, and above that bit they
agree. A purchase is filed under each of its 1 bits with the bits above, a
refund looks under each of its 0 bits, and every pair that fits meets once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.periods import utc_date_of_epoch
from tessera.plans.card_usage import merchant_name
from tessera.sources.tables import read_table

SHOP = ["user_id", "card_num", "shop"]
FILE = [*SHOP, "bit", "above"]
DAY = 86400


def _filed(rows: DataFrame, number: str, value: int, bits: int) -> DataFrame:
    """One row for each of the ``bits`` lowest bits of ``number`` that is ``value``, with the bits above it."""
    places = F.filter(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.call_function("getbit", F.col(number), i) == value)
    return rows.withColumn("bit", F.explode(places)).withColumn("above", F.expr(f"shiftright(shiftright({number}, bit), 1)"))


def match_refunds(tx: DataFrame) -> DataFrame:
    """Every refund in ``tx`` with ``purchase_ts`` and ``purchase_amount`` of the purchase it returns, or NULLs.

    Amounts below zero are refunds, those above purchases; equal rows count
    once. Of purchases at the same second the smallest counts. Several
    refunds may return one purchase. Merchants are compared without regard to
    case and extra spaces; without a merchant or a time nothing matches.

    A card's purchases are folded by day before a window runs over the days,
    so no window holds more than one day of a card at a shop.
    """
    rows = tx.distinct().withColumn("shop", merchant_name(F.col("merchant"))).withColumn("cents", F.abs(F.col("amount") * 100).cast("bigint"))
    refunds = rows.where("amount < 0")
    usable = "ts is not null and shop != ''"
    asked = refunds.where(usable).withColumn("day", F.floor(F.col("ts") / DAY)).withColumn("below", F.col("cents") - 1)
    purchases = rows.where(f"amount > 0 and {usable}").select(*SHOP, "ts", "cents").distinct().join(asked.select(SHOP).distinct(), SHOP, "left_semi")
    bits = int(purchases.agg(F.max("cents")).first()[0] or 1).bit_length()

    # The maximum of these is the latest purchase, and the smallest of its second.
    bought = F.struct("ts", (-F.col("cents")).alias("less")).alias("bought")
    filed = _filed(purchases, "cents", 1, bits).select(*FILE, "ts", F.floor(F.col("ts") / DAY).alias("day"), bought)
    # A refund above all purchases differs from them at a higher bit, so it finds nothing.
    looks = _filed(asked, "below", 0, bits).select(*FILE, "ts", "day", F.struct(*tx.columns).alias("refund"))
    same_day = Window.partitionBy(*FILE, "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = filed.unionByName(looks, allowMissingColumns=True).withColumn("today", F.max("bought").over(same_day)).where("refund is not null")
    days = filed.groupBy(*FILE, "day").agg(F.max("bought").alias("last")).unionByName(looks.select(*FILE, "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(*FILE).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("earlier", F.max("last").over(before)).groupBy(*FILE, "day").agg(F.max("earlier").alias("earlier"))
    found = (
        today.join(earlier, [*FILE, "day"]).groupBy("refund").agg(F.max(F.coalesce("today", "earlier")).alias("bought"))
        .select("refund.*", F.col("bought.ts").alias("purchase_ts"), (-F.col("bought.less").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("purchase_amount"))
    )
    # A refund that can't match, or whose file has no purchase, keeps its row.
    nothing = refunds.select(*tx.columns, F.lit(None).cast("bigint").alias("purchase_ts"), F.lit(None).cast("decimal(18,2)").alias("purchase_amount"))
    return found.union(nothing).groupBy(*tx.columns).agg(F.max("purchase_ts").alias("purchase_ts"), F.max("purchase_amount").alias("purchase_amount"))


def corrected_spend(tx: DataFrame, matched: DataFrame) -> DataFrame:
    """Spend per ``user_id`` and ``month``, each matched refund deducted in the month of its purchase.

    Purchases without a time have a NULL month.
    """
    parts = tx.distinct().where("amount > 0").select("user_id", "ts", "amount").union(matched.select("user_id", "purchase_ts", "amount"))
    month = F.trunc(utc_date_of_epoch("ts"), "month").alias("month")
    return parts.groupBy("user_id", month).agg(F.sum("amount").alias("spend"))


def write_refunds(tx: DataFrame, out: str) -> DataFrame:
    """Write ``matched``, ``unmatched`` and ``spend`` tables under ``out``, replacing earlier ones; returns all refunds."""
    spark = tx.sparkSession
    staged = run_folder(spark, "refunds")
    match_refunds(tx).write.parquet(staged)
    refunds = spark.read.parquet(staged)
    refunds.where("purchase_ts is not null").write.mode("overwrite").parquet(f"{out}/matched")
    refunds.where("purchase_ts is null").write.mode("overwrite").parquet(f"{out}/unmatched")
    matched, unmatched = (spark.read.schema(refunds.schema).parquet(f"{out}/{name}") for name in ("matched", "unmatched"))
    corrected_spend(tx, matched).write.mode("overwrite").parquet(f"{out}/spend")
    return matched.union(unmatched)


def card_refund_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_refunds(read_table(spark, tables_dir, "card_transactions"), run_folder(spark, "card_refunds"))


# Reference SQL (DuckDB dialect) over a view named card_transactions.

REFUNDS_SQL = """
WITH t AS (
  SELECT DISTINCT *, trim(regexp_replace(lower(merchant), ' +', ' ', 'g')) AS shop FROM card_transactions
)
SELECT r.user_id, r.card_num, r.merchant, r.category, r.amount, r.ts, p.ts AS purchase_ts, p.amount AS purchase_amount
FROM t r LEFT JOIN t p
  ON p.user_id = r.user_id AND p.card_num = r.card_num AND p.shop = r.shop AND r.shop <> '' AND p.amount >= -r.amount AND p.ts <= r.ts
WHERE r.amount < 0
QUALIFY row_number() OVER (
  PARTITION BY r.user_id, r.card_num, r.merchant, r.category, r.amount, r.ts ORDER BY p.ts DESC NULLS LAST, p.amount
) = 1
"""
