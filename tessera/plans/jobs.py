"""Whole jobs: raw input to written reports, each safe to rerun.

Every job writes under an output folder the caller names and returns its
headline report. Intermediate results that several reports share are
written once as Parquet and read back, which cuts the lineage, lets each
report scan only the columns it needs, and means a lost executor costs a
stage rather than the whole job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.plans import cards, loans, marketplace, recipes
from tessera.operators.rows import rebalance_by
from tessera.sources import card_feed
from tessera.sources.tables import read_table


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with the rows of ``df``, if only by none, and read them back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Cards --------------------------------------------------------------------

CARD_REPORTS = {
    "spend_by_user": cards.spend_by_user,
    "spend_by_card": cards.spend_by_card,
    "spend_by_card_category": cards.spend_by_card_category,
    "distinct_categories": cards.distinct_categories,
    "top_category": cards.top_category,
}


def card_monthly(
    spark: SparkSession, lines: DataFrame, out: str, lo: int = cards.PERIOD_LO, hi: int = cards.PERIOD_HI
) -> DataFrame:
    """Raw JSON feed to the five spend reports for ``[lo, hi)``; returns the per-user profile.

    Lines are decoded once with the declared schema; rejects go to
    ``out/quarantine``. The period's transactions are written once to
    ``out/transactions`` and every report reads them from there. All
    outputs are partitioned by period, so a rerun replaces only its period.
    """
    folder = lambda name: f"{out}/{name}/period={lo}_{hi}"
    rows = _write_and_read(card_feed.decode(lines), folder("decoded"))
    _write_and_read(rows.where(~F.col("_valid")).select("file_name", "line_no", "line"), folder("quarantine"))
    in_period = cards.in_period(rows.where(F.col("_valid")).select(*card_feed.CARD_COLUMNS), lo, hi)
    tx = _write_and_read(in_period, folder("transactions"))
    # The staged rows are already in the period; the reports' own period
    # predicate is pushed into the scan and removes nothing.
    for name, report in CARD_REPORTS.items():
        _write_and_read(report(tx, lo, hi), folder(name))
    return _write_and_read(cards.user_profile(tx, lo, hi), folder("user_profile"))


# Auto loans -----------------------------------------------------------------

def auto_loan(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, base: str
) -> DataFrame:
    """Manifest-driven loan job; returns the top models written under the manifest's output location.

    All of ``lines`` count, wherever their files lie; a caller that starts
    from files reads them from the manifest's input location. Lines are
    parsed once into ``base/parsed`` (valid and quarantined together,
    partitioned by validity); the analyses read the valid part.
    """
    settings = loans.read_settings(manifest)
    parsed = loans.parse_lines(lines, settings["delimiter"])
    status = F.when(F.col("_valid"), F.lit("accepted")).otherwise(F.lit("rejected"))
    parsed = parsed.withColumn("status", status).drop("_valid")
    parsed.write.mode("overwrite").partitionBy("status").parquet(f"{base}/parsed")
    staged = spark.read.schema(parsed.schema).parquet(f"{base}/parsed")
    apps = staged.where(F.col("status") == "accepted").select("file_name", "line_no", *loans.APPLICATION_FIELDS)
    staged.where(F.col("status") == "rejected").select("file_name", "line_no", "line").write.mode(
        "overwrite"
    ).parquet(f"{base}/quarantine")
    reports = {
        "peak_month": loans.peak_month(apps),
        "customer_stats_all": loans.customer_stats(apps),
        "customer_stats_year": loans.customer_stats(apps, *loans.YEAR),
        "top_prices_all": loans.top_prices(apps),
        "top_prices_year": loans.top_prices(apps, 10, *loans.YEAR),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{base}/reports/{name}")
    target = loans.output_path(base, settings["output_location"])
    loans.write_json_lines(loans.top_models(apps), target)
    return loans.read_json_lines(spark, target, loans.TOP_MODELS_SCHEMA)


# Recipes --------------------------------------------------------------------

def recipe_difficulty_day(spark: SparkSession, layout_root: str, out: str, day: str | dt.date = recipes.DAY) -> DataFrame:
    """One day's recipes to average minutes per band, written as a headerless CSV.

    Reads only the day's folder of the year/month/day layout. Rows with an
    unparseable duration are written to ``out/duration_errors``.
    """
    day_rows = recipes.read_day(spark, layout_root, day)
    recipes.duration_errors(day_rows).write.mode("overwrite").parquet(f"{out}/duration_errors")
    summary = recipes.difficulty_summary(day_rows)
    summary.select("difficulty", "avg_minutes", "recipes").write.mode("overwrite").option("header", "false").csv(
        f"{out}/summary"
    )
    return spark.read.schema(recipes.SUMMARY_SCHEMA).option("header", "false").csv(f"{out}/summary")


# Marketplace ------------------------------------------------------------------

def marketplace_lifecycle(spark: SparkSession, actions: DataFrame, out: str, as_of=marketplace.AS_OF) -> DataFrame:
    """Segment users as of a date; write segments and their distribution; return the shares.

    The log is registered as the temp view ``marketplace_actions`` for SQL
    users of the same session.
    """
    named = actions.toDF(*marketplace.ACTION_COLUMNS)
    named.createOrReplaceTempView("marketplace_actions")
    marketplace.lifecycle_segments(named, as_of).write.mode("overwrite").parquet(f"{out}/user_segments")
    segments = spark.read.parquet(f"{out}/user_segments")
    dist = segments.groupBy("user_segment").agg(F.count(F.lit(1)).alias("users"))
    marketplace.share_of_users(dist).write.mode("overwrite").parquet(f"{out}/segment_distribution")
    return spark.read.parquet(f"{out}/segment_distribution").select("user_segment", "users", "share")


def marketplace_liquidity(spark: SparkSession, actions: DataFrame, out: str) -> DataFrame:
    """Write fact_item_liquidity partitioned by post date, then fact_liquidity from it."""
    items = marketplace.item_liquidity(actions)
    rebalance_by(items, "post_date").write.mode("overwrite").partitionBy("post_date").parquet(f"{out}/fact_item_liquidity")
    stored = spark.read.schema(items.schema).parquet(f"{out}/fact_item_liquidity")
    return _write_and_read(marketplace.daily_liquidity_from_items(stored), f"{out}/fact_liquidity")


# Table-level runners --------------------------------------------------------

def card_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_monthly(spark, read_table(spark, tables_dir, "card_json_lines"), run_folder(spark, "card_monthly"))


def auto_loan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auto_loan(
        spark, read_table(spark, tables_dir, "auto_loan_lines"), read_table(spark, tables_dir, "loan_manifest"),
        run_folder(spark, "auto_loan"),
    )


def marketplace_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketplace_lifecycle(
        spark, read_table(spark, tables_dir, "marketplace_actions"), run_folder(spark, "marketplace_lifecycle")
    )


def marketplace_liquidity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketplace_liquidity(
        spark, read_table(spark, tables_dir, "marketplace_actions"), run_folder(spark, "marketplace_liquidity")
    )
