"""Every version of each recipe with the days it was valid, kept up to date delivery by delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.periods import as_date
from tessera.plans.incremental import VersionedTable
from tessera.plans.recipes import RECIPE_COLUMNS, RECIPE_SCHEMA
from tessera.sources.tables import read_table

TEXTS = [c for c in RECIPE_COLUMNS if c != "batch_date"]


def _one_a_day(deliveries: DataFrame) -> DataFrame:
    """The greatest row of each url and day, column by column."""
    greatest = deliveries.groupBy(F.col("url").alias("of"), "batch_date").agg(F.max(F.struct(*TEXTS)).alias("row"))
    return greatest.select("row.*", "batch_date")


def versions(delivered: DataFrame) -> DataFrame:
    """Versions of each url, from the day a content first came until the day another one did; NULL for the latest."""
    by_day = Window.partitionBy("url").orderBy("batch_date")
    content = F.struct(*TEXTS)
    changed = delivered.withColumn("same", content.eqNullSafe(F.lag(content).over(by_day))).where(~F.col("same"))
    return changed.select(*TEXTS, F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(by_day).alias("valid_to"))


def catalogue_on(history: DataFrame, day: str | dt.date) -> DataFrame:
    """The version of each recipe that was valid on ``day``."""
    on = F.lit(as_date(day))
    return history.where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))


def add_deliveries(deliveries: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Take in deliveries of any days, in any order, and return the history; ``batch_id`` is taken in once.

    Under ``out``: ``delivered`` keeps a row for each url and day, of which
    a batch rewrites only its own days; ``quarantine`` takes the rows without
    a url; ``history`` holds the versions, so a day delivered late corrects them.
    """
    spark = deliveries.sparkSession
    named = F.coalesce("url", F.lit("")) != ""
    deliveries.where(~named).write.mode("overwrite").parquet(f"{out}/quarantine/batch={int(batch_id)}")
    delivered = VersionedTable(spark, f"{out}/delivered", RECIPE_SCHEMA, partition_by="batch_date")
    delivered.merge(batch_id, _one_a_day(deliveries.where(named)), lambda current, new: _one_a_day(current.unionByName(new)))
    history = versions(delivered.current())
    history.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


def recipe_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_deliveries(read_table(spark, tables_dir, "recipes"), run_folder(spark, "recipe_history"), 1)


# Reference SQL (DuckDB dialect) over a view named recipes.

HISTORY_SQL = f"""
WITH d AS (
  SELECT * FROM recipes WHERE url <> ''
  QUALIFY row_number() OVER (PARTITION BY url, batch_date ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in TEXTS)}) = 1
), c AS (
  SELECT *, lag(batch_date) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TEXTS)} AS changed
  FROM d WINDOW w AS (PARTITION BY url ORDER BY batch_date)
)
SELECT {", ".join(TEXTS)}, batch_date AS valid_from, lead(batch_date) OVER (PARTITION BY url ORDER BY batch_date) AS valid_to FROM c WHERE changed
"""
