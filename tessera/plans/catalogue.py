"""The recipe catalogue: one current record per recipe, folded from the daily deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.durations import duration_seconds
from tessera.functions.rules import band
from tessera.plans.recipes import ABOVE, BANDS, DIFFICULTY_SQL, RECIPE_COLUMNS
from tessera.sources.tables import read_table

# Shapes of publication dates, each with the pattern that reads it.
DATE_FORMATS = {r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z": "dd/MM/yyyy"}


def published_date(text: Column) -> Column:
    """The date in one of the accepted shapes; NULL for other text and for days that don't exist."""
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, form)) for shape, form in DATE_FORMATS.items()])


def catalogue(recipes: DataFrame) -> DataFrame:
    """One row per non-empty url: its latest delivered record, cleaned, and when it was delivered.

    Of different rows delivered on the latest day, the greatest one counts,
    column by column. The record is chosen by an aggregate that combines
    before the shuffle, so a recipe in every delivery costs no more.
    """
    record = F.max(F.struct(F.col("batch_date").alias("latest"), F.struct(*RECIPE_COLUMNS).alias("row")))["row"]
    current = recipes.where(F.col("url") != "").groupBy("url").agg(
        record.alias("r"), F.min("batch_date").alias("first_delivered"), F.max("batch_date").alias("last_delivered"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    lines = F.transform(F.split("r.ingredients", "\n"), lambda line: F.trim(line))
    minutes = (duration_seconds(F.col("r.cookTime")) + duration_seconds(F.col("r.prepTime"))) / 60.0
    return current.select(
        "url", F.trim("r.name").alias("name"), published_date(F.col("r.datePublished")).alias("published"),
        F.filter(lines, lambda line: line != "").alias("ingredients"), minutes.alias("total_minutes"),
        "first_delivered", "last_delivered", "deliveries",
    ).select(
        "url", "name", "published", "ingredients", "total_minutes",
        band(F.col("total_minutes"), BANDS, ABOVE, True).alias("difficulty"), "first_delivered", "last_delivered", "deliveries",
    )


def write_catalogue(recipes: DataFrame, out: str) -> DataFrame:
    """Replace ``out/catalogue`` and ``out/quarantine``, which takes the rows without a url; returns the catalogue."""
    recipes.where(F.coalesce("url", F.lit("")) == "").write.mode("overwrite").parquet(f"{out}/quarantine")
    current = catalogue(recipes)
    current.write.mode("overwrite").parquet(f"{out}/catalogue")
    return recipes.sparkSession.read.schema(current.schema).parquet(f"{out}/catalogue")


def recipe_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_catalogue(read_table(spark, tables_dir, "recipes"), run_folder(spark, "recipe_catalogue"))


# Reference SQL (DuckDB dialect) over a view named recipes.

CATALOGUE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY batch_date DESC, {", ".join(f"{c} DESC NULLS LAST" for c in RECIPE_COLUMNS)}) AS place,
         min(batch_date) OVER (PARTITION BY url) AS first_delivered, max(batch_date) OVER (PARTITION BY url) AS last_delivered,
         count(*) OVER (PARTITION BY url) AS deliveries
  FROM recipes WHERE url <> ''
), d AS (SELECT DISTINCT url, batch_date, cookTime, prepTime, total_minutes, difficulty FROM ({
    DIFFICULTY_SQL.replace("SELECT url, batch_date,", "SELECT url, batch_date, cookTime, prepTime,", 1)}))
SELECT r.url, trim(name, ' ') AS name,
       CAST(CASE WHEN regexp_full_match(datePublished, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(datePublished, '%Y-%m-%d')
                 WHEN regexp_full_match(datePublished, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(datePublished, '%d/%m/%Y') END AS DATE) AS published,
       list_filter(list_transform(string_split(ingredients, chr(10)), lambda x: trim(x, ' ')), lambda x: x <> '') AS ingredients,
       total_minutes, difficulty, first_delivered, last_delivered, deliveries
FROM r LEFT JOIN d ON d.url = r.url AND d.batch_date = r.batch_date AND d.cookTime = r.cookTime AND d.prepTime = r.prepTime
WHERE place = 1
"""
