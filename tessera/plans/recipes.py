"""Recipes: ISO-8601 durations, difficulty bands and their summaries.

Input columns: cookTime, datePublished, description, image, ingredients,
name, prepTime, recipeYield, url (all text) and batch_date (the delivery
day). A recipe is usable when both durations are present and non-empty;
white space is kept and then fails to parse. Durations become whole
seconds with native regular expressions (no Python in the row path), the
total is in fractional minutes, and the default bands are 'easy' up to
30 minutes, 'Medium' up to 60, otherwise 'Hard'.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.durations import duration_seconds, normalize_durations
from tessera.functions.periods import as_date
from tessera.functions.rules import band
from tessera.operators.rows import rebalance_by, rows_where
from tessera.sources.tables import read_table

RECIPE_COLUMNS = [
    "cookTime", "datePublished", "description", "image", "ingredients",
    "name", "prepTime", "recipeYield", "url", "batch_date",
]
RECIPE_SCHEMA = ", ".join(f"{c} string" for c in RECIPE_COLUMNS[:-1]) + ", batch_date date"
# Difficulty bands: upper bounds in minutes with their labels; longer is Hard.
BANDS = [(30, "easy"), (60, "Medium")]
ABOVE = "Hard"
# The day the recipe job reads by default.
DAY = "2020-05-17"


def required_fields(recipes: DataFrame) -> DataFrame:
    """Rows whose cookTime and prepTime are both non-NULL and not empty."""
    def present(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "")

    return recipes.where(present("cookTime") & present("prepTime"))


def with_durations(recipes: DataFrame) -> DataFrame:
    """Usable recipes with ``cook_seconds`` and ``prep_seconds`` (NULL when unparseable)."""
    return required_fields(recipes).withColumns({
        "cook_seconds": duration_seconds(F.col("cookTime")),
        "prep_seconds": duration_seconds(F.col("prepTime")),
    })


def duration_table(recipes: DataFrame) -> DataFrame:
    return with_durations(recipes).select("url", "batch_date", "cookTime", "prepTime", "cook_seconds", "prep_seconds")


def duration_errors(recipes: DataFrame) -> DataFrame:
    """Usable recipes with a duration that does not parse, naming the bad field."""
    d = with_durations(recipes)
    cook_bad, prep_bad = F.col("cook_seconds").isNull(), F.col("prep_seconds").isNull()
    bad = F.when(cook_bad & prep_bad, "both").when(cook_bad, "cookTime").when(prep_bad, "prepTime")
    flagged = d.select("url", "batch_date", "cookTime", "prepTime", bad.alias("bad_field"))
    return rows_where(flagged.withColumn("_bad", F.col("bad_field").isNotNull()), "_bad",
                      ["url", "batch_date", "cookTime", "prepTime", "bad_field"])


def loose_seconds(text: str) -> int | None:
    """Seconds of a duration that people write though the format doesn't allow it: '15 min', 'pt5m', 'PT1H30'.

    Numbers go with the letter behind them; one at the end without a letter
    counts in the unit below the one before it. NULL if a unit isn't known,
    or is a month.
    """
    units, total, last = "dhms", 0.0, None
    found = [] if re.match("P[^T]*M", text) else re.findall(r"([0-9]+(?:[.,][0-9]+)?)\s*([a-z]*)", text.lower())
    for number, unit in found:
        place = units.find(unit[0]) if unit else None if last is None else last + 1
        if place is None or not 0 <= place < len(units) or unit.startswith("mo"):
            return None
        total += float(number.replace(",", ".")) * (86400, 3600, 60, 1)[place]
        last = place
    return int(total) if found else None


def duration_repairs(recipes: DataFrame) -> DataFrame:
    """The recipes of :func:`duration_errors` with the seconds that a loose reading of their durations gives."""
    return normalize_durations(duration_errors(recipes), ["cookTime", "prepTime"], parse=loose_seconds)


def difficulty(recipes: DataFrame, bands=BANDS, inclusive: bool = True) -> DataFrame:
    """Each usable recipe with its durations, total minutes and band (NULL when a duration is)."""
    d = with_durations(recipes)
    total = (F.col("cook_seconds") + F.col("prep_seconds")) / F.lit(60.0)
    return d.select(
        "url", "batch_date", "cook_seconds", "prep_seconds", total.alias("total_minutes"),
    ).withColumn("difficulty", band(F.col("total_minutes"), bands, ABOVE, inclusive))


def banded_rows(banded: DataFrame, keys=()) -> DataFrame:
    """Rows that have a band, parsing each duration once (see ``rows_where``)."""
    flagged = banded.withColumn("_banded", F.col("difficulty").isNotNull())
    return rows_where(flagged, "_banded", [*keys, "difficulty", "total_minutes"])


def summarize_bands(banded: DataFrame, keys=()) -> DataFrame:
    """Mean total minutes and count per band (and ``keys``), over rows with a band."""
    return banded_rows(banded, keys).groupBy(*keys, "difficulty").agg(
        F.avg("total_minutes").alias("avg_minutes"), F.count(F.lit(1)).alias("recipes")
    )


def difficulty_summary(recipes: DataFrame, bands=BANDS, inclusive: bool = True) -> DataFrame:
    return summarize_bands(difficulty(recipes, bands, inclusive))


def total_minutes_quantiles(recipes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total minutes per band (mergeable sketches)."""
    q = F.percentile_approx("total_minutes", [0.5, 0.9], accuracy)
    return banded_rows(difficulty(recipes)).groupBy("difficulty").agg(
        q.alias("q")
    ).select("difficulty", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


# Files: JSON lines and the year/month/day delivery layout -------------------

def write_json_lines(recipes: DataFrame, folder: str) -> None:
    """Write every row as one JSON object per line, dates as ``yyyy-mm-dd``, NULLs written out."""
    (recipes.withColumn("batch_date", F.date_format("batch_date", "yyyy-MM-dd"))
     .write.mode("overwrite").option("ignoreNullFields", "false").json(folder))


def read_json_lines_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSON lines with types inferred from the files, then restore the date column."""
    df = spark.read.option("multiLine", "false").json(folder)
    return df.select(*[F.col(c) for c in RECIPE_COLUMNS[:-1]], F.to_date("batch_date").alias("batch_date"))


def write_day_layout(recipes: DataFrame, root: str) -> None:
    """Store recipes as JSON lines in ``year=/month=/day=`` folders of batch_date."""
    dated = recipes.withColumns({
        "year": F.year("batch_date"), "month": F.month("batch_date"), "day": F.dayofmonth("batch_date"),
    })
    (rebalance_by(dated, "year", "month", "day").write.mode("overwrite").partitionBy("year", "month", "day").json(root))


def day_folder(root: str, day: str | dt.date) -> str:
    d = as_date(day)
    return f"{root.rstrip('/')}/year={d.year}/month={d.month}/day={d.day}"


def read_day(spark: SparkSession, root: str, day: str | dt.date = DAY) -> DataFrame:
    """Read only the folder of ``day`` from the layout, with the declared recipe schema; no rows without a delivery."""
    try:
        return spark.read.schema(RECIPE_SCHEMA).json(day_folder(root, day)).select(*RECIPE_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECIPE_SCHEMA).select(*RECIPE_COLUMNS)


SUMMARY_SCHEMA = "difficulty string, avg_minutes double, recipes bigint"


def write_summary_file(recipes: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with the difficulty summary as a single headerless CSV file, and read it back.

    The summary has a row per band, so one task writes it with ease.
    """
    summary = difficulty_summary(recipes).select("difficulty", "avg_minutes", "recipes")
    summary.repartition(1).write.mode("overwrite").option("header", "false").csv(folder)
    return recipes.sparkSession.read.schema(SUMMARY_SCHEMA).option("header", "false").csv(folder)


# Table-level runners over the stored recipes table.

def _recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recipes")


def recipes_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_fields(_recipes(spark, tables_dir))


def recipe_duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_table(_recipes(spark, tables_dir))


def recipe_duration_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_errors(_recipes(spark, tables_dir))


def recipe_duration_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_repairs(_recipes(spark, tables_dir))


def recipe_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return difficulty(_recipes(spark, tables_dir))


def recipe_difficulty_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return difficulty_summary(_recipes(spark, tables_dir))


def recipe_summary_single_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_summary_file(_recipes(spark, tables_dir), run_folder(spark, "recipe_summary_file"))


def recipe_difficulty_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return difficulty_summary(_recipes(spark, tables_dir), inclusive=False)


def recipe_total_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_minutes_quantiles(_recipes(spark, tables_dir))


def recipes_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "recipes_json")
    write_json_lines(_recipes(spark, tables_dir), folder)
    return read_json_lines_inferred(spark, folder)


def recipes_day_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "recipes_by_day")
    write_day_layout(_recipes(spark, tables_dir), root)
    return read_day(spark, root, DAY)


def recipe_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries per delivery day, one output partition each; the first day is then redone alone."""
    from tessera.plans.incremental import read_daily_summaries, write_daily_summaries

    rows = _recipes(spark, tables_dir)
    out = run_folder(spark, "recipe_daily_batches")
    write_daily_summaries(rows, out)
    first = rows.agg(F.min("batch_date")).collect()[0][0]
    if first is not None:
        write_daily_summaries(rows.where(F.col("batch_date") == F.lit(first)), out)
    return read_daily_summaries(spark, out)


# Reference SQL (DuckDB dialect) over a view named recipes.

_NUM = r"([0-9]+(?:[.,][0-9]+)?)"
_PATTERN = r"^([+-])?P(?:" + _NUM + r"W)?(?:" + _NUM + r"D)?(?:T(?:" + _NUM + r"H)?(?:" + _NUM + r"M)?(?:" + _NUM + r"S)?)?$"


def _seconds_sql(col: str) -> str:
    parts = " + ".join(
        f"coalesce(TRY_CAST(replace(regexp_extract({col}, '{_PATTERN}', {g}), ',', '.') AS DECIMAL(28,9)), 0) * {f}"
        for g, f in [(2, 604800), (3, 86400), (4, 3600), (5, 60), (6, 1)]
    )
    return (
        f"CASE WHEN regexp_matches({col}, '{_PATTERN}') AND regexp_matches({col}, '[0-9]') "
        f"AND NOT suffix({col}, 'T') THEN "
        f"(CASE WHEN regexp_extract({col}, '{_PATTERN}', 1) = '-' THEN -1 ELSE 1 END) "
        f"* CAST(trunc({parts}) AS BIGINT) END"
    )


REQUIRED_FIELDS_SQL = """
SELECT * FROM recipes WHERE cookTime IS NOT NULL AND cookTime <> '' AND prepTime IS NOT NULL AND prepTime <> ''
"""

DURATION_SECONDS_SQL = f"""
SELECT url, batch_date, cookTime, prepTime, {_seconds_sql('cookTime')} AS cook_seconds,
       {_seconds_sql('prepTime')} AS prep_seconds
FROM ({REQUIRED_FIELDS_SQL})
"""

DURATION_ERRORS_SQL = f"""
SELECT url, batch_date, cookTime, prepTime,
       CASE WHEN cook_seconds IS NULL AND prep_seconds IS NULL THEN 'both'
            WHEN cook_seconds IS NULL THEN 'cookTime' ELSE 'prepTime' END AS bad_field
FROM ({DURATION_SECONDS_SQL}) WHERE cook_seconds IS NULL OR prep_seconds IS NULL
"""

DIFFICULTY_SQL = f"""
SELECT url, batch_date, cook_seconds, prep_seconds, (cook_seconds + prep_seconds) / 60.0 AS total_minutes,
       CASE WHEN cook_seconds IS NULL OR prep_seconds IS NULL THEN NULL
            WHEN (cook_seconds + prep_seconds) / 60.0 <= 30 THEN 'easy'
            WHEN (cook_seconds + prep_seconds) / 60.0 <= 60 THEN 'Medium' ELSE 'Hard' END AS difficulty
FROM ({DURATION_SECONDS_SQL})
"""

DIFFICULTY_SUMMARY_SQL = f"""
SELECT difficulty, avg(total_minutes) AS avg_minutes, count(*) AS recipes
FROM ({DIFFICULTY_SQL}) WHERE difficulty IS NOT NULL GROUP BY difficulty
"""

DIFFICULTY_STRICT_SQL = f"""
SELECT CASE WHEN total_minutes < 30 THEN 'easy' WHEN total_minutes < 60 THEN 'Medium' ELSE 'Hard' END AS difficulty,
       avg(total_minutes) AS avg_minutes, count(*) AS recipes
FROM ({DIFFICULTY_SQL}) WHERE total_minutes IS NOT NULL GROUP BY 1
"""

DAILY_BATCHES_SQL = f"""
SELECT batch_date, difficulty, avg(total_minutes) AS avg_minutes, count(*) AS recipes
FROM ({DIFFICULTY_SQL}) WHERE difficulty IS NOT NULL GROUP BY batch_date, difficulty
"""

DAY_SUMMARY_SQL = f"""
SELECT difficulty, avg(total_minutes) AS avg_minutes, count(*) AS recipes
FROM ({DIFFICULTY_SQL}) WHERE difficulty IS NOT NULL AND batch_date = DATE '2020-05-17' GROUP BY difficulty
"""

DAY_LAYOUT_SQL = "SELECT * FROM recipes WHERE batch_date = DATE '2020-05-17'"

ALL_RECIPES_SQL = "SELECT * FROM recipes"
