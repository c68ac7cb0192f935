"""Whole jobs: outputs written, reruns safe, returned rows equal to the direct reports."""

from __future__ import annotations

import os

from tessera.config import run_folder
from tessera.plans import cards, jobs, loans, recipes
from tests.compare import assert_same, check_against_sql, rows_of


def test_card_monthly_job(spark, duck, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/card_json_lines.parquet")
    out = run_folder(spark, "test_card_monthly")
    first = rows_of(jobs.card_monthly(spark, lines, out))
    again = rows_of(jobs.card_monthly(spark, lines, out))
    assert_same(first, again)
    from tessera.sources.card_feed import transactions
    direct = rows_of(cards.user_profile(transactions(lines)))
    assert_same(first, direct)
    for name in list(jobs.CARD_REPORTS) + ["quarantine", "transactions"]:
        assert os.path.isdir(f"{out}/{name}")


def test_auto_loan_job(spark, duck, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/auto_loan_lines.parquet")
    manifest = spark.read.parquet(f"{tables_dir}/loan_manifest.parquet")
    base = run_folder(spark, "test_auto_loan")
    check_against_sql(jobs.auto_loan(spark, lines, manifest, base), duck, loans.TOP_MODELS_SQL)
    assert os.path.isdir(f"{base}/auto_loan_results/top_models")
    assert rows_of(spark.read.parquet(f"{base}/reports/peak_month")) == rows_of(loans.loan_peak_month(spark, tables_dir))


def test_recipe_job_reads_one_day(spark, duck, tables_dir):
    root = run_folder(spark, "test_recipe_layout")
    recipes.write_day_layout(spark.read.parquet(f"{tables_dir}/recipes.parquet"), root)
    out = run_folder(spark, "test_recipe_job")
    check_against_sql(jobs.recipe_difficulty_day(spark, root, out), duck, recipes.DAY_SUMMARY_SQL)
    text = "".join(open(os.path.join(out, "summary", f)).read()
                   for f in os.listdir(f"{out}/summary") if f.endswith(".csv"))
    assert "difficulty" not in text and text.count("\n") >= 1
