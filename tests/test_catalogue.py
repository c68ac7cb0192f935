"""The recipe catalogue, the single summary file and the loan approval report."""

from __future__ import annotations

import datetime as dt
import os

from tessera.config import run_folder
from tessera.plans import catalogue, loans, recipes
from tests.compare import check_against_sql, rows_of


def test_catalogue_matches_reference_sql(spark, duck, tables_dir):
    check_against_sql(catalogue.recipe_catalogue_job(spark, tables_dir), duck, catalogue.CATALOGUE_SQL)


def test_latest_delivery_is_the_record(spark):
    # Made-up deliveries for the test.
    row = lambda day, name, url="u", published="2020-02-30", prep="PT10M": ("PT5M", published, None, None, " salt \n\n oil", name, prep, None, url, dt.date(2020, 5, day))
    rows = [row(2, " Stew ", published="31/12/2019"), row(2, None, published="31/12/2019"), row(1, "Soup"), row(1, "x", ""), row(1, "y", None), row(1, "Pie", "v", prep="")]
    out = run_folder(spark, "test_catalogue")
    got = {r["url"]: tuple(r)[1:] for r in catalogue.write_catalogue(spark.createDataFrame(rows, recipes.RECIPE_SCHEMA), out).collect()}
    day = lambda n: dt.date(2020, 5, n)
    assert got == {
        "u": ("Stew", dt.date(2019, 12, 31), ["salt", "oil"], 15.0, "easy", day(1), day(2), 3),
        "v": ("Pie", None, ["salt", "oil"], None, None, day(1), day(1), 1),
    }
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_summary_is_one_file_and_replaced(spark, duck, tables_dir):
    folder = run_folder(spark, "test_summary_file")
    table = spark.read.parquet(f"{tables_dir}/recipes.parquet")
    recipes.write_summary_file(table, folder)
    check_against_sql(recipes.write_summary_file(table, folder), duck, recipes.DIFFICULTY_SUMMARY_SQL)
    assert sum(name.endswith(".csv") for name in os.listdir(folder)) == 1
    assert recipes.write_summary_file(table.limit(0), folder).count() == 0


def test_approval_report_totals(spark, duck, tables_dir):
    report = rows_of(loans.loan_approval_report(spark, tables_dir))
    check_against_sql(loans.loan_approval_report(spark, tables_dir), duck, loans.APPROVAL_REPORT_SQL)
    whole = next(r for r in report if r[0] is None)
    assert whole[2] == sum(r[2] for r in report if r[0] is not None and r[1] is None)
    apps = spark.createDataFrame([], "customer_location string, car_model string, loan_status string, request_date date")
    assert loans.approval_report(apps).count() == 0
