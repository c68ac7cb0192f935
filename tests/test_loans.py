"""Auto-loan parsing and analyses: reference SQL at sf0.01 and edge lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import loans
from tests.compare import check_against_sql, rows_of

SQL_CASES = [
    (loans.loan_manifest_read, loans.MANIFEST_SQL),
    (loans.loan_lines_parse, loans.APPLICATIONS_SQL),
    (loans.loan_lines_rejects, loans.REJECTS_SQL),
    (loans.loan_applications_per_customer, loans.PER_CUSTOMER_SQL),
    (loans.loan_customer_stats_all, loans.CUSTOMER_STATS_ALL_SQL),
    (loans.loan_customer_stats_year, loans.CUSTOMER_STATS_YEAR_SQL),
    (loans.loan_monthly_counts, loans.MONTHLY_COUNTS_SQL),
    (loans.loan_peak_month, loans.PEAK_MONTH_SQL),
    (loans.loan_top_prices_all, loans.TOP_PRICES_ALL_SQL),
    (loans.loan_top_prices_year, loans.TOP_PRICES_YEAR_SQL),
    (loans.loan_top_models, loans.TOP_MODELS_SQL),
    (loans.loan_top_models_nested, loans.TOP_MODELS_NESTED_SQL),
    (loans.loan_top_models_text_roundtrip, loans.TOP_MODELS_SQL),
]


@pytest.mark.parametrize("run,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql):
    check_against_sql(run(spark, tables_dir), duck, sql)


def test_parse_and_reject_cover_every_body_line(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/auto_loan_lines.parquet")
    ok = {(r[0], r[1]) for r in rows_of(loans.loan_lines_parse(spark, tables_dir).select("file_name", "line_no"))}
    bad = {(r[0], r[1]) for r in rows_of(loans.loan_lines_rejects(spark, tables_dir).select("file_name", "line_no"))}
    body = {(r[0], r[1]) for r in rows_of(lines.where("line_no > 1").select("file_name", "line_no"))}
    assert not ok & bad and ok | bad == body


# Made-up loan lines for the test, one per way a line can fail.
LINES = [
    "application_id|customer_id|car_price|car_model|customer_location|request_date|loan_status",
    "A1|C1|9000|M\"x|L1|2019-04-01|approved",
    "A2|C1|10000|M2|L1|2020-3-1|approved",
    "A3|C2|10000|M2|L1|2020-03-31|approved",
    "A4|C2|50000|M3|L1|2019-03-31|Approved",
    "A5|C3|n/a|M3|L1|2020-04-01|rejected",
    "A6|C3|12,500|M3|L1|2020-02-30|approved",
    "A7|C3|1|M3|L1|2019/11/04|approved",
    "A8|C3|1|M3|L1",
    "",
    "A9|C4|15000.00|M4|L2|2020-3-5|approved\r",
    "A10|C4|1|M4|L2|2020-03-05|approved|extra",
]


@pytest.fixture()
def edge_lines(spark):
    return spark.createDataFrame(
        [("f.txt", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no bigint, line string"
    )


def test_edge_parse(edge_lines):
    apps = loans.applications(edge_lines, "|")
    got = {r["application_id"]: r for r in apps.collect()}
    assert sorted(got) == ["A1", "A2", "A3", "A4", "A5", "A9"]
    assert got["A2"]["request_date"] == dt.date(2020, 3, 1)
    assert got["A1"]["car_model"] == 'M"x'
    assert got["A5"]["car_price"] is None and got["A9"]["car_price"] is None
    assert got["A9"]["loan_status"] == "approved\r"
    rejected = sorted(r[1] for r in rows_of(loans.rejected_lines(edge_lines, "|")))
    assert rejected == [7, 8, 9, 10, 12]


def test_edge_analyses(edge_lines):
    apps = loans.applications(edge_lines, "|")
    assert [r[1] for r in rows_of(loans.top_prices(apps).orderBy("position"))] == [10000, 10000, 9000]
    year = rows_of(loans.customer_stats(apps, *loans.YEAR))
    assert year == [(2, 1, 1.33)]


def test_half_even_mean(spark):
    rows = [(f"C{i}", "2020-01-01") for i in range(7) for _ in range(2)] + [("C9", "2020-01-01")] * 3
    df = spark.createDataFrame(rows, "customer_id string, request_date string").selectExpr(
        "customer_id", "to_date(request_date) AS request_date")
    assert rows_of(loans.customer_stats(df)) == [(3, 2, 2.12)]
    rows = [(f"C{i}", "2020-01-01") for i in range(40) for _ in range(2)] + [("C0", "2020-01-01")] * 27
    df = spark.createDataFrame(rows, "customer_id string, request_date string").selectExpr(
        "customer_id", "to_date(request_date) AS request_date")
    assert rows_of(loans.customer_stats(df))[0][2] == 2.68


def test_manifest_falls_back_to_position(spark):
    doc = '{\n "z_in": "in/", "out": "res/", "delim": ";"\n}'
    df = spark.createDataFrame([("b.json", '{"input_path": "x"}'), ("a.json", doc)], "file_name string, document string")
    assert rows_of(loans.manifest_settings(df)) == [("in/", "res/", ";")]


def test_top_models_cut_and_ties(spark):
    rows = [("L1", m, "2020-03-10") for m in "FEDCBA"] + [("L1", "Z", "2020-03-11")] * 2
    df = spark.createDataFrame(rows, "customer_location string, car_model string, d string").selectExpr(
        "customer_location", "car_model", "to_date(d) AS request_date")
    got = rows_of(loans.top_models(df).orderBy("rank"))
    assert [r[2] for r in got] == ["Z", "A", "B", "C", "D"]


def test_peak_month_merges_years_and_ties_to_higher_month(spark):
    dates = ["2019-03-31", "2019-04-01", "2019-12-05", "2019-12-06", "2020-03-01", "2020-03-31", "2020-04-01"]
    df = spark.createDataFrame([(d,) for d in dates], "d string").selectExpr("to_date(d) AS request_date")
    assert rows_of(loans.peak_month(df)) == [(12, 2)]
    assert rows_of(loans.peak_month(df.where("request_date > DATE '2019-12-31'"))) == [(3, 2)]
    counts = {(r[0], r[1]): r[2] for r in rows_of(loans.monthly_counts(df, *loans.YEAR))}
    assert counts == {(2019, 4): 1, (2019, 12): 2, (2020, 3): 2}
    assert rows_of(loans.peak_month(df.where("request_date > DATE '2021-01-01'"))) == []


def test_rejects_by_reason(spark, duck, tables_dir, edge_lines):
    check_against_sql(loans.loan_rejects_by_reason(spark, tables_dir), duck, loans.REJECTS_BY_REASON_SQL)
    got = dict(rows_of(loans.reject_reasons(edge_lines, "|")))
    assert got == {"blank": 1, "field_count": 2, "malformed_date": 1, "impossible_date": 1}
