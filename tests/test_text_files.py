"""Raw text files: line numbering across splits, whole documents, and jobs started from files."""

from __future__ import annotations

import os

from tessera.config import run_folder
from tessera.plans import jobs, loans
from tessera.sources import card_feed
from tessera.sources.text_files import read_documents, read_lines
from tests.compare import assert_same, check_against_sql, rows_of


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_survive_many_splits(spark):
    folder = run_folder(spark, "t_lines")
    big = [f"row {i} " + "x" * (i % 50) for i in range(20000)]
    _write(folder, "a.txt", big)
    _write(folder, "b.txt", ["", "only", "   "])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 1
        rows = {(os.path.basename(f), n): line for f, n, line in rows_of(got)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(big) + 3
    assert all(rows[("a.txt", i + 1)] == line for i, line in enumerate(big))
    assert rows[("b.txt", 1)] == "" and rows[("b.txt", 3)] == "   "


def test_loan_job_from_files(spark, duck, tables_dir):
    base = run_folder(spark, "t_loan_files")
    manifest = rows_of(spark.read.parquet(f"{tables_dir}/loan_manifest.parquet"))[0]
    _write(f"{base}/config", "auto_loan.json", [manifest[1]])
    settings = loans.read_settings(spark.read.parquet(f"{tables_dir}/loan_manifest.parquet"))
    lines = spark.read.parquet(f"{tables_dir}/auto_loan_lines.parquet").orderBy("file_name", "line_no").collect()
    by_file = {}
    for f, _, line in lines:
        by_file.setdefault(os.path.basename(f), []).append(line)
    for name, content in by_file.items():
        _write(f"{base}/{settings['input_location']}", name, content)
    docs = read_documents(spark, f"{base}/config")
    raw = read_lines(spark, f"{base}/{settings['input_location']}")
    result = jobs.auto_loan(spark, raw, docs, base)
    check_against_sql(result, duck, loans.TOP_MODELS_SQL)


def test_card_feed_from_files(spark, tables_dir):
    folder = run_folder(spark, "t_card_files")
    lines = spark.read.parquet(f"{tables_dir}/card_json_lines.parquet").orderBy("file_name", "line_no").collect()
    _write(folder, "feed.json", [r[2] for r in lines])
    from_files = card_feed.transactions(read_lines(spark, folder)).drop("file_name", "line_no")
    from_table = card_feed.transactions(spark.read.parquet(f"{tables_dir}/card_json_lines.parquet"))
    assert_same(rows_of(from_files), rows_of(from_table.drop("file_name", "line_no")))
