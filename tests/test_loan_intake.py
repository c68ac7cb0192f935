"""Loan files from the manifest to typed applications and control totals."""

from __future__ import annotations

from tessera.config import run_folder
from tessera.plans.loan_intake import loan_intake
from tests.compare import rows_of


def test_totals_and_tables(spark, tmp_path):
    # Made-up applications for the test.
    (tmp_path / "in").mkdir()
    (tmp_path / "job.json").write_text('{\n"a": "in/", "b": "out/", "c": "|"}')
    good = "A1|C1|15000|Kodi|Graz|2020-3-1|approved"
    (tmp_path / "in" / "one file+1.txt").write_bytes(f"header\n{good}\r\n\n{good.replace('15000', 'n/a')}\nA2|C1|5\n{good}".encode())
    (tmp_path / "in" / "empty.txt").write_text("header\n")
    out = run_folder(spark, "test_intake")
    for _ in range(2):
        got = sorted(rows_of(loan_intake(spark, str(tmp_path / "job.json"), str(tmp_path), out)))
        assert got == [("in/empty.txt", 0, 0, 0, 0), ("in/one file+1.txt", 5, 3, 2, 30000)]
        assert sorted(r["loan_status"] for r in spark.read.parquet(f"{out}/applications").collect()) == ["approved", "approved", "approved\r"]
        assert sorted(r["line"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["", "A2|C1|5"]
