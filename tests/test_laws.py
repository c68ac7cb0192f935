"""Laws that tie reports together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import cards, loans
from tests.compare import rows_of


def test_loan_laws(spark, tables_dir):
    per_customer = loans.loan_applications_per_customer(spark, tables_dir)
    stats = per_customer.agg(F.max("applications"), F.min("applications"), F.avg("applications")).collect()[0]
    (mx, mn, avg), = rows_of(loans.loan_customer_stats_all(spark, tables_dir))
    assert (stats[0], stats[1]) == (mx, mn) and abs(stats[2] - avg) <= 0.005
    apps = loans.applications(spark.read.parquet(f"{tables_dir}/auto_loan_lines.parquet"), "|")
    monthly = rows_of(loans.monthly_counts(apps, *loans.YEAR))
    by_month = {}
    for _, month, n in monthly:
        by_month[month] = by_month.get(month, 0) + n
    best = max(by_month.items(), key=lambda kv: (kv[1], kv[0]))
    assert rows_of(loans.loan_peak_month(spark, tables_dir)) == [best]
    assert sum(by_month.values()) == loans.in_range(apps, *loans.YEAR).count()


def test_profile_agrees_with_its_parts(spark, tables_dir):
    tx = spark.read.parquet(f"{tables_dir}/card_transactions.parquet")
    profile = {r[0]: r for r in rows_of(cards.user_profile(tx))}
    top = {r[0]: (r[1], r[2]) for r in rows_of(cards.top_category(tx))}
    cats = dict(rows_of(cards.distinct_categories(tx)))
    for user, row in profile.items():
        assert row[2] == cats[user]
        assert (row[3], row[4]) == top.get(user, (None, None))
    cards_per_user = dict(rows_of(cards.in_period(tx).groupBy("user_id").agg(F.count_distinct("card_num"))))
    assert {u: r[5] for u, r in profile.items()} == cards_per_user
