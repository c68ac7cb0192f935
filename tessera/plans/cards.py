"""Card spend reports over decoded card transactions.

Input columns: user_id, card_num, merchant, category, amount decimal(18,2),
ts epoch seconds. A period is the half-open epoch range ``[lo, hi)``;
the default is February 2020 in UTC. Repeated rows count each time, and
categories are compared as exact text (case and spaces matter).

The period filter is a comparison on the stored ``ts`` column, so it is
pushed into the Parquet scan. Every report is a keyed aggregation with
map-side combining, which keeps a heavy card holder from landing all of
their rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.periods import in_half_open
from tessera.operators.aggregate import (
    arg_max,
    checks_to_rows,
    distinct_sorted,
    totals,
)
from tessera.sources.tables import read_table

# February 2020 in UTC, as epoch seconds [lo, hi).
PERIOD_LO = 1580515200
PERIOD_HI = 1583020800


def in_period(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Rows with ``lo <= ts < hi``; a NULL ts is never in the period."""
    return tx.where(in_half_open("ts", lo, hi))


def spend_by_user(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    return totals(in_period(tx, lo, hi), ["user_id"], "amount")


def spend_by_card(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Totals per (user, card), ordered by user then card."""
    return totals(in_period(tx, lo, hi), ["user_id", "card_num"], "amount").orderBy("user_id", "card_num")


def spend_by_card_category(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Totals per (user, card, category); a NULL category is its own group, sorted first."""
    return totals(in_period(tx, lo, hi), ["user_id", "card_num", "category"], "amount").orderBy(
        "user_id", "card_num", F.col("category").asc_nulls_first()
    )


def distinct_categories(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    return distinct_sorted(in_period(tx, lo, hi), "user_id", "category", "categories")


def category_totals(tx: DataFrame) -> DataFrame:
    """Sums per (user, non-NULL category) over all cards; NULL-only sums dropped."""
    return (
        totals(tx.where(F.col("category").isNotNull()), ["user_id", "category"], "amount")
        .where(F.col("total_amount").isNotNull())
    )


def top_category(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """The category with the largest sum per user; ties to the greatest name."""
    return arg_max(category_totals(in_period(tx, lo, hi)), ["user_id"], "total_amount", "category")


def largest_transaction(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Each user's largest single amount with its category (ties to the greatest category)."""
    return arg_max(in_period(tx, lo, hi), ["user_id"], "amount", "category")


def report_lines(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Lines ``<user> on <card>-->$<total>`` with two decimals, for non-NULL totals."""
    t = totals(in_period(tx, lo, hi), ["user_id", "card_num"], "amount").where(F.col("total_amount").isNotNull())
    return t.select(
        F.concat(
            F.col("user_id"), F.lit(" on "), F.col("card_num"), F.lit("-->$"),
            F.col("total_amount").cast("decimal(28,2)").cast("string"),
        ).alias("line")
    )


def category_report_lines(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Lines ``<user> with <card> on <category> ---->$<total>`` in key order; a NULL category reads None."""
    return spend_by_card_category(tx, lo, hi).where(F.col("total_amount").isNotNull()).select(
        F.concat(
            F.col("user_id"), F.lit(" with "), F.col("card_num"), F.lit(" on "), F.coalesce("category", F.lit("None")),
            F.lit(" ---->$"), F.col("total_amount").cast("decimal(28,2)").cast("string"),
        ).alias("line")
    )


def user_profile(tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI) -> DataFrame:
    """Total, distinct categories, top category and number of cards per user.

    The period's rows are first combined per (user, category), then one
    aggregation per user yields everything: the total, the category list,
    the distinct cards, and the top category as the largest (sum,
    category) struct among non-NULL categories with a non-NULL sum. Two
    shuffles, one scan, no join.
    """
    per_cat = in_period(tx, lo, hi).groupBy("user_id", "category").agg(
        F.sum("amount").alias("amount"),
        F.collect_set("card_num").alias("cards"),
    )
    candidate = F.when(
        F.col("category").isNotNull() & F.col("amount").isNotNull(),
        F.struct(F.col("amount").alias("v"), F.col("category").alias("l")),
    )
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.max(candidate).alias("_top"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cards")))).cast("bigint").alias("cards"),
    )
    return per_user.select(
        "user_id", "total_amount", "categories",
        F.col("_top.l").alias("top_category"), F.col("_top.v").alias("top_amount"), "cards",
    )


def transactions_quality(tx: DataFrame) -> DataFrame:
    """Six data-quality counts as ``(check_name, rows)``; zero counts included.

    One aggregation: rows are first grouped on all columns (combined
    map-side, so copies collapse early), and every check is then a sum of
    group sizes, the repeat count being each group's size minus one.
    """
    n = F.col("_n")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n).otherwise(0)), F.lit(0))

    groups = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("_n"))
    wide = groups.agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
        weighted(F.col("amount").isNull()).alias("null_amount"),
        weighted(F.col("ts").isNull()).alias("null_ts"),
        weighted(F.col("category").isNull()).alias("null_category"),
        weighted(F.col("category") != F.lower(F.trim(F.col("category")))).alias("noncanonical_category"),
        weighted(F.col("amount") < 0).alias("negative_amount"),
    )
    return checks_to_rows(
        wide,
        ["repeated_row", "null_amount", "null_ts", "null_category", "noncanonical_category", "negative_amount"],
    )


def amount_percentiles_by_category(
    tx: DataFrame, lo: int = PERIOD_LO, hi: int = PERIOD_HI, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 95th percentile of amount per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per category, so
    the aggregation combines map-side and never gathers a category's rows.
    """
    rows = in_period(tx, lo, hi).where(F.col("amount").isNotNull() & F.col("category").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    return rows.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p95_amount")
    )


# Table-level runners: read the stored card_transactions table under ``tables_dir``.

def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions")


def card_spend_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_user(_tx(spark, tables_dir))


def card_spend_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_card(_tx(spark, tables_dir))


def card_spend_by_card_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_card_category(_tx(spark, tables_dir))


def card_distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_categories(_tx(spark, tables_dir))


def card_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category(_tx(spark, tables_dir))


def card_largest_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_transaction(_tx(spark, tables_dir))


def card_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_lines(_tx(spark, tables_dir))


def card_category_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_report_lines(read_table(spark, tables_dir, "card_transactions"))


def card_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profile(_tx(spark, tables_dir))


def card_transactions_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_quality(_tx(spark, tables_dir))


def card_amount_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_percentiles_by_category(_tx(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what each report returns, over a
# view named card_transactions. Used by the tests as an independent check.

_IN_PERIOD = "ts >= 1580515200 AND ts < 1583020800"

SPEND_BY_USER_SQL = f"""
SELECT user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM card_transactions WHERE {_IN_PERIOD} GROUP BY user_id
"""

SPEND_BY_CARD_SQL = f"""
SELECT user_id, card_num, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM card_transactions WHERE {_IN_PERIOD} GROUP BY user_id, card_num
ORDER BY user_id, card_num
"""

SPEND_BY_CARD_CATEGORY_SQL = f"""
SELECT user_id, card_num, category, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM card_transactions WHERE {_IN_PERIOD} GROUP BY user_id, card_num, category
ORDER BY user_id, card_num, category NULLS FIRST
"""

DISTINCT_CATEGORIES_SQL = f"""
SELECT user_id,
       list_sort(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS categories
FROM card_transactions WHERE {_IN_PERIOD} GROUP BY user_id
"""

TOP_CATEGORY_SQL = f"""
WITH s AS (
  SELECT user_id, category, sum(amount) AS total
  FROM card_transactions WHERE {_IN_PERIOD} AND category IS NOT NULL
  GROUP BY user_id, category HAVING sum(amount) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category DESC) AS rn FROM s
)
SELECT user_id, category, CAST(total AS DECIMAL(28,2)) AS total_amount FROM r WHERE rn = 1
"""

LARGEST_TRANSACTION_SQL = f"""
WITH r AS (
  SELECT user_id, category, amount,
         row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category DESC NULLS LAST) AS rn
  FROM card_transactions WHERE {_IN_PERIOD} AND amount IS NOT NULL
)
SELECT user_id, category, amount FROM r WHERE rn = 1
"""

REPORT_LINES_SQL = f"""
SELECT user_id || ' on ' || card_num || '-->$' || CAST(CAST(sum(amount) AS DECIMAL(28,2)) AS VARCHAR) AS line
FROM card_transactions WHERE {_IN_PERIOD} GROUP BY user_id, card_num HAVING sum(amount) IS NOT NULL
"""

CATEGORY_REPORT_LINES_SQL = f"""
SELECT user_id || ' with ' || card_num || ' on ' || coalesce(category, 'None') || ' ---->$' || CAST(total_amount AS VARCHAR) AS line
FROM ({SPEND_BY_CARD_CATEGORY_SQL}) WHERE total_amount IS NOT NULL ORDER BY user_id, card_num, category NULLS FIRST
"""

USER_PROFILE_SQL = f"""
WITH p AS (SELECT * FROM card_transactions WHERE {_IN_PERIOD}),
u AS (
  SELECT user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         list_sort(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS categories,
         count(DISTINCT card_num) AS cards
  FROM p GROUP BY user_id
), s AS (
  SELECT user_id, category, sum(amount) AS total FROM p WHERE category IS NOT NULL
  GROUP BY user_id, category HAVING sum(amount) IS NOT NULL
), t AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category DESC) AS rn FROM s
)
SELECT u.user_id, u.total_amount, u.categories, t.category AS top_category,
       CAST(t.total AS DECIMAL(28,2)) AS top_amount, u.cards
FROM u LEFT JOIN t ON u.user_id = t.user_id AND t.rn = 1
"""

TRANSACTIONS_QUALITY_SQL = """
SELECT * FROM (VALUES
  ('repeated_row', (SELECT CAST(count(*) AS BIGINT) FROM card_transactions)
                   - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM card_transactions))),
  ('null_amount', (SELECT count(*) FILTER (WHERE amount IS NULL) FROM card_transactions)),
  ('null_ts', (SELECT count(*) FILTER (WHERE ts IS NULL) FROM card_transactions)),
  ('null_category', (SELECT count(*) FILTER (WHERE category IS NULL) FROM card_transactions)),
  ('noncanonical_category', (SELECT count(*) FILTER (WHERE category <> lower(trim(category))) FROM card_transactions)),
  ('negative_amount', (SELECT count(*) FILTER (WHERE amount < 0) FROM card_transactions))
) AS t(check_name, rows)
"""


# The raw JSON feed ------------------------------------------------------

def card_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.sources.card_feed import transactions

    return transactions(read_table(spark, tables_dir, "card_json_lines"))


def card_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.sources.card_feed import rejects

    return rejects(read_table(spark, tables_dir, "card_json_lines"))


def card_json_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.sources.card_feed import reject_reasons

    return reject_reasons(read_table(spark, tables_dir, "card_json_lines"))


def card_json_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.sources.card_feed import key_profile

    return key_profile(read_table(spark, tables_dir, "card_json_lines"))


# Reference SQL (DuckDB dialect) for the feed, over a view named card_json_lines.

_FEED_OBJECTS = r"""
WITH t AS (SELECT file_name, line_no, line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS j FROM card_json_lines),
v AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM t)
"""

JSON_INGEST_SQL = _FEED_OBJECTS + r"""
SELECT file_name, line_no, json_extract_string(o, '$.user_id') AS user_id,
       json_extract_string(o, '$.card_num') AS card_num, json_extract_string(o, '$.merchant') AS merchant,
       json_extract_string(o, '$.category') AS category,
       CAST(round(coalesce(TRY_CAST(json_extract_string(o, '$.amount') AS DECIMAL(38,10)),
                           CAST(CAST(json_extract_string(o, '$.amount') AS DOUBLE) AS DECIMAL(38,10))), 2)
            AS DECIMAL(18,2)) AS amount,
       CAST(json_extract_string(o, '$.ts') AS BIGINT) AS ts
FROM v
WHERE o IS NOT NULL AND json_type(o, '$.user_id') = 'VARCHAR' AND json_type(o, '$.card_num') = 'VARCHAR'
  AND json_type(o, '$.ts') IN ('BIGINT', 'UBIGINT')
  AND coalesce(json_type(o, '$.merchant'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(o, '$.category'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(o, '$.amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
"""

JSON_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM card_json_lines
WHERE (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ({JSON_INGEST_SQL}))
"""

JSON_REJECTS_BY_REASON_SQL = _FEED_OBJECTS + f"""
, ok AS (SELECT file_name, line_no FROM ({JSON_INGEST_SQL})),
r AS (
  SELECT CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN NOT json_valid(j) THEN 'not_json'
              WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(o, '$.user_id'), 'NULL') = 'NULL'
                OR coalesce(json_type(o, '$.card_num'), 'NULL') = 'NULL'
                OR coalesce(json_type(o, '$.ts'), 'NULL') = 'NULL' THEN 'missing_field'
              ELSE 'wrong_type' END AS reason
  FROM v WHERE (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ok)
)
SELECT k.reason, count(r.reason) AS lines
FROM (VALUES ('blank'), ('not_json'), ('not_object'), ('missing_field'), ('wrong_type')) AS k(reason)
LEFT JOIN r ON r.reason = k.reason GROUP BY k.reason
"""

JSON_SCHEMA_PROFILE_SQL = _FEED_OBJECTS + r"""
, k AS (SELECT o, unnest(json_keys(o)) AS key_name FROM v WHERE o IS NOT NULL)
SELECT key_name,
       list_sort(list(DISTINCT CASE json_type(o, '$."' || key_name || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END)) AS kinds,
       count(*) AS lines
FROM k GROUP BY key_name
"""

MONTHLY_JOB_SQL = USER_PROFILE_SQL.replace("FROM card_transactions", f"FROM ({JSON_INGEST_SQL})")
