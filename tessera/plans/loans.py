"""Auto-loan applications: parsing raw delimited lines and the four analyses.

Applications come from raw text lines whose delimiter is read from the
job's JSON manifest. Line 1 of every file is a header. A line is an
application when it has exactly seven fields and its request date is a
real ``year-month-day`` date (``2020-3-1`` is fine, ``2020-02-30`` is
not); other lines go to a quarantine table. A price that is not a whole
number becomes NULL without rejecting the line. Text fields are compared
exactly.

Periods are closed date ranges on the stored request date. The analyses
are keyed counts with map-side combining, a global top-k that never
sorts all rows, and a per-location top-n whose limit is applied before
the shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import run_folder
from tessera.functions.periods import in_closed_dates
from tessera.operators.aggregate import group_size_stats
from tessera.operators.rank import peak, top_k, top_n_per_group
from tessera.operators.rows import rows_where
from tessera.operators.aggregate import checks_to_rows
from tessera.sources.delimited import body_lines, manifest_settings, split_fields, typed_fields
from tessera.sources.tables import read_table

APPLICATION_FIELDS = [
    "application_id", "customer_id", "car_price", "car_model",
    "customer_location", "request_date", "loan_status",
]
APPROVED = "approved"
# Periods used by the reports: the loan year and the last month, both inclusive.
YEAR = ("2019-04-01", "2020-03-31")
MONTH = ("2020-03-01", "2020-03-31")
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TOP_MODELS_SCHEMA = "customer_location string, rank int, car_model string, applications bigint"


def read_settings(manifest: DataFrame) -> dict[str, str]:
    """The manifest's one row of settings, brought to the driver (it is a single row)."""
    rows = manifest_settings(manifest).collect()
    if not rows:
        raise ValueError("the loan manifest is empty")
    return rows[0].asDict()


def parse_lines(lines: DataFrame, delimiter: str) -> DataFrame:
    """Split body lines into typed application fields and a ``_valid`` flag."""
    date_text = F.col("request_date")
    valid = date_text.rlike(DATE_SHAPE) & F.try_to_date(date_text, "y-M-d").isNotNull()
    price = F.col("car_price")
    converters = {
        "car_price": F.when(price.rlike(r"^[0-9]+\z"), price.try_cast("bigint")),
        "request_date": F.when(date_text.rlike(DATE_SHAPE), F.try_to_date(date_text, "y-M-d")),
    }
    return typed_fields(body_lines(lines), delimiter, APPLICATION_FIELDS, converters, valid)


def applications(lines: DataFrame, delimiter: str) -> DataFrame:
    """Valid applications, one per line, repeated lines included."""
    return rows_where(parse_lines(lines, delimiter), "_valid", ["file_name", "line_no", *APPLICATION_FIELDS])


def rejected_lines(lines: DataFrame, delimiter: str) -> DataFrame:
    """Body lines that are not applications, copied exactly."""
    flagged = parse_lines(lines, delimiter).withColumn("_reject", ~F.col("_valid"))
    return rows_where(flagged, "_reject", ["file_name", "line_no", "line"])


# Why a body line is quarantined, in order of precedence.
REJECT_REASONS = ["blank", "field_count", "malformed_date", "impossible_date"]


def reject_reasons(lines: DataFrame, delimiter: str) -> DataFrame:
    """Quarantined body lines counted by reason; every reason appears, zero or not.

    'blank' is empty or white space only; 'field_count' any other line
    without exactly seven fields; 'malformed_date' a request date not
    shaped year-month-day; 'impossible_date' a well-shaped date that does
    not exist. One aggregation, with no per-reason pass.
    """
    parts = split_fields(F.col("line"), delimiter)
    date_text = F.get(parts, 5)
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), "blank")
        .when(F.size(parts) != len(APPLICATION_FIELDS), "field_count")
        .when(~date_text.rlike(DATE_SHAPE), "malformed_date")
        .when(F.try_to_date(date_text, "y-M-d").isNull(), "impossible_date")
    )
    tagged = body_lines(lines).select(reason.alias("reason"))
    wide = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS])
    return checks_to_rows(wide, REJECT_REASONS).withColumnRenamed("check_name", "reason").withColumnRenamed(
        "rows", "lines"
    )


def in_range(apps: DataFrame, lo, hi) -> DataFrame:
    return apps.where(in_closed_dates("request_date", lo, hi))


def peak_month(apps: DataFrame, lo=YEAR[0], hi=YEAR[1]) -> DataFrame:
    """The month number (years merged) with the most applications; ties to the higher month."""
    counts = in_range(apps, lo, hi).groupBy(F.month("request_date").alias("month")).agg(
        F.count(F.lit(1)).alias("applications")
    )
    return peak(counts, "month", "applications").select(F.col("month").cast("int"), "applications")


def monthly_counts(apps: DataFrame, lo=None, hi=None) -> DataFrame:
    return in_range(apps, lo, hi).groupBy(
        F.year("request_date").cast("int").alias("year"), F.month("request_date").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("applications"))


def customer_stats(apps: DataFrame, lo=None, hi=None) -> DataFrame:
    """Largest, smallest and mean (half-even, two places) applications per customer."""
    return group_size_stats(in_range(apps, lo, hi), "customer_id")


def top_prices(apps: DataFrame, k: int = 10, lo=None, hi=None) -> DataFrame:
    """The k highest whole-number prices of exactly 'approved' applications, duplicates kept."""
    approved = in_range(apps, lo, hi).where((F.col("loan_status") == APPROVED) & F.col("car_price").isNotNull())
    return top_k(approved.select("car_price"), [F.col("car_price").desc()], k).select("position", "car_price")


def top_models(apps: DataFrame, lo=MONTH[0], hi=MONTH[1], n: int = 5) -> DataFrame:
    """Per location, the n models with the most applications; ties by model name."""
    counts = in_range(apps, lo, hi).groupBy("customer_location", "car_model").agg(
        F.count(F.lit(1)).alias("applications")
    )
    ranked = top_n_per_group(
        counts, ["customer_location"], [F.col("applications").desc(), F.col("car_model").asc()], n
    )
    return ranked.select("customer_location", "rank", "car_model", "applications")


def nest_top_models(ranked: DataFrame) -> DataFrame:
    """One row per location with its ranked models as an ordered list (at most n entries)."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "car_model", "applications")))
    return ranked.groupBy("customer_location").agg(entries.alias("_m")).select(
        "customer_location",
        F.transform("_m", lambda e: F.struct(e["car_model"].alias("car_model"),
                                             e["applications"].alias("applications"))).alias("models"),
    )


def applications_per_customer(apps: DataFrame) -> DataFrame:
    return apps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("loan_status") == APPROVED).alias("approved"),
        F.min("request_date").alias("first_request"),
        F.max("request_date").alias("last_request"),
    )


def approval_report(apps: DataFrame, lo=None, hi=None) -> DataFrame:
    """Applications and approval rate per location and model, with a subtotal per location and a grand total.

    Totals have NULL in the columns they sum over; fields of a parsed line are never NULL.
    """
    counts = in_range(apps, lo, hi).rollup("customer_location", "car_model").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col("loan_status") == APPROVED).alias("approved")
    )
    return counts.withColumn("pct_approved", F.col("approved") * 100.0 / F.col("applications"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as one JSON object per text line, replacing the folder's content."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def output_path(base: str, location: str) -> str:
    """The manifest's output location, taken relative to ``base`` unless it is a URI."""
    if "://" in location or location.startswith("/"):
        return location
    return f"{base.rstrip('/')}/{location}"


def top_models_text_roundtrip(spark: SparkSession, lines: DataFrame, manifest: DataFrame, base: str) -> DataFrame:
    """Write the top models as JSON text under the manifest's output location and read them back."""
    settings = read_settings(manifest)
    ranked = top_models(applications(lines, settings["delimiter"]))
    target = output_path(base, settings["output_location"])
    write_json_lines(ranked, target)
    return read_json_lines(spark, target, TOP_MODELS_SCHEMA)


# Table-level runners over the stored auto_loan_lines and loan_manifest tables.

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "auto_loan_lines"), read_table(spark, tables_dir, "loan_manifest")


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest = _inputs(spark, tables_dir)
    return applications(lines, read_settings(manifest)["delimiter"])


def loan_manifest_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_settings(read_table(spark, tables_dir, "loan_manifest"))


def loan_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apps(spark, tables_dir)


def loan_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest = _inputs(spark, tables_dir)
    return rejected_lines(lines, read_settings(manifest)["delimiter"])


def loan_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest = _inputs(spark, tables_dir)
    return reject_reasons(lines, read_settings(manifest)["delimiter"])


def loan_approval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval_report(_apps(spark, tables_dir))


def loan_applications_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return applications_per_customer(_apps(spark, tables_dir))


def loan_customer_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_stats(_apps(spark, tables_dir))


def loan_customer_stats_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_stats(_apps(spark, tables_dir), *YEAR)


def loan_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_counts(_apps(spark, tables_dir))


def loan_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_month(_apps(spark, tables_dir))


def loan_top_prices_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_prices(_apps(spark, tables_dir))


def loan_top_prices_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_prices(_apps(spark, tables_dir), 10, *YEAR)


def loan_top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_models(_apps(spark, tables_dir))


def loan_top_models_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nest_top_models(top_models(_apps(spark, tables_dir)))


def loan_top_models_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, manifest = _inputs(spark, tables_dir)
    return top_models_text_roundtrip(spark, lines, manifest, run_folder(spark, "loan_top_models_text"))


# Reference SQL (DuckDB dialect) over views auto_loan_lines and loan_manifest.
# The delimiter is the manifest's '|'; dates parse with a strict pattern.

APPLICATIONS_SQL = r"""
WITH s AS (
  SELECT file_name, line_no, line, string_split(line, '|') AS f FROM auto_loan_lines WHERE line_no > 1
), t AS (
  SELECT *, CASE WHEN len(f) = 7 AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(f[6], '%Y-%m-%d') END AS d
  FROM s
)
SELECT file_name, line_no, f[1] AS application_id, f[2] AS customer_id,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS car_price,
       f[4] AS car_model, f[5] AS customer_location, CAST(d AS DATE) AS request_date, f[7] AS loan_status
FROM t WHERE d IS NOT NULL
"""

REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM auto_loan_lines
WHERE line_no > 1 AND (file_name, line_no) NOT IN (SELECT file_name, line_no FROM ({APPLICATIONS_SQL}))
"""

REJECTS_BY_REASON_SQL = r"""
WITH s AS (SELECT line, string_split(line, '|') AS f FROM auto_loan_lines WHERE line_no > 1),
r AS (
  SELECT CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN len(f) <> 7 THEN 'field_count'
              WHEN NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'malformed_date'
              WHEN try_strptime(f[6], '%Y-%m-%d') IS NULL THEN 'impossible_date' END AS reason
  FROM s
)
SELECT k.reason, count(r.reason) AS lines
FROM (VALUES ('blank'), ('field_count'), ('malformed_date'), ('impossible_date')) AS k(reason)
LEFT JOIN r ON r.reason = k.reason GROUP BY k.reason
"""

MANIFEST_SQL = """
SELECT json_extract_string(document, '$.input_path') AS input_location,
       json_extract_string(document, '$.output_path') AS output_location,
       json_extract_string(document, '$.delimiter') AS delimiter
FROM loan_manifest ORDER BY file_name LIMIT 1
"""

PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS applications, count(*) FILTER (WHERE loan_status = 'approved') AS approved,
       min(request_date) AS first_request, max(request_date) AS last_request
FROM ({APPLICATIONS_SQL}) GROUP BY customer_id
"""


APPROVAL_REPORT_SQL = f"""
SELECT customer_location, car_model, count(*) AS applications, count(*) FILTER (WHERE loan_status = 'approved') AS approved,
       count(*) FILTER (WHERE loan_status = 'approved') * 100.0 / count(*) AS pct_approved
FROM ({APPLICATIONS_SQL}) GROUP BY ROLLUP (customer_location, car_model) HAVING count(*) > 0
"""


def _stats_sql(where: str) -> str:
    return f"""
WITH c AS (SELECT customer_id, count(*) AS n FROM ({APPLICATIONS_SQL}) WHERE {where} GROUP BY customer_id)
SELECT max(n) AS max_apps, min(n) AS min_apps,
       CAST(round_even(CAST(sum(n) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS avg_apps FROM c
"""


CUSTOMER_STATS_ALL_SQL = _stats_sql("TRUE")
CUSTOMER_STATS_YEAR_SQL = _stats_sql("request_date BETWEEN DATE '2019-04-01' AND DATE '2020-03-31'")

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year(request_date) AS INTEGER) AS year, CAST(month(request_date) AS INTEGER) AS month,
       count(*) AS applications
FROM ({APPLICATIONS_SQL}) GROUP BY 1, 2
"""

PEAK_MONTH_SQL = f"""
SELECT CAST(month(request_date) AS INTEGER) AS month, count(*) AS applications
FROM ({APPLICATIONS_SQL}) WHERE request_date BETWEEN DATE '2019-04-01' AND DATE '2020-03-31'
GROUP BY 1 ORDER BY applications DESC, month DESC LIMIT 1
"""


def _prices_sql(where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY car_price DESC) AS INTEGER) AS position, car_price
FROM ({APPLICATIONS_SQL})
WHERE loan_status = 'approved' AND car_price IS NOT NULL AND {where}
ORDER BY car_price DESC LIMIT 10
"""


TOP_PRICES_ALL_SQL = _prices_sql("TRUE")
TOP_PRICES_YEAR_SQL = _prices_sql("request_date BETWEEN DATE '2019-04-01' AND DATE '2020-03-31'")

TOP_MODELS_SQL = f"""
WITH c AS (
  SELECT customer_location, car_model, count(*) AS applications FROM ({APPLICATIONS_SQL})
  WHERE request_date BETWEEN DATE '2020-03-01' AND DATE '2020-03-31' GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_location ORDER BY applications DESC, car_model)
                 AS INTEGER) AS rank FROM c
)
SELECT customer_location, rank, car_model, applications FROM r WHERE rank <= 5
"""

TOP_MODELS_NESTED_SQL = f"""
SELECT customer_location,
       list({{'car_model': car_model, 'applications': applications}} ORDER BY rank) AS models
FROM ({TOP_MODELS_SQL}) GROUP BY customer_location
"""
