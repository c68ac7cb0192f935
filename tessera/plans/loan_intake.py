"""Taking in delivered loan application files: typed applications, rejected lines, and control totals per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import loans
from tessera.sources.text_files import read_documents, read_lines


def loan_intake(spark: SparkSession, manifest_file: str, base: str, out: str) -> DataFrame:
    """Read the files that ``manifest_file`` points to and return control totals of each.

    The manifest names the input location, under ``base``, and the delimiter.
    Applications go to ``out/applications`` and other lines, with their file,
    to ``out/quarantine``; a rerun replaces both. Lines end at line feeds, and
    the first of every file is its header. Files are named by their path under ``base``.
    """
    settings = loans.read_settings(read_documents(spark, manifest_file))
    location, delimiter = settings["input_location"], settings["delimiter"]
    path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    name = F.concat(F.lit(location), F.substring_index(path, f"/{location.lstrip('/')}", -1))
    lines = read_lines(spark, f"{base.rstrip('/')}/{location}", "\n").withColumn("file_name", name)

    def written(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{table}")
        return spark.read.schema(df.schema).parquet(f"{out}/{table}")

    accepted = written(loans.applications(lines, delimiter), "applications").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("applications"), F.sum(F.col("car_price").cast("decimal(28,0)")).alias("total_price")
    )
    rejected = written(loans.rejected_lines(lines, delimiter), "quarantine").groupBy("file_name").agg(F.count(F.lit(1)).alias("rejects"))
    files = lines.where("line_no = 1").select("file_name").join(accepted, "file_name", "left").join(rejected, "file_name", "left")
    count = lambda column: F.coalesce(column, F.lit(0))
    return files.select(
        "file_name", (count("applications") + count("rejects")).alias("lines"), count("applications").alias("applications"),
        count("rejects").alias("rejects"), count("total_price").cast("decimal(38,0)").alias("total_price"),
    )


# Reference SQL (DuckDB dialect) over a view named auto_loan_lines.

INTAKE_SQL = f"""
WITH a AS (SELECT file_name, count(*) AS applications, sum(car_price) AS total_price FROM ({loans.APPLICATIONS_SQL}) GROUP BY 1)
SELECT file_name, count(*) - 1 AS lines, coalesce(any_value(applications), 0) AS applications, count(*) - 1 - coalesce(any_value(applications), 0) AS rejects,
       CAST(coalesce(any_value(total_price), 0) AS DECIMAL(38,0)) AS total_price
FROM auto_loan_lines LEFT JOIN a USING (file_name) GROUP BY file_name
"""
