"""Reading the stored Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``.

    Nothing is selected here: Catalyst prunes columns and pushes filters
    into the Parquet scan from whatever the caller does next.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
