"""Shared steps of the corpus operators: reading documents and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tessera.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The table outlives lost executors and cuts the lineage, so later steps
    never repeat the work behind it.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def keeps_other_columns(*needed: str) -> Callable:
    """For steps that return the columns of ``docs``: all but the ``needed`` ones pass through whatever their names are."""

    def decorate(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(step)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            names = [c if c in needed else f"other_column_{i}" for i, c in enumerate(docs.columns)]
            return step(docs.toDF(*names), *args, **kwargs).toDF(*docs.columns)

        return run

    return decorate
