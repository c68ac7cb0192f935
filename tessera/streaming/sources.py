"""Streaming sources: files landing in a folder, picked up oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_stream(spark: SparkSession, folder: str, schema: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream Parquet files as they land anywhere under ``folder``, oldest first.

    Each file is read exactly once; the checkpoint of the query that
    consumes the stream records which files were taken.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
