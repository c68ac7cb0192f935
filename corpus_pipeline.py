"""Prepares a corpus for training: from raw documents to shards of token ids.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. Labels and benchmark items come from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import mixed_corpus
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.quality import keep_good
from tessera.llm.staging import documents, stored
from tessera.llm.token_shards import encode_corpus


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_good(docs, _table(spark, tables_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixed_corpus(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token shards and list the documents in them."""
    return encode_corpus(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", clean_of_benchmarks),
    ("mixing", mixed_sources),
    ("token_shards", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents in ``tables_dir``; each result is written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
