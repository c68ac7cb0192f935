"""A streaming sink that keeps every micro-batch's updates, and a reader of the latest values.

Running aggregations emit, in update mode, the new value of each key that
changed in a micro-batch. :func:`changelog_sink` writes those rows under
the micro-batch id with overwrite, so a micro-batch replayed after a
restart replaces its own output instead of adding to it; together with the
query's checkpoint this gives exactly-once results. :func:`latest` folds
the log back into one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, path: str, schema: str):
    """(rows, through) of the newest snapshot, or (None, None); one small aggregate to find it."""
    try:
        snaps = spark.read.schema(schema + ", through bigint").parquet(_snapshots(path))
        through = snaps.agg(F.max("through")).collect()[0][0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, None
        raise
    if through is None:
        return None, None
    return snaps.where(F.col("through") == through).drop("through"), through


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """One row per key holding the values of its most recent update.

    Reads the newest snapshot written by :func:`compact`, if any, and only
    the micro-batches after it (pruned by the ``batch_id`` partition).
    ``max_by`` combines map-side, so a key updated in many micro-batches
    costs one partial row per task.
    """
    log = spark.read.schema(schema + ", batch_id bigint").parquet(path)
    snapshot, through = _newest_snapshot(spark, path, schema)
    if snapshot is not None:
        log = snapshot.withColumn("batch_id", F.lit(through).cast("bigint")).unionByName(
            log.where(F.col("batch_id") > through)
        )
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return log.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> int | None:
    """Fold the log into a snapshot of the latest values through its newest micro-batch.

    Later reads start from the snapshot, so their cost stops growing with
    the number of micro-batches. The snapshot is written under its own
    ``through=`` folder with overwrite, so compacting twice is harmless;
    nothing is deleted. Returns the micro-batch id the snapshot covers.
    """
    through = spark.read.schema(schema + ", batch_id bigint").parquet(path).agg(F.max("batch_id")).collect()[0][0]
    if through is None:
        return None
    current = latest(spark, path, keys, values, schema)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/through={int(through)}")
    return int(through)


def run_update_query(stream: DataFrame, root: str) -> str:
    """Run a streaming aggregation over everything available and return its changelog path.

    ``availableNow`` processes all input present at start in bounded
    micro-batches, then stops; the checkpoint under ``root`` lets a later
    run resume where this one stopped.
    """
    out = f"{root.rstrip('/')}/changes"
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .foreachBatch(changelog_sink(out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def run_batches(stream: DataFrame, root: str, apply: Callable[[DataFrame, int], object]) -> None:
    """Run ``apply(rows, batch_id)`` on every micro-batch of ``stream`` available now."""
    query = (
        stream.writeStream.option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
