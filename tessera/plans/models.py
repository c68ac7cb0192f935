"""Learned predictions over the marketplace log, with Spark ML.

Both models train on one period and are scored on a later one, so the
reported quality is what a forecast would have achieved. Every feature is
computed only from activity before the moment of prediction:

* item liquidity: at posting time, will the item get at least 3 replies
  within 7 calendar days? Features describe the day's posts of the item
  (how many, hour and weekday, device, seller flag) and the poster's and
  item's activity on earlier days.
* churn risk: for users active at an as-of date, will they be 'Lost' or
  'dormant' at a later as-of date? Features are counts and recencies of
  the user's actions up to the first date.

Features are keyed aggregations and windows over a user's or an item's
active days, so no window partition grows with the size of a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.periods import as_date, midnight, ntz
from tessera.plans import marketplace
from tessera.plans.marketplace import is_post, is_reply
from tessera.sources.tables import read_table

LIQUID_REPLIES = 3
HORIZON_DAYS = 7


def _prior_days(daily: DataFrame, key: str, value: str) -> DataFrame:
    """Running total of ``value`` over the key's earlier days (today excluded)."""
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumn(f"prior_{value}", F.coalesce(F.sum(value).over(w), F.lit(0)))


def item_features(actions: DataFrame) -> DataFrame:
    """One row per posted (post_date, item_id): features known at posting time and the label."""
    posts = actions.where(is_post() & F.col("item_id").isNotNull() & F.col("action_ts").isNotNull())
    groups = posts.groupBy("item_id", F.to_date("action_ts").alias("post_date")).agg(
        F.count(F.lit(1)).alias("posts_today"),
        F.min("action_ts").alias("first_post_ts"),
        F.min("user_id").alias("poster"),
        F.max("device").alias("device"),
        F.max("b2c").alias("b2c"),
    )
    user_days = actions.where(F.col("action_ts").isNotNull()).groupBy(
        "user_id", F.to_date("action_ts").alias("day")
    ).agg(F.count_if(is_post()).alias("posts"), F.count(F.lit(1)).alias("actions"))
    user_hist = _prior_days(_prior_days(user_days, "user_id", "posts"), "user_id", "actions").select(
        F.col("user_id").alias("poster"), F.col("day").alias("post_date"), "prior_posts", "prior_actions"
    )
    item_days = posts.groupBy("item_id", F.to_date("action_ts").alias("day")).agg(F.count(F.lit(1)).alias("item_posts"))
    item_hist = _prior_days(item_days, "item_id", "item_posts").select(
        "item_id", F.col("day").alias("post_date"), "prior_item_posts"
    )
    labels = marketplace.item_liquidity_all_items(actions).select(
        "post_date", "item_id", (F.col("replies_7d") >= LIQUID_REPLIES).cast("double").alias("label")
    )
    return (
        groups.join(user_hist, ["poster", "post_date"], "left")
        .join(item_hist, ["item_id", "post_date"], "left")
        .join(labels, ["post_date", "item_id"], "inner")
        .select(
            "post_date", "item_id", "label",
            F.col("posts_today").cast("double"),
            F.hour("first_post_ts").cast("double").alias("hour"),
            F.dayofweek("first_post_ts").cast("double").alias("weekday"),
            F.coalesce("device", F.lit("unknown")).alias("device"),
            F.coalesce("b2c", F.lit("unknown")).alias("b2c"),
            F.log1p(F.coalesce("prior_posts", F.lit(0))).alias("prior_posts"),
            F.log1p(F.coalesce("prior_actions", F.lit(0))).alias("prior_actions"),
            F.coalesce("prior_item_posts", F.lit(0)).cast("double").alias("prior_item_posts"),
        )
    )


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows persisted: the optimiser passes over them many times.

    Memory-and-disk storage lets executors spill rather than recompute the
    feature plan on every iteration.
    """
    from pyspark import StorageLevel

    rows = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _probability(df: DataFrame, name: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(name, vector_to_array("probability")[1])


ITEM_NUMERIC = ["posts_today", "hour", "weekday", "prior_posts", "prior_actions", "prior_item_posts"]


def item_liquidity_model(
    actions: DataFrame, split: str | dt.date = "2017-09-15", observed_until: str | dt.date = marketplace.AS_OF
) -> tuple[PipelineModel, DataFrame]:
    """Fit on posts before ``split``; score posts from ``split`` whose 7 days are observed.

    Returns the fitted pipeline and the scored held-out rows
    ``post_date, item_id, liquid, p_liquid, predicted``.
    """
    from tessera.config import work_root

    work_root(actions.sparkSession)
    last = as_date(observed_until) - dt.timedelta(days=HORIZON_DAYS)
    # Training and scoring both read the features: build them once and cut the lineage.
    feats = item_features(actions).where(F.col("post_date") <= F.lit(last)).checkpoint()
    train = feats.where(F.col("post_date") < F.lit(as_date(split)))
    test = feats.where(F.col("post_date") >= F.lit(as_date(split)))
    model = _fit(_pipeline(["device", "b2c"], ITEM_NUMERIC), train)
    scored = _probability(model.transform(test), "p_liquid")
    return model, scored.select(
        "post_date", "item_id", F.col("label").cast("int").alias("liquid"), "p_liquid",
        F.col("prediction").cast("int").alias("predicted"),
    )


def user_features(actions: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per user active at ``as_of`` (segment not Lost or dormant): history up to that day."""
    d = as_date(as_of)
    end = dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)
    ts = F.col("action_ts")
    seen = actions.where(ts < ntz(end))

    def recent(days: int, cond=None):
        since = end - dt.timedelta(days=days)
        c = ts >= ntz(since)
        return F.count_if(c if cond is None else c & cond)

    feats = seen.groupBy("user_id").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_post()).alias("posts"), F.count_if(is_reply()).alias("replies"),
        recent(7).alias("actions_7d"), recent(28).alias("actions_28d"),
        recent(28, is_post()).alias("posts_28d"), recent(28, is_reply()).alias("replies_28d"),
        F.max("b2c").alias("b2c"), F.max("device").alias("device"),
    )
    feats = feats.withColumn("segment", marketplace.segment_column(d))
    return feats.where(~F.col("segment").isin("Lost", "dormant")).select(
        "user_id", "segment",
        F.coalesce("device", F.lit("unknown")).alias("device"),
        F.coalesce("b2c", F.lit("unknown")).alias("b2c"),
        F.datediff(F.lit(d), F.to_date("last_ts")).cast("double").alias("days_since_last"),
        F.datediff(F.lit(d), F.to_date("first_ts")).cast("double").alias("days_since_first"),
        *[F.log1p(F.col(c)).alias(c) for c in ["actions", "posts", "replies", "actions_7d", "actions_28d",
                                               "posts_28d", "replies_28d"]],
    )


USER_NUMERIC = ["days_since_last", "days_since_first", "actions", "posts", "replies", "actions_7d", "actions_28d",
                "posts_28d", "replies_28d"]


def churn_examples(actions: DataFrame, d1: str | dt.date, d2: str | dt.date) -> DataFrame:
    """Users active at ``d1`` with label 1 when their segment at ``d2`` is 'Lost' or 'dormant'."""
    later = marketplace.lifecycle_segments(
        actions.where(F.col("action_ts") < midnight(d2, 1)),
        d2,
    )
    label = F.col("later").isin("Lost", "dormant").cast("double").alias("label")
    return user_features(actions, d1).join(
        later.withColumnRenamed("user_segment", "later"), "user_id", "inner"
    ).select("*", label).drop("later")


def churn_risk_model(
    actions: DataFrame,
    train_dates: tuple[str, str] = ("2017-08-31", "2017-09-30"),
    test_dates: tuple[str, str] = ("2017-09-30", "2017-10-31"),
) -> tuple[PipelineModel, DataFrame]:
    """Fit on one pair of as-of dates and score the next, a month later.

    Returns the fitted pipeline and scored users
    ``user_id, segment, churned, p_churn, predicted``.
    """
    train = churn_examples(actions, *train_dates)
    test = churn_examples(actions, *test_dates)
    model = _fit(_pipeline(["segment", "device", "b2c"], USER_NUMERIC), train)
    scored = _probability(model.transform(test), "p_churn")
    return model, scored.select(
        "user_id", "segment", F.col("label").cast("int").alias("churned"), "p_churn",
        F.col("prediction").cast("int").alias("predicted"),
    )


def run_item_liquidity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_liquidity_model(read_table(spark, tables_dir, "marketplace_actions"))[1]


def run_churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk_model(read_table(spark, tables_dir, "marketplace_actions"))[1]
