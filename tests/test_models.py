"""Models: features use only the past, and held-out scores beat chance."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tessera.plans import models


def _auc(df, label, score):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))


def test_item_liquidity_model_beats_chance(spark, tables_dir):
    actions = spark.read.parquet(f"{tables_dir}/marketplace_actions.parquet")
    _, scored = models.item_liquidity_model(actions)
    assert scored.count() > 100
    assert scored.where("post_date < DATE '2017-09-15' OR post_date > DATE '2017-10-24'").count() == 0
    assert _auc(scored, "liquid", "p_liquid") > 0.55


def test_churn_model_beats_chance(spark, tables_dir):
    actions = spark.read.parquet(f"{tables_dir}/marketplace_actions.parquet")
    _, scored = models.churn_risk_model(actions)
    assert scored.where(F.col("segment").isin("Lost", "dormant")).count() == 0
    assert _auc(scored, "churned", "p_churn") > 0.6
