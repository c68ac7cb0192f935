"""Ingredients that recipes often use together."""

from __future__ import annotations

import json

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.catalogue import catalogue
from tessera.sources.tables import read_table


def ingredient(line: Column) -> Column:
    """What an ingredient line names, without an amount and its unit: the flour of '200 g flour'."""
    named = F.regexp_replace(line, "^[0-9]+ +[^ ]+ +(?=[^ ])", "")
    return F.regexp_replace(F.lower(named), " +", " ")


def _counted(baskets: DataFrame, size: int) -> DataFrame:
    """How many baskets have each set of ``size`` items; the items of a basket are sorted and all different."""
    sets = baskets.select(F.array().cast("array<string>").alias("ingredients"), F.col("items").alias("rest"))
    for _ in range(size):
        sets = sets.select("ingredients", "rest", F.posexplode("rest").alias("place", "item")).select(
            F.array_append("ingredients", F.col("item")).alias("ingredients"), F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest")
        )
    return sets.groupBy("ingredients").agg(F.count(F.lit(1)).alias("recipes"))


def _able_to_grow(baskets: DataFrame, threes: DataFrame) -> DataFrame:
    """The baskets with only the items that can be in a frequent set of four or more.

    Such an item has three others beside it that it shares frequent sets of three with.
    """
    shared = threes.select(F.explode("ingredients").alias("item"), "ingredients").groupBy("item").agg(
        F.array_distinct(F.flatten(F.collect_list("ingredients"))).alias("group"))
    groups = F.from_json(F.lit(json.dumps({r["item"]: r["group"] for r in shared.collect()})), "map<string, array<string>>")
    return baskets.select(F.filter("items", lambda item: F.size(F.array_intersect("items", groups[item])) > 3).alias("items"))


def ingredient_sets(recipes: DataFrame, min_pct: float = 2, min_recipes: int = 2) -> DataFrame:
    """Sets of two or more ingredients that enough current recipes have, and how much more often than by chance.

    Sets of up to three are counted directly, which combines before the
    shuffle. Larger ones come from growing patterns on prefix trees, which
    costs far more for each recipe, so the trees hold only what the frequent
    sets of three leave possible.
    """
    baskets = catalogue(recipes).where(F.size("ingredients") > 0).select(
        F.array_sort(F.array_distinct(F.transform("ingredients", ingredient))).alias("items")
    ).persist()
    total = baskets.count()
    often = (F.col("recipes") >= min_recipes) & (F.col("recipes") * 100 >= min_pct * total)

    single = _counted(baskets, 1).where(often).checkpoint()
    # Of frequent ingredients there are few, however many recipes there are.
    names = [r.ingredients[0] for r in single.collect()]
    common = baskets.select(F.filter("items", lambda item: item.isin(names)).alias("items"))
    found = single.union(_counted(common, 2).where(often)).union(_counted(common, 3).where(often)).checkpoint()
    threes = found.where(F.size("ingredients") == 3)
    if not threes.isEmpty():
        # Slightly below the limit, which the filter then applies exactly.
        support = max(min_pct / 100, min_recipes / total) * 0.999
        grown = FPGrowth(minSupport=min(support, 1.0)).fit(_able_to_grow(common, threes)).freqItemsets
        larger = grown.where(F.size("items") > 3).select(F.array_sort("items").alias("ingredients"), F.col("freq").alias("recipes"))
        found = found.union(larger.where(often)).checkpoint()
    baskets.unpersist()
    alone = found.where(F.size("ingredients") == 1).select(F.col("ingredients")[0].alias("ingredient"), (F.col("recipes") / total).alias("share"))
    members = found.where(F.size("ingredients") > 1).select("ingredients", "recipes", F.explode("ingredients").alias("ingredient"))
    return members.join(alone, "ingredient").groupBy("ingredients", "recipes").agg(F.product("share").alias("chance")).select(
        "ingredients", "recipes", (F.col("recipes") * 100 / total).alias("pct_recipes"), (F.col("recipes") / total / F.col("chance")).alias("lift")
    )


def recipe_ingredient_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingredient_sets(read_table(spark, tables_dir, "recipes"))
