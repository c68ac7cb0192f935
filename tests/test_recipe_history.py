"""Recipe versions and ingredient sets: reference SQL, late deliveries, brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tessera.config import run_folder
from tessera.plans import ingredient_sets as i
from tessera.plans import recipe_history as h
from tests.compare import check_against_sql, rows_of

FIELDS = h.RECIPE_SCHEMA


def _row(url, day, name="soup", ingredients=""):
    texts = {"url": url, "name": name, "ingredients": ingredients}
    return (*(texts.get(c) for c in h.TEXTS), dt.date(2020, 5, day))


def test_history_matches_reference_sql(spark, duck, tables_dir):
    check_against_sql(h.recipe_history_job(spark, tables_dir), duck, h.HISTORY_SQL)


def test_late_day_corrects_the_history(spark):
    # Made-up deliveries for the test.
    out = run_folder(spark, "test_history")
    first = [_row("a", 1), _row("a", 5), _row("a", 5, None), _row("b", 2), _row(None, 1), _row("", 1)]
    late = [_row("a", 3, "stew"), _row("a", 3, "stew")]
    short = lambda df: sorted((r["url"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in df.collect())
    assert short(h.add_deliveries(spark.createDataFrame(first, FIELDS), out, 1)) == [("a", "soup", 1, None), ("b", "soup", 2, None)]
    for _ in range(2):
        history = h.add_deliveries(spark.createDataFrame(late, FIELDS), out, 2)
        assert short(history) == [("a", "soup", 1, 3), ("a", "soup", 5, None), ("a", "stew", 3, 5), ("b", "soup", 2, None)]
    assert short(h.catalogue_on(history, "2020-05-04")) == [("a", "stew", 3, 5), ("b", "soup", 2, None)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_ingredient_sets_equal_brute_force(spark):
    # Made-up recipes for the test.
    rng = random.Random(8)
    lines = ["200 g Flour", "2 eggs", "salt", "1 tsp  SALT", "3 cups sugar  cane", "5 ml", "milk"]
    names = {"200 g Flour": "flour", "1 tsp  SALT": "salt", "3 cups sugar  cane": "sugar cane"}
    recipes = [rng.sample(lines, rng.randint(0, 5)) for _ in range(50)]
    got = rows_of(i.ingredient_sets(spark.createDataFrame([_row(f"u{n}", 1, ingredients="\n".join(x)) for n, x in enumerate(recipes)], FIELDS), min_pct=10))
    baskets = [{names.get(x, x) for x in own} for own in recipes if own]
    share = lambda items: sum(set(items) <= b for b in baskets) / len(baskets)
    want = {}
    for size in range(2, 7):
        for items in itertools.combinations(sorted(set().union(*baskets)), size):
            if share(items) >= 0.1 and round(share(items) * len(baskets)) >= 2:
                chance = 1
                for x in items:
                    chance *= share([x])
                want[items] = (round(share(items) * len(baskets)), round(share(items) * 100, 6), round(share(items) / chance, 6))
    assert {tuple(items): (n, round(pct, 6), round(lift, 6)) for items, n, pct, lift in got} == want and want
    assert rows_of(i.ingredient_sets(spark.createDataFrame([], FIELDS))) == []


def test_small_sets_are_counted_without_prefix_trees(spark, monkeypatch):
    # Made-up recipes for the test: repeated, without a url, without ingredients.
    recipes = [("a", "salt\negg"), ("a", "salt\negg"), ("b", "egg\n2 g salt\nmilk\nsalt"), (None, "milk\negg"), ("", "milk\negg"), ("c", None), ("d", " "), ("e", "milk")]
    monkeypatch.setattr(i, "FPGrowth", None)
    got = rows_of(i.ingredient_sets(spark.createDataFrame([_row(url, 1, ingredients=x) for url, x in recipes], FIELDS)))
    assert [(items, n, round(pct, 6), round(lift, 6)) for items, n, pct, lift in got] == [(["egg", "salt"], 2, 66.666667, 1.5)]
