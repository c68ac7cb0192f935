"""Recipe durations, bands and files: reference SQL at sf0.01 and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.durations import duration_seconds
from tessera.plans import recipes as r
from tests.compare import check_against_sql, rows_of

SQL_CASES = [
    (r.recipes_required_fields, r.REQUIRED_FIELDS_SQL),
    (r.recipe_duration_seconds, r.DURATION_SECONDS_SQL),
    (r.recipe_duration_errors, r.DURATION_ERRORS_SQL),
    (r.recipe_difficulty, r.DIFFICULTY_SQL),
    (r.recipe_difficulty_summary, r.DIFFICULTY_SUMMARY_SQL),
    (r.recipe_difficulty_strict, r.DIFFICULTY_STRICT_SQL),
    (r.recipes_json_roundtrip, r.ALL_RECIPES_SQL),
    (r.recipes_day_layout, r.DAY_LAYOUT_SQL),
]


@pytest.mark.parametrize("run,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, duck, tables_dir, run, sql):
    check_against_sql(run(spark, tables_dir), duck, sql)


EXAMPLES = [
    ("PT15M", 900), ("PT1H30M", 5400), ("P1DT2H", 93600), ("P1W", 604800),
    ("PT0.5H", 1800), ("PT0,5H", 1800), ("PT1.9S", 1), ("-PT1.9S", -1), ("PT0S", 0),
    ("+PT1M", 60), ("PT2700S", 2700), ("P2D", 172800),
    ("PT99999999999999S", 99999999999999), ("PT0.00027777777778H", 1), ("PT0.0166666666667M", 1), ("P0.00001157407408D", 1),
    ("PT0.5M29.5S", 59), ("PT0.3333333333H0.3333333333S", 1200), ("-P1.5W", -907200), ("PT9223372036854775808S", None),
    ("PT", None), ("P", None), ("P1M", None), ("P1Y", None), ("15 min", None), ("pt5m", None),
    (" PT5M", None), ("PT1H30", None), ("PT5M ", None), ("PTM", None), ("PT1M1H", None),
]


def test_duration_examples(spark):
    df = spark.createDataFrame([(t,) for t, _ in EXAMPLES], "t string")
    got = [x[0] for x in df.select(duration_seconds(F.col("t"))).collect()]
    assert got == [s for _, s in EXAMPLES]


def test_band_edges(spark):
    rows = [(f"u{i}", dt.date(2020, 5, 1), c, p, "", "", "", "", "", "") for i, (c, p) in enumerate(
        [("PT30M", "PT0S"), ("PT30M", "PT30S"), ("PT1H", "PT0S"), ("PT1H", "PT1M"), ("PT1H", "PT"), ("", "PT1M")])]
    df = spark.createDataFrame(rows, "url string, batch_date date, cookTime string, prepTime string, "
                               "datePublished string, description string, image string, ingredients string, "
                               "name string, recipeYield string")
    got = {x[0]: x[5] for x in rows_of(r.difficulty(df))}
    assert got == {"u0": "easy", "u1": "Medium", "u2": "Medium", "u3": "Hard", "u4": None}
    strict = {x[0]: x[5] for x in rows_of(r.difficulty(df, inclusive=False))}
    assert strict == {"u0": "Medium", "u1": "Medium", "u2": "Hard", "u3": "Hard", "u4": None}


def test_quantiles_within_tolerance(spark, duck, tables_dir):
    got = {x[0]: (x[1], x[2]) for x in rows_of(r.recipe_total_minutes_quantiles(spark, tables_dir))}
    exact = duck.execute(f"""
        WITH d AS (SELECT difficulty, total_minutes,
                          cume_dist() OVER (PARTITION BY difficulty ORDER BY total_minutes) AS cd
                   FROM ({r.DIFFICULTY_SQL}) WHERE difficulty IS NOT NULL)
        SELECT difficulty, min(total_minutes) FILTER (WHERE cd >= 0.5), min(total_minutes) FILTER (WHERE cd >= 0.9)
        FROM d GROUP BY difficulty""").fetchall()
    assert set(got) == {x[0] for x in exact}
    for band, p50, p90 in exact:
        assert got[band][0] == pytest.approx(p50, rel=0.05) and got[band][1] == pytest.approx(p90, rel=0.05)


def test_normalize_durations_modes(spark):
    from tessera.functions.durations import normalize_durations

    df = spark.createDataFrame([("PT1H", "PT5M"), ("PT", None)], "a string, b string")
    got = {r[0]: (r[2], r[3]) for r in rows_of(normalize_durations(df, ["a", "b"]))}
    assert got == {"PT1H": (3600, 300), "PT": (None, None)}
    with pytest.raises(Exception, match="not an ISO-8601 duration"):
        normalize_durations(df, ["a"], strict=True).collect()

    def minutes_only(text):
        return int(text[2:-1]) * 60 if text.startswith("PT") and text.endswith("M") else None

    custom = rows_of(normalize_durations(df, ["b"], parse=minutes_only).orderBy("b"))
    assert sorted(r[2] for r in custom if r[2] is not None) == [300]


def test_loose_durations(spark, tables_dir):
    cases = {"15 min": 900, "pt5m": 300, "PT1H30": 5400, "P1M": None, "1 hour 2,5 minutes": 3750, "PT": None, "soon": None, "5": None, "3 months": None, "PT5S3": None}
    assert {text: r.loose_seconds(text) for text in cases} == cases
    got = rows_of(r.recipe_duration_repairs(spark, tables_dir))
    assert len(got) == r.recipe_duration_errors(spark, tables_dir).count() and any(x[-2] or x[-1] for x in got)
