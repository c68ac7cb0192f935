"""The raw card-transaction feed: JSON lines decoded with a declared schema.

Each ``(file_name, line_no, line)`` row holds one text line. Lines are
parsed into Spark's VARIANT type, which keeps the JSON kind of every value
(text, integer, fraction, null, object...). That lets the decoder insist
on exact kinds (a quoted ``"15"`` is not an integer; ``1.5`` is not a
whole epoch second) without any Python in the row path, and sends every
line that fails to the quarantine instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rows import rows_where

CARD_COLUMNS = ["user_id", "card_num", "merchant", "category", "amount", "ts"]
# Why a feed line is quarantined, in order of precedence.
REJECT_REASONS = ["blank", "not_json", "not_object", "missing_field", "wrong_type"]
# JSON kinds reported by the key profile.
KINDS = ["array", "boolean", "fraction", "integer", "null", "object", "string"]


def parsed(lines: DataFrame) -> DataFrame:
    """Add ``_v``: the line as a VARIANT, NULL when it is not one JSON value.

    Surrounding white space is ignored. The parser stops after the first
    value, so the line is parsed inside an object with a key behind it: text
    after the value then breaks the object or adds keys to it.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("line"), F.lit(',"x":0}')))
    value = F.try_variant_get(whole, "$.v", "variant")
    alone = F.schema_of_variant(whole) == F.concat(F.lit("OBJECT<v: "), F.schema_of_variant(value), F.lit(", x: BIGINT>"))
    return lines.withColumn("_v", F.when(alone, value))


def _kind_of(schema: Column) -> Column:
    """The JSON kind of a value from its variant schema string."""
    return (
        F.when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(schema.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$"), "integer")
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "fraction")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
    )


def _field_schema(field: str) -> Column:
    return F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{field}", "variant"))


def _is_object() -> Column:
    return F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))


def decode(lines: DataFrame) -> DataFrame:
    """Typed transactions plus a ``_valid`` flag for every input line.

    Valid: one JSON object; user_id and card_num non-null strings; ts a
    JSON integer; merchant and category strings, null or absent; amount a
    number that fits the column, null or absent. Other keys are ignored. Amounts round half
    away from zero to cents.
    """
    p = parsed(lines)
    s = {f: _field_schema(f) for f in CARD_COLUMNS}
    absent_or_null = {f: s[f].isNull() | (s[f] == "VOID") for f in CARD_COLUMNS}
    v = F.col("_v")
    amount = F.round(F.try_variant_get(v, "$.amount", "decimal(38,18)"), 2).try_cast("decimal(18,2)")
    is_number = s["amount"].startswith("DECIMAL") | s["amount"].isin("BIGINT", "DOUBLE", "FLOAT", "INT")
    valid = (
        _is_object()
        & F.coalesce(s["user_id"] == "STRING", F.lit(False))
        & F.coalesce(s["card_num"] == "STRING", F.lit(False))
        & F.coalesce(s["ts"] == "BIGINT", F.lit(False))
        & (absent_or_null["merchant"] | F.coalesce(s["merchant"] == "STRING", F.lit(False)))
        & (absent_or_null["category"] | F.coalesce(s["category"] == "STRING", F.lit(False)))
        & (absent_or_null["amount"] | (F.coalesce(is_number, F.lit(False)) & amount.isNotNull()))
    )
    required_missing = absent_or_null["user_id"] | absent_or_null["card_num"] | absent_or_null["ts"]
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("line").rlike(r"^\s*$"), "blank")
        .when(F.col("_v").isNull(), "not_json")
        .when(~_is_object(), "not_object")
        .when(required_missing, "missing_field")
        .otherwise("wrong_type")
    )
    return p.select(
        "file_name", "line_no", "line",
        F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(v, "$.card_num", "string").alias("card_num"),
        F.try_variant_get(v, "$.merchant", "string").alias("merchant"),
        F.try_variant_get(v, "$.category", "string").alias("category"),
        amount.alias("amount"),
        F.try_variant_get(v, "$.ts", "bigint").alias("ts"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        reason.alias("_reason"),
    )


def transactions(lines: DataFrame) -> DataFrame:
    """Decoded transactions, one per valid line, repeated lines included."""
    return rows_where(decode(lines), "_valid", ["file_name", "line_no", *CARD_COLUMNS])


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not decode to a valid transaction, copied exactly."""
    flagged = decode(lines).withColumn("_reject", ~F.col("_valid"))
    return rows_where(flagged, "_reject", ["file_name", "line_no", "line"])


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Quarantined lines counted by reason; every reason appears, zero or not.

    'missing_field' is a required field (user_id, card_num, ts) absent or
    null; 'wrong_type' any other field of the wrong JSON kind.
    """
    from tessera.operators.aggregate import checks_to_rows

    wide = decode(lines).agg(*[F.count_if(F.col("_reason") == r).alias(r) for r in REJECT_REASONS])
    return checks_to_rows(wide, REJECT_REASONS).withColumnRenamed("check_name", "reason").withColumnRenamed(
        "rows", "lines"
    )


def key_profile(lines: DataFrame) -> DataFrame:
    """Per top-level key of the object lines: the JSON kinds of its values and how many objects hold it."""
    # Non-objects decode to a NULL map and explode to nothing, so no filter is needed.
    texts = F.from_json("line", "map<string,string>").alias("texts")
    entries = parsed(lines).select(texts, F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("key_name", "val"))
    kind = _kind_of(F.schema_of_variant(F.col("val")))
    # A large number's type doesn't tell how it was written, its text does.
    number = F.when(F.col("texts")[F.col("key_name")].rlike("^-?[0-9]+$"), "integer").otherwise("fraction")
    kinds = entries.select("key_name", F.when(kind.isin("integer", "fraction"), number).otherwise(kind).alias("kind"))
    return kinds.groupBy("key_name").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("lines")
    )
