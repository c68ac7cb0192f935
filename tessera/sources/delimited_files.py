"""Headerless delimited text files written and read back by column position.

One row is one line. A backslash, the separator and line breaks inside a
value are written as escapes, so any text survives and the files stay
splittable; ``\\N`` stands for NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
# Characters that can't stand in a value, with the letter that follows a backslash in their place.
ESCAPES = {"\n": "n", "\r": "r"}
SEPARATOR_ESCAPE = "t"


def _written(value: Column, sep: str) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, letter in {sep: SEPARATOR_ESCAPE, **ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL_MARKER))


def _read(text: Column, sep: str) -> Column:
    """The value of a field; a doubled backslash is set aside first, so it can't start an escape."""
    def unescaped(part: Column) -> Column:
        for char, letter in {sep: SEPARATOR_ESCAPE, **ESCAPES}.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    parts = F.transform(F.split(text, r"\\\\", -1), unescaped)
    return F.when(text != NULL_MARKER, F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text))


def write_delimited(df: DataFrame, folder: str, sep: str = "\t") -> None:
    """Write rows as headerless delimited text; all text, NULLs and microseconds survive."""
    line = F.concat_ws(sep, *[_written(F.col(name), sep) for name in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(folder)


def read_by_position(
    spark: SparkSession, folder: str, names: Sequence[str], types: Sequence[str] | None = None, sep: str = "\t"
) -> DataFrame:
    """Read headerless delimited text, naming the columns by position.

    With ``types`` the schema is declared (one pass, exact types). Without
    them Spark infers the types from the files, which costs an extra pass
    over the data; timestamps then come back as session-zone timestamps.
    """
    if types is None:
        options = {"sep": sep, "nullValue": NULL_MARKER, "quote": "", "inferSchema": "true"}
        found = spark.read.options(**options).csv(folder).toDF(*names)
        return found.select(*[_read(F.col(n), sep).alias(n) if kind == "string" else n for n, kind in found.dtypes])
    fields = spark.read.text(folder).select(F.split("value", f"\\Q{sep}\\E", -1).alias("fields"))
    return fields.select(*[_read(F.get("fields", F.lit(i)), sep).cast(kind).alias(name) for i, (name, kind) in enumerate(zip(names, types, strict=True))])
