"""Delimited text lines and the JSON manifest that configures them.

Raw lines arrive as ``(file_name, line_no, line)`` rows, ``line_no`` being
1-based within the file. Fields are split on a delimiter taken literally:
no quoting, escaping or trimming, so a stray quote or a trailing carriage
return stays in its field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of the manifest document, in the order of its three values.
MANIFEST_KEYS = ["input_path", "output_path", "delimiter"]
MANIFEST_COLUMNS = ["input_location", "output_location", "delimiter"]


def manifest_settings(manifest: DataFrame) -> DataFrame:
    """One row of settings from the document with the smallest file_name.

    Values come from the keys ``input_path``, ``output_path`` and
    ``delimiter`` when all three are present, otherwise from the first,
    second and third values in document order. Values are kept exactly.
    """
    doc = manifest.orderBy("file_name").limit(1)
    m = F.from_json(F.col("document"), "map<string,string>")
    named = F.array_contains(F.map_keys(F.col("m")), MANIFEST_KEYS[0])
    for key in MANIFEST_KEYS[1:]:
        named = named & F.array_contains(F.map_keys(F.col("m")), key)
    values = F.map_values(F.col("m"))
    cols = [
        F.when(named, F.col("m")[key]).otherwise(F.get(values, i)).alias(out)
        for i, (key, out) in enumerate(zip(MANIFEST_KEYS, MANIFEST_COLUMNS))
    ]
    return doc.select(m.alias("m")).select(*cols)


def literal_pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(line: Column, delimiter: str) -> Column:
    """All fields of ``line``, empty ones included, split on the literal delimiter."""
    return F.split(line, literal_pattern(delimiter), -1)


def body_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Lines after each file's header."""
    return lines.where(F.col("line_no") > header_lines)


def typed_fields(
    lines: DataFrame,
    delimiter: str,
    names: Sequence[str],
    converters: dict[str, Column] | None = None,
    valid: Column | None = None,
) -> DataFrame:
    """Split each line into ``names`` and flag it valid or not.

    A line is valid when it has exactly ``len(names)`` fields and the
    optional ``valid`` condition (over the raw text fields) holds.
    ``converters`` turn raw text fields into typed columns. The result
    keeps ``file_name``, ``line_no`` and ``line`` and adds ``_valid``.
    """
    parts = split_fields(F.col("line"), delimiter)
    raw = lines.select("file_name", "line_no", "line", parts.alias("_f"))
    fields = raw.select(
        "file_name", "line_no", "line", F.size("_f").alias("_n"),
        *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)],
    )
    ok = F.col("_n") == len(names)
    if valid is not None:
        ok = ok & F.coalesce(valid, F.lit(False))
    typed = [converters[n].alias(n) if converters and n in converters else F.col(n) for n in names]
    return fields.select("file_name", "line_no", "line", *typed, ok.alias("_valid"))
