"""Headed CSV snapshots that read back to the exact rows that were saved.

The writer and reader agree on every choice that could change a value: NULL is spelled
``\\N`` while an empty string is written as a quoted empty field, backslashes and line breaks in
text are written as escapes (so no text is spelled ``\\N``, and each row is one line),
surrounding spaces are kept, quotes are doubled, NaN is spelled ``NaN``, and doubles are
written in a form that parses back to the same value.  The reader applies the declared
schema instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing what was there."""
    _map_text(df, _escape).write.mode("overwrite").options(**_OPTIONS).csv(path)


def _map_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def _escape(text: Column) -> Column:
    for sign, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    # What stands between two escaped backslashes can only hold escaped line breaks.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot folder with its declared schema."""
    rows = spark.read.options(**_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)
    return _map_text(rows, _unescape)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    write_csv_snapshot(df, path)
    return read_csv_snapshot(df.sparkSession, path, df.schema)
