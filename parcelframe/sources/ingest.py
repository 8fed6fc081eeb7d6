"""Schema-checked ingestion of raw property and estimate tables.

Each ingest job validates its input before anything is written, writes with overwrite so a
rerun replaces the previous output, and returns the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_sale_date
from parcelframe.functions.missing import nan_to_null
from parcelframe.sources.tables import ESTIMATE_COLUMNS, PROPERTY_COLUMNS


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or carries it with another type."""


def validate_schema(df: DataFrame, declared: list[tuple[str, str]]) -> None:
    """Fail when a declared column is missing or has another Spark type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, dtype in declared:
        if name not in actual:
            problems.append(f"missing column {name!r}")
        elif actual[name] != dtype:
            problems.append(f"{name!r} is {actual[name]}, expected {dtype}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def normalize_properties(raw: DataFrame) -> DataFrame:
    """Declared columns in declared order, with NaN turned into NULL in floating columns."""
    validate_schema(raw, PROPERTY_COLUMNS)
    return nan_to_null(raw.select(*[n for n, _ in PROPERTY_COLUMNS]))


def ingest_properties(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Validate raw property records, normalize NaN to NULL, write (overwrite), read back."""
    normalized = normalize_properties(spark.read.parquet(raw_path))
    normalized.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


PARSED, QUARANTINED = "parsed", "quarantine"


def ingest_estimates(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Parse sale-date text into dates and quarantine rows whose text spells no date.

    One pass writes both outcomes into a folder partitioned by ``status``; parsed rows keep
    id, parcelid, logerror and the date, quarantined rows keep their original text.  Returns
    the parsed rows; :func:`read_quarantine` returns the others.
    """
    raw = spark.read.parquet(raw_path)
    validate_schema(raw, ESTIMATE_COLUMNS)
    parsed = parse_sale_date("transactiondate")
    status = F.when(F.col("transactiondate").isNotNull() & parsed.isNull(), F.lit(QUARANTINED)) \
        .otherwise(F.lit(PARSED))
    out = raw.select("id", "parcelid", "logerror", parsed.alias("transactiondate"),
                     F.col("transactiondate").alias("transactiondate_text"), status.alias("status"))
    out.write.mode("overwrite").partitionBy("status").parquet(out_path)
    return read_parsed(spark, out_path)


# Declared, as an empty table has no file to take a schema from.
INGESTED_ESTIMATES = ("id bigint, parcelid bigint, logerror double, transactiondate date, "
                      "transactiondate_text string, status string")


def read_parsed(spark: SparkSession, out_path: str) -> DataFrame:
    written = spark.read.schema(INGESTED_ESTIMATES).parquet(out_path)
    return written.where(F.col("status") == PARSED).select(
        "id", "parcelid", "logerror", "transactiondate")


def read_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    written = spark.read.schema(INGESTED_ESTIMATES).parquet(out_path)
    return written.where(F.col("status") == QUARANTINED).select(
        "id", "parcelid", "logerror", F.col("transactiondate_text").alias("transactiondate"))

