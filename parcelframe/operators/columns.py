"""Projection helpers: typed selection, validated drops, renames, wide-to-long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns, failing on names the table does not have (Spark ignores them silently)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def select_by_type(df: DataFrame, kind: str = "string", keep: list[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the text columns (``kind='string'``), numeric ones, or the non-text rest."""
    if kind == "string":
        chosen = string_columns(df)
    elif kind == "numeric":
        chosen = numeric_columns(df)
    elif kind == "non_string":
        chosen = [c for c in df.columns if c not in string_columns(df)]
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    keep = list(keep)
    return df.select(*keep, *[c for c in chosen if c not in keep])


def unpivot_measures(
    df: DataFrame, ids: list[str], measures: list[str],
    name: str = "measurement", value: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and measure, missing values kept as NULL."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(ids, measures, name, value)
