"""Missing-value tests.

A value is missing when it is SQL NULL, or NaN in a floating column.  Spark treats NaN as an
ordinary value, so every operator that counts, skips or fills missing values goes through
these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(col: str | Column, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN for a floating type; never NULL itself."""
    c = F.col(col) if isinstance(col, str) else col
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(col: str | Column, dtype: T.DataType) -> Column:
    return ~is_missing(col, dtype)


def missing_flag(df: DataFrame, name: str) -> Column:
    """``is_missing`` for a column of ``df`` looked up by name."""
    return is_missing(name, df.schema[name].dataType)


def present_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it like NULL."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if is_floating(f.dataType)
    ]
    if not names:
        return df
    return df.withColumns({n: present_value(df, n).alias(n) for n in names})


def present_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN as NULL."""
    return present_value(df, name).cast("double")
