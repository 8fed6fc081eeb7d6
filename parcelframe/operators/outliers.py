"""Tukey-fence outlier bounds and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.missing import missing_flag
from parcelframe.operators.quantiles import quantile_map


def quartiles(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    q = quantile_map(df, column, [0.25, 0.75])
    return q.get(0.25), q.get(0.75)


def iqr_bounds(df: DataFrame, column: str, multipliers: list[float] = (1.5, 3.0)) -> DataFrame:
    """(multiplier, upper_bound, lower_bound) per multiplier, upper fence first."""
    q1, q3 = quartiles(df, column)
    spark = df.sparkSession
    rows = []
    for m in multipliers:
        if q1 is None:
            rows.append((float(m), None, None))
        else:
            iqr = q3 - q1
            rows.append((float(m), q3 + m * iqr, q1 - m * iqr))
    return spark.createDataFrame(rows, "multiplier double, upper_bound double, lower_bound double")


def filter_below_upper(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Keep rows whose value is present and strictly below q3 + k * iqr."""
    q1, q3 = quartiles(df, column)
    if q1 is None:
        return df.where(F.lit(False))
    upper = q3 + k * (q3 - q1)
    return df.where(~missing_flag(df, column) & (F.col(column) < F.lit(upper)))


def filter_iqr_columns(df: DataFrame, columns: list[str], k: float = 1.5,
                       bounds_from: str | None = None) -> DataFrame:
    """Remove outliers column by column with strict two-sided fences.

    Each column's fences are fitted on the rows that survived the previous columns.  A row
    whose value is missing is dropped, and when iqr is 0 no row survives.  With
    ``bounds_from``, every column is filtered with fences fitted on that one column instead
    of its own quartiles.
    """
    out = df
    for c in columns:
        q1, q3 = quartiles(out, bounds_from or c)
        if q1 is None:
            return out.where(F.lit(False))
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
        out = out.where(~missing_flag(out, c) & (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi)))
    return out
