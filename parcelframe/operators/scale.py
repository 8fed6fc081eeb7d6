"""Column scalers fitted on one table and applied to any other.

Fitting is one aggregate; the fitted model holds one number pair per column, so it is tiny
and is applied as literals inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.missing import present_double


@dataclass(frozen=True)
class StandardModel:
    """Per-column mean and population standard deviation."""

    mean: dict[str, float | None]
    std: dict[str, float | None]

    def transform(self, df: DataFrame, suffix: str | None = None) -> DataFrame:
        """z = (x - mean) / sd, or x - mean when sd is 0; NULL stays NULL.

        With ``suffix`` the scaled values are appended as ``<col><suffix>``; otherwise the
        columns are replaced.
        """
        out = {}
        for c, m in self.mean.items():
            s = self.std[c]
            x = present_double(df, c)
            if m is None:
                z = F.lit(None).cast("double")
            elif s is None or s == 0:
                z = x - F.lit(m)
            else:
                z = (x - F.lit(m)) / F.lit(s)
            out[c + (suffix or "")] = z
        return df.withColumns(out)

    def inverse(self, df: DataFrame) -> DataFrame:
        """x = z * sd + mean (z + mean when sd is 0)."""
        out = {}
        for c, m in self.mean.items():
            s = self.std[c]
            z = F.col(c).cast("double")
            if m is None:
                out[c] = F.lit(None).cast("double")
            elif s is None or s == 0:
                out[c] = z + F.lit(m)
            else:
                out[c] = z * F.lit(s) + F.lit(m)
        return df.withColumns(out)


def fit_standard(df: DataFrame, columns: list[str]) -> StandardModel:
    """Mean and population standard deviation of each column over its present values."""
    aggs = []
    for i, c in enumerate(columns):
        x = present_double(df, c)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return StandardModel(
        {c: row[f"m{i}"] for i, c in enumerate(columns)},
        {c: row[f"s{i}"] for i, c in enumerate(columns)},
    )


@dataclass(frozen=True)
class MinMaxModel:
    """Per-column minimum and maximum."""

    low: dict[str, float | None]
    high: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """(x - min) / (max - min), dividing by 1 when max = min; no clipping."""
        out = {}
        for c, lo in self.low.items():
            hi = self.high[c]
            x = present_double(df, c)
            if lo is None:
                out[c] = F.lit(None).cast("double")
            elif hi == lo:
                out[c] = x - F.lit(lo)
            else:
                out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
        return df.withColumns(out)


def fit_minmax(df: DataFrame, columns: list[str]) -> MinMaxModel:
    aggs = []
    for i, c in enumerate(columns):
        x = present_double(df, c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return MinMaxModel(
        {c: row[f"lo{i}"] for i, c in enumerate(columns)},
        {c: row[f"hi{i}"] for i, c in enumerate(columns)},
    )


def fit_minmax_numeric(train: DataFrame, exclude: list[str] = ()) -> MinMaxModel:
    """Min-max model over every numeric column of ``train`` except ``exclude`` (keys are
    never scaled)."""
    from parcelframe.operators.columns import numeric_columns

    return fit_minmax(train, numeric_columns(train, exclude=list(exclude)))
