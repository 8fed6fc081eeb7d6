"""Derived features: recodes, ages, integer casts, quantile labels, indicator columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.missing import is_floating, missing_flag
from parcelframe.operators.quantiles import quantile_map

def recode_values(col: str | Column, mapping: dict, default) -> Column:
    """Map listed codes to new values; anything else, missing included, takes ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, value in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def derive_age(df: DataFrame, year_col: str, as_of_year: int = 2021) -> Column:
    """``as_of_year`` minus the year column; NULL or NaN year gives NULL."""
    return F.when(~missing_flag(df, year_col), F.lit(float(as_of_year)) - F.col(year_col))


def cast_integers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to 64-bit integers truncating toward zero; NULL, NaN or overflow give NULL."""
    out = {}
    for c in columns:
        if is_floating(df.schema[c].dataType):
            out[c] = F.when(~F.isnan(c), F.col(c).try_cast("long"))
        else:
            out[c] = F.col(c).try_cast("long")
    return df.withColumns(out)


def quantile_edges(df: DataFrame, column: str, q: int = 4) -> list[float]:
    """Edges min, interior quantiles and max over present values; fails if two coincide."""
    probs = [i / q for i in range(q + 1)]
    qs = quantile_map(df, column, probs)
    edges = [qs.get(p) for p in probs]
    if any(e is None for e in edges):
        raise ValueError(f"no present values in {column!r}")
    if len(set(edges)) < len(edges):
        raise ValueError(f"bin edges must be unique: {edges}")
    return edges


def quantile_label(column: str, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bin labels: the first bin also holds the minimum; NULL stays NULL."""
    c = F.col(column)
    expr = None
    for edge, label in zip(edges[1:-1], labels[:-1]):
        cond = c <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])
    return F.when(c.isNotNull() & ~F.isnan(c), expr)


def quantile_bins(df: DataFrame, column: str, out: str, q: int = 4,
                  labels: list[str] | None = None) -> DataFrame:
    """Label each row with its quantile bin q1..q<q> (right-closed); fails on duplicate edges."""
    labels = labels or [f"q{i + 1}" for i in range(q)]
    edges = quantile_edges(df, column, q)
    return df.withColumn(out, quantile_label(column, edges, labels))


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def one_hot_map(df: DataFrame, column: str, out: str = "dummies",
                drop_first: bool = True) -> DataFrame:
    """Indicator map over sorted levels (first dropped): level -> 1 if equal else 0.

    A missing value gives all zeros.
    """
    levels = distinct_levels(df, column)
    if drop_first:
        levels = levels[1:]
    if not levels:
        return df.withColumn(out, F.create_map().cast("map<string,int>"))
    keys = F.array(*[F.lit(level) for level in levels])
    return df.withColumn(out, F.map_from_arrays(keys, F.transform(
        keys, lambda level: F.coalesce((F.col(column) == level).cast("int"), F.lit(0)))))


def male_flag(col: str = "gender") -> Column:
    """1 when the text, trimmed and ignoring case, is 'male'; else 0 (missing included)."""
    return F.coalesce((F.lower(F.trim(F.col(col))) == F.lit("male")).cast("int"), F.lit(0))


def high_score_flag(col: str = "spending_score", threshold: float = 50) -> Column:
    """1 when the score is above ``threshold``; else 0 (missing included)."""
    return F.coalesce((F.col(col) > F.lit(threshold)).cast("int"), F.lit(0))
