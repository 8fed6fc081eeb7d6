"""Missing-data reports, sparse column and row drops, and fills.

Every report is one pass over the table: per-column missing counts are a single aggregate of
``count_if`` expressions, and per-row counts are a sum of flags computed in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.missing import is_floating, missing_flag, present_double


def missing_by_column(df: DataFrame) -> DataFrame:
    """(column_name, num_rows_missing, pct_rows_missing) for every column, in table order."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing_flag(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"{i}, '{c}', m{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) AS (_pos, column_name, n)")
    return long.select(
        "column_name",
        F.col("n").cast("long").alias("num_rows_missing"),
        (F.col("n") * 100.0 / F.col("_rows")).alias("pct_rows_missing"),
    )


def sparse_columns(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Columns whose missing share (percent) is strictly above ``threshold_pct``."""
    return missing_by_column(df).where(F.col("pct_rows_missing") > F.lit(threshold_pct)).select(
        "column_name", "pct_rows_missing"
    )


def missing_count(df: DataFrame, columns: list[str] | None = None):
    """Column expression: number of missing values among ``columns`` (all by default)."""
    names = columns if columns is not None else df.columns
    total = F.lit(0)
    for c in names:
        total = total + missing_flag(df, c).cast("int")
    return total


def missing_by_row(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per input row: keys, missing-column count and percent, and rows sharing that count.

    The share table has at most (columns + 1) rows, so it is broadcast back to the rows.
    """
    ncols = len(df.columns)
    rows = df.select(*keys, missing_count(df).cast("int").alias("num_cols_missing"))
    shares = rows.groupBy("num_cols_missing").agg(F.count(F.lit(1)).alias("num_rows"))
    return rows.join(F.broadcast(shares), on="num_cols_missing", how="inner").select(
        *keys,
        "num_cols_missing",
        (F.col("num_cols_missing") * 100.0 / ncols).alias("pct_cols_missing"),
        "num_rows",
    )


def missing_row_summary(df: DataFrame) -> DataFrame:
    """One row per distinct count of missing columns with its percent and number of rows."""
    ncols = len(df.columns)
    return (
        df.select(missing_count(df).cast("int").alias("num_cols_missing"))
        .groupBy("num_cols_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .select(
            "num_cols_missing",
            (F.col("num_cols_missing") * 100.0 / ncols).alias("pct_cols_missing"),
            "num_rows",
        )
    )


def missing_mask(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per row: keys, names of its missing columns in table order, and whether any is missing."""
    names = F.array(*[F.when(missing_flag(df, c), F.lit(c)) for c in df.columns])
    listed = F.filter(names, lambda x: x.isNotNull())
    return df.select(*keys, listed.alias("missing_columns")).withColumn(
        "any_missing", F.size("missing_columns") > 0
    )


def _present_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column count of present values, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~missing_flag(df, c)).alias(f"p{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs).first()
    return int(row["_rows"]), {c: int(row[f"p{i}"]) for i, c in enumerate(df.columns)}


def present_columns(df: DataFrame, columns: list[str]) -> Column:
    """How many of ``columns`` have a value in each row."""
    return sum(((~missing_flag(df, c)).cast("int") for c in columns), F.lit(0)).cast("double")


def _keep_rows(df: DataFrame, keys: list[str], kept: list[str], min_present: float) -> DataFrame:
    return df.where(present_columns(df, kept) >= F.lit(float(min_present))).select(
        *keys, *[c for c in kept if c not in keys])


def dense_columns(df: DataFrame, max_missing_col: float = 0.5, max_missing_row: float = 0.7,
                  keys: list[str] = ()) -> tuple[list[str], float]:
    """The columns that :func:`drop_sparse_allowed` keeps, and the values a row must have in them."""
    counted = df.drop(*keys) if keys else df
    rows, present = _present_counts(counted)
    kept = [c for c in counted.columns if present[c] >= (1 - max_missing_col) * rows]
    return kept, (1 - max_missing_row) * len(kept)


def drop_sparse_allowed(df: DataFrame, max_missing_col: float = 0.5,
                        max_missing_row: float = 0.7, keys: list[str] = ()) -> DataFrame:
    """Keep columns with at least (1 - pc) * rows values, then rows with at least
    (1 - pr) * kept-columns values; both products in IEEE double arithmetic.

    ``keys`` are always kept and are not counted as columns.
    """
    keys = list(keys)
    return _keep_rows(df, keys, *dense_columns(df, max_missing_col, max_missing_row, keys))


def drop_sparse_required(df: DataFrame, min_present_col: float = 0.5,
                         min_present_row: float = 0.7, keys: list[str] = ()) -> DataFrame:
    """Keep columns with at least round(rc * rows) values, then rows with at least
    round(rr * kept columns) values; rounding is half-to-even.

    ``keys`` are always kept and are not counted as columns.
    """
    keys = list(keys)
    counted = df.drop(*keys) if keys else df
    rows, present = _present_counts(counted)
    col_need = round(min_present_col * rows)
    kept = [c for c in counted.columns if present[c] >= col_need]
    return _keep_rows(df, keys, kept, round(min_present_row * len(kept)))


def drop_incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with no missing value among ``columns`` (all by default)."""
    names = columns if columns is not None else df.columns
    cond = F.lit(True)
    for c in names:
        cond = cond & ~missing_flag(df, c)
    return df.where(cond)


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace missing values (NULL, or NaN in floating columns) by one constant per column."""
    out = {}
    for c, v in values.items():
        dtype = df.schema[c].dataType
        out[c] = F.when(missing_flag(df, c), F.lit(v).cast(dtype)).otherwise(F.col(c))
    return df.withColumns(out)


def fill_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill missing values with each column's exact median over its present values.

    All medians come from the same passes over the table and are pasted in as constants.  A
    column with no present value stays missing.  Integer columns are widened to double.
    """
    from parcelframe.operators.quantiles import column_quantiles

    fills = {c: q[0.5] for c, q in column_quantiles(df, columns, [0.5]).items() if q}
    out = {}
    for c in columns:
        col = F.col(c) if is_floating(df.schema[c].dataType) else F.col(c).cast("double")
        if c in fills:
            col = F.when(missing_flag(df, c), F.lit(fills[c])).otherwise(col)
        out[c] = col
    return df.withColumns(out)
