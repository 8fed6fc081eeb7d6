"""Table profiles: shape and types, describe statistics, counts, crosstabs, orderings.

Moments and exact quartiles of many columns come from aggregates that read a few columns side by
side, however many rows there are.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.labels import percent
from parcelframe.functions.missing import missing_flag, present_double, present_value
from parcelframe.operators.quantiles import column_quantiles, exact_quantiles
from parcelframe.operators.split import expand_weights
from parcelframe.operators.ranks import BEFORE, with_rank_offsets

DESCRIBE_STATS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
# Columns whose figures one aggregate computes, and aggregates that run side by side.
COLUMNS_AT_ONCE = 6
JOBS_AT_ONCE = 8
_QUARTILES = {0.25: "25%", 0.5: "50%", 0.75: "75%"}


def table_info(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_missing, total_rows) for every column: one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(~missing_flag(df, c)).alias(f"p{i}") for i, c in enumerate(df.columns)
    ]
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', p{i}" for i, f in enumerate(df.schema.fields)
    )
    return df.agg(*aggs).selectExpr(
        f"stack({len(df.columns)}, {stack}) AS (column_name, data_type, non_missing)",
        "_rows AS total_rows",
    ).select("column_name", "data_type", F.col("non_missing").cast("long"),
             F.col("total_rows").cast("long"))


def describe_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, statistic, value) with count, mean, std, min, 25%, 50%, 75%, max.

    Columns are read a few at a time, side by side, so that each aggregate stays small enough to
    be compiled; a columnar table is still read once per pass.
    """
    def figures(part: list[str]) -> list[tuple]:
        x = {c: present_double(df, c) for c in part}
        row = df.agg(*[f(x[c]) for c in part for f in (F.count, F.avg, F.stddev_samp, F.min, F.max)]).first()
        quart = column_quantiles(df, part, list(_QUARTILES))
        return [(c, float(row[5 * i]), *row[5 * i + 1:5 * i + 5], *[quart[c].get(p) for p in _QUARTILES])
                for i, c in enumerate(part)]

    with ThreadPool(JOBS_AT_ONCE) as pool:
        parts = pool.map(figures, [columns[i:i + COLUMNS_AT_ONCE] for i in range(0, len(columns), COLUMNS_AT_ONCE)])
    joined = df.sparkSession.createDataFrame(
        [row for part in parts for row in part],
        "column_name string, n double, a double, s double, lo double, hi double, q25 double, q50 double, q75 double")
    stats = F.array(
        *[F.struct(F.lit(name).alias("statistic"), expr.alias("value")) for name, expr in [
            ("count", F.col("n")), ("mean", F.col("a")), ("std", F.col("s")),
            ("min", F.col("lo")), ("25%", F.col("q25")), ("50%", F.col("q50")),
            ("75%", F.col("q75")), ("max", F.col("hi")),
        ]]
    )
    return joined.select("column_name", F.explode(stats).alias("_s")).select(
        "column_name", "_s.statistic", "_s.value"
    )


def describe_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, statistic, value): describe statistics of ``value`` per present group value."""
    g = present_value(df, group).alias(group)
    x = present_double(df, value)
    base = df.select(g, x.alias("_x")).where(F.col(group).isNotNull())
    moments = base.groupBy(group).agg(
        F.count("_x").cast("double").alias("n"), F.avg("_x").alias("a"),
        F.stddev_samp("_x").alias("s"), F.min("_x").alias("lo"), F.max("_x").alias("hi"),
    )
    quart = exact_quantiles(base, "_x", list(_QUARTILES), [group])
    qwide = quart.groupBy(group).agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(f"q{int(p * 100)}")
          for p in _QUARTILES]
    )
    joined = moments.join(qwide, on=group, how="left")
    stats = F.array(
        *[F.struct(F.lit(name).alias("statistic"), expr.alias("value")) for name, expr in [
            ("count", F.col("n")), ("mean", F.col("a")), ("std", F.col("s")),
            ("min", F.col("lo")), ("25%", F.col("q25")), ("50%", F.col("q50")),
            ("75%", F.col("q75")), ("max", F.col("hi")),
        ]]
    )
    return joined.select(group, F.explode(stats).alias("_s")).select(
        group, "_s.statistic", "_s.value"
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Row count per combination of values; missing (NULL or NaN) forms its own group."""
    keys = [present_value(df, c).alias(c) for c in columns]
    return df.select(*keys).groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values exactly as stored."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def frequency_table(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """(label, count, percent): count per non-null value, percent of non-null rows to 2 places."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(label)).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = df.where(F.col(column).isNotNull()).count()
    return counts.select(label, "count", percent(F.col("count"), F.lit(total)).alias("percent"))


def whole_number_text(col) -> F.Column:
    """Doubles as text without a trailing '.0' when whole; other types as their text."""
    return F.when(
        (F.floor(col) == col) & (F.abs(col) < F.lit(1e15)), col.cast("long").cast("string")
    ).otherwise(col.cast("string"))


def label_text(df: DataFrame, column: str) -> F.Column:
    dtype = df.schema[column].dataType
    c = present_value(df, column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return whole_number_text(c)
    return c.cast("string")


def crosstab(df: DataFrame, row: str, col: str, margins: bool = True,
             all_label: str = "All") -> DataFrame:
    """Zero-filled long crosstab (row_label, col_label, count) with optional 'All' margins.

    Rows missing either variable are left out.  Every row label meets every column label, as
    the result has one row per pair.
    """
    base = df.select(label_text(df, row).alias("row_label"), label_text(df, col).alias("col_label")).where(
        F.col("row_label").isNotNull() & F.col("col_label").isNotNull()
    )
    counts = base.groupBy("row_label", "col_label").agg(F.count(F.lit(1)).alias("count"))
    cells = counts.select("row_label").distinct().crossJoin(counts.select("col_label").distinct()).join(
        counts, ["row_label", "col_label"], "left").select(
        "row_label", "col_label", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    if not margins:
        return cells
    everything = F.lit(all_label)
    total = F.sum("count").cast("long").alias("count")
    return cells.unionByName(
        counts.groupBy("row_label").agg(total).withColumn("col_label", everything)).unionByName(
        counts.groupBy("col_label").agg(total).withColumn("row_label", everything)).unionByName(
        counts.agg(total).where("count is not null").withColumn("row_label", everything)
        .withColumn("col_label", everything))


def group_means(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Mean of each column's present values per group value (NULL when none)."""
    return df.groupBy(group).agg(*[F.avg(present_double(df, c)).alias(c) for c in columns])


def sort_positions(df: DataFrame, value: str, key: str, columns: list[str]) -> DataFrame:
    """Number rows 1..n by ``value`` ascending (missing last), then ``key``.

    Exact copies share (value, key), so they are counted together and take consecutive
    positions.  Positions come from distributed ranks, so no single task sorts the table.
    """
    v = present_double(df, value)
    grouped = df.select(*columns, v.alias("_v")).groupBy(*columns, "_v").agg(
        F.count(F.lit(1)).alias("_w")
    )
    ranked = with_rank_offsets(grouped, [F.col("_v").asc_nulls_last(), F.col(key).asc()], "_w")
    copies = expand_weights(ranked, "_w", index="_i")
    return copies.select(
        (F.col(BEFORE) + F.col("_i")).alias("position"), *columns,
    )


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)
