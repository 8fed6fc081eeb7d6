"""Exact global ranks without a single-task sort.

A window with no partition key sends every row to one task.  Instead, rows are dealt out by
ranges of (group, value); a running sum runs within each range, and each range's offset is the
total weight of its group in the ranges before it.  Spark draws the range bounds from a sample
of all partitions; they affect balance only, never the result.

Inputs are weighted rows (value, weight) -- usually distinct values with their counts, so a
value repeated a billion times is still one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.operators.joins import join_null_safe
from parcelframe.session import materialize

BEFORE = "_before"


def with_rank_offsets(
    df: DataFrame, order: list[Column], weight: str, group_cols: list[str] = (),
    out: str = BEFORE, total: str | None = None,
) -> DataFrame:
    """Add ``out``: total weight of the rows ordered strictly before each row in its group.

    ``order`` must be a total order within each group (no ties).  Positions of a row's copies
    are ``out + 1 .. out + weight`` (1-based).  With ``total``, also add the group's whole
    weight.  There are as many ranges as the session has shuffle partitions.
    """
    group_cols = list(group_cols)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as another run of the same plan could draw other range bounds.
    ranged = materialize(
        df.repartitionByRange(ranges, *group_cols, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy(*group_cols, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group_cols, "_range").agg(F.sum(weight).alias("_held"))
    columns = [*group_cols, "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset")]
    if total:
        columns.append(F.sum("_held").over(Window.partitionBy(*group_cols)).cast("long").alias(total))
    local = ranged.withColumn(out, F.coalesce(F.sum(weight).over(within), F.lit(0)))
    return join_null_safe(local, offsets.select(*columns), [*group_cols, "_range"]).withColumn(
        out, (F.col(out) + F.col("_offset")).cast("long")).drop("_offset", "_range")


def rank_distinct(
    counts: DataFrame, value: str, weight: str = "_w", group_cols: list[str] = (), total: str | None = None,
) -> DataFrame:
    """Add ``_before`` (and optionally the group ``total``) to distinct (group, value) rows
    carrying a ``weight`` column."""
    return with_rank_offsets(counts, [F.col(value).asc()], weight, group_cols, total=total)
