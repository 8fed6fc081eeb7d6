"""Distribution summaries: the bounded tables behind histograms, box plots, letter-value
plots, interval plots, density curves, scatter grids and point samples.

Each returns a table whose size depends on bins, groups, levels or k -- never on the rows.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.missing import present_double
from parcelframe.operators.joins import broadcast_if_small
from parcelframe.operators.quantiles import exact_quantiles, quantile_map
from parcelframe.session import materialize

# Sub-groups a sampled group is salted into before its top rows are taken.
SAMPLE_SALTS = 64


def bin_range(lo: float, hi: float) -> tuple[float, float]:
    """Histogram range: [lo, hi], widened to lo - 0.5 .. hi + 0.5 when constant."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(value: Column, lo, hi, bins: int) -> Column:
    """Equal-width bin 0..bins-1 of ``value`` in [lo, hi]: left-closed, last bin also right-closed.

    ``lo`` and ``hi`` are numbers or columns.  The index from division is corrected against the
    bin edges lo + i * w so values on an edge land where the edge rule puts them.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    w = (hi_c - lo_c) / F.lit(float(bins))
    i0 = F.floor((value - lo_c) / w).cast("int")
    i1 = (F.when(value < lo_c + i0 * w, i0 - 1)
          .when((value >= lo_c + (i0 + 1) * w) & (i0 < bins - 1), i0 + 1)
          .otherwise(i0))
    return F.when(value.isNotNull(), F.least(F.greatest(i1, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """(bin, lower, upper, count) for equal-width bins between the min and max, empty bins kept."""
    x = present_double(df, value)
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    row = vals.agg(F.min("_x"), F.max("_x")).first()
    spark = df.sparkSession
    if row[0] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = bin_range(row[0], row[1])
    w = (hi - lo) / bins
    counts = vals.groupBy(bin_index(F.col("_x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("upper"),
    )
    return edges.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def box_summary(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """One row: q1, median, q3, whiskers at the furthest values within k * iqr, outlier count."""
    q = quantile_map(df, value, [0.25, 0.5, 0.75])
    spark = df.sparkSession
    schema = ("q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, n_outliers bigint")
    if not q:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    x = present_double(df, value)
    return df.select(x.alias("_x")).where(F.col("_x").isNotNull()).agg(
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).cast("long").alias("n_outliers"),
    )


def letter_values(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """(group..., level, lower, upper): tail quantiles at 2^-(i+1) and 1 - 2^-(i+1) for
    levels 1..depth, depth = max(1, floor(log2 n) - 3) per group of n present values."""
    x = present_double(df, value)
    base = df.select(*group_cols, x.alias("_x")).where(F.col("_x").isNotNull())
    for g in group_cols:
        base = base.where(F.col(g).isNotNull())
    sizes = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    n_max = sizes.agg(F.max("_n")).first()[0]
    if not n_max:
        return df.sparkSession.createDataFrame([], _letter_schema(df, group_cols))
    max_depth = max(1, int(math.floor(math.log2(n_max))) - 3)
    probs = []
    for i in range(1, max_depth + 1):
        probs += [2.0 ** -(i + 1), 1 - 2.0 ** -(i + 1)]
    qs = exact_quantiles(base, "_x", probs, group_cols)
    level_of = F.create_map(*itertools.chain.from_iterable(
        (F.lit(p), F.lit(i // 2 + 1)) for i, p in enumerate(probs)))
    is_low = F.col("p") < 0.5
    levels = qs.select(*group_cols, level_of[F.col("p")].alias("level"), is_low.alias("_low"),
                       "value")
    wide = levels.groupBy(*group_cols, "level").agg(
        F.max(F.when(F.col("_low"), F.col("value"))).alias("lower"),
        F.max(F.when(~F.col("_low"), F.col("value"))).alias("upper"),
    )
    depth = F.greatest(F.lit(1), F.floor(F.log2(F.col("_n"))).cast("int") - 3)
    return wide.join(sizes, on=group_cols, how="inner").where(F.col("level") <= depth).select(
        *group_cols, F.col("level").cast("int"), "lower", "upper"
    )


def _letter_schema(df, group_cols):
    fields = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_cols]
    return ", ".join(fields + ["level int", "lower double", "upper double"])


def rate_by_class(df: DataFrame, group: str, flag: Column, z: float = 1.96) -> DataFrame:
    """(group, n, rate, ci_low, ci_high): mean of a 0/1 flag per group with a normal interval."""
    dtype = df.schema[group].dataType.simpleString()
    g = present_double(df, group) if dtype in ("double", "float") else F.col(group)
    base = df.select(g.alias(group), flag.cast("double").alias("_f")).where(
        F.col(group).isNotNull())
    stats = base.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_f").alias("rate"), F.stddev_samp("_f").alias("_s")
    )
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double")))
    return stats.select(group, "n", "rate", (F.col("rate") - half).alias("ci_low"),
                        (F.col("rate") + half).alias("ci_high"))


def density_by_group(df: DataFrame, value: str, group_cols: list[str],
                     points: int = 100) -> DataFrame:
    """Gaussian kernel density on a ``points`` grid per group (groups with n >= 2 and s > 0).

    Bandwidth h = s * n^(-1/5); the grid runs from min - 2h to max + 2h.  Each group's size and
    spread travel to its distinct values, as one row per group, and every task adds up all grid
    points of the values it holds; only these sums are shuffled.
    """
    x = present_double(df, value)
    base = df.select(*group_cols, x.alias("_x")).where(F.col("_x").isNotNull())
    spread = materialize(base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
    ).where("_n >= 2 and _s > 0").withColumn("_h", F.expr("_s * pow(_n, -0.2D)")).select(
        *group_cols, "_n", "_h", F.expr("_lo - 2 * _h").alias("_first"), F.expr("_hi + 2 * _h").alias("_last"),
        F.expr(f"(_hi - _lo + 4 * _h) / {points - 1}").alias("_step")), "spread")
    values = base.groupBy(*group_cols, "_x").agg(F.count(F.lit(1)).alias("_w"))
    grid = [f"_first + {i} * _step" for i in range(points - 1)] + ["_last"]
    sums = [F.expr(f"sum(_w * exp(-0.5D * pow(({g} - _x) / _h, 2)))").alias(f"_{i}") for i, g in enumerate(grid)]
    figures = ["_n", "_h", "_first", "_last", "_step"]
    cells = ", ".join(f"struct({g} as x, _{i} / (_n * _h * sqrt(2 * pi())) as density)" for i, g in enumerate(grid))
    return values.join(broadcast_if_small(spread), on=group_cols, how="inner").groupBy(*group_cols, *figures).agg(
        *sums).select(*group_cols, F.expr(f"posexplode(array({cells}))")).select(
        *group_cols, F.col("pos").cast("int").alias("point"), "col.x", "col.density")


def joint_bins(df: DataFrame, columns: list[str], group: str, bins: int = 10,
               names: list[str] | None = None) -> DataFrame:
    """(group, one bin per column, count) for every non-empty cell of a grid with ``bins`` bins on
    each axis.

    Rows with all ``columns`` present count, and each axis spans them all, whatever their group.
    A row's bins form one cell number, so any number of axes is counted in one aggregate.
    """
    names = names or [f"{c}_bin" for c in columns]
    if bins ** len(columns) >= 2 ** 63:
        raise ValueError(f"{len(columns)} axes of {bins} bins have more cells than a number can tell apart")
    values = [present_double(df, c).alias(f"_x{i}") for i, c in enumerate(columns)]
    base = df.select(F.col(group), *values).dropna(subset=[f"_x{i}" for i in range(len(columns))])
    ends = base.agg(*[end(f"_x{i}") for i in range(len(columns)) for end in (F.min, F.max)]).first()
    cell = F.lit(0).cast("long")
    for i in range(len(columns)):
        lo, hi = bin_range(ends[2 * i], ends[2 * i + 1]) if ends[0] is not None else (0.0, 1.0)
        cell = cell * bins + bin_index(F.col(f"_x{i}"), lo, hi, bins)
    counts = base.groupBy(group, cell.alias("_cell")).agg(F.count(F.lit(1)).alias("count"))
    axes = [F.pmod(F.expr(f"_cell div {bins ** (len(columns) - 1 - i)}L"), F.lit(bins)).cast("int").alias(name)
            for i, name in enumerate(names)]
    return counts.select(group, *axes, "count")


def scatter_bins(df: DataFrame, x: str, y: str, group: str, bins: int = 10,
                 names: tuple[str, str] = ("x_bin", "y_bin")) -> DataFrame:
    """(group, x_bin, y_bin, count) on a bins x bins grid fitted over all complete rows."""
    return joint_bins(df, [x, y], group, bins, list(names))


def pair_bins(df: DataFrame, columns: list[str], bins: int = 10,
              group: str | None = None) -> DataFrame:
    """(group?, col_a, col_b, bin_a, bin_b, count) for every pair a before b and the diagonal.

    Each pair's bins are fitted on its own complete rows (one aggregate for all pairs, over
    all groups); each row then emits one cell per pair it completes and a single aggregate
    counts them, per ``group`` when given.
    """
    keep = [group] if group else []
    vals = df.select(*keep, *[present_double(df, c).alias(c) for c in columns])
    pairs = [(a, a) for a in columns] + list(itertools.combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.min(F.when(both, F.col(a))), F.max(F.when(both, F.col(a))),
                 F.min(F.when(both, F.col(b))), F.max(F.when(both, F.col(b)))]
    row = vals.agg(*aggs).first()
    cells = []
    for i, (a, b) in enumerate(pairs):
        alo, ahi, blo, bhi = row[4 * i: 4 * i + 4]
        if alo is None:
            continue
        alo, ahi = bin_range(alo, ahi)
        blo, bhi = bin_range(blo, bhi)
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        cells.append(F.when(both, F.struct(
            F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
            bin_index(F.col(a), alo, ahi, bins).alias("bin_a"),
            bin_index(F.col(b), blo, bhi, bins).alias("bin_b"),
        )))
    if not cells:
        return df.sparkSession.createDataFrame(
            [], "col_a string, col_b string, bin_a int, bin_b int, count bigint")
    exploded = vals.select(*keep, F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull()))
                           .alias("_c"))
    return exploded.groupBy(*keep, "_c.col_a", "_c.col_b", "_c.bin_a", "_c.bin_b").agg(
        F.count(F.lit(1)).alias("count"))


def sample_by_group(df: DataFrame, group_cols: list[str], k: int = 50,
                    seed: int = 17) -> DataFrame:
    """Exactly min(k, group rows) rows per group, chosen by a seeded hash of the row.

    Top-k runs in two rounds: first within (group, salt) sub-groups, then over the at most
    k * salts survivors of each group, so a hot group never sorts in one task.  The choice
    depends only on the data.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumn("_h", h).withColumn("_salt", F.pmod(F.col("_h"), F.lit(SAMPLE_SALTS)))
    # Ties on the hash fall back to the row's own values, so the pick depends only on data.
    order = ["_h", *[c for c in cols if c not in group_cols]]
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = keyed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(*group_cols).orderBy(*order, "_r")
    return survivors.withColumn("_r2", F.row_number().over(second)).where(
        F.col("_r2") <= k).drop("_h", "_salt", "_r", "_r2")
