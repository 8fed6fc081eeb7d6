"""Hypothesis tests and correlation.

Counts, rank sums and moments are Spark aggregates over the full data; only the final
statistic (a handful of numbers) reaches the driver to become a p-value.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.missing import present_double
from parcelframe.functions.special import chi2_sf, normal_sf, t_two_sided
from parcelframe.operators.ranks import BEFORE, rank_distinct


def contingency_cells(df: DataFrame, a: str, b: str) -> DataFrame:
    """(a, b, observed, expected) for every pair of values seen in each variable.

    Every row total meets every column total, as the result has one row per pair; pairs that
    never occur have observed 0.  expected = row total * column total / n.
    """
    counts = df.select(a, b).where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(
        F.count(F.lit(1)).alias("observed"))
    rows = counts.groupBy(a).agg(F.sum("observed").alias("_row"))
    columns = counts.groupBy(b).agg(F.sum("observed").alias("_column"))
    n = counts.agg(F.sum("observed")).first()[0] or 1
    return rows.crossJoin(columns).join(counts, [a, b], "left").select(
        a, b, F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
        (F.col("_row").cast("double") * F.col("_column") / F.lit(float(n))).alias("expected"))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row (statistic, p_value, dof): independence test with Yates' correction at dof 1."""
    cells = contingency_cells(df, a, b)
    row = cells.agg(
        F.countDistinct(a).alias("r"), F.countDistinct(b).alias("c"),
        F.sum(F.pow(F.col("observed") - F.col("expected"), 2) / F.col("expected")).alias("raw"),
        F.sum(F.pow(F.abs(F.col("observed") - F.col("expected"))
                    - F.least(F.lit(0.5), F.abs(F.col("observed") - F.col("expected"))), 2)
              / F.col("expected")).alias("yates"),
    ).first()
    dof = (int(row["r"]) - 1) * (int(row["c"]) - 1)
    stat = row["yates"] if dof == 1 else row["raw"]
    p = chi2_sf(stat, dof) if stat is not None and dof > 0 else None
    return df.sparkSession.createDataFrame(
        [(None if stat is None else float(stat), p, dof)],
        "statistic double, p_value double, dof bigint",
    )


def mann_whitney(df: DataFrame, value: str, group: str,
                 alternative: str = "two-sided") -> DataFrame:
    """Rank-sum test of group 0 against group 1, tie- and continuity-corrected.

    ``alternative`` is 'two-sided', 'less' (group 0 tends to be smaller) or 'greater'.

    One row (n0, n1, u, sigma, z, p_value).  Midranks come from distributed ranks of the
    distinct values, so ties are exact and no global sort is needed.
    """
    base = df.select(present_double(df, value).alias("_v"), F.col(group).alias("_g")).where(
        F.col("_v").isNotNull() & F.col("_g").isin(0, 1)
    )
    counts = base.groupBy("_v").agg(
        F.count(F.lit(1)).alias("_w"), F.count_if(F.col("_g") == 0).alias("_c0")
    )
    ranked = rank_distinct(counts, "_v", "_w")
    t = F.col("_w").cast("double")
    mid = F.col(BEFORE).cast("double") + (t + 1.0) / 2.0
    row = ranked.agg(
        F.sum("_w").alias("n"), F.sum("_c0").alias("n0"),
        F.sum(F.col("_c0").cast("double") * mid).alias("r0"),
        F.sum(t * t * t - t).alias("ties"),
    ).first()
    n = int(row["n"] or 0)
    n0 = int(row["n0"] or 0)
    n1 = n - n0
    if n0 == 0 or n1 == 0:
        u = sigma = z = p = None
    else:
        u = float(row["r0"]) - n0 * (n0 + 1) / 2.0
        var = n0 * n1 / 12.0 * ((n + 1) - float(row["ties"]) / (n * (n - 1.0)))
        sigma = math.sqrt(var) if var > 0 else 0.0
        if sigma > 0 and alternative == "two-sided":
            z = (abs(u - n0 * n1 / 2.0) - 0.5) / sigma
            p = min(1.0, 2.0 * normal_sf(z))
        elif sigma > 0 and alternative == "greater":
            z = (u - n0 * n1 / 2.0 - 0.5) / sigma
            p = normal_sf(z)
        elif sigma > 0 and alternative == "less":
            z = (u - n0 * n1 / 2.0 + 0.5) / sigma
            p = 1.0 - normal_sf(z)
        elif sigma > 0:
            raise ValueError(f"unknown alternative {alternative!r}")
        else:
            z = p = None
    return df.sparkSession.createDataFrame(
        [(n0, n1, u, sigma, z, p)],
        "n0 bigint, n1 bigint, u double, sigma double, z double, p_value double",
    )


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row (n, rho, p_value): Pearson correlation of midranks over complete pairs."""
    pairs = df.select(present_double(df, x).alias("_x"), present_double(df, y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    return grouped_spearman(pairs, "_x", "_y", [])


def pearson(x, y):
    """Pearson correlation aggregate over rows where both are non-null; NULL (not an error)
    when either side is constant or fewer than 2 rows remain."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((F.count(xs) >= 2) & r.isNotNull(), clamped)


def grouped_spearman(pairs: DataFrame, x: str, y: str, group_cols: list[str]) -> DataFrame:
    """(group..., n, rho, p_value): Spearman correlation per group of complete pairs.

    Equal pairs are counted first, so a frequent value joins its rank once for each value it
    occurs with, not once per row.  p-values are computed on the driver from each group's
    (n, rho).
    """
    group_cols = list(group_cols)
    cells = pairs.groupBy(*group_cols, x, y).agg(F.count(F.lit(1)).alias("_pairs"))

    def ranks(col):
        """Each value's midrank less the mean rank, (n + 1) / 2."""
        counts = cells.groupBy(*group_cols, col).agg(F.sum("_pairs").alias("_w"))
        ranked = rank_distinct(counts, col, "_w", group_cols, total="_n")
        return ranked.select(*group_cols, col, (
            F.col(BEFORE) + (F.col("_w") - F.col("_n")) / 2.0).alias(f"_r{col}"))

    joined = cells.join(ranks(x), on=[*group_cols, x]).join(ranks(y), on=[*group_cols, y])
    w, rx, ry = F.col("_pairs"), F.col(f"_r{x}"), F.col(f"_r{y}")
    r = F.try_divide(F.sum(w * rx * ry), F.sqrt(F.sum(w * rx * rx)) * F.sqrt(F.sum(w * ry * ry)))
    rows = joined.groupBy(*group_cols).agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("rho")).collect()
    out = []
    for r in rows:
        n, rho = int(r["n"]), r["rho"]
        p = None
        if rho is not None and n > 2:
            p = 0.0 if abs(rho) >= 1.0 else t_two_sided(
                rho * math.sqrt((n - 2) / (1 - rho * rho)), n - 2)
        out.append((*[r[g] for g in group_cols], n, rho, p))
    fields = [f"`{g}` {pairs.schema[g].dataType.simpleString()}" for g in group_cols]
    return pairs.sparkSession.createDataFrame(
        out, ", ".join(fields + ["n bigint", "rho double", "p_value double"]))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair: pairwise-complete Pearson correlation.

    One aggregate covers all unordered pairs; NULL when a column is constant on the rows
    used or fewer than 2 rows remain.  The diagonal is exactly 1 unless NULL.
    """
    vals = df.select(*[present_double(df, c).alias(c) for c in columns])
    aggs, pairs = [], []
    for i, (a, b) in enumerate(itertools.combinations(columns, 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs.append(pearson(xa, xb).alias(f"r{i}"))
        pairs.append((a, b, f"r{i}"))
    for j, c in enumerate(columns):
        aggs.append(F.when((F.count(c) >= 2) & (F.stddev_pop(c) > 0), F.lit(1.0))
                    .alias(f"d{j}"))
    cells = []
    for a, b, name in pairs:
        cells += [f"'{a}', '{b}', {name}", f"'{b}', '{a}', {name}"]
    cells += [f"'{c}', '{c}', d{j}" for j, c in enumerate(columns)]
    return vals.agg(*aggs).selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (col_a, col_b, r)"
    ).select("col_a", "col_b", F.col("r").cast("double"))


def pairwise_regression(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x, y, slope, intercept, r2) of the least-squares line for every ordered pair."""
    vals = df.select(*[present_double(df, c).alias(c) for c in columns])
    aggs, cells = [], []
    for i, (x, y) in enumerate(itertools.permutations(columns, 2)):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
        slope = F.try_divide(F.covar_pop(xs, ys), F.var_pop(xs))
        r = pearson(xs, ys)
        r2 = F.when(slope.isNotNull(), F.when(F.var_pop(ys) == 0, F.lit(1.0)).otherwise(r * r))
        aggs += [slope.alias(f"s{i}"), (F.avg(ys) - slope * F.avg(xs)).alias(f"i{i}"),
                 r2.alias(f"q{i}")]
        cells.append(f"'{x}', '{y}', s{i}, i{i}, q{i}")
    return vals.agg(*aggs).selectExpr(
        f"stack({len(cells)}, {', '.join(cells)}) AS (x, y, slope, intercept, r2)"
    )


def welch_tests(df: DataFrame, value: str, tests: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Compare the mean of ``value`` between two groups per test, without assuming equal variances.

    A test names the conditions of its groups a and b; null conditions count as false.  Returns
    (test, n_a, n_b, mean_a, mean_b, t, dof, p_value).  One aggregate gives the moments of all
    groups.  The last three are NULL when a group has under two rows or neither varies.
    """
    x = present_double(df, value)
    groups = [F.when(condition, x) for pair in tests.values() for condition in pair]
    row = df.agg(*[f(g) for g in groups for f in (F.count, F.avg, F.var_samp)]).first()
    out = []
    for i, name in enumerate(tests):
        (n_a, mean_a, var_a), (n_b, mean_b, var_b) = (row[3 * g:3 * g + 3] for g in (2 * i, 2 * i + 1))
        t = dof = p = None
        if n_a > 1 and n_b > 1 and var_a + var_b > 0:
            v_a, v_b = var_a / n_a, var_b / n_b
            t = (mean_a - mean_b) / math.sqrt(v_a + v_b)
            dof = (v_a + v_b) ** 2 / (v_a ** 2 / (n_a - 1) + v_b ** 2 / (n_b - 1))
            p = t_two_sided(t, dof)
        out.append((name, n_a, n_b, mean_a, mean_b, t, dof, p))
    return df.sparkSession.createDataFrame(out, (
        "test string, n_a bigint, n_b bigint, mean_a double, mean_b double, t double, dof double, p_value double"))
