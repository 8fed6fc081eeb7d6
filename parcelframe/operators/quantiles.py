"""Exact quantiles.

They interpolate linearly at position (n - 1) * p among the n sorted present values (the rule of
pandas, NumPy's default and DuckDB's ``quantile_cont``).  A first pass draws a mergeable sketch
of each group, which gives a narrow bracket around every wanted quantile.  A second pass counts
the values between the brackets and ranks only those inside, so no column is sorted or written,
whatever its size.  Quantiles of whole columns share these passes: any number of columns is read
side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.missing import present_double
from parcelframe.operators.joins import join_null_safe
from parcelframe.session import materialize

# Size of a group's sketch.  Its ranks are then off by less than 0.02 % of the rows in 99 of 100
# cases; the brackets reach four times as far.
SKETCH_SIZE = 32_768
MARGIN = 0.0008
# Wider brackets, for columns so short that a quantile's neighbours would fall outside.
WIDER_MARGINS = (MARGIN, 0.004, 0.02, 0.1)


def _number_passed(passed: Callable[[int], Column], low: int, high: int) -> Column:
    """How many of the first ``high`` rising limits a value passes, at least ``low``, by halving."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(passed(middle), _number_passed(passed, middle + 1, high)).otherwise(_number_passed(passed, low, middle))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict[float, float]]:
    """The exact interpolated quantiles {column: {p: value}} of several columns, on the driver.

    NULL and NaN are skipped; a column without present values has no entries.  Three aggregates
    read the table, however many columns there are: the sketches, the values below each bracket,
    and the few values inside.
    """
    names, probs = list(dict.fromkeys(columns)), sorted({float(p) for p in probs})
    vals = df.select(*[present_double(df, c).alias(f"_{i}") for i, c in enumerate(names)])
    ranks = sorted({r for p in probs for m in WIDER_MARGINS for r in (p - m, p + m) if 0 < r < 1}) or [0.5]
    sketches = vals.agg(*[f(f"_{i}").alias(f"{name}{i}") for i in range(len(names)) for name, f in (
        ("n", F.count), ("low", F.min), ("high", F.max), ("sketch", lambda c: F.kll_sketch_agg_double(c, SKETCH_SIZE)))])
    row = sketches.select(*[c for c in sketches.columns if not c.startswith("sketch")], *[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"sketch{i}", F.array(*[F.lit(r) for r in ranks]))).alias(f"cuts{i}")
        for i in range(len(names))]).first()
    # One bracket per column and probability: the values between two cuts, both included.
    brackets = []
    for i in range(len(names)):
        n = row[f"n{i}"]
        for p in probs if n else []:
            margin = next((m for m in WIDER_MARGINS if m >= MARGIN + 2 / n), 1.0)
            low, high = (row[f"cuts{i}"][ranks.index(r)] if 0 < r < 1 else row[f"{end}{i}"]
                         for r, end in ((p - margin, "low"), (p + margin, "high")))
            place = (n - 1) * p
            brackets.append((i, p, low, high, math.floor(place), math.ceil(place), place - math.floor(place)))
    if not brackets:
        return {c: {} for c in names}
    below = vals.agg(*[F.count_if(F.col(f"_{i}") < F.lit(low)) for i, _, low, *_ in brackets]).first()
    inside = F.array(*[F.when(F.col(f"_{i}").between(F.lit(low), F.lit(high)), F.struct(
        F.lit(b).alias("bracket"), F.col(f"_{i}").alias("value"))) for b, (i, _, low, high, *_) in enumerate(brackets)])
    counts = vals.select(F.explode(F.filter(inside, lambda v: v.isNotNull())).alias("_v")).groupBy(
        "_v.bracket", "_v.value").count()
    upward = Window.partitionBy("bracket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("end", F.sum("count").over(upward))

    def holds(places: list[int]) -> Column:
        place = F.array(*[F.lit(p - n).cast("long") for p, n in zip(places, below)])[F.col("bracket")]
        return (F.col("end") > place) & (F.col("end") - F.col("count") <= place)

    is_low, is_high = holds([b[4] for b in brackets]), holds([b[5] for b in brackets])
    hits = ranked.where(is_low | is_high).select("bracket", "value", is_low.alias("is_low"), is_high.alias("is_high")).collect()
    ends = {(h["bracket"], side): h["value"] for h in hits for side in ("is_low", "is_high") if h[side]}
    if len(ends) < 2 * len(brackets):
        raise RuntimeError("a sketch missed a quantile; run the job again")
    found: dict[str, dict[float, float]] = {c: {} for c in names}
    for b, (i, p, *_, part) in enumerate(brackets):
        low, high = ends[b, "is_low"], ends[b, "is_high"]
        found[names[i]][p] = low + (high - low) * part
    return found


def _with_brackets(vals: DataFrame, group_cols: list[str], probs: list[float]) -> DataFrame:
    """Add each group's size ``_n`` and ``_cuts``: for each probability a value below its quantile,
    then for each one a value above it."""
    ranks = [min(max(p + side * MARGIN, 0.0), 1.0) for side in (-1, 1) for p in probs]
    sketched = vals.groupBy(*group_cols).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.kll_sketch_agg_double("_v", SKETCH_SIZE).alias("_sketch")).where("_n > 0").withColumn(
        "_all", F.kll_sketch_get_quantile_double("_sketch", F.array(*[F.lit(r) for r in ranks])))
    # The outermost brackets are closed by the true ends, which a sketch may miss.
    ends = F.array(*[F.col("_min") if r == 0 else F.col("_max") if r == 1 else F.col("_all")[i] for i, r in enumerate(ranks)])
    brackets = sketched.select(*group_cols, "_n", ends.alias("_cuts"))
    # The brackets are written before they are used, as a sketch drawn anew would cut elsewhere.
    return join_null_safe(vals, materialize(brackets, "brackets"), group_cols)


def exact_quantiles(
    df: DataFrame, value: str, probs: list[float], group_cols: list[str] = (),
) -> DataFrame:
    """Rows (group..., p, value): the exact interpolated quantiles of ``value``.

    NULL and NaN are skipped; groups without present values give no rows.  One task ranks what
    lies in a group's brackets: the distinct values of about one in 600 rows per quantile.  Should
    a bracket ever miss its quantile, the query fails rather than return another value.
    """
    group_cols = list(group_cols)
    if not group_cols:
        return df.sparkSession.createDataFrame(list(quantile_map(df, value, probs).items()), "p double, value double")
    probs = sorted({float(p) for p in probs})
    vals = df.select(*group_cols, present_double(df, value).alias("_v")).where(F.col("_v").isNotNull())
    k = len(probs)
    entered = _number_passed(lambda i: F.col("_v") >= F.col("_cuts")[i], 0, k)
    left = _number_passed(lambda i: F.col("_v") > F.col("_cuts")[k + i], 0, k)
    # Both numbers rise with the value, so a cell is a range of values, in a bracket or between two.
    cells = _with_brackets(vals, group_cols, probs).select(
        *group_cols, "_n", "_v", entered.alias("_entered"), left.alias("_left")).select(
        *group_cols, "_n", (F.col("_entered") + F.col("_left")).alias("_cell"),
        F.when(F.col("_entered") > F.col("_left"), F.col("_v")).alias("_inner"), "_v").groupBy(
        *group_cols, "_cell", "_inner").agg(
        F.count("*").alias("_w"), F.min("_v").alias("_first"), F.max("_v").alias("_last"), F.max("_n").alias("_n"))
    upward = Window.partitionBy(*group_cols).orderBy("_cell", "_inner").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = cells.withColumn("_end", F.sum("_w").over(upward))
    end, before = F.col("_end"), F.col("_end") - F.col("_w")

    def value_at(place: Column) -> Column:
        # A quantile's neighbour may be the first or last value between two brackets.
        return (F.when(F.col("_inner").isNotNull() | (place == before), F.col("_first")).when(place == end - 1, F.col("_last"))
                .otherwise(F.raise_error(F.lit("a sketch missed its quantile; run the query again")).cast("double")))

    hits = []
    for p in probs:
        place = (F.col("_n") - 1).cast("double") * F.lit(p)
        low, high = F.floor(place), F.ceil(place)
        has_low, has_high = ((before <= r) & (r < end) for r in (low, high))
        hits.append(F.when(has_low | has_high, F.struct(
            F.lit(p).alias("p"), F.when(has_low, value_at(low)).alias("low"), F.when(has_high, value_at(high)).alias("high"),
            (place - low).alias("part"))))
    found = ranked.select(*group_cols, F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    return found.groupBy(*group_cols, F.col("h.p").alias("p")).agg(
        F.max("h.low").alias("_low"), F.max("h.high").alias("_high"), F.max("h.part").alias("_part"),
    ).select(*group_cols, "p", (F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_part")).alias("value"))


def quantile_map(df: DataFrame, value: str, probs: list[float]) -> dict[float, float]:
    """Exact global quantiles collected to the driver as {p: value} (a handful of numbers)."""
    return column_quantiles(df, [value], probs)[value]
