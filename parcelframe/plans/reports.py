"""Exploration reports, stacked as long tables.

A report has many small parts (frequency tables, test results, binned counts).  Each part is
a bounded Spark table; the parts are stacked into one long table so a whole report is a
single DataFrame.  The joined input is written once to the checkpoint folder first, so the
many parts read it instead of recomputing the joins.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.labels import percent
from parcelframe.functions.missing import present_double
from parcelframe.functions.special import chi2_sf, normal_sf
from parcelframe.operators import distributions as dist
from parcelframe.operators import encode, stats, summary
from parcelframe.operators.assemble import parcel_maxima, with_sale_date
from parcelframe.operators.columns import unpivot_measures
from parcelframe.operators.quantiles import exact_quantiles
from parcelframe.operators.ranks import BEFORE, rank_distinct
from parcelframe.session import materialize
from parcelframe.sources.tables import read_table

REPORT_SCHEMA = "variable string, section string, label string, statistic string, value double"
CATEGORICAL_VARIABLES = ["fips", "propertylandusetypeid", "heatingorsystemtypeid",
                         "propertycountylandusecode", "taxdelinquencyflag"]
NUMERIC_VARIABLES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet",
                     "lotsizesquarefeet", "taxvaluedollarcnt", "yearbuilt"]
CLASS = "zerror_qrtls"
TARGET = "zestimateerror"


def binary_flags(df: DataFrame) -> dict[str, Column]:
    """0/1 property flags: pool, fireplace, garage, hot tub or spa, tax delinquency."""
    def positive(c):
        return F.coalesce((present_double(df, c) > 0).cast("int"), F.lit(0))
    return {
        "has_pool": positive("poolcnt"),
        "has_fireplace": positive("fireplacecnt"),
        "has_garage": positive("garagecarcnt"),
        "has_hottub": positive("hashottuborspa"),
        "tax_delinquent": F.coalesce((F.col("taxdelinquencyflag") == "Y").cast("int"), F.lit(0)),
    }


def stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def long_part(df: DataFrame, variable: str, section: str, label: Column,
              statistics: list[str]) -> DataFrame:
    """Rows (variable, section, label, statistic, value) from the listed numeric columns."""
    cells = F.array(*[F.struct(F.lit(s).alias("statistic"),
                               F.col(s).cast("double").alias("value")) for s in statistics])
    return df.select(label.cast("string").alias("label"), F.explode(cells).alias("_s")).select(
        F.lit(variable).alias("variable"), F.lit(section).alias("section"), "label",
        "_s.statistic", "_s.value")


def labelled_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property records with their parcel's maximum estimate error and its quartile class,
    plus the binary flags, written once for the report parts to share."""
    props = read_table(spark, base_dir, "property_records")
    maxima = parcel_maxima(with_sale_date(read_table(spark, base_dir, "estimate_errors")))
    base = props.join(maxima.select("parcelid", TARGET), on="parcelid", how="inner")
    base = base.select(*NUMERIC_VARIABLES, TARGET,
                       *[e.alias(n) for n, e in binary_flags(base).items()])
    base = materialize(base)
    return encode.quantile_bins(base, TARGET, CLASS, q=4)


def profile_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """(variable, label, count, percent) for each categorical property column, in one shuffle."""
    df = read_table(spark, base_dir, "property_records")
    texts = df.select(*[summary.label_text(df, c).alias(c) for c in CATEGORICAL_VARIABLES])
    long = texts.unpivot([], CATEGORICAL_VARIABLES, "variable", "label").where(
        F.col("label").isNotNull())
    counts = long.groupBy("variable", "label").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("variable").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), on="variable").select(
        "variable", "label", "count", percent(F.col("count"), F.col("_total")).alias("percent"))


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric measure: describe statistics, a ten-bin histogram and box-plot numbers."""
    df = read_table(spark, base_dir, "property_records")
    described = summary.describe_long(df, NUMERIC_VARIABLES).collect()
    stat = {(r["column_name"], r["statistic"]): r["value"] for r in described}
    rows = [(v, "stats", s, stat[(v, s)]) for v in NUMERIC_VARIABLES
            for s in summary.DESCRIBE_STATS]
    parts = [spark.createDataFrame(rows, "variable string, section string, label string, "
                                         "value double")]
    vals = df.select(*[present_double(df, c).alias(c) for c in NUMERIC_VARIABLES]).unpivot(
        [], NUMERIC_VARIABLES, "variable", "x").where(F.col("x").isNotNull())
    lo_map, hi_map, fence_lo, fence_hi = [], [], [], []
    for v in NUMERIC_VARIABLES:
        lo, hi = stat[(v, "min")], stat[(v, "max")]
        if lo is None:
            continue
        blo, bhi = dist.bin_range(lo, hi)
        q1, q3 = stat[(v, "25%")], stat[(v, "75%")]
        lo_map += [F.lit(v), F.lit(blo)]
        hi_map += [F.lit(v), F.lit(bhi)]
        fence_lo += [F.lit(v), F.lit(q1 - 1.5 * (q3 - q1))]
        fence_hi += [F.lit(v), F.lit(q3 + 1.5 * (q3 - q1))]
    if lo_map:
        key = F.col("variable")
        binned = vals.select("variable", dist.bin_index(
            F.col("x"), F.create_map(*lo_map)[key], F.create_map(*hi_map)[key], 10).alias("bin"))
        hist = binned.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("n"))
        grid = spark.createDataFrame(
            [(v, b) for v in NUMERIC_VARIABLES if stat[(v, "min")] is not None
             for b in range(10)], "variable string, bin int")
        parts.append(grid.join(hist, on=["variable", "bin"], how="left").select(
            "variable", F.lit("hist").alias("section"), F.col("bin").cast("string").alias("label"),
            F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value")))
        lo_f, hi_f = F.create_map(*fence_lo)[key], F.create_map(*fence_hi)[key]
        box = vals.groupBy("variable").agg(
            F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("lower_whisker"),
            F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("upper_whisker"),
            F.count_if((F.col("x") < lo_f) | (F.col("x") > hi_f)).cast("double").alias("outliers"))
        parts.append(box.select("variable", F.lit("box").alias("section"), F.explode(F.array(
            *[F.struct(F.lit(s).alias("label"), F.col(s).alias("value"))
              for s in ["lower_whisker", "upper_whisker", "outliers"]])).alias("_b")).select(
            "variable", "section", "_b.label", "_b.value"))
    return stack(parts)


def bivariate_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per binary flag against the error-quartile class: crosstab cells with expected counts,
    chi-square test, rank-sum test of the error by flag, and flag rate per class.

    All flags are handled together: one long-form contingency table, one ranking of the error
    (the ranks are the same whichever flag splits the rows) and one aggregate of rank sums.
    """
    base = labelled_properties(spark, base_dir)
    flags = list(binary_flags(read_table(spark, base_dir, "property_records")))
    base = base.where(F.col(CLASS).isNotNull())
    long = base.select(CLASS, TARGET, F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).alias("v")) for f in flags])).alias("_f")
    ).select(CLASS, TARGET, "_f.flag", "_f.v")
    parts = []

    counts = long.groupBy("flag", "v", CLASS).agg(F.count(F.lit(1)).alias("observed")).collect()
    cells = {}
    for r in counts:
        cells.setdefault(r["flag"], {})[(r["v"], r[CLASS])] = int(r["observed"])
    cell_rows, test_rows = [], []
    for flag in flags:
        table = cells.get(flag, {})
        vs = sorted({v for v, _ in table})
        cs = sorted({c for _, c in table})
        n = sum(table.values())
        row_t = {v: sum(table.get((v, c), 0) for c in cs) for v in vs}
        col_t = {c: sum(table.get((v, c), 0) for v in vs) for c in cs}
        dof = (len(vs) - 1) * (len(cs) - 1)
        stat = 0.0
        for v in vs:
            for c in cs:
                o = table.get((v, c), 0)
                e = row_t[v] * col_t[c] / n
                d = abs(o - e)
                if dof == 1:
                    d -= min(0.5, d)
                stat += d * d / e
                cell_rows += [(flag, "crosstab", f"{v}|{c}", "observed", float(o)),
                              (flag, "crosstab", f"{v}|{c}", "expected", e)]
        p = chi2_sf(stat, dof) if dof > 0 else None
        test_rows += [(flag, "chi_square", "", "statistic", stat if dof > 0 else None),
                      (flag, "chi_square", "", "p_value", p),
                      (flag, "chi_square", "", "dof", float(dof))]

    # Rows are reduced to distinct errors before these are ranked, so no row joins its rank.
    errors = base.where(F.col(TARGET).isNotNull()).groupBy(TARGET).agg(
        F.count(F.lit(1)).alias("_w"), *[F.count_if(F.col(f) == 0).alias(f"n0_{f}") for f in flags])
    w = F.col("_w").cast("double")
    rank = F.col(BEFORE) + (w + 1.0) / 2.0
    sums = rank_distinct(errors, TARGET, "_w").agg(
        F.sum("_w").alias("n"), F.sum(w * w * w - w).alias("ties"),
        *[F.sum(f"n0_{f}").alias(f"n0_{f}") for f in flags],
        *[F.sum(rank * F.col(f"n0_{f}")).alias(f"r0_{f}") for f in flags],
    ).first()
    n = int(sums["n"] or 0)
    for flag in flags:
        n0 = int(sums[f"n0_{flag}"] or 0)
        n1 = n - n0
        u = sigma = z = p = None
        if n0 and n1:
            u = float(sums[f"r0_{flag}"]) - n0 * (n0 + 1) / 2.0
            var = n0 * n1 / 12.0 * ((n + 1) - float(sums["ties"]) / (n * (n - 1.0)))
            sigma = math.sqrt(var) if var > 0 else 0.0
            if sigma > 0:
                z = (abs(u - n0 * n1 / 2.0) - 0.5) / sigma
                p = min(1.0, 2.0 * normal_sf(z))
        for name, val in [("n0", n0), ("n1", n1), ("u", u), ("sigma", sigma), ("z", z),
                          ("p_value", p)]:
            test_rows.append((flag, "mann_whitney", "", name,
                              None if val is None else float(val)))
    parts.append(spark.createDataFrame(cell_rows + test_rows, REPORT_SCHEMA))

    rates = long.groupBy("flag", CLASS).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("v").cast("double")).alias("rate"),
        F.stddev_samp(F.col("v").cast("double")).alias("_s"))
    half = F.when(F.col("n") >= 2, F.lit(1.96) * F.col("_s") / F.sqrt(F.col("n").cast("double")))
    rates = rates.select("flag", CLASS, "n", "rate", (F.col("rate") - half).alias("ci_low"),
                         (F.col("rate") + half).alias("ci_high"))
    parts.append(rates.select(
        F.col("flag").alias("variable"), F.lit("rate").alias("section"),
        F.col(CLASS).alias("label"), F.explode(F.array(*[
            F.struct(F.lit(st).alias("statistic"), F.col(st).cast("double").alias("value"))
            for st in ["n", "rate", "ci_low", "ci_high"]])).alias("_s")).select(
        "variable", "section", "label", "_s.statistic", "_s.value"))
    return stack(parts)


def bivariate_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric measure against the class and the error: describe statistics by class,
    Spearman correlation with the error, letter values by class and scatter bins.

    All measures are reshaped to long form first, so each part is one grouped plan over
    (measurement, class) rather than a job per measure.
    """
    base = labelled_properties(spark, base_dir)
    long = unpivot_measures(base, [CLASS, TARGET], NUMERIC_VARIABLES).where(
        F.col("value").isNotNull() & ~F.isnan("value") & F.col(CLASS).isNotNull())
    long = materialize(long)
    keys = ["measurement", CLASS]
    parts = []

    moments = long.groupBy(*keys).agg(
        F.count("value").cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    sizes = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    n_max = sizes.agg(F.max("_n")).first()[0] or 1
    depth = max(1, int(math.floor(math.log2(n_max))) - 3)
    tails = []
    for i in range(1, depth + 1):
        tails += [2.0 ** -(i + 1), 1 - 2.0 ** -(i + 1)]
    qs = exact_quantiles(long, "value", sorted({0.25, 0.5, 0.75, *tails}), keys)
    qs = materialize(qs)
    quart = qs.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]])
    described = moments.join(quart, on=keys, how="left")
    parts.append(described.select(
        F.col("measurement").alias("variable"), F.lit("describe").alias("section"),
        F.col(CLASS).alias("label"), F.explode(F.array(*[
            F.struct(F.lit(st).alias("statistic"), F.col(f"`{st}`").alias("value"))
            for st in summary.DESCRIBE_STATS])).alias("_s")).select(
        "variable", "section", "label", "_s.statistic", "_s.value"))

    level_of = F.create_map(*[x for i, p in enumerate(tails)
                              for x in (F.lit(p), F.lit(i // 2 + 1))])
    lv = qs.where(F.col("p").isin(tails)).select(
        *keys, level_of[F.col("p")].alias("level"), (F.col("p") < 0.5).alias("_low"), "value")
    lv = lv.groupBy(*keys, "level").agg(
        F.max(F.when(F.col("_low"), F.col("value"))).alias("lower"),
        F.max(F.when(~F.col("_low"), F.col("value"))).alias("upper"))
    grp_depth = F.greatest(F.lit(1), F.floor(F.log2(F.col("_n"))).cast("int") - 3)
    lv = lv.join(sizes, on=keys).where(F.col("level") <= grp_depth)
    parts.append(lv.select(
        F.col("measurement").alias("variable"), F.lit("letter_values").alias("section"),
        F.concat_ws("|", F.col(CLASS), F.col("level").cast("string")).alias("label"),
        F.explode(F.array(F.struct(F.lit("lower").alias("s"), F.col("lower").alias("v")),
                          F.struct(F.lit("upper").alias("s"), F.col("upper").alias("v"))))
        .alias("_x")).select("variable", "section", "label", F.col("_x.s").alias("statistic"),
                             F.col("_x.v").alias("value")))

    pairs = long.select("measurement", F.col("value").alias("_x"),
                        F.col(TARGET).alias("_y")).where(F.col("_y").isNotNull())
    rho = stats.grouped_spearman(pairs, "_x", "_y", ["measurement"])
    parts.append(_spearman_rows(rho))

    ranges = {r["measurement"]: r for r in pairs.groupBy("measurement").agg(
        F.min("_x").alias("xlo"), F.max("_x").alias("xhi"), F.min("_y").alias("ylo"),
        F.max("_y").alias("yhi")).collect()}
    if ranges:
        m = F.col("measurement")
        maps = {}
        for name in ["xlo", "xhi", "ylo", "yhi"]:
            maps[name] = {}
        for meas, r in ranges.items():
            maps["xlo"][meas], maps["xhi"][meas] = dist.bin_range(r["xlo"], r["xhi"])
            maps["ylo"][meas], maps["yhi"][meas] = dist.bin_range(r["ylo"], r["yhi"])
        lit_map = {k: F.create_map(*[x for meas, v in d.items() for x in (F.lit(meas), F.lit(v))])
                   for k, d in maps.items()}
        scat = long.where(F.col(TARGET).isNotNull()).groupBy(
            "measurement", CLASS,
            dist.bin_index(F.col("value"), lit_map["xlo"][m], lit_map["xhi"][m], 10).alias("xb"),
            dist.bin_index(F.col(TARGET), lit_map["ylo"][m], lit_map["yhi"][m], 10).alias("yb"),
        ).agg(F.count(F.lit(1)).cast("double").alias("value"))
        parts.append(scat.select(
            F.col("measurement").alias("variable"), F.lit("scatter").alias("section"),
            F.concat_ws("|", F.col(CLASS), F.col("xb").cast("string"),
                        F.col("yb").cast("string")).alias("label"),
            F.lit("count").alias("statistic"), "value"))
    return stack(parts)


def _spearman_rows(rho: DataFrame) -> DataFrame:
    return rho.select(
        F.col("measurement").alias("variable"), F.lit("spearman").alias("section"),
        F.lit("").alias("label"), F.explode(F.array(*[
            F.struct(F.lit(st).alias("statistic"), F.col(st).cast("double").alias("value"))
            for st in ["n", "rho", "p_value"]])).alias("_s")).select(
        "variable", "section", "label", "_s.statistic", "_s.value")


def multivariate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair grid of joint bins for every measure pair by class (bins fitted over all rows),
    with long-form letter values of every measure by class."""
    base = labelled_properties(spark, base_dir)
    parts = []
    grid = dist.pair_bins(base, NUMERIC_VARIABLES, 10, group=CLASS)
    parts.append(grid.select(
        F.concat_ws("|", "col_a", "col_b").alias("variable"),
        F.lit("pair_bins").alias("section"),
        F.concat_ws("|", F.col(CLASS), F.col("bin_a").cast("string"),
                    F.col("bin_b").cast("string")).alias("label"),
        F.lit("count").alias("statistic"), F.col("count").cast("double").alias("value")))
    long = unpivot_measures(base, [CLASS], NUMERIC_VARIABLES)
    lv = dist.letter_values(long, "value", ["measurement", CLASS])
    parts.append(lv.select(
        F.col("measurement").alias("variable"), F.lit("letter_values").alias("section"),
        F.concat_ws("|", F.col(CLASS), F.col("level").cast("string")).alias("label"),
        F.explode(F.array(F.struct(F.lit("lower").alias("s"), F.col("lower").alias("v")),
                          F.struct(F.lit("upper").alias("s"), F.col("upper").alias("v"))))
        .alias("_x")).select("variable", "section", "label", F.col("_x.s").alias("statistic"),
                             F.col("_x.v").alias("value")))
    return stack(parts)
