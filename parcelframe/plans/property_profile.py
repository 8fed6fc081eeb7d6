"""Property-record profiling jobs: missing-data reports, describe statistics, counts,
crosstabs, orderings, quantiles and distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_sale_date
from parcelframe.functions.missing import present_double
from parcelframe.operators import distributions as dist
from parcelframe.operators import missing, stats, summary
from parcelframe.operators.columns import numeric_columns
from parcelframe.operators.quantiles import exact_quantiles
from parcelframe.plans.assembly import SALE_DATE_SQL
from parcelframe.sources.tables import read_table

COLUMN_QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
APPROX_QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Accuracy of percentile_approx: rank error at most n / accuracy (here 0.0002 * n).
APPROX_ACCURACY = 5000


def _props(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "property_records")


def _estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "estimate_errors")


def missing_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.missing_by_column(_props(spark, base_dir))


def missing_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.missing_by_row(_props(spark, base_dir), ["parcelid", "id"])


def missing_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.missing_row_summary(_props(spark, base_dir))


def missing_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.missing_mask(_props(spark, base_dir), ["parcelid", "id"])


def sparse_columns(spark: SparkSession, base_dir: str, threshold_pct: float = 50.0) -> DataFrame:
    return missing.sparse_columns(_props(spark, base_dir), threshold_pct)


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.table_info(_props(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    return summary.describe_long(df, numeric_columns(df, exclude=["parcelid", "id"]))


def describe_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.describe_by_group(_props(spark, base_dir), "fips", "taxvaluedollarcnt")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.value_counts(_props(spark, base_dir), ["fips", "propertylandusetypeid"])


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.distinct_values(_props(spark, base_dir), "propertyzoningdesc")


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.crosstab(_props(spark, base_dir), "fips", "heatingorsystemtypeid")


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.sort_positions(_props(spark, base_dir), "taxvaluedollarcnt", "id",
                                  ["parcelid", "id", "taxvaluedollarcnt"])


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.head_rows(_estimates(spark, base_dir), "id", 5)


def column_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and exact quantiles of the estimate error."""
    est = _estimates(spark, base_dir)
    x = present_double(est, "logerror")
    mean = est.agg(F.avg(x).alias("value")).select(F.lit("mean").alias("statistic"), "value")
    qs = exact_quantiles(est, "logerror", COLUMN_QUANTILE_PROBS)
    labelled = qs.select(F.concat(F.lit("q"), F.col("p").cast("string")).alias("statistic"),
                         "value")
    median = qs.where(F.col("p") == 0.5).select(F.lit("median").alias("statistic"), "value")
    return mean.unionByName(median).unionByName(labelled)


def approx_column_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the estimate error and the assessed value (one pass each,
    bounded memory, rank error at most n / accuracy)."""
    parts = []
    for name, df in [("logerror", _estimates(spark, base_dir)),
                     ("taxvaluedollarcnt", _props(spark, base_dir))]:
        x = present_double(df, name)
        arr = df.select(x.alias("_x")).where(F.col("_x").isNotNull()).agg(
            F.percentile_approx("_x", APPROX_QUANTILE_PROBS, APPROX_ACCURACY).alias("_q"))
        parts.append(arr.select(
            F.lit(name).alias("variable"),
            F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_QUANTILE_PROBS]).alias("p"),
                                   F.col("_q").alias("value"))).alias("_z"),
        ).select("variable", F.col("_z.p").alias("p"), F.col("_z.value").alias("value")))
    return parts[0].unionByName(parts[1])


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.histogram(_estimates(spark, base_dir), "logerror", 10)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.box_summary(_props(spark, base_dir), "taxvaluedollarcnt")


def letter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    base = df.select(present_double(df, "fips").alias("fips"),
                     present_double(df, "taxvaluedollarcnt").alias("taxvaluedollarcnt"))
    overall = base.agg(F.avg("taxvaluedollarcnt")).first()[0]
    return dist.letter_values(base, "taxvaluedollarcnt", ["fips"]).withColumn(
        "overall_mean", F.lit(overall).cast("double"))


def spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.spearman(_props(spark, base_dir), "taxvaluedollarcnt",
                          "calculatedfinishedsquarefeet")


def rate_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    pool = F.coalesce((present_double(df, "poolcnt") > 0).cast("int"), F.lit(0))
    return dist.rate_by_class(df, "fips", pool)


# Reference SQL for the profiling jobs (DuckDB).
COLUMN_QUANTILES_SQL = """
SELECT 'mean' AS statistic, avg(logerror) AS value FROM estimate_errors
UNION ALL SELECT 'median', quantile_cont(logerror, 0.5) FROM estimate_errors
""" + "".join(
    f"UNION ALL SELECT 'q{p}', quantile_cont(logerror, {p}) FROM estimate_errors\n"
    for p in COLUMN_QUANTILE_PROBS)

DESCRIBE_BY_GROUP_SQL = """
WITH b AS (SELECT fips, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END
                  AS v FROM property_records WHERE fips IS NOT NULL AND NOT isnan(fips))
SELECT fips, s.statistic, s.value FROM (
  SELECT fips, [
    {'statistic': 'count', 'value': count(v)::DOUBLE},
    {'statistic': 'mean', 'value': avg(v)},
    {'statistic': 'std', 'value': stddev_samp(v)},
    {'statistic': 'min', 'value': min(v)},
    {'statistic': '25%', 'value': quantile_cont(v, 0.25)},
    {'statistic': '50%', 'value': quantile_cont(v, 0.5)},
    {'statistic': '75%', 'value': quantile_cont(v, 0.75)},
    {'statistic': 'max', 'value': max(v)}] AS arr
  FROM b GROUP BY fips), unnest(arr) AS t(s)
"""

VALUE_COUNTS_SQL = """
SELECT CASE WHEN isnan(fips) THEN NULL ELSE fips END AS fips, propertylandusetypeid,
       count(*) AS count
FROM property_records GROUP BY 1, 2
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT propertyzoningdesc FROM property_records WHERE propertyzoningdesc IS NOT NULL
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(taxvaluedollarcnt) THEN NULL
                                   ELSE taxvaluedollarcnt END ASC NULLS LAST, id) AS position,
       parcelid, id, taxvaluedollarcnt
FROM property_records
"""

HEAD_ROWS_SQL = "SELECT * FROM estimate_errors ORDER BY id LIMIT 5"

HISTOGRAM_SQL = """
WITH r AS (SELECT CASE WHEN min(logerror) = max(logerror) THEN min(logerror) - 0.5
                       ELSE min(logerror) END AS lo,
                  CASE WHEN min(logerror) = max(logerror) THEN max(logerror) + 0.5
                       ELSE max(logerror) END AS hi FROM estimate_errors),
     w AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM r),
     b AS (SELECT least(9, greatest(0, floor((logerror - lo) / w)))::INTEGER AS bin
           FROM estimate_errors, w)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       count(b.bin) AS count
FROM w, range(10) g(bin) LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, w
"""

BOX_SUMMARY_SQL = """
WITH v AS (SELECT taxvaluedollarcnt AS x FROM property_records
           WHERE taxvaluedollarcnt IS NOT NULL AND NOT isnan(taxvaluedollarcnt)),
     q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
                  quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q1, med AS median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v, q GROUP BY q1, med, q3
"""

RATE_BY_CLASS_SQL = """
WITH b AS (SELECT fips, CASE WHEN poolcnt > 0 AND NOT isnan(poolcnt) THEN 1.0 ELSE 0.0 END AS f
           FROM property_records WHERE fips IS NOT NULL AND NOT isnan(fips))
SELECT fips, count(*) AS n, avg(f) AS rate,
       CASE WHEN count(*) >= 2 THEN avg(f) - 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(f) + 1.96 * stddev_samp(f) / sqrt(count(*)) END AS ci_high
FROM b GROUP BY fips
"""

CROSSTAB_SQL = """
WITH b AS (SELECT CAST(CAST(fips AS BIGINT) AS VARCHAR) AS r,
                  CAST(heatingorsystemtypeid AS VARCHAR) AS c
           FROM property_records
           WHERE fips IS NOT NULL AND NOT isnan(fips) AND heatingorsystemtypeid IS NOT NULL),
     rl AS (SELECT DISTINCT r FROM b UNION ALL SELECT 'All'),
     cl AS (SELECT DISTINCT c FROM b UNION ALL SELECT 'All')
SELECT rl.r AS row_label, cl.c AS col_label,
       (SELECT count(*) FROM b WHERE (rl.r = 'All' OR b.r = rl.r)
                                 AND (cl.c = 'All' OR b.c = cl.c)) AS count
FROM rl, cl
"""


def error_by_sale_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate-error summary per sale month: rows, mean, exact median and mean absolute
    error, so drift of the valuation model over the sale year is visible.

    Rows without a readable sale date are left out; duplicate submissions count.
    """
    est = _estimates(spark, base_dir)
    dated = est.select(
        F.trunc(parse_sale_date("transactiondate"), "month").alias("sale_month"),
        present_double(est, "logerror").alias("logerror"),
    ).where(F.col("sale_month").isNotNull() & F.col("logerror").isNotNull())
    moments = dated.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean_error"),
        F.avg(F.abs("logerror")).alias("mean_abs_error"))
    medians = exact_quantiles(dated, "logerror", [0.5], ["sale_month"]).select(
        "sale_month", F.col("value").alias("median_error"))
    return moments.join(medians, on="sale_month", how="left").select(
        "sale_month", "n", "mean_error", "median_error", "mean_abs_error")


# Reference SQL: per-month error summary (DuckDB), sale dates parsed as in assembly.
ERROR_BY_SALE_MONTH_SQL = """
WITH d AS (SELECT date_trunc('month', {date}) AS sale_month, logerror FROM estimate_errors)
SELECT CAST(sale_month AS DATE) AS sale_month, count(*) AS n, avg(logerror) AS mean_error,
       quantile_cont(logerror, 0.5) AS median_error, avg(abs(logerror)) AS mean_abs_error
FROM d WHERE sale_month IS NOT NULL AND logerror IS NOT NULL AND NOT isnan(logerror)
GROUP BY sale_month
""".replace("{date}", SALE_DATE_SQL)
