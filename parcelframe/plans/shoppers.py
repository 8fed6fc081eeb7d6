"""Shopper jobs: income fences, encodings, frequency and group tables, the gender by
high-score tests, distribution summaries, modeling preparation and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import distributions as dist
from parcelframe.operators import encode, kmeans, outliers, split, stats, summary
from parcelframe.operators.columns import unpivot_measures
from parcelframe.operators.scale import fit_minmax_numeric, fit_standard
from parcelframe.session import materialize
from parcelframe.sources.tables import read_table

MEASURES = ["age", "annual_income", "spending_score"]
SEGMENT_FEATURES = ["age", "spending_score"]
ELBOW_KS = list(range(2, 12))
SEED = 42


def _shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mall_customers")


def _flags(df: DataFrame) -> DataFrame:
    return df.withColumn("male", encode.male_flag("gender")).withColumn(
        "high_score", encode.high_score_flag("spending_score"))


def iqr_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.iqr_bounds(_shoppers(spark, base_dir), "annual_income", [1.5, 3.0])


def iqr_filter_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.filter_below_upper(_shoppers(spark, base_dir), "annual_income", 1.5)


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _shoppers(spark, base_dir).select("customer_id", "gender")
    return encode.one_hot_map(df, "gender", "dummies", drop_first=True)


def frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.frequency_table(_shoppers(spark, base_dir), "gender")


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.group_means(_shoppers(spark, base_dir), "gender", MEASURES)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _shoppers(spark, base_dir)
    return _flags(df.where(F.col("spending_score").isNotNull()))


def chi_square_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.contingency_cells(_scored(spark, base_dir), "male", "high_score")


def chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.chi_square(_scored(spark, base_dir), "male", "high_score")


def mann_whitney(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.mann_whitney(_scored(spark, base_dir), "spending_score", "male")


def density_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _shoppers(spark, base_dir).where(
        F.col("spending_score").isNotNull() & F.col("annual_income").isNotNull())
    return dist.density_by_group(_flags(df), "annual_income", ["male", "high_score"], 100)


def scatter_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.scatter_bins(_shoppers(spark, base_dir), "age", "spending_score", "gender", 10,
                             names=("age_bin", "score_bin"))


def sample_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _flags(_shoppers(spark, base_dir)).select(
        "customer_id", "male", "high_score", "age", "annual_income", "spending_score")
    return dist.sample_by_group(df, ["male", "high_score"], 50)


def letter_values_long(spark: SparkSession, base_dir: str) -> DataFrame:
    long = unpivot_measures(_shoppers(spark, base_dir), ["gender"], MEASURES)
    return dist.letter_values(long, "value", ["measurement", "gender"]).select(
        "measurement", "gender", "level", "lower", "upper")


def split_features_target(spark: SparkSession, base_dir: str) -> DataFrame:
    parted = split.exact_split(_shoppers(spark, base_dir), key=None, seed=3210)
    return split.features_and_target(parted, "customer_id", "spending_score")


def prepare_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop high-income outliers, encode gender, split 56/24/20 exactly, min-max scale the
    measures with train ranges (the key is never scaled)."""
    df = outliers.filter_below_upper(_shoppers(spark, base_dir), "annual_income", 1.5)
    df = df.withColumn("male", encode.male_flag("gender")).drop("gender")
    parted = materialize(split.exact_split(df, key=None, seed=3210))
    model = fit_minmax_numeric(parted.where(F.col("split") == "train"),
                               exclude=["customer_id", "male"])
    return model.transform(parted).select("customer_id", *MEASURES, "male", "split")


def _standardized_features(df: DataFrame, features: list[str]):
    rows = df.where(F.col(features[0]).isNotNull() & F.col(features[1]).isNotNull())
    model = fit_standard(rows, features)
    scaled = model.transform(rows.select("customer_id", *features), suffix="_z")
    return scaled, model, [f"{c}_z" for c in features]


def segments(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Shoppers with a k-means cluster id (0..k-1, by ascending scaled centroid age, then
    score) fitted on z-scored age and spending score."""
    scaled, _, zcols = _standardized_features(_shoppers(spark, base_dir), SEGMENT_FEATURES)
    scaled = materialize(scaled)
    cents, sizes, _ = kmeans.fit(scaled, zcols, k, seed=SEED, restarts=10)
    ordered, _, _ = kmeans.order_centroids(cents, sizes)
    return kmeans.assign(scaled, zcols, ordered, "cluster_id", distance=None)


def segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    seg = segments(spark, base_dir, 3)
    return seg.select("customer_id", "age", "spending_score",
                      kmeans.label_column("cluster_id").alias("cluster"))


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    seg = segments(spark, base_dir, 3)
    return seg.groupBy(kmeans.label_column("cluster_id").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(F.col("age").cast("double")).alias("age"),
        F.avg(F.col("spending_score").cast("double")).alias("spending_score"),
    )


def kmeans_elbow(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled, _, zcols = _standardized_features(_shoppers(spark, base_dir), SEGMENT_FEATURES)
    scaled = materialize(scaled.select(*zcols))
    curve = kmeans.elbow(scaled, zcols, ELBOW_KS, seed=SEED, restarts=10)
    return spark.createDataFrame([(int(k), float(v)) for k, v in curve], "k int, inertia double")


def kmeans_scaling_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crosstab of 3-cluster labels from z-scored versus raw age and spending score."""
    scaled, _, zcols = _standardized_features(_shoppers(spark, base_dir), SEGMENT_FEATURES)
    feats = materialize(scaled.select(
        *zcols, *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES]))
    labels = feats
    for cols, name in [(zcols, "scaled_cluster"), (SEGMENT_FEATURES, "raw_cluster")]:
        cents, sizes, _ = kmeans.fit(feats, cols, 3, seed=SEED, restarts=10)
        ordered, _, _ = kmeans.order_centroids(cents, sizes)
        labels = kmeans.assign(labels, cols, ordered, name, distance=None)
    return labels.groupBy("scaled_cluster", "raw_cluster").agg(
        F.count(F.lit(1)).alias("count"))


# Reference SQL for the shopper jobs (DuckDB).
_FLAGS_SQL = ("CAST(coalesce(lower(trim(gender)) = 'male', false) AS INTEGER) AS male, "
              "CAST(coalesce(spending_score > 50, false) AS INTEGER) AS high_score")

IQR_BOUNDS_SQL = """
WITH q AS (SELECT quantile_cont(annual_income, 0.25) AS q1,
                  quantile_cont(annual_income, 0.75) AS q3 FROM mall_customers)
SELECT m AS multiplier, q3 + m * (q3 - q1) AS upper_bound, q1 - m * (q3 - q1) AS lower_bound
FROM q, (SELECT unnest([1.5, 3.0]) AS m)
"""

IQR_FILTER_UPPER_SQL = """
WITH q AS (SELECT quantile_cont(annual_income, 0.25) AS q1,
                  quantile_cont(annual_income, 0.75) AS q3 FROM mall_customers)
SELECT c.* FROM mall_customers c, q WHERE c.annual_income < q3 + 1.5 * (q3 - q1)
"""

FREQUENCY_TABLE_SQL = """
SELECT gender AS label, count(*) AS count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM mall_customers WHERE gender IS NOT NULL GROUP BY gender
"""

GROUP_MEANS_SQL = """
SELECT gender, avg(age) AS age, avg(annual_income) AS annual_income,
       avg(spending_score) AS spending_score
FROM mall_customers GROUP BY gender
"""

CHI_SQUARE_CELLS_SQL = f"""
WITH b AS (SELECT {_FLAGS_SQL} FROM mall_customers WHERE spending_score IS NOT NULL),
     r AS (SELECT male, count(*) AS rt FROM b GROUP BY male),
     c AS (SELECT high_score, count(*) AS ct FROM b GROUP BY high_score),
     n AS (SELECT count(*) AS n FROM b)
SELECT r.male, c.high_score,
       (SELECT count(*) FROM b WHERE b.male = r.male AND b.high_score = c.high_score) AS observed,
       rt * ct / n::DOUBLE AS expected
FROM r, c, n
"""

SCATTER_BINS_SQL = """
WITH b AS (SELECT * FROM mall_customers WHERE age IS NOT NULL AND spending_score IS NOT NULL),
     r AS (SELECT min(age) AS alo, max(age) AS ahi, min(spending_score) AS slo,
                  max(spending_score) AS shi FROM b)
SELECT gender,
       least(9, greatest(0, floor((age - alo) / ((ahi - alo) / 10.0))))::INTEGER AS age_bin,
       least(9, greatest(0, floor((spending_score - slo) / ((shi - slo) / 10.0))))::INTEGER
         AS score_bin,
       count(*) AS count
FROM b, r GROUP BY 1, 2, 3
"""
