"""Specimen jobs: reshaping, scaling, correlation, pair grids, splits and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import distributions as dist
from parcelframe.operators import kmeans, split, stats
from parcelframe.operators.columns import unpivot_measures as to_long
from parcelframe.operators.scale import fit_minmax, fit_standard
from parcelframe.session import materialize
from parcelframe.sources.tables import SPECIMEN_MEASURES, read_table

# Given centroids in (petal_length, petal_width) for assignment and fixed-step runs.
GIVEN_CENTROIDS = [(1.5, 0.25), (4.3, 1.3), (5.5, 2.0)]
PETAL = ["petal_length", "petal_width"]
SEED = 42


def _specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "specimens")


def unpivot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return to_long(_specimens(spark, base_dir), ["sample_id", "species"], SPECIMEN_MEASURES)


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _specimens(spark, base_dir)
    model = fit_standard(df, SPECIMEN_MEASURES)
    return model.transform(df).select("sample_id", *SPECIMEN_MEASURES)


def inverse_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _specimens(spark, base_dir)
    model = fit_standard(df, SPECIMEN_MEASURES)
    return model.inverse(model.transform(df)).select("sample_id", *SPECIMEN_MEASURES)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.correlation_matrix(_specimens(spark, base_dir), SPECIMEN_MEASURES)


def pairwise_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.pairwise_regression(_specimens(spark, base_dir), SPECIMEN_MEASURES)


def pair_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.pair_bins(_specimens(spark, base_dir), SPECIMEN_MEASURES, 10)


def minmax_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 56/24/20 split, then min-max scale two measures with train ranges."""
    cols = ["sepal_length", "petal_length"]
    parted = materialize(split.exact_split(
        _specimens(spark, base_dir).select("sample_id", *cols), key=["sample_id"], seed=3210))
    model = fit_minmax(parted.where(F.col("split") == "train"), cols)
    return model.transform(parted).select("sample_id", "split", *cols)


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _specimens(spark, base_dir)
    return kmeans.assign(df, PETAL, GIVEN_CENTROIDS).select(
        "sample_id", F.col("cluster").cast("int"), "distance")


def kmeans_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with both petal measures and their summed squared distance to the nearest
    given centroid."""
    df = _specimens(spark, base_dir).select(*PETAL).dropna()
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(kmeans.nearest_squared_distance(PETAL, GIVEN_CENTROIDS)), F.lit(0.0))
        .alias("inertia"))


def kmeans_fixed_steps(spark: SparkSession, base_dir: str, steps: int = 10) -> DataFrame:
    cents, sizes = kmeans.lloyd(_specimens(spark, base_dir), PETAL, GIVEN_CENTROIDS, steps=steps)
    return spark.createDataFrame(
        [(i, c[0], c[1], sizes[i]) for i, c in enumerate(cents)],
        "cluster int, petal_length double, petal_width double, size bigint")


def _scaled(df: DataFrame, features: list[str]):
    rows = df.dropna(subset=features)
    model = fit_standard(rows, features)
    zcols = [f"{c}_z" for c in features]
    return model.transform(rows, suffix="_z"), zcols


def kmeans_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = ["petal_width", "sepal_width"]
    scaled, zcols = _scaled(_specimens(spark, base_dir).select("sample_id", *feats), feats)
    scaled = materialize(scaled)
    cents, sizes, _ = kmeans.fit(scaled, zcols, 4, seed=SEED, restarts=10)
    ordered, osizes, _ = kmeans.order_centroids(cents, sizes)
    return spark.createDataFrame(
        [(i, c[0], c[1], osizes[i]) for i, c in enumerate(ordered)],
        "cluster int, petal_width double, sepal_width double, size bigint")


def cluster_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = ["petal_width", "sepal_length", "petal_length"]
    scaled, zcols = _scaled(_specimens(spark, base_dir).select("sample_id", *feats), feats)
    scaled = materialize(scaled)
    cents, sizes, _ = kmeans.fit(scaled, zcols, 3, seed=SEED, restarts=10)
    ordered, _, _ = kmeans.order_centroids(cents, sizes)
    labelled = kmeans.assign(scaled, zcols, ordered, "cluster_id", distance=None)
    return labelled.select("sample_id", *feats,
                           kmeans.label_column("cluster_id").alias("cluster"))


def cluster_joint_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the three clustered measures of each specimen cluster spread over a common grid."""
    return dist.joint_bins(cluster_specimens(spark, base_dir), ["petal_width", "sepal_length", "petal_length"],
                           "cluster", 10)


# Reference SQL for the specimen jobs (DuckDB).
UNPIVOT_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT sample_id, species, '{m}' AS measurement, {m} AS value FROM specimens"
    for m in SPECIMEN_MEASURES)

STANDARDIZE_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN {c} - avg({c}) OVER () "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in SPECIMEN_MEASURES) + " FROM specimens"

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN count({a}) >= 2 AND stddev_pop({a}) > 0 THEN 1.0 END" if a == b else
       f"corr({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)")
    + " AS r FROM specimens"
    for a in SPECIMEN_MEASURES for b in SPECIMEN_MEASURES)

PAIRWISE_REGRESSION_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_slope({y}, {x}) AS slope, "
    f"regr_intercept({y}, {x}) AS intercept, regr_r2({y}, {x}) AS r2 FROM specimens"
    for x in SPECIMEN_MEASURES for y in SPECIMEN_MEASURES if x != y)

KMEANS_ASSIGN_SQL = """
WITH d AS (SELECT sample_id,
  (petal_length - 1.5) ^ 2 + (petal_width - 0.25) ^ 2 AS d0,
  (petal_length - 4.3) ^ 2 + (petal_width - 1.3) ^ 2 AS d1,
  (petal_length - 5.5) ^ 2 + (petal_width - 2.0) ^ 2 AS d2 FROM specimens)
SELECT sample_id,
  CASE WHEN d0 IS NULL THEN NULL WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END
    ::INTEGER AS cluster,
  sqrt(least(d0, d1, d2)) AS distance
FROM d
"""

KMEANS_INERTIA_SQL = """
SELECT count(*) AS n, coalesce(sum(least((petal_length - 1.5) ^ 2 + (petal_width - 0.25) ^ 2,
  (petal_length - 4.3) ^ 2 + (petal_width - 1.3) ^ 2,
  (petal_length - 5.5) ^ 2 + (petal_width - 2.0) ^ 2)), 0.0) AS inertia
FROM specimens WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL
"""
