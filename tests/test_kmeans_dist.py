import numpy as np
import pytest

from parcelframe.operators import distributions as dist
from parcelframe.operators import kmeans


def test_kmeans_golden(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    cents, sizes = kmeans.lloyd(df, ["x", "y"], [(0.0, 0.0), (10.0, 0.0)])
    assert cents == [(0.0, 1.0), (10.0, 1.0)] and sizes == [2, 2]
    assert kmeans.inertia(df, ["x", "y"], cents) == (4, 4.0)


def test_fit_is_local_optimum(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(c, 0.3, size=(50, 2)) for c in [(0, 0), (3, 3), (0, 4)]])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    cents, sizes, cost = kmeans.fit(df, ["x", "y"], 3)
    again, _ = kmeans.lloyd(df, ["x", "y"], cents, steps=1)
    assert np.allclose(again, cents)
    assert sum(sizes) == 150


def test_histogram_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    got = [r["count"] for r in dist.histogram(df, "x", bins=5).orderBy("bin").collect()]
    assert got == [2, 2, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = dist.histogram(const, "x", bins=2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_box_summary(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x double")
    r = dist.box_summary(df, "x").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_sample_by_group_exact_sizes(spark):
    rows = [(i % 3, i) for i in range(500)] + [(5, 1), (5, 1)]
    df = spark.createDataFrame(rows, "g int, v long")
    counts = {r[0]: r[1] for r in dist.sample_by_group(df, ["g"], k=50).groupBy("g").count()
              .collect()}
    assert counts == {0: 50, 1: 50, 2: 50, 5: 2}


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(0, float(v)) for v in rng.normal(size=300)], "g int, x double")
    rows = sorted(dist.density_by_group(df, "x", ["g"]).collect(), key=lambda r: r["point"])
    xs = np.array([r["x"] for r in rows])
    ys = np.array([r["density"] for r in rows])
    assert len(rows) == 100
    assert np.trapezoid(ys, xs) == pytest.approx(1.0, abs=0.02)


def test_starts_find_small_far_clusters(spark):
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(20_000, 2)), rng.normal(size=(3, 2)) * 0.1 + 500, rng.normal(size=(2, 2)) * 0.1 - 900])
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    fits = [kmeans.fit(d, ["x", "y"], 3, restarts=3) for d in (df, df.repartition(7))]
    assert all(sorted(sizes) == [2, 3, 20_000] for _, sizes, _ in fits)
    assert np.allclose(sorted(fits[0][0]), sorted(fits[1][0]))


def test_fit_with_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)] * 3 + [(None,), (float("nan"),)], "x double")
    centroids, sizes, cost = kmeans.fit(df, ["x"], 4)
    assert (sorted(centroids), sorted(sizes), cost) == ([(1.0,), (2.0,)], [3, 5], 0.0)
    labelled = kmeans.assign(df, ["x"], centroids).where("x is null or isnan(x)").collect()
    assert [(r.cluster, r.distance) for r in labelled] == [(None, None)] * 2
