import numpy as np
import pytest

from parcelframe.operators import stats


def _counts_frame(spark, table):
    rows = []
    for a, row in enumerate(table):
        for b, n in enumerate(row):
            rows += [(a, b)] * n
    return spark.createDataFrame(rows, "a int, b int")


def test_chi_square_golden(spark):
    df = _counts_frame(spark, [[10, 20], [30, 40]])
    cells = {(r["a"], r["b"]): (r["observed"], r["expected"])
             for r in stats.contingency_cells(df, "a", "b").collect()}
    assert cells == {(0, 0): (10, 12.0), (0, 1): (20, 18.0), (1, 0): (30, 28.0),
                     (1, 1): (40, 42.0)}
    out = stats.chi_square(df, "a", "b").first()
    assert out["statistic"] == pytest.approx(0.446429, abs=1e-6)
    assert out["p_value"] == pytest.approx(0.504036, abs=1e-6)
    assert out["dof"] == 1


def test_chi_square_empty_cell_counts(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 0)], "a int, b int")
    cells = {(r["a"], r["b"]): r["observed"]
             for r in stats.contingency_cells(df, "a", "b").collect()}
    assert cells[(0, 1)] == 0 and sum(cells.values()) == 4


def test_mann_whitney_golden(spark):
    rows = [(float(v), 0) for v in [1, 2, 2, 4]] + [(float(v), 1) for v in [2, 3, 5, 6, 7]]
    df = spark.createDataFrame(rows, "x double, g int")
    out = stats.mann_whitney(df, "x", "g").first()
    assert out["u"] == pytest.approx(3.0)
    assert out["sigma"] == pytest.approx(4.013865, abs=1e-6)
    assert out["z"] == pytest.approx(1.619387, abs=1e-6)
    assert out["p_value"] == pytest.approx(0.105364, abs=1e-6)


def test_spearman_golden(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip([1, 2, 3, 4, 5], [5, 6, 7, 8, 7])], "x double, y double")
    out = stats.spearman(df, "x", "y").first()
    assert out["rho"] == pytest.approx(0.820783, abs=1e-6)
    assert out["p_value"] == pytest.approx(0.088587, abs=1e-6)


def test_correlation_and_regression_match_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    r = {(t["col_a"], t["col_b"]): t["r"]
         for t in stats.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert r[("x", "y")] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    assert r[("x", "x")] == 1.0 and r[("c", "c")] is None and r[("x", "c")] is None
    reg = {(t["x"], t["y"]): t for t in stats.pairwise_regression(df, ["x", "y", "c"]).collect()}
    slope, icpt = np.polyfit(x, y, 1)
    assert reg[("x", "y")]["slope"] == pytest.approx(slope, rel=1e-9)
    assert reg[("x", "y")]["intercept"] == pytest.approx(icpt, rel=1e-9, abs=1e-12)
    assert reg[("c", "x")]["slope"] is None


def test_mann_whitney_one_sided(spark):
    rows = [(float(v), 0) for v in [1, 2, 2, 4]] + [(float(v), 1) for v in [2, 3, 5, 6, 7]]
    df = spark.createDataFrame(rows, "x double, g int")
    less = stats.mann_whitney(df, "x", "g", "less").first()["p_value"]
    greater = stats.mann_whitney(df, "x", "g", "greater").first()["p_value"]
    two = stats.mann_whitney(df, "x", "g").first()["p_value"]
    assert less == pytest.approx(two / 2, rel=1e-9)
    assert greater > 0.5
