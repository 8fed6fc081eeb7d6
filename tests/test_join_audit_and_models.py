"""Key audit, cleaning funnel, joint bins, group tests and the error model against plain code."""

import numpy as np
import pandas as pd
import pytest
from conftest import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F

from parcelframe.operators.distributions import joint_bins
from parcelframe.operators.funnel import count_steps
from parcelframe.operators.joins import audit_keys
from parcelframe.operators.regression import fit_linear
from parcelframe.operators.stats import welch_tests
from parcelframe.plans import assembly, property_prep, specimens, valuation_errors


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_join_audit_matches_sql(spark, folder):
    assert_same_rows(spark_rows(assembly.audit_join_keys(spark, folder)), duck(assembly.AUDIT_JOIN_KEYS_SQL, folder))


def test_join_audit_of_empty_tables(spark):
    child = spark.createDataFrame([(None,), ("a",), ("a",), ("b",)], "k string")
    tables = {"child": child, "none": child.limit(0)}
    rows = audit_keys(tables, [("child", "k", "none"), ("none", "k", "child"), ("child", "k", "child")]).collect()
    assert {tuple(r) for r in rows} == {
        ("child", "k", "none", 4, 1, 3, 2), ("none", "k", "child", 0, 0, 0, 0), ("child", "k", "child", 4, 1, 0, 0)}


@pytest.mark.parametrize("axes", [1, 2, 3])
def test_joint_bins_equal_numpy(spark, axes):
    rng = np.random.default_rng(axes)
    points = np.round(rng.normal(size=(500, 3)), 1)
    points[:, 2] = 4.0
    groups = rng.integers(0, 3, 500)
    columns = ["x", "y", "z"][:axes]
    df = spark.createDataFrame([(int(g), *map(float, p)) for g, p in zip(groups, points)] + [(9, None, 1.0, 1.0)],
                               "g int, x double, y double, z double")
    found = {tuple(r)[:-1]: r["count"] for r in joint_bins(df, columns, "g", 7).collect()}
    used = points[:, :axes]
    ranges = [(c.min(), c.max()) if c.min() < c.max() else (c.min() - 0.5, c.max() + 0.5) for c in used.T]
    for g in range(3):
        counts, _ = np.histogramdd(used[groups == g], bins=7, range=ranges)
        assert {k[1:]: n for k, n in found.items() if k[0] == g} == {
            tuple(map(int, i)): int(counts[tuple(i)]) for i in np.argwhere(counts)}


def test_cluster_bins_add_up(spark, folder):
    cells = spark_rows(specimens.cluster_joint_bins(spark, folder))
    sizes = specimens.cluster_specimens(spark, folder).groupBy("cluster").count().collect()
    assert cells.groupby("cluster")["count"].sum().to_dict() == {r["cluster"]: r["count"] for r in sizes}


def test_funnel_equals_one_filter_after_another(spark, folder):
    found = [tuple(r) for r in property_prep.cleaning_funnel(spark, folder).orderBy("step").collect()]
    left = assembly.build_entities(spark, folder).toPandas()
    counts = [len(left)]
    left = left[left.propertylandusetypeid.isin(property_prep.SINGLE_USE_CODES)]
    counts.append(len(left))
    left = left[(left.bedroomcnt > 0) & (left.bathroomcnt > 0) & (left.calculatedfinishedsquarefeet > 350)
                & ~(left.unitcnt > 1)]
    counts.append(len(left))
    kept = [c for c in left.columns if c != "parcelid" and left[c].notna().sum() >= 0.5 * len(left)]
    left = left[left[kept].notna().sum(axis=1) >= (1 - 0.7) * len(kept)][kept]
    counts.append(len(left))
    left = left[left.taxvaluedollarcnt < 5_000_000]
    counts.append(len(left))
    left = left.dropna(subset=[c for c in kept if c not in property_prep.MAY_BE_MISSING])
    counts.append(len(left))
    names = ["assembled", "single_use", "livable", "sparse", "value_cap", "complete"]
    assert found == list(zip(range(6), names, counts))


def test_steps_fail_on_null_and_empty_tables(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    steps = [("all", F.lit(True)), ("small", F.col("x") < 3), ("any", F.lit(True))]
    assert [r.num_rows for r in count_steps(df, steps).orderBy("step").collect()] == [3, 1, 1]
    assert [r.num_rows for r in count_steps(df.limit(0), steps).collect()] == [0, 0, 0]


def test_dropped_columns(spark, folder):
    records = spark.read.parquet(f"{folder}/property_records.parquet")
    left = property_prep.drop_unused_columns(spark, folder)
    assert left.columns == [c for c in records.columns if c not in property_prep.UNUSED_COLUMNS]
    assert left.count() == records.count()
    with pytest.raises(KeyError, match="no_such_column"):
        property_prep.drop_unused_columns(spark, folder, ["id", "no_such_column"])


def test_welch_statistics(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 4.0)] + [("b", v) for v in (2.0, 4.0, 9.0)] + [("c", 1.0), ("a", None)]
    g = F.col("g")
    found = welch_tests(spark.createDataFrame(rows, "g string, x double"), "x", {
        "ab": (g == "a", g == "b"), "one": (g == "a", g == "c"), "none": (g == "a", g == "d")}).collect()
    assert found[0].asDict() == pytest.approx({
        "test": "ab", "n_a": 4, "n_b": 3, "mean_a": 2.5, "mean_b": 5.0, "t": -1.147079, "dof": 2.388385, "p_value": 0.353209},
        abs=1e-6)
    assert tuple(found[1]) == ("one", 4, 1, 2.5, 1.0, None, None, None)
    assert tuple(found[2]) == ("none", 4, 0, 2.5, None, None, None, None)


def test_group_tests_cover_the_sold_homes(spark, folder):
    found = {r.test: r for r in valuation_errors.error_group_tests(spark, folder).collect()}
    homes = assembly.build_entities(spark, folder).toPandas().drop_duplicates("id")
    a, b = (homes[homes.fips == c].zestimateerror for c in (6037, 6059))
    row = found["county_6037_6059"]
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert row.t == pytest.approx((a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b)))
    assert found["tax_delinquent"].n_a + found["tax_delinquent"].n_b == len(homes)


def test_linear_fit_equals_numpy_and_takes_repeated_features(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 2)) * [1.0, 1e6] + [5.0, 3e6]
    y = 2 + 3 * x[:, 0] - 1e-6 * x[:, 1] + rng.normal(size=200)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "twice": 2 * x[:, 0], "same": 1.0, "y": y}))
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    model = fit_linear(df, ["a", "b"], "y")
    assert [model.intercept, *model.coefficients] == pytest.approx(expected, rel=1e-8)
    fitted = np.column_stack([np.ones(200), x]) @ expected
    odd = fit_linear(df, ["a", "b", "twice", "same"], "y")
    assert [r[0] for r in df.select(odd.predict()).collect()] == pytest.approx(fitted, rel=1e-8)


def test_error_model_keeps_its_laws(spark, folder, tmp_path):
    rows = spark_rows(valuation_errors.predict_estimate_error(spark, folder, str(tmp_path)))
    assert rows.id.is_unique
    parcels = rows.drop_duplicates(["parcelid", "split"])
    assert parcels.parcelid.is_unique
    n = len(parcels)
    sizes = parcels.split.value_counts()
    assert sizes["test"] == int(np.ceil(0.2 * n)) and sizes["train"] == int(np.floor(0.7 * (n - sizes["test"])))
    train = rows[rows.split == "train"]
    residual = train.predicted - train.estimate_error
    assert residual.sum() == pytest.approx(0, abs=1e-8)
    assert rows.baseline.unique() == pytest.approx([train.estimate_error.mean()])
    records = pd.read_parquet(f"{folder}/property_records.parquet").drop_duplicates("id").set_index("id")
    for measure in ["bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt"]:
        assert abs(np.corrcoef(residual, records.loc[train.id, measure])[0, 1]) < 1e-8
    assert spark.read.parquet(f"{tmp_path}/coefficients").count() == 8
    errors = {r.split: r for r in spark.read.parquet(f"{tmp_path}/errors").collect()}
    assert errors["train"].rmse == pytest.approx(np.sqrt((residual ** 2).mean()))
    assert errors["train"].rmse <= errors["train"].baseline_rmse
