"""Cells, indicators, split shares and numeric reports on made-up rows with many levels."""

import pandas as pd
import pytest

from parcelframe.operators import encode, kmeans, stats, summary
from parcelframe.operators.split import exact_split
from parcelframe.plans import reports


def test_more_than_a_thousand_levels(spark):
    df = spark.range(2400).selectExpr("cast(id % 1200 as string) a", "cast(id % 2 as string) b")
    cells = stats.contingency_cells(df, "a", "b").toPandas()
    assert len(cells) == 2400 and cells["observed"].sum() == 2400
    assert abs(cells["expected"].sum() - 2400) < 1e-6
    assert summary.crosstab(df, "b", "a").count() == 3 * 1201
    row = encode.one_hot_map(df.where("a < '2'"), "a").first()
    assert sum(row["dummies"].values()) <= 1


def test_fit_fails_if_it_does_not_settle(spark):
    df = spark.range(20_000).selectExpr("rand(1) * id x", "rand(2) y")
    with pytest.raises(RuntimeError, match="still move"):
        kmeans.fit(df, ["x", "y"], 5, max_steps=1)


def test_split_shares_hold_for_every_seed(spark):
    df = spark.range(1045).toDF("id")
    for seed in range(5):
        sizes = {r["split"]: r["count"] / 1045 for r in exact_split(df, seed=seed).groupBy("split").count().collect()}
        assert abs(sizes["train"] - 0.56) < 0.01 and abs(sizes["test"] - 0.2) < 0.01


def test_numeric_report_leaves_out_nan(spark, sf_dir):
    base = reports.labelled_properties(spark, sf_dir).select(reports.CLASS, "lotsizesquarefeet").toPandas()
    expected = base.dropna().groupby(reports.CLASS)["lotsizesquarefeet"].agg(["count", "mean", "std", "max"])
    found = reports.bivariate_numeric(spark, sf_dir).where(
        "variable = 'lotsizesquarefeet' and section = 'describe' and statistic in ('count', 'mean', 'std', 'max')").toPandas()
    table = found.pivot_table(index="label", columns="statistic", values="value")[["count", "mean", "std", "max"]]
    pd.testing.assert_frame_equal(table, expected, check_names=False, check_dtype=False)
