import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators import quantiles, ranks
from parcelframe.operators.quantiles import exact_quantiles, quantile_map

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_golden_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x double")
    q = quantile_map(df, "x", [0.25, 0.5, 0.75])
    assert q == {0.25: 3.0, 0.5: 5.0, 0.75: 7.0}


def test_matches_numpy_with_ties_nan_and_nulls(spark):
    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.integers(0, 30, 500)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = quantile_map(df, "x", PROBS)
    clean = np.array([v for v in vals if v is not None and not np.isnan(v)])
    for p in PROBS:
        assert got[p] == pytest.approx(np.quantile(clean, p), rel=1e-12)


def test_groups_over_several_ranges(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "g int, x double")
    out = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", PROBS, ["g"]).collect()}
    for g in range(3):
        arr = np.array([v for k, v in rows if k == g])
        for p in PROBS:
            assert out[(g, p)] == pytest.approx(np.quantile(arr, p), rel=1e-12)


def test_weight_before_each_distinct_value(spark):
    df = spark.createDataFrame([(4.0, 1), (1.0, 1), (2.0, 3), (5.0, 1), (3.0, 1)], "x double, _w long")
    got = {r["x"]: (r[ranks.BEFORE], r["n"]) for r in ranks.rank_distinct(df, "x", total="n").collect()}
    assert got == {1.0: (0, 7), 2.0: (1, 7), 3.0: (4, 7), 4.0: (5, 7), 5.0: (6, 7)}


def test_null_group_is_its_own_group(spark):
    rows = [(None, float(v)) for v in range(9)] + [(1, float(v)) for v in range(5)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", [0.5], ["g"]).collect()}
    assert got == {(None, 0.5): 4.0, (1, 0.5): 2.0}


def test_groups_match_numpy_on_properties(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/property_records.parquet").select("fips", "lotsizesquarefeet")
    got = {(r["fips"], r["p"]): r["value"]
           for r in exact_quantiles(rows, "lotsizesquarefeet", PROBS, ["fips"]).collect()}
    values = {}
    for fips, v in rows.collect():
        if v is not None and not np.isnan(v):
            values.setdefault(fips, []).append(v)
    assert got.keys() == {(g, p) for g in values for p in PROBS}
    for (g, p), v in got.items():
        assert v == pytest.approx(np.quantile(values[g], p), rel=1e-12)


def test_limits_passed_are_found_by_halving(spark):
    """A value is compared with few of many limits, and the number is that of comparing all."""
    compared = []

    def passed(i):
        compared.append(i)
        return F.col("id") > i

    found = spark.range(50).select("id", quantiles._number_passed(passed, 0, 43).alias("n")).collect()
    assert sorted(compared) == list(range(43))
    assert [r["n"] for r in found] == [min(r["id"], 43) for r in found]
