"""Property tests: exact quantiles, histograms, rank-sum symmetry and split counts hold for
arbitrary small inputs, including ties, NaN and NULL."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelframe.operators import distributions as dist
from parcelframe.operators import stats
from parcelframe.operators.quantiles import exact_quantiles
from parcelframe.operators.split import exact_split, split_sizes

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e3, 1e3),
                            st.just(float("nan")), st.none()), min_size=1, max_size=60)


@SETTINGS
@given(vals=values, groups=st.integers(1, 3))
def test_exact_quantiles_match_numpy(spark, vals, groups):
    rows = [(i % groups, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", probs, ["g"]).collect()}
    for g in range(groups):
        clean = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        for p in probs:
            if len(clean) == 0:
                assert (g, p) not in got
            else:
                assert got[(g, p)] == pytest.approx(np.quantile(clean, p), rel=1e-9, abs=1e-9)


@SETTINGS
@given(vals=st.lists(st.floats(-50, 50), min_size=1, max_size=80), bins=st.integers(1, 12))
def test_histogram_counts_sum_to_n(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = sorted(dist.histogram(df, "x", bins).collect(), key=lambda r: r["bin"])
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == len(vals)
    lo, hi = dist.bin_range(min(vals), max(vals))
    w = (hi - lo) / bins
    for r in rows:
        # The last bin also takes the top edge, and what rounding puts beyond it.
        inside = [v for v in vals if lo + r["bin"] * w <= v and (r["bin"] == bins - 1 or v < lo + (r["bin"] + 1) * w)]
        assert r["count"] == len(inside)


@SETTINGS
@given(a=st.lists(st.integers(0, 6), min_size=1, max_size=25),
       b=st.lists(st.integers(0, 6), min_size=1, max_size=25))
def test_rank_sum_statistics_are_symmetric(spark, a, b):
    rows = [(float(v), 0) for v in a] + [(float(v), 1) for v in b]
    df = spark.createDataFrame(rows, "x double, g int")
    flipped = spark.createDataFrame([(v, 1 - g) for v, g in rows], "x double, g int")
    u0 = stats.mann_whitney(df, "x", "g").first()
    u1 = stats.mann_whitney(flipped, "x", "g").first()
    assert u0["u"] + u1["u"] == pytest.approx(len(a) * len(b))
    if u0["p_value"] is not None:
        assert u0["p_value"] == pytest.approx(u1["p_value"])


@SETTINGS
@given(n=st.integers(1, 300), parts=st.integers(1, 7), seed=st.integers(0, 10_000))
def test_exact_split_counts_and_partition_independence(spark, n, parts, seed):
    df = spark.range(n).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in exact_split(df, ["k"], seed=seed).collect()}
    b = {r["k"]: r["split"] for r in exact_split(df.repartition(parts), ["k"], seed=seed)
         .collect()}
    assert a == b and len(a) == n
    train, val, test = split_sizes(n)
    counts = [sum(1 for v in a.values() if v == s) for s in ("train", "validate", "test")]
    assert counts == [train, val, test]
