"""Shopper and specimen jobs checked by laws and by direct NumPy computations."""

import math

import numpy as np
import pandas as pd
import pytest
from conftest import spark_rows

from parcelframe.functions.special import chi2_sf, normal_sf
from parcelframe.operators import encode
from parcelframe.operators.split import split_sizes
from parcelframe.plans import property_prep, property_profile, shoppers, specimens


@pytest.fixture(scope="module")
def mall(odd_dir):
    return pd.read_parquet(f"{odd_dir}/mall_customers.parquet")


@pytest.fixture(scope="module")
def spec(odd_dir):
    return pd.read_parquet(f"{odd_dir}/specimens.parquet")


def _flags(m):
    male = (m["gender"].str.strip().str.lower() == "male").astype(int)
    high = (m["spending_score"] > 50).astype(int)
    return male, high


def test_chi_square_bruteforce(spark, odd_dir, mall):
    m = mall[mall["spending_score"].notna()]
    male, high = _flags(m)
    obs = pd.crosstab(male, high).to_numpy(dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    diff = np.abs(obs - exp)
    stat = (((diff - np.minimum(0.5, diff)) ** 2) / exp).sum()
    r = shoppers.chi_square(spark, odd_dir).first()
    assert r["dof"] == 1
    assert r["statistic"] == pytest.approx(stat, rel=1e-9)
    assert r["p_value"] == pytest.approx(chi2_sf(stat, 1), rel=1e-9)


def test_mann_whitney_bruteforce(spark, odd_dir, mall):
    m = mall[mall["spending_score"].notna()]
    male, _ = _flags(m)
    ranks = m["spending_score"].rank()
    n0, n1 = int((male == 0).sum()), int((male == 1).sum())
    u = ranks[male == 0].sum() - n0 * (n0 + 1) / 2
    t = m["spending_score"].value_counts().to_numpy(dtype=float)
    n = n0 + n1
    sigma = math.sqrt(n0 * n1 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (abs(u - n0 * n1 / 2) - 0.5) / sigma
    r = shoppers.mann_whitney(spark, odd_dir).first()
    assert (r["n0"], r["n1"]) == (n0, n1)
    assert r["u"] == pytest.approx(u) and r["sigma"] == pytest.approx(sigma)
    assert r["p_value"] == pytest.approx(2 * normal_sf(z), rel=1e-9)


def test_density_bruteforce(spark, odd_dir, mall):
    m = mall[mall["spending_score"].notna() & mall["annual_income"].notna()]
    male, high = _flags(m)
    got = spark_rows(shoppers.density_by_group(spark, odd_dir))
    for (a, b), grp in m.groupby([male, high]):
        v = grp["annual_income"].to_numpy(dtype=float)
        h = v.std(ddof=1) * len(v) ** -0.2
        xs = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None]) / h) ** 2).sum(1) / (
            len(v) * h * math.sqrt(2 * math.pi))
        sub = got[(got.male == a) & (got.high_score == b)].sort_values("point")
        assert np.allclose(sub["x"], xs, rtol=1e-9)
        assert np.allclose(sub["density"], dens, rtol=1e-9)


def test_one_hot_laws(spark, odd_dir, mall):
    got = spark_rows(shoppers.one_hot(spark, odd_dir))
    levels = sorted(mall["gender"].dropna().unique())
    assert len(got) == len(mall)
    for _, r in got.iterrows():
        assert sorted(r["dummies"]) == levels[1:]
        assert sum(r["dummies"].values()) == (1 if r["gender"] in levels[1:] else 0)


def test_letter_values_long(spark, odd_dir, mall):
    got = {(r["measurement"], r["gender"], r["level"]): r
           for r in shoppers.letter_values_long(spark, odd_dir).collect()}
    for (g, grp) in mall.groupby("gender"):
        s = grp["annual_income"].dropna()
        depth = max(1, int(math.floor(math.log2(len(s)))) - 3)
        for i in range(1, depth + 1):
            r = got[("annual_income", g, i)]
            assert r["lower"] == pytest.approx(s.quantile(2.0 ** -(i + 1)))
            assert r["upper"] == pytest.approx(s.quantile(1 - 2.0 ** -(i + 1)))


def test_split_features_target_counts(spark, odd_dir, mall):
    got = spark_rows(shoppers.split_features_target(spark, odd_dir))
    train, val, test = split_sizes(len(mall))
    counts = got["split"].value_counts()
    assert (counts["train"], counts["validate"], counts["test"]) == (train, val, test)
    assert set(got.columns) == {"customer_id", "split", "features", "target"}


def test_prepare_customers_laws(spark, odd_dir, mall):
    got = spark_rows(shoppers.prepare_customers(spark, odd_dir))
    s = mall["annual_income"].dropna()
    fence = s.quantile(0.75) + 1.5 * (s.quantile(0.75) - s.quantile(0.25))
    kept = mall[mall["annual_income"] < fence]
    assert len(got) == len(kept)
    train, val, test = split_sizes(len(kept))
    counts = got["split"].value_counts()
    assert (counts["train"], counts["validate"], counts["test"]) == (train, val, test)
    tr = got[got.split == "train"]
    for c in ["age", "annual_income", "spending_score"]:
        assert tr[c].min() == pytest.approx(0.0) and tr[c].max() == pytest.approx(1.0)


def _check_local_optimum(x, labels):
    cents = np.array([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    d2 = ((x[:, None, :] - cents[None]) ** 2).sum(axis=2)
    best = d2.min(axis=1)
    own = d2[np.arange(len(x)), labels]
    assert np.all(own <= best + 1e-9)


def test_segment_customers_is_local_optimum(spark, odd_dir, mall):
    got = spark_rows(shoppers.segment_customers(spark, odd_dir))
    m = mall.dropna(subset=["age", "spending_score"])
    assert len(got) == len(m)
    feats = got[["age", "spending_score"]].to_numpy(dtype=float)
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    labels = got["cluster"].str.replace("cluster_", "").astype(int).to_numpy()
    assert set(labels) == {0, 1, 2}
    _check_local_optimum(z, labels)
    cents = [z[labels == k].mean(axis=0).tolist() for k in range(3)]
    assert cents == sorted(cents)
    prof = {r["cluster"]: r for r in shoppers.cluster_profile(spark, odd_dir).collect()}
    for k in range(3):
        sub = got[labels == k]
        assert prof[f"cluster_{k}"]["size"] == len(sub)
        assert prof[f"cluster_{k}"]["age"] == pytest.approx(sub["age"].mean())


def test_elbow_decreasing_and_close_to_restarts(spark, odd_dir):
    curve = {r["k"]: r["inertia"] for r in shoppers.kmeans_elbow(spark, odd_dir).collect()}
    assert sorted(curve) == list(range(2, 12))
    assert curve[2] > curve[11] > 0
    rows = pd.read_parquet(f"{odd_dir}/mall_customers.parquet")[["age", "spending_score"]].dropna().to_numpy(dtype=float)
    z = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    rng = np.random.default_rng(5)
    for k, inertia in curve.items():
        best = np.inf
        for _ in range(10):
            centers = z[rng.choice(len(z), k, replace=False)]
            for _ in range(60):
                nearest = ((z[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
                centers = np.array([z[nearest == c].mean(axis=0) if (nearest == c).any() else centers[c] for c in range(k)])
            best = min(best, ((z[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum())
        assert inertia <= 1.05 * best


def test_scaling_effect_counts_every_complete_shopper(spark, odd_dir, mall):
    cells = shoppers.kmeans_scaling_effect(spark, odd_dir).collect()
    assert sum(r["count"] for r in cells) == len(mall.dropna(subset=["age", "spending_score"]))
    sizes = shoppers.cluster_profile(spark, odd_dir).collect()
    by_scaled = {}
    for r in cells:
        by_scaled[f"cluster_{r['scaled_cluster']}"] = by_scaled.get(f"cluster_{r['scaled_cluster']}", 0) + r["count"]
    assert by_scaled == {r["cluster"]: r["size"] for r in sizes}


def test_quantile_labels_refuse_equal_edges(spark):
    df = spark.createDataFrame([(1.0,)] * 9 + [(2.0,)], "x double")
    with pytest.raises(ValueError):
        encode.quantile_bins(df, "x", "label", q=4)


def test_approximate_quantiles_are_near_in_rank(spark, odd_dir):
    errors = np.sort(pd.read_parquet(f"{odd_dir}/estimate_errors.parquet")["logerror"].dropna())
    for r in property_profile.approx_column_quantiles(spark, odd_dir).where("variable = 'logerror'").collect():
        low, high = np.searchsorted(errors, r["value"], "left"), np.searchsorted(errors, r["value"], "right")
        assert low - 0.001 * len(errors) - 1 <= r["p"] * len(errors) <= high + 0.001 * len(errors) + 1


def test_kmeans_fixed_steps_bruteforce(spark, odd_dir, spec):
    x = spec[["petal_length", "petal_width"]].dropna().to_numpy(dtype=float)
    cents = np.array(specimens.GIVEN_CENTROIDS, dtype=float)
    for _ in range(10):
        labels = ((x[:, None] - cents[None]) ** 2).sum(axis=2).argmin(axis=1)
        sizes = np.bincount(labels, minlength=3)
        cents = np.array([x[labels == k].mean(axis=0) if sizes[k] else cents[k]
                          for k in range(3)])
    got = sorted(specimens.kmeans_fixed_steps(spark, odd_dir).collect(), key=lambda r: r[0])
    for k, r in enumerate(got):
        assert r["petal_length"] == pytest.approx(cents[k][0], rel=1e-9)
        assert r["petal_width"] == pytest.approx(cents[k][1], rel=1e-9)
        assert r["size"] == sizes[k]


def test_cluster_specimens_and_centroids(spark, odd_dir, spec):
    got = spark_rows(specimens.cluster_specimens(spark, odd_dir))
    feats = got[["petal_width", "sepal_length", "petal_length"]].to_numpy(dtype=float)
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    labels = got["cluster"].str.replace("cluster_", "").astype(int).to_numpy()
    _check_local_optimum(z, labels)
    cents = sorted(specimens.kmeans_centroids(spark, odd_dir).collect(), key=lambda r: r[0])
    assert sum(r["size"] for r in cents) == len(spec.dropna(subset=["petal_width",
                                                                     "sepal_width"]))
    pairs = [(r["petal_width"], r["sepal_width"]) for r in cents]
    assert pairs == sorted(pairs)


def test_inverse_scale_round_trip(spark, odd_dir, spec):
    got = spark_rows(specimens.inverse_scale(spark, odd_dir)).set_index("sample_id")
    src = spec.set_index("sample_id")
    for c in ["sepal_length", "sepal_width", "petal_length", "petal_width"]:
        a, b = got[c].reindex(src.index), src[c]
        assert (a.isna() == b.isna()).all()
        assert np.allclose(a.dropna(), b.dropna(), rtol=1e-12)


def test_minmax_selected(spark, odd_dir, spec):
    got = spark_rows(specimens.minmax_selected(spark, odd_dir))
    train, val, test = split_sizes(len(spec))
    assert got["split"].value_counts().to_dict() == {"train": train, "validate": val,
                                                     "test": test}
    tr = got[got.split == "train"]
    assert tr["sepal_length"].min() == pytest.approx(0) and tr["sepal_length"].max() == \
        pytest.approx(1)


def test_pair_bins_counts(spark, odd_dir, spec):
    got = spark_rows(specimens.pair_bins(spark, odd_dir))
    pair = spec[["sepal_length", "petal_width"]].dropna()
    sub = got[(got.col_a == "sepal_length") & (got.col_b == "petal_width")]
    assert sub["count"].sum() == len(pair)
    h, _, _ = np.histogram2d(pair["sepal_length"], pair["petal_width"], bins=10)
    assert sorted(sub["count"].tolist()) == sorted(int(v) for v in h.ravel() if v > 0)


def test_sample_by_group_sizes(spark, odd_dir, mall):
    got = spark_rows(shoppers.sample_by_group(spark, odd_dir))
    male, high = _flags(mall)
    sizes = pd.Series(1, index=mall.index).groupby([male, high]).sum()
    counts = got.groupby(["male", "high_score"]).size()
    for key, n in sizes.items():
        assert counts[key] == min(50, n)


def test_split_jobs(spark, odd_dir):
    exact = spark_rows(property_prep.split_exact(spark, odd_dir))
    train, val, test = split_sizes(len(exact))
    assert exact["split"].value_counts().to_dict() == {"train": train, "validate": val,
                                                       "test": test}
    seeded = spark_rows(property_prep.split_seeded(spark, odd_dir))
    n = len(seeded)
    for name, p in [("train", 0.56), ("validate", 0.24), ("test", 0.20)]:
        share = (seeded["split"] == name).mean()
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_split_and_standardize_laws(spark, odd_dir):
    got = spark_rows(property_prep.split_and_standardize(spark, odd_dir))
    tr = got[got.split == "train"]
    for c in property_prep.STANDARDIZED_MEASURES:
        z = tr[f"{c}_scaled"]
        assert abs(z.mean()) < 1e-9
        assert z.std(ddof=0) == pytest.approx(1.0, abs=1e-9) or z.std(ddof=0) == 0


def test_bivariate_binary_agrees_with_single_tests(spark, odd_dir):
    from pyspark.sql import functions as F

    from parcelframe.operators import stats as st
    from parcelframe.plans import reports

    got = spark_rows(reports.bivariate_binary(spark, odd_dir))
    base = reports.labelled_properties(spark, odd_dir)
    one = st.mann_whitney(base, reports.TARGET, "has_pool").first()
    mw = got[(got.variable == "has_pool") & (got.section == "mann_whitney")].set_index(
        "statistic")["value"]
    assert mw["u"] == pytest.approx(one["u"]) and mw["p_value"] == pytest.approx(one["p_value"])
    chi = st.chi_square(base.where(F.col(reports.CLASS).isNotNull()), "has_pool",
                        reports.CLASS).first()
    cs = got[(got.variable == "has_pool") & (got.section == "chi_square")].set_index(
        "statistic")["value"]
    assert cs["statistic"] == pytest.approx(chi["statistic"])
    assert cs["dof"] == chi["dof"]


def test_clean_entities_laws(spark, odd_dir):
    got = spark_rows(property_prep.clean_entities(spark, odd_dir))
    assert len(got) > 0
    assert not got.drop(columns=["zerror_qrtls"]).isna().any().any()
    assert (got["home_value"] < 5_000_000).all()
    assert set(got["county"]) <= {0, 1, 2}
    assert set(got["zerror_qrtls"]) == {"q1", "q2", "q3", "q4"}
    assert "id" not in got.columns and "propertyzoningdesc" not in got.columns
    assert (got["home_age"] == 2021 - got["yearbuilt"]).all()
    q = got["zestimateerror"].quantile([0.25, 0.5, 0.75]).tolist()
    first = got[got["zerror_qrtls"] == "q1"]["zestimateerror"]
    assert first.max() <= q[0]


def test_multivariate_pair_counts_cover_complete_rows(spark, odd_dir):
    from parcelframe.plans import reports

    got = spark_rows(reports.multivariate_profile(spark, odd_dir))
    base = spark_rows(reports.labelled_properties(spark, odd_dir))
    pairs = got[(got.section == "pair_bins") & (got.variable == "bedroomcnt|yearbuilt")]
    complete = base.dropna(subset=["bedroomcnt", "yearbuilt"])
    for cls, grp in complete.groupby(reports.CLASS):
        sub = pairs[pairs["label"].str.startswith(f"{cls}|")]
        assert sub["value"].sum() == len(grp)
    lv = got[got.section == "letter_values"]
    assert set(lv["variable"]) == set(reports.NUMERIC_VARIABLES)
