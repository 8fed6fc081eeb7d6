"""Profiling and preparation jobs checked against straightforward pandas computations."""

import math

import numpy as np
import pandas as pd
import pytest
from conftest import spark_rows

from parcelframe.plans import property_prep, property_profile, reports
from parcelframe.sources.tables import PROPERTY_COLUMNS


@pytest.fixture(scope="module")
def props(odd_dir):
    return pd.read_parquet(f"{odd_dir}/property_records.parquet")


def _missing(frame):
    return frame.isna()


def test_missing_by_column(spark, odd_dir, props):
    got = {r["column_name"]: (r["num_rows_missing"], r["pct_rows_missing"])
           for r in property_profile.missing_by_column(spark, odd_dir).collect()}
    miss = _missing(props)
    assert set(got) == set(props.columns)
    for c in props.columns:
        assert got[c][0] == int(miss[c].sum())
        assert got[c][1] == pytest.approx(100.0 * miss[c].sum() / len(props))


def test_missing_by_row_and_summary(spark, odd_dir, props):
    counts = _missing(props).sum(axis=1)
    got = spark_rows(property_profile.missing_by_row(spark, odd_dir))
    assert len(got) == len(props)
    share = counts.value_counts()
    assert sorted(got["num_cols_missing"].tolist()) == sorted(counts.tolist())
    for _, r in got.head(200).iterrows():
        assert r["num_rows"] == share[r["num_cols_missing"]]
        assert r["pct_cols_missing"] == pytest.approx(100.0 * r["num_cols_missing"] / 49)
    summary = {r["num_cols_missing"]: r["num_rows"]
               for r in property_profile.missing_row_summary(spark, odd_dir).collect()}
    assert summary == {int(k): int(v) for k, v in share.items()}


def test_missing_mask(spark, odd_dir, props):
    got = spark_rows(property_profile.missing_mask(spark, odd_dir).where("id % 97 = 0"))
    miss = _missing(props)
    for _, r in got.iterrows():
        row = props.index[props["id"] == r["id"]][0]
        expect = [c for c in props.columns if miss.loc[row, c]]
        assert list(r["missing_columns"]) == expect
        assert r["any_missing"] == bool(expect)


def test_sparse_columns_threshold(spark, odd_dir, props):
    got = {r["column_name"] for r in property_profile.sparse_columns(spark, odd_dir).collect()}
    pct = 100.0 * _missing(props).sum() / len(props)
    assert got == set(pct[pct > 50].index)


def test_table_info(spark, odd_dir, props):
    rows = {r["column_name"]: r for r in property_profile.table_info(spark, odd_dir).collect()}
    types = dict(PROPERTY_COLUMNS)
    for c in props.columns:
        assert rows[c]["data_type"] == types[c]
        assert rows[c]["non_missing"] == int(props[c].notna().sum())
        assert rows[c]["total_rows"] == len(props)


def test_describe_numeric(spark, odd_dir, props):
    got = {(r["column_name"], r["statistic"]): r["value"]
           for r in property_profile.describe_numeric(spark, odd_dir).collect()}
    numeric = [c for c, t in PROPERTY_COLUMNS if t in ("bigint", "double")
               and c not in ("parcelid", "id")]
    for c in numeric:
        s = props[c].dropna().astype(float)
        assert got[(c, "count")] == len(s)
        if len(s) == 0:
            assert got[(c, "mean")] is None
            continue
        assert got[(c, "mean")] == pytest.approx(s.mean(), rel=1e-9)
        assert got[(c, "min")] == s.min() and got[(c, "max")] == s.max()
        for p, label in [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]:
            assert got[(c, label)] == pytest.approx(s.quantile(p), rel=1e-9, abs=1e-9)
        if len(s) > 1:
            assert got[(c, "std")] == pytest.approx(s.std(), rel=1e-7)


def test_drop_sparse_allowed_and_required(spark, odd_dir, props):
    miss = _missing(props)
    rows = len(props)
    present = rows - miss.sum()
    kept = [c for c in props.columns if present[c] >= (1 - 0.5) * rows]
    need = (1 - 0.7) * len(kept)
    keep_rows = (~miss[kept]).sum(axis=1) >= need
    got = spark_rows(property_prep.drop_sparse_allowed(spark, odd_dir))
    assert len(got) == int(keep_rows.sum())
    assert list(got["kept_columns"].iloc[0]) == kept
    kept_r = [c for c in props.columns if present[c] >= round(0.5 * rows)]
    keep_r = (~miss[kept_r]).sum(axis=1) >= round(0.7 * len(kept_r))
    got_r = spark_rows(property_prep.drop_sparse_required(spark, odd_dir))
    assert len(got_r) == int(keep_r.sum())
    assert list(got_r["kept_columns"].iloc[0]) == kept_r


def test_fill_median(spark, odd_dir, props):
    got = spark_rows(property_prep.fill_median(spark, odd_dir))
    for c in ["lotsizesquarefeet", "buildingqualitytypeid"]:
        med = props[c].dropna().median()
        assert got[c].isna().sum() == 0
        filled = got.loc[got["id"].isin(props.loc[props[c].isna(), "id"]), c]
        assert (filled == med).all()


def test_fill_constants(spark, odd_dir, props):
    got = spark_rows(property_prep.fill_constants(spark, odd_dir))
    assert len(got) == len(props)
    assert got["unitcnt"].isna().sum() == 0
    assert (got.loc[got["id"].isin(props.loc[props["propertyzoningdesc"].isna(), "id"]),
                    "propertyzoningdesc"] == "None").all()


def test_iqr_filter_columns(spark, odd_dir, props):
    cur = props
    for c in ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt"]:
        s = cur[c].dropna()
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        iqr = q3 - q1
        cur = cur[(cur[c] > q1 - 1.5 * iqr) & (cur[c] < q3 + 1.5 * iqr)]
    got = property_prep.iqr_filter_columns(spark, odd_dir)
    assert got.count() == len(cur)


def test_spearman_matches_pandas(spark, odd_dir, props):
    r = property_profile.spearman(spark, odd_dir).first()
    pairs = props[["taxvaluedollarcnt", "calculatedfinishedsquarefeet"]].dropna()
    rho = pairs["taxvaluedollarcnt"].rank().corr(pairs["calculatedfinishedsquarefeet"].rank())
    assert r["n"] == len(pairs)
    assert r["rho"] == pytest.approx(rho, rel=1e-9)
    assert 0.0 <= r["p_value"] <= 1.0


def test_letter_values(spark, odd_dir, props):
    got = {(r["fips"], r["level"]): r for r in property_profile.letter_values(spark, odd_dir)
           .collect()}
    overall = props["taxvaluedollarcnt"].dropna().mean()
    for fips, grp in props.dropna(subset=["fips"]).groupby("fips"):
        s = grp["taxvaluedollarcnt"].dropna()
        depth = max(1, int(math.floor(math.log2(len(s)))) - 3)
        for i in range(1, depth + 1):
            r = got[(fips, i)]
            assert r["lower"] == pytest.approx(s.quantile(2.0 ** -(i + 1)), rel=1e-9)
            assert r["upper"] == pytest.approx(s.quantile(1 - 2.0 ** -(i + 1)), rel=1e-9)
            assert r["overall_mean"] == pytest.approx(overall, rel=1e-9)
        assert (fips, depth + 1) not in got


def test_profile_categorical(spark, odd_dir, props):
    got = {(r["variable"], r["label"]): (r["count"], r["percent"])
           for r in reports.profile_categorical(spark, odd_dir).collect()}
    fips = props["fips"].dropna().map(lambda v: str(int(v))).value_counts()
    for label, n in fips.items():
        assert got[("fips", label)][0] == n
        assert got[("fips", label)][1] == round(100.0 * n / fips.sum(), 2)
    flags = props["taxdelinquencyflag"].dropna().value_counts()
    assert sum(v[0] for k, v in got.items() if k[0] == "taxdelinquencyflag") == flags.sum()


def test_profile_numeric_sections(spark, odd_dir, props):
    got = spark_rows(reports.profile_numeric(spark, odd_dir))
    s = props["bedroomcnt"].dropna()
    hist = got[(got.variable == "bedroomcnt") & (got.section == "hist")]
    assert len(hist) == 10 and hist["value"].sum() == len(s)
    counts, _ = np.histogram(s, bins=10, range=(s.min(), s.max()))
    assert [hist.loc[hist.label == str(i), "value"].iloc[0] for i in range(10)] == list(counts)
    box = got[(got.variable == "bedroomcnt") & (got.section == "box")].set_index("label")["value"]
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box["lower_whisker"] == s[s >= lo].min()
    assert box["upper_whisker"] == s[s <= hi].max()
    assert box["outliers"] == ((s < lo) | (s > hi)).sum()
