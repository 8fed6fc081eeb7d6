import pytest
from pyspark.sql import functions as F

from parcelframe.operators.split import exact_split, seeded_split, split_sizes


def test_sizes_golden():
    assert split_sizes(200) == (112, 48, 40)
    assert split_sizes(198) == (110, 48, 40)


@pytest.mark.parametrize("n", [1, 2, 7, 198, 200, 1001])
def test_exact_counts_unique_key(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    counts = {r[0]: r[1] for r in exact_split(df, ["k"]).groupBy("split").count().collect()}
    train, val, test = split_sizes(n)
    assert counts.get("train", 0) == train
    assert counts.get("validate", 0) == val
    assert counts.get("test", 0) == test


def test_same_assignment_whatever_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in exact_split(df, ["k"], seed=5).collect()}
    b = {r["k"]: r["split"] for r in exact_split(df.repartition(7).orderBy(F.rand(1)), ["k"],
                                                  seed=5).collect()}
    assert a == b


def test_copies_counted_separately(spark):
    # made-up rows: three copies of one row and unique others
    rows = [(1, "a")] * 3 + [(i, "b") for i in range(2, 9)]
    df = spark.createDataFrame(rows, "k long, t string")
    out = exact_split(df)
    assert out.count() == 10
    counts = {r[0]: r[1] for r in out.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == \
        split_sizes(10)
    assert out.where("k = 1").count() == 3


def test_seeded_split_is_per_row(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in seeded_split(df, ["k"]).collect()}
    sub = {r["k"]: r["split"] for r in seeded_split(df.where("k < 100"), ["k"]).collect()}
    assert all(a[k] == v for k, v in sub.items())
    share = sum(1 for v in a.values() if v == "train") / 5000
    assert abs(share - 0.56) < 4 * (0.56 * 0.44 / 5000) ** 0.5


def test_expand_weights_chunks_heavy_rows(spark, monkeypatch):
    from parcelframe.operators import split as split_mod
    monkeypatch.setattr(split_mod, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([("a", 7), ("b", 2), ("c", 3)], "k string, w long")
    out = split_mod.expand_weights(df, "w", index="i")
    got = sorted((r["k"], r["i"]) for r in out.collect())
    assert got == sorted([("a", i) for i in range(1, 8)] + [("b", 1), ("b", 2)]
                         + [("c", i) for i in range(1, 4)])
