"""Ingestion, CSV snapshots and streaming jobs: exact round trips and batch equivalence."""

import math
import os

import pandas as pd
import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from parcelframe.plans import assembly, ingestion
from parcelframe.sources import ingest
from parcelframe.sources.csv_snapshot import csv_round_trip
from parcelframe.sources.tables import PROPERTY_SCHEMA
from parcelframe.streaming import parcels


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_csv_round_trip_is_exact(spark, odd_dir, tmp_path):
    src = spark.read.parquet(f"{odd_dir}/property_records.parquet")
    back = ingestion.entity_csv_snapshot(spark, odd_dir, str(tmp_path / "csv"))
    assert back.schema == PROPERTY_SCHEMA
    key = ["id", "parcelid", "assessmentyear"]
    a = sorted(map(tuple, src.collect()), key=lambda r: tuple(str(v) for v in r))
    b = sorted(map(tuple, back.collect()), key=lambda r: tuple(str(v) for v in r))
    assert len(a) == len(b)
    assert all(all(_same(x, y) for x, y in zip(r, s)) for r, s in zip(a, b)), key
    again = ingestion.entity_csv_snapshot(spark, odd_dir, str(tmp_path / "csv"))
    assert again.count() == len(a)


def test_csv_keeps_edge_text(spark, tmp_path):
    # made-up text values for the test: empty, blanks, quotes, commas, NULL, escapes, line breaks
    rows = [(1, ""), (2, "  padded  "), (3, 'say "hi", ok'), (4, None), (5, "lower"), (6, "\\N"),
            (7, "two\nlines\r\n"), (8, "\\n \\\\ \\\n\\"), (9, "\n\\")]
    df = spark.createDataFrame(rows, "k bigint, t string")
    back = csv_round_trip(df, str(tmp_path / "t"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_ingest_properties_normalizes_nan(spark, odd_dir, tmp_path):
    out = ingestion.ingest_property_records(spark, odd_dir, str(tmp_path / "p"))
    assert out.schema == PROPERTY_SCHEMA
    assert out.where(F.isnan("lotsizesquarefeet")).count() == 0
    raw = pd.read_parquet(f"{odd_dir}/property_records.parquet")
    assert out.where(F.col("lotsizesquarefeet").isNull()).count() == int(
        raw["lotsizesquarefeet"].isna().sum())
    assert out.count() == len(raw)


def test_ingest_rejects_wrong_schema(spark, odd_dir, tmp_path):
    bad = spark.read.parquet(f"{odd_dir}/property_records.parquet").withColumn(
        "fips", F.col("fips").cast("string"))
    src = str(tmp_path / "bad")
    bad.write.parquet(src)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.ingest_properties(spark, src, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_ingest_estimates_quarantine(spark, tmp_path):
    # made-up estimate rows: valid spellings, a NULL date and two unreadable texts
    rows = [(1, 10, 0.1, "2017-01-02"), (2, 10, 0.2, "2017-01-03 00:00:00"),
            (3, 11, 0.3, "2017/02/28"), (4, 12, 0.4, None), (5, 12, 0.5, "2017-02-30"),
            (6, 13, 0.6, "yesterday")]
    src = str(tmp_path / "raw")
    spark.createDataFrame(rows, "id bigint, parcelid bigint, logerror double, "
                                "transactiondate string").write.parquet(src)
    out_path = str(tmp_path / "out")
    parsed = ingest.ingest_estimates(spark, src, out_path)
    assert sorted(r["id"] for r in parsed.collect()) == [1, 2, 3, 4]
    dates = {r["id"]: r["transactiondate"] for r in parsed.collect()}
    assert str(dates[3]) == "2017-02-28" and dates[4] is None
    quarantined = {r["id"]: r["transactiondate"]
                   for r in ingest.read_quarantine(spark, out_path).collect()}
    assert quarantined == {5: "2017-02-30", 6: "yesterday"}
    assert ingest.ingest_estimates(spark, src, out_path).count() == 4


def test_stream_maxima_equals_batch(spark, odd_dir):
    got = parcels.stream_parcel_maxima(spark, odd_dir)
    est = assembly.assemble.with_sale_date(spark.read.parquet(
        f"{odd_dir}/estimate_errors.parquet"))
    expected = est.groupBy("parcelid").agg(
        F.max("logerror").alias("zestimateerror"), F.max("transactiondate").alias(
            "transactiondate"), F.count(F.lit(1)).alias("estimate_rows"))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    # A rerun resumes from saved progress: nothing is counted twice.
    again = parcels.stream_parcel_maxima(spark, odd_dir)
    assert_same_rows(spark_rows(again), spark_rows(expected))


def test_stream_in_batches_and_out_of_order(spark, odd_dir, tmp_path):
    est = spark.read.parquet(f"{odd_dir}/estimate_errors.parquet")
    src = tmp_path / "arrivals"
    # later-dated rows arrive first, older ones in later files
    est.orderBy(F.col("transactiondate").desc_nulls_last()).repartition(4).write.parquet(
        str(src))
    maxima = parcels.parcel_maxima_updates(parcels.read_estimate_stream(spark, str(src), 1))
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    q = parcels.run_upsert_stream(maxima, result, ckpt, parcels.MAXIMA_SCHEMA, ["parcelid"])
    q.awaitTermination()
    got = parcels.read_result(spark, result, parcels.MAXIMA_SCHEMA)
    batch = parcels.parcel_maxima_updates(est)
    assert_same_rows(spark_rows(got), spark_rows(batch))
    latest = parcels.latest_transaction_updates(parcels.read_estimate_stream(spark, str(src), 1))
    q = parcels.run_upsert_stream(latest, str(tmp_path / "r2"), str(tmp_path / "c2"),
                                  parcels.LATEST_SCHEMA, ["parcelid"])
    q.awaitTermination()
    got2 = parcels.read_result(spark, str(tmp_path / "r2"), parcels.LATEST_SCHEMA)
    exp2 = assembly.latest_transaction_table(spark, odd_dir)
    assert_same_rows(spark_rows(got2), spark_rows(exp2))


def test_stream_latest_transaction_job(spark, odd_dir):
    got = parcels.stream_latest_transaction(spark, odd_dir)
    assert_same_rows(spark_rows(got), spark_rows(assembly.latest_transaction_table(spark,
                                                                                    odd_dir)))


def test_ingest_accepts_an_empty_table(spark, small_dir, tmp_path):
    source = str(tmp_path / "none")
    spark.read.parquet(f"{small_dir}/estimate_errors.parquet").limit(0).write.parquet(source)
    out = str(tmp_path / "out")
    assert ingest.ingest_estimates(spark, source, out).count() == 0
    assert ingest.read_quarantine(spark, out).count() == 0


def test_stream_notices_a_replaced_file(spark, small_dir, tmp_path):
    rows = pd.read_parquet(f"{small_dir}/estimate_errors.parquet")
    path = tmp_path / "estimate_errors.parquet"
    for part in (rows.head(5), rows.tail(9)):
        part.to_parquet(path)
        found = parcels.stream_parcel_maxima(spark, str(tmp_path))
        assert {r["parcelid"] for r in found.collect()} == set(part["parcelid"])


def test_stream_begins_anew_when_its_files_are_rewritten(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/estimate_errors.parquet")
    folder = str(tmp_path / "estimate_errors.parquet")

    def counted():
        return sum(r.estimate_rows for r in parcels.stream_parcel_maxima(spark, str(tmp_path)).collect())

    rows.write.parquet(folder)
    assert counted() == rows.count()
    rows.repartition(2).write.mode("overwrite").parquet(folder)
    assert counted() == rows.count()
    # New files continue the stream.
    rows.limit(7).write.mode("append").parquet(folder)
    assert counted() == rows.count() + 7
    kept = rows.limit(9).toPandas()
    spark.createDataFrame(kept, rows.schema).write.mode("overwrite").parquet(folder)
    assert {r.parcelid for r in parcels.stream_latest_transaction(spark, str(tmp_path)).collect()} <= set(kept.parcelid)
    assert counted() == 9
