"""Structured Streaming jobs that keep per-parcel sale results up to date.

Estimate rows are read as a file stream.  A stateful aggregation per parcel keeps the
running result in Spark's checkpointed state store, and every micro-batch upserts the
touched parcels into a partitioned result table (see :mod:`parcelframe.streaming.upsert`).
A restarted query resumes from its saved progress and never counts a row twice.  Saved
progress holds only as long as the files it has read are there and unchanged; otherwise the
stream begins anew.  Both results are max/count
aggregates, so they do not depend on arrival order or batch sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_sale_date
from parcelframe.session import job_dir, source_tag
from parcelframe.sources.tables import ESTIMATE_SCHEMA
from parcelframe.streaming.upsert import exists, is_file, read_result, upsert_batch

MAXIMA_SCHEMA = ("parcelid bigint, zestimateerror double, transactiondate date, "
                 "estimate_rows bigint")
LATEST_SCHEMA = "parcelid bigint, estimate_id bigint, logerror double, transactiondate date"


def read_estimate_stream(spark: SparkSession, source: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Estimate rows as a stream from a Parquet folder, or from one Parquet file."""
    reader = spark.readStream.schema(ESTIMATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def parcel_maxima_updates(stream: DataFrame) -> DataFrame:
    """Per parcel: maximum error, latest sale date (NULL if none) and rows seen."""
    return stream.withColumn("transactiondate", parse_sale_date("transactiondate")).groupBy(
        "parcelid").agg(
        F.max("logerror").alias("zestimateerror"),
        F.max("transactiondate").alias("transactiondate"),
        F.count(F.lit(1)).alias("estimate_rows"),
    )


def latest_transaction_updates(stream: DataFrame) -> DataFrame:
    """Per parcel: the latest dated sale row (ties to the highest estimate id)."""
    dated = stream.withColumn("transactiondate", parse_sale_date("transactiondate")).where(
        F.col("transactiondate").isNotNull())
    latest = dated.groupBy("parcelid").agg(
        F.max(F.struct("transactiondate", "id", "logerror")).alias("_last"))
    return latest.select("parcelid", F.col("_last.id").alias("estimate_id"),
                         F.col("_last.logerror").alias("logerror"),
                         F.col("_last.transactiondate").alias("transactiondate"))


def run_upsert_stream(updates: DataFrame, result_path: str, checkpoint_path: str,
                      schema: str, keys: list[str], available_now: bool = True):
    """Start the stream; each micro-batch upserts its updated keys into the result table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, result_path, keys, schema)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _source_files(spark: SparkSession, source: str) -> DataFrame:
    """Name, length and time of change of each file, without its content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source).select(
        "path", "length", "modificationTime")


def _generation(spark: SparkSession, base: str, files: DataFrame) -> str:
    """The folder of the last run whose files are all still there, or a new one.

    New files continue a stream.  If a file that it has read was changed or removed, its sums
    hold rows that are gone, and nothing can take them out again.
    """
    number = 0
    while exists(spark, f"{base}/{number}/files"):
        seen = spark.read.parquet(f"{base}/{number}/files")
        if seen.join(files, seen.columns, "left_anti").isEmpty():
            break
        number += 1
    return f"{base}/{number}"


def _run(spark: SparkSession, source: str, name: str, build, schema: str,
         max_files_per_trigger: int | None) -> DataFrame:
    files = _source_files(spark, source)
    place = _generation(spark, job_dir(spark, "streams", name, source_tag(source)), files)
    # Each run adds its own list, so a list is never overwritten while it is read.
    files.coalesce(1).write.mode("append").parquet(f"{place}/files")
    query = run_upsert_stream(build(read_estimate_stream(spark, source, max_files_per_trigger)),
                              f"{place}/result", f"{place}/checkpoint", schema, ["parcelid"])
    query.awaitTermination()
    return read_result(spark, f"{place}/result", schema)


def stream_parcel_maxima(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream estimate rows of a dataset folder into per-parcel maxima and row counts."""
    return _run(spark, os.path.join(base_dir, "estimate_errors.parquet"), "parcel_maxima",
                parcel_maxima_updates, MAXIMA_SCHEMA, max_files_per_trigger)


def stream_latest_transaction(spark: SparkSession, base_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream estimate rows of a dataset folder into each parcel's latest sale row."""
    return _run(spark, os.path.join(base_dir, "estimate_errors.parquet"), "latest_transaction",
                latest_transaction_updates, LATEST_SCHEMA, max_files_per_trigger)
