"""Contiguous shards of nearly equal size, from prefix sums over partitions.

Rows are sorted by a hash of their text, so equal texts lie together, and the order doesn't
depend on how files were split.  Each sorted partition reports one total; the totals' prefix
sums give every partition its place in the whole, and a running sum within the partition gives
each row its own.  The range of all bytes is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def shard_by_bytes(
    documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Put every row into one of ``shards`` contiguous shards of nearly equal byte size.

    Returns the id, ``size`` (UTF-8 bytes of the text, none if null, plus the record's own),
    ``text_crc32``, ``shard`` and ``slot`` (the row's place in its shard, gapless from 0).  A
    shard's size differs from the mean by less than the largest row.  Rows that repeat are
    rows of their own; an empty table gives an empty result; other columns are not read.
    """
    data = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    narrow = materialize(documents.select(
        F.col(id_column), (F.octet_length(data) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("_text"),
        F.monotonically_increasing_id().alias("_row")), "sizes")
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    # The row number sets apart the copies of a text that is too common for one partition.
    placed = materialize(
        narrow.repartitionByRange(parts, "_text", "_row").withColumn("_part", F.spark_partition_id()),
        "placed")
    # One row per partition: small whatever the table's size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum("size").alias("bytes")).select(
        "_part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_part").orderBy("_text", "_row")
    middle = F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2
    cut = materialize(
        placed.join(F.broadcast(totals), "_part").withColumn(
            "shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int")),
        "shards")
    # A shard's rows in one partition are numbered there, after those of earlier partitions.
    counts = cut.groupBy("shard", "_part").agg(F.count("*").alias("n")).select(
        "shard", "_part", F.coalesce(F.sum("n").over(
            Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_earlier"))
    number = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_text", "_row"))
    return cut.withColumn("_number", number).join(F.broadcast(counts), ["shard", "_part"]).select(
        id_column, "size", "text_crc32", "shard",
        (F.col("_earlier") + F.col("_number") - 1).cast("bigint").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    placed = shard_by_bytes(spark.read.parquet(table_path(folder, "documents")), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
