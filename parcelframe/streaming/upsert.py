"""A result table that a stream keeps up to date, in plain Parquet.

Rows are spread over partitions by a hash of their key.  A micro-batch carries the complete
current row of every key it touched; it rewrites the partitions of these keys and leaves the
others alone, with Spark's dynamic partition overwrite.  A replayed batch writes the same rows
again, so retries never apply an update twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Partitions of a result table: the share of it that one touched key makes a batch rewrite.
BUCKETS = 32


def _path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _path(spark, path)
    return files.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on its file system (local, HDFS or object store)."""
    files, hadoop_path = _path(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isFile()


def _stored(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BUCKET} int").parquet(table_path)


def read_result(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The table's current content; empty before the first batch."""
    if not exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return _stored(spark, table_path, schema).drop(BUCKET)


def upsert_batch(updates: DataFrame, table_path: str, keys: list[str], schema: str, buckets: int = BUCKETS) -> None:
    """Put ``updates``, the full rows of the keys they touch, in place of these keys' rows."""
    spark = updates.sparkSession
    fresh = updates.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        if not touched:
            return
        rows = fresh
        if exists(spark, table_path):
            held = _stored(spark, table_path, schema).where(F.col(BUCKET).isin(touched))
            rows = held.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET).parquet(table_path)
    finally:
        fresh.unpersist()
