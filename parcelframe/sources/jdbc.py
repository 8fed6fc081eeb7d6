"""Relational database extraction over JDBC.

Two modes: run a caller's SQL in the database and return its result set, or scan a whole
table in parallel ranges of a numeric column, one connection per partition.  Credentials are
passed as connection properties, never inside the URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` run by the database, as a DataFrame (one partition)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option(
        "fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Minimum and maximum of a numeric column, computed by the database."""
    row = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                     properties).first()
    return row[0], row[1]


def read_table_partitioned(spark: SparkSession, url: str, table: str, column: str,
                           num_partitions: int, properties: dict[str, str] | None = None,
                           lower: int | None = None, upper: int | None = None,
                           fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` parallel ranges of ``column``.

    Bounds default to the column's minimum and maximum; the ranges only split the work,
    every row is read exactly once whatever the bounds.
    """
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None:
        return read_query(spark, url, f"SELECT * FROM {table}", properties, fetch_size)
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=max(1, num_partitions),
                           properties=props)
