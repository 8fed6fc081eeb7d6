"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by a fast pseudo-rotation (signs and a Hadamard transform, repeated) and put
into the bucket of the signed axis that is nearest.  Several rotations make several tables.  A
query looks into the buckets of all axes that are nearly nearest, in every table, and each
bucket's vectors are compared with it exactly.

For the largest inner product among vectors of different lengths, each gets one more component
that brings it to the largest length; the nearest direction is then the largest product.  Each
range of similar lengths has its own tables, so that a few long vectors do not crowd out the
directions of the rest.  So has each number of components.  A query that finds too few vectors in
its buckets is compared with all.
Equal vectors are one entry of the index, with as many of their ids as an answer can hold.  A
bucket is dealt out in blocks of bounded size, so that its size limits no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

TABLES = 8
# Share of a table's buckets that a query looks into, nearest first.
PROBED = 0.15
# Vectors, and queries, that are compared at once.
BLOCK = 4_096
_ROUNDS = 3


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Turn vectors, whose width is a power of two, by the table's pseudo-rotation."""
    width = vectors.shape[1]
    signs = np.random.default_rng(1_000 + table).choice([-1.0, 1.0], (_ROUNDS, width))
    turned = vectors
    for row in signs:
        turned = turned * row
        half = 1
        while half < width:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.concatenate(
                [pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2
            ).reshape(len(turned), width)
            half *= 2
        turned = turned / np.sqrt(width)
    return turned


def _matrix(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def _in_blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Deal each bucket's rows to blocks; also the number of blocks of each bucket."""
    # One row per bucket, and the number of buckets is fixed.
    blocks = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{name}s"))
    return rows.join(F.broadcast(blocks), "bucket").withColumn(
        name, F.pmod(F.xxhash64("id"), F.col(f"{name}s")).cast("int")).drop(f"{name}s"), blocks


def _in_every(rows: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    """Give each row to all blocks of its bucket's other side."""
    return rows.join(F.broadcast(blocks), "bucket").withColumn(
        name, F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))).drop(f"{name}s")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int, id_column: str = "vec_id",
    vector_column: str = "embedding", tables: int = TABLES, probed: float = PROBED,
) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner products for each query row.

    Returns ``query_id, rank`` (from 1), the found id and ``score`` (the product in double
    precision), best first and ties by smaller id.  A row is not its own neighbour.  Vectors that
    are null or zero, hold null or non-finite components, or lack an id take no part, and only those
    with as many components as the query are compared with it.  If there are fewer than ``count``,
    all are returned.  Rows with the same id and vector count once; an id with several
    vectors has the best product of them.  Other columns are not read.
    """
    value = F.col(vector_column)

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col(id_column).isNotNull() & value.isNotNull() & finite & F.exists(
            value, lambda x: x != 0)).select(F.col(id_column).alias("id"), value.alias("vector"))

    asked = usable(queries).distinct()
    sizes = asked.select(F.size("vector").alias("size")).distinct()
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    # Lengths of one range differ by a factor of two at most; those near one are in the same range.
    length = F.floor((F.log2(F.greatest(F.least(square, F.lit(1e300)), F.lit(1e-300))) + 1) / 2)
    # Of equal vectors only the smallest ids can be in an answer, and one more for the query itself.
    own = Window.partitionBy("vector").orderBy("id")
    entries = materialize(
        usable(vectors).distinct().withColumn("size", F.size("vector")).join(
            F.broadcast(sizes), "size", "left_semi").withColumn("_n", F.row_number().over(own))
        .where(F.col("_n") <= count + 1).groupBy("vector").agg(F.collect_list("id").alias("ids"))
        .select(F.array_min("ids").alias("id"), "ids", "vector", F.size("vector").alias("size"), length.alias("range")),
        "vectors")
    ranges = [tuple(row) for row in entries.groupBy("size", "range").agg(F.min(square), F.max(square)).collect()]

    def spread(batches: Iterator[pa.RecordBatch], stored: bool) -> Iterator[pa.RecordBatch]:
        """Each stored row once for its bucket in every table, each query for all that it looks into."""
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for number, (size, range_, shortest, longest) in enumerate(ranges):
                chosen = pc.equal(sizes, size)
                if stored:
                    chosen = pc.and_(chosen, pc.equal(batch.column("range"), range_))
                rows = batch.filter(chosen).select(["id", "ids", "vector"] if stored else ["id", "vector"])
                even = longest - shortest <= 1e-3 * longest
                width = 1 << (size - even).bit_length()
                buckets = 2 * width
                near = 1 if stored else max(1, round(probed * buckets))
                for at in range(0, rows.num_rows, 1000):
                    part = rows.slice(at, 1000)
                    original = _matrix(part.column("vector").to_numpy(zero_copy_only=False))
                    full = np.zeros((len(original), width))
                    full[:, :size] = original
                    if stored and not even:
                        full[:, size] = np.sqrt(np.maximum(longest - (original ** 2).sum(axis=1), 0))
                    for table in range(tables):
                        turned = rotate(full, table)
                        axes = np.argpartition(-np.hstack([turned, -turned]), near - 1, axis=1)[:, :near]
                        copies = part.take(pa.array(np.repeat(np.arange(len(axes)), near)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(axes.reshape(-1) + table * buckets + (number << 32)), *copies.columns],
                            ["bucket", *part.schema.names])

    kinds = {f.name: f.dataType.simpleString() for f in entries.schema}
    member = f"id {kinds['id']}, ids {kinds['ids']}, vector {kinds['vector']}"
    query = f"id {kinds['id']}, vector {kinds['vector']}"

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """The best of one block for each query that looks into its bucket."""
        found = []
        if len(left) and len(right):
            data, ids = _matrix(left["vector"]), left["ids"].to_numpy()
            kept = min(count + 1, len(data))
            for at in range(0, len(right), 256):
                part = right.iloc[at:at + 256]
                score = _matrix(part["vector"]) @ data.T
                # Entries that tie with the last one kept are kept, too.
                last = np.partition(score, -kept, axis=1)[:, -kept]
                query, entry = np.nonzero(score >= last[:, None] - 1e-12)
                found.append(pd.DataFrame({
                    "query_id": part["id"].to_numpy()[query], "id": ids[entry], "score": score[query, entry]}))
        if not found:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        rows = pd.concat(found).explode("id").astype({"id": left["id"].dtype})
        rows = rows[rows["query_id"] != rows["id"]]
        return rows.sort_values(["score", "id"], ascending=[False, True]).groupby("query_id").head(count)

    def search(stored: DataFrame, looking: DataFrame) -> DataFrame:
        """The best of each bucket's blocks for the queries in it."""
        stored, stored_blocks = _in_blocks(stored, "block")
        looking, looking_blocks = _in_blocks(looking, "part")
        keys = ["bucket", "block", "part"]
        close = _in_every(stored, looking_blocks, "part").groupBy(*keys).cogroup(
            _in_every(looking, stored_blocks, "block").groupBy(*keys)).applyInPandas(
            compare, f"query_id {kinds['id']}, id {kinds['id']}, score double")
        # The same neighbour turns up in several tables.
        return close.groupBy("query_id", "id").agg(F.max("score").alias("score"))

    best = materialize(search(
        entries.mapInArrow(lambda batches: spread(batches, True), f"bucket bigint, {member}"),
        asked.mapInArrow(lambda batches: spread(batches, False), f"bucket bigint, {query}")), "neighbours")
    enough = best.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= count)
    short = materialize(asked.join(enough, "id", "left_anti"), "short")
    if not short.isEmpty():
        in_all = F.size("vector").cast("bigint").alias("bucket")
        best = best.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(
            search(entries.select(in_all, "id", "ids", "vector"), short.select(in_all, "id", "vector")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20).select(
        F.col("query_id").cast("bigint"), "rank", F.col("vec_id").cast("bigint"), "score")
