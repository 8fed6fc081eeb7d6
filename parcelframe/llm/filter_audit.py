"""How quality filters interact: what each one removes in every order they can run in.

A document's failures are a bit mask, so a table of any size comes down to one count per part
and mask.  The step at which a mask is removed by an order is a min-plus product: over all
filters, the smallest sum of 0 (the mask fails it) or infinity (it does not) and the filter's
place in that order.  Counts are scattered to these steps for all parts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

# All orders of more filters than this are too many to report.
MOST_FILTERS = 7


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each mask.

    Masks that fail nothing get the number of filters as their step.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1)
    fails = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1 == 1
    cost = np.where(fails, 0, filters)
    return orders, np.minimum((cost[:, None, :] + places[None, :, :]).min(axis=2), filters)


def _count_columns(counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """The report's counts, each with the shape (part, order, step).

    ``counts`` has the shape (part, mask, kind): all documents, good ones and toxic ones.
    """
    orders, steps = removal_steps(filters)
    parts, masks, kinds = counts.shape
    every = np.arange(len(orders))
    removed = np.zeros((parts, len(orders), filters + 1, kinds), dtype=np.int64)
    for mask in range(masks):
        # A mask has one step in each order, so no place is hit twice.
        removed[:, every, steps[mask]] += counts[:, None, mask]
    removed = removed[:, :, :filters]
    failing = np.stack([counts[:, (np.arange(masks) >> f) & 1 == 1, 0].sum(axis=1) for f in range(filters)], axis=1)
    alone = counts[:, 1 << np.arange(filters), 0]
    by_filter = np.zeros((parts, filters), dtype=np.int64)
    for step in range(filters):
        np.add.at(by_filter.T, orders[:, step], removed[:, :, step, 0].T)
    total = counts[:, :, 0].sum(axis=1)
    return {
        "kept": total[:, None, None] - removed[..., 0].cumsum(axis=2),
        "removed": removed[..., 0],
        "redundant": failing[:, orders] - removed[..., 0],
        "unique_fails": alone[:, orders],
        "good_lost": removed[..., 1],
        "toxic_lost": removed[..., 2],
        "shapley": by_filter[:, orders],
    }


def audit_filters(flags: DataFrame, filters: list[str], part: str = "part") -> DataFrame:
    """Report what every order of ``filters`` removes at each step, for every part.

    ``flags`` has one row per document: ``part``, a boolean column per filter that is true where
    the document fails it, and the booleans ``good`` and ``toxic``.  Null booleans count as
    false, and a null part as an empty string.  Filters are named by one letter each, at most
    seven.  Returns ``part, filter_order, step`` (from 1) and the long counts ``kept`` (after
    the step), ``removed`` (at it), ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing its filter alone), ``good_lost``, ``toxic_lost`` and ``shapley``
    (what its filter removes, summed over all orders).  Steps that remove nothing have rows of
    zeros; an empty table gives an empty report.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS or any(len(f) != 1 for f in filters):
        raise ValueError(f"expected 1 to {MOST_FILTERS} filters named by one letter each, not {filters}")
    orders, _ = removal_steps(n)
    names = np.array(["".join(filters[f] for f in order) for order in orders])
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def is_true(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(False)).cast("int")

    mask = sum((is_true(f) * F.lit(1 << i) for i, f in enumerate(filters)), F.lit(0))
    counts = flags.select(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask"),
                          is_true("good").alias("good"), is_true("toxic").alias("toxic")).groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # At most one entry for each mask.
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                held = np.zeros((rows.num_rows, 1 << n, 3), dtype=np.int64)
                for row, masks in enumerate(rows.column("masks").to_pylist()):
                    for m in masks:
                        held[row, m["mask"]] = m["n"], m["good"], m["toxic"]
                found = _count_columns(held, n)
                size = len(orders) * n
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), size))),
                     pa.array(np.tile(np.repeat(names, n), rows.num_rows), pa.string()),
                     pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), rows.num_rows * len(orders)))]
                    + [pa.array(found[c].ravel(), pa.int64()) for c in columns], ["part", "filter_order", "step", *columns])

    return by_part.mapInArrow(
        report, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in columns))


def quality_flags(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Five quality filters and the labels of every document, for :func:`audit_filters`.

    A document fails A with fewer than 50 words, B with less than 65 % distinct words, C with
    more than 5 % capitals, D with any of ``#$%&*|``, and E if a document with a smaller id has
    the same text.  Words end at ASCII white space.  A null text is empty; a null id is no
    smaller than any and has no smaller one; repeated ids share their labels, and if these
    contradict each other, any 1 counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = F.length("_text") - F.length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    words = F.array_remove(F.split("_text", r"[ \t-\r]+"), "")
    measured = materialize(
        documents.select("doc_id", F.col("source").alias("part"), text.alias("_text")).select(
            "doc_id", "part", F.length("_text").alias("_length"), capitals.alias("_capitals"),
            F.col("_text").rlike(r"[#$%&*|]").alias("D"), F.sha2("_text", 256).alias("_copy"), words.alias("_list")).select(
            "doc_id", "part", "_length", "_capitals", "D", "_copy", F.size("_list").alias("_words"),
            F.size(F.array_distinct("_list")).alias("_distinct")),
        "flags")
    # The first document of each text; ids are nearly unique, so no text's copies meet in one task.
    first = measured.groupBy("_copy").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn(
        "_first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return measured.join(first, ["doc_id", "_copy"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("_words") < 50).alias("A"),
        (100 * F.col("_distinct").cast("bigint") < 65 * F.col("_words").cast("bigint")).alias("B"),
        (100 * F.col("_capitals").cast("bigint") > 5 * F.col("_length").cast("bigint")).alias("C"), "D",
        (F.col("doc_id").isNotNull() & F.col("_first").isNull()).alias("E"), "good", "toxic")


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the folder's documents, in all 120 orders."""
    documents, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    return audit_filters(quality_flags(documents, labels), list("ABCDE"))
