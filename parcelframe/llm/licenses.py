"""License notices in documents, found by votes on diagonals.

Every pair of neighbouring words is hashed and joined to the places where a known notice has
the same pair.  Place in the text minus place in the notice is the diagonal: the pairs of one
notice all vote for the same one, or for close ones where words were added or left out.  Votes
on diagonals that lie close together are merged, with each place of the notice counted once, so
that a pair which a text repeats adds nothing.  A span counts if it covers enough of the notice.
Short legal phrases must stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.words import NOT_ALPHANUMERIC, gram_hashes, word_hashes
from parcelframe.sources.tables import table_path

# Phrases that must stand word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening words of common notices, at most 64 pairs each, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the accompanying materials are made available under the terms of the eclipse public license": "epl",
}

# Words that may be added or left out between two parts of a notice.
LARGEST_SHIFT = 3
LEAST_COVERAGE = 0.7
# Stands for the document itself, so that one without any notice keeps a row.
_DOCUMENT = -1


def _notice_pairs(spark: SparkSession) -> DataFrame:
    """``gram, notice, at, pairs, exact, label``: where each known text has which word pair."""
    rows = [(_DOCUMENT, None, 0, 1, None, None)]
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        hashes, _ = word_hashes(pa.array([text]), NOT_ALPHANUMERIC)
        pairs = gram_hashes(hashes, 2).view(np.int64).tolist()
        rows += [(gram, number, at, len(pairs), number < len(PHRASES), label) for at, gram in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "gram bigint, notice int, at int, pairs int, exact boolean, label string")


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License phrases and notices of each document, one row per input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Returns
    the id, ``n_words``, ``n_base`` (places where a phrase stands word for word), ``first_word``
    and ``last_word`` (the smallest and largest of these places, null if there are none),
    ``base_labels`` (theirs), ``labels`` (with those of longer notices), each distinct, sorted
    and joined by commas, and ``score`` (the largest covered share of a text that was found).
    A null or empty text has no words, empty labels and a score of 0.  Other columns are not read.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                hashes, rows = word_hashes(part.column(2), NOT_ALPHANUMERIC)
                grams = gram_hashes(hashes, 2).view(np.int64)
                found = [np.append(grams[b:max(b, e - 1)], _DOCUMENT) for b, e in zip(rows[:-1], rows[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(rows)),
                     pa.array(found, pa.list_(pa.int64()))], ["row", "id", "n_words", "grams"])

    source = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    places = source.mapInArrow(pairs, f"row bigint, id {id_type}, n_words bigint, grams array<bigint>").select(
        "row", "id", "n_words", F.posexplode("grams").alias("place", "gram"))
    # The table of known texts is part of the program, so its size is fixed.
    votes = places.join(F.broadcast(_notice_pairs(documents.sparkSession)), "gram").groupBy(
        "row", "id", "n_words", "notice", "pairs", "exact", "label",
        F.when(F.col("notice").isNotNull(), F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, at))").alias("held"))

    # Each span starts at one diagonal and takes in those that a few added or missing words lead to.
    near = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(0, LARGEST_SHIFT)
    held = F.when(F.col("exact"), F.col("held")).otherwise(F.bit_or("held").over(near))
    spans = votes.withColumn("coverage", F.bit_count(held) / F.col("pairs"))
    phrase = F.col("exact") & (F.col("coverage") == 1)
    found = phrase | (~F.col("exact") & (F.col("coverage") >= LEAST_COVERAGE))

    def labels(of) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")

    return spans.groupBy("row", F.col("id").alias(id_column), "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("bigint").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("coverage"))), F.lit(0.0)).alias("score")).drop("row")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return find_licenses(spark.read.parquet(table_path(folder, "documents")))
