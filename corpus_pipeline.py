"""A training corpus from raw documents: known language, no near copies, no benchmark items, packed.

Each stage takes the documents that the one before kept and returns those that it keeps, with
the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.decontamination import find_benchmark_items
from parcelframe.llm.language import fit_languages, identify_languages
from parcelframe.llm.ngram_join import similar_documents
from parcelframe.llm.packing import pack_documents
from parcelframe.session import materialize, materialize_result
from parcelframe.sources.tables import table_path

# A document whose most likely language is less likely than this is rejected.
LEAST_LANGUAGE_SCORE = 0.5
# Keys of dropped rows that may be broadcast, at some 100 bytes each; more are joined by a shuffle.
BROADCAST_KEYS = 200_000


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column has."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row, as ids may repeat or be null, and that column's name.

    The numbers depend on how the rows are dealt to tasks, so they are written with the rows:
    every later read finds the same ones, whatever cores or executors it has.
    """
    name = _free_name(docs, "row_number")
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _with_digest(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a digest of the text, and that column's name.

    It stands for the row where the text alone decides, so that no copy of all texts is written.
    Null texts have the digest of empty ones.
    """
    name = _free_name(docs, "digest")
    return docs.withColumn(name, F.sha2(F.coalesce("text", F.lit("")), 256)), name


def _without(docs: DataFrame, find: Callable[[], DataFrame], key: str) -> DataFrame:
    """The rows whose keys ``find`` does not return, with the columns they came with."""
    # Few dropped keys spare the texts a shuffle.
    # What was written to find them is of no more use, and goes before the next stage needs room.
    dropped = materialize_result(lambda: find().select(key).distinct(), "dropped")
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, key, "left_anti").drop(key)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt.

    An empty table stays empty; where no row names a language, no document can be placed and all go.
    """
    texts, digest = _with_digest(docs)

    def rejected() -> DataFrame:
        found = identify_languages(texts, fit_languages(docs.select("text", "lang")), id_column=digest)
        return found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE))

    return _without(texts, rejected, digest)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words have no copies.

    An empty table stays empty.
    """
    numbered, number = _numbered(docs)
    return _without(numbered, lambda: similar_documents(numbered, id_column=number).where(
        F.col("component_id") != F.col(number)), number)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; an empty table stays empty."""
    texts, digest = _with_digest(docs)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(texts, lambda: find_benchmark_items(texts, benchmark, id_column=digest), digest)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, with their token ids, into sequences of 2048 tokens; no documents give none."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
