"""Each stage of the corpus pipeline on small tables.  All texts here are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from parcelframe import session
from parcelframe.llm import ngram_join, packing

ENGLISH = "the house of that old man was near the river and they would often walk there with him when it was warm".split()
GERMAN = "das haus von dem alten mann war nahe am fluss und sie gingen oft dort mit ihm wenn es warm war und still".split()
ITEM = "Anna has 12 apples and gives 5 apples to Paul. How many apples does Anna keep after that?"


def prose(seed: int, words: list[str], count: int = 60) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents, copies, a benchmark item, nulls, repeated ids and a column named like the row number."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(prose(i, ENGLISH), "en") for i in range(20)] + [(prose(i, GERMAN), "de") for i in range(20, 40)]
    texts += [texts[3], texts[25], (f"{prose(90, ENGLISH)} {ITEM} {prose(91, ENGLISH)}", "en"), (None, "en"), ("12 34", None)]
    rows = [(i, text, lang, "web", i) for i, (text, lang) in enumerate(texts)] + [(0, prose(92, ENGLISH), "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row_number bigint").repartition(
        5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, stage, folder) -> list[int]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(r.doc_id for r in result.collect())


def test_language_stage_drops_texts_without_letters(spark, folder):
    assert kept(spark, pipeline.keep_known_languages, folder) == [0, *range(43)]


def test_one_of_each_group_of_copies_stays(spark, folder):
    ids = kept(spark, pipeline.keep_one_of_similar, folder)
    assert len(ids) == 44 and len({3, 40} & set(ids)) == len({25, 41} & set(ids)) == 1


def test_documents_with_benchmark_items_go(spark, folder):
    assert kept(spark, pipeline.drop_benchmark_items, folder) == [0, *(i for i in range(45) if i != 42)]


def test_row_numbers_stay_when_files_are_split_otherwise(spark, folder):
    numbered, number = pipeline._numbered(spark.read.parquet(f"{folder}/documents.parquet"))
    before = {(r.doc_id, r.text): r[number] for r in numbered.collect()}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        assert {(r.doc_id, r.text): r[number] for r in numbered.collect()} == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_the_finished_corpus_holds_token_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(3)
    assert all(len(r.ids) == r.length for r in pipeline.pack_sequences(spark, docs, folder).collect())
    assert pipeline.pack_sequences(spark, docs.limit(0), folder).isEmpty()


def test_stages_leave_only_the_tables_that_their_result_reads(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = set(session._stages)
    result = pipeline.keep_one_of_similar(spark, docs, folder)
    left = [path.rsplit("/", 1)[1].split("-")[0] for path in set(session._stages) - before]
    assert sorted(left) == ["dropped", "numbered"]
    assert result.count() > 0


def test_stages_that_judge_texts_alone_write_no_copy_of_them(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (pipeline.keep_known_languages, pipeline.drop_benchmark_items):
        before = set(session._stages)
        result = stage(spark, docs, folder)
        assert [path.rsplit("/", 1)[1].split("-")[0] for path in set(session._stages) - before] == ["dropped"]
        assert result.count() > 0


def test_token_ids_do_not_pass_through_the_tasks_that_pack(spark, folder, monkeypatch):
    """These are few and sort all that they get, so that ids would take memory that grows with the corpus."""
    packed = []
    pack = packing.pack_pieces
    monkeypatch.setattr(packing, "pack_pieces", lambda pieces, *more: packed.append(pieces.columns) or pack(pieces, *more))
    result = pipeline.pack_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert packed == [["row", "length"]]
    ends = {}
    for r in sorted(result.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == r.length
        ends[r.sequence_id] = r.offset + r.length


def test_few_dropped_rows_spare_the_texts_a_shuffle(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_common_last_ngrams_join_no_pairs(spark):
    """A sentence that all texts share, but too short to make any two of them similar."""
    shared = prose(93, ENGLISH, 12)
    texts = [f"{shared} {' '.join(f'w{i}x{k}' for k in range(60))}" for i in range(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = documents.select(F.col("doc_id").alias("node"), F.lit(72).alias("n"), F.array(F.lit(0)).alias("bits"))
    nodes = sets.withColumn("grp", F.col("node"))
    members = sets.select("node", F.col("node").alias("component"))

    def open_rows(at: int) -> int:
        postings = nodes.select(F.lit(-1).alias("gram"), "grp", F.lit(at).alias("at"))
        return ngram_join._open_postings(postings, nodes, members, 85).count()

    # At the end of a prefix of 11, too few n-grams follow for two sets of 72 to be similar.
    assert open_rows(0) == 50
    assert open_rows(10) == 0
    assert ngram_join.similar_documents(documents, 4, 85).where("doc_id = component_id").count() == 50


def test_long_texts_reach_workers_in_small_batches(spark):
    """However long the texts are, and with the session's own settings unchanged afterwards."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("made-up text "), 4_000).alias("text"))
    found = session.materialize(texts.mapInArrow(sizes, "bytes bigint"), "sizes")
    assert found.agg(F.max("bytes")).first()[0] < 5_000_000
    assert spark.conf.get(setting, None) == before
