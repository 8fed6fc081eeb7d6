"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie, and only documents longer than a sequence are cut.
The pieces' lengths are then dealt out at random, longest first within each task, and each
task packs its own: a piece goes into the open sequence that it fills best.  Open sequences
are found by their free space in a bitset, and their number is fixed: beyond it, the fullest
one closes.  Tasks share nothing, so the work spreads over any number of them; each task
leaves at most a few sequences part empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_encoder
from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

OPEN_SEQUENCES = 16_384
# Pieces for one packing task: few enough for its memory, enough to fill sequences well.
PIECES_PER_TASK = 100_000


class OpenSequences:
    """A bounded number of part-filled sequences, found by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit f is set if a sequence has f places left
        self.by_space: dict[int, list[int]] = {}
        self.open = 0
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the fullest sequence that has room; return sequence and offset."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, space = self.made, self.capacity
            self.made += 1
        if space > length:
            left = space - length
            self.by_space.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.free &= ~(1 << space)
        self.open -= 1
        return sequence


def token_pieces(
    documents: DataFrame, capacity: int, vocabulary: str, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Each document's token ids with an end id behind them, cut into pieces of ``capacity``.

    A null or empty text is the end id alone.  Returns the id, ``piece``, ``start`` (ids before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if
    wanted, the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, pieces, ids = [], [], []
                for row, text in enumerate(part.column(1)):
                    data = encoder.encode(text.as_py() or "") + end
                    for piece in range(0, len(data), capacity * 4):
                        rows.append(row)
                        pieces.append(piece // 4)
                        ids.append(data[piece:piece + capacity * 4])
                start = np.array(pieces, dtype=np.int64)
                columns = [
                    part.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(start // capacity, pa.int32()), pa.array(start),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * keep_ids).withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of ``capacity`` at most.

    A sequence's pieces lie without gaps from offset 0.  Sequence ids are unique, not dense.
    """
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    schema = T.StructType(pieces.schema.fields + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], schema.names)

    return (pieces.repartition(tasks, F.xxhash64(*pieces.columns))
            .sortWithinPartitions(F.desc("length")).mapInArrow(pack, schema))


def pack_documents(
    documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None, keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; see the module's text.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and,
    with ``keep_ids``, the token ids to write at that place.  Repeated rows and repeated or
    null ids are packed like any others; other columns are not read.
    """
    pieces = token_pieces(documents, capacity, vocabulary or vocabulary_path(WORD_VOCABULARY), keep_ids=keep_ids)
    if not keep_ids:
        return pack_pieces(materialize(pieces, "pieces"), capacity)
    # The few tasks that pack sort all their pieces, so they get lengths alone, and ids are joined to the places.
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = materialize(pack_pieces(pieces.select("row", "length"), capacity).drop("length"), "places")
    return pieces.join(places, "row").drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
