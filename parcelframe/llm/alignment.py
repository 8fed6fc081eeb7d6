"""Alignment of two tokenizers over the same texts, and how often their tokens overlap.

Both token sequences of a text end at byte offsets.  Where tokens of both end together, a group
ends.  Long stretches of one-to-one groups are jumped: the two arrays of ends are compared at the
current shift between their indexes, in slices that double while they agree; the first bit that
differs ends the stretch.  The irregular group behind a stretch is resolved on the few ends next to it, which gives
the shift for the next stretch.

Pairs of overlapping tokens are weighed by the number of documents that hold them.  Documents
are kept in blocks of a few megabytes, one row each; a block sends each distinct pair out once,
so neither a frequent pair nor a long text makes a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.tokens import vocabulary_path
from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How the byte-level vocabulary's tokenizer splits text before it joins bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text in one block.
BLOCK_CHARS = 4 << 20


class TwoTokenizers:
    """Token ids of texts in a byte-level vocabulary (A) and in a piece vocabulary (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(byte_path)
        # The strings of special tokens are ordinary text here.
        self._tokenizer.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        letters = _byte_letters()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self.a_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_tokens[i] = bytes(letters[letter] for letter in token)
        # The ids rank the joins, which is all that this faster encoder needs.
        self._encoding = Encoding("bytes", pat_str=BYTE_PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in enumerate(self.a_tokens) if t})
        self.b_tokens = [self._piece_bytes(i) for i in range(self._pieces.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_tokens], dtype=np.uint32)
        self.b_sizes = np.array([len(t) for t in self.b_tokens], dtype=np.uint32)
        # Each id with the mark behind it: first within a group, then at the end of its side.
        self.a_text = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(self.a_tokens))], dtype=object)
        self.b_text = np.array([f"{i}{mark}" for mark in ",;" for i in range(len(self.b_tokens))], dtype=object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _byte_ids(self, text: str) -> np.ndarray:
        try:
            return np.array(self._encoding.encode_ordinary(text))
        except BaseException as error:
            # Its pattern search gives up on very long runs of white space.
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a blank and the text in both vocabularies; none if the tokens do not spell it.

        Bytes are all spelled; pieces spell all but their own sign for a blank, which is longer.
        """
        if text:
            a, b = self._byte_ids(" " + text).astype(np.int64), np.array(self._pieces.encode(text), dtype=np.int64)
            if self.a_sizes[a].sum() == self.b_sizes[b].sum() == len(text.encode()) + 1:
                return a, b
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)


_tokenizers: dict[tuple[str, str], TwoTokenizers] = {}


def two_tokenizers(byte_path: str, piece_path: str) -> TwoTokenizers:
    """The worker's encoder for two vocabulary files, made once."""
    if (byte_path, piece_path) not in _tokenizers:
        _tokenizers[byte_path, piece_path] = TwoTokenizers(byte_path, piece_path)
    return _tokenizers[byte_path, piece_path]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    from tokenizers.pre_tokenizers import ByteLevel

    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # These characters' encodings hold every byte that UTF-8 uses.
    samples = [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 64)]
    letters = {letter: byte for c in samples for byte, letter in zip(chr(c).encode(), spell(chr(c))[0][0], strict=True)}
    # No text holds the other bytes, so it makes no difference which letter has which of them.
    spare = sorted(set(ByteLevel.alphabet()) - set(letters))
    return letters | dict(zip(spare, sorted(set(range(256)) - set(letters.values())), strict=True))


@dataclass
class Alignment:
    """The irregular groups of two token sequences; all other tokens pair off in order.

    ``a_bounds`` and ``b_bounds`` hold a begin and an end for each irregular group, ``a_links``
    and ``b_links`` the places of the tokens that overlap in them.
    """

    sizes: tuple[int, int]
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_links: np.ndarray | None = None
    b_links: np.ndarray | None = None

    def _side(self, size: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens are in no irregular group, and which end a group."""
        steps = np.zeros(size + 1, dtype=np.int32)
        steps[bounds[:, 0]] += 1
        steps[bounds[:, 1]] -= 1
        regular = np.cumsum(steps[:size]) == 0
        last = regular.copy()
        last[bounds[:, 1] - 1] = True
        return regular, last

    def sides(self) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        return self._side(self.sizes[0], self.a_bounds), self._side(self.sizes[1], self.b_bounds)


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two rising arrays of ends with the same last value."""
    a, b = a_ends.astype("<u4").tobytes(), b_ends.astype("<u4").tobytes()
    a_end, b_end = a_ends.tolist(), b_ends.tolist()
    size, a_bounds, b_bounds = len(a), [], []
    at = shift = 0
    while at < size:
        # One-to-one groups up to the first end that differs; places are counted in bytes here.
        step = 32
        while at < size and (left := a[at:at + step]) == (right := b[at + shift:at + shift + step]):
            at += step
            step *= 2
        if at >= size:
            break
        differing = int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        at += ((differing & -differing).bit_length() - 1) // 32 * 4
        i, j = at // 4, (at + shift) // 4
        a_bounds.append(i)
        b_bounds.append(j)
        # The irregular group ends at the next end that both have.
        near = 8
        while not (shared := set(a_end[i:i + near]).intersection(b_end[j:j + near])):
            near *= 2
        end = min(shared)
        i, j = a_end.index(end, i) + 1, b_end.index(end, j) + 1
        a_bounds.append(i)
        b_bounds.append(j)
        at, shift = 4 * i, 4 * (j - i)
    bounds = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (a_bounds, b_bounds)]
    found = Alignment((len(a_end), len(b_end)), *bounds)
    # Each stretch between neighbouring ends in an irregular group is the overlap of one pair.
    odd = [np.flatnonzero(~regular) for regular, _ in found.sides()]
    ends = [a_ends[odd[0]], b_ends[odd[1]]]
    cuts = np.union1d(*ends)
    found.a_links, found.b_links = (o[np.searchsorted(e, cuts)] for o, e in zip(odd, ends, strict=True))
    return found


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers as compressed bytes: most of a block's row, which tasks hold many of at once."""
    return pa.compress(numbers.astype(np.int32).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), 4 * count, "zstd") if count else b"", dtype=np.int32)


class _Block:
    """The aligned documents of one block, as a row of the block table."""

    def __init__(self, tokenizers: TwoTokenizers):
        self.tokenizers = tokenizers
        self.chars = 0
        self.ids: list = []
        self.rows: list[tuple[int, int, int, int, str]] = []
        self.links: list[np.ndarray] = []

    def add(self, doc_id, text: str) -> None:
        known = self.tokenizers
        self.chars += len(text)
        self.ids.append(doc_id)
        a, b = known.encode(text)
        found = align(np.cumsum(known.a_sizes[a]), np.cumsum(known.b_sizes[b]))
        (a_regular, a_last), (b_regular, b_last) = found.sides()
        links = np.concatenate([a[a_regular] << 32 | b[b_regular], a[found.a_links] << 32 | b[found.b_links]])
        self.links.append(links)
        # A group's tokens of A come before its tokens of B.
        a_ends, b_ends = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        text_parts = np.empty(len(a) + len(b), dtype=object)
        before = np.concatenate([[0], b_ends])
        text_parts[np.arange(len(a)) + before[np.cumsum(a_last) - a_last]] = known.a_text[a + a_last * len(known.a_tokens)]
        text_parts[np.arange(len(b)) + a_ends[np.cumsum(b_last) - b_last]] = known.b_text[b + b_last * len(known.b_tokens)]
        digest = hashlib.sha256("".join(text_parts.tolist())[:-1].encode()).hexdigest() if len(a) else ""
        self.rows.append((len(a), len(b), len(a_ends), len(links), digest))

    def row(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        """The distinct pairs with their documents; per document its pairs' places and numbers."""
        per_document = [np.unique(links, return_counts=True) for links in self.links]
        held = np.concatenate([pairs for pairs, _ in per_document])
        pairs, places, documents = np.unique(held, return_inverse=True, return_counts=True)
        columns = list(zip(*self.rows, strict=True))
        longs = pa.list_(pa.int64())
        times = np.concatenate([n for _, n in per_document])
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([self.ids], pa.list_(id_type)),
             *[pa.array([list(c)], longs) for c in columns[:4]], pa.array([list(columns[4])], pa.list_(pa.string())),
             pa.array([pairs], longs), pa.array([documents], longs),
             pa.array([[len(p) for p, _ in per_document]], longs), pa.array([_packed(places)], pa.binary()),
             pa.array([_packed(times)], pa.binary())], BLOCK_COLUMNS)


BLOCK_COLUMNS = ["block", "ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "documents",
                 "held", "places", "times"]


def _aligned_blocks(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    id_type = documents.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        block = _Block(two_tokenizers(byte_path, piece_path))
        arrow_type = pa.null()
        for batch in batches:
            arrow_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                block.add(doc_id.as_py(), text.as_py() or "")
                if block.chars >= BLOCK_CHARS:
                    yield block.row(number, arrow_type)
                    number += 1
                    block = _Block(block.tokenizers)
        if block.ids:
            yield block.row(number, arrow_type)

    return documents.mapInArrow(blocks, (
        f"block bigint, ids array<{id_type}>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
        "n_links array<bigint>, groups_sha256 array<string>, pairs array<bigint>, documents array<bigint>, "
        "held array<bigint>, places binary, times binary"))


def align_documents(
    documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Both tokenizers' ids for every text, cut into the smallest groups that end together.

    Returns the id, ``a_ids`` and ``b_ids`` of a blank and the text, and ``groups``: how many
    tokens of each side every group takes.  A text that is null or empty, or that one of the
    vocabularies cannot spell, has no tokens.  Other columns are not read.
    """
    paths = byte_path or vocabulary_path(BYTE_VOCABULARY), piece_path or vocabulary_path(PIECE_VOCABULARY)
    id_type = documents.schema[id_column].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = two_tokenizers(*paths)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                a_ids, b_ids, groups = [], [], []
                for text in part.column(1):
                    a, b = tokenizers.encode(text.as_py() or "")
                    found = align(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
                    sizes = [np.diff(np.flatnonzero(last), prepend=-1).tolist() for _, last in found.sides()]
                    a_ids.append(a.astype(np.int32))
                    b_ids.append(b.astype(np.int32))
                    groups.append([{"a": x, "b": y} for x, y in zip(*sizes, strict=True)])
                pair = pa.struct([("a", pa.int32()), ("b", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(a_ids, pa.list_(pa.int32())), pa.array(b_ids, pa.list_(pa.int32())),
                     pa.array(groups, pa.list_(pair))], ["id", "a_ids", "b_ids", "groups"])

    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        rows, f"id {id_type}, a_ids array<int>, b_ids array<int>, groups array<struct<a:int,b:int>>"
    ).withColumnRenamed("id", id_column)


def weigh_links(
    documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """How well each document's overlapping tokens agree with those of all documents.

    A link is a pair of overlapping tokens; its count is the number of documents that hold such
    a pair.  Returns the id, the numbers of tokens, groups and links, ``n_best`` (links whose
    count is the highest for their first token), ``count_sum`` (over all links) and the groups'
    ``groups_sha256``, empty without tokens.  Repeated rows and ids count as documents of their
    own; see :func:`align_documents` for texts without tokens.
    """
    blocks = materialize(_aligned_blocks(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        byte_path or vocabulary_path(BYTE_VOCABULARY), piece_path or vocabulary_path(PIECE_VOCABULARY)), "aligned")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents"))).select(
        "block", F.col("pos").alias("place"), F.col("col.pairs").alias("pair"), F.col("col.documents").alias("documents"))
    # A token overlaps at most the other vocabulary's tokens, so no window is larger than that.
    same_token = Window.partitionBy(F.shiftright("pair", 32))
    weights = held.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(same_token))
    weighed = held.select("block", "place", "pair").join(weights, "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", "best")).alias("weights"))
    id_type = documents.schema[id_column].dataType.simpleString()
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name).slice(at, 1).flatten() for name in batch.schema.names
                       if name not in ("block", "places", "times")}
                size = len(row["weights"])
                count, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
                if size:
                    place = row["weights"].field("place").to_numpy()
                    count[place] = row["weights"].field("count").to_numpy()
                    best[place] = row["weights"].field("best").to_numpy(zero_copy_only=False)
                held = row["held"].to_numpy()
                ends = np.cumsum(held)
                starts = ends - held
                places, times = (_unpacked(batch.column(name)[at], int(held.sum())) for name in ("places", "times"))
                sums = []
                for weight in (best, count):
                    running = np.concatenate([[0], np.cumsum(weight[places] * times)])
                    sums.append(pa.array(running[ends] - running[starts], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [row["ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, row["groups_sha256"]], names)

    return blocks.drop("pairs", "documents").join(weighed, "block", "left").mapInArrow(
        totals, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string").withColumnRenamed("id", id_column)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of two public tokenizers over all documents of the folder."""
    return weigh_links(spark.read.parquet(table_path(folder, "documents")))
