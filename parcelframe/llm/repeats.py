"""Removal of text that also stands in an earlier document, found by merged suffix orders.

Each window of 50 bytes belongs to its smallest hash of 20 bytes, its anchor.  Windows in a row
with one anchor form a passage.  Passages whose anchor stands in one document only cannot repeat
and go no further; the others meet where their anchor sends them.  There, shards of passages are
sorted into Burrows-Wheeler transforms of their own, which are then merged without sorting their
suffixes again: each round reads the transforms in the order that the round before gave, deals
their bytes to buckets, five at a time, and so refines how the shards interleave by five more
bytes.  After ten rounds, suffixes with no border between them share 50 bytes, and the smallest id
among their documents is the one that keeps them.

Texts stay in compressed blocks of about two megabytes, one row each; only anchors, repeated
passages and the places to remove travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.words import mix, text_bytes
from parcelframe.session import materialize, materialize_result
from parcelframe.sources.tables import table_path

WINDOW = 50
ANCHOR = 20
BLOCK_BYTES = 2 << 20
# Bytes for which anchors are found at a time, whatever the texts' lengths.
STRIDE = 1 << 19
# Windows of an anchor that stands in more documents than this are dealt out one by one.
COMMON_ANCHOR = 2_000
# Bytes of passages that are merged at once, few enough for fast memory, and the shards that they are cut into.
MERGED_BYTES = 1 << 17
SHARDS = 2
# Bytes by which a round refines the merged order; they divide a window.
ROUND_BYTES = 5
# Passages of a block that are held as objects at a time.
HELD_PASSAGES = 50_000
# Ends a passage: UTF-8 has no such byte.
END = 0xFF
LAST_ID = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of each window of ``data``."""
    n = len(data) - ANCHOR + 1
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.uint64)
    words = _words(data)
    least = mix(mix(words[:n] + np.uint64(1)) + words[8:8 + n] * np.uint64(3) + words[ANCHOR - 8:ANCHOR - 8 + n])
    for reach in (1, 2, 4, 8, WINDOW - ANCHOR + 1 - 16):
        least = np.minimum(least[:-reach], least[reach:])
    return least


def passages(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with one anchor: begins, ends (of windows, not of text) and anchors."""
    for at in range(0, len(data), STRIDE):
        anchors = window_anchors(data[at:at + STRIDE + WINDOW - 1])
        n = len(anchors)
        # Windows that reach into the next row are none.
        inside = np.ones(n + 1, dtype=bool)
        inside[n] = False
        ends = rows[1:][(rows[1:] > at) & (rows[1:] < at + n + WINDOW)]
        steps = np.zeros(n + 1, dtype=np.int32)
        np.add.at(steps, np.clip(ends - WINDOW + 1 - at, 0, n), 1)
        np.add.at(steps, np.clip(ends - at, 0, n), -1)
        inside[:n] &= np.cumsum(steps)[:n] == 0
        new = np.ones(n + 1, dtype=bool)
        new[1:n] = (anchors[1:] != anchors[:-1]) | ~inside[:n - 1]
        borders = np.flatnonzero(new | ~inside)
        begins, stops = borders[:-1], borders[1:]
        kept = inside[begins]
        yield begins[kept] + at, stops[kept] + at, anchors[begins[kept]]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The order of all rotations of ``text``, by doubling the length that is sorted."""
    n = len(text)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(text, -i).astype(np.uint64)
    length = 8
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(n, dtype=np.int64)
    # Places in the order that are not settled yet; only these are sorted again.
    tied = np.arange(n)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order
        own = order[tied]
        key = rank[own] * n + rank[(own + length) % n]
        again = np.argsort(key)
        order[tied], key = own[again], key[again]
        length *= 2


def pair_transform(text: np.ndarray, order: np.ndarray, size: int = 2) -> np.ndarray:
    """The bytes before each suffix as one number, in the order of the suffixes: a pair, or ``size`` of them."""
    before = np.zeros(len(text), dtype=np.uint64)
    for back in range(size, 0, -1):
        before = before << np.uint64(8) | np.roll(text, back)
    return before[order]


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of several texts, given as transforms, by one number of those a round.

    Returns which text each suffix of the merged order comes from, and a number that suffixes
    share if no round found a border between them.
    """
    source = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    border = np.zeros(len(source), dtype=bool)
    # Numbered without gaps, in the same order, most transforms fit into 16 bits.
    kinds, numbers = np.unique(np.concatenate(transforms), return_inverse=True)
    wide = len(kinds) > 1 << 16
    numbers = numbers.astype(np.uint32 if wide else np.uint16)
    numbers = np.split(numbers, np.cumsum([len(t) for t in transforms])[:-1])
    before = np.empty(len(source), dtype=numbers[0].dtype)
    for _ in range(rounds):
        for number, transform in enumerate(numbers):
            before[source == number] = transform
        # A stable sort of short numbers deals them to buckets without comparing any.
        dealt = np.argsort(before.astype(np.uint16), kind="stable")
        if wide:
            dealt = dealt[np.argsort((before >> 16).astype(np.uint16)[dealt], kind="stable")]
        group = np.cumsum(border, dtype=np.int32)[dealt]
        source, dealt_bytes = source[dealt], before[dealt]
        np.not_equal(group[1:], group[:-1], out=border[1:])
        border[1:] |= dealt_bytes[1:] != dealt_bytes[:-1]
    return source, np.cumsum(border)


def first_documents(texts: pa.Array, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the joined distinct ``texts``, the smallest document of its window.

    ``documents`` holds the smallest one of each text.  Places whose window reaches over the
    text's end hold no sense.  Also returns where each text begins.
    """
    shards, begins, found = max(1, min(SHARDS, len(texts))), [], []
    for part in np.array_split(np.arange(len(texts)), shards):
        _, offsets, data = texts.buffers()
        rows = np.frombuffer(offsets, dtype=np.int64)[texts.offset + part[0]:texts.offset + part[-1] + 2]
        data = np.frombuffer(data, dtype=np.uint8)[rows[0]:rows[-1]]
        rows = rows - rows[0]
        text = np.insert(data, rows[1:], END)
        order = suffix_order(text)
        owner = np.repeat(documents[part], np.diff(rows) + 1)
        begins.append(rows[:-1] + np.arange(len(part)) + sum(len(f[0]) for f in found))
        found.append((text, order, owner))
    source, group = merge_transforms(
        [pair_transform(text, order, ROUND_BYTES) for text, order, _ in found], WINDOW // ROUND_BYTES)
    owner = np.empty(len(source), dtype=np.int64)
    for number, (_, order, owners) in enumerate(found):
        owner[source == number] = owners[order]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.minimum.reduceat(owner, starts)[group]
    firsts = []
    for number, (_, order, _) in enumerate(found):
        first = np.empty(len(order), dtype=np.int64)
        first[order] = least[source == number]
        firsts.append(first)
    return np.concatenate(firsts), np.concatenate(begins)


def _removals(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of each block's bytes that an earlier document holds too, from whole anchors."""
    encoded = rows.column("content").combine_chunks().dictionary_encode()
    texts, text_of = encoded.dictionary, encoded.indices.to_numpy()
    places, holders = (rows.column(c).combine_chunks() for c in ("places", "documents"))
    held = np.diff(places.offsets.to_numpy())
    place, document = places.flatten().to_numpy().astype(np.int64), holders.flatten().to_numpy()
    documents = np.full(len(texts), LAST_ID)
    np.minimum.at(documents, np.repeat(text_of, held), document)
    firsts, begins = first_documents(texts.cast(pa.large_binary()), documents)
    # Cut each text's windows where their first document changes.
    sizes = np.diff(np.append(begins, len(firsts))) - WINDOW
    text = np.repeat(np.arange(len(texts)), sizes)
    window = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = firsts[begins[text] + window]
    cut = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (first[1:] != first[:-1])]))
    cut_end = np.append(cut[1:], len(text)) - 1
    pieces = np.bincount(text[cut], minlength=len(texts))
    piece_begin = np.cumsum(pieces) - pieces
    # All places of each text, with each of its pieces.
    of_text, block = np.repeat(text_of, held), np.repeat(rows.column("block").to_numpy(), held)
    times = pieces[of_text]
    which = np.repeat(np.arange(len(place)), times)
    piece = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + piece_begin[of_text[which]]
    gone = first[cut[piece]] < document[which]
    which, piece = which[gone], piece[gone]
    return pa.RecordBatch.from_arrays(
        [pa.array(block[which]), pa.array(place[which] + window[cut[piece]]),
         pa.array(place[which] + window[cut_end[piece]] + WINDOW)], ["block", "begin", "end"])


def _merge_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removals from passages in the order of their routes, with whole routes at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("content").nbytes
        if size >= MERGED_BYTES:
            rows = pa.Table.from_batches(held)
            route = rows.column("route").to_numpy()
            # The last route may go on in the next batch.
            whole = int(np.searchsorted(route, route[-1]))
            if whole:
                yield from _in_parts(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                size = sum(b.column("content").slice(0).nbytes for b in held)
    if held:
        yield from _in_parts(pa.Table.from_batches(held))


def _in_parts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Removals from whole routes, about ``MERGED_BYTES`` of them at a time."""
    route = rows.column("route").to_numpy()
    ends = np.cumsum(pc.binary_length(rows.column("content")).to_numpy().astype(np.int64))
    at = 0
    while at < len(route):
        reached = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + MERGED_BYTES))
        stop = int(np.searchsorted(route, route[min(reached, len(route) - 1)], side="right"))
        yield _removals(rows.slice(at, stop - at))
        at = stop


def _blocks(documents: DataFrame) -> DataFrame:
    """Texts joined to compressed blocks, with each row's id and end."""
    id_type = documents.schema["id"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, rows = text_bytes(batch.column(1))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(rows, rows[at] + BLOCK_BYTES, side="right")) - 1)
                stop = min(stop, batch.num_rows)
                part = data[rows[at]:rows[stop]]
                ids = batch.column(0).slice(at, stop - at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([rows[at:stop + 1] - rows[at]], pa.list_(pa.int64())),
                     pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)], pa.binary())],
                    ["block", "ids", "rows", "data"])
                number += 1
                at = stop

    return documents.mapInArrow(join, f"block bigint, ids array<{id_type}>, rows array<bigint>, data binary")


def _open(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray]:
    rows = batch.column("rows").slice(at, 1).flatten().to_numpy()
    data = pa.decompress(batch.column("data")[at].as_buffer(), int(rows[-1]), "zstd") if rows[-1] else b""
    return np.frombuffer(data, dtype=np.uint8), rows


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct anchors with the number of rows that hold them."""
    for batch in batches:
        for at in range(batch.num_rows):
            data, rows = _open(batch, at)
            found = [(a, np.searchsorted(rows, b, side="right")) for b, _, a in passages(data, rows)]
            if not found:
                continue
            anchor, row = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            order = np.lexsort((row, anchor))
            anchor, row = anchor[order], row[order]
            new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
            first = np.concatenate([[True], row[1:] != row[:-1]])[:len(row)] | new
            starts = np.flatnonzero(new)
            held = np.add.reduceat(first.astype(np.int32), starts) if len(starts) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[starts].view(np.int64)), pa.array(np.full(len(starts), batch.column("block")[at].as_py())),
                 pa.array(held.astype(np.int32))], ["anchor", "block", "rows"])


def _repeated_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct passages whose anchor is repeated, with all their places."""
    for batch in batches:
        for at in range(batch.num_rows):
            data, rows = _open(batch, at)
            ids = batch.column("ids").slice(at, 1).flatten().cast(pa.int64()).fill_null(LAST_ID).to_numpy()
            repeated, common = (np.sort(batch.column(c).slice(at, 1).flatten().to_numpy().view(np.uint64))
                                for c in ("repeated", "common"))
            text = data.tobytes()
            for begin, stop, anchor in passages(data, rows):
                single = np.isin(anchor, common)
                kept = np.isin(anchor, repeated)
                # Windows of common anchors travel one by one, each to where its own bytes send it.
                sizes = (stop - begin)[single]
                alone = np.repeat(begin[single] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                words = _words(data)
                own = np.zeros(len(alone), dtype=np.uint64)
                for shift in (*range(0, WINDOW - 8, 8), WINDOW - 8):
                    own = mix(own + words[alone + shift])
                begin = np.concatenate([begin[kept], alone])
                stop = np.concatenate([stop[kept], alone + 1]) + WINDOW - 1
                route = np.concatenate([anchor[kept], own]).view(np.int64)
                document = ids[np.searchsorted(rows, begin, side="right") - 1]
                for first in range(0, len(begin), HELD_PASSAGES):
                    part = slice(first, first + HELD_PASSAGES)
                    yield _distinct_passages(
                        text, batch.column("block")[at].as_py(), *(x[part].tolist() for x in (route, begin, stop, document)))


def _distinct_passages(
    text: bytes, block: int, route: list[int], begin: list[int], stop: list[int], document: list[int],
) -> pa.RecordBatch:
    """One row per distinct passage, with all its places and their documents."""
    found: dict[bytes, tuple[int, list[int], list[int]]] = {}
    for r, b, s, d in zip(route, begin, stop, document, strict=True):
        held = found.get(text[b:s])
        if held is None:
            found[text[b:s]] = (r, [b], [d])
        else:
            held[1].append(b)
            held[2].append(d)
    return pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found.values()], pa.int64()), pa.array(list(found), pa.binary()),
         pa.array(np.full(len(found), block)),
         pa.array([f[1] for f in found.values()], pa.list_(pa.int32())),
         pa.array([f[2] for f in found.values()], pa.list_(pa.int64()))],
        ["route", "content", "block", "places", "documents"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's remaining bytes and the ranges that were taken out."""
    for batch in batches:
        for at in range(batch.num_rows):
            data, rows = _open(batch, at)
            removed = batch.column("removed").slice(at, 1).flatten()
            gone = np.zeros(len(data) + 1, dtype=bool)
            if len(removed):
                begins, ends = (np.bincount(removed.field(c).to_numpy(), minlength=len(data) + 1) for c in ("begin", "end"))
                gone = np.cumsum(begins - ends) > 0
            # A range ends with its row, even if the next row begins with another one.
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[rows] = True
            begins = np.flatnonzero(gone & (edge | ~np.concatenate([[False], gone[:-1]])))
            ends = np.flatnonzero(np.concatenate([[False], gone[:-1]]) & (edge | ~gone))
            row = np.searchsorted(rows, begins, side="right") - 1
            own = rows[row]
            spans = pa.StructArray.from_arrays([pa.array(begins - own), pa.array(ends - own)], ["begin", "end"])
            places = np.searchsorted(row, np.arange(len(rows))).astype(np.int32)
            kept = data[~gone[:-1]]
            offsets = (rows - np.concatenate([[0], np.cumsum(gone)])[rows]).astype(np.int64)
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(kept.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").slice(at, 1).flatten(), pa.array(np.diff(rows)),
                 pa.ListArray.from_arrays(pa.array(places), spans), texts.cast(pa.binary())], ["id", "n_bytes", "removed", "kept"])


def _with_repeated_anchors(documents: DataFrame) -> DataFrame:
    """Blocks of texts with their anchors that stand in several documents, very common ones apart."""
    blocks = materialize(_blocks(documents), "texts")
    anchors = blocks.drop("ids").mapInArrow(_anchors, "anchor bigint, block bigint, rows int").withColumn(
        "rows", F.sum("rows").over(Window.partitionBy("anchor"))).where("rows > 1")
    is_common = F.col("rows") > COMMON_ANCHOR
    by_block = materialize(anchors.groupBy("block").agg(
        F.collect_list(F.when(~is_common, F.col("anchor"))).alias("repeated"),
        F.collect_list(F.when(is_common, F.col("anchor"))).alias("common")), "anchors")
    return blocks.join(by_block, "block", "left")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out every byte covered by 50 bytes that also stand in a document with a smaller id.

    Texts are compared as UTF-8, as they came in; no comparison reaches over a text's end.
    Returns the id, ``n_bytes`` of the whole text, the ``removed`` ranges of bytes and the
    ``kept`` bytes, which may begin or end within a character.  Ids must be whole numbers; a null
    id counts as larger than all others, and rows with equal ids take nothing from each other.
    Null texts are empty, and an empty table gives an empty result.  Other columns are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    # Each step is written, so that what it shuffled is gone before the next one shuffles more.
    blocks = materialize_result(lambda: _with_repeated_anchors(documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"))), "blocks")
    found = blocks.where("repeated is not null").mapInArrow(_repeated_passages, (
        "route bigint, content binary, block bigint, places array<int>, documents array<bigint>"))
    removed = materialize(found.repartition("route").sortWithinPartitions("route").mapInArrow(
        _merge_passages, "block bigint, begin bigint, end bigint").groupBy("block").agg(
        F.collect_list(F.struct("begin", "end")).alias("removed")), "removed")
    blocks = blocks.drop("repeated", "common")
    return blocks.join(removed, "block", "left").mapInArrow(_cut, (
        f"id {id_type}, n_bytes bigint, removed array<struct<begin:bigint,end:bigint>>, kept binary"
    )).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the folder repeats earlier ones, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
