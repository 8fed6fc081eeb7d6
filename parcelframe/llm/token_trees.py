"""Token counts that follow edits, from a segment tree per document.

A text is cut into segments before white space, where no token of the tokenizer can lie across.
The segments are the leaves of a tree whose nodes hold the sums of characters and tokens below
them.  An edit changes one segment, or a few in a row; only these are encoded again, with a
neighbour where the edit took away the white space between them, and the sums above them are
brought up to date.  Trees are plain array columns, so they can be stored beside the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.tokens import WORD_VOCABULARY, WordEncoder, vocabulary_path, word_encoder

SEGMENT_CHARS = 512
_WHITE = " \n"
EDITS = "array<struct<start:bigint,removed:bigint,inserted:string>>"


def cut_segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Segments of at least ``size`` characters, but the last, each but the first opening with a blank
    or line feed that follows another character."""
    segments, begin = [], 0
    while begin < len(text):
        end = begin + size
        while end < len(text) and not (text[end] in _WHITE and text[end - 1] not in _WHITE):
            end += 1
        segments.append(text[begin:end])
        begin = end
    return segments


class TokenTree:
    """Sums of characters and tokens over a text's segments; leaf i is node ``width + i``."""

    def __init__(self, text: str, chars: list[int] | None = None, tokens: list[int] | None = None):
        """Take up a stored tree, or cut the text for a new one that is not yet counted."""
        if chars is None:
            self.segments = cut_segments(text)
            width = 1 << max(0, len(self.segments) - 1).bit_length()
            self.segments += [""] * (width - len(self.segments))
            self.chars, self.tokens = [0] * (2 * width), [0] * (2 * width)
        else:
            width = len(chars) // 2
            self.chars, self.tokens, self.segments, at = list(chars), list(tokens), [], 0
            for size in chars[width:]:
                self.segments.append(text[at:at + size])
                at += size
        self.width = width
        self.encoded = 0

    def count_all(self, encoder: WordEncoder) -> None:
        for leaf, segment in enumerate(self.segments):
            self.chars[self.width + leaf] = len(segment)
            self.tokens[self.width + leaf] = encoder.count(segment)
        for node in range(self.width - 1, 0, -1):
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character's place, and the place within it."""
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.width, place

    def _set(self, leaf: int, segment: str, encoder: WordEncoder) -> None:
        self.segments[leaf] = segment
        self.encoded += len(segment)
        node = self.width + leaf
        more_chars = len(segment) - self.chars[node]
        more_tokens = encoder.count(segment) - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, start: int, removed: int, inserted: str, encoder: WordEncoder) -> None:
        """Replace ``removed`` characters from ``start`` on; places beyond the text mean its end."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        removed = min(max(removed, 0), total - start)
        first, at = self._find(start)
        last, end = self._find(start + removed)
        kept = self.segments[last][end:]
        text = self.segments[first][:at] + inserted + kept
        # Segments that meet without white space between them may share a token.
        before = next((i for i in range(first - 1, -1, -1) if self.segments[i]), None)
        if before is not None and text and text[0] not in _WHITE:
            text, first = self.segments[before] + text, before
        after = next((i for i in range(last + 1, self.width) if self.segments[i]), None)
        if after is not None and self.segments[after][0] not in _WHITE:
            text, last = text + self.segments[after], after
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", encoder)
        self._set(first, text, encoder)

    def text(self) -> str:
        return "".join(self.segments)


def _with(documents: DataFrame, columns: dict[str, str], each) -> DataFrame:
    """Map batches to the same rows with new or replaced columns."""
    kept = [f for f in documents.schema.fields if f.name not in columns]
    added = T._parse_datatype_string(", ".join(f"`{k}` {v}" for k, v in columns.items()))
    schema = T.StructType(kept + added.fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + each(part), schema.names)

    return documents.mapInArrow(rows, schema)


def build_trees(documents: DataFrame, vocabulary: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``tree_chars`` and ``tree_tokens``, whose second element is the whole text's count.

    A null text counts as an empty one, whose counts are 0.  Columns of these names are replaced.
    """
    path = vocabulary or vocabulary_path(WORD_VOCABULARY)

    def each(part: pa.RecordBatch) -> list[pa.Array]:
        trees = [TokenTree(text.as_py() or "") for text in part.column(text_column)]
        for tree in trees:
            tree.count_all(word_encoder(path))
        return [pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                pa.array([t.tokens for t in trees], pa.list_(pa.int64()))]

    return _with(documents, {"tree_chars": "array<bigint>", "tree_tokens": "array<bigint>"}, each)


def edit_trees(
    trees: DataFrame, vocabulary: str | None = None, text_column: str = "text", edits_column: str = "edits",
) -> DataFrame:
    """Apply each row's edits, in order, to its text and tree.

    An edit is ``start, removed, inserted``: characters to take away from a place of the text as
    the edits before left it, and text to put there.  Null parts mean 0 or nothing, and null edits
    change nothing.  Text and tree are replaced; ``encoded_chars`` says how much was encoded again.
    """
    path = vocabulary or vocabulary_path(WORD_VOCABULARY)

    def each(part: pa.RecordBatch) -> list[pa.Array]:
        done = []
        for text, chars, tokens, edits in zip(
                part.column(text_column), part.column("tree_chars"), part.column("tree_tokens"),
                part.column(edits_column), strict=True):
            tree = TokenTree(text.as_py() or "", chars.as_py(), tokens.as_py())
            for edit in edits.as_py() or []:
                if edit:
                    tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "", word_encoder(path))
            done.append(tree)
        return [pa.array([t.text() for t in done], pa.string()),
                pa.array([t.chars for t in done], pa.list_(pa.int64())),
                pa.array([t.tokens for t in done], pa.list_(pa.int64())),
                pa.array([t.encoded for t in done], pa.int64())]

    return _with(trees, {text_column: "string", "tree_chars": "array<bigint>",
                         "tree_tokens": "array<bigint>", "encoded_chars": "bigint"}, each)


def recount_edited(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts of each document before and after its ``edits`` (see :func:`edit_trees`).

    Returns the id, ``n_tokens``, ``n_tokens_edited``, ``n_chars_edited`` and ``encoded_chars``.
    """
    total = F.get(F.col("tree_tokens"), F.lit(1))
    before = build_trees(documents.select(id_column, text_column, "edits"), text_column=text_column)
    return edit_trees(before.withColumn("n_tokens", total), text_column=text_column).select(
        id_column, "n_tokens", total.alias("n_tokens_edited"),
        F.get(F.col("tree_chars"), F.lit(1)).alias("n_chars_edited"), "encoded_chars")
