"""Language identification with piece probabilities summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word may be cut
into pieces in many ways; its probability in a language is the sum over all of them, which a
forward pass computes.  Probabilities are learned by expectation maximization on a bounded
sample of labelled documents: the forward and backward sums say how often each piece is used.

All words of a block of texts are handled at once, each distinct word once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.tokens import vocabulary_path
from parcelframe.llm.words import byte_values, mix, powers, separators, span_hashes, text_bytes, word_spans
from parcelframe.session import frugal_settings
from parcelframe.sources.tables import table_path

PIECE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The most labelled documents that a model is fitted to, shared evenly by the languages.
TRAINING_DOCUMENTS = 8_000
FITTING_STEPS = 3
# Longer words are cut into parts of this many bytes.
LONGEST_WORD = 24
LONGEST_PIECE = 12
# Words are runs of letters: anything in ASCII but letters ends one.
NOT_LETTERS = separators((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Pieces:
    """The vocabulary's pieces of letters, found by hash for all substrings at once."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            raw = {base64.b64decode(line.split()[0]).strip().lower() for line in lines if line.strip()}
        raw |= {bytes([b]) for b in range(256)}
        kept = sorted(p for p in raw if p and len(p) <= LONGEST_PIECE and not NOT_LETTERS[list(p)].any())
        data = np.frombuffer(b"".join(kept), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in kept])
        hashes = span_hashes(data, np.r_[0, ends[:-1]], ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers, self.size = hashes[order], order.astype(np.int32), len(kept)
        # A small table over the top bits says where to look, and mostly that there is nothing.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.first = np.r_[self.first, len(kept)].astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's piece number, or ``size`` if it is no piece."""
        slot = (hashes >> np.uint64(46)).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        found = np.full(len(hashes), self.size, dtype=np.int32)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            same = self.hashes[at[open_]] == hashes[open_]
            found[open_[same]] = self.numbers[at[open_[same]]]
            at[open_] += 1
            open_ = open_[~same & (at[open_] < end[open_])]
        return found


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, longest first, as zero-padded rows of bytes.

    Also their lengths, the number of each word of the texts, and each row's offset into these.
    """
    data, rows = text_bytes(column)
    data = _LOWER[data]
    starts, ends, _ = word_spans(data, rows, NOT_LETTERS)
    parts = -(-(ends - starts) // LONGEST_WORD)
    if len(parts) and parts.max() > 1:
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + step * LONGEST_WORD
        ends = np.minimum(starts + LONGEST_WORD, np.repeat(ends, parts))
    _, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    first, lengths, number = first[order], lengths[order], place[number]
    padded = np.r_[data, np.zeros(LONGEST_WORD, np.uint8)]
    places = starts[first][:, None] + np.arange(LONGEST_WORD)
    letters = np.where(np.arange(LONGEST_WORD) < lengths[:, None], padded[places], 0)
    return letters, lengths, number, np.searchsorted(starts, rows)


def piece_grid(letters: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> dict[tuple[int, int], np.ndarray]:
    """For each begin and end within a word, the piece that stands there.

    Words come longest first, so those that reach an end are the first ones.
    """
    n = len(letters)
    up, down = powers(LONGEST_WORD + 1)
    sums = np.zeros((LONGEST_WORD + 1, n), dtype=np.uint64)
    np.cumsum(byte_values(letters).T * up[:LONGEST_WORD, None], axis=0, out=sums[1:])
    grid = {}
    for end in range(1, int(lengths.max()) + 1 if n else 0):
        inside = int(np.searchsorted(-lengths, -end, side="right"))
        for begin in range(max(0, end - LONGEST_PIECE), end):
            grid[begin, end] = pieces.find(mix((sums[end, :inside] - sums[begin, :inside]) * down[begin]))
    return grid


def word_log_probabilities(letters, lengths, pieces: Pieces, chances: np.ndarray):
    """Log probability of each word in each language, with the grid and forward sums behind it."""
    n, languages = len(letters), chances.shape[1]
    grid = piece_grid(letters, lengths, pieces)
    forward = np.zeros((LONGEST_WORD + 1, n, languages))
    forward[0] = 1
    for (begin, end), numbers in sorted(grid.items(), key=lambda x: x[0][1]):
        held = np.flatnonzero(numbers < pieces.size)
        forward[end, held] += forward[begin, held] * chances[numbers[held]]
    total = forward[lengths, np.arange(n)]
    return np.log(np.maximum(total, 1e-300)), grid, forward


def expected_uses(letters, lengths, counts: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all segmentations of counted words."""
    logs, grid, forward = word_log_probabilities(letters, lengths, pieces, chances)
    n, languages = len(letters), chances.shape[1]
    backward = np.zeros_like(forward)
    backward[lengths, np.arange(n)] = counts / np.exp(logs)
    uses = np.zeros((pieces.size, languages))
    for (begin, end), numbers in sorted(grid.items(), key=lambda x: -x[0][1]):
        held = np.flatnonzero(numbers < pieces.size)
        reached = backward[end, held] * chances[numbers[held]]
        backward[begin, held] += reached
        share = reached * forward[begin, held]
        for k in range(languages):
            uses[:, k] += np.bincount(numbers[held], share[:, k], pieces.size)
    return uses


class LanguageModel:
    """Languages, their shares of the labelled documents, and their piece probabilities."""

    def __init__(self, languages: list[str], priors: np.ndarray, vocabulary: str):
        self.languages, self.priors = languages, priors
        self.pieces = Pieces(vocabulary)
        self.chances = np.full((self.pieces.size, len(languages)), 1 / max(1, self.pieces.size))


def _parts(words: int) -> list[slice]:
    """Slices of distinct words whose segmentations fit in memory together."""
    return [slice(at, at + 30_000) for at in range(0, words, 30_000)]


def _blocks(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def fit_languages(
    labelled: DataFrame, vocabulary: str | None = None, most: int = TRAINING_DOCUMENTS,
    steps: int = FITTING_STEPS,
) -> LanguageModel:
    """Fit piece probabilities to ``text, lang`` rows; those without a text or label are left out.

    At most about ``most`` documents are used, chosen by a hash of their text and evenly over the
    languages; shares of the languages are counted over all rows.
    """
    rows = labelled.where("text is not null and lang is not null")
    shares = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    total = sum(shares.values())
    model = LanguageModel(languages, np.array([shares[x] / total for x in languages]),
                          vocabulary or vocabulary_path(PIECE_VOCABULARY))
    if not languages:
        return model
    resolution = 1_000_000
    keep = F.element_at(F.create_map(*[F.lit(v) for x in languages for v in (
        x, min(resolution, int(resolution * most / len(languages) / shares[x]) + 1))]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(resolution)) < keep).select("text", "lang")

    for _ in range(steps):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            uses = np.zeros_like(model.chances)
            for batch in _blocks(batches):
                labels = np.array([model.languages.index(x) for x in batch.column(1).to_pylist()])
                letters, lengths, number, at = distinct_words(batch.column(0))
                of = np.repeat(labels, np.diff(at))
                counts = np.zeros((len(letters), len(model.languages)))
                np.add.at(counts, (number, of), 1)
                for part in _parts(len(letters)):
                    uses += expected_uses(
                        letters[part], lengths[part], counts[part], model.pieces, model.chances)
            piece, language = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(uses[piece, language])], ["piece", "language", "uses"])

        # At most one row per piece and language reaches the driver.
        with frugal_settings(labelled.sparkSession):
            found = sample.mapInArrow(count, "piece bigint, language bigint, uses double").groupBy(
                "piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full_like(model.chances, 0.01)
        uses[found["piece"], found["language"]] += found["uses"]
        model.chances = uses / uses.sum(axis=0)
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Add to each id ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the language's probability given the text.  A text that is null or has no letter
    gets ``und`` and 0, as does every text if the model knows no language.  Rows may repeat.
    """
    source = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in _blocks(batches):
            best = np.full(batch.num_rows, len(model.languages))
            score = np.zeros(batch.num_rows)
            if model.languages:
                letters, lengths, number, at = distinct_words(batch.column(1))
                logs = np.zeros((len(letters), len(model.languages)))
                for part in _parts(len(letters)):
                    logs[part] = word_log_probabilities(
                        letters[part], lengths[part], model.pieces, model.chances)[0]
                of = np.repeat(np.arange(batch.num_rows), np.diff(at))
                sums = np.stack([np.bincount(of, logs[number, k], batch.num_rows)
                                 for k in range(len(model.languages))], axis=1) + np.log(model.priors)
                chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                best[known] = chance.argmax(axis=1)[known]
                score[known] = chance.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed(
        "id", id_column)


def held_out(id_column: str, folds: int) -> Column:
    """Whether a row is kept from training: one fold, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    model = fit_languages(documents.where(~held_out("doc_id", 3)).select("text", "lang"))
    return identify_languages(documents, model).select(
        "doc_id", held_out("doc_id", 3).alias("held_out"), "lang_pred", "score")
