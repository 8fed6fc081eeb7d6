"""Language-model scores of documents, from a weighted automaton with failure arcs.

A text is read as lower-cased words with one blank between them and an end sign.  The model
counts runs of symbols over all training texts.  Each run's last-but-one part is a state; an arc
leads from it along a symbol that followed it in training, with that symbol's log probability,
and where none fits, a failure arc leads to the state without its first symbol, with a weight.
One pass from left to right carries the state and adds up the weights.

The model keeps all runs.  Tasks hold the most used states with all their arcs; since no state is
used more than the one it fails to, a failure arc never leads out of them.  Steps from other states
are weighed once for each distinct run, by joining the counts of these states.

Word counts for the plain frequency score go through a shuffle like any other count; the most
frequent words are looked up in a bounded table, and only the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.language import held_out
from parcelframe.llm.words import WHITE_SPACE, mix, text_bytes, word_hashes, word_spans
from parcelframe.session import materialize
from parcelframe.sources.tables import table_path

# Symbols in a run: a state remembers one less.
ORDER = 6
# Arcs of the most used states, which every task holds, at some 30 bytes each; others are joined.
ARCS = 900_000
# Frequent words that tasks look up themselves, 16 bytes each.
COMMON_WORDS = 300_000
# Texts are read side by side in stretches of this many symbols.
STRETCH = 192
BLANK, END = 0x20, 0x0A
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# A run is packed by bytes, where zero means that nothing is there.
_LOWER[0] = 1


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one line of symbols, each closed by the end sign, and their offsets."""
    data, rows = text_bytes(column)
    starts, ends, words = word_spans(data, rows, WHITE_SPACE)
    # Each word takes its bytes and one closing sign; an empty text is the end sign alone.
    per_row = np.diff(words)
    sizes = ends - starts + 1
    total = np.r_[0, np.cumsum(sizes)]
    lengths = np.maximum(total[words[1:]] - total[words[:-1]], 1)
    offsets = np.r_[0, np.cumsum(lengths)]
    line = np.full(offsets[-1], BLANK, dtype=np.uint8)
    line[offsets[1:] - 1] = END
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    kept = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    begin = total[:-1] + np.repeat(offsets[:-1] - total[words[:-1]], per_row)
    line[np.arange(len(kept)) + np.repeat(begin - np.r_[0, np.cumsum(ends - starts)][:-1], ends - starts)] = (
        _LOWER[data[kept]])
    return line, offsets


def runs(line: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each symbol the run that it closes, packed by bytes; a text's first runs are shorter."""
    packed = line.astype(np.uint64)
    place = np.arange(len(line)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, order):
        earlier = np.zeros(len(line), dtype=np.uint64)
        earlier[back:] = line[:-back] if len(line) > back else line[:0]
        # The sign that closed the text before opens this one, and nothing lies before it.
        earlier[place < back] = 0
        earlier[place == back - 1] = END
        packed |= earlier << np.uint64(8 * back)
    return packed


class Automaton:
    """States, arcs and failure weights over packed runs of symbols."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, all_sizes: bool = False):
        """``grams``: packed runs that end texts' symbols, with how often each was read.

        With ``all_sizes`` the shorter runs within them are given and counted, too.
        """
        one = np.uint64(8)
        levels = []
        for size in range(order, 0, -1):
            own = slice(None)
            if all_sizes:
                own = (grams >> np.uint64(8 * (size - 1)) > 0) & (grams < np.uint64(1 << 8 * size))
            elif size < order:
                grams = grams & np.uint64((1 << 8 * size) - 1)
            keys, at = np.unique(grams[own], return_inverse=True)
            levels.append((keys, np.bincount(at, counts[own], len(keys))))
        levels = levels[::-1]
        keys, seen = levels[0]
        chance = np.full(256, 1.0)
        chance[keys.astype(np.int64)] += seen
        chance /= chance.sum()
        table = {"key": [np.arange(256, dtype=np.uint64)], "value": [np.log10(chance)]}
        states, weights = [np.zeros(1, np.uint64)], [np.zeros(1)]
        lower_keys, lower = table["key"][0], chance
        for size in range(2, order + 1):
            keys, seen = levels[size - 1]
            # A run that began with its text is known at its own, shorter size.
            full = keys >= np.uint64(1 << 8 * (size - 1))
            keys, seen = keys[full], seen[full]
            state, at = np.unique(keys >> one, return_inverse=True)
            total = np.bincount(at, seen, len(state))
            kinds = np.bincount(at, minlength=len(state))
            back = kinds / (total + kinds)
            shorter = keys & np.uint64((1 << 8 * (size - 1)) - 1)
            below = lower[np.searchsorted(lower_keys, shorter)]
            value = seen / (total + kinds)[at] + back[at] * below
            table["key"].append(keys)
            table["value"].append(np.log10(value))
            states.append(state)
            weights.append(np.log10(back))
            # Shorter runs that stand only at the beginning of texts count on the next level too.
            lower_keys, lower = keys, value
        self.order = order
        self.arcs = _Table(np.concatenate(table["key"]), np.concatenate(table["value"]))
        self.failures = _Table(np.concatenate(states), np.concatenate(weights))

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The weight of each symbol after a state, over as many failure arcs as it takes."""
        gained, current = np.zeros(len(state)), state.copy()
        open_ = np.arange(len(state))
        while len(open_):
            value, known = self.arcs.get(current[open_] << np.uint64(8) | symbol[open_])
            gained[open_[known]] += value[known]
            open_ = open_[~known]
            gained[open_] += self.failures.get(current[open_])[0]
            current[open_] = _shorter(current[open_])
        return gained

    def read(self, line: np.ndarray, offsets: np.ndarray, left: list | None = None) -> np.ndarray:
        """The log10 probability of each text of a line of symbols.

        If ``left`` is given, steps from states that are not held add nothing; their texts'
        numbers and their runs are put there.
        """
        rows = np.repeat(np.arange(len(offsets) - 1), -(-np.diff(offsets) // STRETCH))
        first = np.arange(len(rows)) - np.searchsorted(rows, rows)
        begin = offsets[rows] + first * STRETCH
        end = np.minimum(begin + STRETCH, offsets[rows + 1])
        # A stretch within a text takes up the state that the symbols before it lead to.
        warm = np.minimum(self.order - 1, begin - offsets[rows])
        state = np.zeros(len(rows), dtype=np.uint64)
        state[first == 0] = END
        score = np.zeros(len(rows))
        mask = np.uint64((1 << 8 * (self.order - 1)) - 1)
        for step in range(-(self.order - 1), STRETCH):
            lanes = np.flatnonzero((step >= -warm) & (begin + step < end))
            if not len(lanes):
                continue
            symbol = line[begin[lanes] + step].astype(np.uint64)
            if step < 0:
                state[lanes] = (state[lanes] << np.uint64(8) | symbol) & mask
                continue
            current = state[lanes]
            run = current << np.uint64(8) | symbol
            state[lanes] = run & mask
            gained, known = self.arcs.get(run)
            other = np.flatnonzero(~known)
            if left is not None and len(other):
                held = self.failures.get(current[other])[1]
                left.append((rows[lanes[other[~held]]], run[other[~held]]))
                other = other[held]
            gained[other] = self.step(current[other], symbol[other])
            score[lanes] += gained
        return np.bincount(rows, score, len(offsets) - 1)


def _shorter(state: np.ndarray) -> np.ndarray:
    """States without their first symbol."""
    size = np.zeros(len(state), dtype=np.uint64)
    for k in range(1, 8):
        size += (state >> np.uint64(8 * k)) > 0
    return state & ((np.uint64(1) << (np.uint64(8) * size)) - np.uint64(1))


class _Table:
    """Values by 64-bit key, for whole arrays of keys; an unknown key has the value 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - max(10, int(len(keys) * 2).bit_length()))
        slot = mix(keys) >> self.bits
        order = np.argsort(slot, kind="stable")
        self.keys, self.values = keys[order], values[order]
        self.first = np.searchsorted(slot[order], np.arange((1 << int(64 - int(self.bits))) + 1, dtype=np.uint64))
        self.first = self.first.astype(np.int32)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = (mix(keys) >> self.bits).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        value, known = np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            same = self.keys[at[open_]] == keys[open_]
            value[open_[same]] = self.values[at[open_[same]]]
            known[open_[same]] = True
            at[open_] += 1
            open_ = open_[~same & (at[open_] < end[open_])]
        return value, known


def _lists(rows: np.ndarray, keys: np.ndarray, count: int) -> pa.Array:
    """The keys of each of ``count`` rows."""
    order = np.argsort(rows, kind="stable")
    ends = np.cumsum(np.bincount(rows, minlength=count))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(keys[order].view(np.int64)))


def _blocks(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _count_training(texts: DataFrame) -> DataFrame:
    """``kind, key, n``: words (0) and runs of symbols (1) of all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held[kind]])
            counts = np.concatenate([n for _, n in held[kind]])
            keys, at = np.unique(keys, return_inverse=True)
            return keys, np.bincount(at, counts, len(keys)).astype(np.int64)

        def emit(kind: int) -> Iterator[pa.RecordBatch]:
            keys, counts = merged(kind)
            held[kind] = []
            for at in range(0, len(keys), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part].view(np.int64)),
                     pa.array(counts[part])], ["kind", "key", "n"])

        for batch in _blocks(batches):
            found = word_hashes(batch.column(0), WHITE_SPACE)[0], runs(*symbols(batch.column(0)), ORDER)
            for kind in (0, 1):
                held[kind].append(np.unique(found[kind], return_counts=True))
                if sum(len(k) for k, _ in held[kind]) > 2_000_000:
                    held[kind] = [merged(kind)]
                    if len(held[kind][0][0]) > 1_000_000:
                        yield from emit(kind)
        for kind in (0, 1):
            if held[kind]:
                yield from emit(kind)

    return texts.mapInArrow(count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts as arrays, without an object for each row."""
    keys, counts = rows.toArrow().columns
    return keys.to_numpy().view(np.uint64), counts.to_numpy().astype(np.float64)


def _most(counts: DataFrame, kind: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys with the highest counts, as many whole classes of equal counts as ``most`` admits."""
    own = counts.where(F.col("kind") == kind)
    classes = own.groupBy("n").agg(F.count("*").alias("keys"))
    held = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per distinct count, which are few.
    least = classes.withColumn("held", F.sum("keys").over(held)).where(F.col("held") <= most).agg(
        F.min("n")).first()[0]
    return _collected(own.where(F.col("n") >= F.lit(least)).select("key", "n"))


def _count_states(counts: DataFrame) -> DataFrame:
    """``state, total, kinds, arcs``: how often each state was left, and along which symbols."""
    key = F.col("key")
    # A run that began with its text is shorter, and the same under several masks.
    sizes = F.array_distinct(F.array(*[key.bitwiseAND(F.lit((1 << 8 * k) - 1)) for k in range(1, ORDER + 1)]))
    every = counts.where("kind = 1").select(F.explode(sizes).alias("run"), "n").groupBy("run").agg(F.sum("n").alias("n"))
    return every.groupBy(F.shiftright("run", 8).alias("state")).agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"),
        F.map_from_entries(F.collect_list(F.struct(F.col("run").bitwiseAND(F.lit(255)).cast("int"), "n"))).alias("arcs"))


def _most_used(states: DataFrame, most: int) -> tuple[Automaton, bool]:
    """An automaton of the most used states, with ``most`` arcs at most, and whether these are all states."""
    classes = states.groupBy("total").agg(F.sum("kinds").alias("arcs"))
    held = Window.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per distinct count, which are few.
    least, arcs, every = classes.withColumn("held", F.sum("arcs").over(held)).agg(
        F.min(F.when(F.col("held") <= most, F.col("total"))), F.max(F.when(F.col("held") <= most, F.col("held"))),
        F.max("held")).first()
    runs_read = states.where(F.col("total") >= F.lit(least)).select("state", F.explode("arcs").alias("symbol", "n")).select(
        F.shiftleft("state", 8).bitwiseOR(F.col("symbol").cast("bigint")).alias("run"), "n")
    return Automaton(*_collected(runs_read), ORDER, all_sizes=True), arcs == every


def _weigh_runs(found: DataFrame, states: DataFrame, automaton: Broadcast) -> DataFrame:
    """``key, weight`` of distinct runs ``key`` whose states tasks do not hold."""

    def unheld(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run once for each of its states that is not held, with its chance after the first held one."""
        model = automaton.value[0]
        for batch in batches:
            run = batch.column(0).to_numpy().view(np.uint64)
            symbol, state, steps = run & np.uint64(255), run >> np.uint64(8), []
            at = np.arange(len(run))
            while len(at):
                at = at[~model.failures.get(state[at])[1]]
                steps.append((at, state[at]))
                state[at] = _shorter(state[at])
            chance = 10 ** model.step(state, symbol)
            at = np.concatenate([a for a, _ in steps])
            yield pa.RecordBatch.from_arrays(
                [pa.array(run[at].view(np.int64)), pa.array(np.concatenate([s for _, s in steps]).view(np.int64)),
                 pa.array(chance[at])], ["key", "state", "chance"])

    # A longer state is a larger number, and a state that was never read changes nothing.
    seen = F.struct("state", F.coalesce(F.try_element_at("arcs", F.col("key").bitwiseAND(F.lit(255)).cast("int")), F.lit(0))
                    .cast("double").alias("n"), F.col("total"), F.col("kinds"))
    return found.mapInArrow(unheld, "key bigint, state bigint, chance double").join(states, "state", "left").groupBy("key").agg(
        F.first("chance").alias("chance"), F.array_sort(F.collect_list(F.when(F.col("total").isNotNull(), seen))).alias("seen")
    ).select("key", F.log10(F.aggregate(
        "seen", F.col("chance"), lambda p, s: (s["n"] + s["kinds"] * p) / (s["total"] + s["kinds"]))).alias("weight"))


def score_documents(
    documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Score whole texts by a model learned from all rows of ``training``.

    Returns per input row the id, ``n_tokens`` (words and one end), ``n_known`` (those found in
    training), ``train_tokens``, ``base_score`` (by word frequencies with half a count added) and
    ``score`` (by the automaton), both log10 probabilities.  A null or empty text is the end
    alone.  Without training rows every word is unknown.  Rows and ids may repeat.
    """
    spark = documents.sparkSession
    texts = training.select(F.col(text_column).alias("text"))
    counts = materialize(_count_training(texts), "counts")
    ends = texts.count()
    words = counts.where("kind = 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words[0] + ends, words[1] + (ends > 0)
    divisor = total + 0.5 * (kinds + 1)
    common, uses = _most(counts, 0, COMMON_WORDS)
    common_words = _Table(common, uses)
    states = materialize(_count_states(counts), "states")
    model, whole = _most_used(states, ARCS)
    automaton = spark.sparkContext.broadcast((model, common_words))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = automaton.value
        for batch in _blocks(batches, 500):
            hashes, rows = word_hashes(batch.column(2), WHITE_SPACE)
            value, known = table.get(hashes)
            of = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            base = np.bincount(of[known], np.log10((value[known] + 0.5) / divisor), batch.num_rows)
            base += np.log10((ends + 0.5) / divisor)
            left = None if whole else [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            score = model.read(*symbols(batch.column(2)), left)
            texts, steps = (np.concatenate(part) for part in zip(*left, strict=True)) if left else (of[:0], hashes[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(rows) + 1),
                 pa.array(np.bincount(of[known], minlength=batch.num_rows) + (ends > 0)),
                 pa.array(base), pa.array(score), _lists(of[~known], hashes[~known], batch.num_rows),
                 _lists(texts, steps, batch.num_rows)],
                ["row", "id", "n_tokens", "n_common", "common_score", "common_steps", "rare", "steps"])

    source = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    scored = materialize(source.mapInArrow(
        read, f"row bigint, id {id_type}, n_tokens bigint, n_common bigint, common_score double, "
        "common_steps double, rare array<bigint>, steps array<bigint>"), "scored")
    rare_words = scored.select("row", F.explode("rare").alias("key")).join(
        counts.where("kind = 0").select("key", "n"), "key", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(divisor)))).alias("rare_score"))
    result = scored.drop("rare", "steps").join(rare_words, "row", "left")
    if whole:
        result = result.withColumn("rare_steps", F.lit(0.0))
    else:
        steps = scored.select("row", F.explode("steps").alias("key"))
        weights = _weigh_runs(steps.select("key").distinct(), states, automaton)
        result = result.join(steps.join(weights, "key").groupBy("row").agg(F.sum("weight").alias("rare_steps")), "row", "left")
    return result.select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("common_steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    scores = score_documents(documents, documents.where(~held_out("doc_id", 5)))
    return scores.select("doc_id", held_out("doc_id", 5).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
