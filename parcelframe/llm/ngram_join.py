"""Similarity join of documents on their word n-grams, by groups with a common prefix.

Two documents are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  If it does, the first few n-grams of both sets, in any common order, share one;
so only documents with a common n-gram in their prefixes are compared.

1. Each text becomes a set of 64-bit n-gram hashes.  Equal sets are one node.
2. N-grams that many documents repeat are put last in the order, so that prefixes hold rare
   ones.  The order affects the work, never the result.
3. Nodes with the same prefix and set size form one group, which enters the join once.
4. The prefix table is dealt out by ranges of (n-gram, group), so that a very common n-gram is
   split over tasks, and n-grams of a single group are dropped there.
5. First each group is compared with the smallest group that holds the same n-gram, and each
   member with its group's smallest member.  Groups of near copies become components this
   way without comparing all their pairs.
   Where an n-gram still joins nodes of different components, another hub is tried.
6. If it joins different components even then, all pairs across those components are compared
   for which it can be the first n-gram in common: enough others must follow it in both sets, and
   the shared n-grams right before it must differ.
   Every link has such a first n-gram, so none between components is lost, while very common
   n-grams, which stand last, join next to nothing.

Before two sets are fetched, short bitmaps of them are compared: the bits that differ are never
more than the n-grams that do.  Tasks then read the texts again and pass on only the sets of nodes
in the pairs that are left, so that the sets of most documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.components import connected_components, merge_components
from parcelframe.llm.words import WHITE_SPACE, gram_hashes, mix, word_hashes
from parcelframe.session import materialize, materialize_result
from parcelframe.sources.tables import table_path

# The most frequent n-grams kept for ordering: 8 bytes each in every task.
ORDERED_GRAMS = 1 << 18
# An n-gram counts as repeated once this many documents of one block of texts hold it.
REPEATS = 2
# 64-bit words in a set's bitmap.
BITMAP_WORDS = 16
# Bits in the filter by which tasks tell the nodes whose sets are compared: 8 MB at any size of input.
FILTER_BITS = 1 << 26
# Larger sets are compared by whole hashes, others by half of each.
HALVED_SET = 1 << 13
# Times that another hub is tried for n-grams that join several components.
HUB_TURNS = 1


def document_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; a shorter text is one n-gram, an empty one none."""
    hashes, rows = word_hashes(column, WHITE_SPACE)
    grams = gram_hashes(hashes, words)
    sets = []
    for begin, end in zip(rows[:-1], rows[1:], strict=True):
        if end - begin >= words:
            sets.append(np.unique(grams[begin:end - words + 1]))
        elif end > begin:
            sets.append(gram_hashes(hashes[begin:end], int(end - begin)))
        else:
            sets.append(hashes[:0])
    return sets


def node_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    return np.array([mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets],
                    dtype=np.uint64).view(np.int64)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which of some hash classes hold an odd number of its n-grams, as 64-bit words."""
    counts = np.zeros((len(sets), BITMAP_WORDS * 64), dtype=np.uint8)
    for row, s in zip(counts, sets, strict=True):
        row[:] = np.bincount((s % np.uint64(len(row))).astype(np.int64), minlength=len(row)) & 1
    return np.packbits(counts, axis=1).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether two sets can be similar enough, by ``n_a, n_b`` and their bitmaps."""
    apart = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i))))
                 for i in range(BITMAP_WORDS)), F.lit(0))
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (
        apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))


def _can_be_first(n_a: Column | str, left: Column | str, n_b: Column | str, percent: int) -> Column:
    """Whether a set of ``n_a`` n-grams, ``left`` of them from a place on, can have enough there in common."""
    n_a, left, n_b = (F.col(c) if isinstance(c, str) else c for c in (n_a, left, n_b))
    return left * (100 + percent) >= (n_a + n_b) * percent


def _slices(batches: Iterator[pa.RecordBatch], size: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _frequent_grams(texts: DataFrame, words: int) -> np.ndarray:
    """The n-grams that most documents repeat, most frequent last (a bounded number)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = document_sets(batch.column(0), words)
            grams, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]),
                                      return_counts=True)
            often = counts >= REPEATS
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "n"])

    rows = (texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(ORDERED_GRAMS)
            .select("gram").toPandas())
    return rows["gram"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def _in_order(grams: np.ndarray, frequent: np.ndarray, by_hash: np.ndarray) -> np.ndarray:
    """A sorted set in the common order: rare n-grams by hash, then frequent ones by frequency."""
    if not len(frequent):
        return grams
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    known = frequent[at] == grams
    return np.concatenate([grams[~known], grams[known][np.argsort(by_hash[at[known]])]])


def similar_documents(
    documents: DataFrame, words: int = 5, percent: int = 80,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id`` (the
    smallest id that links reach, its own included) and ``set_id`` (equal for equal sets).
    Texts are split at ASCII white space with A-Z lower-cased.  A text of fewer words is one
    n-gram; a null or empty one has none, links with nothing and keeps its own id.  Rows may
    repeat, and ids may repeat or be null: a row's links depend on its text alone.  Other
    columns are not read.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranked = _frequent_grams(source.select("text"), words)
    order = np.argsort(ranked)
    frequent, by_hash = ranked[order], order

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            sets = document_sets(batch.column(1), words)
            groups, firsts = [], []
            for s in sets:
                n = len(s)
                prefix = _in_order(s, frequent, by_hash)[:n - (percent * n + 99) // 100 + 1]
                if not n:
                    groups.append(None)
                    firsts.append(None)
                    continue
                group = int(mix(mix(prefix).sum(dtype=np.uint64, keepdims=True)
                                + np.uint64(n)).view(np.int64)[0])
                groups.append(group)
                # One copy of a prefix per task is enough for the join.
                firsts.append(None if group in seen else prefix.view(np.int64))
                if len(seen) < 1_000_000:
                    seen.add(group)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node_ids(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(groups, pa.int64()), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(list(bitmaps(sets)), pa.list_(pa.int64()))],
                ["id", "node", "n", "grp", "prefix", "bits"])

    id_type = source.schema["id"].dataType.simpleString()
    rows = materialize(source.mapInArrow(
        prefixes, f"id {id_type}, node bigint, n bigint, grp bigint, prefix array<bigint>, "
        "bits array<bigint>"),
        "prefixes")

    postings = materialize(_shared_postings(rows), "postings")
    nodes = materialize(
        rows.where("n > 0").join(postings.select("grp").distinct(), "grp", "left_semi")
        .unionByName(_uneven_groups(rows)).groupBy("grp", "node", "n").agg(F.first("bits").alias("bits")), "nodes")
    heads = nodes.groupBy("grp").agg(F.min("node").alias("head"))

    def links(pairs: DataFrame) -> DataFrame:
        return _links(pairs, source.select("text"), words, percent)

    inside = nodes.join(heads, "grp").select(F.col("node").alias("a"), F.col("head").alias("b"))
    across = (postings.where("first <> grp").select("grp", "first").distinct()
              .join(heads.withColumnRenamed("head", "a"), "grp")
              .join(heads.select(F.col("grp").alias("first"), F.col("head").alias("b")), "first")
              .select("a", "b"))
    sides = [nodes.groupBy("node").agg(F.first("n").alias(f"n_{s}"), F.first("bits").alias(f"bits_{s}"))
             .withColumnRenamed("node", s) for s in "ab"]
    near = inside.unionByName(across).where("a <> b").distinct().join(sides[0], "a").join(
        sides[1], "b").where(_may_link(percent)).select("a", "b")
    # The tables that each step needs are deleted once its links are written.
    members = materialize_result(lambda: connected_components(links(near)), "members")

    def links_between(pairs_of: Callable[..., DataFrame]) -> DataFrame:
        return links(pairs_of(_open_postings(postings, nodes, members, percent), percent=percent))

    for pairs_of in (*(partial(_hub_pairs, turn=turn) for turn in range(HUB_TURNS)), _open_pairs):
        more = materialize_result(partial(links_between, pairs_of), "more")
        if not more.isEmpty():
            members = materialize_result(partial(merge_components, members, more), "members")

    # A component's smallest document id; nodes without links are their own component.
    labelled = rows.select("id", "n", "node").join(
        members.select("node", "component"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
        F.col("node").alias("set_id"))


def _shared_postings(rows: DataFrame) -> DataFrame:
    """``gram, grp, at, first``: prefix n-grams that two groups or more hold, and their places in the order.

    ``first`` is the smallest group of the n-gram within the task's range.  An n-gram at the
    edge of a range is kept in any case, as its other groups may lie in the next range.
    """
    flat = rows.where("prefix is not null").select(
        F.posexplode("prefix").alias("at", "gram"), "grp").select("gram", "grp", "at")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] | None = None
        opening = True
        hub = None  # the n-gram that the last output ended within, and its smallest group

        def runs(gram, group, at, closing):
            nonlocal opening, hub
            fresh = np.ones(len(gram), dtype=bool)
            fresh[1:] = (gram[1:] != gram[:-1]) | (group[1:] != group[:-1])
            gram, group, at = gram[fresh], group[fresh], at[fresh]
            starts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
            sizes = np.diff(np.r_[starts, len(gram)])
            firsts = group[starts].copy()
            keep = sizes > 1
            if hub is not None and hub[0] == gram[0]:
                firsts[0] = hub[1]
                keep[0] = True
            if opening:
                keep[0] = True
            if closing:
                keep[-1] = True
            opening, hub = False, (gram[-1], firsts[-1])
            keep = np.repeat(keep, sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (gram, group, at, np.repeat(firsts, sizes))],
                ["gram", "grp", "at", "first"])

        for batch in batches:
            part = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                part = tuple(np.concatenate(x) for x in zip(held, part, strict=True))
            if not len(part[0]):
                continue
            # The last n-gram may go on in the next batch; a long run is passed on in parts.
            cut = int(np.searchsorted(part[0], part[0][-1]))
            if len(part[0]) - cut > 100_000:
                cut = len(part[0]) - 1
            if cut:
                yield runs(*(x[:cut] for x in part), closing=cut == len(part[0]) - 1
                           and part[0][cut - 1] == part[0][cut])
            held = tuple(x[cut:] for x in part)
        if held is not None and len(held[0]):
            yield runs(*held, closing=True)

    count = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return flat.repartitionByRange(count, "gram", "grp").sortWithinPartitions("gram", "grp").mapInArrow(
        shared, "gram bigint, grp bigint, at int, first bigint")


def _uneven_groups(rows: DataFrame) -> DataFrame:
    """Rows of groups that hold different sets; these are compared even if no n-gram is shared."""
    mixed = rows.where("n > 0").groupBy("grp").agg(
        F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    return rows.join(mixed, "grp", "left_semi")


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A table of bits, as 64-bit words, in which the bit of each ``node`` is set."""
    place = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = nodes.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, int(node & 63))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _sets_of(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, grams``: the sets of the given nodes, and of a few others that the filter lets pass."""
    wanted = _node_filter(nodes)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            sets = document_sets(batch.column(0), words)
            ids = node_ids(sets)
            place = ids & (FILTER_BITS - 1)
            new = []
            for i in np.flatnonzero(wanted[place >> 6] >> (place & 63) & 1):
                if len(sets[i]) and int(ids[i]) not in seen:
                    new.append(i)
                    if len(seen) < 1_000_000:
                        seen.add(int(ids[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new]), pa.array([_packed(sets[i]) for i in new], pa.binary())], ["node", "grams"])

    return texts.mapInArrow(sets_of, "node bigint, grams binary").groupBy("node").agg(F.first("grams").alias("grams"))


def _packed(grams: np.ndarray) -> bytes:
    """A sorted set as bytes: the upper halves of its hashes, or whole hashes if it is large."""
    return (grams if len(grams) > HALVED_SET else (grams >> np.uint64(32)).astype(np.uint32)).tobytes()


def _unpacked(left: pa.Buffer, right: pa.Buffer) -> list[np.ndarray]:
    """Two packed sets, both by whole hashes or both by halves, in order."""
    sets = [np.frombuffer(x, np.uint64 if x.size > 4 * HALVED_SET else np.uint32) for x in (left, right)]
    if sets[0].dtype != sets[1].dtype:
        sets = [s if s.dtype == np.uint32 else (s >> np.uint64(32)).astype(np.uint32) for s in sets]
    return sets


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate(_unpacked(x.as_buffer(), y.as_buffer()))
                total = len(both)
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                near.append(100 * common >= percent * (total - common))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    distinct = materialize(pairs.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    sets = materialize(_sets_of(texts, distinct.select(F.explode(F.array("a", "b")).alias("node")), words), "sets")
    return (distinct.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def _open_postings(postings: DataFrame, nodes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The nodes of each prefix n-gram, or group, that joins several components.

    ``left`` counts a node's n-grams from this one on.  A node ``leads`` if that is enough for
    links with sets of its own size or more; the smaller set of every link does.  ``before`` is the
    n-gram before this one among those returned for the node, or the node itself at the first one.
    """
    placed = nodes.join(members, "node", "left").select(
        "grp", "node", "n", "bits", F.coalesce("component", "node").alias("component"))
    held = placed.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.first("n").alias("n"))
    # Members of one group share their whole prefix, so the group counts as an n-gram, too.
    shared = postings.select("gram", "grp", "at").unionByName(
        held.where("low <> high").select(F.col("grp").alias("gram"), "grp", F.lit(0).alias("at")))
    left = F.col("n") - F.col("at")
    leads = _can_be_first("n", left, "n", percent)
    mixed = (shared.join(held, "grp").groupBy("gram").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or(leads).alias("led"))
        .where("low <> high and led").select("gram"))
    # A group's own entry comes first.
    in_order = Window.partitionBy("grp").orderBy("at", F.col("gram") != F.col("grp"))
    return materialize(
        shared.join(mixed, "gram", "left_semi").withColumn("before", F.lag("gram").over(in_order)).join(placed, "grp")
        .select("gram", "component", "node", "n", left.alias("left"), leads.alias("leads"),
                F.coalesce("before", "node").alias("before"), "bits"), "open")


def _hub_pairs(open_postings: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each node with one node of another component that shares an n-gram, another one each turn."""
    hubs = open_postings.groupBy("gram").agg(F.min(F.struct(
        F.xxhash64("node", F.lit(turn)).alias("draw"), "component", "node", "n", "bits")).alias("hub"))
    return open_postings.join(hubs, "gram").where(F.col("component") != F.col("hub.component")).select(
        F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"),
        F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.bits").alias("bits_b")).where(
        _may_link(percent)).select("a", "b")


def _open_pairs(open_postings: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes in different components for which a shared n-gram can be the first one.

    It is not if the same n-gram stands before it in both: a passage that many documents share
    makes pairs at its first n-gram, not at each one.
    """
    # The smaller set of a pair is on side a.
    sides = {"a": open_postings.where("leads"), "b": open_postings}
    # Components that share an n-gram first, then their nodes: pairs within one never arise.
    spans = [rows.groupBy("gram", F.col("component").alias(f"component_{s}")).agg(
        F.min("n").alias(f"low_{s}"), F.max("n").alias(f"high_{s}"),
        F.min("before").alias(f"from_{s}"), F.max("before").alias(f"to_{s}"),
        # The largest set that one of these nodes can link with here.
        F.max(F.col("left") * (100 + percent) - F.col("n") * percent).alias(f"reach_{s}")) for s, rows in sides.items()]
    couples = spans[0].join(spans[1], "gram").where(
        (F.col("component_a") != F.col("component_b")) & (F.least("from_a", "from_b") != F.greatest("to_a", "to_b"))
        & (F.col("high_b") >= F.col("low_a"))
        & (F.col("high_a") * 100 >= F.col("low_b") * percent)
        & (F.col("reach_a") >= F.col("low_b") * percent) & (F.col("reach_b") >= F.col("low_a") * percent)).select(
        "gram", "component_a", "component_b")
    a, b = (rows.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in ("component", "n", "left", "before", "bits")),
                        F.col("node").alias(s)) for s, rows in sides.items())
    return couples.join(a, ["gram", "component_a"]).join(b, ["gram", "component_b"]).where(
        ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
        & (F.col("before_a") != F.col("before_b"))
        & _can_be_first("n_a", "left_a", "n_b", percent) & _can_be_first("n_b", "left_b", "n_a", percent)
        & _may_link(percent)).select("a", "b")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 4-word n-grams at a similarity of 85 percent or more."""
    return similar_documents(spark.read.parquet(table_path(folder, "documents")), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
