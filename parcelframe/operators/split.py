"""Reproducible train / validate / test splits.

Rows are ordered by a seeded 64-bit hash of their key, never by physical position, so the
assignment does not depend on partitioning, row order or retries.  The exact splitter counts
rows by leading digits of the hash to find where its order must be cut; the seeded splitter thresholds the hash
on each row alone and needs no shuffle at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validate", "test")
# Copies of one row emitted by a single task before expansion is spread over the cluster.
EXPAND_CHUNK = 1 << 20


def split_sizes(n: int, test_share: float = 0.2, validate_share_of_rest: float = 0.3):
    """(train, validate, test) counts: test = ceil(0.2 n), train = floor(0.7 (n - test))."""
    test = math.ceil(test_share * n)
    train = math.floor((1 - validate_share_of_rest) * (n - test))
    return train, n - test - train, test


def seeded_hash(seed: int, columns: list[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


def expand_weights(df: DataFrame, weight: str, index: str | None = None) -> DataFrame:
    """Turn each row with weight w into w identical rows (with ``index`` = 1..w when given).

    Rows heavier than one chunk are first cut into chunks that are spread over the cluster,
    so a hot row with a third of all copies is not expanded by one task.
    """
    light = df.where(F.col(weight) <= EXPAND_CHUNK).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(weight).cast("long")))
    )
    heavy = (
        df.where(F.col(weight) > EXPAND_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   ((F.col(weight) - 1) / EXPAND_CHUNK)
                                                   .cast("long"))))
        .withColumn("_m", F.least(F.lit(EXPAND_CHUNK).cast("long"),
                                  F.col(weight) - F.col("_chunk") * EXPAND_CHUNK))
        .repartition("_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m").cast("long"))))
        .withColumn("_copy", F.col("_chunk") * EXPAND_CHUNK + F.col("_copy"))
        .drop("_chunk", "_m")
    )
    out = light.unionByName(heavy).drop(weight)
    return out.withColumnRenamed("_copy", index) if index else out.drop("_copy")


# Bits of the hash that one counting pass tells apart: its result has 65,536 rows at most.
DIGIT_BITS = 16
# Once a range of hashes holds fewer rows than this, its hashes are counted one by one.
FEW_ROWS = 10_000


def _hashes_at(df: DataFrame, places: list[int], n: int, counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each place in the order of ``_h``, the hash there and the rows with smaller hashes.

    Rows are counted per leading digit of the hash, then per next digit only within the range
    that holds a place, and so on.  ``counts`` are the rows per first digit.
    """
    found, open_ranges = {}, {place: (counts, 0, 64 - DIGIT_BITS) for place in places if place < n}
    while open_ranges:
        following = {}
        for place, (held, before, shift) in open_ranges.items():
            for digit in sorted(held):
                if before + held[digit] > place:
                    break
                before += held[digit]
            if shift == 0:
                found[place] = digit, before
            else:
                exact = held[digit] <= FEW_ROWS or shift == DIGIT_BITS
                following[place] = digit, before, shift, 0 if exact else shift - DIGIT_BITS
        if not following:
            break
        # One pass serves all places; each range is counted under its own place.
        wanted = [F.when(F.shiftright("_h", shift) == F.lit(digit), F.struct(
            F.lit(place).alias("place"), F.shiftright("_h", finer).alias("digit")))
            for place, (digit, _, shift, finer) in following.items()]
        rows = df.select(F.explode(F.filter(F.array(*wanted), lambda w: w.isNotNull())).alias("_r")).groupBy(
            "_r.place", "_r.digit").count().collect()
        open_ranges = {place: ({r["digit"]: r["count"] for r in rows if r["place"] == place}, before, finer)
                       for place, (_, before, _, finer) in following.items()}
    return found


def exact_split(
    df: DataFrame,
    key: list[str] | None = None,
    seed: int = 3210,
    out: str = "split",
    test_share: float = 0.2,
    validate_share_of_rest: float = 0.3,
) -> DataFrame:
    """Add ``out`` with exact split counts (see :func:`split_sizes`).

    ``key`` must identify rows uniquely.  Without it, copies of a row are counted separately, so
    repeated rows can land in different splits while the counts stay exact.

    The two hashes where one split ends and the next begins are found by counting; rows with any
    other hash are labelled where they lie.  Only rows with these two hashes are brought together.
    """
    order_cols = list(key or df.columns)
    hashed = df.withColumn("_h", seeded_hash(seed, order_cols))
    counts = {r[0]: r[1] for r in hashed.groupBy(F.shiftright("_h", 64 - DIGIT_BITS)).count().collect()}
    n = sum(counts.values())
    train_n, _, test_n = split_sizes(n, test_share, validate_share_of_rest)
    cuts = _hashes_at(hashed, sorted({test_n, test_n + train_n}), n, counts)
    before = {h: rows for h, rows in cuts.values()}
    first, second = (cuts[p][0] if p in cuts else None for p in (test_n, test_n + train_n))

    def is_before(cut: int | None) -> Column:
        return F.lit(True) if cut is None else F.col("_h") < F.lit(cut)

    label = F.when(is_before(first), F.lit("test")).when(is_before(second), F.lit("train")).otherwise(F.lit("validate"))
    if not before:
        return hashed.select(*df.columns, label.alias(out))
    at_cut = F.col("_h").isin(list(before))
    clear = hashed.where(~at_cut).select(*df.columns, label.alias(out))
    # Rows that share a cut's hash are copies of one row, or a few rows that collide.
    groups = hashed.where(at_cut).groupBy(*df.columns, "_h").agg(F.count("*").alias("_w"))
    earlier = Window.partitionBy("_h").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_h")]
    placed = groups.withColumn("_a", start + F.coalesce(F.sum("_w").over(earlier), F.lit(0)))

    def taken(end: int) -> Column:
        return F.least(F.greatest(F.lit(end) - F.col("_a"), F.lit(0)), F.col("_w"))

    shares = {"test": taken(test_n), "train": taken(test_n + train_n) - taken(test_n),
              "validate": F.col("_w") - taken(test_n + train_n)}
    parts = F.array(*[F.struct(F.lit(s).alias("s"), c.alias("c")) for s, c in shares.items()])
    pieces = placed.select(*df.columns, F.explode(parts).alias("_p")).where("_p.c > 0").select(
        *df.columns, F.col("_p.s").alias(out), F.col("_p.c").alias("_w"))
    return clear.unionByName(expand_weights(pieces, "_w"))


def seeded_split(
    df: DataFrame, key: list[str], seed: int = 123, out: str = "split",
    shares: tuple[float, float, float] = (0.56, 0.24, 0.20),
) -> DataFrame:
    """Assign each row on its own from a seeded hash of its key: sizes are approximate."""
    u = (seeded_hash(seed, key).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    train, validate, _ = shares
    label = (F.when(u < F.lit(train), F.lit("train"))
             .when(u < F.lit(train + validate), F.lit("validate"))
             .otherwise(F.lit("test")))
    return df.withColumn(out, label)


def features_and_target(df: DataFrame, key: str, target: str, split: str = "split") -> DataFrame:
    """Separate features (a struct of every other column) from the target in each split."""
    feats = [c for c in df.columns if c not in (key, target, split)]
    return df.select(key, split, F.struct(*feats).alias("features"), F.col(target).alias("target"))
