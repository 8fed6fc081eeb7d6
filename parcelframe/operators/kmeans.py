"""k-means: nearest-centroid assignment, exact Lloyd steps, fitting, elbow curves.

Centroids are tiny (k x d numbers), so each step ships them as literals inside the plan:
assignment is a per-row expression and the centroid update is one ``groupBy`` over k keys
with map-side partial aggregation.  Equal rows are counted once and carry a weight.  Fitting
draws candidates from all rows in a few rounds, each time in proportion to the distance from the
candidates so far, so that small far clusters are found too.  The candidates, weighed by the rows
nearest to them, are reduced to starting centroids; exact Lloyd steps over all rows then run until
no centroid moves, so the result is a true local optimum: every row is nearest its own centroid
and each centroid is the mean of its rows.  Many fits (an elbow sweep over k) share one aggregate
per step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from parcelframe.functions.labels import prefix_label
from parcelframe.functions.missing import missing_flag, present_double

Centroids = list[tuple[float, ...]]
WEIGHT = "_weight"


def _nearest(columns: list[str], centroids: Centroids) -> Column:
    """struct(d2, id) of the nearest centroid; ties go to the lower id."""
    cands = []
    for i, c in enumerate(centroids):
        d2 = sum(((F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
                  for col, v in zip(columns, c)), F.lit(0.0))
        cands.append(F.struct(d2.alias("d2"), F.lit(i).alias("id")))
    return F.array_min(F.array(*cands))


def nearest_squared_distance(columns: list[str], centroids: Centroids) -> Column:
    """Squared Euclidean distance to the nearest centroid."""
    return _nearest(columns, centroids)["d2"]


def assign(df: DataFrame, columns: list[str], centroids: Centroids,
           cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
    """Append the nearest centroid's id (and Euclidean distance); any missing feature gives NULL."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & ~missing_flag(df, c)
    near = F.when(complete, _nearest(columns, centroids))
    out = df.withColumn("_near", near).withColumn(cluster, F.col("_near.id"))
    if distance:
        out = out.withColumn(distance, F.sqrt(F.col("_near.d2")))
    return out.drop("_near")


def inertia(df: DataFrame, columns: list[str], centroids: Centroids) -> tuple[int, float]:
    """(rows used, sum of squared distances to the nearest centroid) over complete rows."""
    complete = df.dropna(subset=columns)
    row = complete.agg(F.count(F.lit(1)), F.sum(_nearest(columns, centroids)["d2"])).first()
    return int(row[0]), float(row[1] or 0.0)


def _weighted_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct complete rows of ``columns`` as doubles, with the number of their copies."""
    values = df.select(*[present_double(df, c).alias(c) for c in columns]).dropna()
    return values.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def lloyd_step(df: DataFrame, columns: list[str], centroids: Centroids):
    """One exact step over weighted rows: assign, then move each centroid to its rows' mean (empty ones stay).

    Returns (new centroids, sizes in this step's assignment).
    """
    cents, sizes, _ = _batched_step(df, columns, {0: list(centroids)})[0]
    return cents, sizes


def lloyd(df: DataFrame, columns: list[str], centroids: Centroids, steps: int | None = None,
          max_steps: int = 300):
    """Run ``steps`` exact Lloyd steps, or until no centroid moves when ``steps`` is None.

    Returns (centroids, sizes of the last assignment).
    """
    feats = _weighted_rows(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = [tuple(float(v) for v in c) for c in centroids]
        sizes: list[int] = []
        for _ in range(steps if steps is not None else max_steps):
            new, sizes = lloyd_step(feats, columns, current)
            moved = new != current
            current = new
            if steps is None and not moved:
                break
        return current, sizes
    finally:
        feats.unpersist()


# Rounds of candidate draws, and candidates per round for each wanted cluster.
DRAW_ROUNDS = 4
DRAWN_PER_CLUSTER = 20
# Relative centroid movement below which a configuration counts as converged.
TOLERANCE = 1e-12


def _draw(feats: DataFrame, columns: list[str], centers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` distinct rows, drawn in proportion to weight times squared distance to ``centers``.

    The rows with the largest log(u) / mass are such a draw.  u comes from a hash of the row's
    values, so the draw does not depend on partitioning, and each task sends on n rows at most.
    """
    uniform = (F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << 53) - 1)) + 1) / F.lit(float((1 << 53) + 1))

    def best(batches):
        held = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            d2 = np.full(len(x), 1.0 if not len(centers) else np.inf)
            for center in centers:
                np.minimum(d2, ((x - center) ** 2).sum(axis=1), out=d2)
            pdf = pdf[d2 > 0]
            key = np.log(pdf["_u"].to_numpy()) / (pdf[WEIGHT].to_numpy() * d2[d2 > 0])
            held = pd.concat([held, pdf[columns].assign(_key=key)]).nlargest(n, "_key")
        if held is not None:
            yield held

    schema = ", ".join(f"`{c}` double" for c in columns) + ", _key double"
    rows = feats.withColumn("_u", uniform).mapInPandas(best, schema).orderBy(F.desc("_key"), *columns).limit(n).collect()
    return np.array([[r[c] for c in columns] for r in rows], dtype=float).reshape(-1, len(columns))


def draw_candidates(feats: DataFrame, columns: list[str], k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates for ``k`` starting centroids, and the number of rows nearest to each."""
    centers = _draw(feats, columns, np.empty((0, len(columns))), 1, seed)
    for r in range(DRAW_ROUNDS if len(centers) else 0):
        centers = np.vstack([centers, _draw(feats, columns, centers, DRAWN_PER_CLUSTER * k, seed + r + 1)])
    if not len(centers):
        return centers, np.zeros(0)
    _, sizes, _ = _batched_step(feats, columns, {0: [tuple(c) for c in centers]})[0]
    return centers, np.array(sizes, dtype=float)


def _reduce(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator, steps: int = 100):
    """Weighted k-means of the candidates from one start; returns (centers, inertia)."""
    centers = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centers) < k:
        mass = weights * ((points[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1)
        if mass.sum() <= 0:
            break
        centers = np.vstack([centers, points[rng.choice(len(points), p=mass / mass.sum())]])
    for _ in range(steps):
        d2 = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        nearest = d2.argmin(axis=1)
        held = np.bincount(nearest, weights=weights, minlength=len(centers))
        sums = np.stack([np.bincount(nearest, weights=weights * x, minlength=len(centers)) for x in points.T], axis=1)
        moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centers)
        if np.allclose(moved, centers, rtol=1e-9, atol=1e-12):
            break
        centers = moved
    return centers, float((weights * d2.min(axis=1)).sum())


def initial_centroids(points: np.ndarray, weights: np.ndarray, k: int, seeds: list[int]) -> np.ndarray:
    """Starting centroids: the best weighted reduction of the candidates over all seeds."""
    return min((_reduce(points, weights, k, np.random.default_rng(s)) for s in seeds), key=lambda found: found[1])[0]


def _partial_sums(columns: list[str], configs: dict[int, Centroids]):
    """Per-partition Lloyd sums for every centroid set: (cfg, k, n, d2, sum of each column).

    Runs vectorized over Arrow batches; ties go to the lower centroid id.  Only
    configs x k rows leave each task.
    """
    sets = [(j, np.asarray(c, dtype=float)) for j, c in configs.items()]
    dims = len(columns)

    def run(batches):
        acc = {j: (np.zeros(len(c)), np.zeros(len(c)), np.zeros((len(c), dims)))
               for j, c in sets}
        for pdf in batches:
            x, weight = pdf[columns].to_numpy(dtype=float), pdf[WEIGHT].to_numpy()
            if not len(x):
                continue
            for j, cents in sets:
                d2 = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
                lab = d2.argmin(axis=1)
                near = d2[np.arange(len(x)), lab]
                n, cost, sums = acc[j]
                n += np.bincount(lab, weights=weight, minlength=len(cents))
                cost += np.bincount(lab, weights=weight * near, minlength=len(cents))
                for d in range(dims):
                    sums[:, d] += np.bincount(lab, weights=weight * x[:, d], minlength=len(cents))
        rows = []
        for j, cents in sets:
            n, cost, sums = acc[j]
            for k in range(len(cents)):
                if n[k] > 0:
                    rows.append([j, k, int(n[k]), float(cost[k]), *sums[k].tolist()])
        yield pd.DataFrame(rows, columns=["cfg", "k", "n", "d2", *[f"s{d}" for d in range(dims)]])

    schema = "cfg int, k int, n long, d2 double, " + ", ".join(f"s{d} double"
                                                                 for d in range(dims))
    return run, schema


def _batched_step(feats: DataFrame, columns: list[str], configs: dict[int, Centroids]):
    """One Lloyd step for many centroid sets in a single job.

    Tasks emit per-partition sums; one small aggregate combines them.  Empty clusters keep
    their centroid.  Returns {config: (new centroids, sizes, inertia before moving)}.
    """
    run, schema = _partial_sums(columns, configs)
    dims = len(columns)
    rows = feats.mapInPandas(run, schema).groupBy("cfg", "k").agg(
        F.sum("n").alias("n"), F.sum("d2").alias("d2"),
        *[F.sum(f"s{d}").alias(f"s{d}") for d in range(dims)]).collect()
    out = {j: (list(c), [0] * len(c), 0.0) for j, c in configs.items()}
    for r in rows:
        cents, sizes, cost = out[r["cfg"]]
        cents[r["k"]] = tuple(float(r[f"s{d}"]) / r["n"] for d in range(dims))
        sizes[r["k"]] = int(r["n"])
        out[r["cfg"]] = (cents, sizes, cost + float(r["d2"]))
    return out


def _moved(old: Centroids, new: Centroids) -> bool:
    for a, b in zip(old, new):
        for x, y in zip(a, b):
            if abs(x - y) > TOLERANCE * max(1.0, abs(x), abs(y)):
                return True
    return False


def fit_many(df: DataFrame, columns: list[str], ks: list[int], restarts: int = 10,
             seed: int = 42, max_steps: int = 10_000):
    """Fit k-means for every k in ``ks``, all at once.

    All share one set of candidates (see :func:`draw_candidates`); for each k the best of
    ``restarts`` reductions of it is refined over all rows.  Every full-data Lloyd step of every k is one shared
    job over one persisted feature table, so a whole elbow sweep costs about as many jobs as
    its slowest fit.  Runs until no centroid moves, and fails if one still does after
    ``max_steps``.  Returns {k: (centroids, sizes, inertia)}.
    """
    feats = _weighted_rows(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        configs, owner = {}, {}
        points, weights = draw_candidates(feats, columns, max(ks), seed)
        if not len(points):
            raise ValueError("no complete rows to cluster")
        for k in ks:
            start = initial_centroids(points, weights, k, [seed + r for r in range(restarts)])
            j = len(configs)
            configs[j] = [tuple(float(v) for v in c) for c in start]
            owner[j] = k
        active = dict(configs)
        final = {}
        for _ in range(max_steps):
            if not active:
                break
            stepped = _batched_step(feats, columns, active)
            nxt = {}
            for j, (cents, sizes, cost) in stepped.items():
                if _moved(active[j], cents):
                    nxt[j] = cents
                else:
                    final[j] = (active[j], sizes, cost)
            active = nxt
        if active:
            raise RuntimeError(f"centroids still move after {max_steps} steps; allow more with max_steps")
        return {owner[j]: result for j, result in final.items()}
    finally:
        feats.unpersist()


def fit(df: DataFrame, columns: list[str], k: int, seed: int = 42, restarts: int = 10,
        max_steps: int = 10_000) -> tuple[Centroids, list[int], float]:
    """Fit k-means on the complete rows of ``columns``: (centroids, sizes, inertia).

    The result is a local optimum: every row is nearest its own centroid and each centroid
    is the mean of its rows.
    """
    return fit_many(df, columns, [k], restarts, seed, max_steps)[k]


def order_centroids(centroids: Centroids, sizes: list[int] | None = None):
    """Renumber clusters by ascending centroid coordinates (first feature, then the next...).

    Returns (sorted centroids, sorted sizes, old id -> new id).
    """
    order = sorted(range(len(centroids)), key=lambda i: centroids[i])
    mapping = {old: new for new, old in enumerate(order)}
    cs = [centroids[i] for i in order]
    ss = [sizes[i] for i in order] if sizes else None
    return cs, ss, mapping


def label_column(cluster: str, prefix: str = "cluster_") -> Column:
    """'cluster_<id>' labels from an integer cluster column."""
    return prefix_label(F.col(cluster), prefix)


def elbow(df: DataFrame, columns: list[str], ks: list[int], seed: int = 42,
          restarts: int = 10) -> list[tuple[int, float]]:
    """(k, inertia) for each k, all fitted in one batched sweep."""
    fits = fit_many(df, columns, ks, restarts, seed)
    return [(k, fits[k][2]) for k in ks]
