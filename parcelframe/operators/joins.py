"""Join helpers: size-checked broadcast of small dimension tables.

A dimension is broadcast only when its size is known to be below a limit -- from the
optimizer's statistics of the plan (file sizes and row counts, no job needed) or, when no
statistics are available, from a bounded row count.  Larger ones fall back to a shuffle join,
so a lookup that grows with the data never floods the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# Largest estimated size (bytes) of a dimension that is shipped whole to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its size is known to be small.

    The optimizer's estimate is an upper bound for scans of files (it assumes every byte is
    read), so a small estimate proves a small table without running a job.  Otherwise the
    rows are counted, stopping at ``row_limit`` + 1.
    """
    size = estimated_bytes(df)
    if size is not None and size <= byte_limit:
        return F.broadcast(df)
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def decode_lookups(
    df: DataFrame,
    lookups: list[tuple[DataFrame, str, str]],
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join each (lookup, code column, description column) onto ``df``.

    Codes match exactly; a NULL or unknown code gives a NULL description and keeps the row.
    Each lookup is reduced to one description per code first, so a repeated code can never
    multiply rows.
    """
    out = df
    for table, code, desc in lookups:
        dim = table.groupBy(code).agg(F.min(desc).alias(desc))
        out = out.join(broadcast_if_small(dim, row_limit), on=code, how="left")
    return out


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep rows of ``df`` whose ``key`` is listed in ``keys`` (a semi join: never multiplies)."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), on=key, how="left_semi")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys may be NULL).

    The key columns of ``left`` are kept; for semi and anti joins only ``left``'s columns
    are returned, as usual.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_rk_{k}" for k in keys])


def audit_keys(tables: dict[str, DataFrame], relations: list[tuple[str, str, str]]) -> DataFrame:
    """What each relation's join would lose: (child, key_column, parent) and four counts.

    ``num_rows`` are the child's rows, ``null_rows`` those without a key, ``unmatched_rows`` those
    whose key no parent row has, and ``unmatched_keys`` the distinct such keys.  The parent's
    column has the same name.  Every table is read once: its rows state, for each relation it
    takes part in, a key and the side it stands on, and one aggregate brings both sides together.
    No rows are joined, so keys that repeat on either side, or are mostly null, cost nothing.
    """
    types = {tables[t].schema[key].dataType.simpleString() for child, key, parent in relations for t in (child, parent)}
    key_type = types.pop() if len(types) == 1 else "string"
    sides = None
    for name in dict.fromkeys(t for child, _, parent in relations for t in (child, parent)):
        stated = [F.struct(F.lit(i).alias("relation"), F.col(key).cast(key_type).alias("key"), F.lit(is_child).alias("is_child"))
                  for i, (child, key, parent) in enumerate(relations)
                  for is_child, table in ((True, child), (False, parent)) if table == name]
        rows = tables[name].select(F.explode(F.array(*stated)).alias("_s")).select("_s.*")
        sides = rows if sides is None else sides.unionByName(rows)
    keys = sides.groupBy("relation", "key").agg(
        F.count_if("is_child").alias("rows"), F.bool_or(~F.col("is_child")).alias("in_parent"))
    lost = F.col("key").isNotNull() & ~F.col("in_parent")
    counts = keys.groupBy("relation").agg(
        F.sum("rows").alias("num_rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("rows"))).alias("unmatched_rows"), F.count_if(lost).alias("unmatched_keys"))
    names = sides.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(relations)], "relation int, child string, key_column string, parent string")
    return names.join(counts, "relation", "left").select(
        "child", "key_column", "parent", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
            "num_rows", "null_rows", "unmatched_rows", "unmatched_keys")])
