"""How many rows a chain of filters leaves after each of its steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_steps(df: DataFrame, steps: list[tuple[str, Column]]) -> DataFrame:
    """(step, name, num_rows): the rows that pass each condition and all before it.

    A condition that is null fails.  Each row states how many steps it passes in a row, and one
    aggregate counts all steps, so the table is read once however many there are.
    """
    passed, so_far = F.lit(0), F.lit(True)
    for _, condition in steps:
        so_far = so_far & F.coalesce(condition, F.lit(False))
        passed = passed + so_far.cast("int")
    counts = df.select(passed.alias("_passed")).agg(
        *[F.count_if(F.col("_passed") > i).alias(f"_{i}") for i in range(len(steps))])
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"), F.col(f"_{i}").alias("num_rows"))
                     for i, (name, _) in enumerate(steps)])
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")
