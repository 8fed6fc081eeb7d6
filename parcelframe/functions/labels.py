"""Small column helpers for report labels and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column, digits: int | None = 2) -> Column:
    """100 * part / whole, rounded half-to-even to ``digits`` places (None: unrounded);
    NULL when ``whole`` is 0."""
    share = F.try_divide(part.cast("double") * 100.0, whole.cast("double"))
    return share if digits is None else F.bround(share, digits)


def prefix_label(col: Column, prefix: str) -> Column:
    """Number to text with a prefix, such as 'cluster_2'."""
    return F.concat(F.lit(prefix), col.cast("string"))
