"""Written tables that replace themselves on rerun.

Each writer overwrites its target folder, so a job restarted after a stop replaces the
snapshot instead of appending a second copy, and reading the folder back cuts the lineage
of the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what was there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
