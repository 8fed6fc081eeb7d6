"""Spark session construction and shared storage locations.

Jobs that must survive executor loss cut lineage by writing to the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Library code reads that setting; only local runs
(tests, notebooks) set one, through :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Settings under which large steps run.
FRUGAL_CONF = {
    # Shuffle files go as soon as the query has ended, not when the driver collects the garbage that refers to them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows may hold long texts: by number of rows alone, a batch for a Python worker could take any amount of memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "parcelframe",
    driver_memory: str | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    Adaptive execution is on so that joins switch to broadcast at run time when a side turns
    out small, skewed shuffle partitions are split, and small partitions are coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Per-key streaming state (one entry per parcel) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when none is set."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    A local session without one gets ``default``, or a fresh temporary folder; a cluster session
    needs the setting or a ``default``.
    """
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not default and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; configure a folder that all executors share")
    # A single-machine session may keep its written tables in a local folder.
    spark.sparkContext.setCheckpointDir(default or tempfile.mkdtemp(prefix="parcelframe-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def source_tag(path: str) -> str:
    """A short stable tag of a source path, so outputs of different datasets never collide."""
    import hashlib

    place = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's written tables under the shared checkpoint folder."""
    base = checkpoint_dir(spark) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "parcelframe", *parts)


# Folders that this process has written for intermediate results.
_stages: list[str] = []
# Those written since the innermost :func:`materialize_result` began.
_passing: ContextVar[list[str] | None] = ContextVar("_passing", default=None)
_frugal_lock = threading.Lock()
_frugal_users = 0
_settings_before: dict[str, str | None] = {}


def delete_stages(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process wrote, and return their number.

    Results are read from them lazily, so call this only after all results in use are saved.
    """
    done = 0
    while _stages:
        done += _delete(spark, _stages.pop())
    return done


def _delete(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Run queries with ``FRUGAL_CONF``, and restore the session's own settings after the last of them."""
    global _frugal_users
    with _frugal_lock:
        if not _frugal_users:
            for name, value in FRUGAL_CONF.items():
                _settings_before[name] = spark.conf.get(name, None)
                spark.conf.set(name, value)
        _frugal_users += 1
    try:
        yield
    finally:
        with _frugal_lock:
            _frugal_users -= 1
            if not _frugal_users:
                for name, value in _settings_before.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def materialize_result(make: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """Write the table that ``make`` returns, then delete the intermediate tables that it wrote.

    Nothing else may read those tables later.
    """
    passing: list[str] = []
    token = _passing.set(passing)
    try:
        df = make()
    finally:
        _passing.reset(token)
    result = materialize(df, name)
    for path in passing:
        if path in _stages:
            _stages.remove(path)
            _delete(df.sparkSession, path)
    return result


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and return the reloaded copy.

    Used before multi-pass steps (fit, then transform) so later passes read the written rows
    instead of recomputing the whole lineage, and a lost executor costs a re-read, not a
    recomputation.  Unlike ``DataFrame.checkpoint``, the rows are computed once.  Each call
    writes a fresh folder, so concurrent jobs never share one; :func:`delete_stages` removes
    them once results are saved.  What the write shuffled is deleted when it ends.
    """
    import uuid

    spark = df.sparkSession
    path = job_dir(spark, "stages", f"{name}-{uuid.uuid4().hex}")
    _stages.append(path)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    with frugal_settings(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
