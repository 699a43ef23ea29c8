"""Session helpers: a configured SparkSession, shared work folders, size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side that is broadcast to every executor: rows, and bytes as cached.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidemark") -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Adaptive execution coalesces small shuffle partitions, splits skewed ones
    and rebalances writes; the session time zone is pinned so that date
    arithmetic does not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the session. Only a local session without a setting gets a fresh
    folder of its own; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    # The checkpoint directory Spark reports may be a sub-folder per app; its
    # parent is the folder the cluster named.
    return f"{root}/tidemark-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file holding input table ``name``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


_CACHED_SIDES: list[DataFrame] = []


def _cached_bytes(df: DataFrame) -> int | None:
    """Size of a materialised cached DataFrame as the cache measured it."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it is small.

    The side is cached and counted once, so its input is read once; both its
    row count and its cached size must be within the bounds. Above them the
    side is left to the planner, which shuffles both inputs instead. Jobs call
    ``release_small_sides`` when they are done.
    """
    df = df.cache()
    _CACHED_SIDES.append(df)
    if df.count() > max_rows:
        return df
    size = _cached_bytes(df)
    if size is None or size > max_bytes:
        return df
    return F.broadcast(df)


def release_small_sides() -> None:
    """Drop the cached sides of finished jobs (a later use recomputes them)."""
    while _CACHED_SIDES:
        _CACHED_SIDES.pop().unpersist()
