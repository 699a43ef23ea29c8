"""Dense, gap-free row ids without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sequential_ids(df: DataFrame, start: int, name: str = "gid") -> DataFrame:
    """Number the rows ``start, start + 1, ...`` partition by partition.

    One small job counts rows per partition (one number per partition reaches
    the driver); each row then gets its partition's offset plus its position
    in the partition. ``df`` must read the same rows into the same partitions
    on every evaluation, as a scan of written files does.
    """
    pid = F.spark_partition_id()
    counts = sorted(
        (r["_pid"], r["n"]) for r in df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], start
    for part, n in counts:
        offsets.append((part, running))
        running += n
    first = df.sparkSession.createDataFrame(offsets, "_pid int, _first long")
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    placed = df.select("*", pid.alias("_pid"), position.alias("_position")).join(first, "_pid")
    return placed.select(*df.columns, (F.col("_first") + F.col("_position")).alias(name))
