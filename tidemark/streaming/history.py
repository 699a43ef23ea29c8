"""Historize continuously as release rows land.

A file stream over the landing folder feeds ``foreachBatch``; each micro-batch
is handed to a ``HistoryStore``, which takes it in under its own id and writes only
the releases that the batch changes. The stream's checkpoint records progress,
and the store ignores a batch it has, so a restart neither loses nor repeats one.
A batch may hold part of a release, or a release older than ones already seen;
the final history does not depend on how the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.history_store import HistoryStore


def start_history_stream(spark: SparkSession, landing_dir: str, cell_schema: T.StructType, store_root: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it drains what has landed and stops."""
    store = HistoryStore(spark, store_root, cell_schema)
    reader = spark.readStream.schema(cell_schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cells = reader.load(landing_dir)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.add(batch, f"{batch_id:08d}")

    writer = cells.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def history_of(spark: SparkSession, store_root: str, cell_schema: T.StructType) -> DataFrame:
    """The history table maintained by the stream."""
    return HistoryStore(spark, store_root, cell_schema).history()
