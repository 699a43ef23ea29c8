"""Intermediate results written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_path


BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers texts in small batches, so that long texts don't add up in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class WorkTables:
    """Parquet tables of one run below the cluster's shared checkpoint folder.

    Reading a written table cuts the lineage, so a lost executor costs a task
    and not the stages before it.
    """

    def __init__(self, spark: SparkSession, name: str):
        bound_batches(spark)
        self.spark, self.root, self.count = spark, work_path(spark, name), 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the table read back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this run wrote and no later step reads."""
        path = self.paths.pop(id(saved))
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
