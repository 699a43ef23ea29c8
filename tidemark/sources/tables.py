"""Table sinks: partitioned Parquet writes, catalog records and table comments."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols, mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    A rebalance on the partition columns lets adaptive execution split a hot
    partition (one large state) over several tasks and merge small ones, so
    each task writes few files instead of one per partition it happens to hold.
    ``dynamic`` replaces only the partitions present in ``df``; otherwise an
    overwrite replaces the whole table, whatever the session's default.
    """
    writer = df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, checked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None) -> None:
    """Name a Parquet folder in the session catalog and set its comment.

    The table is external: dropping the catalog entry leaves the files alone. A
    table of this name that is not external owns its data and is not replaced.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as {kind}; only an external table can be replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    if comment is not None:
        text = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{text}'")


def table_comment(job: str, source: str, when: dt.datetime | None = None) -> str:
    """Comment naming the job, its run time and the data source."""
    when = when or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return f"Erstellt durch {job} am {when:%d.%m.%Y, %H:%M:%S}; Quelle: {source}"


# Fixed fields of the catalog record of a history table.
CATALOG_SOURCE_KIND = "Webseite"
CATALOG_LICENSE = "Eingeschränkte Nutzung"
CATALOG_JOB_KIND = "scheduler"

CATALOG_TEXT_FIELDS = ("description", "title", "owner", "maintainer", "contact", "source", "tags", "groups",
                       "job_id", "organisation")


def catalog_record(stats: DataFrame, table_name: str, run_date: dt.date | None = None,
                   fields: dict[str, str] | None = None) -> DataFrame:
    """One catalog row for a table, from a one-row ``stats`` aggregate.

    ``stats`` carries the figures computed from the data (row count, release
    range, states); descriptive fields are parameters.
    """
    run_date = run_date or dt.date.today()
    fields = fields or {}
    lit_fields = {name: F.lit(fields.get(name)).cast("string") for name in CATALOG_TEXT_FIELDS}
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "*",
        F.lit(CATALOG_SOURCE_KIND).alias("source_kind"),
        F.lit(CATALOG_LICENSE).alias("license"),
        F.lit(CATALOG_JOB_KIND).alias("job_kind"),
        F.lit(run_date).alias("delivery_date"),
        F.lit(run_date.strftime("%d.%m.%Y")).alias("data_as_of"),
        *[c.alias(n) for n, c in lit_fields.items()],
    )


def append_catalog_record(record: DataFrame, metadata_path: str) -> None:
    """Append catalog rows to the metadata table."""
    record.coalesce(1).write.mode("append").parquet(metadata_path)


def union_matching_tables(spark: SparkSession, include: str, exclude: str | None = None,
                          database: str | None = None) -> DataFrame:
    """All catalog tables whose name matches ``include`` and not ``exclude``
    (case-insensitive regular expressions), as one input by column name, with
    the table each row came from in ``source_table``."""
    inc = re.compile(include, re.IGNORECASE)
    exc = re.compile(exclude, re.IGNORECASE) if exclude else None
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if inc.search(t.name) and not (exc and exc.search(t.name)))
    if not names:
        raise ValueError(f"no table matches {include!r}")
    qualify = (lambda n: f"{database}.{n}") if database else (lambda n: n)
    parts = [spark.table(qualify(n)).withColumn("source_table", F.lit(n)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def align_columns(df: DataFrame, column_list: str) -> DataFrame:
    """Name the columns of ``df`` by position from one comma-separated list."""
    names = [n.strip() for n in column_list.split(",") if n.strip()]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
