"""Upload queue: which upload-list rows it lacks, one row per key, and the append.

The queue is append-only. A source row is new when no queue row has the same
(fod_id, vs, uploaded), compared as text with NULL equal to NULL. The diff is
an anti join on null-safe keys, so the planner can hash or broadcast it like
any equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.uploads import (
    UNKNOWN_UPLOADED,
    fill_default_call,
    fill_default_lyrcount,
    fill_default_uploaded,
    technology_marker_columns,
)
from tidemark.operators.uploads import UPLOAD_LIST_COLUMNS

QUEUE_KEYS = ("fod_id", "vs", "uploaded")
# Text used for a missing value by the per-column comparison.
MISSING_TEXT = "None"

QUEUE_SCHEMA = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("fod_id", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in (
        "vs", "eakte", "antragsteller", "uploaded", "eingereicht", "added_queue", "foerdergegenstand", "status",
        "call", "phase", "vdsl", "fttc", "ftth", "fttb")],
    T.StructField("lyrcount", T.IntegerType()),
    T.StructField("regionalschluessel", T.StringType()),
    T.StructField("geonode", T.TimestampNTZType()),
    T.StructField("server3_pruef_prod", T.TimestampNTZType()),
    T.StructField("imported_at", T.TimestampNTZType()),
    T.StructField("import_error", T.StringType()),
])
QUEUE_COLUMNS = tuple(f.name for f in QUEUE_SCHEMA.fields)


def _as_text(df: DataFrame, cols=QUEUE_KEYS) -> list:
    return [F.col(c).cast("string").alias(f"_k_{c}") for c in cols]


def new_rows_by_key(source: DataFrame, queue: DataFrame, keys=QUEUE_KEYS) -> DataFrame:
    """Source rows whose key tuple the queue lacks (text compare, NULL equals NULL)."""
    known = queue.select(*_as_text(queue, keys)).distinct()
    src = source.select("*", *_as_text(source, keys))
    cond = [src[f"_k_{c}"].eqNullSafe(known[f"_k_{c}"]) for c in keys]
    return src.join(known, cond, "left_anti").select(*source.columns)


def new_rows_per_column(source: DataFrame, queue: DataFrame, keys=QUEUE_KEYS) -> DataFrame:
    """The stricter difference: each key value must be unseen in its queue column.

    Values are compared as text with NULL read as ``None`` on both sides, so a
    new version of a known project is dropped.
    """
    out = source
    for c in keys:
        text = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT))
        seen = queue.select(text.alias("_seen")).distinct()
        out = out.join(seen, text == seen["_seen"], "left_anti")
    return out.select(*source.columns)


def mark_removed(queue: DataFrame, existing: DataFrame) -> DataFrame:
    """The queue with ``removed``: true if no upload has the row's project version any more.

    ``existing`` has (fod_id, vs) of all uploads. Versions compare as exact text,
    NULL equal to NULL; a row without a project id is not removed. Removed rows
    get the upload time of unknown uploads.
    """
    known = existing.where(F.col("fod_id").isNotNull()).select(
        F.col("fod_id").alias("_fod_id"), F.col("vs").alias("_vs"), F.lit(True).alias("_known")).distinct()
    x = queue.join(known, (F.col("fod_id") == F.col("_fod_id")) & F.col("vs").eqNullSafe(F.col("_vs")), "left")
    removed = F.col("fod_id").isNotNull() & F.col("_known").isNull()
    return x.withColumn("removed", removed).withColumn(
        "uploaded", F.when(F.col("removed"), F.lit(UNKNOWN_UPLOADED)).otherwise(F.col("uploaded"))).select(
        *queue.columns, "removed")


def one_row_per_key(rows: DataFrame, keys=QUEUE_KEYS) -> DataFrame:
    """Keep one row per key, the same one on every run.

    The smallest row (by all other columns) is kept through a min aggregate:
    repeatable, and a key with very many copies reduces map-side.
    """
    others = [c for c in rows.columns if c not in keys]
    pick = rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return pick.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def queue_rows(new_rows: DataFrame, added_queue: str) -> DataFrame:
    """Upload-list rows in queue shape, without gid; pending steps NULL."""
    return new_rows.select(
        *[F.col(c) for c in UPLOAD_LIST_COLUMNS],
        F.lit(added_queue).alias("added_queue"),
        F.lit(None).cast("timestamp_ntz").alias("geonode"),
        F.lit(None).cast("timestamp_ntz").alias("server3_pruef_prod"),
        F.lit(None).cast("timestamp_ntz").alias("imported_at"),
        F.lit(None).cast("string").alias("import_error"),
    )


def normalize_queue(queue: DataFrame) -> DataFrame:
    """The stored queue in upload-list shape, technology labels and defaults
    re-derived from its own columns."""
    tech = technology_marker_columns("vdsl", "fttc", "ftth", "fttb", "fod_id")
    return queue.select(
        "gid", "fod_id", "vs", "antragsteller", "regionalschluessel", "eakte", "foerdergegenstand", "status",
        "eingereicht", *[tech[c].alias(c) for c in ("vdsl", "fttc", "ftth", "fttb")], "phase",
        fill_default_call("call").alias("call"),
        fill_default_lyrcount("lyrcount").alias("lyrcount"),
        fill_default_uploaded("uploaded").alias("uploaded"),
    )


def fill_defaults(queue: DataFrame) -> DataFrame:
    """Queue defaults for unknown call, layer count and upload time, per gid."""
    return queue.select("gid", fill_default_call("call").alias("call"),
                        fill_default_lyrcount("lyrcount").alias("lyrcount"),
                        fill_default_uploaded("uploaded").alias("uploaded"))


def duplicate_keys(queue: DataFrame, keys=QUEUE_KEYS) -> DataFrame:
    """Keys held by two or more queue rows, with their gid range."""
    return (
        queue.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("gid").alias("first_gid"), F.max("gid").alias("last_gid"))
        .where(F.col("rows") >= 2)
    )


def import_backlog(queue: DataFrame) -> DataFrame:
    """Queue rows per phase and import stage."""
    def n(cond):
        return F.count(F.when(cond, True))

    geo, chk, imp, err = (F.col(c) for c in ("geonode", "server3_pruef_prod", "imported_at", "import_error"))
    return queue.groupBy("phase").agg(
        F.count(F.lit(1)).alias("rows"),
        n(geo.isNull()).alias("waiting_geonode"),
        n(geo.isNotNull() & chk.isNull()).alias("waiting_check"),
        n(chk.isNotNull() & imp.isNull()).alias("waiting_import"),
        n(imp.isNotNull()).alias("imported"),
        n(err.isNotNull() & (err != MISSING_TEXT)).alias("with_error"),
    )


def unioned(parts) -> DataFrame:
    """Stack DataFrames by column name."""
    return reduce(DataFrame.unionByName, parts)
