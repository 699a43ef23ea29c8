"""How project records change: a log of single values, and the queue's copy of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.uploads import fill_default_call, technology_marker_columns

# Row ids of one window, so that a project with very many records is spread over tasks.
SEGMENT = 1_000_000


def record_changes(snapshots: DataFrame, key: str = "fod_id", order: str = "fid", segment: int = SEGMENT) -> DataFrame:
    """One row per record and column whose value differs from the project's record before.

    Texts are compared exactly, and NULL equals only NULL. ``order`` is unique, so a
    project has at most ``segment`` records per window; the last record of each
    window is handed on to the next.
    """
    columns = [c for c in snapshots.columns if c not in (key, order)]
    record = F.struct(order, *columns)
    rows = snapshots.select(key, order, record.alias("new"), F.floor(F.col(order) / segment).alias("part"))
    last = rows.groupBy(key, "part").agg(F.max_by("new", order).alias("last"))
    handed = last.select(key, "part", F.lag("last").over(Window.partitionBy(key).orderBy("part")).alias("handed"))
    before = F.lag("new").over(Window.partitionBy(key, "part").orderBy(order))
    pairs = rows.withColumn("before", before).join(handed, [key, "part"]).withColumn(
        "old", F.coalesce("before", "handed")).where(F.col("old").isNotNull())
    changes = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")))
        for c in columns])
    return pairs.select(key, order, F.col(f"old.{order}").alias(f"prev_{order}"), F.explode(
        F.filter(changes, lambda change: change.isNotNull())).alias("change")).select(
        key, order, f"prev_{order}", "change.*")


def refreshed_queue(queue: DataFrame, latest: DataFrame) -> DataFrame:
    """The queue with the project details of each project's current record, and ``changed``.

    Details are derived as for a new entry, and a missing one replaces the stored
    value too. Rows without a current record keep theirs, and so do all other columns.
    """
    markers = technology_marker_columns("technology", "technology", "technology", "technology", "fod_id")
    details = {"antragsteller": "antragsteller", "regionalschluessel": "rs_antragsteller", "eakte": "eakte",
               "foerdergegenstand": "foerdergegenstand", "status": "status", "eingereicht": "eingereicht"}
    record = latest.where(F.col("fod_id").isNotNull()).select("fod_id", F.struct(
        *[F.col(source).alias(name) for name, source in details.items()],
        *[markers[name].alias(name) for name in ("vdsl", "fttc", "ftth", "fttb")],
        fill_default_call("call").alias("call")).alias("record"))
    names = record.schema["record"].dataType.fieldNames()
    joined, known = queue.join(record, "fod_id", "left"), F.col("record").isNotNull()
    same = F.struct(*names).eqNullSafe(F.struct(*[F.col(f"record.{name}").alias(name) for name in names]))
    return joined.withColumns({"changed": known & ~same, **{
        name: F.when(known, F.col(f"record.{name}")).otherwise(F.col(name)) for name in names}}).select(
        *queue.columns, "changed")
