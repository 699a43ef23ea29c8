"""Stepwise historization: walk each state's release pairs in order.

This is the monthly job's order of work, kept for auditing: the first release
of each state is seeded with its own label; then for each pair (p, r) of
consecutive releases, r's rows are coded changed/unchanged or new and p's
rows are retired; finally each state's latest release is promoted and all
releases get their validity dates. All states advance together: step k
handles every state's k-th release, so the number of steps is the length of
the longest release list, not the number of states. Each step's result is
written to the work folder and read back, which keeps the plan short and
lets a lost executor recompute only the current step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.operators.history import (
    CHANGED_IN_LATEST_CODE,
    ID,
    NEW_ID_CODE,
    RELEASE,
    STATE,
    _norm_struct,
    keep_distinct_cells,
    release_calendar,
    validity_columns,
)

_SLICE_COLS = [STATE, RELEASE, ID, *TRACKED_FLAGS, "_norm", "change_to", "actual", "prev_release",
               "next_release", "release_no"]


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _audit(df: DataFrame, step: int, action: str) -> DataFrame:
    return df.groupBy(STATE, RELEASE).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), F.lit(action).alias("action"), STATE, RELEASE, "rows")


def historize_stepwise(spark: SparkSession, cells: DataFrame, work_root: str) -> tuple[DataFrame, DataFrame]:
    """History built pair by pair; returns ``(history, audit)``.

    ``audit`` counts the rows each step touched per state and release
    (``step, action, partitioned, change_from, rows``).
    """
    kept, _ = keep_distinct_cells(cells)
    calendar = release_calendar(cells).cache()
    cal = calendar.select(STATE, RELEASE, "prev_release", "next_release", "release_no")
    loaded = kept.join(cal, [STATE, RELEASE]).withColumns({
        "_norm": _norm_struct(),
        "change_to": F.lit(None).cast("string"),
        "actual": F.lit(True),
    }).select(*_SLICE_COLS)
    loaded = _materialize(spark, loaded, f"{work_root}/loaded")
    steps = calendar.agg(F.max("release_no")).first()[0] or 0

    seeded = loaded.where(F.col("release_no") == 1).withColumn("change_to", F.col(RELEASE))
    slices = {1: _materialize(spark, seeded, f"{work_root}/slice_1_seed")}
    audits = [_audit(slices[1], 1, "seed")]

    for k in range(2, steps + 1):
        newer = loaded.where(F.col("release_no") == k)
        older = slices[k - 1]
        # mark_changed: newer ids also in the older release
        seen = older.select(STATE, ID, F.col("_norm").alias("_older"))
        coded = newer.join(seen, [STATE, ID], "left")
        in_older = F.col("_older").isNotNull()
        coded = coded.withColumns({
            "change_to": F.when(in_older, F.when(F.col("_norm") == F.col("_older"), F.col("prev_release"))
                                .otherwise(F.col(RELEASE))).otherwise(F.col("change_to")),
            "actual": F.when(in_older, F.lit(False)).otherwise(F.col("actual")),
        })
        # mark_new_ids: rows still without a code
        fresh = F.col("change_to").isNull()
        coded = coded.withColumns({
            "change_to": F.when(fresh, F.lit(NEW_ID_CODE)).otherwise(F.col("change_to")),
            "actual": F.when(fresh, F.lit(False)).otherwise(F.col("actual")),
            "_step_action": F.when(in_older, F.lit("marked")).otherwise(F.lit("new")),
        })
        coded = _materialize(spark, coded.select(*_SLICE_COLS, "_step_action"), f"{work_root}/slice_{k}")
        audits += [_audit(coded.where(F.col("_step_action") == a), k, a) for a in ("marked", "new")]
        slices[k] = coded.drop("_step_action")
        # retire_previous: older rows of states that have a k-th release
        superseded = F.col("next_release").isNotNull()
        retired = older.withColumns({
            "change_to": F.when(superseded & (F.col("change_to") == CHANGED_IN_LATEST_CODE), F.col(RELEASE))
            .otherwise(F.col("change_to")),
            "actual": F.when(superseded, F.lit(False)).otherwise(F.col("actual")),
        })
        slices[k - 1] = _materialize(spark, retired, f"{work_root}/slice_{k - 1}_retired")
        audits.append(_audit(slices[k - 1].where(superseded), k, "retired"))

    everything = reduce(DataFrame.unionByName, slices.values()) if slices else loaded.limit(0)
    # promote_current: each state's latest release is current; changes there are 999999
    latest = F.col("next_release").isNull()
    changed = (F.col("change_to") == F.col(RELEASE)) & F.col("prev_release").isNotNull()
    coded_latest = latest & F.col("change_to").isNotNull()
    history = everything.withColumns({
        "change_to": F.when(latest & changed, F.lit(CHANGED_IN_LATEST_CODE)).otherwise(F.col("change_to")),
        "actual": F.when(coded_latest, F.lit(True)).otherwise(F.col("actual")),
    }).withColumns(validity_columns())
    audits.append(_audit(everything.where(latest), steps + 1, "promoted"))
    history = history.select(STATE, RELEASE, ID, *TRACKED_FLAGS, "change_to", "actual", "valid_from", "valid_to")
    return history, reduce(DataFrame.unionByName, audits)
