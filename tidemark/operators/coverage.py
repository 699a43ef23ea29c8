"""Coverage monitoring reports over delivered cells and their history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flag, normalized_flags
from tidemark.operators.history import (
    CHANGED_IN_LATEST_CODE,
    ID,
    RELEASE,
    STATE,
    _payload_fingerprint,
    validity_columns,
    with_previous_row,
)

# Nominal entries (log2) of the theta sketches: exact below 2**14 distinct ids,
# about 0.8% relative standard error above.
THETA_LG_NOMINAL_ENTRIES = 14


def coverage_by_state(kept: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Cells per state and release, and how many have each technology."""
    aggs = [F.count(F.lit(1)).alias("cells")]
    aggs += [F.count(F.when(normalized_flag(c) == 1, True)).alias(f"{c}_cells") for c in flags]
    out = kept.groupBy(STATE, RELEASE).agg(*aggs)
    return out.withColumn("lte_share", F.col("lte_cells") / F.col("cells"))


def coverage_change_summary(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Gains (0 to 1) and losses (1 to 0) per state, release and flag since the previous release.

    Every (state, release with a previous release, flag) gets a row, zeros included.
    """
    cal = calendar.select(STATE, RELEASE, "prev_release")
    x = with_previous_row(kept, flags).join(cal, [STATE, RELEASE]).where(
        F.col("_seen_release") == F.col("prev_release"))
    aggs = []
    for c in flags:
        old, new = F.col(f"_seen_norm.{c}"), F.col(f"_norm.{c}")
        aggs += [F.count(F.when((old == 0) & (new == 1), True)).alias(f"{c}__gains"),
                 F.count(F.when((old == 1) & (new == 0), True)).alias(f"{c}__losses")]
    counts = x.groupBy(STATE, RELEASE).agg(*aggs)
    pairs = calendar.where(F.col("prev_release").isNotNull()).select(STATE, RELEASE, "prev_release")
    joined = pairs.join(counts, [STATE, RELEASE], "left")
    per_flag = F.array(*[
        F.struct(F.lit(c).alias("flag"),
                 F.coalesce(F.col(f"{c}__gains"), F.lit(0)).cast("long").alias("gains"),
                 F.coalesce(F.col(f"{c}__losses"), F.lit(0)).cast("long").alias("losses"))
        for c in flags
    ])
    return joined.select(STATE, F.col(RELEASE).alias("release"), "prev_release",
                         F.inline(per_flag))


def national_trend(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Coverage over all states at each release label.

    A state counts with its newest release up to the label, also when that is
    an older one (``carried``). Each release adds its figures and takes away
    those of the state's previous release, so the running sum over the labels
    is the total of the releases in force.
    """
    figures = ["cells", *[f"{c}_cells" for c in flags]]
    delivered = calendar.select(STATE, RELEASE).join(
        coverage_by_state(kept, flags).select(STATE, RELEASE, *figures), [STATE, RELEASE], "left").fillna(0, figures)
    by_state = Window.partitionBy(STATE).orderBy(RELEASE)
    steps = {c: F.col(c) - F.coalesce(F.lag(c).over(by_state), F.lit(0)) for c in figures}
    first = (F.row_number().over(by_state) == 1).cast("long")
    per_label = delivered.select(RELEASE, first.alias("states"), *[v.alias(c) for c, v in steps.items()]).groupBy(
        RELEASE).agg(F.count(F.lit(1)).alias("_own"), *[F.sum(c).alias(c) for c in ("states", *figures)])
    # One row per release label from here on.
    so_far = Window.orderBy(RELEASE).rowsBetween(Window.unboundedPreceding, 0)
    total = per_label.select(RELEASE, "_own", *[F.sum(c).over(so_far).alias(c) for c in ("states", *figures)])
    shares = [F.when(F.col("cells") > 0, F.col(f"{c}_cells") / F.col("cells")).alias(f"{c}_share")
              for c in ("lte", "nr")]
    return total.select(RELEASE, F.col("states").cast("int"), (F.col("states") - F.col("_own")).cast("int").alias(
        "carried"), *figures, *shares)


def coverage_spells(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """One row per cell and unbroken period of equal coverage.

    A period ends when a flag changes, and when the state has a release without
    the cell. It is valid from its first release on, until the state's next
    release after its last one.
    """
    cal = calendar.select(STATE, RELEASE, "prev_release", "next_release")
    x = with_previous_row(kept.join(cal, [STATE, RELEASE]), flags)
    goes_on = F.col("_seen_release").eqNullSafe(F.col("prev_release")) & F.col("_seen_norm").eqNullSafe(F.col("_norm"))
    so_far = Window.partitionBy(STATE, ID).orderBy(RELEASE).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_begins", (~goes_on).cast("int")).withColumn("_spell", F.sum("_begins").over(so_far))
    spells = x.select(STATE, ID, "_spell", RELEASE, "next_release", *normalized_flags(flags)).groupBy(
        STATE, ID, "_spell").agg(
        F.min(RELEASE).alias(RELEASE), F.max(RELEASE).alias("last_release"),
        F.count(F.lit(1)).cast("int").alias("releases"), *[F.min(c).alias(c) for c in flags],
        # NULL, for the state's latest release, counts as the largest.
        F.when(F.count("next_release") == F.count(F.lit(1)), F.max("next_release")).alias("next_release"))
    return spells.select(STATE, ID, RELEASE, "last_release", "releases", *flags,
                         validity_columns()["valid_from"].alias("valid_from"),
                         validity_columns("last_release")["valid_to"].alias("valid_to"),
                         F.col("next_release").isNull().alias("actual"))


def _off_value(flags=TRACKED_FLAGS):
    checks = [F.col(c).isNotNull() & ~F.col(c).isin(0.0, 1.0) for c in flags]
    return reduce(lambda a, b: a | b, checks)


def release_quality_report(cells: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Per state and release: rows, NULL ids, exact repeats, conflicting ids,
    off-scale flag values, and whether the release was loaded late."""
    exact = _payload_fingerprint(cells, set())
    distinct_rows = cells.groupBy(STATE, RELEASE, ID, exact.alias("_fp")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(_off_value(flags).cast("int")).alias("_off"),
        F.min("loaded_at").alias("_loaded"),
    )
    per_id = distinct_rows.groupBy(STATE, RELEASE, ID).agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum("_n").alias("_rows"),
        F.sum(F.col("_n") * F.col("_off")).alias("_off_rows"),
        F.min("_loaded").alias("_loaded"),
    )
    per_release = per_id.groupBy(STATE, RELEASE).agg(
        F.sum("_rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(ID).isNull(), F.col("_rows"))), F.lit(0)).alias("null_ids"),
        F.sum(F.col("_rows") - F.col("_variants")).alias("exact_repeats"),
        F.count(F.when(F.col(ID).isNotNull() & (F.col("_variants") >= 2), True)).alias("conflicting_ids"),
        F.sum("_off_rows").alias("off_values"),
        F.min("_loaded").alias("_first_load"),
    )
    # Over the (small) per-release result: did a later release load earlier?
    later = Window.partitionBy(STATE).orderBy(RELEASE).rowsBetween(1, Window.unboundedFollowing)
    return per_release.withColumn(
        "loaded_late", F.coalesce(F.min("_first_load").over(later) < F.col("_first_load"), F.lit(False))
    ).select(STATE, RELEASE, F.col("rows").cast("long"), F.col("null_ids").cast("long"),
             F.col("exact_repeats").cast("long"), "conflicting_ids", F.col("off_values").cast("long"),
             "loaded_late")


def cell_presence_history(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each cell's life in its state: first and last release, rows, gaps, changes."""
    cal = calendar.select(STATE, RELEASE, "release_no", "is_first", "releases")
    x = history.join(cal, [STATE, RELEASE])
    changed = (F.col("change_to") == CHANGED_IN_LATEST_CODE) | (
        (F.col("change_to") == F.col(RELEASE)) & ~F.col("is_first"))
    per_cell = x.groupBy(STATE, ID).agg(
        F.min(RELEASE).alias("first_release"),
        F.max(RELEASE).alias("last_release"),
        F.count(F.lit(1)).cast("int").alias("releases"),
        (F.max("release_no") - F.min("release_no") + 1 - F.count(F.lit(1))).cast("int").alias("gaps"),
        F.count(F.when(changed, True)).cast("int").alias("changes"),
        F.max(F.col("release_no") == F.col("releases")).alias("still_present"),
    )
    return per_cell


def approx_distinct_cells(cells: DataFrame) -> DataFrame:
    """Estimated distinct ids per state and release from theta sketches.

    Sketches merge map-side, so each group costs a bounded buffer whatever its
    size; below the sketch's nominal entries the count is exact. NULL ids count as
    none, so a release without any id has 0.
    """
    return (
        cells.groupBy(STATE, RELEASE)
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg(ID, THETA_LG_NOMINAL_ENTRIES)).cast("double")
             .alias("distinct_ids_est"))
    )
