"""History coding of full releases.

Each state (``partitioned``) delivers full snapshots of its cells, labelled by
release (``change_from``, ``yyyyMM``). Comparing every release with the state's
previous one gives each row a code in ``change_to``:

- its own release when the state has no previous release (first release);
- ``888888`` when the id has no kept row in the previous release (new, also
  when it returns after a gap);
- the previous release when all tracked flags are equal (unchanged);
- ``999999`` when a flag differs and the release is the state's latest;
- its own release when a flag differs and a later release exists.

``actual`` marks the state's latest release, and ``valid_from``/``valid_to``
give each release its validity period. All steps are plain DataFrame
transformations; rows are shuffled on ``(partitioned, id)``, never on the
state alone. The per-state release calendar is joined plainly: adaptive execution
broadcasts it once its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flag
from tidemark.functions.releases import day_before, first_day, open_end_date

STATE = "partitioned"
RELEASE = "change_from"
ID = "id"
# Codes for an id that is new in a release and for a change in the latest release.
NEW_ID_CODE = "888888"
CHANGED_IN_LATEST_CODE = "999999"

HISTORY_COLUMNS = (STATE, RELEASE, ID, *TRACKED_FLAGS, "change_to", "actual", "valid_from", "valid_to")


# --------------------------------------------------------------------------- calendar

def release_calendar(cells: DataFrame) -> DataFrame:
    """One row per (state, release) with its neighbours in the state's label order.

    Columns: partitioned, change_from, rows (delivered rows), prev_release,
    next_release, release_no (1-based), releases (count in the state),
    is_first, is_latest. The input is
    reduced to distinct pairs first (map-side), so the window below runs over
    the calendar, never over table rows.
    """
    pairs = cells.groupBy(STATE, RELEASE).agg(F.count(F.lit(1)).alias("rows"))
    return calendar_from_pairs(pairs)


def calendar_from_pairs(pairs: DataFrame) -> DataFrame:
    """The calendar columns for distinct (state, release) pairs."""
    w = Window.partitionBy(STATE).orderBy(RELEASE)
    whole = Window.partitionBy(STATE)
    return (
        pairs.withColumn("prev_release", F.lag(RELEASE).over(w))
        .withColumn("next_release", F.lead(RELEASE).over(w))
        .withColumn("release_no", F.row_number().over(w))
        .withColumn("releases", F.count(F.lit(1)).over(whole))
        .withColumn("is_first", F.col("prev_release").isNull())
        .withColumn("is_latest", F.col("next_release").isNull())
    )


def shared_calendar(calendar: DataFrame, probe: int) -> DataFrame:
    """The probe state's release list, applied to every state (one row per release)."""
    probe_rel = calendar.where(F.col(STATE) == probe).select(RELEASE).distinct()
    w = Window.orderBy(RELEASE)  # over the probe's releases only: a handful of rows
    return (
        probe_rel.withColumn("prev_release", F.lag(RELEASE).over(w))
        .withColumn("next_release", F.lead(RELEASE).over(w))
        .withColumn("is_first", F.col("prev_release").isNull())
        .withColumn("is_latest", F.col("next_release").isNull())
    )


def validity_columns(release: str = RELEASE, next_release: str = "next_release") -> dict[str, Column]:
    """valid_from is day 1 of the release; valid_to the day before the next one,
    or the open end date for the latest release."""
    return {
        "valid_from": first_day(release),
        "valid_to": F.coalesce(day_before(next_release), open_end_date(release)),
    }


def validity_intervals(calendar: DataFrame) -> DataFrame:
    """One row per (state, release) with its validity period."""
    return calendar.withColumns(validity_columns()).select(STATE, RELEASE, "valid_from", "valid_to")


# --------------------------------------------------------------------------- quarantine

def _payload_fingerprint(df: DataFrame, exclude) -> Column:
    """64-bit hash of the columns outside ``exclude``, NULL-aware.

    Exact repeats must agree on every column; comparing a hash instead of, say,
    the geometry keeps the shuffle narrow. Each value is preceded by its
    NULL marker so that NULLs in different positions hash differently.
    """
    others = [c for c in df.columns if c not in exclude]
    if not others:
        return F.lit(0).cast("long")
    parts = []
    for c in others:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def keep_distinct_cells(cells: DataFrame, flags=TRACKED_FLAGS) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into kept rows and conflicting keys.

    Exact repeats count once. A NULL id, or an id that still has two different
    rows within one (state, release), cannot be compared and is left out.
    Returns ``(kept, conflicts)``: kept has one row per (state, release, id)
    with the flags as delivered; conflicts lists (state, release, id) keys
    whose rows disagree.

    Rows of a key are all alike exactly when, for every compared column, the
    smallest and largest value agree and the column is NULL in none or all of
    them. Per-column min, max and count are fixed-width, algebraic aggregates:
    they stay in a code-generated hash aggregate, and copies of a hot row
    collapse on the map side before any shuffle.
    """
    key_cols = (STATE, RELEASE, ID)
    compared = [*flags, "_fp"]
    rows = cells.where(F.col(ID).isNotNull()).select(
        *key_cols, *flags, _payload_fingerprint(cells, set(key_cols) | set(flags)).alias("_fp"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in compared:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_k_{c}")]
    grouped = rows.groupBy(*key_cols).agg(*aggs)
    differs = [
        ~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}"))
        | ((F.col(f"_k_{c}") > 0) & (F.col(f"_k_{c}") < F.col("_n")))
        for c in compared
    ]
    conflict = reduce(lambda a, b: a | b, differs)
    kept = grouped.where(~conflict).select(*key_cols, *[F.col(f"_lo_{c}").alias(c) for c in flags])
    conflicts = grouped.where(conflict).select(*key_cols)
    return kept, conflicts


def pairs_filter(pairs) -> Column:
    """A filter selecting exactly these (state, release) pairs; on a table
    partitioned by state and release it prunes whole partitions."""
    conds = [(F.col(STATE) == p) & (F.col(RELEASE) == r) for p, r in pairs]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def quarantined_cells(cells: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Delivered rows the history leaves out, with the reason.

    Conflicting keys are normally few. Only the (state, release) pairs that
    have any are read again (a bounded list, so partition filters and row-group
    statistics can skip the rest).
    """
    null_ids = cells.where(F.col(ID).isNull()).withColumn("reason", F.lit("null id"))
    pairs = [(r[STATE], r[RELEASE]) for r in conflicts.select(STATE, RELEASE).distinct().collect()]
    if not pairs:
        return null_ids
    scoped = cells.where(pairs_filter(pairs))
    repeated = scoped.join(conflicts, [STATE, RELEASE, ID], "left_semi").withColumn(
        "reason", F.lit("conflicting rows")
    )
    return null_ids.unionByName(repeated)


# --------------------------------------------------------------------------- coding

def _norm_struct(flags=TRACKED_FLAGS) -> Column:
    return F.struct(*[normalized_flag(c).alias(c) for c in flags])


def with_previous_row(kept: DataFrame, flags=TRACKED_FLAGS, within=()) -> DataFrame:
    """Attach the id's previous kept row (its release and normalised flags).

    The only shuffle is the hash exchange on (state, id); every id has at most
    one row per release, so no group grows with the data. ``within`` names
    further columns that split an id's rows into separate sequences.
    """
    w = Window.partitionBy(STATE, ID, *within).orderBy(RELEASE)
    return (
        kept.withColumn("_norm", _norm_struct(flags))
        .withColumn("_seen_release", F.lag(RELEASE).over(w))
        .withColumn("_seen_norm", F.lag("_norm").over(w))
    )


def change_code(prev_release: Column, is_latest: Column) -> Column:
    """The change code of a row with its previous row attached (see module doc)."""
    seen = F.col("_seen_release")
    return (
        F.when(prev_release.isNull(), F.col(RELEASE))
        .when(seen.isNull() | (seen != prev_release), F.lit(NEW_ID_CODE))
        .when(F.col("_norm") == F.col("_seen_norm"), prev_release)
        .when(is_latest, F.lit(CHANGED_IN_LATEST_CODE))
        .otherwise(F.col(RELEASE))
    )


def code_releases(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS,
                  keep_stale_actual: bool = False) -> DataFrame:
    """History rows for the kept rows: change_to, actual, valid_from, valid_to.

    ``keep_stale_actual`` reproduces the flag that repeated monthly runs leave:
    besides the latest release, unchanged rows of later-than-first releases
    stay current.
    """
    cal = calendar.select(STATE, RELEASE, "prev_release", "next_release", "is_first", "is_latest")
    coded = with_previous_row(kept, flags).join(cal, [STATE, RELEASE])
    code = change_code(F.col("prev_release"), F.col("is_latest"))
    coded = coded.withColumn("change_to", code)
    actual = F.col("is_latest")
    if keep_stale_actual:
        actual = actual | (~F.col("is_first") & (F.col("change_to") == F.col("prev_release")))
    return coded.withColumn("actual", actual).withColumns(validity_columns()).select(*_history_cols(flags))


def _history_cols(flags):
    return [STATE, RELEASE, ID, *flags, "change_to", "actual", "valid_from", "valid_to"]


def historize_cells(cells: DataFrame, flags=TRACKED_FLAGS, keep_stale_actual: bool = False,
                    calendar: DataFrame | None = None) -> DataFrame:
    """Full history of all delivered rows: one row per kept (state, release, id).

    ``calendar`` may be passed when the caller already built it from ``cells``.
    """
    kept, _ = keep_distinct_cells(cells, flags)
    calendar = release_calendar(cells) if calendar is None else calendar
    return code_releases(kept, calendar, flags, keep_stale_actual)


def historize_with_shared_calendar(cells: DataFrame, probe: int, flags=TRACKED_FLAGS) -> DataFrame:
    """History where every state follows the probe state's release calendar.

    Rows of releases outside that calendar keep change_to, valid_from and
    valid_to NULL and are not current; for the others the previous release is
    the calendar's, whether or not the state delivered it. One pass: rows
    inside and outside the calendar form separate sequences of the window.
    """
    kept, _ = keep_distinct_cells(cells, flags)
    cal = shared_calendar(release_calendar(cells), probe)
    x = kept.join(cal, RELEASE, "left").withColumn("_in", F.col("is_latest").isNotNull())
    x = with_previous_row(x, flags, within=("_in",))
    inside = F.col("_in")
    x = x.withColumns({
        "change_to": F.when(inside, change_code(F.col("prev_release"), F.col("is_latest"))),
        "actual": F.coalesce(inside & F.col("is_latest"), F.lit(False)),
        **{k: F.when(inside, v) for k, v in validity_columns().items()},
    })
    return x.select(*_history_cols(flags))


# --------------------------------------------------------------------------- pair steps

def compare_releases(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Ids present in a release and the state's previous one whose flags differ."""
    cal = calendar.select(STATE, RELEASE, "prev_release")
    x = with_previous_row(kept, flags).join(cal, [STATE, RELEASE])
    x = x.where((F.col("_seen_release") == F.col("prev_release")) & (F.col("_norm") != F.col("_seen_norm")))
    cols = [STATE, ID, F.col("prev_release"), F.col(RELEASE).alias("release")]
    for c in flags:
        cols += [F.col(f"_seen_norm.{c}").alias(f"old_{c}"), F.col(f"_norm.{c}").alias(f"new_{c}")]
    differs = [(F.col(f"_seen_norm.{c}") != F.col(f"_norm.{c}")).cast("int") for c in flags]
    cols.append(reduce(lambda a, b: a + b, differs).alias("changed_columns"))
    return x.select(*cols)


def one_sided_keys(cells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ids added to or removed from each release compared with the previous one.

    An id is present in a release if it has any row there (NULL ids ignored).
    """
    present = cells.where(F.col(ID).isNotNull()).select(STATE, RELEASE, ID).distinct()
    w = Window.partitionBy(STATE, ID).orderBy(RELEASE)
    x = present.withColumn("_before", F.lag(RELEASE).over(w)).withColumn("_after", F.lead(RELEASE).over(w))
    cal = calendar.select(STATE, RELEASE, "prev_release", "next_release")
    x = x.join(cal, [STATE, RELEASE])
    added = x.where(F.col("prev_release").isNotNull() & ~F.col("_before").eqNullSafe(F.col("prev_release")))
    removed = x.where(F.col("next_release").isNotNull() & ~F.col("_after").eqNullSafe(F.col("next_release")))
    return added.select(STATE, F.col(RELEASE).alias("release"), "prev_release", ID,
                        F.lit("added").alias("side")).unionByName(
        removed.select(STATE, F.col("next_release").alias("release"), F.col(RELEASE).alias("prev_release"), ID,
                       F.lit("removed").alias("side")))


def release_differences(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Cells added, removed or changed by each release against the state's previous one.

    Applying the rows of a release to the previous one's cells and flags gives those
    of the release.
    """
    cal = calendar.select(STATE, RELEASE, "prev_release", "next_release")
    w = Window.partitionBy(STATE, ID).orderBy(RELEASE)
    x = kept.join(cal, [STATE, RELEASE]).withColumn("_norm", _norm_struct(flags)).withColumns({
        "_seen": F.lag(F.struct(RELEASE, "_norm")).over(w), "_after": F.lead(RELEASE).over(w)})
    follows = F.col(f"_seen.{RELEASE}").eqNullSafe(F.col("prev_release"))

    def entry(release, prev, change, old, new):
        return F.struct(release.alias("release"), prev.alias("prev_release"), F.lit(change).alias("change"),
                        old.alias("old"), new.alias("new"))

    norm, missing = F.col("_norm"), F.lit(None).cast(x.schema["_norm"].dataType)
    release, prev, later = F.col(RELEASE), F.col("prev_release"), F.col("next_release")
    entries = F.array(
        F.when(prev.isNotNull() & ~follows, entry(release, prev, "added", missing, norm)),
        F.when(prev.isNotNull() & follows & (norm != F.col("_seen._norm")),
               entry(release, prev, "changed", F.col("_seen._norm"), norm)),
        F.when(later.isNotNull() & ~F.col("_after").eqNullSafe(later), entry(later, release, "removed", norm, missing)))
    rows = x.select(STATE, ID, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return rows.select(STATE, "e.release", "e.prev_release", ID, "e.change",
                       *[F.col(f"e.{side}.{c}").alias(f"{side}_{c}") for c in flags for side in ("old", "new")])


def with_geometry(changes: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of ``release_differences`` with the geometry, ``geom``, of their cells.

    An added cell has that of its release, a removed one that of the release before,
    and a changed one the newer of both. Only the changed cells' geometry is looked up.
    """
    key = (STATE, "release", ID)
    own = F.when(F.col("change") != "removed", F.col("release"))
    before = F.when(F.col("change") != "added", F.col("prev_release"))
    wanted = changes.select(*key, F.explode(F.array_compact(F.array(own, before))).alias(RELEASE))
    found = cells.where(F.col("geom").isNotNull()).select(STATE, RELEASE, ID, "geom").join(wanted, [STATE, RELEASE, ID])
    newest = found.groupBy(*key).agg(F.max_by("geom", RELEASE).alias("geom"))
    at = changes.columns.index("change") + 1
    return changes.join(newest, list(key), "left").select(*changes.columns[:at], "geom", *changes.columns[at:])


def _states_with(calendar: DataFrame, release: str) -> DataFrame:
    return calendar.where(F.col(RELEASE) == release).select(STATE).distinct()


def mark_changed(kept: DataFrame, calendar: DataFrame, older: str, newer: str, flags=TRACKED_FLAGS) -> DataFrame:
    """Newer-release ids also in the older release: changed (newer) or unchanged (older)."""
    new = kept.where(F.col(RELEASE) == newer).select(STATE, ID, _norm_struct(flags).alias("_n"))
    old = kept.where(F.col(RELEASE) == older).select(STATE, ID, _norm_struct(flags).alias("_o"))
    both = new.join(old, [STATE, ID])
    return both.select(
        STATE, ID, F.lit(newer).alias(RELEASE),
        F.when(F.col("_n") == F.col("_o"), F.lit(older)).otherwise(F.lit(newer)).alias("change_to"),
        F.lit(False).alias("actual"),
    )


def mark_new_ids(kept: DataFrame, calendar: DataFrame, older: str, newer: str) -> DataFrame:
    """Newer-release ids absent from the older release, in states having both."""
    states = _states_with(calendar, older)
    new = kept.where(F.col(RELEASE) == newer).select(STATE, ID).join(states, STATE, "left_semi")
    old = kept.where(F.col(RELEASE) == older).select(STATE, ID)
    return new.join(old, [STATE, ID], "left_anti").select(
        STATE, ID, F.lit(newer).alias(RELEASE), F.lit(NEW_ID_CODE).alias("change_to"), F.lit(False).alias("actual")
    )


def retire_release(history: DataFrame, release: str, states_with_later: DataFrame) -> DataFrame:
    """Finalise a superseded release: not current, ``999999`` becomes the release.

    Only rows of ``release`` in states listed in ``states_with_later`` change;
    other rows pass through.
    """
    later = states_with_later.select(STATE).distinct().withColumn("_later", F.lit(True))
    x = history.join(later, STATE, "left")
    hit = (F.col(RELEASE) == release) & F.col("_later").isNotNull()
    return x.withColumns({
        "change_to": F.when(hit & (F.col("change_to") == CHANGED_IN_LATEST_CODE), F.lit(release))
        .otherwise(F.col("change_to")),
        "actual": F.when(hit, F.lit(False)).otherwise(F.col("actual")),
    }).drop("_later")


def last_two_releases(calendar: DataFrame) -> DataFrame:
    """Each state's latest release and the one before it."""
    latest = calendar.where("is_latest")
    return latest.select(STATE, RELEASE).unionByName(
        latest.where(F.col("prev_release").isNotNull()).select(STATE, F.col("prev_release").alias(RELEASE))
    )


def promote_current(kept: DataFrame, calendar: DataFrame, flags=TRACKED_FLAGS) -> DataFrame:
    """Code each state's latest release against its previous one; all rows current.

    Only the rows of the last two releases of each state are read.
    """
    needed = last_two_releases(calendar)
    rows = kept.join(needed, [STATE, RELEASE], "left_semi")
    coded = code_releases(rows, calendar, flags).where("actual")
    return coded.select(STATE, ID, RELEASE, "change_to", "actual")


def change_status(calendar_first: Column | None = None) -> Column:
    """Status of a history row as the audit counts it."""
    first = F.col("is_first") if calendar_first is None else calendar_first
    ct = F.col("change_to")
    return (
        F.when(ct == NEW_ID_CODE, "new")
        .when(ct == CHANGED_IN_LATEST_CODE, "changed")
        .when((ct == F.col(RELEASE)) & first, "first")
        .when(ct == F.col(RELEASE), "changed")
        .when(ct == F.col("prev_release"), "unchanged")
    )


def change_audit(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows per state, release and status of a coded history."""
    cal = calendar.select(STATE, RELEASE, "prev_release", "is_first")
    x = history.join(cal, [STATE, RELEASE]).withColumn("status", change_status())
    return x.groupBy(STATE, RELEASE, "status").agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- calendar reports

def release_windows(calendar: DataFrame, size: int = 2, step: int = 1) -> DataFrame:
    """Sliding windows of consecutive releases per state (releases sorted as integers)."""
    w = Window.partitionBy(STATE).orderBy(F.col(RELEASE).cast("long"))
    frame = w.rowsBetween(0, size - 1)
    x = calendar.select(STATE, RELEASE).withColumn("position", F.row_number().over(w)).withColumn(
        "window", F.collect_list(RELEASE).over(frame)
    )
    return x.where(((F.col("position") - 1) % step) == 0).select(STATE, "position", "window")


def newest_releases(calendar: DataFrame, n: int = 2) -> DataFrame:
    """Each state's n newest releases; rank 1 is the newest."""
    rank = (F.col("releases") - F.col("release_no") + 1).cast("int")
    return calendar.withColumn("rank", rank).where(F.col("rank") <= n).select(STATE, RELEASE, "rank")


def pending_release_gate(cells: DataFrame, probe: int) -> DataFrame:
    """The newest release overall if the probe state has rows for it, else nothing."""
    newest = cells.agg(F.max(RELEASE).alias("release"))
    probe_rel = cells.where(F.col(STATE) == probe).select(F.col(RELEASE).alias("release")).distinct()
    return newest.join(probe_rel, "release", "left_semi")
