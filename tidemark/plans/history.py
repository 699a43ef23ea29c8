"""History jobs over a folder of input tables (``release_cells`` and friends).

Every function takes ``(spark, tables_dir)`` plus optional parameters and
returns a DataFrame. ``historize`` is the full job: it writes the history
partitioned by state and release, a quarantine side table and a catalog
record, comments the table, and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flags
from tidemark.functions.releases import day_before, first_day, open_end_date
from tidemark.operators import history as hist
from tidemark.operators import coverage, coverage_map
from tidemark.session import read_table, work_path
from tidemark.sources.tables import (
    append_catalog_record,
    catalog_record,
    register_table,
    table_comment,
    write_partitioned,
)
from tidemark.sources.versions import newest_list, put_in_force

CELLS = "release_cells"
# Columns delivered with each cell that the history does not store.
EXCLUDED_CELL_COLUMNS = ("geom", "nr_gesamt", "nr_alle")
HISTORY_TABLE = "coverage_history"

HISTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in TRACKED_FLAGS]
    + [
        T.StructField("change_to", T.StringType()),
        T.StructField("actual", T.BooleanType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("partitioned", T.IntegerType()),
        T.StructField("change_from", T.StringType()),
    ]
)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CELLS)


# --------------------------------------------------------------------------- slices and scalars

def release_slice(spark: SparkSession, tables_dir: str, release: str = "202401") -> DataFrame:
    """All delivered rows of one release, every state, as stored."""
    return _cells(spark, tables_dir).where(F.col(hist.RELEASE) == release)


def normalize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven flags of every row as integers (half-even, missing as 0)."""
    cells = _cells(spark, tables_dir)
    return cells.select(hist.STATE, hist.RELEASE, hist.ID, *normalized_flags())


def drop_excluded_columns(spark: SparkSession, tables_dir: str,
                          excluded=EXCLUDED_CELL_COLUMNS) -> DataFrame:
    """The cell columns the history stores: all but geometry and derived totals."""
    return _cells(spark, tables_dir).drop(*excluded)


def release_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of each release label and the day before it."""
    rel = _cells(spark, tables_dir).select(hist.RELEASE).distinct()
    return rel.select(hist.RELEASE, first_day(hist.RELEASE).alias("first_day"),
                      day_before(hist.RELEASE).alias("day_before"))


def open_end_date_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open end date (last day of the month in year 9999) of each release label."""
    rel = _cells(spark, tables_dir).select(hist.RELEASE).distinct()
    return rel.select(hist.RELEASE, open_end_date(hist.RELEASE).alias("open_end"))


# --------------------------------------------------------------------------- calendar

def validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity period of every state's releases."""
    return hist.validity_intervals(hist.release_calendar(_cells(spark, tables_dir)))


def release_pairs(spark: SparkSession, tables_dir: str, size: int = 2, step: int = 1) -> DataFrame:
    """The historization work list: sliding windows of each state's releases."""
    return hist.release_windows(hist.release_calendar(_cells(spark, tables_dir)), size, step)


def open_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases awaiting historization: every loaded (state, release) with its rows."""
    return hist.release_calendar(_cells(spark, tables_dir)).select(hist.STATE, hist.RELEASE, "rows")


def last_n_releases(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Each state's n newest releases, rank 1 the newest."""
    return hist.newest_releases(hist.release_calendar(_cells(spark, tables_dir)), n)


def pending_release_gate(spark: SparkSession, tables_dir: str, probe: int = 3) -> DataFrame:
    """The newest release if the probe state delivered it too; no row means nothing to do."""
    return hist.pending_release_gate(_cells(spark, tables_dir), probe)


# --------------------------------------------------------------------------- pair steps

def compare_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new flags of cells that changed between consecutive releases of a state."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return hist.compare_releases(kept, hist.release_calendar(cells))


def one_sided_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells added to or removed from each release against the state's previous one."""
    cells = _cells(spark, tables_dir)
    return hist.one_sided_keys(cells, hist.release_calendar(cells))


def mark_changed(spark: SparkSession, tables_dir: str, older: str = "202401", newer: str = "202404") -> DataFrame:
    """Codes of the newer release's cells that also exist in the older one."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return hist.mark_changed(kept, hist.release_calendar(cells), older, newer)


def mark_new_ids(spark: SparkSession, tables_dir: str, older: str = "202401", newer: str = "202404") -> DataFrame:
    """The newer release's cells absent from the older one, coded new."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return hist.mark_new_ids(kept, hist.release_calendar(cells), older, newer)


def promote_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's latest release coded against its previous one, all rows current."""
    cells = _cells(spark, tables_dir)
    calendar = hist.release_calendar(cells)
    latest = cells.join(hist.last_two_releases(calendar), [hist.STATE, hist.RELEASE], "left_semi")
    kept, _ = hist.keep_distinct_cells(latest)
    return hist.promote_current(kept, calendar)


# --------------------------------------------------------------------------- full history

def run_historize(spark: SparkSession, cells: DataFrame, out_root: str, job: str = "historize",
                  source: str = CELLS, keep_stale_actual: bool = False) -> DataFrame:
    """The historization job: write history, quarantine and catalog record.

    Layout under ``out_root``: ``history/<run>/`` (partitioned by state and
    release), ``quarantine/`` (rows left out, with the reason) and ``metadata/``
    (catalog records, appended). The history table is registered as
    ``coverage_history`` and commented with job, run time and source. A rerun
    over the same input gives the same table. Each run writes a folder of its own
    and puts it in force when it is complete, so a stop leaves the last history.
    """
    by_key = f"{out_root}/_cells_by_key"
    key_cols = (hist.STATE, hist.RELEASE, hist.ID)
    kept, conflicts = hist.keep_distinct_cells(cells)
    # Materialise the per-key reduction once; history and quarantine read it.
    kept.withColumn("_conflict", F.lit(False)).unionByName(
        conflicts.withColumns({c: F.lit(None).cast("double") for c in TRACKED_FLAGS}).withColumn(
            "_conflict", F.lit(True))
    ).write.mode("overwrite").parquet(by_key)
    reduced = spark.read.parquet(by_key)
    kept = reduced.where(~F.col("_conflict")).drop("_conflict")
    conflicts = reduced.where(F.col("_conflict")).select(*key_cols)

    calendar = hist.release_calendar(cells).cache()
    history = hist.code_releases(kept, calendar, keep_stale_actual=keep_stale_actual)
    run = newest_list(spark, f"{out_root}/history")[0] + 1
    history_path = f"{out_root}/history/run-{run:08d}"
    write_partitioned(history, history_path, [hist.STATE, hist.RELEASE])
    hist.quarantined_cells(cells, conflicts).write.mode("overwrite").parquet(f"{out_root}/quarantine")

    stats = calendar.agg(
        F.sum("rows").alias("row_count"),
        F.min(hist.RELEASE).alias("first_release"),
        F.max(hist.RELEASE).alias("last_release"),
        F.count_distinct(hist.STATE).cast("int").alias("states"),
    )
    append_catalog_record(catalog_record(stats, HISTORY_TABLE), f"{out_root}/metadata")
    put_in_force(spark, f"{out_root}/history", run, {"folder": history_path})
    register_table(spark, HISTORY_TABLE, history_path, table_comment(job, source))
    calendar.unpersist()
    return read_history(spark, out_root)


def read_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The history of the last complete run below ``out_root``."""
    folder = newest_list(spark, f"{out_root}/history")[1]["folder"]
    return spark.read.schema(HISTORY_SCHEMA).parquet(folder).select(*hist.HISTORY_COLUMNS)


def historize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change code, current flag and validity of every kept cell row (full job)."""
    return run_historize(spark, _cells(spark, tables_dir), work_path(spark, "historize"))


def historize_stale_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with the current flag that repeated monthly runs leave behind."""
    h = hist.historize_cells(_cells(spark, tables_dir), keep_stale_actual=True)
    return h.select(hist.STATE, hist.RELEASE, hist.ID, "change_to", "actual", "valid_from", "valid_to")


def historize_shared_calendar(spark: SparkSession, tables_dir: str, probe: int = 3) -> DataFrame:
    """History of every state against the probe state's release calendar."""
    h = hist.historize_with_shared_calendar(_cells(spark, tables_dir), probe)
    return h.select(hist.STATE, hist.RELEASE, hist.ID, "change_to", "actual", "valid_from", "valid_to")


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per state, release and change status."""
    cells = _cells(spark, tables_dir)
    calendar = hist.release_calendar(cells)
    return hist.change_audit(hist.historize_cells(cells, calendar=calendar), calendar)


def release_catalog_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog record appended by a historization run, read back."""
    out_root = work_path(spark, "catalog")
    run_historize(spark, _cells(spark, tables_dir), out_root)
    return spark.read.parquet(f"{out_root}/metadata").select(
        "table_name", "row_count", "first_release", "last_release", "states", "source_kind", "license",
        "job_kind", "delivery_date", "data_as_of")


# --------------------------------------------------------------------------- reports

def coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept cells per state and release and how many have each technology."""
    kept, _ = hist.keep_distinct_cells(_cells(spark, tables_dir))
    return coverage.coverage_by_state(kept)


def coverage_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells gaining and losing each technology since the state's previous release."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return coverage.coverage_change_summary(kept, hist.release_calendar(cells))


def release_quality_report(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Per state and release quality figures; the rows the history must leave
    out (NULL ids, conflicting ids) are written to ``side_table``."""
    cells = _cells(spark, tables_dir)
    _, conflicts = hist.keep_distinct_cells(cells)
    side_table = side_table or work_path(spark, "cell_quarantine")
    hist.quarantined_cells(cells, conflicts).write.mode("overwrite").parquet(side_table)
    return coverage.release_quality_report(cells)


def cell_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's life in its state: first and last release, gaps and changes."""
    cells = _cells(spark, tables_dir)
    calendar = hist.release_calendar(cells)
    return coverage.cell_presence_history(hist.historize_cells(cells, calendar=calendar), calendar)


def national_coverage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of all states together at each release label, late states with their older release."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return coverage.national_trend(kept, hist.release_calendar(cells))


def coverage_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each cell has had its coverage: one row per unbroken period of equal flags."""
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    return coverage.coverage_spells(kept, hist.release_calendar(cells))


def release_diff_export(spark: SparkSession, tables_dir: str, deliveries: str | None = None) -> DataFrame:
    """Cells that each release adds, removes or changes, with geometry, for map layers.

    Writes one delivery per state and release below ``deliveries``; a rerun
    replaces them all, so a delivery that is no longer needed goes too.
    """
    cells = _cells(spark, tables_dir)
    kept, _ = hist.keep_distinct_cells(cells)
    found = hist.release_differences(kept, hist.release_calendar(cells))
    changed = work_path(spark, "changed_cells")
    found.write.parquet(changed)
    changes = hist.with_geometry(spark.read.schema(found.schema).parquet(changed), cells)
    deliveries = deliveries or work_path(spark, "release_differences")
    write_partitioned(changes, deliveries, [hist.STATE, "release"])
    return spark.read.schema(changes.schema).parquet(deliveries).select(*changes.columns)


def coverage_map_tiles(spark: SparkSession, tables_dir: str, layers: str | None = None) -> DataFrame:
    """Current coverage summed up in square tiles; writes one layer per tile size below ``layers``."""
    tiles = coverage_map.coverage_tiles(coverage_map.current_places(_cells(spark, tables_dir)))
    layers = layers or work_path(spark, "map_tiles")
    write_partitioned(tiles, layers, ["size"])
    return spark.read.schema(tiles.schema).parquet(layers).select(*tiles.columns)


def areas_without_lte(spark: SparkSession, tables_dir: str, reach: int = 5_000) -> DataFrame:
    """Connected areas that lack LTE, over all states: where coverage has to be built."""
    places = coverage_map.current_places(_cells(spark, tables_dir))
    return coverage_map.areas_without(places, "lte", reach, work_path(spark, "areas"))


def approx_distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cells per state and release (theta sketches)."""
    return coverage.approx_distinct_cells(_cells(spark, tables_dir))


# --------------------------------------------------------------------------- stepwise and retirement

def historize_stepwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History built pair by pair, as the monthly job walks it; audit counts
    of every step are written beside it."""
    from tidemark.operators.history_steps import historize_stepwise as walk

    root = work_path(spark, "stepwise")
    history, audit = walk(spark, _cells(spark, tables_dir), root)
    audit.write.mode("overwrite").parquet(f"{root}/audit")
    return history


def retire_previous(spark: SparkSession, tables_dir: str, release: str = "202401") -> DataFrame:
    """The history of ``release`` after a later release arrives.

    The history is built from the releases up to ``release``; then ``release``
    is retired in every state that has a later release.
    """
    cells = _cells(spark, tables_dir)
    upto = hist.historize_cells(cells.where(F.col(hist.RELEASE) <= release))
    later = cells.where(F.col(hist.RELEASE) > release).select(hist.STATE).distinct()
    retired = hist.retire_release(upto.where(F.col(hist.RELEASE) == release), release, later)
    return retired.select(hist.STATE, hist.ID, hist.RELEASE, "change_to", "actual")
