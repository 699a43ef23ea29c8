"""The monthly update: load new releases, then bring the history up to date with them.

Everything lies under one root folder: ``coverage`` with the history, the watermarks in
``state_marks``, catalog records in ``metadata`` and the reports of each run under ``runs``.
The watermarks advance only when the history is in force. A run that stopped before
finds the same releases open again, and the history knows a delivery that it has.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.operators.history import RELEASE, STATE
from tidemark.operators.history_store import HistoryStore
from tidemark.plans.releases import DELIVERIES_TABLE, DELIVERY_SCHEMA, MARKS_SCHEMA, advance_marks, load_plan
from tidemark.plans.site import fetch_and_report, judged_links, monitored_site
from tidemark.session import read_table, release_small_sides, work_path
from tidemark.sources.archives import LOADED_TYPES
from tidemark.sources.fetch import Transport
from tidemark.sources.tables import append_catalog_record, catalog_record, register_table, table_comment
from tidemark.sources.versions import newest_list, put_in_force


def coverage_store(spark: SparkSession, root: str) -> HistoryStore:
    """The history that the monthly updates maintain under ``root``."""
    return HistoryStore(spark, f"{root}/coverage", DELIVERY_SCHEMA)


def stored_marks(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The watermarks that the last run left below ``root``, or those given for the first."""
    folder = newest_list(spark, f"{root}/state_marks")[1].get("folder")
    return spark.read.schema(MARKS_SCHEMA).parquet(folder) if folder else first


def take_in(loaded: DataFrame, folder: str, marks: DataFrame, store: HistoryStore, root: str,
            job: str) -> list[tuple[int, str]]:
    """Put whole releases, written to ``folder``, into the history; then advance the watermarks.

    A loaded release replaces the state's earlier rows of that release. Columns
    that the store has and the rows don't are NULL. Returns the (state, release)
    pairs whose history was written; without rows nothing changes.
    """
    spark = loaded.sparkSession
    # What tells this delivery from another one: a sum of row hashes per release.
    content = F.sum(F.xxhash64(*loaded.columns).cast("decimal(38,0)")).cast("string")
    releases = sorted(map(tuple, loaded.groupBy(STATE, RELEASE).agg(F.count(F.lit(1)), content).collect()))
    if not releases:
        return []
    columns = [F.col(f.name) if f.name in loaded.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in store.cell_schema.fields]
    written = store.add(loaded.select(columns), hashlib.sha256(repr(releases).encode()).hexdigest(), replace=True)

    number = newest_list(spark, f"{root}/state_marks")[0] + 1
    moved = f"{root}/state_marks/{number:08d}"
    advance_marks(marks, loaded).coalesce(1).write.mode("overwrite").parquet(moved)
    put_in_force(spark, f"{root}/state_marks", number, {"folder": moved})
    labels = [release for _, release, *_ in releases]
    stats = spark.createDataFrame(
        [(sum(n for _, _, n, _ in releases), min(labels), max(labels), len({state for state, *_ in releases}))],
        "row_count long, first_release string, last_release string, states int")
    append_catalog_record(catalog_record(stats, DELIVERIES_TABLE), f"{root}/metadata")
    register_table(spark, DELIVERIES_TABLE, folder, table_comment(job, "download pages"))
    return written


def _run_folder(root: str, run: str | None) -> str:
    return f"{root}/runs/{run or f'{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}'}"


def update_coverage(spark: SparkSession, pages: DataFrame, archives: DataFrame, marks: DataFrame, root: str,
                    run: str | None = None, store: HistoryStore | None = None,
                    types: dict[str, str] = LOADED_TYPES) -> list[tuple[int, str]]:
    """The update from fetched pages and archives; see ``take_in`` for what it returns.

    ``marks`` are the watermarks of the first run; later ones go on from those below
    ``root``. Rejected archives and links that match no state are listed per run.
    ``types`` are the columns to load, and ``store`` has the history if it isn't the one
    below ``root``.
    """
    work, marks = _run_folder(root, run), stored_marks(spark, root, marks)
    plan = load_plan(pages, archives, marks, f"{work}/unpacked", types)
    plan["rows"].write.mode("overwrite").parquet(f"{work}/loaded")
    for report in ("rejected", "unmatched"):
        plan[report].write.mode("overwrite").parquet(f"{work}/{report}")
    release_small_sides()
    loaded = spark.read.schema(plan["rows"].schema).parquet(f"{work}/loaded")
    return take_in(loaded, f"{work}/loaded", marks, store or coverage_store(spark, root), root, "update_coverage")


def update_from_site(starts: DataFrame, transport: Transport, marks: DataFrame, store: HistoryStore, root: str,
                     run: str | None = None) -> list[tuple[int, str]]:
    """The update from web addresses: fetch, judge every archive, load what is new.

    As ``update_coverage``; each run leaves what it fetched and its outcome per archive.
    """
    spark = starts.sparkSession
    work, marks = _run_folder(root, run), stored_marks(spark, root, marks)
    _, loaded = judged_links(fetch_and_report(starts, transport, work), marks, f"{work}/load")
    return take_in(loaded, f"{work}/load/loaded", marks, store, root, "update_from_site")


def monthly_coverage_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the loaded cells after one monthly run from the web site."""
    root, cells = work_path(spark, "monthly"), read_table(spark, tables_dir, "release_cells")
    store = HistoryStore(spark, f"{root}/coverage", cells.schema)
    store.add(cells, "loaded before")
    update_from_site(*monitored_site(spark, tables_dir), read_table(spark, tables_dir, "state_marks"), store, root)
    store.quarantine().write.parquet(f"{root}/quarantine")
    return store.history()


def adopt_new_column(spark: SparkSession, tables_dir: str, column: str = "nr_mmw") -> DataFrame:
    """The history after an ingest that also loads and compares a new coverage column.

    Releases without the column count as having no such coverage, so that its first
    appearance marks only cells that have it as changed.
    """
    root = work_path(spark, "new_column")
    cells = read_table(spark, tables_dir, "release_cells").withColumn(column, F.lit(None).cast("double"))
    store = HistoryStore(spark, f"{root}/coverage", cells.schema, flags=(*TRACKED_FLAGS, column))
    store.add(cells, "loaded before")
    update_coverage(spark, *(read_table(spark, tables_dir, name) for name in (
        "listing_pages", "release_archives", "state_marks")), root, store=store, types={**LOADED_TYPES, column: "double"})
    store.quarantine().write.parquet(f"{root}/quarantine")
    return store.history()
