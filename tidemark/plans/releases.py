"""Release-side jobs: download links, archives and the ingest of new releases.

Inputs: ``listing_pages`` (fetched download pages), ``release_archives``
(zipped release files as ``path, content`` rows) and ``state_marks`` (one row
per state with the last loaded release, the watermark).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flags
from tidemark.functions.links import dataset_name, file_name, release_label
from tidemark.operators import links as lk
from tidemark.session import broadcast_if_small, read_table, release_small_sides, work_path
from tidemark.sources import archives as ar
from tidemark.sources import html
from tidemark.sources.tables import (
    append_catalog_record,
    catalog_record,
    register_table,
    table_comment,
    write_partitioned,
)

DELIVERIES_TABLE = "coverage_deliveries"
DELIVERY_COLUMNS = ("partitioned", "change_from", "id", *TRACKED_FLAGS, "actual", "change_to")
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in TRACKED_FLAGS]
    + [T.StructField("actual", T.BooleanType()), T.StructField("change_to", T.StringType()),
       T.StructField("partitioned", T.IntegerType()), T.StructField("change_from", T.StringType())]
)
MARKS_SCHEMA = "kennung int, bundesland string, data_format string, last_upload string"


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "listing_pages")


def _archives(spark, tables_dir):
    return read_table(spark, tables_dir, "release_archives")


def _marks(spark, tables_dir):
    return read_table(spark, tables_dir, "state_marks")


# --------------------------------------------------------------------------- links

def extract_links(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Download links of the fetched pages; pages without any are reported."""
    pages = _pages(spark, tables_dir)
    report_path = report_path or work_path(spark, "layout_changes")
    html.pages_without_links(pages).write.mode("overwrite").parquet(report_path)
    return html.extract_links(pages)


def link_to_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name and release label of every download link."""
    return lk.link_file_names(html.extract_links(_pages(spark, tables_dir)))


def link_to_dataset_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state dataset name derived from every download link."""
    links = html.extract_links(_pages(spark, tables_dir))
    return links.select("url", "position", dataset_name("href").alias("dataset"))


def match_links_to_states(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Links matched to states; links matching none are written to a report."""
    links = html.extract_links(_pages(spark, tables_dir))
    marks = _marks(spark, tables_dir)
    report_path = report_path or work_path(spark, "unmatched_links")
    lk.unmatched_links(links, marks).write.mode("overwrite").parquet(report_path)
    return lk.match_links_to_states(links, marks)


def _matched(spark, tables_dir):
    return lk.match_links_to_states(html.extract_links(_pages(spark, tables_dir)), _marks(spark, tables_dir))


def pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load or skip for every link matched to a state (release newer than the watermark)."""
    return lk.pending_downloads(_matched(spark, tables_dir), lk.MODE_NEWER)


def pending_downloads_differs(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The substring decision; links of states without a loaded release are reported."""
    matched = _matched(spark, tables_dir)
    report_path = report_path or work_path(spark, "links_without_watermark")
    lk.links_without_watermark(matched).write.mode("overwrite").parquet(report_path)
    return lk.pending_downloads(matched, lk.MODE_DIFFERS)


def ordered_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state watermark rows by state number, with their ordinal.

    The table has one row per state, so the ordering window runs over a
    bounded handful of rows.
    """
    marks = _marks(spark, tables_dir)
    ordinal = F.row_number().over(Window.orderBy("kennung")).cast("int")
    return marks.select(ordinal.alias("ordinal"), "kennung", "bundesland", "data_format", "last_upload") \
        .orderBy("kennung")


def release_backlog_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: newest release offered, releases still to load and skipped."""
    return lk.release_backlog(_marks(spark, tables_dir), pending_downloads(spark, tables_dir))


# --------------------------------------------------------------------------- archives

def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the top-level CSV members of every archive (unreadable
    archives give no line)."""
    lines = ar.member_lines(_archives(spark, tables_dir))
    return lines.where(F.col("line_no") > 0)


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every header column of every archive's CSV."""
    headers, data, _ = ar.split_members(ar.saved_lines(_archives(spark, tables_dir), work_path(spark, "archives")))
    return ar.infer_types(data, headers)


def csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every archive's top-level CSV, columns found by header name."""
    headers, data, _ = ar.split_members(ar.saved_lines(_archives(spark, tables_dir), work_path(spark, "archives")))
    rows = ar.typed_rows(data, headers)
    return rows.select("path", *ar.RELEASE_CSV_TYPES)


# --------------------------------------------------------------------------- ingest

def load_plan(pages: DataFrame, archives: DataFrame, marks: DataFrame, folder: str,
              types: dict[str, str] = ar.LOADED_TYPES) -> dict[str, DataFrame]:
    """What an ingest run loads: links to load, their archives, rows, rejects.

    ``types`` are the columns to load; others than these, the geometry and the
    totals make an archive be rejected. Unpacked archives are written below ``folder``.
    """
    links = html.extract_links(pages)
    matched = lk.match_links_to_states(links, marks)
    pending = lk.pending_downloads(matched, lk.MODE_NEWER)
    to_load = pending.where(F.col("decision") == "load").select(
        "kennung", "release", file_name("href").alias("file_name")).distinct()
    named = archives.select("path", "content", file_name("path").alias("file_name"))
    chosen = named.join(to_load.select("file_name"), "file_name", "left_semi")  # once, whoever owns it
    outcomes, rows = ar.judged_archives(chosen, folder, types, allowed=tuple({**ar.RELEASE_CSV_TYPES, **types}))
    owners = named.select("path", "file_name").join(to_load, "file_name").select("path", "kennung", "release")
    loaded = rows.join(broadcast_if_small(owners), "path").select(
        F.col("kennung").alias("partitioned"), F.col("release").alias("change_from"), *types,
        F.lit(True).alias("actual"), F.lit(None).cast("string").alias("change_to"))
    return {"links": links, "unmatched": lk.unmatched_links(links, marks), "pending": pending,
            "rejected": outcomes.where("reason is not null and reason != 'no csv'").drop("rows").join(owners, "path"),
            "rows": loaded}


def advance_marks(marks: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each state's last loaded release moved to the newest release loaded; never back."""
    newest = loaded.groupBy(F.col("partitioned").alias("kennung")).agg(F.max("change_from").alias("_m"))
    x = marks.join(newest, "kennung", "left")
    moved = F.when(F.col("_m").isNotNull() & (F.col("last_upload").isNull() | (F.col("_m") > F.col("last_upload"))),
                   F.col("_m")).otherwise(F.col("last_upload"))
    return x.select("kennung", "bundesland", "data_format", moved.alias("last_upload"))


def ingest_releases_job(spark: SparkSession, pages: DataFrame, archives: DataFrame, marks: DataFrame,
                        deliveries_path: str, marks_path: str, work_root: str,
                        job: str = "ingest_releases", source: str = "download pages") -> dict[str, str]:
    """Load every new release of every state and advance the watermarks.

    1. Rows of accepted archives are written into ``deliveries_path``,
       partitioned by state and release; each written partition is replaced
       whole, so a rerun or a restart after a stop neither duplicates nor
       loses a release.
    2. Only then the watermarks are written to ``marks_path``.
    Rejected archives and links matching no state are written under
    ``work_root``; a catalog record is appended and the table commented. A run
    that finds nothing new only writes those reports.
    """
    plan = load_plan(pages, archives, marks, f"{work_root}/unpacked")
    staged = f"{work_root}/loaded"
    plan["rows"].write.mode("overwrite").parquet(staged)
    loaded = spark.read.schema(plan["rows"].schema).parquet(staged)
    write_partitioned(loaded, deliveries_path, ["partitioned", "change_from"], mode="overwrite", dynamic=True)
    plan["rejected"].write.mode("overwrite").parquet(f"{work_root}/rejected_archives")
    plan["unmatched"].write.mode("overwrite").parquet(f"{work_root}/unmatched_links")
    # One row per state; held here because the marks may be read from where they are written.
    moved = advance_marks(marks, loaded)
    spark.createDataFrame(moved.collect(), moved.schema).coalesce(1).write.mode("overwrite").parquet(marks_path)
    if loaded.isEmpty():
        release_small_sides()
        return {"deliveries": deliveries_path, "marks": marks_path, "loaded": staged}
    stats = loaded.agg(F.count(F.lit(1)).alias("row_count"), F.min("change_from").alias("first_release"),
                       F.max("change_from").alias("last_release"),
                       F.count_distinct("partitioned").cast("int").alias("states"))
    append_catalog_record(catalog_record(stats, DELIVERIES_TABLE, dt.date.today()), f"{work_root}/metadata")
    register_table(spark, DELIVERIES_TABLE, deliveries_path, table_comment(job, source))
    release_small_sides()
    return {"deliveries": deliveries_path, "marks": marks_path, "loaded": staged}


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a deliveries table with its partition columns typed as stored."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path).select(*DELIVERY_COLUMNS)


def _run_ingest(spark, tables_dir):
    root = work_path(spark, "ingest")
    paths = ingest_releases_job(spark, _pages(spark, tables_dir), _archives(spark, tables_dir),
                                _marks(spark, tables_dir), f"{root}/deliveries", f"{root}/state_marks", root)
    return paths


def ingest_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded by an ingest run into a fresh deliveries table."""
    return read_deliveries(spark, _run_ingest(spark, tables_dir)["deliveries"])


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state watermarks after an ingest run."""
    return spark.read.schema(MARKS_SCHEMA).parquet(_run_ingest(spark, tables_dir)["marks"])


def compared_ids(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """How each id of a state and release compares: equal, different, missing or surplus.

    Both sides have partitioned, change_from, id and the flags. An id is equal if
    both have the same set of distinct flag combinations. Rows without an id are left out.
    """
    key = ("partitioned", "change_from", "id")
    sides = [df.where(F.col("id").isNotNull()).select(*key, *normalized_flags(), F.lit(here).alias("delivered"))
             for df, here in ((delivered, True), (loaded, False))]
    rows = sides[0].unionByName(sides[1]).groupBy(*key, *TRACKED_FLAGS).agg(
        F.bool_or("delivered").alias("delivered"), F.bool_or(~F.col("delivered")).alias("loaded"))
    ids = rows.groupBy(*key).agg(F.bool_or("delivered").alias("delivered"), F.bool_or("loaded").alias("loaded"),
                                 F.bool_and(F.col("delivered") & F.col("loaded")).alias("equal"))
    return ids.select(*key, F.when(F.col("equal"), "equal").when(~F.col("loaded"), "missing")
                      .when(~F.col("delivered"), "surplus").otherwise("different").alias("result"))


def verify_loaded_releases(spark: SparkSession, tables_dir: str, differences: str | None = None) -> DataFrame:
    """Loaded cells against the archives delivered for them, per state and release.

    The ids that are missing, surplus or different are written to ``differences``.
    """
    folder = work_path(spark, "verify")
    archives, cells = _archives(spark, tables_dir), read_table(spark, tables_dir, "release_cells")
    names = archives.select(F.col("path").alias("url"), F.lit(1).alias("position"), file_name("path").alias("href"))
    owners = lk.match_links_to_states(names, _marks(spark, tables_dir)).select(
        F.col("url").alias("path"), F.col("kennung").alias("partitioned"), release_label("href").alias("change_from"))
    headers, data, _ = ar.split_members(ar.saved_lines(archives, folder))
    delivered = ar.typed_rows(data, headers, ar.LOADED_TYPES).join(owners, "path")
    releases = owners.select("partitioned", "change_from").distinct()
    loaded = cells.join(releases, ["partitioned", "change_from"], "left_semi")

    compared = compared_ids(delivered, loaded)
    compared.write.mode("overwrite").parquet(f"{folder}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{folder}/compared")
    compared.where("result != 'equal'").write.mode("overwrite").parquet(differences or f"{folder}/differences")
    counts = compared.groupBy("partitioned", "change_from").agg(
        *[F.count_if(F.col("result") == result).alias(f"{result}_ids") for result in
          ("equal", "different", "missing", "surplus")])
    present = loaded.select("partitioned", "change_from", F.lit(True).alias("loaded")).distinct()
    x = releases.join(present, ["partitioned", "change_from"], "left").join(counts, ["partitioned", "change_from"], "left")
    release_small_sides()
    return x.na.fill(False, ["loaded"]).na.fill(0).select(
        F.col("partitioned").alias("kennung"), F.col("change_from").alias("release"), "loaded", "equal_ids",
        "different_ids", "missing_ids", "surplus_ids")


def page_anchor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``<a href>`` of the raw web pages (``pages``), any class, with its
    1-based position in the page; the whole page is parsed."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url",
                         html.attribute_values(F.col("html"), class_string=None).alias("_hrefs"))
    return found.select("page_id", "url", F.posexplode("_hrefs").alias("position", "href")).select(
        "page_id", "url", (F.col("position") + 1).cast("int").alias("position"), "href")
