"""Upload-side jobs over a folder of input tables.

Inputs: ``plan_uploads``, ``funding_uploads``, ``proof_uploads`` (layer
feeds), ``address_uploads``, ``project_snapshots`` and ``upload_queue``. The
run time ``as_of`` is a parameter so that a rerun reproduces a result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.uploads import (
    format_upload_time,
    parse_int_key,
    technology_marker_columns,
    version_phase,
)
from tidemark.operators import queue as q
from tidemark.operators import records
from tidemark.operators import uploads as up
from tidemark.operators.ids import with_sequential_ids
from tidemark.session import read_table, work_path
from tidemark.sources.jdbc import read_frame_in_ranges
from tidemark.sources.tables import path_exists, register_table, table_comment

# Run time of the queue sync, fixed so that results are reproducible.
DEFAULT_AS_OF = "2025-01-01 00:00:00"
QUEUE_TABLE = "upload_queue"


def layer_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three layer feeds by feed label."""
    return {feed: read_table(spark, tables_dir, table) for feed, table in up.LAYER_FEEDS.items()}


def _addresses(spark, tables_dir):
    return read_table(spark, tables_dir, up.ADDRESS_TABLE)


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, up.SNAPSHOT_TABLE)


def _queue(spark, tables_dir):
    return read_table(spark, tables_dir, QUEUE_TABLE)


def _all_layer_uploads(spark, tables_dir) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(feed).alias("feed"), "*") for feed, df in layer_feeds(spark, tables_dir).items()])


# --------------------------------------------------------------------------- attributes and filters

def map_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project id, version and layer read out of every layer upload's property bag."""
    feeds = layer_feeds(spark, tables_dir)
    return reduce(DataFrame.unionByName, [up.feed_attributes(df, feed) for feed, df in feeds.items()])


def recent_window_filter(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan uploads from one calendar month before ``as_of`` on."""
    return up.recent_uploads(read_table(spark, tables_dir, "plan_uploads"), as_of)


def exclude_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan uploads without the excluded versions."""
    return up.without_excluded_versions(read_table(spark, tables_dir, "plan_uploads"))


def format_upload_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first upload time text of every dated plan upload."""
    plan = read_table(spark, tables_dir, "plan_uploads").where(F.col("timestamp").isNotNull())
    return plan.select("upload_id", format_upload_time("timestamp").alias("uploaded"))


def key_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct project id text of the layer feeds as an integer, with its validity."""
    texts = _all_layer_uploads(spark, tables_dir).select(up.bag(up.FOD_ID_KEY).alias("fod_id_text")) \
        .where(F.col("fod_id_text").isNotNull()).distinct()
    parsed = parse_int_key("fod_id_text")
    return texts.select("fod_id_text", parsed.alias("fod_id"), parsed.isNotNull().alias("valid"))


def version_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding phase of every distinct version text of the four feeds."""
    versions = _all_layer_uploads(spark, tables_dir).select(up.bag(up.VERSION_KEY).alias("version")).unionByName(
        _addresses(spark, tables_dir).select(F.col("np_version").alias("version")))
    versions = versions.where(F.col("version").isNotNull()).distinct()
    return versions.select("version", version_phase("version").alias("phase"))


def snapshots_in_ranges(spark: SparkSession, tables_dir: str, ranges: int = 4) -> DataFrame:
    """The project record log read as ``ranges`` separate fid ranges, as from
    the source database over several connections; every row exactly once."""
    return read_frame_in_ranges(_snapshots(spark, tables_dir), "fid", ranges)


def technology_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technology markers of every project record."""
    snaps = _snapshots(spark, tables_dir)
    tech = technology_marker_columns("technology", "technology", "technology", "technology", "fod_id")
    return snaps.select("fid", "fod_id", "technology", *[tech[c].alias(c) for c in ("vdsl", "fttc", "ftth", "fttb")])


# --------------------------------------------------------------------------- rollups

def rollup_layered_uploads(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rollups of the three layer feeds per project and version."""
    feeds = layer_feeds(spark, tables_dir)
    return up.union_feeds([up.rollup_layered(df, feed, as_of, exclude_versions=(feed == "plan"))
                           for feed, df in feeds.items()])


def rollup_address_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup of the address feed per project and version."""
    return up.rollup_addresses(_addresses(spark, tables_dir)).drop("feed")


def union_feeds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four feed rollups stacked."""
    return up.feed_rollups(layer_feeds(spark, tables_dir), _addresses(spark, tables_dir), as_of)


def drop_undated(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rollups that have an upload time."""
    return union_feeds(spark, tables_dir, as_of).where(F.col("timestamp").isNotNull())


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's current record."""
    return up.latest_per_key(_snapshots(spark, tables_dir))


def enrich_with_latest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rollups with their project's current record attached."""
    rollups = union_feeds(spark, tables_dir, as_of)
    snaps = _snapshots(spark, tables_dir).select("fid", "fod_id", *up.RECORD_COLUMNS)
    out = up.enrich_with_latest(rollups, up.latest_per_key(snaps))
    return out.select(*up.ROLLUP_COLUMNS, "matched", "antragsteller", "rs_antragsteller", "eakte",
                      "foerdergegenstand", "status", "eingereicht", "technology", "call")


# --------------------------------------------------------------------------- upload list and diff

def upload_list_and_quarantine(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    """The upload list and the rollups whose project id text is not an integer."""
    return up.build_upload_list(layer_feeds(spark, tables_dir), _addresses(spark, tables_dir),
                                _snapshots(spark, tables_dir), as_of)


def build_upload_list(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      side_table: str | None = None) -> DataFrame:
    """The 16-column upload list that feeds the queue; rollups whose project
    id text is not an integer are written to ``side_table``."""
    rows, bad = upload_list_and_quarantine(spark, tables_dir, as_of)
    bad.write.mode("overwrite").parquet(side_table or work_path(spark, "upload_list_quarantine"))
    return rows


def _upload_list(spark, tables_dir, as_of):
    return upload_list_and_quarantine(spark, tables_dir, as_of)[0]


def fill_null_token(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The upload list with missing text written as ``None``."""
    return up.fill_null_token(_upload_list(spark, tables_dir, as_of))


def new_rows_by_key(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upload-list rows whose (fod_id, vs, uploaded) the queue lacks."""
    return q.new_rows_by_key(_upload_list(spark, tables_dir, as_of), _queue(spark, tables_dir))


def new_rows_per_column(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upload-list rows whose id, version and upload time are each unseen in the queue."""
    return q.new_rows_per_column(_upload_list(spark, tables_dir, as_of), _queue(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One new upload-list row per key, the same one on every run."""
    return q.one_row_per_key(new_rows_by_key(spark, tables_dir, as_of))


def sync_upload_queue_job(spark: SparkSession, upload_rows: DataFrame, quarantine: DataFrame, queue_path: str,
                          work_root: str, run_time: dt.datetime | None = None,
                          job: str = "sync_upload_queue", source: str = "upload feeds") -> DataFrame:
    """Append to the queue at ``queue_path`` every upload-list row it lacks, once.

    Creates the queue if missing, writes the quarantined rollups beside the
    new rows under ``work_root``, numbers appended rows after the largest
    ``gid``, and comments the queue table. Returns the appended rows (upload
    list columns). Nothing is written to the queue when no row is new, so a
    second run appends nothing.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if not path_exists(spark, queue_path):
        spark.createDataFrame([], q.QUEUE_SCHEMA).write.mode("overwrite").parquet(queue_path)
    queue = spark.read.schema(q.QUEUE_SCHEMA).parquet(queue_path)
    quarantine.write.mode("overwrite").parquet(f"{work_root}/quarantine")
    staged_path = f"{work_root}/new_rows"
    q.one_row_per_key(q.new_rows_by_key(upload_rows, queue)).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if not staged.isEmpty():
        max_gid = queue.agg(F.max("gid")).first()[0] or 0
        added = run_time.strftime("%d.%m.%Y, %H:%M:%S")
        rows = with_sequential_ids(q.queue_rows(staged, added), max_gid + 1)
        rows.select(*q.QUEUE_COLUMNS).write.mode("append").parquet(queue_path)
    register_table(spark, QUEUE_TABLE, queue_path, table_comment(job, source, run_time))
    return staged.select(*up.UPLOAD_LIST_COLUMNS)


# --------------------------------------------------------------------------- queue reports

def normalize_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored queue in upload-list shape with markers and defaults re-derived."""
    return q.normalize_queue(_queue(spark, tables_dir))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue defaults for unknown call, layer count and upload time."""
    return q.fill_defaults(_queue(spark, tables_dir))


def mark_removed_projects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Mark queue rows whose project version no feed has any more.

    Writes the queue with all its columns to ``out_path`` and returns each
    row's key, upload time and mark.
    """
    layered = _all_layer_uploads(spark, tables_dir).select(
        parse_int_key(up.bag(up.FOD_ID_KEY)).alias("fod_id"), up.bag(up.VERSION_KEY).alias("vs"))
    existing = layered.unionByName(_addresses(spark, tables_dir).select("fod_id", F.col("np_version").alias("vs")))
    marked = q.mark_removed(_queue(spark, tables_dir), existing)
    out_path = out_path or work_path(spark, "marked_queue")
    marked.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(marked.schema).parquet(out_path).select("gid", "fod_id", "vs", "uploaded", "removed")


def queue_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue keys held by two or more rows."""
    return q.duplicate_keys(_queue(spark, tables_dir))


def queue_import_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue rows per phase and import stage."""
    return q.import_backlog(_queue(spark, tables_dir))


# --------------------------------------------------------------------------- upload activity

def top_uploading_projects(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k projects with the most layer uploads (all feeds, no time filter)."""
    rows = _all_layer_uploads(spark, tables_dir).select(
        parse_int_key(up.bag(up.FOD_ID_KEY)).alias("fod_id"), up.bag(up.VERSION_KEY).alias("version"))
    per_project = rows.where(F.col("fod_id").isNotNull()).groupBy("fod_id").agg(
        F.count(F.lit(1)).alias("uploads"), F.count_distinct("version").alias("versions"))
    top = per_project.orderBy(F.desc("uploads"), F.asc("fod_id")).limit(k)
    # The window runs over the k kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("uploads"), F.asc("fod_id")))
    return top.select(rank.alias("rank"), "fod_id", "uploads", "versions")


def _activity_rows(spark, tables_dir) -> DataFrame:
    layered = _all_layer_uploads(spark, tables_dir).select(
        "feed", F.col("timestamp").alias("ts"), up.bag(up.FOD_ID_KEY).alias("project"))
    addresses = _addresses(spark, tables_dir).select(
        F.lit(up.ADDRESS_FEED).alias("feed"), F.col("created_at").alias("ts"),
        F.col("fod_id").cast("string").alias("project"))
    return layered.unionByName(addresses).where(F.col("ts").isNotNull())


def upload_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and distinct projects per feed and day."""
    rows = _activity_rows(spark, tables_dir).withColumn("day", F.to_date("ts"))
    return rows.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("uploads"),
                                           F.count_distinct("project").alias("projects"))


def approx_upload_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per feed: projects, and approximate 50/90/99th percentiles of uploads per project."""
    per_project = _all_layer_uploads(spark, tables_dir).select("feed", up.bag(up.FOD_ID_KEY).alias("p")) \
        .where(F.col("p").isNotNull()).groupBy("feed", "p").agg(F.count(F.lit(1)).alias("n"))
    qs = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_project.groupBy("feed").agg(F.count(F.lit(1)).alias("projects"), qs.alias("_q"))
    return out.select("feed", "projects", *[F.col("_q")[i].cast("long").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def project_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: first and last upload, versions, latest version and its phase."""
    layered = _all_layer_uploads(spark, tables_dir).select(
        parse_int_key(up.bag(up.FOD_ID_KEY)).alias("fod_id"), up.bag(up.VERSION_KEY).alias("version"),
        F.col("timestamp").alias("ts"))
    addresses = _addresses(spark, tables_dir).select(
        "fod_id", F.col("np_version").alias("version"), F.col("created_at").alias("ts"))
    rows = layered.unionByName(addresses).where(
        F.col("fod_id").isNotNull() & F.col("version").isNotNull() & F.col("ts").isNotNull())
    per = rows.groupBy("fod_id").agg(
        F.min("ts").alias("first_upload"), F.max("ts").alias("last_upload"),
        F.count_distinct("version").alias("versions"),
        F.max(F.struct("ts", "version")).alias("_latest"))
    return per.select("fod_id", "first_upload", "last_upload", "versions",
                      F.col("_latest.version").alias("latest_version"),
                      version_phase(F.col("_latest.version")).alias("latest_phase"))


QUARANTINE_REASONS = ("missing fod_id", "bad fod_id", "missing version", "missing time")


def upload_problems(uploads: DataFrame) -> DataFrame:
    """Layer uploads the queue sync cannot use, with the first failing check."""
    fid = up.bag(up.FOD_ID_KEY)
    reason = (
        F.when(fid.isNull(), QUARANTINE_REASONS[0])
        .when(parse_int_key(fid).isNull(), QUARANTINE_REASONS[1])
        .when(up.bag(up.VERSION_KEY).isNull(), QUARANTINE_REASONS[2])
        .when(F.col("timestamp").isNull(), QUARANTINE_REASONS[3])
    )
    return uploads.select("feed", "upload_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_bad_uploads(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Write the unusable layer uploads to a side table and return it."""
    side_table = side_table or work_path(spark, "upload_quarantine")
    upload_problems(_all_layer_uploads(spark, tables_dir)).write.mode("overwrite").parquet(side_table)
    return spark.read.parquet(side_table)


# --------------------------------------------------------------------------- project records

def project_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change in the project records, column by column, with old and new value."""
    return records.record_changes(_snapshots(spark, tables_dir))


def refresh_queue_records(spark: SparkSession, tables_dir: str, refreshed: str | None = None) -> DataFrame:
    """The project details of queued uploads after a refresh from the current records.

    The whole refreshed queue is written to ``refreshed``; the stored one stays.
    """
    queue = _queue(spark, tables_dir)
    latest = up.latest_per_key(_snapshots(spark, tables_dir).select("fid", "fod_id", *up.RECORD_COLUMNS))
    refreshed = refreshed or work_path(spark, "refreshed_queue")
    result = records.refreshed_queue(queue, latest)
    result.write.mode("overwrite").parquet(refreshed)
    return spark.read.schema(result.schema).parquet(refreshed).select(
        "gid", "fod_id", "antragsteller", "regionalschluessel", "eakte", "foerdergegenstand", "status", "eingereicht",
        "vdsl", "fttc", "ftth", "fttb", "call", "changed")
