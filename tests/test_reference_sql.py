"""Library jobs against their reference SQL (DuckDB over the same tables)."""

import os

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from tidemark.plans import history as ph
from tidemark.plans import reference_sql
from tidemark.plans import releases as pr
from tidemark.plans import uploads as pu

JOBS = {
    "historize_stale_actual": ph.historize_stale_actual,
    "historize_shared_calendar": ph.historize_shared_calendar,
    "change_audit": ph.change_audit,
    "release_slice": ph.release_slice,
    "normalize_flags": ph.normalize_flags,
    "drop_excluded_columns": ph.drop_excluded_columns,
    "release_to_date": ph.release_to_date,
    "open_end_date": ph.open_end_date_per_release,
    "validity_intervals": ph.validity_intervals,
    "open_releases": ph.open_releases,
    "last_n_releases": ph.last_n_releases,
    "pending_release_gate": ph.pending_release_gate,
    "compare_releases": ph.compare_releases,
    "one_sided_keys": ph.one_sided_keys,
    "mark_changed": ph.mark_changed,
    "mark_new_ids": ph.mark_new_ids,
    "promote_current": ph.promote_current,
    "retire_previous": ph.retire_previous,
    "coverage_by_state": ph.coverage_by_state,
    "coverage_change_summary": ph.coverage_change_summary,
    "release_quality_report": ph.release_quality_report,
    "cell_presence_history": ph.cell_presence_history,
    "coverage_spells": ph.coverage_spells,
    "national_coverage_trend": ph.national_coverage_trend,
    "release_diff_export": ph.release_diff_export,
    "historize_stepwise": ph.historize_stepwise,
    "map_attributes": pu.map_attributes,
    "recent_window_filter": pu.recent_window_filter,
    "exclude_versions": pu.exclude_versions,
    "format_upload_time": pu.format_upload_times,
    "key_casts": pu.key_casts,
    "version_phase": pu.version_phases,
    "technology_flags": pu.technology_flags,
    "rollup_layered_uploads": pu.rollup_layered_uploads,
    "rollup_address_uploads": pu.rollup_address_uploads,
    "union_feeds": pu.union_feeds,
    "drop_undated": pu.drop_undated,
    "latest_per_key": pu.latest_per_key,
    "enrich_with_latest": pu.enrich_with_latest,
    "build_upload_list": pu.build_upload_list,
    "fill_null_token": pu.fill_null_token,
    "new_rows_by_key": pu.new_rows_by_key,
    "new_rows_per_column": pu.new_rows_per_column,
    "normalize_queue": pu.normalize_queue,
    "fill_defaults": pu.fill_defaults,
    "mark_removed_projects": pu.mark_removed_projects,
    "project_record_changes": pu.project_record_changes,
    "refresh_queue_records": pu.refresh_queue_records,
    "coverage_map_tiles": ph.coverage_map_tiles,
    "queue_duplicates_report": pu.queue_duplicates_report,
    "queue_import_backlog": pu.queue_import_backlog,
    "top_uploading_projects": pu.top_uploading_projects,
    "upload_activity_daily": pu.upload_activity_daily,
    "project_version_history": pu.project_version_history,
    "quarantine_bad_uploads": pu.quarantine_bad_uploads,
    "ordered_sources": pr.ordered_sources,
}
SQL_NAME = {"historize_stepwise": "historize"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    assert_same(JOBS[name](spark, tables), tables, reference_sql(SQL_NAME.get(name, name)))


def test_approx_distinct_cells(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    est = ph.approx_distinct_cells(spark, tables)
    exact = spark.read.parquet(os.path.join(tables, "release_cells.parquet")).where("id is not null") \
        .groupBy("partitioned", "change_from").agg(F.count_distinct("id").alias("n"))
    for r in est.join(exact, ["partitioned", "change_from"]).collect():
        if r["n"] < 100:
            assert r["distinct_ids_est"] == r["n"]
        assert abs(r["distinct_ids_est"] - r["n"]) <= 0.05 * r["n"]


def test_approx_upload_quantiles(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r["feed"]: r for r in pu.approx_upload_quantiles(spark, tables).collect()}
    for feed, table in (("plan", "plan_uploads"), ("funding", "funding_uploads"), ("proof", "proof_uploads")):
        counts = sorted(r[0] for r in spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
                        .where(F.col("properties")["fod_id"].isNotNull())
                        .groupBy(F.col("properties")["fod_id"]).count().select("count").collect())
        n = len(counts)
        assert got[feed]["projects"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, c in enumerate(counts) if c == got[feed][col]]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1
