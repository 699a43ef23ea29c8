"""Properties of the jobs over the given tables: reruns, partitioning, validity, plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.plans import history as ph
from tidemark.plans import releases as pr
from tidemark.session import read_table


@pytest.fixture(scope="module")
def cells(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "release_cells")


def test_validity_has_no_gap_or_overlap(cells):
    rows = hist.validity_intervals(hist.release_calendar(cells)).orderBy("partitioned", "change_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a["partitioned"] == b["partitioned"]:
            assert a["valid_to"] + dt.timedelta(days=1) == b["valid_from"]
        else:
            assert a["valid_to"].year == 9999


def test_partitioning_does_not_change_history(cells):
    one = hist.historize_cells(cells.repartition(1))
    many = hist.historize_cells(cells.repartition(7, "geom"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_history_plan_stays_in_the_jvm_and_windows_by_cell(cells):
    plan = hist.historize_cells(cells)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        # Table rows are only windowed per cell; calendar windows are per state.
        assert "partitioned" in line


def test_historize_rerun_gives_the_same_table(spark, cells, tmp_path):
    first = ph.run_historize(spark, cells, str(tmp_path / "run")).collect()
    second = ph.run_historize(spark, cells, str(tmp_path / "run"))
    assert second.count() == len(first)
    assert second.exceptAll(spark.createDataFrame(first, second.schema)).count() == 0
    catalog = spark.read.parquet(str(tmp_path / "run" / "metadata"))
    assert catalog.count() == 2 and catalog.select("row_count").distinct().count() == 1
    assert "historize" in spark.sql("DESCRIBE TABLE EXTENDED coverage_history").where(
        "col_name = 'Comment'").first()["data_type"]


def test_ingest_rerun_neither_duplicates_nor_moves_marks_back(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    pages, archives, marks = (read_table(spark, tables, t) for t in ("listing_pages", "release_archives",
                                                                      "state_marks"))
    root = str(tmp_path)
    pr.ingest_releases_job(spark, pages, archives, marks, f"{root}/deliveries", f"{root}/marks1", f"{root}/w1")
    once = pr.read_deliveries(spark, f"{root}/deliveries").count()
    new_marks = spark.read.parquet(f"{root}/marks1")
    pr.ingest_releases_job(spark, pages, archives, new_marks, f"{root}/deliveries", f"{root}/marks2", f"{root}/w2")
    assert pr.read_deliveries(spark, f"{root}/deliveries").count() == once
    before = {r["kennung"]: r["last_upload"] for r in marks.collect()}
    after = {r["kennung"]: r["last_upload"] for r in spark.read.parquet(f"{root}/marks2").collect()}
    for k, old in before.items():
        assert old is None or (after[k] is not None and after[k] >= old)
    rejected = spark.read.parquet(f"{root}/w1/rejected_archives")
    assert rejected.count() > 0 and rejected.where(F.size("extra_columns") == 0).count() == 0


def test_building_a_report_runs_no_job(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (ph.compare_releases, ph.change_audit, ph.cell_presence_history, ph.coverage_spells):
        spark.sparkContext.setJobGroup(job.__name__, "building only")
        result = job(spark, tables)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
        # Reading a file's schema may take a job; the tables themselves are not read.
        assert len(jobs) <= 2 and "broadcast" not in result._jdf.queryExecution().analyzed().toString().lower()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_upload_plans_push_filters_and_prune_columns(spark, data_root):
    from tidemark.plans import uploads as pu

    tables = os.path.join(data_root, "sf0.001")
    plan = pu.new_rows_by_key(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(timestamp,2024-12-01T00:00)") == 3
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "upload_queue" in line]
    assert scans and all("ReadSchema: struct<fod_id:int,vs:string,uploaded:string>" in s for s in scans)


def test_quality_report_writes_quarantine(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    report = ph.release_quality_report(spark, tables, side_table=str(tmp_path / "q"))
    side = spark.read.parquet(str(tmp_path / "q"))
    null_ids = report.agg(F.sum("null_ids")).first()[0]
    assert side.where("reason = 'null id'").count() == null_ids
    conflicting = report.agg(F.sum("conflicting_ids")).first()[0]
    assert side.where("reason = 'conflicting rows'").select("partitioned", "change_from", "id").distinct() \
        .count() == conflicting


def test_catalog_record_fields(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rec = ph.release_catalog_entry(spark, tables).first()
    cells = read_table(spark, tables, "release_cells")
    assert rec["table_name"] == "coverage_history"
    assert rec["row_count"] == cells.count()
    assert rec["first_release"] == cells.agg(F.min("change_from")).first()[0]
    assert rec["last_release"] == cells.agg(F.max("change_from")).first()[0]
    assert rec["states"] == cells.select("partitioned").distinct().count()
    assert (rec["source_kind"], rec["license"], rec["job_kind"]) == ("Webseite", "Eingeschränkte Nutzung",
                                                                     "scheduler")
