"""Input that a production run meets sooner or later; all rows here are made up."""

import datetime as dt
import io
import zipfile

import pytest

from tidemark.operators import coverage, uploads
from tidemark.operators import history as hist
from tidemark.operators.history_store import HistoryStore
from tidemark.plans import history as history_plans
from tidemark.plans import releases
from tidemark.sources import archives, fetch, html, tables
from tidemark.streaming.uploads import UploadStreamState

CELL = ("id bigint, partitioned int, change_from string, gsm_out double, lte double, umts double, nr double, "
        "nr_dss double, nr_nsa_sa double, nr_sa double")
HEADER = "id,gsm_out,lte,umts,nr,nr_dss,nr_nsa_sa,nr_sa,geom,nr_gesamt,nr_alle"


def cells(spark, rows):
    return spark.createDataFrame([(i, state, release, value, *[0.0] * 6) for i, state, release, value in rows], CELL)


def zipped(*lines, damage=False):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("release.csv", "\r\n".join([HEADER, *lines]) + "\r\n")
    data = buffer.getvalue()
    return data.replace(b"1,1,0", b"1,1,9", 1) if damage else data  # the checksum no longer fits


def ingest_input(spark, files, marks):
    links = "".join(f'<a class="downloadLink Publication FTzip" href="/files/{name}">x</a>' for name in files)
    pages = spark.createDataFrame([("http://made.up/", 200, dt.datetime(2024, 1, 1), links)],
                                  "url string, status int, fetched_at timestamp_ntz, html string")
    found = spark.createDataFrame([(f"/landing/{name}", data) for name, data in files.items()],
                                  "path string, content binary")
    return pages, found, spark.createDataFrame(marks, "kennung int, bundesland string, data_format string, "
                                                      "last_upload string")


def test_rerun_drops_a_withdrawn_release(spark, tmp_path):
    both = cells(spark, [(1, 1, "202401", 1.0), (1, 1, "202404", 0.0)])
    history_plans.run_historize(spark, both, str(tmp_path))
    again = history_plans.run_historize(spark, both.where("change_from = '202401'"), str(tmp_path))
    assert [(r.change_from, r.actual) for r in again.collect()] == [("202401", True)]
    assert spark.table(history_plans.HISTORY_TABLE).count() == 1


def test_store_forgets_a_release_that_lost_all_rows(spark, tmp_path):
    first = cells(spark, [(1, 1, "202401", 1.0), (1, 1, "202404", 1.0)])
    conflict = cells(spark, [(1, 1, "202404", 0.0)])
    store = HistoryStore(spark, str(tmp_path), first.schema)
    store.add(first, "a")
    store.add(conflict, "b")
    want = hist.historize_cells(first.unionByName(conflict))
    assert sorted(map(tuple, store.history().collect())) == sorted(map(tuple, want.collect()))


def test_a_managed_table_is_not_replaced(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "new"))
    spark.sql("CREATE TABLE own_data USING parquet AS SELECT 1 AS a")
    try:
        with pytest.raises(ValueError, match="own_data"):
            tables.register_table(spark, "own_data", str(tmp_path / "new"))
        assert spark.table("own_data").count() == 1
    finally:
        spark.sql("DROP TABLE own_data")


def test_ingest_rejects_bad_archives_and_loads_the_rest(spark, tmp_path):
    good, word = "1,1,0,0,0,0,0,0,POINT,1,1", "1,n/a,0,0,0,0,0,0,POINT,1,1"
    files = {"202410_Versorgung_Nordmark-Ost.zip": zipped(good, "2,1,0,0,0,0,0,0,,,"),
             "202410_Versorgung_Sued.zip": zipped(good, damage=True),
             "202410_Versorgung_West.zip": zipped(word)}
    given = ingest_input(spark, files, [(1, "Ost", ".zip", None), (2, "Nordmark-Ost", ".zip", None),
                                        (3, "Sued", ".zip", None), (4, "West", ".zip", None)])
    paths = releases.ingest_releases_job(spark, *given, str(tmp_path / "d"), str(tmp_path / "m"), str(tmp_path / "w"))
    loaded = releases.read_deliveries(spark, paths["deliveries"]).select("partitioned", "id").collect()
    assert sorted(map(tuple, loaded)) == [(1, 1), (1, 2), (2, 1), (2, 2)]  # the name fits two states
    rejected = spark.read.parquet(str(tmp_path / "w" / "rejected_archives")).select("kennung", "error").collect()
    assert sorted(r.kennung for r in rejected) == [3, 4] and all(r.error for r in rejected)
    marks = dict(spark.read.parquet(paths["marks"]).select("kennung", "last_upload").collect())
    assert marks == {1: "202410", 2: "202410", 3: None, 4: None}
    # The next run goes on from these marks and finds nothing new to load from the good archive.
    again = releases.ingest_releases_job(spark, *given[:2], spark.read.parquet(paths["marks"]), str(tmp_path / "d"),
                                         str(tmp_path / "m"), str(tmp_path / "w2"))
    assert spark.read.parquet(again["loaded"]).count() == 0
    assert releases.read_deliveries(spark, paths["deliveries"]).count() == 4


def test_first_ingest_without_anything_new(spark, tmp_path):
    given = ingest_input(spark, {"202401_Versorgung_Ost.zip": zipped("1,1,0,0,0,0,0,0,,,")},
                         [(1, "Ost", ".zip", "202404")])
    paths = releases.ingest_releases_job(spark, *given, str(tmp_path / "d"), str(tmp_path / "m"), str(tmp_path / "w"))
    assert releases.read_deliveries(spark, paths["deliveries"]).count() == 0


def test_stream_state_of_old_uploads_only(spark, tmp_path):
    state = UploadStreamState(spark, str(tmp_path), "2025-01-01 00:00:00")
    rows = spark.createDataFrame([("plan", "1", "101", "a", dt.datetime(2024, 2, 1))],
                                 "feed string, fid string, vs string, layer string, ts timestamp_ntz")
    keys = state.add_batch(rows, "00000000")
    assert keys.count() == 0 and state.rollups(keys).count() == 0 and state.activity().count() == 1


def test_anchor_without_address_keeps_its_place(spark):
    page = '<a class="x">none</a><a class="x" href="b.zip">b</a>'
    pages = spark.createDataFrame([("u", 200, page)], "url string, status int, html string")
    assert sorted((r.position, r.href) for r in html.extract_links(pages, "x").collect()) == [(1, None), (2, "b.zip")]


def test_codes_with_a_letter_are_no_numbers(spark):
    data = zipped("1,12d,1.5,.5,1e3,0,0,0,,,")
    lines = archives.member_lines(spark.createDataFrame([("p", data)], "path string, content binary"))
    headers, fields, _ = archives.split_members(lines)
    kinds = dict(archives.infer_types(fields, headers).select("column_name", "type").collect())
    assert (kinds["gsm_out"], kinds["lte"], kinds["umts"], kinds["nr"]) == ("string", "double", "double", "double")


def test_release_without_ids_counts_none(spark):
    got = coverage.approx_distinct_cells(cells(spark, [(None, 1, "202401", 1.0), (1, 2, "202401", 1.0)])).collect()
    assert sorted((r.partitioned, r.distinct_ids_est) for r in got) == [(1, 0.0), (2, 1.0)]


def test_latest_record_whatever_the_column_order(spark):
    rows = spark.createDataFrame([("z", 1, 7), ("a", 2, 7)], "status string, fid bigint, fod_id int")
    assert uploads.latest_per_key(rows).collect()[0].status == "a"


def test_malformed_address_is_an_outcome():
    assert fetch._fetch_one("http://x:abc/", 1.0)[1] is None
