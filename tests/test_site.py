"""From web addresses to the history; the site and its archives are made up for the tests."""

import io
import zipfile

from helpers import canon
from tidemark.functions.flags import TRACKED_FLAGS
from tidemark.operators.history import HISTORY_COLUMNS, historize_cells
from tidemark.operators.history_store import HistoryStore
from tidemark.plans.monthly import stored_marks, update_from_site
from tidemark.plans.site import fetch_and_report, judged_links
from tidemark.sources.archives import member_lines
from tidemark.sources.fetch import recorded_answers

HEADER = ",".join(["id", *TRACKED_FLAGS])
CELLS = f"partitioned int, change_from string, id bigint, {', '.join(f'{c} double' for c in TRACKED_FLAGS)}, geom string"


def zipped(*lines, header=HEADER, name="release.csv", kind=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", kind) as archive:
        archive.writestr(name, "\n".join([header, *lines]))
        archive.writestr("notes.txt", "not a table")
    return buffer.getvalue()


ROW = "1,1,0,,0.9999999,0,0,0"
GOOD = zipped(ROW, ROW, "2,0,1,0,0,0,0,0")
FILES = {  # file name: status, body, outcome with reason and rows for each state
    "202404_Data_Ost.zip": (200, GOOD, {(1, "loaded", None, 3)}),
    "202401_Data_Ost.zip": (200, GOOD, {(1, "skipped", None, 0)}),
    "202404_Data_Nord-Ost.zip": (200, GOOD, {(1, "loaded", None, 3), (2, "loaded", None, 3)}),
    "202404_Data_ost.zip": (200, GOOD, {(None, "no state", None, 0)}),
    "202407_Data_Sued.zip": (404, b"<p>gone</p>", {(3, "rejected", "not fetched", 0)}),
    "202408_Data_Sued.zip": (None, None, {(3, "rejected", "not fetched", 0)}),
    "202409_Data_Sued.zip": (200, None, {(3, "rejected", "not fetched", 0)}),
    "202410_Data_Sued.zip": (200, b"<p>busy</p>", {(3, "rejected", "damaged", 0)}),
    "202411_Data_Sued.zip": (200, GOOD[:-30], {(3, "rejected", "damaged", 0)}),
    "202412_Data_Sued.zip": (200, zipped(ROW, kind=zipfile.ZIP_STORED).replace(b"\n1,1", b"\n1,0"),
                             {(3, "rejected", "damaged", 0)}),
    "202501_Data_Sued.zip": (200, zipped(ROW, name="old/release.csv"), {(3, "rejected", "no csv", 0)}),
    "202502_Data_Sued.zip": (200, zipped(ROW + ",1", header=HEADER + ",nr_new"), {(3, "rejected", "columns", 0)}),
    "202503_Data_Sued.zip": (200, zipped("1,1", header="id,lte"), {(3, "rejected", "columns", 0)}),
    "202504_Data_Sued.zip": (200, zipped("1,12d,0,0,0,0,0,0"), {(3, "rejected", "value", 0)}),
    "202505_Data_Sued.zip": (200, zipped("99999999999999999999,1,0,0,0,0,0,0"), {(3, "rejected", "value", 0)}),
    "202506_Data_Sued.zip": (200, zipped(), {(3, "loaded", None, 0)}),
}
MARKS = [(1, "Ost", ".zip", "202401"), (2, "Nord-Ost", ".zip", None), (3, "Sued", ".zip", None)]


def site(spark, files=FILES):
    link = '<a class="downloadLink Publication FTzip" href="{}">x</a>'.format
    page = "".join(map(link, files)) + '<a class="downloadLink Publication FTzip">no address</a>'
    rows = [("start", True, 200, (page + link("http://x:port/")).encode() + b"\xff"),
            ("again", True, 200, link("202404_Data_Ost.zip").encode()), ("broken", True, 503, link("never").encode()),
            ("silent", True, None, None), ("other", False, 200, link("never").encode())]
    rows += [(name, False, status, body) for name, (status, body, _) in files.items()]
    responses = spark.createDataFrame(rows, "url string, is_start boolean, status int, body binary")
    return responses.where("is_start").select("url"), recorded_answers(responses)


def marks(spark):
    return spark.createDataFrame(MARKS, "kennung int, bundesland string, data_format string, last_upload string")


def test_every_address_is_asked_once(spark, tmp_path):
    got = {row.url: row for row in fetch_and_report(*site(spark), str(tmp_path)).collect()}
    assert set(got) == {*FILES, "http://x:port/", "start", "again", "broken", "silent"}
    assert {url for url, row in got.items() if row.kind == "page"} == {"start", "again", "broken", "silent"}
    assert all(row.fetched_at for row in got.values())
    assert got["202407_Data_Sued.zip"].content == b"<p>gone</p>" and got["http://x:port/"].status is None
    failed = spark.read.parquet(str(tmp_path / "failed_pages")).collect()
    assert sorted((row.url, row.status) for row in failed) == [("broken", 503), ("silent", 0)]
    assert spark.read.parquet(str(tmp_path / "release_archives")).count() == 13


def test_every_archive_has_its_outcome(spark, tmp_path):
    fetched = fetch_and_report(*site(spark), str(tmp_path))
    outcomes, rows = judged_links(fetched, marks(spark), str(tmp_path / "load"))
    got = {(row.href, row.kennung, row.outcome, row.reason, row.rows) for row in outcomes.collect()}
    want = {(name, *outcome) for name, (_, _, own) in FILES.items() for outcome in own}
    assert got == want | {("http://x:port/", None, "no state", None, 0)}
    assert rows.count() == 9
    assert rows.where("partitioned = 2 and id = 1").first()["nr"] == 0.9999999


def test_monthly_run_from_the_site(spark, tmp_path):
    def cells(*rows):
        return spark.createDataFrame([(*row[:3], *[float(flag) for flag in row[3]], row[4]) for row in rows], CELLS)

    before = cells((2, "202401", 1, "1000000", "a"), (2, "202404", 1, "0000000", "a"), (2, "202407", 1, "1000000", "b"))
    store = HistoryStore(spark, str(tmp_path / "store"), before.schema)
    store.add(before, "before")
    files = {name: FILES[name] for name in ("202404_Data_Nord-Ost.zip", "202504_Data_Sued.zip")}
    run = (*site(spark, files), marks(spark), store, str(tmp_path))
    assert update_from_site(*run) == [(1, "202404"), (2, "202404"), (2, "202407")]
    new = [(1, "1001000", None), (2, "0100000", None)]
    after = before.where("change_from != '202404'").unionByName(
        cells(*[(state, "202404", i, flags, geom) for state in (1, 2) for i, flags, geom in new]))

    def coded(df):
        return canon(tuple(row) for row in df.select("partitioned", "change_from", "id", *HISTORY_COLUMNS[-4:]).collect())

    assert coded(store.history()) == coded(historize_cells(after))
    advanced = dict(stored_marks(spark, str(tmp_path), run[2]).select("kennung", "last_upload").collect())
    assert advanced == {1: "202404", 2: "202404", 3: None}
    assert update_from_site(*run) == [] and coded(store.history()) == coded(historize_cells(after))


def test_members_are_read_by_tasks_of_their_own(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i in range(10):
            archive.writestr(f"{i}.csv", "a\r\n" + f"{i}\r\n" * (i + 1), [zipfile.ZIP_STORED, zipfile.ZIP_BZIP2, 8][i % 3])
        archive.writestr("empty.csv", "")
    archives = spark.createDataFrame([("x", buffer.getvalue())], "path string, content binary")
    lines = member_lines(archives)
    assert lines.where("line_no > 0").groupBy("member").count().agg({"count": "sum"}).first()[0] == 55
    assert sorted(tuple(row) for row in lines.where("member = '3.csv'").select("line_no", "line").collect()) == [
        (0, "a"), (1, "3"), (2, "3"), (3, "3"), (4, "3")]
    assert [tuple(row) for row in lines.where("member = 'empty.csv'").collect()] == [("x", "empty.csv", 0, "")]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(path") >= 2 and "member" in plan
