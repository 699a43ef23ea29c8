"""Queries without SQL against plain-Python versions over the given tables."""

import csv
import io
import os
import zipfile
from html.parser import HTMLParser

import pytest

from tidemark.plans import releases as pr
from tidemark.plans import uploads as pu
from tidemark.session import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _members(spark, tables):
    out = []
    for r in read_table(spark, tables, "release_archives").collect():
        with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
            for info in z.infolist():
                if "/" not in info.filename and info.filename.endswith(".csv"):
                    out.append((r["path"], info.filename, z.read(info).decode("utf-8-sig")))
    return out


def test_zip_csv_scan(spark, tables):
    expected = []
    for path, member, text in _members(spark, tables):
        lines = text.split("\n")
        if lines[-1] == "":
            lines.pop()
        expected += [(path, member, i, ln.rstrip("\r")) for i, ln in enumerate(lines) if i > 0]
    got = [tuple(r) for r in pr.zip_csv_scan(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_csv_load(spark, tables):
    numeric = ["gsm_out", "lte", "umts", "nr", "nr_dss", "nr_nsa_sa", "nr_sa"]
    expected = []
    for path, _, text in _members(spark, tables):
        rows = list(csv.reader(io.StringIO(text)))
        header, data = rows[0], rows[1:]
        raw_lines = text.split("\r\n")[1:]
        for fields, raw in zip(data, raw_lines):
            rec = dict(zip(header, fields))
            # A quoted empty geometry stays an empty string; an unquoted one is NULL.
            geom = rec.get("geom")
            if geom == "" and '""' not in raw:
                geom = None
            num = {c: (float(rec[c]) if rec.get(c, "") != "" else None) for c in numeric + ["nr_gesamt", "nr_alle"]}
            expected.append((path, int(rec["id"]) if rec["id"] else None, *[num[c] for c in numeric], geom,
                             num["nr_gesamt"], num["nr_alle"]))
    got = [tuple(r) for r in pr.csv_load(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _infer(values):
    present = [v for v in values if v != ""]
    def is_int(v):
        s = v[1:] if v[:1] in "+-" else v
        return s.isdigit() and -2**63 <= int(v) < 2**63
    def is_num(v):
        try:
            float(v)
            return True
        except ValueError:
            return False
    if len(present) == len(values) and all(is_int(v) for v in values):
        return "bigint"
    if all(is_num(v) for v in present):
        return "double"
    if len(present) == len(values) and all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    return "string"


def test_infer_csv_schema(spark, tables):
    expected = set()
    for path, member, text in _members(spark, tables):
        rows = list(csv.reader(io.StringIO(text)))
        header, data = rows[0], rows[1:]
        for i, name in enumerate(header):
            expected.add((path, member, i + 1, name, _infer([r[i] if i < len(r) else "" for r in data])))
    got = {tuple(r) for r in pr.infer_csv_schema(spark, tables).collect()}
    assert got == expected


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found = []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a" and d.get("class") == "downloadLink Publication FTzip" and d.get("href") is not None:
            self.found.append(d["href"])


def test_extract_links_and_decisions(spark, tables):
    links = []
    for r in read_table(spark, tables, "listing_pages").collect():
        if r["status"] == 200 and r["html"] is not None:
            p = _Anchors()
            p.feed(r["html"])
            links += [(r["url"], i + 1, h) for i, h in enumerate(p.found)]
    assert sorted(tuple(r) for r in pr.extract_links(spark, tables).collect()) == sorted(links)
    marks = [r.asDict() for r in read_table(spark, tables, "state_marks").collect()]
    expected = set()
    for url, pos, href in links:
        release = href.rsplit("/", 1)[-1].split("_", 1)[0]
        for m in marks:
            if m["bundesland"] + m["data_format"] in href:
                load = m["last_upload"] is None or release > m["last_upload"]
                expected.add((url, pos, m["kennung"], href, release, "load" if load else "skip"))
    assert {tuple(r) for r in pr.pending_downloads(spark, tables).collect()} == expected


def test_dedup_and_sync_keys(spark, tables, tmp_path):
    new = pu.new_rows_by_key(spark, tables)
    dedup = pu.dedup_by_key(spark, tables)
    keys = {(r["fod_id"], r["vs"], r["uploaded"]) for r in new.collect()}
    dkeys = [(r["fod_id"], r["vs"], r["uploaded"]) for r in dedup.collect()]
    assert len(dkeys) == len(set(dkeys)) and set(dkeys) == keys
    assert dedup.exceptAll(new).count() == 0
    queue = str(tmp_path / "queue")
    read_table(spark, tables, "upload_queue").write.parquet(queue)
    rows, bad = pu.upload_list_and_quarantine(spark, tables)
    added = pu.sync_upload_queue_job(spark, rows, bad, queue, str(tmp_path / "run"))
    assert {(r["fod_id"], r["vs"], r["uploaded"]) for r in added.collect()} == keys
    gids = [r["gid"] for r in spark.read.parquet(queue).collect()]
    assert len(gids) == len(set(gids))
