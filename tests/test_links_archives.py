import io
import zipfile

from tidemark.operators import links as lk
from tidemark.sources import archives as ar
from tidemark.sources import html

# A made-up download page for the test: anchors of several classes and a
# state name in the wrong case.
PAGE = (
    '<html><body><a class="downloadLink Publication FTzip" href="/dl/202404_Data_Sachsen.zip">a</a>'
    '<a class="downloadLink Publication FTpdf" href="/dl/202404_Method.pdf">b</a>'
    '<a class="Publication downloadLink FTzip" href="/dl/wrong_order.zip">c</a>'
    '<a class="downloadLink Publication FTzip" href="/dl/202404_Data_Sachsen-Anhalt.zip">d</a>'
    '<a class="downloadLink Publication FTzip" href="/dl/202310_Data_Sachsen.zip">e</a>'
    '<a class="downloadLink Publication FTzip" href="/dl/202404_Data_Niedersachsen.zip">f</a>'
    '<a class="downloadLink Publication FTzip" href="/dl/202404_Data_sachsen.zip">g</a></body></html>'
)


def test_extract_and_match(spark):
    pages = spark.createDataFrame([("p1", 200, PAGE), ("p2", 404, None), ("p3", 200, "<p>no links</p>")],
                                  "url string, status int, html string")
    links = html.extract_links(pages)
    assert [(r["position"], r["href"]) for r in links.orderBy("position").collect()][:2] == [
        (1, "/dl/202404_Data_Sachsen.zip"), (2, "/dl/202404_Data_Sachsen-Anhalt.zip")]
    assert [r["url"] for r in html.pages_without_links(pages.withColumn("fetched_at", pages.url)).collect()] == ["p3"]
    marks = spark.createDataFrame([(1, "Sachsen", ".zip", "202401"), (2, "Sachsen-Anhalt", ".zip", "202404")],
                                  "kennung int, bundesland string, data_format string, last_upload string")
    matched = lk.match_links_to_states(links, marks)
    got = {(r["href"].rsplit("/", 1)[1], r["kennung"]) for r in matched.collect()}
    # Niedersachsen contains "sachsen" only in lower case; "Sachsen.zip" is not in "Sachsen-Anhalt.zip".
    assert got == {("202404_Data_Sachsen.zip", 1), ("202404_Data_Sachsen-Anhalt.zip", 2),
                   ("202310_Data_Sachsen.zip", 1)}
    newer = {(r["href"].rsplit("/", 1)[1], r["decision"]) for r in lk.pending_downloads(matched).collect()}
    assert newer == {("202404_Data_Sachsen.zip", "load"), ("202404_Data_Sachsen-Anhalt.zip", "skip"),
                     ("202310_Data_Sachsen.zip", "skip")}
    differs = {(r["href"].rsplit("/", 1)[1], r["decision"])
               for r in lk.pending_downloads(matched, lk.MODE_DIFFERS).collect()}
    assert ("202310_Data_Sachsen.zip", "load") in differs
    assert lk.unmatched_links(links, marks).count() == 2


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_zip_round_trip_and_types(spark):
    # Made-up release files for the test, with empty fields quoted and unquoted.
    good = "id,gsm_out,lte,umts,nr,nr_dss,nr_nsa_sa,nr_sa,geom,nr_gesamt,nr_alle\r\n" \
           '1,1,0,,0,0,0,0,"POLYGON((0 0, 1 1))",1,1\r\n2,0,1,0,0,0,0,0,"",,0\r\n3,0,1,0,0,0,0,0,,0,0\r\n'
    extra = "id,gsm_out,lte,umts,nr,nr_dss,nr_nsa_sa,nr_sa,geom,nr_gesamt,nr_alle,nr_mmw\r\n" \
            "4,1,1,1,1,1,1,1,x,1,1,1\r\n"
    archives = spark.createDataFrame([
        ("f/a.zip", _zip({"a.csv": good, "docs/b.csv": "x\n1\n", "readme.txt": "hi"})),
        ("f/b.zip", _zip({"b.csv": extra})),
    ], "path string, content binary")
    lines = ar.member_lines(archives)
    assert lines.where("line_no > 0").count() == 4
    headers, data, _ = ar.split_members(lines)
    rows = {r["id"]: r for r in ar.typed_rows(data, headers).collect()}
    assert rows[1]["umts"] is None and rows[1]["geom"] == "POLYGON((0 0, 1 1))"
    assert rows[2]["geom"] == "" and rows[2]["nr_gesamt"] is None
    assert rows[3]["geom"] is None
    assert [r["path"] for r in ar.unexpected_columns(headers).collect()] == ["f/b.zip"]
    types = {(r["path"], r["column_name"]): r["type"] for r in ar.infer_types(data, headers).collect()}
    # A made-up broken archive and a Latin-1 file are handled per archive.
    more = spark.createDataFrame([("f/broken.zip", b"not a zip"),
                                  ("f/latin.zip", _zip({"l.csv": "id,geom\r\n5,Stra\xdfe\r\n".encode("latin-1")}))],
                                 "path string, content binary")
    more_lines = ar.member_lines(more)
    assert [r["path"] for r in ar.unreadable_archives(more_lines).collect()] == ["f/broken.zip"]
    h2, d2, _ = ar.split_members(more_lines)
    latin = ar.typed_rows(d2, h2).first()
    assert latin["id"] == 5 and latin["geom"] == "Stra\xdfe"
    assert types[("f/a.zip", "id")] == "bigint"
    assert types[("f/a.zip", "umts")] == "double"
    assert types[("f/a.zip", "geom")] == "string"
    assert types[("f/b.zip", "nr_mmw")] == "bigint"


def test_page_anchor_links_against_brute_force(spark, data_root):
    import os
    from html.parser import HTMLParser

    from tidemark.plans.releases import page_anchor_links

    tables = os.path.join(data_root, "odd")

    class Hrefs(HTMLParser):
        def __init__(self):
            super().__init__()
            self.found = []

        def handle_starttag(self, tag, attrs):
            d = dict(attrs)
            if tag == "a" and d.get("href") is not None:
                self.found.append(d["href"])

    expected = []
    for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).collect():
        if r["html"] is None:
            continue
        p = Hrefs()
        p.feed(r["html"])
        expected += [(r["page_id"], i + 1, h) for i, h in enumerate(p.found)]
    got = [(r["page_id"], r["position"], r["href"]) for r in page_anchor_links(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert got


def test_matching_is_an_equi_join_with_edge_cases(spark):
    # Made-up links and states for the test.
    links = spark.createDataFrame([
        ("u", 1, "Ost.zip"),                       # name at the very start
        ("u", 2, "/a/Nordmark.zip/b/Nordmark.zip"),  # the format twice
        ("u", 3, "/a/X_Nordmark-Ost.zip"),
        ("u", 4, "/a/Nordmark.pdf"),               # another format
    ], "url string, position int, href string")
    marks = spark.createDataFrame([(1, "Nordmark", ".zip", None), (2, "Nordmark-Ost", ".zip", None),
                                   (3, "Ost", ".zip", None), (4, "Nordmark", ".pdf", None)],
                                  "kennung int, bundesland string, data_format string, last_upload string")
    matched = lk.match_links_to_states(links, marks)
    got = sorted((r["position"], r["kennung"]) for r in matched.collect())
    expected = sorted((p, k) for p, h in ((1, "Ost.zip"), (2, "/a/Nordmark.zip/b/Nordmark.zip"),
                                          (3, "/a/X_Nordmark-Ost.zip"), (4, "/a/Nordmark.pdf"))
                      for k, b, f in ((1, "Nordmark", ".zip"), (2, "Nordmark-Ost", ".zip"), (3, "Ost", ".zip"),
                                      (4, "Nordmark", ".pdf")) if b + f in h)
    assert got == expected
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
