import pytest

from tidemark.sources import fetch
from tidemark.sources import html
from tidemark.sources.tables import align_columns, union_matching_tables


def test_fetch_file_urls_and_extract(spark, tmp_path):
    page = tmp_path / "page.html"
    # A made-up download page for the test.
    page.write_text('<a class="downloadLink Publication FTzip" href="/dl/202404_Data_X.zip">x</a>')
    urls = spark.createDataFrame([(page.as_uri(),), ((tmp_path / "missing.html").as_uri(),)], "url string")
    got = {r["url"]: r for r in fetch.fetch_urls(urls, partitions=2).collect()}
    ok, missing = got[page.as_uri()], got[(tmp_path / "missing.html").as_uri()]
    assert ok["status"] == 200 and ok["error"] is None and ok["content"].startswith(b"<a")
    assert missing["status"] is None and missing["error"]
    links = html.extract_links(fetch.as_pages(fetch.fetch_urls(urls)))
    assert [r["href"] for r in links.collect()] == ["/dl/202404_Data_X.zip"]


def test_union_matching_tables(spark):
    spark.createDataFrame([(1, "a")], "id int, v string").createOrReplaceTempView("cov_state_one")
    spark.createDataFrame([(2, "b", 1.0)], "id int, v string, w double").createOrReplaceTempView("COV_state_two")
    spark.createDataFrame([(3, "c")], "id int, v string").createOrReplaceTempView("cov_state_old")
    out = union_matching_tables(spark, r"^cov_state_", r"_old$")
    rows = sorted((r["id"], r["source_table"].lower(), r["w"]) for r in out.collect())
    assert rows == [(1, "cov_state_one", None), (2, "cov_state_two", 1.0)]


def test_align_columns(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert align_columns(df, "fod_id, vs").columns == ["fod_id", "vs"]
    with pytest.raises(ValueError):
        align_columns(df, "only_one")


def test_range_predicates_cover_every_row_once(spark):
    from tidemark.sources.jdbc import range_predicates, read_frame_in_ranges

    # Made-up ids with NULLs, border values and duplicates.
    ids = [None, -5, 0, 1, 2, 3, 3, 10, 11, 99, 100, None]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "fid bigint, v string")
    for n in (1, 2, 3, 4, 7, 50):
        out = read_frame_in_ranges(df, "fid", n)
        assert sorted(map(repr, out.collect())) == sorted(map(repr, df.collect()))
        assert len(range_predicates("fid", -5, 100, n)) == max(1, min(n, 106))
    assert range_predicates("fid", None, None, 4) == ["1 = 1"]
    assert range_predicates("fid", 7, 7, 4) == ["1 = 1"]


def test_ranges_hold_equal_shares_despite_gaps(spark):
    import duckdb

    from tidemark.sources.jdbc import cut_predicates, frame_predicates, quantile_query

    # Made-up ids: most lie close together, a few far off, some are missing.
    ids = [*range(1000), *range(10**6, 10**6 + 200, 10), 10**9, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "fid bigint")
    database = duckdb.connect()
    database.execute("CREATE TABLE records (fid BIGINT)")
    database.executemany("INSERT INTO records VALUES (?)", [(i,) for i in ids])
    cuts = sorted(cut for (cut,) in database.execute(quantile_query("records", "fid", 8)).fetchall())[1:]
    for predicates in (frame_predicates(df, "fid", 8), [p.replace('"', "`") for p in cut_predicates("fid", cuts)]):
        sizes = [df.where(p).count() for p in predicates]
        assert len(sizes) == 8 and sum(sizes) == len(ids) and max(sizes) <= 2 * len(ids) / 8
