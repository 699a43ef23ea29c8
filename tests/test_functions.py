import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import (
    dataset_name,
    day_before,
    first_day,
    format_upload_time,
    open_end_date,
    parse_int_key,
    release_label,
    technology_marker_columns,
    version_phase,
)
from tidemark.functions.flags import normalized_flag
from tidemark.functions.uploads import fill_default_call, fill_default_lyrcount


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_version_phase(spark):
    cases = {"1": "1 Antragstellung", "101": "1 Antragstellung", "210": "2 Planung", "325": "3 Zwischennachweis",
             "531": "4 Verwendungsnachweis", "140": None, "": None, None: None, " 1": "2 Planung"}
    for v, want in cases.items():
        assert _one(spark, version_phase("v"), v, "v string") == want, v


def test_technology_markers(spark):
    df = spark.createDataFrame([("Vectoring, FTTC", 5), ("FTTH/B", 5), (None, 999999), (None, 1000000),
                                (" ftth ", 5), ("fttb", None)], "t string, id int")
    m = technology_marker_columns("t", "t", "t", "t", "id")
    got = [tuple(r) for r in df.select(*[m[c] for c in ("vdsl", "fttc", "ftth", "fttb")]).collect()]
    assert got == [("VDSL", "FTTC", None, None), (None, None, "FTTH", None), (None, None, "FTTH/B", None),
                   (None, None, "FTTH", None), (None, None, "FTTH", None), (None, None, None, "FTTB")]


def test_defaults_and_time_format(spark):
    assert _one(spark, fill_default_call("c"), None, "c string") == "0.unbekannt"
    assert _one(spark, fill_default_call("c"), "NULL", "c string") == "0.unbekannt"
    assert _one(spark, fill_default_call("c"), "null", "c string") == "null"
    assert _one(spark, fill_default_lyrcount("n"), 0, "n int") == 0
    assert _one(spark, fill_default_lyrcount("n"), None, "n int") == 1
    ts = dt.datetime(2024, 3, 5, 7, 8, 9, 900000)
    assert _one(spark, format_upload_time("t"), ts, "t timestamp_ntz") == "05.03.2024, 07:08:09"


def test_parse_int_key(spark):
    cases = {" 0012 ": 12, "+7": 7, "-3": -3, "12a": None, "": None, "2147483648": None, "1.0": None}
    for text, want in cases.items():
        assert _one(spark, parse_int_key("t"), text, "t string") == want, text


def test_release_dates(spark):
    assert _one(spark, first_day("r"), "202401", "r string") == dt.date(2024, 1, 1)
    assert _one(spark, day_before("r"), "202401", "r string") == dt.date(2023, 12, 31)
    assert _one(spark, open_end_date("r"), "202402", "r string") == dt.date(9999, 2, 28)
    assert _one(spark, open_end_date("r"), "202412", "r string") == dt.date(9999, 12, 31)


def test_flag_rounding(spark):
    for v, want in {0.9999999: 1, 0.5: 0, 1.5: 2, None: 0}.items():
        assert _one(spark, normalized_flag("f"), v, "f double") == want


def test_link_names(spark):
    href = "https://example.org/dl/202404_Versorgung_Nordmark-Ost.zip"
    assert _one(spark, dataset_name("h"), href, "h string") == "cov_nordmark_ost_202404"
    assert _one(spark, release_label("h"), href, "h string") == "202404"
    assert _one(spark, dataset_name("h"), "https://x/y/202404_Nordmark.zip", "h string") is None
    assert _one(spark, release_label("h"), "https://x/y/plain", "h string") == "plain"
    assert _one(spark, F.lit(1), 1, "x int") == 1


def test_upload_time_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 31, 2, 4, 54)  # inside the daylight-saving gap of Europe/Berlin
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert _one(spark, format_upload_time("t"), ts, "t timestamp_ntz") == "31.03.2024, 02:04:54"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
