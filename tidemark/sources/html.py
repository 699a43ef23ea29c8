"""Download anchors of fetched pages.

Pages arrive as rows ``(url, status, html)``. Each page is parsed by the
standard library's HTML parser inside an Arrow-batched pandas UDF; the UDF
returns the matching attribute values per page, and ``posexplode`` turns them
into one row per link.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions below run in executors' Python workers; shipping them by value
# means the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The anchor class string that marks a release archive download.
DOWNLOAD_CLASS = "downloadLink Publication FTzip"


class _AnchorCollector(HTMLParser):
    def __init__(self, tag: str, class_string: str | None, attribute: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.class_string, self.attribute = tag, class_string, attribute
        self.values: list[str | None] = []

    def handle_starttag(self, tag, attrs):
        if tag != self.tag:
            return
        found = dict(attrs)
        if self.class_string is not None and found.get("class") != self.class_string:
            return
        self.values.append(found.get(self.attribute))


def _collect(page: str | None, tag: str, class_string: str | None, attribute: str) -> list[str | None] | None:
    if page is None:
        return None
    parser = _AnchorCollector(tag, class_string, attribute)
    parser.feed(page)
    parser.close()
    return parser.values


def attribute_values(html: Column, tag: str = "a", class_string: str | None = DOWNLOAD_CLASS,
                     attribute: str = "href") -> Column:
    """Values of ``attribute`` on every ``tag`` whose class string equals
    ``class_string`` exactly (whole string, same order and case); ``None``
    matches any class. Values are taken as written, not resolved; a tag
    without the attribute gives NULL."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: _collect(p, tag, class_string, attribute))

    return extract(html)


def extract_links(pages: DataFrame, class_string: str | None = DOWNLOAD_CLASS) -> DataFrame:
    """One row per download anchor of each page fetched with status 200."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    found = ok.select("url", attribute_values(F.col("html"), class_string=class_string).alias("_hrefs"))
    return found.select("url", F.posexplode("_hrefs").alias("position", "href")).select(
        "url", (F.col("position") + 1).cast("int").alias("position"), "href")


def pages_without_links(pages: DataFrame, class_string: str | None = DOWNLOAD_CLASS) -> DataFrame:
    """Pages fetched with status 200 but without a download anchor: a changed layout."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    found = ok.select("url", "fetched_at", attribute_values(F.col("html"), class_string=class_string).alias("_h"))
    return found.where(F.size("_h") == 0).select("url", "fetched_at")
