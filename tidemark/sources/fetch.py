"""Fetch a site: pages, and then the archives that they link to.

What fetches is a transport, a function from a table of URLs to one answer per
URL. ``fetch_urls`` asks the web: it spreads the URLs over tasks, each of which
fetches its rows with the standard library's ``urllib`` (``mapInPandas``).
``recorded_answers`` takes the answers from a table. Every outcome is a row, failed
fetches included, so nothing is dropped silently and no address stops a job.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources import html

# The function below runs in executors' Python workers; shipping it by value
# means the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, fetched_at timestamp_ntz, content binary, error string"
FETCHED_COLUMNS = ("url", "status", "fetched_at", "content", "error")
OK_STATUS = 200
# From a DataFrame with column url to one with the columns of FETCH_SCHEMA, one row per distinct url.
Transport = Callable[[DataFrame], DataFrame]


def _fetch_one(url: str, timeout: float) -> tuple:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read()
            # Local files have no HTTP status; a readable file counts as found.
            status = resp.getcode() or OK_STATUS
            return url, int(status), now, body, None
    except urllib.error.HTTPError as e:
        return url, int(e.code), now, _error_page(e), str(e)
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as e:
        return url, None, now, None, str(e)


def _error_page(answer: urllib.error.HTTPError) -> bytes | None:
    try:
        return answer.read()
    except (http.client.HTTPException, OSError):
        return None


def _fetcher(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_fetch_one(u, timeout) for u in pdf["url"]]
            yield pd.DataFrame(rows, columns=["url", "status", "fetched_at", "content", "error"])

    return fetch


def fetch_urls(urls: DataFrame, partitions: int | None = None, timeout: float = 30.0) -> DataFrame:
    """One row per URL of ``urls`` with its status, time, body and error."""
    src = urls.select("url").distinct()
    src = src.repartition(partitions, F.col("url")) if partitions else src.repartition(F.col("url"))
    return src.mapInPandas(_fetcher(timeout), FETCH_SCHEMA)


def recorded_answers(responses: DataFrame) -> Transport:
    """A transport that answers from a table (url, status, body) instead of the web.

    A URL without a row, or whose status is NULL, does not answer.
    """
    answered = responses.where(F.col("status").isNotNull()).select("url", "status", F.col("body").alias("content"))

    def fetch(urls: DataFrame) -> DataFrame:
        found = urls.select("url").distinct().join(answered, "url", "left")
        error = F.when(F.col("status").isNull(), F.lit("no answer"))
        return found.select("url", "status", F.localtimestamp().alias("fetched_at"), "content", error.alias("error"))

    return fetch


def as_pages(fetched: DataFrame) -> DataFrame:
    """Fetched pages in the shape the link extraction reads (html NULL unless 200)."""
    text = F.when(F.col("status") == OK_STATUS, F.make_valid_utf8(F.col("content").cast("string")))
    return fetched.select("url", F.coalesce("status", F.lit(0)).alias("status"), "fetched_at", text.alias("html"))


def as_archives(fetched: DataFrame) -> DataFrame:
    """Answers with status 200 in the shape of Spark's ``binaryFile`` source."""
    whole = fetched.where((F.col("status") == OK_STATUS) & F.col("content").isNotNull())
    return whole.select(F.col("url").alias("path"), F.col("fetched_at").cast("timestamp").alias("modificationTime"),
                        F.octet_length("content").cast("long").alias("length"), "content")


def fetch_site(start_urls: DataFrame, transport: Transport, folder: str) -> DataFrame:
    """Fetch the start pages, then every download link on them: one answer per distinct URL.

    Links are requested as written, neither resolved nor repaired; anchors without
    an address are passed over and links on other pages aren't followed. ``kind`` is
    ``page`` for start URLs and ``archive`` for the rest. Each round is written below
    ``folder`` before anything reads it, so no URL is asked again by a later step.
    """
    spark = start_urls.sparkSession

    def asked(urls: DataFrame, kind: str) -> DataFrame:
        transport(urls).select(*FETCHED_COLUMNS).write.mode("overwrite").parquet(f"{folder}/{kind}")
        return spark.read.parquet(f"{folder}/{kind}").withColumn("kind", F.lit(kind))

    pages = asked(start_urls.select("url"), "page")
    links = html.extract_links(as_pages(pages)).where(F.col("href").isNotNull()).select(F.col("href").alias("url"))
    return pages.unionByName(asked(links.join(pages, "url", "left_anti"), "archive"))
