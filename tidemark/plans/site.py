"""From web addresses to loaded rows: fetch a site and judge every archive it offers.

``site_responses`` holds the answers of a web site, one row per address, and
stands for the web here. With ``fetch_urls`` in place of ``recorded_answers`` the same
jobs run against the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.links import release_label
from tidemark.operators import links as lk
from tidemark.operators.history import RELEASE, STATE
from tidemark.session import read_table, release_small_sides, work_path
from tidemark.sources import archives as ar
from tidemark.sources import html
from tidemark.sources.fetch import Transport, as_archives, as_pages, fetch_site, recorded_answers
from tidemark.sources.tables import write_partitioned

OUTCOMES_SCHEMA = "href string, kennung int, release string, outcome string, reason string, rows long, error string"


def fetch_and_report(starts: DataFrame, transport: Transport, root: str) -> DataFrame:
    """Fetch the site and write what later jobs read below ``root``.

    ``listing_pages`` and ``release_archives`` have the answers in the shape of these
    tables, ``failed_pages`` the start pages that failed or offer no download.
    """
    fetched = fetch_site(starts, transport, f"{root}/fetched")
    pages = as_pages(fetched.where("kind = 'page'"))
    pages.write.mode("overwrite").parquet(f"{root}/listing_pages")
    as_archives(fetched.where("kind = 'archive'")).write.mode("overwrite").parquet(f"{root}/release_archives")
    failed = pages.where("status != 200 or html is null").select("url", "fetched_at").unionByName(
        html.pages_without_links(pages))
    failed.join(pages.select("url", "status"), "url").write.mode("overwrite").parquet(f"{root}/failed_pages")
    return fetched


def judged_links(fetched: DataFrame, marks: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The outcome of every download link for every state it matches, and the loaded rows.

    Outcomes are ``no state``, ``skipped`` (not newer than the state's watermark),
    ``rejected`` with a reason, or ``loaded``. An archive is judged once, whatever
    the number of its states. Both tables are written below ``folder``.
    """
    spark = fetched.sparkSession
    links = html.extract_links(as_pages(fetched.where("kind = 'page'"))).where(F.col("href").isNotNull())
    hrefs = links.select("href").distinct().select(F.col("href").alias("url"), F.lit(1).alias("position"), "href")
    pending = lk.pending_downloads(lk.match_links_to_states(hrefs, marks)).select("href", "kennung", "decision")
    offers = hrefs.select("href").join(pending, "href", "left")
    wanted = offers.where("decision = 'load'").select(F.col("href").alias("path")).distinct()
    judged, rows = ar.judged_archives(as_archives(fetched).join(wanted, "path", "left_semi"), folder,
                                      required=tuple(ar.LOADED_TYPES))

    load, seen = F.col("decision") == "load", F.col("path").isNotNull()
    reason = F.when(load & ~seen, "not fetched").when(load, F.col("reason"))
    outcome = (F.when(F.col("kennung").isNull(), "no state").when(~load, "skipped")
               .when(reason.isNotNull(), "rejected").otherwise("loaded"))
    x = offers.join(judged, offers["href"] == judged["path"], "left")
    x.select("href", "kennung", release_label("href").alias("release"), outcome.alias("outcome"), reason.alias("reason"),
             F.when(load, F.coalesce("rows", F.lit(0))).otherwise(0).cast("long").alias("rows"),
             F.when(load, F.col("error")).alias("error")).write.mode("overwrite").parquet(f"{folder}/outcomes")
    outcomes = spark.read.schema(OUTCOMES_SCHEMA).parquet(f"{folder}/outcomes")

    owners = outcomes.where("outcome = 'loaded'").select(
        F.col("href").alias("path"), F.col("kennung").alias(STATE), F.col("release").alias(RELEASE))
    loaded = rows.join(owners, "path").select(*ar.LOADED_TYPES, STATE, RELEASE)
    write_partitioned(loaded, f"{folder}/loaded", [STATE, RELEASE])
    release_small_sides()
    return outcomes, spark.read.schema(loaded.schema).parquet(f"{folder}/loaded")


# --------------------------------------------------------------------------- jobs over a folder of tables

def monitored_site(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Transport]:
    """The start pages, and a transport that answers as the site did."""
    responses = read_table(spark, tables_dir, "site_responses")
    return responses.where("is_start").select("url"), recorded_answers(responses)


def fetch_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitored page and every archive they link to, as the site answers."""
    fetched = fetch_and_report(*monitored_site(spark, tables_dir), work_path(spark, "site"))
    return fetched.select("url", "kind", "status", "fetched_at", F.col("content").alias("body"))


def release_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every archive that the site offers, per state."""
    root = work_path(spark, "load_report")
    fetched = fetch_and_report(*monitored_site(spark, tables_dir), root)
    return judged_links(fetched, read_table(spark, tables_dir, "state_marks"), f"{root}/load")[0].drop("error")
