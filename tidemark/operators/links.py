"""Matching download links to states and deciding what still has to be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.links import file_name, release_label
from tidemark.session import broadcast_if_small

# Decision modes: compare release labels, or the substring test against the
# last loaded release.
MODE_NEWER = "newer"
MODE_DIFFERS = "differs"


def _name_candidates(href, fmt, longest: int):
    """Every text that ends right before an occurrence of ``fmt`` in ``href``
    and is at most ``longest`` characters long (the empty text included)."""
    flen = F.length(fmt)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(href) - flen + 1, F.lit(1))),
                      lambda p: (F.substring(href, p, flen) == fmt) & (flen > 0))
    per_start = F.transform(
        starts,
        lambda p: F.transform(F.sequence(F.lit(0), F.least(p - 1, F.lit(longest))),
                              lambda k: F.substring(href, p - k, k)))
    return F.array_distinct(F.flatten(per_start))


def match_links_to_states(links: DataFrame, marks: DataFrame) -> DataFrame:
    """(link, state) pairs where the link contains the state name immediately
    followed by its file format, case-sensitively.

    Written as an equi-join: for each file format and each place it occurs in
    a link, the names that end right there (no longer than the longest state
    name) are candidates, and candidates join the states on (name, format).
    Each link yields a bounded number of candidates, so nothing pairs every
    link with every state. The suffix keeps ``Nordmark`` from matching a
    ``Nordmark-Ost.zip`` link.
    """
    states = marks.select("kennung", "bundesland", "data_format", "last_upload")
    bounds = states.agg(F.max(F.length("bundesland")).alias("n"),
                        F.collect_set("data_format").alias("formats")).first()
    if bounds["n"] is None:
        return links.where(F.lit(False)).select(
            "url", "position", "href", F.lit(None).cast("int").alias("kennung"),
            F.lit(None).cast("string").alias("bundesland"), F.lit(None).cast("string").alias("last_upload"))
    formats = sorted(f for f in bounds["formats"] if f is not None)
    cands = links.select("url", "position", "href", F.explode(F.array(*[F.lit(f) for f in formats]))
                         .alias("data_format"))
    cands = cands.select("url", "position", "href", "data_format",
                         F.explode(_name_candidates(F.col("href"), F.col("data_format"), int(bounds["n"])))
                         .alias("bundesland"))
    return cands.join(broadcast_if_small(states), ["bundesland", "data_format"]).select(
        "url", "position", "href", "kennung", "bundesland", "last_upload")


def unmatched_links(links: DataFrame, marks: DataFrame) -> DataFrame:
    """Links that match no state."""
    matched = match_links_to_states(links, marks).select("url", "position").distinct()
    return links.join(matched, ["url", "position"], "left_anti")


def pending_downloads(matched: DataFrame, mode: str = MODE_NEWER) -> DataFrame:
    """Load or skip per matched link.

    ``newer`` (default): load when the state has no loaded release or the
    link's release label is greater. ``differs``: load when the link does not
    contain the last loaded release; links of states without one are left out
    (see ``links_without_watermark``).
    """
    release = release_label("href")
    x = matched.withColumn("release", release)
    if mode == MODE_NEWER:
        load = F.col("last_upload").isNull() | (F.col("release") > F.col("last_upload"))
    elif mode == MODE_DIFFERS:
        x = x.where(F.col("last_upload").isNotNull())
        load = ~F.col("href").contains(F.col("last_upload"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return x.select("url", "position", "kennung", "href", "release",
                    F.when(load, "load").otherwise("skip").alias("decision"))


def links_without_watermark(matched: DataFrame) -> DataFrame:
    """Matched links of states with no loaded release (the substring test cannot run)."""
    return matched.where(F.col("last_upload").isNull()).select("url", "position", "kennung", "href")


def release_backlog(marks: DataFrame, pending: DataFrame) -> DataFrame:
    """Per state: newest release offered, releases still to load and skipped."""
    per_state = pending.groupBy("kennung").agg(
        F.max("release").alias("newest_offered"),
        F.count_distinct(F.when(F.col("decision") == "load", F.col("release"))).alias("pending"),
        F.count_distinct(F.when(F.col("decision") == "skip", F.col("release"))).alias("skipped"),
    )
    out = marks.select("kennung", "bundesland", "last_upload").join(per_state, "kennung", "left")
    return out.select("kennung", "bundesland", "last_upload", "newest_offered",
                      F.coalesce("pending", F.lit(0)).alias("pending"),
                      F.coalesce("skipped", F.lit(0)).alias("skipped"))


def link_file_names(links: DataFrame) -> DataFrame:
    """File name and release label of each link."""
    return links.select("url", "position", file_name("href").alias("file_name"),
                        release_label("href").alias("release"))
