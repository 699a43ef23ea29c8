"""Upload feeds: property-bag attributes, time and version filters, rollups,
the latest project record and the enrichment join.

Three layer feeds carry a ``properties`` map and a ``timestamp``; the address
feed is flat (``fod_id``, ``np_version``, ``created_at``). Rollups reduce each
feed to one row per (project text, version text) with the latest time and the
number of distinct layers. Every aggregate here is algebraic, so a project that
holds a large share of the uploads collapses on the map side before the
shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.uploads import (
    fill_default_call,
    fill_default_lyrcount,
    format_upload_time,
    parse_int_key,
    technology_marker_columns,
    version_phase,
)

# Feed label and table of the three layer feeds.
LAYER_FEEDS = {"plan": "plan_uploads", "funding": "funding_uploads", "proof": "proof_uploads"}
ADDRESS_FEED = "address"
ADDRESS_TABLE = "address_uploads"
SNAPSHOT_TABLE = "project_snapshots"
# Plan versions the queue never takes.
EXCLUDED_VERSIONS = ("531", "631", "931")
# Keys of the property bag.
FOD_ID_KEY, VERSION_KEY, LAYER_KEY = "fod_id", "version", "layer"

ROLLUP_COLUMNS = ("feed", "fid", "vs", "timestamp", "lyrcount")
UPLOAD_LIST_COLUMNS = (
    "fod_id", "vs", "antragsteller", "regionalschluessel", "eakte", "foerdergegenstand", "status",
    "eingereicht", "vdsl", "fttc", "ftth", "fttb", "phase", "call", "lyrcount", "uploaded",
)
# Project record columns the upload list takes over.
RECORD_COLUMNS = ("antragsteller", "rs_antragsteller", "eakte", "foerdergegenstand", "status", "eingereicht",
                  "technology", "call")
SNAPSHOT_COLUMNS = (
    "fid", "fod_id", "aktuelle_projecttitleversion", "antragsteller", "rs_antragsteller", "eakte",
    "foerdergegenstand", "status", "eingereicht", "technology", "phase", "call",
)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp without time zone, as the feeds store it."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_before(as_of: dt.datetime | str) -> Column:
    """``as_of`` minus one calendar month, the day clamped to the month's end."""
    return timestamp_literal(as_of) - F.expr("INTERVAL 1 MONTH")


def bag(key: str) -> Column:
    """The value under ``key`` in the property bag, NULL when missing."""
    return F.col("properties").getItem(key)


def feed_attributes(feed_df: DataFrame, feed: str) -> DataFrame:
    """Project id, version and layer read out of each upload's property bag."""
    return feed_df.select(
        F.lit(feed).alias("feed"), "upload_id",
        bag(FOD_ID_KEY).alias("fod_id"), bag(VERSION_KEY).alias("version"), bag(LAYER_KEY).alias("layer"),
        "timestamp",
    )


def recent_uploads(feed_df: DataFrame, as_of, ts: str = "timestamp") -> DataFrame:
    """Uploads at or after ``as_of`` minus one month; no upper bound."""
    return feed_df.where(F.col(ts) >= month_before(as_of))


def without_excluded_versions(feed_df: DataFrame, excluded=EXCLUDED_VERSIONS) -> DataFrame:
    """Drop excluded versions; a missing version is dropped too (three-valued logic)."""
    return feed_df.where(~bag(VERSION_KEY).isin(*excluded))


def rollup_layered(feed_df: DataFrame, feed: str, as_of, exclude_versions: bool = False) -> DataFrame:
    """One row per (project text, version text): latest time, distinct layers."""
    rows = recent_uploads(feed_df, as_of)
    if exclude_versions:
        rows = without_excluded_versions(rows)
    return (
        rows.select(bag(FOD_ID_KEY).alias("fid"), bag(VERSION_KEY).alias("vs"), bag(LAYER_KEY).alias("layer"),
                    "timestamp")
        .groupBy("fid", "vs")
        .agg(F.max("timestamp").alias("timestamp"), F.count_distinct("layer").alias("lyrcount"))
        .select(F.lit(feed).alias("feed"), *ROLLUP_COLUMNS[1:])
    )


def rollup_addresses(address_df: DataFrame) -> DataFrame:
    """Address uploads per (project, version): latest time, one layer."""
    return (
        address_df.groupBy("fod_id", "np_version")
        .agg(F.max("created_at").alias("timestamp"))
        .select(F.lit(ADDRESS_FEED).alias("feed"), F.col("fod_id").cast("string").alias("fid"),
                F.col("np_version").alias("vs"), "timestamp", F.lit(1).cast("long").alias("lyrcount"))
    )


def union_feeds(rollups) -> DataFrame:
    """Stack rollups; a project version found in two feeds stays two rows."""
    return reduce(DataFrame.unionByName, [r.select(*ROLLUP_COLUMNS) for r in rollups])


def feed_rollups(layer_feeds: dict[str, DataFrame], addresses: DataFrame, as_of) -> DataFrame:
    """The four rollups: plan (with the version exclusion), funding, proof, address."""
    parts = [rollup_layered(df, feed, as_of, exclude_versions=(feed == "plan")) for feed, df in layer_feeds.items()]
    return union_feeds(parts + [rollup_addresses(addresses)])


def latest_per_key(snapshots: DataFrame, key: str = "fod_id", order: str = "fid") -> DataFrame:
    """Each project's current record: the row with the highest ``fid``.

    A NULL ``fid`` ranks above every number. Written as a max over a struct
    (NULL marker, fid, row) rather than a window, so partial aggregation keeps
    a project with very many records from landing in one task.
    """
    others = [order, *[c for c in snapshots.columns if c not in (key, order)]]
    ranked = F.struct(F.col(order).isNull().alias("_null_first"), *[F.col(c) for c in others])
    best = snapshots.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) if c != key else F.col(key) for c in snapshots.columns])


def enrich_with_latest(rollups: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the latest record whose id, as decimal text, equals the rollup's id text.

    Unmatched rollups stay, with NULL project columns and ``matched`` false.
    """
    rec = latest.select(F.col("fod_id").cast("string").alias("_key"), F.lit(True).alias("matched"),
                        *[F.col(c) for c in latest.columns if c not in ("fod_id", "fid")])
    out = rollups.join(rec, rollups["fid"] == rec["_key"], "left").drop("_key")
    return out.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def upload_list(enriched: DataFrame) -> DataFrame:
    """Derive the 16-column upload list from dated, enriched rollups."""
    fod_id = parse_int_key("fid")
    x = enriched.withColumn("_fod_id", fod_id)
    tech = technology_marker_columns("technology", "technology", "technology", "technology", "_fod_id")
    return x.select(
        F.col("_fod_id").alias("fod_id"),
        "vs", "antragsteller", F.col("rs_antragsteller").alias("regionalschluessel"), "eakte",
        "foerdergegenstand", "status", "eingereicht",
        *[tech[c].alias(c) for c in ("vdsl", "fttc", "ftth", "fttb")],
        version_phase("vs").alias("phase"),
        fill_default_call("call").alias("call"),
        fill_default_lyrcount("lyrcount").cast("int").alias("lyrcount"),
        format_upload_time("timestamp").alias("uploaded"),
    )


def bad_key_rollups(enriched: DataFrame) -> DataFrame:
    """Rollups whose project id text is present but not an integer."""
    return enriched.where(F.col("fid").isNotNull() & parse_int_key("fid").isNull())


def build_upload_list(layer_feeds: dict[str, DataFrame], addresses: DataFrame, snapshots: DataFrame,
                      as_of) -> tuple[DataFrame, DataFrame]:
    """Upload list and the quarantined rollups (ids that are not integers)."""
    rollups = feed_rollups(layer_feeds, addresses, as_of).where(F.col("timestamp").isNotNull())
    # Only the record columns the list uses enter the latest-record aggregate.
    enriched = enrich_with_latest(rollups, latest_per_key(snapshots.select("fid", "fod_id", *RECORD_COLUMNS)))
    good = enriched.where(F.col("fid").isNull() | parse_int_key("fid").isNotNull())
    return upload_list(good), bad_key_rollups(enriched)


def fill_null_token(df: DataFrame, token: str = "None") -> DataFrame:
    """Write missing text values as ``token``; other types stay as they are."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.na.fill(token, subset=strings)
