"""Upload feeds as streams: rollups, daily activity and the queue sync.

The four feeds are read as file streams and normalised to one shape
``(feed, upload_id, fid, vs, layer, ts)``. Each micro-batch is reduced to
partial aggregates, which are written as one piece, and the results are aggregates
over all pieces. Some pieces of a level are merged into one of the next, so that
their number grows only with the logarithm of the batches. A small list puts new
and merged pieces in force together with the batch's id, so a replayed batch counts once:

- rollup partials ``(feed, fid, vs, layer, max ts)`` give the feed rollups:
  max of the times, count of distinct non-NULL layers. Late rows are merged
  like any other, so none is dropped however old it is;
- activity partials ``(feed, day, project, uploads)`` give uploads and
  distinct projects per feed and day;
- after each batch, the upload-list rows of the project versions the batch
  touched are appended to the queue if it lacks them. The queue is the state:
  the append anti-joins it, so a restart or replay appends nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import uploads as up
from tidemark.sources.versions import newest_list, put_in_force

# Pieces of one level that are merged into one of the next.
FANOUT = 8
NORMALISED = ("feed", "upload_id", "fid", "vs", "layer", "ts")


def normalise_feed(df: DataFrame, feed: str) -> DataFrame:
    """One feed in the common shape; the address feed has no layer and no upload id."""
    if feed == up.ADDRESS_FEED:
        return df.select(F.lit(feed).alias("feed"), F.lit(None).cast("long").alias("upload_id"),
                         F.col("fod_id").cast("string").alias("fid"), F.col("np_version").alias("vs"),
                         F.lit(None).cast("string").alias("layer"), F.col("created_at").alias("ts"))
    return df.select(F.lit(feed).alias("feed"), "upload_id", up.bag(up.FOD_ID_KEY).alias("fid"),
                     up.bag(up.VERSION_KEY).alias("vs"), up.bag(up.LAYER_KEY).alias("layer"),
                     F.col("timestamp").alias("ts"))


def feed_streams(spark: SparkSession, folders: dict[str, str], schemas: dict, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The union of the feed streams in the common shape."""
    parts = []
    for feed, folder in folders.items():
        reader = spark.readStream.schema(schemas[feed]).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        parts.append(normalise_feed(reader.load(folder), feed))
    return reduce(DataFrame.unionByName, parts)


def rollup_rows(rows: DataFrame, as_of) -> DataFrame:
    """Rows that count toward the rollups: layer feeds from one month before
    ``as_of`` (plan also without excluded versions), the address feed whole."""
    layered = F.col("feed") != up.ADDRESS_FEED
    recent = F.col("ts") >= up.month_before(as_of)
    allowed = (F.col("feed") != "plan") | ~F.col("vs").isin(*up.EXCLUDED_VERSIONS)
    return rows.where(~layered | (recent & allowed))


def rollup_partials(rows: DataFrame) -> DataFrame:
    """Latest time per feed, project version and layer; also merges such partials."""
    return rows.groupBy("feed", "fid", "vs", "layer").agg(F.max("ts").alias("ts"))


def activity_partials(counted: DataFrame) -> DataFrame:
    """Uploads per feed, day and project; also merges such partials."""
    return counted.groupBy("feed", "day", "project").agg(F.sum("uploads").alias("uploads"))


class UploadStreamState:
    """Partial aggregates of the upload streams under one root folder, for one writer at a time."""

    TABLES = {"rollup": ("feed string, fid string, vs string, layer string, ts timestamp_ntz", rollup_partials),
              "activity": ("feed string, day date, project string, uploads bigint", activity_partials)}

    def __init__(self, spark: SparkSession, root: str, as_of, fanout: int = FANOUT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.fanout = fanout

    def add_batch(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Take in a batch, once; returns the (feed, fid, vs) keys it touched.

        Batch ids rise as text. One that is not above the last has been counted.
        """
        keys = rollup_rows(rows, self.as_of).select("feed", "fid", "vs").distinct()
        number, content = newest_list(self.spark, f"{self.root}/lists")
        if batch_id <= content.get("last", ""):
            return keys
        rows = rows.cache()
        uploads = rows.where(F.col("ts").isNotNull()).select(
            "feed", F.to_date("ts").alias("day"), F.col("fid").alias("project"), F.lit(1).alias("uploads"))
        levels = content.get("levels", [[]])
        levels[0].append(self._write({"rollup": rollup_partials(rollup_rows(rows, self.as_of)),
                                      "activity": activity_partials(uploads)}, number + 1, 0))
        rows.unpersist()
        for level, pieces in enumerate(levels):  # grows while it is walked
            if len(pieces) >= self.fanout:
                if level + 1 == len(levels):
                    levels.append([])
                levels[level + 1].append(self._write(
                    {table: merge(self._read(table, pieces)) for table, (_, merge) in self.TABLES.items()},
                    number + 1, level + 1))
                levels[level] = []
        put_in_force(self.spark, f"{self.root}/lists", number + 1, {"last": batch_id, "levels": levels})
        return keys

    def pieces(self) -> list[str]:
        """Names of the pieces in force."""
        return [piece for level in newest_list(self.spark, f"{self.root}/lists")[1].get("levels", []) for piece in level]

    def _write(self, partials: dict[str, DataFrame], number: int, level: int) -> str:
        piece = f"{number:08d}-level-{level}"
        for table, partial in partials.items():
            partial.write.mode("overwrite").parquet(f"{self.root}/{table}/{piece}")
        return piece

    def _read(self, table: str, pieces: list[str]) -> DataFrame:
        schema, _ = self.TABLES[table]
        if not pieces:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{piece}" for piece in pieces])

    def rollups(self, keys: DataFrame | None = None) -> DataFrame:
        """Feed rollups over everything seen (optionally only for ``keys``)."""
        parts = self._read("rollup", self.pieces())
        if keys is not None:
            cond = [parts[c].eqNullSafe(keys[c]) for c in ("feed", "fid", "vs")]
            parts = parts.join(keys, cond, "left_semi")
        out = parts.groupBy("feed", "fid", "vs").agg(F.max("ts").alias("timestamp"),
                                                       F.count_distinct("layer").alias("lyrcount"))
        lyr = F.when(F.col("feed") == up.ADDRESS_FEED, F.lit(1).cast("long")).otherwise(F.col("lyrcount"))
        return out.select("feed", "fid", "vs", "timestamp", lyr.alias("lyrcount"))

    def activity(self) -> DataFrame:
        """Uploads and distinct projects per feed and day over everything seen."""
        parts = self._read("activity", self.pieces())
        return parts.groupBy("feed", "day").agg(F.sum("uploads").alias("uploads"),
                                                F.count_distinct("project").alias("projects"))


def start_upload_streams(spark: SparkSession, folders: dict[str, str], schemas: dict, state: UploadStreamState,
                         checkpoint_dir: str, on_batch=None, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Run the feed streams into ``state``; ``on_batch(keys, batch_id)`` runs after
    each non-empty batch's partials are written (for the queue sync)."""
    rows = feed_streams(spark, folders, schemas, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        keys = state.add_batch(batch, f"{batch_id:08d}")
        if on_batch is not None:
            on_batch(keys, f"{batch_id:08d}")

    return (rows.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def queue_sync_for_batch(spark: SparkSession, state: UploadStreamState, snapshots: DataFrame, queue_path: str,
                         work_root: str):
    """A batch handler appending the touched project versions' new upload-list rows."""
    from tidemark.plans.uploads import sync_upload_queue_job

    latest = up.latest_per_key(snapshots.select("fid", "fod_id", *up.RECORD_COLUMNS))

    def handler(keys: DataFrame, batch_id: str) -> None:
        rollups = state.rollups(keys).where(F.col("timestamp").isNotNull())
        enriched = up.enrich_with_latest(rollups, latest)
        good = enriched.where(F.col("fid").isNull() | up.parse_int_key("fid").isNotNull())
        sync_upload_queue_job(spark, up.upload_list(good), up.bad_key_rollups(enriched), queue_path,
                              f"{work_root}/{batch_id}", job="new_rows_stream")

    return handler
