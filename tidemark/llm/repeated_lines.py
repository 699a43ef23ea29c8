"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. What a batch says about its lines becomes a sorted
run: one row per line hash with the number of documents and the largest id. A
merge anti join with the runs before it leaves out lines about which nothing new
can be learned, so lines that are everywhere are stored once and not per batch.
Some runs of a level are compacted into one run of the next, so every row is
rewritten only once per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.tables import WorkTables

BLANKS = b"\x20\t\n\x0b\x0c\r"


def line_hashes(text: bytes, fewest_chars: int) -> Iterator[int | None]:
    """Hash of each line's key, the line without outer blanks and with A-Z lower-cased.

    None for keys under ``fewest_chars`` characters.
    """
    for line in text.split(b"\n"):
        key = line.strip(BLANKS).lower()
        # A character has at most four bytes, so long keys need no decoding.
        long_enough = len(key) >= fewest_chars and (len(key) >= 4 * fewest_chars or len(key.decode()) >= fewest_chars)
        yield xxh3_64_intdigest(key) - (1 << 63) if long_enough else None


class LineRuns:
    """Levels of runs, by table name, sorted by line hash; columns are hash, docs and largest.

    Runs are tables bucketed by hash, so that a new batch joins them without
    shuffling them. ``close`` takes them out of the catalog again.
    """

    def __init__(self, spark: SparkSession, root: str, fewest_docs: int, fanout: int = 4):
        self.spark, self.root, self.fewest_docs, self.fanout = spark, root, fewest_docs, fanout
        self.name, self.levels, self.written = f"line_runs_{uuid.uuid4().hex[:12]}", [[]], 0

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: distinct (hash, id) rows of documents that no other batch has."""
        own = lines.groupBy("hash").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("largest"))
        for run in (run for level in self.levels for run in level):
            settled = self.spark.table(run).where(F.col("docs") >= self.fewest_docs).select(
                F.col("hash").alias("known"), F.col("largest").alias("known_largest"))
            own = own.join(settled, (own["hash"] == settled["known"]) & (own["largest"] <= settled["known_largest"]),
                           "left_anti")
        self.levels[0].append(self._write(own))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                runs.clear()

    def shared(self) -> DataFrame:
        """Lines that ``fewest_docs`` documents or more have, with the largest id."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.fewest_docs).select("hash", "largest")

    def close(self) -> None:
        for number in range(self.written):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_{number}")

    def _merged(self, runs: list[str]) -> DataFrame:
        """Several runs as one, each hash once.

        Reads the files and not the tables: Spark 4.1 takes a union of bucketed
        tables for bucketed too, and then leaves equal hashes apart.
        """
        files = self.spark.read.schema("hash long, docs long, largest long").parquet(
            *[f"{self.root}/{run}" for run in runs])
        return files.groupBy("hash").agg(F.sum("docs").alias("docs"), F.max("largest").alias("largest"))

    def _write(self, run: DataFrame) -> str:
        name = f"{self.name}_{self.written}"
        self.written += 1
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run.repartition(parts, "hash").write.bucketBy(parts, "hash").sortBy("hash").option(
            "path", f"{self.root}/{name}").saveAsTable(name)
        return name


def without_lines(text: Column, gone: Column, fewest_chars: int) -> Column:
    """Struct of the text without the lines whose hash is in ``gone``, n_lines and n_dropped."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hashes in columns:
            rows = []
            for text, own in zip(texts, hashes):
                data = text.as_buffer()
                lines = bytes(data or b"").split(b"\n")
                kept = lines
                if own.is_valid:
                    drop = set(own.as_py())
                    kept = [line for line, key in zip(lines, line_hashes(bytes(data), fewest_chars)) if key not in drop]
                rows.append((None if data is None else b"\n".join(kept), len(lines), len(lines) - len(kept)))
            left, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return cut(text, gone)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, fewest_docs: int = 3,
                      fewest_chars: int = 20, batches: int = 8, result: str = "lines") -> DataFrame:
    """Drop lines that ``fewest_docs`` documents or more have, except in the largest id with it.

    Lines count as equal if they are so without blanks at both ends and in lower
    case (A-Z only); shorter ones than ``fewest_chars`` characters always stay.
    Returns the columns of ``docs`` and ``result``, a struct of ``text`` (what is
    left), ``n_lines`` and ``n_dropped``.

    A null text stays null and counts as one empty line. A row without an id
    stays whole and doesn't count for any line. Rows that share an id count as one
    document. Lines are compared by 64-bit hash.
    """
    spark = docs.sparkSession
    tables = WorkTables(spark, "lines")
    text_key = F.xxhash64(F.col(f"`{text_col}`")).alias("text_key")
    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text_key, F.col(f"`{text_col}`").alias("text"))

    def hashes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, keys, found = [], [], []
            for id_, key, text in zip(*batch.columns):
                own = set(line_hashes(bytes(text.as_buffer()), fewest_chars)) - {None}
                ids += [id_.as_py()] * len(own)
                keys += [key.as_py()] * len(own)
                found += own
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "text_key": pa.array(keys, pa.int64()),
                                   "hash": pa.array(found, pa.int64())})

    path = f"{tables.root}/arrived"
    arrived = named.where("id is not null and text is not null").mapInArrow(
        hashes, "id long, text_key long, hash long")
    arrived.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")).write.partitionBy(
        "batch").parquet(path)
    arrived = spark.read.schema("id long, text_key long, hash long, batch int").parquet(path)

    runs = LineRuns(spark, tables.root, fewest_docs)
    for batch in range(batches):
        runs.add(arrived.where(F.col("batch") == batch))
    shared = tables.save(runs.shared())
    runs.close()
    gone = tables.save(arrived.join(shared, "hash").where("id < largest").groupBy("id", "text_key").agg(
        F.collect_set("hash").alias("gone")))

    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{id_col}`").cast("long").alias("id"), text_key)
    joined = left.join(gone, ["id", "text_key"], "left")
    return joined.select("row.*", without_lines(F.col(f"row.`{text_col}`"), F.col("gone"), fewest_chars).alias(result))
