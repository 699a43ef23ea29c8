"""Hard negatives: rows of another label that an anchor scores nearly as high as its positives.

Scores are exact inner products of whole numbers without any multiplication (the
"four Russians" method). For every eight dimensions a table holds the sums of all
subsets of the anchor's components. A bit plane of a candidate picks one subset
per byte, so its packed bytes are the table's indices, and the planes add up by
shifting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables
from tidemark.llm.vectors import best_of_tile, tiles

SHARD_ROWS = 8_192
ANCHOR_ROWS = 1_024
TABLE_ANCHORS = 64  # anchors whose tables are looked up together
LOOKUP_ROWS = 1_024  # candidates looked up together, so that their sums stay in the processor's cache


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Packed bits of whole numbers: plane, group of eight dimensions, row. The last plane is the sign."""
    planes = max(int(vectors.max(initial=0)).bit_length(), int(~vectors.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((vectors >> plane & 1).astype(bool), axis=1, bitorder="little").T
                     for plane in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions the sums of all 256 subsets: group, subset, anchor."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.pad(anchors, ((0, 0), (0, 8 * groups - anchors.shape[1]))).T.reshape(groups, 8, len(anchors))
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with the candidates of the bit planes: anchor, candidate."""
    sums = subset_sums(anchors)
    total = np.zeros((planes.shape[2], len(anchors)), anchors.dtype)
    for i in range(0, len(total), LOOKUP_ROWS):
        part = total[i:i + LOOKUP_ROWS]
        found = np.empty_like(part)
        for number in reversed(range(len(planes))):
            part <<= 1
            add = np.subtract if number == len(planes) - 1 else np.add  # the sign plane counts negative
            for table, subset in zip(sums, planes[number, :, i:i + LOOKUP_ROWS]):
                np.take(table, subset, axis=0, out=found, mode="clip")
                add(part, found, out=part)
    return total.T


def packed(rows: DataFrame, size: int, tables: WorkTables) -> DataFrame:
    """Blocks of about ``size`` rows, each an Arrow table in one binary value."""
    count = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, held[0].schema) as stream:
                for batch in held:
                    stream.write_batch(batch)
            yield pa.record_batch({"data": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    return tables.save(rows.repartition(count).mapInArrow(pack, "data binary"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of up to ``width`` components as rows, filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    values = np.zeros((len(column), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return values


Choose = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]


def scan(anchors: DataFrame, shards: DataFrame, choose: Choose, schema: str, tables: WorkTables) -> DataFrame:
    """Score every anchor with every shard, and return what ``choose`` keeps of each anchor's scores.

    ``choose`` gets the anchor's row and the shard's ids, labels and scores.
    """
    asked = packed(anchors, ANCHOR_ROWS, tables)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for other, own in zip(*batch.columns):
                own, other = (pa.ipc.open_stream(side.as_buffer()).read_all() for side in (own, other))
                width = max(pa.compute.max(pa.compute.list_value_length(side["vector"])).as_py() for side in (own, other))
                asked, found = matrix(own["vector"], width), matrix(other["vector"], width)
                limit = width * int(np.abs(asked).max(initial=0)) * (2 * int(np.abs(found).max(initial=0)) + 2)
                asked = asked.astype(np.int32 if limit < 2**31 else np.int64)
                ids, labels, planes = other["id"].to_numpy(), other["label"].to_numpy(), bit_planes(found)
                rows = own.drop(["vector"]).to_pylist()
                for i in range(0, len(rows), TABLE_ANCHORS):
                    kept = [line for row, score in zip(rows[i:], scores(asked[i:i + TABLE_ANCHORS], planes))
                            for line in choose(row, ids, labels, score)]
                    if kept:
                        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*kept)], names)

    return tiles(shards, asked.withColumnRenamed("data", "own")).mapInArrow(run, schema)


def first(found: DataFrame, k: int, score: str, id_: str, *by: str) -> DataFrame:
    """The ``k`` highest scores per group with their rank, ties to smaller ids; tasks send on ``k`` each."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), id_))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine(anchors: DataFrame, candidates: DataFrame, *, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive the ``negatives`` highest rows of another label within a range.

    Both inputs have columns id, label and vector, of whole numbers; an anchor's
    own id is no candidate. Its positives are the ``positives`` highest scores of
    its label. A negative scores from ``low`` to ``high`` percent of the positive.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, ties to the smaller id; fewer rows where there are fewer.

    Rows with a null id, label, vector or component take no part. Of rows that
    repeat an id the smallest (label, vector) counts. Shorter vectors count as
    filled up with zeros. Scores are exact up to 2**62.

    Shards are scored twice: which negatives are in range is known only once the
    positives of all shards are.
    """
    def valid(rows: DataFrame) -> DataFrame:
        whole = rows["vector"].isNotNull() & ~F.exists(rows["vector"], lambda x: x.isNull())
        rows = rows.where(rows["id"].isNotNull() & rows["label"].isNotNull() & whole)
        rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
        return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    tables = WorkTables(candidates.sparkSession, "negatives")
    anchors = tables.save(valid(anchors))
    shards = packed(valid(candidates), SHARD_ROWS, tables)

    def same_label(row: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero((labels == row["label"]) & (ids != row["id"]))
        _, found, score = best_of_tile(score[own].astype(np.int64), np.zeros(len(own), int), ids[own], positives)
        return zip([row["id"]] * len(found), found.tolist(), score.tolist())

    nearest = first(scan(anchors, shards, same_label, "id long, positive_id long, score long", tables),
                    positives, "score", "positive_id", "id")
    goals = nearest.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("goals"))
    # A merge join: the anchors' files are small for what they hold, and would be broadcast through the driver.
    asked = tables.save(anchors.join(goals.hint("merge"), "id"))

    def other_label(row: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> Iterator[tuple]:
        score = score.astype(np.int64)
        least = low * min(goal["score"] for goal in row["goals"])
        other = np.flatnonzero((labels != row["label"]) & (100 * score >= least))
        other = other[np.lexsort((ids[other], -score[other]))]
        ordered = 100 * score[other]
        for goal in row["goals"]:
            begin = np.searchsorted(-ordered, -high * goal["score"])
            for i in other[begin:begin + negatives]:
                if 100 * score[i] >= low * goal["score"]:
                    yield row["id"], goal["positive_id"], int(ids[i]), goal["score"], int(score[i])

    found = scan(asked, shards, other_label, "anchor_id long, positive_id long, negative_id long, "
                 "positive_score long, negative_score long", tables)
    return first(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
