"""Vectors in blocks: tiles of queries and shards, and merging of their best lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables

SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
MERGE_WIDTH = 16


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def blocks(rows: DataFrame, size: int, tables: WorkTables) -> tuple[DataFrame, int]:
    """Pack (id, vector) rows into blocks of about ``size``: block, ids, width, data (float64).

    Rows are dealt out evenly whatever their values, so equal vectors spread over
    all blocks. Shorter vectors are filled up with zeros.
    """
    count = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, data = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            data.append(batch.column(1))
        if not ids:
            return
        lengths = np.concatenate([part.value_lengths().to_numpy() for part in data])
        values = np.concatenate([part.flatten().to_numpy() for part in data])
        matrix = np.zeros((len(lengths), max(int(lengths.max()), 1)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        yield pa.record_batch({"ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                               "width": pa.array([matrix.shape[1]], pa.int32()),
                               "data": pa.array([matrix.tobytes()], pa.binary())})

    packed = rows.select("id", F.col("vector").cast("array<double>")).repartition(count).mapInArrow(
        pack, "ids binary, width int, data binary")
    return tables.save(packed.select(F.spark_partition_id().alias("block"), "*")), count


def tiles(shards: DataFrame, asked: DataFrame) -> DataFrame:
    """Every stored row of ``shards`` with every one of ``asked``.

    Each task reads its part of both tables from storage, so that no side is
    shuffled, copied for its partners or collected by the driver, however small
    its compressed files are. ``asked`` is the side a task holds in memory.
    """
    return shards.hint("shuffle_replicate_nl").crossJoin(asked)


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, ...]]]


def best_of_tile(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of candidate (row, id, score) triples the ``k`` best of each row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = rank < k
    return rows[keep], ids[keep], scores[keep]


def search_tiles(queries: DataFrame, candidates: DataFrame, k: int, search: Search, score: str) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id, score.

    Both sides have columns id and vector. Every block of queries meets every
    shard of candidates as one tile, in which ``search`` returns the best rows.
    A task merges the lists of its own shards; those of different tasks are
    merged in a tree, never more than ``MERGE_WIDTH`` at once. Rows without an
    id take no part.
    """
    queries, candidates = queries.where("id is not null"), candidates.where("id is not null")
    tables = WorkTables(queries.sparkSession, "tiles")
    shards, count = blocks(candidates, SHARD_ROWS, tables)
    asked, _ = blocks(queries, QUERY_ROWS, tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
            return (np.frombuffer(row[f"{side}_ids"], np.int64),
                    np.frombuffer(row[f"{side}_data"]).reshape(-1, row[f"{side}_width"]))

        best = {}  # by block of queries: their ids, a shard of this task, and (row, id, score) of the best so far
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                (q_ids, q), (c_ids, c) = matrix(row, "q"), matrix(row, "c")
                width = max(q.shape[1], c.shape[1])
                q, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, c))
                lists = [*search(q_ids, q, c_ids, c)]
                if row["q_block"] in best:
                    lists.append(best[row["q_block"]][2])
                rows, ids, scores = (np.concatenate(part) for part in zip(*lists))
                best[row["q_block"]] = q_ids, row["c_block"], best_of_tile(scores, rows, ids, k)
        for q_ids, shard, (rows, ids, scores) in best.values():
            yield pa.record_batch({
                "query_id": q_ids[rows], "shard": np.full(len(rows), shard, np.int32),
                "vec_id": ids, "score": scores.astype(np.int64 if score == "long" else np.float64)})

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(column).alias(f"{name}_{column}") for column in table.columns))

    found = tiles(side(shards, "c"), side(asked, "q")).mapInArrow(
        run, f"query_id long, shard int, vec_id long, score {score}")

    best = found.groupBy("query_id", "shard").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id"))).alias("top"))
    while count > 1:
        count = -(-count // MERGE_WIDTH)
        best = best.groupBy("query_id", F.floor(F.col("shard") / MERGE_WIDTH).cast("int").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return best.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score"))


def one_per_id(queries: DataFrame) -> DataFrame:
    """One vector per id; of repeated ids the smallest vector counts."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))
