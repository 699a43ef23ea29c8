"""Exact search by tiled matrix products with partial selection in each tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.vectors import best_of_tile, one_per_id, search_tiles, usable

TILE_ROWS = 128


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query with all candidates but its own id.

    Both inputs have columns id and vector, of whole numbers; scores are exact up
    to 2**53. Returns query_id, rank (from 1), vec_id and score (long), ties to
    the smaller vec_id. Vectors that are null or hold null or non-finite
    components take no part. Shorter vectors count as filled up with zeros. Of
    queries that repeat an id the smallest vector is searched; candidates that
    repeat one count separately.
    """

    def search(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray) -> Iterator[tuple]:
        bound = q.shape[1] * np.abs(q).max(initial=0) * np.abs(c).max(initial=0)
        kind = np.float32 if bound < 2**24 else np.float64
        q, c = q.astype(kind), c.astype(kind).T
        by_id = np.argsort(c_ids, kind="stable")
        low, high = (np.searchsorted(c_ids[by_id], q_ids, side) for side in ("left", "right"))
        for i in range(0, len(q), TILE_ROWS):
            scores = q[i:i + TILE_ROWS] @ c
            for row in np.flatnonzero(high[i:i + TILE_ROWS] > low[i:i + TILE_ROWS]):
                scores[row, by_id[low[i + row]:high[i + row]]] = -np.inf
            place = min(k, scores.shape[1]) - 1
            least = -np.partition(-scores, place, axis=1)[:, place]
            rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            rows, ids, found = best_of_tile(scores[rows, columns], rows, c_ids[columns], k)
            yield rows + i, ids, found

    return search_tiles(one_per_id(queries.where(usable(queries["vector"]))),
                        candidates.where(usable(candidates["vector"])), k, search, "long")
