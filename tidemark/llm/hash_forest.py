"""Approximate nearest neighbours by a forest of sorted hash strings.

In each tree a vector has a long hash string, whose symbols name the random
direction closest to it. A query descends every tree to the longest prefix that
other strings share, then all trees give up their last symbol together until
there are enough candidates, which are compared exactly.

Hash strings see only directions. So that long vectors are found too, candidates
get one more component that brings all of a shard to equal length, and queries a zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import best_of_tile, one_per_id, search_tiles, usable

SYMBOLS = 3
SYMBOL_BITS = 10


def hash_strings(vectors: np.ndarray, trees: int) -> Iterator[np.ndarray]:
    """Per tree the hash string of each vector as one number, first symbol highest."""
    width = vectors.shape[1]
    directions = min(width, 1 << (SYMBOL_BITS - 1))
    draw = np.random.default_rng(2024)
    vectors, rows = vectors.astype(np.float32), np.arange(len(vectors))
    for _ in range(trees):
        strings = np.zeros(len(vectors), np.int64)
        for _ in range(SYMBOLS):
            sides = vectors @ draw.standard_normal((width, directions)).astype(np.float32)
            nearest = np.abs(sides).argmax(axis=1)
            strings = (strings << SYMBOL_BITS) | (2 * nearest + (sides[rows, nearest] > 0))
        yield strings


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, *, trees: int = 56,
            least: float = 0.3, fewest: int = 1_500) -> DataFrame:
    """The ``k`` candidates found with the largest inner product, for each query.

    Both inputs have columns id and vector. Returns query_id, rank (from 1),
    vec_id and score, the inner product of the given vectors in double
    precision, ties to the smaller vec_id. A query's own id is no candidate.
    Vectors that are null, all zero or hold null or non-finite components take
    no part.

    Every shard of candidates has its own forest. The ascent ends when the
    trees together offer the share ``least`` of a shard, but ``fewest`` matches
    or more, or at the root. There is no cap on the matches of a prefix.
    """

    def search(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray) -> Iterator[tuple]:
        wanted = max(k + 1, fewest, int(least * len(c)))
        squares = np.einsum("ij,ij->i", c, c)
        strings, orders = list(hash_strings(np.c_[c, np.sqrt(squares.max() - squares)], trees)), []
        for t in range(trees):
            orders.append(np.argsort(strings[t], kind="stable"))
            strings[t] = strings[t][orders[t]]
        asked = list(hash_strings(np.c_[q, np.zeros(len(q))], trees))
        low, high = (np.zeros((trees, len(q)), np.int64) for _ in range(2))
        open_rows = np.arange(len(q))
        for dropped in range(SYMBOLS + 1):  # symbols given up by all trees at once
            shift = dropped * SYMBOL_BITS
            for t in range(trees):
                prefix = asked[t][open_rows] >> shift << shift
                low[t, open_rows] = np.searchsorted(strings[t], prefix)
                high[t, open_rows] = np.searchsorted(strings[t], prefix + (1 << shift))
            open_rows = open_rows[(high - low)[:, open_rows].sum(axis=0) < wanted]
        for i in range(len(q)):
            chosen = np.zeros(len(c), bool)
            for t in range(trees):
                chosen[orders[t][low[t, i]:high[t, i]]] = True
            chosen &= c_ids != q_ids[i]
            rows = np.flatnonzero(chosen)
            scores = np.einsum("ij,j->i", c[rows], q[i])
            if len(rows) > k:
                keep = scores >= -np.partition(-scores, k - 1)[k - 1]
                rows, scores = rows[keep], scores[keep]
            _, ids, scores = best_of_tile(scores, np.zeros(len(rows), np.int64), c_ids[rows], k)
            yield np.full(len(ids), i), ids, scores

    def valid(rows: DataFrame) -> DataFrame:
        return rows.where(usable(rows["vector"]) & F.exists(rows["vector"], lambda x: x != 0))

    return search_tiles(one_per_id(valid(queries)), valid(candidates), k, search, "double")
