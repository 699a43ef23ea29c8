"""Packing of tokenized documents into training sequences by best fit decreasing.

Pieces of equal length are interchangeable, so the packing needs only how many
there are of each length, which is bounded by the capacity. The plan says which
ranks of a length go to which sequences; the pieces are ranked and placed by
Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables
from tidemark.llm.tokens import Encoder, binary_rows, text_runs

RANK_GROUP = 1_000  # pieces ranked together in one window


class OpenBins:
    """Segment tree over remaining capacities with the number of open bins of each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.bins = [0] * (2 * self.leaves)

    def add(self, room: int, bins: int) -> None:
        node = self.leaves + room
        while node:
            self.bins[node] += bins
            node //= 2

    def tightest(self, length: int) -> int | None:
        """Least remaining capacity of at least ``length`` with an open bin."""
        node = self.leaves + length
        if self.bins[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.bins[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.bins[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


class Placement(NamedTuple):
    """Pieces of one length from rank ``rank`` on fill ``per_bin`` places of each bin from ``first_bin`` on."""

    length: int
    rank: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(lengths: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Best fit decreasing over counts per length: placements and number of bins.

    The tightest open bin that takes one piece stays the tightest for the next
    of the same length until it is full, so bins with equal room are filled in
    one step.
    """
    tree, groups, placed, bins = OpenBins(capacity), {}, [], 0

    def leave(room: int, first: int, count: int) -> None:
        if count and room:
            groups.setdefault(room, []).append((first, count))
            tree.add(room, count)

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, bins
                count = -(-left // (room // length))
                bins += count
            else:
                first, count = groups[room].pop()
                tree.add(room, -count)
            per_bin = room // length
            used = min(count, -(-left // per_bin))
            leave(room, first + used, count - used)
            pieces = min(left, used * per_bin)
            placed.append(Placement(length, rank, first, per_bin, capacity - room))
            full, rest = divmod(pieces, per_bin)
            leave(room - per_bin * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            rank, left = rank + pieces, left - pieces
    return placed, bins


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", *,
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every text and an end token, cut into pieces of at most ``capacity``.

    ``tokenizer`` is the content of a tokenizer file. Returns ``id_col``,
    ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    All pieces but a text's first have full length. A null text counts as empty
    and has the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for begin, texts in text_runs(batch.column(1)):
                ids, counts = encoder.encode(texts, end_id)
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = counts[owner] - (pieces[owner] - 1) * capacity
                length = np.where(piece == 0, first, capacity)
                yield pa.record_batch({
                    id_col: batch.column(0).take(pa.array(owner + begin)), "piece": piece.astype(np.int32),
                    "start": np.where(piece == 0, 0, first + (piece - 1) * capacity), "length": length,
                    "ids": binary_rows(ids, np.r_[0, np.cumsum(length)])})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, *order: str, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    Fills as few sequences as best fit decreasing needs, without gaps. ``order``
    names columns that tell pieces apart. The pieces are read more than once, so
    pass a written table. No pieces give no rows.
    """
    lengths = dict(pieces.groupBy("length").count().collect())
    placed, _ = plan_bins(lengths, capacity)
    groups = max(1, sum(lengths.values()) // RANK_GROUP)
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    ranked = keyed.withColumn("_within", within).join(offsets, ["length", "_group"])

    table = np.array(sorted(placed), np.int64).reshape(-1, 5)
    width = max(lengths.values(), default=0) + 1
    keys = table[:, 0] * width + table[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, at = length.to_numpy(), rank.to_numpy()
        row = table[np.searchsorted(keys, size * width + at, "right") - 1]
        number, slot = np.divmod(at - row[:, 1], row[:, 3])
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + number), pa.array(row[:, 4] + slot * size)],
                                          ["sequence_id", "offset"])

    found = ranked.withColumn("_place", places("length", F.col("_before") + F.col("_within") - 1))
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place the pieces; keeps their token ids.

    Every row is a document of its own, also if its id is null or repeated.
    """
    tables = WorkTables(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, capacity=capacity, end_id=end_id)
    pieces = tables.save(pieces.withColumn("_row", F.monotonically_increasing_id()))
    placed = place_pieces(pieces.drop("ids"), "_row", capacity=capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").drop("_row")
