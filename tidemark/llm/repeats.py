"""Removal of passages that repeat across documents, by fixed-block anchors.

Every text is cut into non-overlapping reference blocks of half a window. A
passage as long as a window holds at least one whole block of its source, so
probing the blocks with every rolling window of all texts finds every repeat.
Around the hits, full windows are compared and merged into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables
from tidemark.llm.words import byte_values, run_hashes, text_chunks

ANCHOR_WORDS = 5


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), reach * 2
    return out if reach == width else np.minimum(out[:len(values) - width + 1], out[width - reach:])


def rolling_blocks(docs: DataFrame, window: int) -> DataFrame:
    """All rolling windows of half the size, as runs: id, start, length, anchor, indexed.

    Neighbouring windows that share their least run of ``ANCHOR_WORDS`` words
    travel as one row with that run's hash, the anchor. Equal windows have equal
    anchors. ``indexed`` is true if the run holds one of the text's
    non-overlapping reference blocks.
    """
    block = window // 2
    anchor = min(ANCHOR_WORDS, block)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for begin, end, texts in text_chunks(batch.column(1)):
                size = np.diff(texts.first)
                places = np.maximum(size - block + 1, 0)  # windows of each text
                if not places.any():
                    continue
                least = _least(run_hashes(texts.word_hashes(values), anchor), block - anchor + 1)
                owner = np.repeat(np.arange(end - begin), places)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
                keys = least[texts.first[owner] + at]
                new = np.flatnonzero((at == 0) | (keys != np.r_[keys[:1], keys[:-1]]))
                length = np.diff(np.r_[new, len(keys)])
                last = at[new] + length - 1
                yield pa.record_batch({
                    "id": ids[begin:end][owner[new]], "start": at[new].astype(np.int32),
                    "length": length.astype(np.int32), "anchor": keys[new].view(np.int64),
                    "indexed": last // block * block >= at[new]})

    return docs.select("id", "text").mapInArrow(
        runs, "id long, start int, length int, anchor long, indexed boolean")


def window_hashes(docs: DataFrame, window: int) -> DataFrame:
    """Full windows around anchor hits: id, text_key, start, hash.

    ``docs`` has in ``hits`` an array of (start, length, indexed): the text's
    rolling blocks that other texts share, and whether a reference block is among
    them. A repeated window extends a hit on a reference block and consists of
    shared blocks only, so other windows are left out.
    """
    block = window // 2

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values()
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            hits = batch.column(3)
            for begin, end, texts in text_chunks(batch.column(2)):
                words = texts.word_hashes(values)
                own = hits.slice(begin, end - begin)
                rows, pairs = np.repeat(np.arange(end - begin), own.value_lengths().to_numpy()), own.flatten()
                start, length, indexed = (part.to_numpy(zero_copy_only=False).astype(np.int64) for part in pairs.flatten())
                limit = np.maximum(np.diff(texts.first)[rows] - block + 1, 0)
                low, high = np.minimum(start, limit), np.minimum(start + length, limit)
                span = window - block + 1

                def covered(weight: np.ndarray) -> np.ndarray:
                    """Of the blocks in each window, how many have a hit of this weight."""
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, texts.first[rows] + low, weight)
                    np.add.at(change, texts.first[rows] + high, -weight)
                    total = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
                    return total[span:] - total[:-span]

                whole = run_hashes(words, window)
                found = np.flatnonzero((covered(np.ones_like(low)) == span)[:len(whole)]
                                       & (covered(indexed) > 0)[:len(whole)]) if len(whole) else whole[:0]
                owner = np.searchsorted(texts.first, found, "right") - 1
                inside = found + window <= texts.first[owner + 1]
                found, owner = found[inside], owner[inside]
                if len(found):
                    yield pa.record_batch({
                        "id": ids[begin:end][owner], "text_key": keys[begin:end][owner],
                        "start": (found - texts.first[owner]).astype(np.int32),
                        "hash": whole[found].view(np.int64)})

    return docs.select("id", "text_key", "text", "hits").mapInArrow(
        hashes, "id long, text_key long, start int, hash long")


def _cut(data: np.ndarray, first: int, starts: np.ndarray, ends: np.ndarray, begin: int, end: int,
         marks: np.ndarray, window: int) -> tuple[bytes, int, list[dict[str, int]]]:
    """One text without the marked windows: its bytes, words removed, removed spans."""
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, marks, 1)
    np.add.at(gone, marks + window, -1)
    gone = np.cumsum(gone[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[0, gone.astype(np.int8), 0]))
    kept, at = [], begin
    for i, j in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(data[at:starts[i]].tobytes())
        at = starts[j] if j < len(starts) else end
    kept.append(data[at:end].tobytes())
    return b"".join(kept), int(gone.sum()), [{"start": i, "end": j} for i, j in
                                             zip(edges[::2].tolist(), edges[1::2].tolist())]


def without_windows(text: str, marks: str, window: int):
    """Column function: a text without the windows that start at the marked words."""

    @F.arrow_udf("text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, marked in columns:
            kept, n_words, n_removed, removed = [], [], [], []
            for begin, end, texts in text_chunks(column):
                for i in range(end - begin):
                    first, last = texts.first[i], texts.first[i + 1]
                    low, high = texts.offsets[i], texts.offsets[i + 1]
                    own = marked[begin + i]
                    n_words.append(int(last - first))
                    if not own.is_valid or not len(own):
                        kept.append(texts.data[low:high].tobytes())
                        n_removed.append(0)
                        removed.append([])
                        continue
                    starts = own.values.to_numpy().astype(np.int64)
                    if starts[0] < 0:  # the whole text repeats an earlier one
                        starts = np.arange(last - first - window + 1)
                    text_left, n, spans = _cut(texts.data, first, texts.starts[first:last], texts.ends[first:last],
                                               low, high, starts, window)
                    kept.append(text_left)
                    n_removed.append(n)
                    removed.append(spans)
            texts_left = pa.array(kept, pa.binary()).cast(pa.string())
            if column.null_count:
                texts_left = pa.compute.if_else(column.is_valid(), texts_left, pa.scalar(None, pa.string()))
            yield pa.StructArray.from_arrays(
                [texts_left, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["text", "n_words", "n_removed", "removed"])

    return cut(text, marks)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   window: int = 50, result: str = "repeats") -> DataFrame:
    """Cut out every passage of ``window`` words or more that a smaller id also has.

    Returns the columns of ``docs`` and ``result``, a struct of ``text`` (what is
    left, white space kept), ``n_words``, ``n_removed`` and the removed word spans
    ``removed``. Windows are judged on the input, so the first document with a
    passage keeps it. Words are separated by space and the bytes 9 to 13.

    A null text stays null and has no words. A row with a null id is kept whole
    and is no source. Rows that repeat an id never remove from each other.
    Windows are compared by 64-bit hash.

    Exact copies of a text are found first by its hash and need no anchors.
    Popular passages are counted by aggregates that combine before the shuffle,
    never as pairs of documents.
    """
    tables = WorkTables(docs.sparkSession, "repeats")
    text_key = F.xxhash64(F.col(text_col))
    named = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), text_key.alias("text_key"), F.col(text_col).alias("text"))

    twin = F.xxhash64("text", F.lit(1)).alias("twin")
    hashed = tables.save(named.select("id", "text_key", twin))
    source = tables.save(hashed.groupBy("text_key", "twin").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .where("low < high"))
    copies = tables.save(hashed.join(source, ["text_key", "twin"]).where("id > low")
                         .select("id", "text_key").distinct())

    runs = tables.save(rolling_blocks(named, window))
    # Aggregates are written before they are joined, so that a join can split a popular key.
    shared = tables.save(runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                                    F.max("indexed").alias("indexed"))
                         .where("low < high").select("anchor", "indexed"))
    hits = (runs.drop("indexed").join(shared, "anchor").groupBy("id")
            .agg(F.collect_list(F.struct("start", "length", "indexed")).alias("hits")))
    found = tables.save(window_hashes(
        named.join(hits, "id").join(copies, ["id", "text_key"], "left_anti"), window))
    tables.drop(runs)

    first = tables.save(found.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                        .where("low < high").select("hash", "low"))
    marks = (found.join(first, "hash").where("id > low").groupBy("id", "text_key")
             .agg(F.collect_list("start").alias("marks")))
    marks = tables.save(marks.unionByName(copies.withColumn("marks", F.array(F.lit(-1)))))

    left = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).cast("long").alias("id"), text_key.alias("text_key"))
    joined = left.join(marks, ["id", "text_key"], "left")
    return joined.select("row.*", without_windows(F.col(f"row.`{text_col}`"), F.col("marks"), window).alias(result))
