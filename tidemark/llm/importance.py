"""Importance resampling: draw the documents that look most like a target corpus.

Texts become hashed word n-grams. Separators collapse to single spaces, so that
one overlapping regular expression finds every n-gram as a span of bytes, ready
to be hashed. What a bucket of hashes gains is how much more frequent it is in
the target than in the corpus; documents are drawn by their mean gain plus random
noise (Gumbel), which samples without replacement in one sort.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(ord(chr(c).lower()) if c > 127 or chr(c) in string.ascii_letters + string.digits else 32
              for c in range(128)) + bytes(range(128, 256))
GAPS = regex.compile(rb" {2,}")


def ngram_pattern(size: int) -> regex.Pattern:
    """Matches ``size`` whole words with single spaces between them; search it overlapped."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (size - 1))


def ngram_buckets(text: Column, sizes: range, buckets: int) -> Column:
    """Struct of ``n_words`` and ``buckets``, the hash bucket of every n-gram as 32-bit numbers."""
    patterns = [ngram_pattern(size) for size in sizes]

    def buckets_of(text: pa.StringScalar) -> tuple[int, bytes]:
        plain = GAPS.sub(b" ", bytes(text.as_buffer() or b"").translate(PLAIN)).strip(b" ")
        hashes = (crc32(found[0]) % buckets for pattern in patterns for found in pattern.finditer(plain, overlapped=True))
        return plain.count(b" ") + 1 if plain else 0, np.fromiter(hashes, np.int32).tobytes()

    @F.arrow_udf("n_words long, buckets binary")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            words, found = zip(*(buckets_of(text) for text in column)) if len(column) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(found, pa.binary())],
                                             ["n_words", "buckets"])

    return scan(text)


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How often each bucket occurs in column ``buckets``: as many numbers as there are buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                total += np.bincount(np.frombuffer(found.as_py(), np.int32), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen.astype(np.int32), "n": total[seen]})

    counted = features.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    found = dict(map(tuple, counted.collect()))
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Logarithm of each bucket's share in the target over that in the corpus, in thousandths.

    Every bucket counts once more than it occurs, so that none has a share of zero.
    """
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def mean_gain(buckets: Column, gains: np.ndarray) -> Column:
    """Mean gain over the n-grams of a document, rounded down; 0 without any."""

    @F.arrow_udf("long")
    def mean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = (np.frombuffer(row.as_py(), np.int32) for row in column)
            yield pa.array([int(gains[own].sum()) // max(len(own), 1) for own in found], pa.int64())

    return mean(buckets)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key's text."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.ln(-F.ln((draw.cast("double") + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
             sizes: range = range(1, 3), buckets: int = 10_000, percent: int = 10, fewest_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``fewest_words`` words or more, by likeness to ``target``.

    ``target`` has the texts to resemble in ``text_col``. Returns for every
    document its id, n_features, weight (mean gain), score (weight with noise)
    and rank among the drawn ones, null if not drawn; ties go to the smaller id.

    Null and empty texts have no words and weight 0. Documents without an id have
    no noise, so no score, and are never drawn. Documents that repeat an id take part
    one by one. An empty target leaves weights that favour rare n-grams.

    Buckets are counted before the shuffle, and only ``buckets`` counts per corpus
    reach the driver. Ranks come from the number of documents per score, so no
    task sorts all documents.
    """
    def scanned(texts: DataFrame, *columns: Column) -> DataFrame:
        return texts.select(*columns, ngram_buckets(F.col(f"`{text_col}`"), sizes, buckets).alias("found")).select(
            *[F.col(name) for name in (["id"] if columns else [])], "found.*")

    tables = WorkTables(docs.sparkSession, "importance")
    features = tables.save(scanned(docs, F.col(f"`{id_col}`").alias("id")))
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(scanned(target), buckets))
    scored = tables.save(features.select(
        "id", "n_words", (F.octet_length("buckets") / 4).cast("long").alias("n_features"),
        mean_gain(F.col("buckets"), gains).alias("weight")).withColumn("score", F.col("weight") + noise(F.col("id"), seed)))

    takes_part = F.col("score").isNotNull() & (F.col("n_words") >= fewest_words)
    # One row per score: thousandths of logarithms, so their number hardly grows with the corpus.
    scores = scored.where(takes_part).groupBy("score").count()
    ahead = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.select("score", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"),
                           F.sum("count").over(Window.partitionBy()).alias("all"))
    drawn = F.floor(F.col("all") * percent / 100)
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(takes_part).join(scores, "score").withColumn("rank", F.when(place <= drawn, place))
    others = scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(others.select(columns))
