"""SimHash near-duplicates by a generalised pigeonhole over the fingerprint's bits.

Two 64-bit fingerprints at distance d or less must agree, up to a part's own
threshold, on at least one part of the bits if the thresholds add up to
d - parts + 1. Correlated bits share a part, thresholds are chosen by the
estimated number of candidates, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import WorkTables

BITS = 64
CANDIDATE_COST = 0.1  # of comparing a candidate pair, against 1 for shuffling a probe
CROWDED = 20_000  # fingerprints under one key, from which midpoints cost less than pairs


def fingerprint_text(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, hash64 = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [hash64(joined, 42)]
    else:
        limits = np.cumsum([len(word) + 1 for word in words])
        starts = [0, *limits[:-shingle].tolist()]
        hashes = [hash64(joined[i:j], 42) for i, j in zip(starts, (limits[shingle - 1:] - 1).tolist())]
    ones = np.zeros(BITS, np.int64)
    bits = np.array(hashes, "<u8").view(np.uint8)
    for i in range(0, len(bits), 8 * 65_536):
        part = np.unpackbits(bits[i:i + 8 * 65_536], bitorder="little").reshape(-1, BITS)
        ones += part.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a long."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([fingerprint_text(x.as_py(), shingle) for x in column], pa.int64())

    return of(text)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set.

    Every task sends at most 64 x 64 sums, which Spark adds up.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), "<i8")
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        if rows:
            yield pa.record_batch({"cell": np.arange(BITS * BITS + 1), "n": [*total.ravel().astype(int), rows]})

    cells = prints.select("print").mapInArrow(sums, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        both[cell] = n
    return int(both[-1]), both[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal size, strongly correlated bits together."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS * (k + 1) // parts - BITS * k // parts
        rest = sorted(free)
        group = [max(rest, key=lambda i: (correlation[i, rest].sum(), -i))]
        while len(group) < size:
            rest = sorted(free - set(group))
            group.append(max(rest, key=lambda i: (correlation[i, group].sum(), -i)))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def part_cost(rows: int, differ: np.ndarray, threshold: int) -> float:
    """Estimated cost of one part: rows sent as probes, and candidates compared.

    ``differ`` has each bit's chance to differ between two fingerprints.
    """
    if threshold < 0:
        return 0.0
    chance = np.zeros(threshold + 1)
    chance[0] = 1.0
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    probes = sum(comb(len(differ), t) for t in range(threshold + 1))
    return rows * (probes + 1) + CANDIDATE_COST * rows * rows / 2 * chance.sum()


def allot(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1 or more) per part that add up to ``total`` at the least cost.

    ``costs[part][t + 1]`` is the cost of threshold t. Dynamic programming over
    the parts and the sum reached so far.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for reached, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                option = (cost + more, [*chosen, t])
                if reached + t not in step or option < step[reached + t]:
                    step[reached + t] = option
        best = step
    return best[total][1]


def plan_parts(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and their thresholds for a search up to ``distance``."""
    rate = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.clip(rate * (1 - rate), 1e-9, None))
    correlation = np.abs(both / max(rows, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    differ, plans = 2 * rate * (1 - rate), []
    for parts in range(1, distance + 2):
        groups = group_bits(correlation, parts)
        costs = [[part_cost(rows, differ[group], t) for t in range(-1, distance + 1)] for group in groups]
        chosen = allot(costs, distance - parts + 1)
        plans.append((sum(c[t + 1] for c, t in zip(costs, chosen)), list(zip(groups, chosen))))
    return [(group, t) for group, t in min(plans)[1] if t >= 0]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect what all pairs at ``distance`` or fewer would connect.

    Two fingerprints are that close if a point lies within half the distance of
    both (rounded up for one of them). Whatever is near a point links to one
    fingerprint there, so the links grow with the fingerprints and not with
    their pairs.
    """
    near = distance // 2
    flips = F.array(*[F.lit(_signed(sum(1 << bit for bit in chosen)))
                      for t in range(distance - near + 1) for chosen in combinations(range(BITS), t)])
    around = prints.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("point"), (F.bit_count("flip") <= near).alias("near"))
    hubs = around.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("hub"),
                                       F.count("*").alias("n")).where("hub is not null and n > 1")
    return (around.join(hubs, "point").where("print != hub")
            .select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct())


def close_links(prints: DataFrame, distance: int, tables: WorkTables, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between different fingerprints at ``distance`` bits or fewer.

    ``prints`` holds each fingerprint once in column ``print``. The links connect
    all that are so close. They are the pairs themselves, which may occur once
    per part that finds them, except where more than ``crowded`` fingerprints
    agree on a part: those link over midpoints.
    """
    parts = plan_parts(*bit_counts(prints), distance)
    masks, flips = [], []
    for group, threshold in parts:
        masks.append(_signed(sum(1 << bit for bit in group)))
        flips.append([_signed(sum(1 << bit for bit in chosen))
                      for t in range(threshold + 1) for chosen in combinations(group, t)])
    index = prints.select("print", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("part", "mask"))
    index = index.select("part", F.col("print").bitwiseAND(F.col("mask")).alias("key"), F.col("print").alias("a"))
    probes = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(part).alias("part"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip"))
        for part, (mask, own) in enumerate(zip(masks, flips)) for flip in own])).alias("p"))
    probes = probes.select("p.part", F.col("print").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip"))
                           .alias("key"), F.col("print").alias("b"))
    full = tables.save(index.groupBy("part", "key").count().where(F.col("count") > crowded).select("part", "key"))
    links = None
    if not full.isEmpty():
        # Each fingerprint under a key also probes that key, so the probes name both sides.
        links = midpoint_links(probes.join(full, ["part", "key"], "left_semi")
                               .select(F.col("b").alias("print")).distinct(), distance)
        index = index.join(full, ["part", "key"], "left_anti")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (index.alias("i").join(probes.alias("p"), (F.col("i.part") == F.col("p.part"))
                                   & (F.col("i.key") == F.col("p.key")) & (F.col("a") < F.col("b")) & near)
             .select("a", "b"))
    return pairs if links is None else pairs.unionByName(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by near matches.

    Returns one row per document: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links of at most
    ``distance`` differing bits. A null or empty text has fingerprint 0 and is
    linked like any other; equal fingerprints always share a component; rows
    with a null id belong to their fingerprint's component; an all-null group
    has a null component. Other columns are not read.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")
    marked = tables.save(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")))
    prints = tables.save(marked.groupBy("print").agg(F.min("id").alias("low")))
    stars = connected_components(close_links(prints, distance, tables), tables)
    roots = prints.join(stars, prints["print"] == stars["a"], "left").select(
        "print", "low", F.coalesce("b", "print").alias("root"))
    lowest = tables.save(roots.groupBy("root").agg(F.min("low").alias("component_id")))
    of_print = roots.join(lowest, "root").select("print", "component_id")
    return marked.join(of_print, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                                 "component_id")
