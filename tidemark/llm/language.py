"""Language identification by sparse multinomial logistic regression.

Features are hashed character 1- to 3-grams, weighted by relative frequency in
the text and inverse document frequency. The weights are trained with
follow-the-regularised-leader and elastic-net penalties, and a temperature
fitted on held-back rows turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import bound_batches
from tidemark.llm.tokens import text_runs

SIZE_BITS = 18
GRAMS = 3
SCALE = 20.0  # brings relative frequencies near 1, so that one learning rate fits
UNKNOWN = "und"
MOST_LANGUAGES = 1_000
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


class Model(NamedTuple):
    """Trained classifier: a language per column of ``weights``, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    """For each character of the basic plane, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(65_536)), bool, 65_536)


def character_grams(texts: list[str | None], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams at every character of all texts, by n; text begins; has a letter.

    Case is ignored and all that is no letter counts as a blank.
    """
    lower = [(text or "").lower() for text in texts]
    begins = np.cumsum([0, *(len(text) + 3 for text in lower)])
    data = "".join(f" {text}  " for text in lower).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(data, np.uint32)
    high = codes >= 65_536
    is_letter = letters[np.where(high, 0, codes)]
    if high.any():
        is_letter[high] = [chr(code).isalpha() for code in codes[high]]
    codes = np.where(is_letter, codes, 32).astype(np.uint32)
    shift, grams, total = np.uint32(32 - SIZE_BITS), [], np.zeros(len(codes), np.uint32)
    for n in range(GRAMS):
        total = total * np.uint32(31)
        total[:len(codes) - n] += codes[n:] * np.uint32(_FACTORS[n])
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        grams.append(mixed >> shift)
    return grams, begins, np.add.reduceat(is_letter, begins[:-1], dtype=np.int64) > 0


def gram_counts(rows: DataFrame) -> DataFrame:
    """Sparse n-gram counts of (label, fold, text): label, fold, grams, counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            out = []
            for _, texts in text_runs(batch.column(2)):
                grams, begins, _ = character_grams(texts, letters)
                for i, j in zip(begins[:-1], begins[1:]):
                    out.append(np.unique(np.concatenate([g[i:j] for g in grams]), return_counts=True))
            yield pa.record_batch({
                "label": batch.column(0), "fold": batch.column(1),
                "grams": pa.array([g.astype("<u4").tobytes() for g, _ in out], pa.binary()),
                "counts": pa.array([c.astype("<u4").tobytes() for _, c in out], pa.binary())})

    return rows.select("label", "fold", "text").mapInArrow(
        count, "label string, fold int, grams binary, counts binary")


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, alpha: float = 0.3,
                  beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> np.ndarray:
    """Weights (features x classes) after online training on sparse rows (grams, values, class)."""
    z, n = (np.zeros((1 << SIZE_BITS, classes)) for _ in range(2))

    def solve(z_own: np.ndarray, n_own: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z_own) * np.maximum(np.abs(z_own) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n_own)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            grams, values, label = rows[i]
            z_own, n_own = z[grams], n[grams]
            weights = solve(z_own, n_own)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n_own + gradient**2
            z[grams] = z_own + gradient - (np.sqrt(grown) - np.sqrt(n_own)) / alpha * weights
            n[grams] = grown
    return solve(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Temperature with the least log loss on held-back scores; 1 without any."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train(rows: DataFrame, *, per_language: int = 400) -> Model:
    """Train on columns text, label and key.

    The classifier learns from a sample of about ``per_language`` rows of each
    label, chosen by a hash of ``key`` (all rows of rarer labels). A fifth of it
    only sets the temperature. Rows with a null text or label are left out;
    without any row the model knows no language. More than ``MOST_LANGUAGES`` different
    labels raise an error, as the sample of every label reaches the driver.
    """
    bound_batches(rows.sparkSession)
    rows = rows.where("text is not null and label is not null")
    sizes = dict(rows.groupBy("label").count().limit(MOST_LANGUAGES + 1).collect())
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different labels are no languages")
    rate = F.create_map(*[F.lit(x) for label, size in sizes.items() for x in (label, per_language / size)])
    draw = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < rate[F.col("label")]) if sizes else rows
    fold = F.pmod(F.xxhash64("key", F.lit(12)), F.lit(5)).cast("int")
    found = gram_counts(sample.select("label", fold.alias("fold"), "text")).collect()
    found.sort(key=lambda row: (row.label, row.grams, row.counts))
    languages = sorted({row.label for row in found})
    documents = np.zeros(1 << SIZE_BITS)
    sparse = []
    for row in found:
        grams, counts = np.frombuffer(row.grams, "<u4"), np.frombuffer(row.counts, "<u4")
        documents[grams] += 1
        sparse.append((grams, counts / counts.sum(), languages.index(row.label), row.fold))
    rarity = SCALE * np.log((1 + len(found)) / (1 + documents))
    ready = [(grams, values * rarity[grams], label, fold) for grams, values, label, fold in sparse]
    weights = follow_leader([row[:3] for row in ready if row[3]], len(languages))
    held = [row for row in ready if not row[3]]
    scores = np.array([values @ weights[grams] for grams, values, _, _ in held]).reshape(len(held), len(languages))
    temperature = fit_temperature(scores, np.array([row[2] for row in held], int))
    return Model(languages, (weights * rarity[:, None]).astype(np.float32), temperature)


def predict(text: Column, model: Model) -> Column:
    """Struct of ``language`` and ``score`` (its probability) for whole texts.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model knows no language. Ties go to the first language by name.
    """
    columns = [np.ascontiguousarray(column) for column in model.weights.T]

    @F.arrow_udf("language string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, chance = [np.zeros(0, int)], [np.zeros(0)]
            for _, texts in text_runs(batch, 500_000):
                grams, begins, filled = character_grams(texts, letters)
                if not columns:
                    filled[:] = False
                total = np.zeros((len(texts), max(len(columns), 1)))
                for k, column in enumerate(columns):
                    at_each = column[grams[0]]
                    for gram in grams[1:]:
                        at_each += column[gram]
                    total[:, k] = np.add.reduceat(at_each, begins[:-1], dtype=np.float64)
                total /= (GRAMS * np.diff(begins))[:, None]
                likely = softmax(total / model.temperature)
                best.append(np.where(filled, likely.argmax(axis=1), len(columns)))
                chance.append(np.where(filled, likely.max(axis=1), 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(chance))],
                ["language", "score"])

    return of(text)
