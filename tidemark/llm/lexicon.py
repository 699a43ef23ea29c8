"""A memory-mapped lexicon of frequent words with their token ids.

Words become paths of a minimal acyclic automaton that shares prefixes and
suffixes. Every arc counts the words that sort before it, so following a word
gives its number, and the number gives its ids. Unseen words are merged by the
tokenizer's own rules.
"""

from __future__ import annotations

import re
import sys
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import WorkTables
from tidemark.llm.tokens import _SEPARATORS, KEPT_STRETCHES, Encoder, binary_rows, text_runs

# Split pattern of vocabularies with word ends; white space between pieces is dropped.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def build_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton of sorted distinct non-empty words, as arrays.

    ``keys`` holds state * 256 + byte of every arc in order, ``targets`` its
    next state, ``skipped`` how many words sort before those through the arc
    (from its state on), and ``final`` whether a word ends in a state. State 0
    is the start.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # states not yet shared, along the last word

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            shape = (final, tuple(arcs))
            if shape not in register:
                register[shape] = len(states)
                states.append(shape)
            path[-1][1][-1] = (path[-1][1][-1][0], register[shape])

    last = b""
    for word in words:
        common = 0
        while common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        close(common + 1)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(1)
    states.append((path[0][0], tuple(path[0][1])))
    sizes = []
    for final, arcs in states:  # a state's arcs lead to earlier ones
        sizes.append(final + sum(sizes[target] for _, target in arcs))
    top, keys, targets, skipped = len(states) - 1, [], [], []
    for number, (final, arcs) in enumerate(reversed(states)):
        before = int(final)
        for byte, target in arcs:
            keys.append(number * 256 + byte)
            targets.append(top - target)
            skipped.append(before)
            before += sizes[target]
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int32),
            "skipped": np.array(skipped, np.int32), "final": np.array([f for f, _ in reversed(states)], np.int32)}


def pack_arrays(arrays: dict[str, np.ndarray]) -> tuple[bytes, dict[str, tuple[str, int, int]]]:
    """One block of bytes and, per array, its type, place and length."""
    block, places = b"", {}
    for name, values in arrays.items():
        places[name] = (values.dtype.str, len(block), len(values))
        block += values.tobytes() + b"\0" * (-values.nbytes % 8)
    return block, places


class Lexicon:
    """Token ids of frequent words, mapped from a file that is gone once mapped."""

    def __init__(self, block: bytes, places: dict[str, tuple[str, int, int]]):
        with tempfile.TemporaryFile() as file:
            file.write(block or b"\0")
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        for name, (kind, at, length) in places.items():
            setattr(self, name, mapped[at:at + length * np.dtype(kind).itemsize].view(kind))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word in sorted order, -1 if the lexicon lacks it.

        All words descend together, one byte a step.
        """
        size = np.array([len(word) for word in words], np.int64)
        data, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(size > 0) if len(self.keys) else np.zeros(0, np.int64)
        ended, step = np.zeros(len(words), bool), 0
        while len(alive):
            wanted = state[alive] * 256 + data[begins[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[arc] == wanted
            alive, arc, step = alive[found], arc[found], step + 1
            number[alive] += self.skipped[arc]
            state[alive] = self.targets[arc]
            done = size[alive] == step
            ended[alive[done]] = self.final[state[alive[done]]] > 0
            alive = alive[~done]
        return np.where(ended, number, -1)


def doubtful_characters() -> re.Pattern:
    """Characters that this Python's tables lack, up to U+FFFF, and all beyond.

    Few ranges lie beyond, as a search would try them one by one.
    """
    known = [unicodedata.category(chr(code)) != "Cn" for code in range(0x10000)]
    edges = [code for code in range(1, len(known)) if known[code] != known[code - 1]] + [len(known)]
    ranges = zip(edges[::2], edges[1::2])  # the first character is assigned
    return re.compile("[" + "".join(f"{chr(first)}-{chr(end - 1)}" for first, end in ranges) + f"\U00010000-{chr(sys.maxunicode)}]")


DOUBTFUL = doubtful_characters()


def has_unassigned(text: str) -> bool:
    """Whether a text has characters newer than this Python; the tokenizer library may know them."""
    return not text.isascii() and DOUBTFUL.search(text) is not None and any(
        unicodedata.category(character) == "Cn" for character in set(text))


def normal_form(text: str) -> str | None:
    """Composed, lower-case text; None if only the library splits it the same way."""
    if _SEPARATORS.search(text) or has_unassigned(text):
        return None
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordEncoder(Encoder):
    """Encoder for vocabularies with word ends, which looks words up in a lexicon first."""

    def __init__(self, content: str, lexicon: Lexicon | None = None):
        self.lexicon = lexicon
        super().__init__(content, WORD_PIECES)
        self.names = {number: token for token, number in self.tokenizer.get_vocab().items()}

    def reset(self) -> None:
        super().reset()
        self.shown: list[str] = []

    def stretches(self, text: str) -> list[str] | None:
        normal = None if self.special and self.special.search(text) else normal_form(text)
        return None if normal is None else normal.split()

    def keep(self, ids: list[int]) -> None:
        super().keep(ids)
        self.shown.append(" ".join([self.names[i] for i in ids]))

    def learn(self, fresh: list[str]) -> None:
        if self.lexicon is None:
            return super().learn(fresh)
        for word, number in zip(fresh, self.lexicon.numbers([word.encode() for word in fresh]).tolist()):
            if number < 0:
                self.keep(self.merge(word))
            else:
                self.keep(self.lexicon.ids[self.lexicon.begins[number]:self.lexicon.begins[number + 1]].tolist())
        return None

    def decoded(self, texts: list[str | None]) -> list[str]:
        """What the tokenizer decodes from the ids of texts that were just encoded."""
        out = []
        for text in texts:
            words = self.stretches(text or "")
            if words is None:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(self.tokenizer.decode(ids, skip_special_tokens=False))
            else:
                out.append(" ".join([self.shown[i] for i in map(self.numbers.__getitem__, words)]))
        return out


def word_counts(text: DataFrame) -> DataFrame:
    """How often each normalised word occurs in column text: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((normal_form(value.as_py() or "") or "").split())
                if len(seen) > KEPT_STRETCHES:
                    yield pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values())})
                    seen.clear()
        if seen:
            yield pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values())})

    return text.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_lexicon(text: DataFrame, tokenizer: str, size: int = 30_000) -> tuple[bytes, dict]:
    """Compile the most frequent words of column text, ``size`` at most, with their token ids.

    Counts cover all texts, and words that are equally frequent are chosen or
    left out together. Only the chosen words and how many words share each
    frequency reach the driver.
    """
    counts = WorkTables(text.sparkSession, "lexicon").save(word_counts(text))
    least, chosen = None, 0
    for row in sorted(counts.groupBy("n").count().collect(), reverse=True):
        chosen += row["count"]
        if chosen > size:
            break
        least = row.n
    top = counts.where(F.col("n") >= least).collect() if least else []
    words = sorted({row.word.encode() for row in top if len(row.word) < 100})
    encoder = WordEncoder(tokenizer)
    ids = [encoder.merge(word.decode()) for word in words]
    arrays = build_automaton(words) | {
        "ids": np.array([i for own in ids for i in own], np.uint32),
        "begins": np.cumsum([0, *(len(own) for own in ids)]).astype(np.int64)}
    return pack_arrays(arrays)


def encode_decode(text: Column, tokenizer: str, lexicon: tuple[bytes, dict]) -> Column:
    """Struct of a text's token ``ids`` (little-endian 32-bit) and the text ``decoded`` from them.

    A null text counts as empty: no ids, and an empty decoded text.
    """

    @F.arrow_udf("ids binary, decoded string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer, Lexicon(*lexicon))
        for batch in batches:
            ids, decoded = [pa.array([], pa.binary())], []
            for _, texts in text_runs(batch):
                found, counts = encoder.encode(texts)
                ids.append(binary_rows(found, np.r_[0, np.cumsum(counts)]))
                decoded += encoder.decoded(texts)
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(decoded, pa.string())],
                                             ["ids", "decoded"])

    return of(text)
