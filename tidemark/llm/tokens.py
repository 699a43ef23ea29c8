"""Token ids of whole text columns, encoding each distinct word of a task once.

A public tokenizer splits text at every change from text to white space, so the
stretch between two such places always gets the same ids. Tasks look stretches
up by number and gather their ids as arrays; only unseen ones are merged.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

KEPT_STRETCHES = 600_000  # per task; at that number the memory starts anew

# The tokenizers' white space lacks the four separators that Python counts as such.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Split pattern of byte-level vocabularies.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class _Numbers(dict):
    """Numbers keys in the order of their first use and remembers new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.fresh.append(key)
        return number


class Encoder:
    """Encodes texts as the tokenizer in ``content`` does without adding special tokens."""

    def __init__(self, content: str, pieces: str = BYTE_PIECES):
        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        added = [re.escape(token["content"]) for token in json.loads(content)["added_tokens"]]
        self.special = re.compile("|".join(added)) if added else None
        self.pieces = regex.compile(pieces)
        self.letters = byte_letters()
        self.reset()

    def reset(self) -> None:
        self.numbers, self.ids, self.sizes = _Numbers(), array("I"), array("I")

    def stretches(self, text: str) -> list[str] | None:
        """The text cut before white space; None if only the library may encode it."""
        if self.special and self.special.search(text):
            return None
        return _STRETCH.findall(text)

    def merge(self, stretch: str) -> list[int]:
        """Ids of one stretch, by the tokenizer's own merges."""
        plain = stretch.removeprefix(" ").isalpha()  # most are one piece, which needs no pattern
        return [token.id for piece in ([stretch] if plain else self.pieces.findall(stretch))
                for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]

    def keep(self, ids: list[int]) -> None:
        self.ids.extend(ids)
        self.sizes.append(len(ids))

    def learn(self, fresh: list[str]) -> None:
        for stretch in fresh:
            self.keep(self.merge(stretch))

    def encode(self, texts: list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number per text; ``end`` follows each text."""
        if len(self.numbers) > KEPT_STRETCHES:
            self.reset()
        rows, own = [], {}
        for i, text in enumerate(texts):
            found = self.stretches(text or "")
            if found is None:
                own[i], found = self.tokenizer.encode(text, add_special_tokens=False).ids, []
            rows.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        fresh, self.numbers.fresh = self.numbers.fresh, []
        self.learn(fresh)
        # Texts that the library encoded, and the end token, follow the known stretches.
        more = [*own.values(), [] if end is None else [end]]
        sizes = np.r_[np.array(self.sizes, np.int64), [len(ids) for ids in more]]
        ids = np.r_[np.array(self.ids, np.uint32), np.array([i for ids in more for i in ids], np.uint32)]
        for number, i in enumerate(own, len(self.sizes)):
            rows[i] = np.array([number])
        used = np.concatenate([part for row in rows for part in (row, [len(sizes) - 1])]).astype(np.int64)
        begins, length = np.cumsum(sizes) - sizes, sizes[used]
        ends = np.cumsum(length)
        place = np.repeat(begins[used] - (ends - length), length)
        limits = ends[np.cumsum([len(row) + 1 for row in rows]) - 1]
        return ids[place + np.arange(len(place))], np.diff(limits, prepend=0)


def text_runs(column: pa.Array, chars: int = 500_000) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of whole texts of about ``chars`` characters: first row, texts."""
    run, size, begin = [], 0, 0
    for i, value in enumerate(column):
        text = value.as_py()
        run.append(text)
        size += len(text or "")
        if size >= chars:
            yield begin, run
            run, size, begin = [], 0, i + 1
    if run:
        yield begin, run


def binary_rows(data: np.ndarray, limits: np.ndarray) -> pa.Array:
    """Cut 32-bit ids into one little-endian binary value per row."""
    values = data.astype("<u4").view(np.uint8)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(limits) - 1,
        [None, pa.py_buffer((limits * 4).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())
