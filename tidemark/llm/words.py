"""Words of whole text columns as numpy arrays, without a Python object per word.

An Arrow string column is one run of UTF-8 bytes. Word limits come from a byte
table, and the hash of any stretch of bytes or words from prefix sums, so the
cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size``."""
    kept = _POWERS.get("powers")
    if kept is None or len(kept[0]) < size:
        series = []
        for base in (_BASE, _INVERSE):
            series.append(np.full(max(2 * CHUNK_BYTES, size), base, np.uint64))
            series[-1][0] = 1
            np.multiply.accumulate(series[-1], out=series[-1])
        kept = _POWERS["powers"] = (series[0], series[1])
    return kept


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A fixed 64-bit value per byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


class Texts:
    """Some texts of a column: their bytes and the words in them.

    ``starts`` and ``ends`` are byte limits of the words of all texts in order,
    ``first[i]`` is the number of the first word of text i (length: texts + 1).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray):
        self.data, self.offsets = data, offsets
        gap = gaps[data]
        before, after = np.empty(len(data), bool), np.empty(len(data), bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        filled = offsets[:-1] < offsets[1:]
        before[offsets[:-1][filled]] = True
        after[offsets[1:][filled] - 1] = True
        self.starts = np.flatnonzero(before & ~gap)
        self.ends = np.flatnonzero(after & ~gap) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def word_hashes(self, values: np.ndarray) -> np.ndarray:
        """64-bit hash of each word's bytes."""
        power, inverse = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_chunks(column: pa.Array, gaps: np.ndarray = WHITE_SPACE,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a column into runs of whole texts of about ``chunk_bytes``: from, to, texts."""
    data, offsets = column_bytes(column)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + chunk_bytes, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield begin, end, Texts(data[offsets[begin]:offsets[end]],
                                offsets[begin:end + 1] - offsets[begin], gaps)
        begin = end
