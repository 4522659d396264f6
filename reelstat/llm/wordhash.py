"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes that are not white space (space, tab, line
feed, vertical tab, form feed, carriage return), after A-Z became a-z.  A word
hashes to the value of a polynomial in its bytes modulo 2**64, then mixed, so
whole batches are hashed with a few numpy passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower-cased byte plus one, so that a leading NUL byte still counts; white space is zero.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)
_VALUE[_SPACE] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class WordHasher:
    """Hashes the words of one text after another; keeps its power tables between calls."""

    def __init__(self) -> None:
        self._up = powers(_BASE, _PIECE_BYTES)
        self._down = powers(_BASE_INVERSE, _PIECE_BYTES)

    def words(self, data: np.ndarray) -> np.ndarray:
        """One hash per word of a text given as UTF-8 bytes."""
        if len(data) <= _PIECE_BYTES:
            return self._piece(data)
        parts, start = [], 0
        while start < len(data):
            end = min(len(data), start + _PIECE_BYTES)
            while end < len(data) and not _SPACE[data[end]]:
                gap = np.flatnonzero(_SPACE[data[end:end + _PIECE_BYTES]])
                end = end + int(gap[0]) if len(gap) else min(len(data), end + _PIECE_BYTES)
            parts.append(self._piece(data[start:end]))
            start = end
        return np.concatenate(parts)

    def _piece(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._up):
            self._up = powers(_BASE, len(data))
            self._down = powers(_BASE_INVERSE, len(data))
        value = _VALUE[data]
        inside = value != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        value *= self._up[:len(data)]
        return mix(np.add.reduceat(value, starts) * self._down[starts])

    def shingles(self, data: np.ndarray, size: int) -> np.ndarray:
        """Sorted distinct hashes of all runs of ``size`` words.

        A text of fewer words gives one hash of its whole sequence; a text
        without words gives none.
        """
        words = self.words(data)
        if not len(words):
            return words
        width = min(size, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, dtype=np.uint64)
        for offset in range(width):
            total *= np.uint64(_BASE)
            total += words[offset:offset + count]
        return np.unique(mix(total))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each value of a string column, without copying; None for null."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for row in range(len(column)):
        yield data[offsets[row]:offsets[row + 1]] if valid[row] else None
