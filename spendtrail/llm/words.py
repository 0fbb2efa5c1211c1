"""Words of UTF-8 text, and hashes of word sequences, as numpy arrays.

Texts stay in the Arrow buffers they arrive in.  A slice of rows is one run of
bytes; its words are offsets into it, and the hash of any word sequence comes
from two entries of a running sum, whatever the sequence's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_bytes(word: bytes) -> np.ndarray:
    """A table of 256 flags: whether a byte belongs to a word."""
    table = np.zeros(256, bool)
    table[list(word)] = True
    return table


NOT_SPACE = word_bytes(bytes(b for b in range(256) if b not in SPACES))
ALPHANUMERIC = word_bytes(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers_up_to(bits: int, base: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def _powers(n: int, base: int) -> np.ndarray:
    return _powers_up_to(max(20, int(n).bit_length()), base)


class Sequences:
    """Hashes of runs of ``values``: ``[begin, end)`` costs the same at any length."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(len(values), _BASE)[: len(values)], out=self._sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[begin]) * _powers(len(self._sums), _BASE_INVERSE)[begin])


class Words:
    """The words of consecutive texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``hashes`` has
    a 64-bit hash of each word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        follows, leads = np.zeros_like(inside), np.zeros_like(inside)
        if len(data):
            follows[1:] = inside[:-1]
            follows[bounds[:-1][bounds[:-1] < len(data)]] = False
            leads[:-1] = inside[1:]
            leads[bounds[1:] - 1] = False
        self.begin = np.flatnonzero(inside & ~follows)
        self.end = np.flatnonzero(inside & ~leads) + 1
        self.first = np.searchsorted(self.begin, bounds)
        self.hashes = self._hashes(data)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.begin), np.uint64)
        cuts = [0, *(np.flatnonzero(np.diff(self.begin // SLICE_BYTES)) + 1), len(out)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo < hi:
                start, stop = self.begin[lo], self.end[hi - 1]
                out[lo:hi] = Sequences(_SYMBOLS[data[start:stop]]).hashes(self.begin[lo:hi] - start, self.end[lo:hi] - start)
        return out

    def windows(self, length: int) -> np.ndarray:
        """Where a window of ``length`` words of one text starts."""
        counts = np.maximum(np.diff(self.first) - length + 1, 0)
        return np.repeat(self.first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive values, the position of the last smallest."""
    at, best, span = np.arange(len(values)), values, 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] <= best[:-step]
        at, best = np.where(later, at[step:], at[:-step]), np.where(later, best[step:], best[:-step])
        span += step
    return at


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about a megabyte of text (a longer text
    comes alone): the rows, their bytes and where each text starts and ends."""
    texts = batch.column(column).cast(pa.large_string())
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(row, stop - row), data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed 64-bit integers."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
