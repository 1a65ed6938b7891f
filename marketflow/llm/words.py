"""Words of many texts at once, as NumPy arrays of byte positions and 64-bit hashes.

Python strings are never built for single words. A batch of texts stays one Arrow
buffer, a table says which bytes end a word, and prefix sums give every word's hash, so
the cost is a few nanoseconds a byte and memory is bounded by the slice worked on.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text is worked on alone.
SLICE_BYTES = 1 << 20

#: Bytes that end a word: ASCII white space.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that end a word where only ASCII letters, digits and non-ASCII characters count.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(b).isalnum() for b in range(128)]

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13
_LETTERS = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n positions."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    _give_back()


def _give_back() -> None:
    """Hand freed memory back to the system, as Python workers live on between stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words in order of rows and positions."""

    data: np.ndarray  #: bytes of all texts, as given
    offset: np.ndarray  #: first byte of each text in data, and the number of bytes at the end
    start: np.ndarray  #: first byte of each word in data
    end: np.ndarray
    row: np.ndarray  #: text that each word is in
    first: np.ndarray  #: index of each text's first word, and the number of words at the end
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words inside a text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + self.hash[i : i + n]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return at, mix(total[at])


class SpanHashes:
    """Hashes of any spans of some bytes, after one pass over them."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        power, self.inverse = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.take(_LETTERS[_LOWER if lower else _SAME], data, out=self.sums[1:], mode="clip")
        self.sums[1:] *= power[: len(data)]
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each span [start, end); an empty span has that of no bytes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes in each span [start, end) of data."""
    return SpanHashes(data, lower)(start, end)


def repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a value that occurs in their row again, and which of them are not its first."""
    key = value ^ mix(row.astype(np.uint64) + np.uint64(1))
    bucket = (key >> np.uint64(44)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(bucket, minlength=1)[bucket] > 1) if len(key) else np.zeros(0, np.int64)
    order = maybe[np.argsort(key[maybe], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later


def split_words(texts: pa.Array, breaks: np.ndarray, lower: bool = False) -> Words:
    """Words of each text; null has none. ``lower`` folds A-Z before hashing."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~breaks[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    ends = inside[:n] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, start, end, lower)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, row, np.searchsorted(start, offsets), hashes)
